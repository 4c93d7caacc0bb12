"""Merkle manifest against a tree that plain Python builds in memory."""

from __future__ import annotations

import binascii
import hashlib
import random

import pytest

from sweepforge.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def slow_tree(leaves):
    """Root of a list of digests, and for each the siblings on its way up."""
    nodes, members, proofs = list(leaves), [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for own in run:
                for leaf in members[own]:
                    proofs[leaf].append(([nodes[j] for j in run if j < own], [nodes[j] for j in run if j > own]))
        members = [[leaf for j in run for leaf in members[j]] for run in runs]
        nodes = [h(*[nodes[j] for j in run]) for run in runs]
    return nodes[0], proofs


def slow_report(rows):
    def leaf(doc_id, source, lang, n_chars, text):
        return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])

    trees = {}
    for row in sorted(rows, key=lambda r: (r[0], leaf(*r))):
        trees.setdefault(row[1], []).append(row)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: slow_tree([leaf(*r) for r in trees[s]]) for s in names}
    root, above = slow_tree([built[s][0] for s in names])
    out = []
    for place, s in enumerate(names):
        for row, below in zip(trees[s], built[s][1]):
            path = below + above[place]
            copy = row[:4] + (row[4].replace("\n", ""),) if row[4] and binascii.crc32(str(row[0]).encode()) % 2 == 0 else row
            fold = leaf(*copy)
            for left, right in path:
                fold = h(*left, fold, *right)
            out.append((row[0], leaf(*row), built[s][0], root, h(*[d for left, right in path for d in left + right]), fold, fold == root))
    return sorted(out)


def made_up_rows(n, sources):
    rng = random.Random(n)
    text = lambda: rng.choice([None, "", "one\ntwo", "Ä\n\n" * rng.randint(1, 40), "no break", "1:a-"])
    return [(i * 7 - 50, rng.choice(sources), rng.choice([None, "en"]), rng.choice([None, i]), text()) for i in range(n)]


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize("n,sources,band", [
    (1, ["a"], 6), (4, [None], 6), (300, ["hot"] * 9 + [None, "", "é", "z", "Z", "a b"], 6),
    (300, ["hot"] * 9 + [None, "", "é", "z", "Z", "a b"], 1), (400, [f"s{i}" for i in range(40)] + ["hot"] * 60, 2)])
def test_manifest_matches_tree_in_memory(spark, monkeypatch, n, sources, band):
    monkeypatch.setattr(manifest, "BAND", band)
    monkeypatch.setattr(manifest, "BLOCK", 3 ** band)
    rows = made_up_rows(n, sources)
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([r + (1, "x") for r in rows], SCHEMA + ", tree int, digest string").repartition(5)
    assert sorted(tuple(r) for r in manifest.manifest_report(docs).collect()) == slow_report(rows)


def test_long_text_repeated_and_missing_rows(spark):
    rows = [(1, "a", "en", 5, "long\n" * 400_000), (2, "a", "en", 1, "x"), (2, "a", "en", 1, "x"), (3, "b", None, None, None)]
    out = manifest.manifest_report(spark.createDataFrame(rows, SCHEMA))
    assert sorted(tuple(r) for r in out.collect()) == slow_report(rows)
    empty = manifest.manifest_report(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0 and empty.columns == out.columns
    no_id = manifest.manifest_report(spark.createDataFrame([(None, None, None, None, "a\nb")], SCHEMA)).first()
    assert no_id.verified and no_id.root == no_id.leaf
