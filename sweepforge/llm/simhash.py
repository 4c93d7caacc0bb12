"""Near-duplicate documents by SimHash, joined with themselves in binary tries.

A fingerprint has a bit set if more than half of the text's word shingles have
it set in their hash. Documents link if their fingerprints differ in few bits.

Equal fingerprints are reduced to one first. With at most d differing bits, two
fingerprints agree in one of d + 1 blocks of bits at least, so each goes into
d + 1 tries, one rotated to begin with each block, and a trie falls apart into
branches by that first block. In a branch, pairs of trie nodes are walked down
together, bit by bit; a pair adds up the bits in which its paths differ and is
dropped once they exceed d. A branch with very many fingerprints is cut again by
its next bits into pairs of sub-branches within reach of each other, which are
walked as separate tasks. A task returns links that connect what it found
connected, not all pairs, and components are joined up over all tasks.

Defined cases: null, empty and white-space texts have fingerprint zero, which
links like any other; texts shorter than a shingle are one shingle; equal rows
stay in the table. Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepforge.llm.components import components
from sweepforge.llm.store import saved
from sweepforge.session import ship_package

SHINGLE, DISTANCE, SEED = 3, 3, 42
#: A branch with more fingerprints than this is cut into pairs of sub-branches.
BRANCH = 100_000
#: Node pairs walked at a time.
PAIRS = 1 << 20
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles (repeats count) under XXH64."""
    words = (text or "").encode().translate(LOWER).translate(SPACE).split(b" ")
    words = [w for w in words if w]
    if not words:
        return 0
    line = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *stops[:-1].tolist()]
    stops = (stops - 1)[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts, stops)), np.uint64, len(stops))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        part = hashes[i:i + 4096].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def add_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, text_hash, bits`` with the fingerprint as a signed 64-bit integer."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle) for t in b.column("text")), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("text_hash"), pa.array(bits.view(np.int64))],
                                             ["doc_id", "text_hash", "bits"])

    rows = docs.select(F.col(key).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_hash"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, text_hash long, bits long")


def near_pairs(values: np.ndarray, level: int, ranges: list[np.ndarray], distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs of sorted distinct ``values`` that differ in few bits.

    ``ranges`` gives the pairs of trie nodes to start from, ``[a0, a1)`` with
    ``[b0, b1)``, each equal above bit ``level``. A node may be paired with
    itself; its pairs of different values then come once.
    """
    todo = [(level, *ranges, np.zeros(len(ranges[0]), np.int8))]
    while todo:
        level, a0, a1, b0, b1, off = todo.pop()
        if len(a0) > PAIRS:
            half = len(a0) // 2
            todo += [(level, *(x[:half] for x in (a0, a1, b0, b1, off))),
                     (level, *(x[half:] for x in (a0, a1, b0, b1, off)))]
            continue
        single = (a1 - a0 == 1) & (b1 - b0 == 1)  # two single values need no further walk
        i, j = a0[single], b0[single]
        near = (np.bitwise_count(values[i] ^ values[j]) <= distance) & (i != j)
        if near.any():
            yield i[near], j[near]
        a0, a1, b0, b1, off = (x[~single] for x in (a0, a1, b0, b1, off))
        if not len(a0):
            continue
        level -= 1
        am, bm = _middle(values, a0, a1, level), _middle(values, b0, b1, level)
        mixed = a0 != b0  # of a node paired with itself, the two mixed pairs of children are one
        parts = [(a0, am, b0, bm, off), (am, a1, bm, b1, off), (a0, am, bm, b1, off + 1),
                 tuple(x[mixed] for x in (am, a1, b0, bm, off + 1))]
        children = [np.concatenate(x) for x in zip(*parts)]
        keep = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= distance)
        if keep.any():
            todo.append((level, *(x[keep] for x in children)))


def _middle(values: np.ndarray, lo: np.ndarray, hi: np.ndarray, level: int) -> np.ndarray:
    """Where the ranges ``[lo, hi)``, equal above bit ``level``, turn from 0 to 1 at that bit."""
    shift = np.uint64(level)
    return np.clip(np.searchsorted(values, ((values[lo] >> shift) | np.uint64(1)) << shift), lo, hi)


def _link(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the sets of ``i`` and ``j`` in a forest in which every position points at its root."""
    while len(i):
        a, b = parent[i], parent[j]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up
        open_ = parent[i] != parent[j]
        i, j = i[open_], j[open_]


def near_links(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Edges ``a, b`` between different fingerprints ``bits`` that connect all within ``distance`` bits."""
    ship_package(distinct.sparkSession)
    starts = [64 * i // (distance + 1) for i in range(distance + 1)]
    first = 64 // (distance + 1)
    turned = F.array(*[F.struct(F.lit(i).alias("trie"), (F.shiftleft("bits", a).bitwiseOR(
        F.shiftrightunsigned("bits", 64 - a)) if a else F.col("bits")).alias("turned")) for i, a in enumerate(starts)])
    rows = distinct.select(F.explode(turned).alias("x")).select("x.*").withColumn(
        "branch", F.shiftrightunsigned("turned", 64 - first))
    # Bits by which a large branch is cut again, so that a sub-branch has about BRANCH values.
    cut = F.greatest(F.lit(0), F.ceil(F.log2(F.col("n") / BRANCH))).cast("int")
    sizes = saved(rows.groupBy("trie", "branch").agg(F.count("*").alias("n")).where("n > 1")
                  .withColumn("cut", cut), "branches")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    rows = rows.join(sizes.select("trie", "branch", "cut"), ["trie", "branch"])
    whole = rows.where("cut = 0").select(
        "trie", "turned", F.pmod("branch", F.lit(total // BRANCH + 1)).alias("part"),
        F.lit(-1).alias("own"), F.lit(-1).alias("low"), F.lit(-1).alias("high"))
    own = F.expr(f"cast(shiftrightunsigned(shiftleft(turned, {first}), 64 - cut) as int)")
    reach = F.filter(F.sequence(F.lit(0), F.expr("shiftleft(1, cut) - 1")),
                     lambda o: F.bit_count(o.bitwiseXOR(F.col("own"))) <= distance)
    pieces = (rows.where("cut > 0").withColumn("own", own).withColumn("other", F.explode(reach))
              .select("trie", "turned", F.col("branch").alias("part"), "own", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high")))

    def run(key: tuple, table: pa.Table) -> pa.Table:
        back, low, high = np.uint64(starts[key[0].as_py()]), key[2].as_py(), key[3].as_py()
        values = table.column("turned").to_numpy().view(np.uint64)
        order = np.argsort(values)
        values, own = values[order], table.column("own").to_numpy()[order]
        lead = values >> np.uint64(64 - first)
        if low != high:  # two sub-branches, whose values lie one after the other
            cut_at = int(own.searchsorted(high))
            ranges = [np.array([x]) for x in (0, cut_at, cut_at, len(values))]
        else:
            at = np.flatnonzero(np.r_[True, lead[1:] != lead[:-1], True])
            ranges = [at[:-1], at[1:], at[:-1], at[1:]]
        parent = np.arange(len(values))
        for i, j in near_pairs(values, 64 - first, ranges, distance) if ranges[0][0] < ranges[1][0] and ranges[2][0] < ranges[3][0] else ():
            _link(parent, i, j)
        linked = np.flatnonzero(parent != np.arange(len(values)))
        turn = lambda x: pa.array(((x >> back) | (x << (np.uint64(64) - back)) if back else x).view(np.int64))
        return pa.table({"a": turn(values[linked]), "b": turn(values[parent[linked]])})

    return whole.unionByName(pieces).groupBy("trie", "part", "low", "high").applyInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    distance: int = DISTANCE) -> DataFrame:
    """``doc_id, text_hash, bits, component, component_id`` for every row.

    ``component`` is the smallest fingerprint reachable over links, and
    ``component_id`` the smallest ``doc_id`` among its documents.
    """
    prints = saved(add_fingerprints(docs, key, text, shingle), "simhash")
    distinct = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("least")), "simhash-distinct")
    nodes = components(near_links(distinct, distance))
    joined = (distinct.join(nodes.withColumnRenamed("node", "bits"), "bits", "left")
              .withColumn("component", F.coalesce("component", "bits")))
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = saved(joined.drop("least").join(least, "component"), "simhash-components")
    return prints.join(ids, "bits")


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Per document: its fingerprint in hex and the component it belongs to."""
    return near_duplicates(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                         distance: int = DISTANCE) -> DataFrame:
    """One document of each component: that with the smallest ``key``, then the smallest text hash."""
    keep = (near_duplicates(docs, key, text, shingle, distance).groupBy("component")
            .agg(F.min(F.struct("doc_id", "text_hash")).alias("k"))
            .select(F.col("k.doc_id").alias("_kept_id"), F.col("k.text_hash").alias("_kept_text")))
    rows = docs.withColumn("_text", F.xxhash64(F.col(text)))
    same = F.col(key).eqNullSafe(F.col("_kept_id")) & (F.col("_text") == F.col("_kept_text"))
    return rows.join(keep, same, "left_semi").dropDuplicates([key, "_text"]).drop("_text")
