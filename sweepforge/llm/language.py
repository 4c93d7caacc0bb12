"""Language identification that weighs several kinds of evidence by Bayes' rule.

For each language, the log posterior adds up

* the likelihood of the text under a byte-trigram model,
* the likelihood of the declared language (the markup's ``lang``),
* the likelihood of the address suffix, and
* the prior of the host, smoothed towards its suffix and that towards all rows.

The last three are tables counted by grouped aggregation over all rows, with the
language that the text alone suggests. One more class, ``und``, stands for text
in none of the languages: a trigram there is about as likely as in a text that
fits no model. Neighbouring trigrams depend on each other, so long texts count
as EVIDENCE trigrams.

Defined cases: null, empty and very short texts give the text no say, and the
other evidence decides; a null or unseen declaration, suffix or host is evidence
for nothing. Rows keep their columns; results are added under the given names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepforge.llm.sampling import sample_by_label
from sweepforge.llm.store import saved
from sweepforge.session import ship_package

UNKNOWN = "und"
SLOTS = 1 << 16
#: Labelled texts per language that the text model is fitted on.
PER_LANGUAGE = 600
EVIDENCE = 200
#: Log likelihood per trigram by which a text has to fall below a model's own texts to fit none.
MISFIT = 3.0
#: Pseudo-counts with which a host leans on its suffix, and a suffix on all rows.
LEAN = 20.0


def _trigrams(text: bytes) -> np.ndarray:
    """Slots of the byte trigrams of a text in lower-case ASCII, digits left out."""
    b = np.frombuffer(b" " + b" ".join(text.lower().translate(None, b"0123456789").split()) + b" ", np.uint8).astype(np.uint32)
    return ((b[:-2] * 0x1F3D5B + b[1:-1] * 0x2545F + b[2:] * 0x9E5) * np.uint32(2654435761)) >> np.uint32(16)


def fit_text_model(labelled: DataFrame, text: str, language: str, key: str, per_language: int = PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages and their log probabilities of every trigram slot; the last row is ``und``."""
    known = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(language, key, text)
    rows = sample_by_label(known, language, F.col(key), per_language).select(language, text).collect()
    names = sorted({r[0] for r in rows})
    counts = np.full((len(names), SLOTS), 0.02)
    for lang, body in rows:
        slots = _trigrams(body.encode())  # a long text teaches no more than EVIDENCE trigrams either
        counts[names.index(lang)] += np.bincount(slots, minlength=SLOTS) * min(1.0, EVIDENCE / max(1, len(slots)))
    logs = np.log(counts / counts.sum(1, keepdims=True))
    usual = (counts / counts.sum(1, keepdims=True) * logs).sum(1)
    none = np.full((1, SLOTS), (usual.min() if names else 0.0) - MISFIT)
    return [*names, UNKNOWN], np.concatenate([logs, none]).astype(np.float32)


def add_text_evidence(rows: DataFrame, text: str, model: tuple[list[str], np.ndarray], keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``text_logs``, the text's log likelihood for each language."""
    ship_package(rows.sparkSession)
    names, table = model
    shared = rows.sparkSession.sparkContext.broadcast(np.ascontiguousarray(table.T))

    def logs(text: str | None) -> list[float]:
        slots = _trigrams((text or "").encode())
        if len(slots) < 3:
            return [0.0] * len(names)
        total = np.zeros(len(names))
        for i in range(0, len(slots), 1 << 16):
            total += shared.value[slots[i:i + (1 << 16)]].sum(0, dtype=np.float64)
        return (total * min(1.0, EVIDENCE / len(slots))).tolist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = pa.array([logs(t.as_py()) for t in b.column("_text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in keep), found], [*keep, "text_logs"])

    chosen = rows.select(*keep, F.col(text).alias("_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[:-1])
    return chosen.mapInArrow(run, f"{fields + ', ' if fields else ''}text_logs array<double>")


def _best(logs: Column, names: list[str]) -> Column:
    return F.element_at(F.array(*map(F.lit, names)), F.array_position(logs, F.array_max(logs)).cast("int"))


def _counts(column: str, names: list[str]) -> Column:
    return F.array(*[F.count(F.when(F.col(column) == n, 1)).cast("double") for n in names])


def fuse(evidence: DataFrame, names: list[str]) -> DataFrame:
    """Add ``language`` and ``confidence`` to rows with ``text_logs``, ``declared``, ``suffix`` and ``host``."""
    rows = evidence.withColumn("_guess", F.when(F.array_max("text_logs") != F.array_min("text_logs"), _best(F.col("text_logs"), names)))
    known = rows.where(F.col("_guess").isNotNull())
    every = known.agg(_counts("_guess", names).alias("n")).first()["n"]
    share = F.array(*[F.lit((n + 1.0) / (sum(every) + len(names))) for n in every])
    total = lambda n: F.aggregate(n, F.lit(0.0), lambda a, x: a + x)
    lean = lambda n, towards: F.zip_with(n, towards, lambda x, p: (x + p * LEAN) / (total(n) + LEAN))
    hosts = known.groupBy("suffix", "host").agg(_counts("_guess", names).alias("n"))
    suffixes = known.groupBy("suffix").agg(_counts("_guess", names).alias("n"))
    suffixes = saved(suffixes.select(F.col("suffix").alias("_suffix"), lean(F.col("n"), share).alias("_suffix_prior")), "suffix-priors")
    hosts = saved(hosts.join(suffixes, F.col("suffix").eqNullSafe(F.col("_suffix"))).where("host is not null").select(
        F.col("suffix").alias("_of"), F.col("host").alias("_host"), lean(F.col("n"), F.col("_suffix_prior")).alias("_host_prior")), "host-priors")
    # What is declared, given the language: counts by declaration over counts by language.
    declared = saved(known.where("declared is not null").groupBy("declared").agg(_counts("_guess", names).alias("n")).select(
        F.col("declared").alias("_declared"), F.zip_with("n", F.array(*map(F.lit, every)), lambda x, n: F.log((x + 0.5) / (n + 5.0))).alias("_declared_logs")), "declared")
    fused = (rows.join(suffixes, F.col("suffix").eqNullSafe(F.col("_suffix")), "left")
             .join(hosts, F.col("suffix").eqNullSafe(F.col("_of")) & (F.col("host") == F.col("_host")), "left")
             .join(declared, F.col("declared") == F.col("_declared"), "left"))
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    # A host's prior already leans on its suffix, so the suffix speaks for itself only without a host.
    prior = F.transform(F.coalesce("_host_prior", "_suffix_prior", share), lambda p: F.log(p))
    logs = add(add(F.col("text_logs"), prior), F.coalesce("_declared_logs", F.array(*[F.lit(0.0)] * len(names))))
    weight = F.aggregate(F.col("_logs"), F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max("_logs")))
    return (fused.withColumn("_logs", logs).withColumn("language", _best(F.col("_logs"), names))
            .withColumn("confidence", 1 / weight)
            .drop("_guess", "_suffix", "_suffix_prior", "_of", "_host", "_host_prior", "_declared", "_declared_logs", "_logs"))


def identify_pages(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Language of web pages from their text, markup and address; the text model learns from ``labelled``."""
    model = fit_text_model(labelled, "text", "lang", "doc_id")
    body = F.regexp_replace("html", r"(?is)<(script|style|title)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")
    host = F.lower(F.regexp_extract("url", r"://([^/?#:]+)", 1))
    rows = pages.select("page_id", "url", body.alias("body"), F.nullif(host, F.lit("")).alias("host"),
                        F.nullif(F.regexp_extract(host, r"([^.]+)$", 1), F.lit("")).alias("suffix"),
                        F.nullif(F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1)), F.lit("")).alias("declared"))
    evidence = saved(add_text_evidence(rows, "body", model, ["page_id", "url", "host", "suffix", "declared"]), "language-evidence")
    return fuse(evidence, model[0]).select("page_id", "url", "language", F.round("confidence", 6).alias("confidence"), "declared", "host")


def keep_known_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", declared: str = "lang", host: str = "source") -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages that ``docs`` declares.

    A declaration is evidence here, and a source takes the place of a host.
    """
    model = fit_text_model(docs, text, declared, key)
    rows = docs.select(F.col(key).alias("_id"), F.xxhash64(F.col(text)).alias("_hash"), F.col(text).alias("body"),
                       F.col(declared).alias("declared"), F.col(host).cast("string").alias("host"), F.lit(None).cast("string").alias("suffix"))
    evidence = saved(add_text_evidence(rows, "body", model, ["_id", "_hash", "host", "suffix", "declared"]), "language-evidence")
    rejected = fuse(evidence, model[0]).where(F.col("language") == UNKNOWN).select("_id", "_hash").distinct()
    same = F.col(key).eqNullSafe(F.col("_id")) & (F.xxhash64(F.col(text)) == F.col("_hash"))
    return docs.join(rejected, same, "left_anti")
