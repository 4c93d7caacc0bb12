"""Mix the sources of a corpus to target weights by nested hash thresholds.

Every document has a fixed 63-bit hash. Of each source, the documents whose
hash lies below the source's threshold are taken. The threshold comes from
histograms: words are summed by source and hash bucket, the bucket in which the
budget runs out is found, and only that bucket is split further. Nothing is
sorted, and a larger budget always takes a superset of what a smaller one takes.

Defined cases: a null text has no words; a null source is a source of its own,
ordered last; an empty table gives an empty plan. Rows equal in key and text
share a hash and are taken or left together. Columns are addressed by name and
extra columns are carried along untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sweepforge.llm.store import saved

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
#: Each refinement splits one bucket into 2**BITS; LEVELS refinements leave 36 bits resolved.
BITS, LEVELS = 12, 3


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def document_hash(key: Column, text: Column) -> Column:
    """A uniform 63-bit hash, equal on every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), key, text), 1)


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text",
            source: str = "source") -> DataFrame:
    """One narrow row per document: key, source, size in words and hash."""
    return docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"),
                       word_count(F.col(text)).alias("size"),
                       document_hash(F.col(key), F.col(text)).alias("hash"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take per source, from a table ``source, source_size``.

    Sources in code-point order get the weights in turn. Their shares add up to
    all words. A source stops at ``max_repeats`` times its size, and the others
    share the excess by weight: every target is ``min(cap, level * weight)`` for
    the one level at which the targets use up the total.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_cap = Window.orderBy("ratio", "position")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (sizes.withColumn("position", F.row_number().over(ordered) - 1)
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                 (F.col("position") % len(weights) + 1).cast("int")))
              .withColumn("cap", F.col("source_size") * float(max_repeats))
              .withColumn("ratio", F.col("cap") / F.col("weight")))
    # The level if exactly the sources with a smaller ratio are capped.
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levelled = ranked.withColumn("own_level", level)
    fits = F.min(F.when(F.col("own_level") <= F.col("ratio"), F.struct("ratio", "position", "own_level")))
    return (levelled.withColumn("level", fits.over(everything)["own_level"])
            .select("source", "source_size",
                    F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def mix_thresholds(measured: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: size, target, whole repeats, and the hash below which one more copy is taken."""
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = saved(source_targets(sizes, weights, max_repeats)
                  .withColumn("repeats", whole.cast("long"))
                  .withColumn("left", F.col("target") - F.col("repeats") * F.col("source_size"))
                  .withColumn("prefix", F.lit(0).cast("long")), "mix-targets")
    for level in range(1, LEVELS + 1):
        shift = 63 - BITS * level
        slot = F.shiftrightunsigned("hash", shift)
        inside = (measured.withColumnRenamed("source", "of").join(
            state.where("left > 0").select("source", "prefix"),
            F.col("of").eqNullSafe(F.col("source"))
            & (F.shiftrightunsigned("hash", shift + BITS) == F.col("prefix")))
            .groupBy("source", slot.alias("slot")).agg(F.sum("size").alias("words")))
        running = Window.partitionBy("source").orderBy("slot")
        edge = (inside.withColumn("upto", F.sum("words").over(running))
                .join(state.select(F.col("source").alias("of"), "left"),
                      F.col("of").eqNullSafe(F.col("source")))
                .groupBy("source")
                .agg(F.min(F.when(F.col("upto") >= F.col("left"), F.struct("slot", "upto", "words"))).alias("edge"),
                     F.max("slot").alias("last"), F.max("upto").alias("all")))
        edge = edge.select(F.col("source").alias("of"), F.coalesce("edge.slot", "last").alias("slot"),
                           F.coalesce(F.col("edge.upto") - F.col("edge.words"), F.lit(0)).alias("taken"),
                           F.coalesce("edge.words", "all").alias("words"))
        state = (state.drop("words").join(edge, F.col("of").eqNullSafe(F.col("source")), "left")
                 .withColumn("prefix", F.coalesce("slot", F.shiftleft("prefix", BITS)))
                 .withColumn("left", F.col("left") - F.coalesce("taken", F.lit(0)))
                 .drop("of", "slot", "taken"))
        state = saved(state, f"mix-level-{level}")
    # The last bucket is taken too if that comes nearer to the target.
    upper = F.col("prefix") + F.when((F.col("left") > 0) & (F.col("left") * 2 >= F.col("words")), 1).otherwise(0)
    return state.select("source", "source_size", "target", "repeats",
                        F.shiftleft(upper, 63 - BITS * LEVELS).alias("threshold"))


def with_copies(measured: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows that have ``source`` and ``hash``."""
    t = thresholds.withColumnRenamed("source", "of")
    return (measured.join(t, F.col("of").eqNullSafe(F.col("source")))
            .withColumn("copies", F.col("repeats") + (F.col("hash") < F.col("threshold")).cast("long"))
            .drop("of", "repeats", "threshold"))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it."""
    thresholds = mix_thresholds(saved(measure(docs, key, text, source), "mix-sizes"), weights, max_repeats)
    row = docs.select(F.struct(*docs.columns).alias("row"), F.col(source).alias("source"),
                      document_hash(F.col(key), F.col(text)).alias("hash"))
    return (with_copies(row, thresholds).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*"))


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document its size, its source's size and target, and the words the mix takes of it."""
    measured = saved(measure(docs), "mix-sizes")
    return with_copies(measured, mix_thresholds(measured)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "source", "copies")
