"""Find benchmark passages in documents by a prefix-filtered containment join.

Each benchmark item is cut into windows of consecutive words. A document can
only contain a window if it contains the window's rarest word, so that word is
the prefix the join needs; every other word of the documents is filtered out.
Word frequencies are counted over all documents. A joined pair must leave room
for the whole window inside the document (length and position bounds), and is
then verified word by word.

Defined cases: null and empty texts have no words and no hits; an item shorter
than a window is one window; items without words never occur; an item without an
id marks words but is not listed. Repeated documents give one row each. Only the
named columns are read, so extra columns never clash.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepforge.llm.store import broadcast_blocks, saved

WINDOW = 10
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Not a word; closes each document's words so that every document meets one row of the join.
END = "\n"


def words_of(text: Column) -> Column:
    """Words of a text with only A-Z lower-cased (plain lower() serves texts that are all ASCII)."""
    low = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))
    return F.coalesce(F.regexp_extract_all(low, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def item_windows(items: DataFrame, item_id: str, text: str, width: int) -> DataFrame:
    """Distinct windows with the ids of the items that hold them."""
    words = items.select(F.col(item_id).cast("string").alias("item"), words_of(F.col(text)).alias("words")) \
        .where(F.size("words") > 0)
    n = F.least(F.lit(width), F.size("words"))
    starts = F.sequence(F.lit(1), F.size("words") - n + 1)
    return (words.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, n))).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items")))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def word_frequencies(docs: DataFrame, text: str, vocabulary: DataFrame) -> DataFrame:
    """How often each word of ``vocabulary`` occurs in all documents."""
    words = docs.select(F.explode(words_of(F.col(text))).alias("word"))
    blocks = broadcast_blocks(vocabulary, F.octet_length("word") + 40, F.col("word"))
    return _union([words.join(b, "word") for b in blocks]).groupBy("word").agg(F.count("*").alias("n"))


def prefixed_windows(docs: DataFrame, windows: DataFrame, text: str) -> DataFrame:
    """Add each window's rarest word and where it stands in the window."""
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    counts = word_frequencies(docs, text, vocabulary)
    order = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "word")
    return (windows.select("window", "items", F.posexplode("window").alias("at", "word"))
            .join(counts, "word", "left").groupBy("window")
            .agg(F.min(order).alias("rarest"), F.first("items").alias("items"))
            .select(F.col("rarest.word").alias("word"), F.col("rarest.at").alias("at"), "window", "items"))


def find_windows(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text", width: int = WINDOW) -> DataFrame:
    """Per document: its words, the spans of words inside benchmark windows, and the items found.

    Returns ``doc_id, text_hash, n_words, spans, items``; ``spans`` holds the
    distinct ``(start, length)`` of every window that occurs, sorted.
    """
    windows = saved(item_windows(items, item_id, item_text, width), "item-windows")
    prefixed = saved(prefixed_windows(docs, windows, text), "prefixed-windows")
    rows = docs.select(F.col(key).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_hash"),
                       words_of(F.col(text)).alias("words"))
    tokens = rows.select("doc_id", "text_hash", "words",
                         F.posexplode(F.concat("words", F.array(F.lit(END)))).alias("pos", "word"))
    size = F.lit(80) + F.octet_length(F.concat_ws(" ", "window")) * 2 + F.octet_length(F.concat_ws(" ", "items")) * 2
    blocks = broadcast_blocks(prefixed, size, F.col("word"))
    end = docs.sparkSession.range(1).select(
        F.lit(END).alias("word"), F.lit(0).alias("at"), F.lit(None).cast("array<string>").alias("window"),
        F.lit(None).cast("array<string>").alias("items"))
    blocks[0] = F.broadcast(blocks[0].unionByName(end))
    start = F.col("pos") - F.col("at")
    n = F.size("window")
    held = (start >= 0) & (start + n <= F.size("words")) & (F.slice("words", F.greatest(start, F.lit(0)) + 1, n) == F.col("window"))
    found = _union([tokens.join(b, "word").where(F.col("window").isNull() | held)
                    .select("doc_id", "text_hash", F.size("words").alias("n_words"), "items",
                            F.when(F.col("window").isNull(), 1).alias("end"),
                            F.when(F.col("window").isNotNull(), F.struct(start.alias("start"), n.alias("length"))).alias("span"))
                    for b in blocks])
    return (found.groupBy("doc_id", "text_hash")
            .agg(F.max("n_words").alias("n_words"), F.count("end").alias("rows"),
                 F.array_sort(F.collect_set("span")).alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).drop("row", "rows"))


def covered_words(spans: Column) -> Column:
    """Number of words inside the union of sorted spans."""
    zero = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("upto"))

    def add(state: Column, span: Column) -> Column:
        stop = (span["start"] + span["length"]).cast("long")
        fresh = F.greatest(stop - F.greatest(span["start"].cast("long"), state["upto"]), F.lit(0).cast("long"))
        return F.struct((state["words"] + fresh).alias("words"), F.greatest(stop, state["upto"]).alias("upto"))

    return F.aggregate(spans, zero, add)["words"]


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the benchmark items found."""
    return find_windows(docs, items).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), covered_words(F.col("spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"), "items", "spans")


def drop_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs."""
    hit = (find_windows(docs, items, key, text).where(F.size("spans") > 0)
           .select(F.col("doc_id").alias("_hit_id"), F.col("text_hash").alias("_hit_text")).distinct())
    same = F.col("_hit_id").eqNullSafe(docs[key]) & (F.col("_hit_text") == F.xxhash64(docs[text]))
    return docs.join(hit, same, "left_anti")
