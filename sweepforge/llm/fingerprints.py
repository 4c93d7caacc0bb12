"""Document fingerprints that subtract: invertible Bloom lookup sketches of paragraphs.

A text is the set of its paragraph digests. Paragraphs are lines, and long lines
are cut further where their content says so: at the end of a sentence, or where
there is none, after two equal characters in a row. An edit therefore changes
only the paragraphs near it. The k-th repeat of a paragraph is an element of its
own. The sketch hashes every digest into one cell of each of
three rows. A cell keeps the count, the XOR of its digests and the XOR of their
checks. Subtracting two sketches cancels the paragraphs both versions share.
Peeling then takes a cell that holds one digest, removes it from its other
cells, and repeats until every differing paragraph is recovered. When cells are
left over, the sketch was too small, and a larger one is built.

The fingerprint is a small sketch of fixed size, enough for versions that differ
in a few paragraphs. Texts are compared by their fingerprints first, and by
larger sketches of all their digests only where those do not suffice. For these,
digests are first sorted and dealt once into small groups of neighbouring values, one sketch a
group, so the work on a text grows with its length even if nearly all of it differs.

Everything is a Column expression. Defined cases: a null text is the empty text,
which has one empty paragraph; equal texts have equal fingerprints and likeness 1.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sweepforge.llm.store import saved

#: Cells of a published fingerprint, in three rows.
CELLS = 12
#: Digests of both versions together that one group is meant to hold.
GROUP = 8
#: Cells for each digest in a group's first sketch, and further cells in each row.
SPARE, MARGIN = 1.5, 2
#: Each retry doubles the cells and hashes anew; after this many the recovery is given up as NULL.
RETRIES = 16
#: Lines of more characters than this are cut, into pieces of half as many to about four times as many.
LINE = 64
PIECE = (rf"(?s).{{1,{LINE}}}+\z|.{{{LINE // 2},{4 * LINE}}}?[.!?…。！？]+"
         rf"|.{{{LINE // 2},{4 * LINE}}}?(.)\1|.{{1,{4 * LINE}}}")
#: Text bytes in one range of neighbouring documents.
RANGE_BYTES = 8 << 20


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's paragraphs; repeats of a paragraph get digests of their own."""
    pieces = F.flatten(F.transform(F.split(text, "\n"), lambda line: F.when(
        F.char_length(line) > LINE, F.regexp_extract_all(line, F.lit(PIECE), F.lit(0))).otherwise(F.array(line))))
    plain = F.array_sort(F.transform(pieces, lambda p: F.xxhash64(p)))

    def numbered(hashes: Column) -> Column:
        def one(h: Column, i: Column) -> Column:
            nth = i + 1 - F.array_position(hashes, h)
            return F.when(nth == 0, h).otherwise(F.xxhash64(h, nth))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), hashes).otherwise(F.transform(hashes, one))

    return _let(plain, numbered)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _keys(digests: Column, width: Column, seed: Column) -> Column:
    """Each digest with its check and its cell in each of the three rows of a sketch."""
    return F.transform(digests, lambda d: F.struct(
        d.alias("d"), F.xxhash64(d, F.lit("check")).alias("check"),
        F.array(*[F.pmod(F.xxhash64(d, seed + r), width).cast("int") for r in range(3)]).alias("slots")))


def _cell(n: Column, d: Column, check: Column) -> Column:
    return F.struct(n.alias("n"), d.alias("d"), check.alias("check"))


def sketch(digests: Column, width: Column, seed: Column) -> Column:
    """Three rows of ``width`` cells ``(n, d, check)`` each."""
    zero = _cell(F.lit(0), F.lit(0).cast("long"), F.lit(0).cast("long"))

    def cell(keys: Column, row: Column, at: Column) -> Column:
        return F.aggregate(keys, zero, lambda c, k: F.when(k["slots"][row] == at, _cell(
            c["n"] + 1, c["d"].bitwiseXOR(k["d"]), c["check"].bitwiseXOR(k["check"]))).otherwise(c))

    return _let(_keys(digests, width, seed), lambda keys: F.transform(F.sequence(F.lit(0), F.lit(2)), lambda row: F.transform(
        F.sequence(F.lit(0), width - 1), lambda at: cell(keys, row, at))))


def _subtract(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda v, w: F.zip_with(v, w, lambda x, y: _cell(
        x["n"] - y["n"], x["d"].bitwiseXOR(y["d"]), x["check"].bitwiseXOR(y["check"]))))


def _peel(cells: Column, width: Column, seed: Column) -> Column:
    """``(cells, only_a, only_b)`` once no cell with a single digest is left."""
    start = F.struct(cells.alias("cells"), F.lit(0).alias("only_a"), F.lit(0).alias("only_b"), F.lit(True).alias("live"))

    def single(c: Column) -> Column:
        return (F.abs(c["n"]) == 1) & (c["check"] == F.xxhash64(c["d"], F.lit("check")))

    def remove(found: Column, state: Column) -> Column:
        def less(c: Column, row: Column, at: Column) -> Column:
            return F.aggregate(found, c, lambda left, k: F.when(k["key"]["slots"][row] == at, _cell(
                left["n"] - k["n"], left["d"].bitwiseXOR(k["key"]["d"]),
                left["check"].bitwiseXOR(k["key"]["check"]))).otherwise(left))
        a = F.size(F.filter(found, lambda k: k["n"] == 1))
        left = F.transform(state["cells"], lambda cs, row: F.transform(cs, lambda c, at: less(c, row, at)))
        return F.struct(left.alias("cells"), (state["only_a"] + a).alias("only_a"),
                        (state["only_b"] + F.size(found) - a).alias("only_b"), (F.size(found) > 0).alias("live"))

    def step(state: Column, _: Column) -> Column:
        alone = F.array_distinct(F.filter(F.flatten(state["cells"]), single))
        found = _let(alone, lambda cs: F.zip_with(cs, _keys(F.transform(cs, lambda c: c["d"]), width, seed),
                                                  lambda c, key: F.struct(c["n"].alias("n"), key.alias("key"))))
        return F.when(state["live"], _let(found, lambda f: remove(f, state))).otherwise(state)

    # Every live step recovers a digest, and no more digests than cells can be recovered.
    return F.aggregate(F.sequence(F.lit(0), width * 3), start, step)


def _unknown() -> Column:
    return F.struct(F.lit(None).cast("int").alias("only_a"), F.lit(None).cast("int").alias("only_b"))


def _recovered(a: Column, b: Column, width: Column, seed: Column) -> Column:
    """Numbers of digests only in sketch ``a`` and only in ``b``, or NULLs if peeling leaves cells over."""
    return _let(_peel(_subtract(a, b), width, seed), lambda p: F.when(
        F.exists(F.flatten(p["cells"]), lambda c: (c["n"] != 0) | (c["d"] != 0)), _unknown()).otherwise(
        F.struct(p["only_a"].alias("only_a"), p["only_b"].alias("only_b"))))


def _differing(a: Column, b: Column) -> Column:
    """Numbers of digests only in ``a`` and only in ``b``, recovered by peeling.

    The first sketch is wide enough for most pairs that share nothing.
    """
    def attempt(state: Column, retry: Column) -> Column:
        width = F.floor(((F.size(a) + F.size(b)) * SPARE / 3 + MARGIN) * F.pow(F.lit(2.0), retry)).cast("int")
        return F.when(state["only_a"].isNotNull(), state).otherwise(_let(
            F.struct(width.alias("width"), (retry * 3).alias("seed")), lambda x: _recovered(
                sketch(a, x["width"], x["seed"]), sketch(b, x["width"], x["seed"]), x["width"], x["seed"])))

    return F.aggregate(F.sequence(F.lit(0), F.lit(RETRIES)), _unknown(), attempt)


def _dealt(digests: Column, groups: Column) -> Column:
    """Digests in ascending order, and how many come before each of ``groups`` equal ranges of values (and the end)."""
    ids = F.transform(digests, lambda d: F.least(F.floor((d / 2.0 ** 64 + 0.5) * groups).cast("int"), groups - 1) * 2 + 1)
    # Ids are odd. An even marker for each range sorts before them; it comes after all smaller ids and markers.
    marked = F.sort_array(F.concat(ids, F.transform(F.sequence(F.lit(0), groups), lambda g: g * 2)))
    before = F.transform(marked, lambda x, i: F.when(x % 2 == 0, i - F.shiftright(x, 1)))
    starts = F.filter(before, lambda n: n.isNotNull())
    return F.struct(F.sort_array(digests).alias("digests"), starts.alias("starts"))


def likeness(a: Column, b: Column, cells_a: Column, cells_b: Column) -> Column:
    """Shared paragraphs over all paragraphs of two digest sets (0 to 1), from their subtracted sketches.

    ``cells_a`` and ``cells_b`` are the sets' fixed sketches, which are tried first.
    """
    groups = F.ceil((F.size(a) + F.size(b)) / GROUP).cast("int")
    zero = F.struct(F.lit(0).alias("only_a"), F.lit(0).alias("only_b"))

    def add_up(dealt: Column) -> Column:
        def part(g: Column) -> Column:
            mine = lambda x: F.slice(x["digests"], x["starts"][g] + 1, x["starts"][g + 1] - x["starts"][g])
            return _let(F.struct(mine(dealt["a"]).alias("a"), mine(dealt["b"]).alias("b")), lambda x: _differing(x["a"], x["b"]))

        return F.aggregate(F.transform(F.sequence(F.lit(0), groups - 1), part), zero, lambda t, p: F.struct(
            (t["only_a"] + p["only_a"]).alias("only_a"), (t["only_b"] + p["only_b"]).alias("only_b")))

    total = _let(F.struct(_dealt(a, groups).alias("a"), _dealt(b, groups).alias("b")), add_up)
    stored = _recovered(cells_a, cells_b, F.lit(CELLS // 3), F.lit(0))
    counts = _let(stored, lambda s: F.when(s["only_a"].isNotNull(), s).otherwise(total))
    return _let(counts, lambda t: (F.size(a) - t["only_a"]) / (F.size(a) + t["only_b"]))


def fixed_sketch(digests: Column) -> Column:
    """The sketch that a fingerprint holds."""
    return sketch(digests, F.lit(CELLS // 3), F.lit(0))


def fingerprint(cells: Column) -> Column:
    """A fixed sketch as text: count, XOR of digests and XOR of checks of each cell in hex."""
    return F.array_join(F.transform(F.flatten(cells), lambda c: F.concat_ws(
        ".", F.hex(c["n"]), F.lower(F.hex(c["d"])), F.lower(F.hex(c["check"])))), "-")


def with_next(docs: DataFrame, columns: list[str], key: str = "doc_id", text: str = "text",
              derive: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Add ``next``, a struct of the ``columns`` of the document that follows in descending ``key`` order.

    ``derive`` adds columns to the documents, once for each, before they are put in order.
    The first document follows the last. Equal keys are ordered by a hash of
    the text, and null keys come last. Documents are dealt into ranges of
    neighbouring keys; each range also gets the first document of the range
    that follows, so no range has to see another and the text moves once.
    """
    order_key, tie = F.coalesce(F.col(key).cast("double"), F.lit(float("-inf"))), F.xxhash64(F.col(text))
    rows = docs.withColumns({"order_key": order_key, "tie": tie})
    n, total, least = docs.agg(F.count("*"), F.sum(F.octet_length(text)), F.min(order_key)).first()
    if not n:
        none = derive(docs)
        return none.withColumn("next", F.lit(None).cast(none.select(F.struct(*columns)).schema[0].dataType))
    parts = int((total or 0) // RANGE_BYTES) + 1
    cuts = rows.agg(F.percentile_approx("order_key", [i / parts for i in range(1, parts)], max(10_000, 20 * parts))).first()[0] if parts > 1 else []
    splits = [float("-inf"), *sorted({c for c in cuts if c > least}), float("inf")]
    ranged = (Bucketizer(splits=splits, inputCol="order_key", outputCol="range").transform(rows)
              if len(splits) > 2 else rows.withColumn("range", F.lit(0.0)))
    firsts = saved(ranged.groupBy("range").agg(F.max(F.struct(key, "tie")).alias("first")), "range-firsts")
    above = Window.orderBy("range")
    # A range's first document also closes the next higher range; the very first closes the lowest.
    heads = firsts.select(F.col("first")[key].alias("head_key"), F.col("first.tie").alias("head_tie"),
                          F.coalesce(F.lead("range").over(above), F.min("range").over(Window.partitionBy())).alias("closes"))
    closing = (ranged.join(F.broadcast(heads), F.col(key).eqNullSafe(F.col("head_key")) & (F.col("tie") == F.col("head_tie")))
               .withColumn("range", F.col("closes")).drop("head_key", "head_tie", "closes"))
    both = derive(ranged.withColumn("head", F.lit(0)).unionByName(closing.withColumn("head", F.lit(1))))
    down = Window.partitionBy("range").orderBy("head", F.col(key).desc_nulls_last(), F.col("tie").desc())
    return (both.withColumn("next", F.lead(F.struct(*columns)).over(down)).where("head = 0")
            .drop("head", "range", "order_key", "tie"))


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare it with that and with its neighbour.

    The edited text replaces the second half of a document by the start of the
    document that follows in descending id order.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sketched = lambda d: (d.withColumn("digests", paragraph_digests(F.col("text")))
                          .withColumn("cells", fixed_sketch(F.col("digests"))))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    paired = (with_next(rows, ["text", "digests", "cells"], derive=sketched).withColumn("n_chars", F.char_length("text"))
              .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars") - half),
                                             F.substring("next.text", F.lit(1), half)))
              .withColumn("edited_digests", paragraph_digests(F.col("edited")))
              .withColumn("edited_cells", fixed_sketch(F.col("edited_digests"))))
    return paired.select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("cells")).alias("fingerprint"),
        fingerprint(F.col("edited_cells")).alias("edited_fingerprint"),
        likeness(F.col("digests"), F.col("edited_digests"), F.col("cells"), F.col("edited_cells")).alias("near_edited"),
        likeness(F.col("digests"), F.col("next.digests"), F.col("cells"), F.col("next.cells")).alias("near_next"))
