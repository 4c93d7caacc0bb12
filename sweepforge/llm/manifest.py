"""Merkle manifest of a dataset: one root digest for all rows, and a proof for each row.

Every row is a leaf. The leaves of a group (a source, say) form a tree in which three
neighbours become one node; the groups' roots form a tree of the same kind. A node is
labelled with the interval of leaf ranks it covers, so containment tells ancestors and
what a parent covers beyond a node tells that node's siblings: nothing is walked.

Leaves are ranked by a range partitioning and handled in blocks of 729, the intervals of
the nodes six levels up. A block's top is a leaf of the next, 729 times smaller table.
Going back down, a containment join by (group, interval six levels up) attaches to each
block what lies above it. No task ever holds more than a block.

Defined cases: null fields count as ``-``, so null and empty text differ; a null group is a
group of its own, the first; rows that repeat are leaves of their own side by side; a table of
one row has its leaf as root and an empty proof; an empty table gives no rows. Other
columns of the table are not looked at.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sweepforge.llm.store import saved

#: Children of a node, and levels that are handled at once.
FAN, BAND = 3, 6
BLOCK = FAN ** BAND


def sha256(text: Column) -> Column:
    """Lower-case hex digest of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row's fields, each with its byte length in front, so that no two rows read alike."""
    texts = [f.cast("string") for f in fields]
    return sha256(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def ranked(leaves: DataFrame) -> DataFrame:
    """Add ``at``, the rank (from 0) within ``tree`` by ``key`` and digest, and ``size``, the tree's leaves.

    Rows are range-partitioned and sorted, so a rank is a row's place in its partition plus
    what the partitions before hold of the same tree. One large tree spreads over many partitions.
    """
    order = ["tree", "key", "digest"]
    placed = saved(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id())
                   .withColumn("_part", F.spark_partition_id()), "manifest-leaves")
    runs = placed.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    runs = runs.select(F.col("tree").alias("_tree"), F.col("_part").alias("_in"), F.sum("_n").over(tree).alias("size"),
                       (F.sum("_n").over(tree.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_shift"))
    return (placed.join(runs, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("_part") == F.col("_in")))
            .withColumn("at", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_tree", "_in", "_shift"))


def _parents(nodes: Column) -> Column:
    """Digests one level up: each covers three neighbours, the last what is left."""
    last = F.floor((F.size(nodes) - 1) / FAN).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: sha256(F.array_join(F.slice(nodes, i * FAN + 1, FAN), "")))


def _levels(leaves: Column, height: Column) -> Column:
    """The digests of a block by level, from its leaves up to ``height``."""
    steps = F.slice(F.array(*[F.lit(i) for i in range(BAND)]), 1, height)
    return F.aggregate(steps, F.array(leaves).cast("array<array<string>>"),
                       lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))


def _siblings(levels: Column, leaf: Column, height: Column) -> Column:
    """For each level below the top: digests that the leaf's ancestor there has to its left and right.

    The parent's interval without the ancestor's own is what the siblings cover.
    """
    def at_level(width: Column, level: Column) -> Column:
        own = F.floor(leaf / width).cast("int")
        parent = own - own % FAN
        nodes = F.element_at(levels, level + 1)
        return F.struct(F.array_join(F.slice(nodes, parent + 1, own - parent), "").alias("left"),
                        F.array_join(F.slice(nodes, own + 2, parent + FAN - 1 - own), "").alias("right"))

    widths = F.slice(F.array(*[F.lit(FAN ** i) for i in range(BAND)]), 1, height)
    return F.transform(widths, at_level)


def _prove(nodes: DataFrame, most: int, beyond: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows ``tree, at, digest, row, roots, path`` for nodes ``tree, size, at, digest, row``.

    ``most`` is the size of the largest tree. ``beyond`` takes the roots of all trees (``tree,
    digest``) and returns ``tree, roots, path``: what lies above them.
    """
    block = F.floor(F.col("at") / BLOCK)
    blocks = saved(nodes.groupBy("tree", "size", block.alias("block")).agg(F.sort_array(F.collect_list(F.struct("at", "digest", "row"))).alias("nodes")), "manifest-blocks")
    # A tree that fits one block ends as soon as one node is left; other blocks rise the full band.
    powers = F.array(*[F.lit(FAN ** i) for i in range(BAND)])
    height = F.size(F.filter(powers, lambda p: p < F.col("size")))
    levels = _levels(F.col("nodes.digest"), height)
    tops = (blocks.withColumn("digest", F.element_at(F.element_at(levels, -1), 1))
            .select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("at"), "digest", F.lit(None).cast("int").alias("row")))
    above = _prove(tops, -(-most // BLOCK), beyond) if most > BLOCK else beyond(tops).withColumn("at", F.lit(0).cast("long"))
    above = above.select(F.col("tree").alias("_tree"), F.col("at").alias("_block"), "roots", F.col("path").alias("above"))

    # The one-element array holds the levels, so that they are computed once for a block, not for each leaf.
    proofs = F.flatten(F.transform(F.array(levels), lambda known: F.transform(
        "nodes", lambda node: F.struct(node["at"].alias("at"), node["digest"].alias("digest"), node["row"].alias("row"),
                                       _siblings(known, node["at"] % BLOCK, height).alias("below")))))
    return (blocks.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block")))
            .select("tree", "roots", "above", F.explode(proofs).alias("leaf"))
            .select("tree", "leaf.at", "leaf.digest", "leaf.row", "roots", F.concat("leaf.below", "above").alias("path")))


def _largest(nodes: DataFrame) -> int:
    return nodes.agg(F.max("size")).first()[0] or 0


def prove(leaves: DataFrame) -> DataFrame:
    """Proofs for all leaves ``tree, key, digest, row`` (``row`` is any value to keep with a leaf).

    Returns ``tree, digest, row, roots, path``: the roots of the leaf's tree and of the whole
    dataset, and for each level from the leaf up the sibling digests on its ``left`` and ``right``.
    """
    def dataset_root(root: DataFrame) -> DataFrame:
        return root.select("tree", F.array("digest").alias("roots"), F.array().cast("array<struct<left:string,right:string>>").alias("path"))

    def tree_roots(tops: DataFrame) -> DataFrame:
        roots = ranked(tops.select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "digest", F.struct(F.col("tree").alias("name")).alias("row")))
        proved = _prove(roots, _largest(roots), dataset_root)
        return proved.select(F.col("row.name").alias("tree"), F.concat(F.array("digest"), "roots").alias("roots"), "path")

    # Range partitioning reads its input twice; the digests are written first, so that texts are read once.
    nodes = ranked(saved(leaves, "manifest-digests"))
    return _prove(nodes, _largest(nodes), tree_roots).drop("at")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest leads to along a proof."""
    return F.aggregate(path, leaf, lambda digest, level: sha256(F.concat(level["left"], digest, level["right"])))


def manifest_report(docs: DataFrame) -> DataFrame:
    """Leaf, roots and proof of every document, and whether a delivered copy still fits them.

    In the copies of about half of the documents, chosen by a checksum of their id, all line
    breaks of the text are lost. Such a copy fails unless its text had none.
    """
    def leaf(text: Column) -> Column:
        return leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    damaged = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0) & F.contains("text", F.lit("\n"))
    copy = F.when(damaged, leaf(F.replace("text", F.lit("\n"), F.lit(""))))
    proved = prove(docs.select(F.col("source").alias("tree"), F.col("doc_id").alias("key"), leaf(F.col("text")).alias("digest"),
                               F.struct("doc_id", copy.alias("copy")).alias("row")))
    siblings = F.array_join(F.transform("path", lambda level: F.concat(level["left"], level["right"])), "")
    return (proved.select("row.doc_id", F.col("digest").alias("leaf"), F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"),
                          sha256(siblings).alias("proof_sha256"), folded(F.coalesce("row.copy", "digest"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
