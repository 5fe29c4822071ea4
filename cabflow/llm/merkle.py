"""Merkle manifest of a document table: one digest for the table, one proof per document.

Every document is a leaf.  The leaves of a language, in order of ``doc_id``,
form a binary hash tree, and the languages' roots form another one on top, whose root
stands for the whole table.  A document's proof is the list of digests beside
its path, so one document can be checked against the root without the others.

Trees are hashed in aligned blocks of 64 nodes.  A block keeps each of its
levels as one string of concatenated hex digests: parents are hashes of
fixed-width substrings, siblings are the substrings that flank a node.  The
block roots are the nodes of the next pass, so the passes shrink 64-fold and no
task ever holds more than a block.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.common import column, materialise

LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
BLOCK_LEVELS = 6
BLOCK_NODES = 2 ** BLOCK_LEVELS
HEX = 64  # characters of one digest


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 (hex) of the values, each as its length in bytes, a colon and its text, or ``-`` for NULL.

    The lengths keep neighbouring values apart: moving text from one column
    to the next changes the digest.
    """
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in text]), 256)


def document_leaf(changed: dict[str, Column] | None = None) -> Column:
    """A document's leaf digest, from its own columns or with some of them ``changed``."""
    return leaf_digest([(changed or {}).get(name, column(name)) for name in LEAF_COLUMNS])


def numbered(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``df`` with ``place``, the row's number from 0 within its group, and the group's size ``n``.

    Rows are sorted in ranges over all tasks, so a group of any size is
    spread over many.  Only the counts per group and range are added up in
    order, one row for each range a group reaches into.
    """
    at = F.monotonically_increasing_id()
    ordered = materialise(df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                          .withColumn("__at", at), name).withColumn("__range", F.shiftright("__at", 33))
    parts = ordered.groupBy(group, "__range").agg(F.min("__at").alias("__first"), F.count("*").alias("__rows"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, "__range", "__first", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before"),
                         F.sum("__rows").over(whole).alias("n"))
    return (ordered.join(parts, [group, "__range"])
            .withColumn("place", F.col("__before") + F.col("__at") - F.col("__first"))
            .drop("__at", "__range", "__first", "__before"))


def parents(level: Column) -> Column:
    """The next level of a block: one digest for every two neighbours, the last one alone if need be."""
    pairs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (2 * HEX)).cast("int"))
    return F.array_join(F.transform(pairs, lambda i: F.sha2(F.substr(level, i * 2 * HEX + 1, F.lit(2 * HEX)), 256)), "")


def hashed_blocks(nodes: DataFrame, name: str) -> list[DataFrame]:
    """The trees over ``nodes`` (tree, place, n, digest), pass by pass, as tables (tree, block, n, levels).

    The last pass holds one block a tree, whose last level is the root.
    """
    passes = []
    current = nodes.select("tree", "place", "n", "digest")
    size = nodes.agg(F.max("n")).first()[0] or 0
    while True:
        # Levels above the nodes: all that the tree still needs, at most a block's.
        needed = F.when(F.col("n") > 1, F.least(F.length(F.bin(F.col("n") - 1)), F.lit(BLOCK_LEVELS))).otherwise(0)
        steps = F.when(F.col("height") > 0, F.sequence(F.lit(1), F.col("height"))).otherwise(F.array().cast("array<int>"))
        levels = F.aggregate(steps, F.array("level"), lambda done, _: F.concat(done, F.array(parents(F.element_at(done, -1)))))
        hashed = (current.groupBy("tree", F.floor(F.col("place") / BLOCK_NODES).alias("block"))
                  .agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("nodes"))
                  .select("tree", "block", "n", needed.alias("height"), F.array_join("nodes.digest", "").alias("level"))
                  .select("tree", "block", "n", levels.alias("levels")))
        passes.append(materialise(hashed, name))
        if size <= BLOCK_NODES:
            return passes
        size = math.ceil(size / BLOCK_NODES)
        current = passes[-1].select("tree", F.col("block").alias("place"), F.ceil(F.col("n") / BLOCK_NODES).alias("n"),
                                    F.element_at("levels", -1).alias("digest"))


def tree_roots(passes: list[DataFrame]) -> DataFrame:
    return passes[-1].select("tree", F.element_at("levels", -1).alias("root"))


def tree_proofs(nodes: DataFrame, passes: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``nodes`` with each node's proof and what ``tops`` holds for its tree.

    The proof is ``siblings``, the digests beside the node's path from the
    bottom up, and ``sides``, one letter a level: R or L for a sibling to the
    right or left, and - for none.  It goes on with the siblings and sides
    that ``tops`` (tree, siblings, sides and any others) gives for the tree's root.
    """
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for lower, blocks in zip(passes[-2::-1], passes[:0:-1]):
        above = (_with_path(lower.select("tree", F.col("block").alias("place")), blocks, above)
                 .withColumnRenamed("place", "block"))
    return _with_path(nodes, passes[0], above)


def _with_path(nodes: DataFrame, blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Each node's siblings inside its block, followed by those above the block."""
    above = above.withColumnsRenamed({"siblings": "siblings_above", "sides": "sides_above"})
    carried = [c for c in above.columns if c not in ("tree", "block", "siblings_above", "sides_above")]

    def step(level, k):
        beside = F.call_function("shiftright", F.col("inside"), k).bitwiseXOR(F.lit(1))
        return F.struct(F.substr(level, beside * HEX + 1, F.lit(HEX)).alias("digest"),
                        F.when(beside % 2 == 1, "R").otherwise("L").alias("side"))

    path = F.transform(F.slice("levels", 1, F.size("levels") - 1), step)
    return (nodes.withColumn("block", F.floor(F.col("place") / BLOCK_NODES))
            .join(blocks.select("tree", "block", "levels").join(above, ["tree", "block"]), ["tree", "block"])
            .withColumn("inside", (F.col("place") % BLOCK_NODES).cast("int")).withColumn("path", path)
            .select(*map(column, nodes.columns), *carried,
                    F.concat(F.array_join("path.digest", ""), "siblings_above").alias("siblings"),
                    F.concat(F.array_join(F.transform("path", lambda s: F.when(s["digest"] == "", "-").otherwise(s["side"])), ""),
                             "sides_above").alias("sides")))


def folded_root(leaf: Column, siblings: Column, sides: Column) -> Column:
    """The root that a leaf and its proof lead to; it equals the tree's root only for an unchanged leaf."""
    # The siblings travel in the state, so that they are put together once and not at every step.
    start = F.struct(leaf.alias("digest"), F.lit(1).alias("next"), siblings.alias("siblings"))

    def climb(state, side):
        beside = F.substr(state["siblings"], state["next"], F.lit(HEX))
        joined = (F.when(side == "L", F.concat(beside, state["digest"]))
                  .when(side == "R", F.concat(state["digest"], beside)).otherwise(state["digest"]))
        return F.struct(F.sha2(joined, 256).alias("digest"),
                        (state["next"] + F.when(side == "-", 0).otherwise(HEX)).alias("next"),
                        state["siblings"].alias("siblings"))

    letters = F.filter(F.split(sides, ""), lambda s: s != "")
    return F.aggregate(letters, start, climb, lambda state: state["digest"])


def dataset_manifest(docs: DataFrame, keep: dict[str, Column] | None = None) -> DataFrame:
    """doc_id, leaf, subroot, root, siblings and sides of every document.

    ``subroot`` is the root of the document's language, ``root`` that of the
    table.  Languages are ordered bytewise, NULL first.  ``keep`` names
    columns to compute from the documents and carry along.  Repeated ids and
    rows are leaves of their own, in order of their digests; NULLs have a
    digest like any value; an empty table gives an empty manifest.  Other
    columns of ``docs`` take no part.
    """
    keep = keep or {}
    # NULL becomes the empty string and every language gets a letter before it, which keeps the order.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    leaves = materialise(docs.select("doc_id", tree.alias("tree"), document_leaf().alias("digest"),
                                     *[value.alias(name) for name, value in keep.items()]), "merkle_leaves")
    leaves = numbered(leaves, "tree", ["doc_id", "digest"], "merkle_order")
    passes = hashed_blocks(leaves, "merkle_blocks")
    roots = tree_roots(passes)
    languages = numbered(roots.select(F.lit("languages").alias("tree"), F.col("tree").alias("lang"),
                                      F.col("root").alias("digest")), "tree", ["lang"], "merkle_order")
    top_passes = hashed_blocks(languages, "merkle_blocks")
    table = tree_roots(top_passes).withColumns({"siblings": F.lit(""), "sides": F.lit("")})
    tops = tree_proofs(languages, top_passes, table).select(
        F.col("lang").alias("tree"), F.col("digest").alias("subroot"), "root", "siblings", "sides")
    return tree_proofs(leaves, passes, materialise(tops, "merkle_tops")).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "siblings", "sides", *keep)
