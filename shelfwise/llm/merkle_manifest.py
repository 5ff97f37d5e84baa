"""A Merkle tree over the rows of a dataset, with a proof for every row.

Rows of one part (a language, say) form a tree of their own, and the roots of
the parts form the tree above.  Each level is one grouping: conditional
aggregates spread the children of a node into one column per slot, and the hash
of these columns together is the node.  The same columns without a child's own
slot are the child's siblings, which are all it takes to recompute the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import broadcast_if_small
from shelfwise.operators.ranking import global_row_number
from shelfwise.session import materialize

PATH = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes in front, so that no two rows read alike; ``-`` is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to with the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _levels(nodes: DataFrame, fanout: int) -> tuple[DataFrame, list[DataFrame]]:
    """Builds all trees over ``nodes`` (tree, at: place in the level, size: nodes in the level, hash).

    Returns the roots (tree, hash), and the levels above the given one, lowest
    first, each with the hashes of its nodes' children in ``slots``.
    """
    levels, size = [], nodes.agg(F.max("size")).first()[0] or 0
    roots = nodes.where("size = 1").select("tree", "hash")
    while size > 1:
        slots = [F.max(F.when(F.col("at") % fanout == slot, F.col("hash"))).alias(f"slot_{slot}") for slot in range(fanout)]
        names = [f"slot_{slot}" for slot in range(fanout)]
        nodes = materialize(
            nodes.where("size > 1")
            .groupBy("tree", F.floor(F.col("at") / fanout).alias("at"), F.ceil(F.col("size") / fanout).alias("size")).agg(*slots)
            .select("tree", "at", "size", F.sha2(F.concat_ws("", *names), 256).alias("hash"), F.array(*names).alias("slots")))
        levels.append(nodes)
        roots = roots.unionByName(nodes.where("size = 1").select("tree", "hash"))
        size = -(-size // fanout)
    return roots, levels


def _with_path(nodes: DataFrame, levels: list[DataFrame], fanout: int) -> DataFrame:
    """Adds to ``nodes`` (tree, at, ...) the siblings at each of the levels above them, as ``path``."""
    if not levels:
        return nodes.withColumn("path", F.array().cast(PATH))
    above = _with_path(levels[0].select("tree", "at", "slots"), levels[1:], fanout).select(
        F.col("tree").alias("_tree"), F.col("at").alias("_at"), F.col("slots").alias("_slots"), F.col("path").alias("_path"))
    slot = (F.col("at") % fanout).cast("int")
    siblings = F.struct(F.array_join(F.slice("_slots", 1, slot), "").alias("before"),
                        F.array_join(F.slice("_slots", slot + 2, fanout), "").alias("after"))
    path = F.when(F.col("_tree").isNull(), F.array().cast(PATH)).otherwise(F.concat(F.array(siblings), "_path"))
    same = (F.col("tree") == F.col("_tree")) & (F.floor(F.col("at") / fanout) == F.col("_at"))
    return nodes.join(above, same, "left").select(*nodes.columns, path.alias("path"))


def with_proofs(rows: DataFrame, leaf: str = "leaf", part: str = "lang", order: str = "doc_id", fanout: int = 8) -> DataFrame:
    """Adds subroot, root and path to ``rows``, whose column ``leaf`` holds a digest such as that of ``row_digest``.

    The leaves of a part ascend by ``order``, null first and ties by their
    digest.  Every ``fanout`` neighbours, fewer at the end, become the hash of
    their hashes, until one is left: the subroot.  A lone leaf is its own
    subroot.  The subroots, ascending by part with null first, lead to the root
    in the same way.  ``path`` has one entry per level with the hashes before
    and after the own one; it is empty if the table has a single row.

    All rows and columns are kept, repeated rows as leaves of their own;
    existing columns named subroot, root or path are replaced.
    """
    kept = [c for c in rows.columns if c.lower() not in ("subroot", "root", "path")]
    leaves = materialize(rows.select(F.col(part).alias("part"), F.col(order).alias("id"), F.col(leaf).alias("hash"),
                                     F.monotonically_increasing_id().alias("tie"), F.struct(*kept).alias("row")))
    numbered = global_row_number(leaves, ["part", "id", "hash", "tie"], "place").drop("id", "tie")
    parts = materialize(numbered.groupBy("part").agg(F.min("place").alias("tree"), F.count("*").alias("size")))
    places = numbered.alias("l").join(broadcast_if_small(parts).alias("p"), F.col("l.part").eqNullSafe(F.col("p.part"))).select(
        "tree", (F.col("place") - F.col("tree")).alias("at"), "size", "hash", "row")
    subroots, levels = _levels(places.select("tree", "at", "size", "hash"), fanout)

    # The trees of the parts begin at ascending places, in the order of the parts.
    tops = global_row_number(subroots.select(F.col("tree").alias("part"), "hash"), ["part"], "at").select(
        F.lit(0).alias("tree"), "at", F.lit(parts.count()).alias("size"), "hash", "part")
    roots, upper = _levels(tops, fanout)
    root = roots.first()
    tops = materialize(_with_path(tops, upper, fanout).select(
        F.col("part").alias("_part"), F.col("hash").alias("subroot"), F.lit(root and root["hash"]).alias("root"),
        F.col("path").alias("_top")))
    proved = _with_path(places.select("tree", "at", "row"), levels, fanout)
    return proved.join(broadcast_if_small(tops), F.col("tree") == F.col("_part")).select(
        "row.*", "subroot", "root", F.concat("path", "_top").alias("path"))
