"""Approximate nearest neighbours by inner product, with one small-world graph per shard.

The distinct vectors are dealt by hash into shards that fit one task.  Each
shard becomes one row of an index: its vectors and the neighbour lists of its
graph as flat arrays.  Every query searches every shard, and the best of all
shards are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm import graph_search
from shelfwise.llm.common import unit_interval
from shelfwise.session import materialize

# Distinct vectors of a shard, and queries that search it in one task, about.
SHARD = 16_000
TOGETHER = 10_000
# Neighbours of a node above the lowest layer, which has twice as many.
LINKS = 12

INDEX = ("shard long, dims int, vectors array<double>, sizes array<int>, neighbours array<int>, "
         "ids array<long>, copies array<int>")


def _length(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Rows (id, vector as doubles, length) whose vector has a finite length above zero and no null in it."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull()).withColumn("length", _length(F.col("vector")))
    return rows.where((F.col("length") > 0) & (F.col("length") < float("inf")))


def build_index(rows: DataFrame, k: int, shard: int = SHARD) -> DataFrame:
    """The index over rows (id, vector, length): one row per shard.

    Equal vectors are one node with its ``k`` + 1 smallest ids, which are all
    that a search for ``k`` neighbours can return.  Only vectors with equally
    many components and lengths within a factor of four share a shard, so that
    a few long ones can't blur the distances between the others.
    """
    smallest = Window.partitionBy("vector").orderBy("id")
    ids = rows.withColumn("_place", F.row_number().over(smallest)).where(F.col("_place") <= k + 1)
    nodes = materialize(ids.groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids"), F.max("length").alias("length"))
                        .select("vector", "ids", F.size("vector").alias("dims"),
                                F.round(F.log2("length") / 2).cast("int").alias("band"), unit_interval("vector").alias("draw")))
    bands = nodes.groupBy("dims", "band").agg(F.ceil(F.count("*") / shard).alias("shards"))
    dealt = nodes.join(F.broadcast(bands), ["dims", "band"]).withColumn(
        "part", F.pmod(F.xxhash64("vector", F.lit(1)), F.col("shards")))

    def graph(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
        members = members.sort_values("draw", kind="stable")
        levels = np.floor(-np.log(np.maximum(members["draw"], 1e-12)) / np.log(LINKS)).to_numpy(int)
        vectors = np.stack(members["vector"])
        layers, order = graph_search.build(vectors, levels, LINKS)
        ids = members["ids"].to_numpy()[order]
        return pd.DataFrame({
            "shard": [key[0]], "dims": [vectors.shape[1]], "vectors": [vectors[order].ravel()],
            "sizes": [[len(layer) for layer in layers]], "neighbours": [np.concatenate([layer.ravel() for layer in layers]).astype(np.int32)],
            "ids": [np.concatenate(ids)], "copies": [[len(i) for i in ids]]})

    named = dealt.withColumn("shard", F.xxhash64("dims", "band", "part"))
    return materialize(named.groupBy("shard").applyInPandas(graph, INDEX))


def _search(index: pd.Series, queries: pd.DataFrame, k: int, beam: int) -> pd.DataFrame:
    """The best ``k`` rows (query_id, vec_id, score) of one shard for each query."""
    vectors = index["vectors"].reshape(-1, index["dims"])
    layers, start = [], 0
    for level, size in enumerate(index["sizes"]):
        width = LINKS if level else 2 * LINKS
        layers.append(index["neighbours"][start:start + size * width].reshape(size, width))
        start += size * width
    points = graph_search.level_points(vectors)
    copies, ids = np.asarray(index["copies"]), np.asarray(index["ids"])
    first = copies.cumsum() - copies
    found = []
    for begin in range(0, len(queries), 500):
        part = queries.iloc[begin:begin + 500]
        asked = np.stack(part["vector"])
        near = graph_search.descend(points, layers, graph_search.as_queries(asked), beam)
        row, place = np.nonzero(near >= 0)
        node = near[row, place]
        score = (vectors[node] * asked[row]).sum(1)
        # One entry for each row of the table that has the vector of a node.
        many = copies[node]
        entry = np.repeat(np.arange(len(node)), many)
        vec = ids[np.repeat(first[node], many) + np.arange(len(entry)) - np.repeat(many.cumsum() - many, many)]
        row, score = row[entry], score[entry]
        other = vec != part["id"].to_numpy()[row]
        row, score, vec = row[other], score[other], vec[other]
        order = np.lexsort((vec, -score, row))
        row, score, vec = row[order], score[order], vec[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append(pd.DataFrame({"query_id": part["id"].to_numpy()[row[best]], "vec_id": vec[best], "score": score[best]}))
    return pd.concat(found)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, beam: int = 128, shard: int = SHARD,
            id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner products with each row of ``queries``.

    Returns query_id, rank (from 1), vec_id and score, exact in double
    precision; ties go to the smaller id.  A query never finds rows with its
    own id.  A larger ``beam`` finds more of the true neighbours.  Rows without
    an id, and vectors that are null, zero or hold null, NaN or infinity, take
    no part; nor do vectors with another number of components than the query.
    Repeated rows count once, and other columns are ignored.
    """
    index = build_index(usable(vectors, id_column, vector_column), k, shard)
    asked = materialize(usable(queries, id_column, vector_column).drop("length").distinct())
    groups = asked.count() // TOGETHER + 1
    # Shards are named in few rows; each query meets all shards of its number of components.
    shards = index.select(F.col("shard").alias("to"), "dims")
    spread = (asked.withColumn("dims", F.size("vector")).join(F.broadcast(shards), "dims")
              .withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")))
    copies = index.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def search(part: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        if part.empty or some.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _search(part.iloc[0], some, k, max(beam, k + 1))

    found = copies.groupBy("shard", "group").cogroup(spread.groupBy("to", "group")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
