"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

Each tree gets its own sample of at most ``sample_size`` rows, picked by a
seeded hash of the row key, so the choice does not depend on partitioning.
Trees grow in parallel, one pandas group per tree (a group never holds more
than ``sample_size`` rows).  The grown forest -- at most trees x
(2 x sample_size - 1) nodes, fixed by the parameters and not by the data --
is broadcast, and every partition scores its own rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

EULER = 0.5772156649015329
NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, size int"


def average_path(n: int) -> float:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER) - 2.0 * (n - 1) / n


def _grower(features: list[str], seed: int, height_limit: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["_tree"].iloc[0])
        pdf = pdf.sort_values("_key")
        x = pdf[features].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, tree])
        nodes = []

        def build(rows: np.ndarray, depth: int) -> int:
            node_id = len(nodes)
            nodes.append(None)
            sub = x[rows]
            if depth >= height_limit or len(rows) <= 1:
                nodes[node_id] = (tree, node_id, -1, 0.0, -1, -1, len(rows))
                return node_id
            spans = [(j, sub[:, j].min(), sub[:, j].max()) for j in range(x.shape[1])]
            usable = [s for s in spans if s[2] > s[1]]
            if not usable:
                nodes[node_id] = (tree, node_id, -1, 0.0, -1, -1, len(rows))
                return node_id
            j, lo, hi = usable[int(rng.integers(len(usable)))]
            threshold = float(rng.uniform(lo, hi))
            left_rows = rows[sub[:, j] < threshold]
            right_rows = rows[sub[:, j] >= threshold]
            left = build(left_rows, depth + 1)
            right = build(right_rows, depth + 1)
            nodes[node_id] = (tree, node_id, j, threshold, left, right, len(rows))
            return node_id

        build(np.arange(len(x)), 0)
        return pd.DataFrame(nodes, columns=["tree", "node", "feature", "threshold", "left", "right", "size"])
    return grow


def fit_isolation_forest(df: DataFrame, features: list[str], key: str, trees: int = 100, sample_size: int = 256,
                         seed: int = 42) -> tuple[DataFrame, int]:
    """Grows the forest; returns its nodes and the per-tree sample size psi.

    Tree k samples the psi rows with the smallest seeded hash of (key, k).
    All rows compete: the series has one row a day.
    """
    n = df.count()
    psi = min(sample_size, n)
    height = max(1, math.ceil(math.log2(psi))) if psi > 1 else 1
    rows = df.select(F.col(key).alias("_key"), *features)
    pairs = (rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("_tree"))
             .withColumn("_h", F.xxhash64(F.col("_key"), F.col("_tree"), F.lit(seed))))
    ranked = pairs.withColumn("_r", F.row_number().over(Window.partitionBy("_tree").orderBy("_h", "_key")))
    sample = ranked.where(F.col("_r") <= psi).drop("_r", "_h")
    nodes = sample.groupBy("_tree").applyInPandas(_grower(features, seed, height), NODE_SCHEMA)
    return nodes, psi


def score_isolation_forest(df: DataFrame, nodes: DataFrame, psi: int, features: list[str]) -> DataFrame:
    """Adds anomaly_score = 2 ** (-mean path length / c(psi)), in (0, 1], to every row."""
    forest = nodes.toPandas()
    spark = df.sparkSession
    by_tree = {t: g.set_index("node").sort_index() for t, g in forest.groupby("tree")}
    packed = spark.sparkContext.broadcast({
        t: (g["feature"].to_numpy(), g["threshold"].to_numpy(), g["left"].to_numpy(), g["right"].to_numpy(),
            g["size"].to_numpy()) for t, g in by_tree.items()})
    c_psi = average_path(psi)
    out_schema = StructType(df.schema.fields + [StructField("anomaly_score", DoubleType())])

    def score(batches):
        trees = packed.value
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            rows = np.arange(len(x))
            total = np.zeros(len(x))
            for feat, thr, left, right, size in trees.values():
                node = np.zeros(len(x), dtype=int)
                depth = np.zeros(len(x))
                inner = feat[node] >= 0
                while inner.any():
                    f = np.where(inner, feat[node], 0)
                    go_left = x[rows, f] < thr[node]
                    node = np.where(inner, np.where(go_left, left[node], right[node]), node)
                    depth += inner
                    inner = feat[node] >= 0
                total += depth + np.array([average_path(int(v)) for v in size])[node]
            mean = total / max(len(trees), 1)
            out = pdf.copy()
            out["anomaly_score"] = np.power(2.0, -mean / c_psi) if c_psi > 0 else 1.0
            yield out

    return df.mapInPandas(score, out_schema)


def detect_anomalies(daily: DataFrame, features=("revenue", "pct_vs_roll"), key: str = "date",
                     contamination: float = 0.05, trees: int = 100, sample_size: int = 256,
                     seed: int = 42) -> DataFrame:
    """Isolation-forest scores of the rows and a flag for scores above the (1 - contamination) percentile.

    The cut is the exact interpolated percentile of the scores; it is meant
    for series of calendar size (one row per day), where that is one small
    aggregate.
    """
    features = list(features)
    nodes, psi = fit_isolation_forest(daily, features, key, trees, sample_size, seed)
    scored = score_isolation_forest(daily, nodes, psi, features)
    cut = scored.agg(F.percentile("anomaly_score", 1 - contamination)).scalar()
    return scored.withColumn("is_anomaly", F.col("anomaly_score") > cut)


def isolation_scores(x: np.ndarray, trees: int = 100, sample_size: int = 256, seed: int = 42) -> np.ndarray:
    """Isolation-forest scores of the rows of a small table, from a forest grown on them.

    All trees grow together, level by level: a node splits a random feature at a
    random value between its sample's lowest and highest.
    """
    n = len(x)
    psi = min(sample_size, n)
    if psi < 2:
        return np.ones(n)
    rng = np.random.default_rng([seed, n])
    sample = x[np.argsort(rng.random((trees, n)), axis=1)[:, :psi]]
    tree = np.arange(trees)[:, None]
    path = np.array([average_path(size) for size in range(psi + 1)])
    length = np.zeros((trees, n))
    # The node of each row in each tree; -1 once the row has reached a leaf.
    of_sample, of_row = np.zeros((trees, psi), int), np.zeros((trees, n), int)
    height = math.ceil(math.log2(psi))
    for level in range(height + 1):
        nodes = trees << level
        inside = of_sample >= 0
        at = ((tree << level) + of_sample)[inside]
        size = np.bincount(at, minlength=nodes)
        low, high = np.full((nodes, x.shape[1]), np.inf), np.full((nodes, x.shape[1]), -np.inf)
        np.minimum.at(low, at, sample[inside])
        np.maximum.at(high, at, sample[inside])
        usable = high > low
        feature = np.argmax(np.where(usable, rng.random(usable.shape), -1.0), axis=1)
        leaf = ~usable.any(1) | (level == height)
        edge = np.arange(nodes), feature
        low, high = np.where(leaf, 0.0, low[edge]), np.where(leaf, 0.0, high[edge])
        threshold = low + rng.random(nodes) * (high - low)

        def step(node: np.ndarray, values: np.ndarray) -> np.ndarray:
            place = (tree << level) + np.maximum(node, 0)
            right = np.take_along_axis(values, feature[place][..., None], 2)[..., 0] >= threshold[place]
            return np.where((node < 0) | leaf[place], -1, 2 * node + right)

        place = (tree << level) + np.maximum(of_row, 0)
        ends = (of_row >= 0) & leaf[place]
        length[ends] = level + path[size[place[ends]]]
        of_sample, of_row = step(of_sample, sample), step(of_row, np.broadcast_to(x, (trees, *x.shape)))
    return np.power(2.0, -length.mean(0) / average_path(psi))


def detect_anomalies_by(daily: DataFrame, by: str, features=("revenue", "pct_vs_roll"), key: str = "date",
                        contamination: float = 0.05, trees: int = 100, sample_size: int = 256, seed: int = 42) -> DataFrame:
    """Isolation-forest scores and flags of every ``by`` group, judged by a forest and a cut of its own.

    For many series of calendar size: each is one pandas group of at most a row
    per day, and groups run in parallel.  A group's result depends on its own
    rows alone.  The flag marks scores above the group's interpolated
    (1 - contamination) percentile.
    """
    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(key)
        score = isolation_scores(rows[list(features)].to_numpy(dtype=float), trees, sample_size, seed)
        return rows.assign(anomaly_score=score, is_anomaly=score > np.quantile(score, 1 - contamination))

    schema = StructType(daily.schema.fields + [StructField("anomaly_score", DoubleType()), StructField("is_anomaly", BooleanType())])
    return daily.groupBy(by).applyInPandas(judge, schema)
