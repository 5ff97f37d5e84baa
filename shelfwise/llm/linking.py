"""Links within buckets of candidates, found without writing out all pairs of a large bucket."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Members of one bucket that are compared in one piece of work.
BLOCK = 512


def spanning_links(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For a graph of ``size`` nodes with edges a-b, the smallest node index that each node reaches."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def comparison_blocks(members: DataFrame, keys: list[str], value: str, block: int = BLOCK) -> DataFrame:
    """Groups the members of each bucket for comparison: rows (keys, members: array of ``value``).

    ``members`` has one row per bucket and value.  A bucket of up to ``block``
    members is one group.  A larger one is cut into parts, and every two parts
    meet in a group of their own, so the work of one hot bucket spreads over
    many tasks and no group exceeds about two blocks.  Buckets of one are left
    out.
    """
    sizes = members.groupBy(*keys).count().where("count > 1")
    cut = F.ceil(F.col("count") / block).cast("int")
    own = F.pmod(F.xxhash64(value), cut).cast("int")
    other = F.explode(F.sequence(F.lit(0), cut - 1))
    return (members.join(sizes, keys).withColumn("_own", own).withColumn("_other", other)
            .groupBy(*keys, F.least("_own", "_other").alias("_low"), F.greatest("_own", "_other").alias("_high"))
            .agg(F.collect_list(value).alias("members")).where(F.size("members") > 1).select(*keys, "members"))
