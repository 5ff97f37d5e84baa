"""Global ordering without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task.
``global_row_number`` instead range-partitions on the order (with a unique
tie-breaker, so a value shared by a third of the rows still splits across
ranges), numbers rows inside each sorted range, and adds the row counts of
the earlier ranges.  The numbered rows are checkpointed to the shared
folder so the range assignment is fixed once and survives lost executors.
Tiles, exact quantile positions, consecutive ids and seeded samples are
built on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_row_number(df: DataFrame, order: list[Column | str], name: str = "row_index",
                      partitions: int | None = None) -> DataFrame:
    """Adds a 0-based position of each row in ``order``, which must be a total order."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = materialize(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                         .withColumn("_pid", F.spark_partition_id())
                         .withColumn("_mid", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    # one row per range: bounded by the partition count, so broadcasting it is safe
    offsets = counts.select("_pid", F.coalesce(
        F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + local)
            .drop("_pid", "_mid", "_off"))


def ntile_of(index: Column, n: Column, tiles: int) -> Column:
    """Tile 1..tiles of a 0-based position among n rows; the first n mod tiles tiles get one row more."""
    q = F.floor(n / tiles)
    r = n % tiles
    big = r * (q + 1)
    return F.when(index < big, F.floor(index / (q + 1)) + 1).otherwise(
        r + F.floor(F.try_divide(index - big, q)) + 1).cast("int")


def top_n(df: DataFrame, n: int, order: list[Column], rank_by: Column | None = None,
          rank_name: str = "rank") -> DataFrame:
    """The first n rows in ``order`` (a top-k sort, not a full sort).

    With ``rank_by`` (descending), adds rank = 1 + rows with a larger value.
    Every row with a larger value sorts before the cut, so ranking the n
    kept rows gives the rank over all rows.
    """
    top = df.orderBy(*order).limit(n)
    if rank_by is None:
        return top
    return top.withColumn(rank_name, F.rank().over(Window.orderBy(rank_by.desc())).cast("int"))


def assign_ids(df: DataFrame, order: list[Column | str], name: str = "id", prefix: str | None = None,
               width: int = 10) -> DataFrame:
    """Consecutive ids 1..n in ``order`` (a total order), optionally also as prefixed, zero-padded text."""
    numbered = global_row_number(df, order, "_i").withColumn(name, (F.col("_i") + 1).cast("bigint")).drop("_i")
    if prefix is None:
        return numbered
    return numbered.withColumn(f"{name}_code",
                               F.concat(F.lit(prefix), F.lpad(F.col(name).cast("string"), width, "0")))
