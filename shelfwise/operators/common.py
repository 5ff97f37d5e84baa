"""Aggregation building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import materialize

# Rows that one task holds at once to find copies among them.
ROWS_TOGETHER = 500_000


def spread(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """``df`` hash-partitioned on ``keys``, about ``ROWS_TOGETHER`` rows to a partition at most.

    So the memory of a task that groups by these keys doesn't grow with the
    table.  Small tables get the session's number of partitions, which adaptive
    execution merges.  ``rows`` is their number if known; to count a stored
    Parquet table, Spark only reads the footers.
    """
    spark = df.sparkSession
    parts = -(-(df.count() if rows is None else rows) // ROWS_TOGETHER)
    # adaptive execution may merge the session's partitions down to one per core
    enough = min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(parts, *keys) if parts > enough else df.repartition(*keys)


def totals(df: DataFrame, keys: list[str], sums: dict[str, str], lines: str | None = None,
           customers: str | None = None, customer_col: str = "customer_id") -> DataFrame:
    """Per ``keys``: sums of columns, a line count and a distinct customer count.

    ``sums`` maps output name to input column.  Distinct customers are
    counted with a two-level aggregation -- first per (keys, customer), then
    per keys -- so no row is duplicated for the distinct count and the
    first level's map-side combine collapses a busy customer (such as a
    shared walk-in account) before anything is shuffled.  NULL customers are
    not counted.  Sums skip NULLs and keep their input precision + 10.
    """
    line_col = "__lines"
    if customers is None:
        aggs = [F.sum(src).alias(out) for out, src in sums.items()]
        if lines:
            aggs.append(F.count(F.lit(1)).alias(lines))
        return df.groupBy(*keys).agg(*aggs)
    first = df.groupBy(*keys, customer_col).agg(
        *[F.sum(src).alias(out) for out, src in sums.items()], F.count(F.lit(1)).alias(line_col))
    dtypes = dict(first.dtypes)
    aggs = [F.sum(out).cast(dtypes[out]).alias(out) if dtypes[out].startswith("decimal")
            else F.sum(out).alias(out) for out in sums]
    if lines:
        aggs.append(F.sum(line_col).alias(lines))
    aggs.append(F.count(customer_col).alias(customers))
    return first.groupBy(*keys).agg(*aggs)


def with_total(df: DataFrame, column: str, name: str) -> DataFrame:
    """Adds the column's sum over all rows of a small result (months, regions, segments)."""
    return df.withColumn(name, F.sum(column).over(Window.partitionBy()))


def with_mean(df: DataFrame, column: str, name: str) -> DataFrame:
    """Adds the column's unweighted mean over all rows of a small result."""
    return df.withColumn(name, F.avg(column).over(Window.partitionBy()))


def hot_keys(df: DataFrame, key: str, share: float = 0.01, fraction: float = 0.01, seed: int = 7) -> list:
    """Key values holding at least ``share`` of the rows, estimated from a sample.

    At most 1 / share keys can qualify, so the list is small by construction.
    """
    sample = df.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    counts = materialize(sample.groupBy(key).count())
    total = counts.agg(F.sum("count")).first()[0] or 0
    return [r[key] for r in counts.where(F.col("count") >= share * total).collect()]


def broadcast_if_small(stored: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Marks a stored table of short rows for broadcast if it has at most ``max_rows``; else joins shuffle."""
    return F.broadcast(stored) if stored.limit(max_rows + 1).count() <= max_rows else stored


def join_dimension(facts: DataFrame, dim: DataFrame, key: str, hot: list | None = None, salts: int = 64,
                   salt_by: str | None = None) -> DataFrame:
    """Inner join of facts to a large dimension that is unique on ``key``, safe for hot keys.

    Facts of a hot key get a salt from a hash of ``salt_by`` (a fact column,
    by default the first one), and the hot key's dimension row is repeated
    once per salt, so the join on (key, salt) spreads a hot key over
    ``salts`` tasks.  Other keys keep salt 0.  The facts are read once.
    """
    hot = hot_keys(facts, key) if hot is None else hot
    if not hot:
        return facts.join(dim, key)
    spread_col = salt_by or facts.columns[0]
    is_hot = F.col(key).isin(*hot)
    salted = facts.withColumn("_salt", F.when(is_hot, F.pmod(F.xxhash64(F.col(spread_col)), F.lit(salts)))
                              .otherwise(F.lit(0)).cast("int"))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    replicated = dim.withColumn("_salt", F.explode(copies))
    return salted.join(replicated, [key, "_salt"]).drop("_salt")
