"""Reproducible samples: exact-size row samples, per-group assortments, calendars and filters."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import date_labels, date_parts, lit_date
from shelfwise.operators.ranking import global_row_number


def sample_rows(df: DataFrame, n: int, key: str, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement: the n smallest seeded hashes of the key.

    Rows are counted per range of the hash first.  Only the ranges that hold the
    n smallest are sorted, so no task gathers more than it must.  The choice
    depends only on the key values and the seed, never on partitioning.
    """
    keyed = df.withColumn("_h", F.xxhash64(F.col(key), F.lit(seed)))
    part = F.shiftright("_h", 48)
    total, last = 0, None
    for row in sorted(keyed.groupBy(part.alias("part")).count().collect()):
        total, last = total + row["count"], row["part"]
        if total >= n:
            break
    if last is not None:
        keyed = keyed.where(part <= last)
    return keyed.orderBy("_h", key).limit(n).drop("_h")


def mark_per_group(df: DataFrame, by: list[str], fraction: float, key: str, seed: int = 42, name: str = "sampled") -> DataFrame:
    """Adds whether a row is among the floor(fraction x size) rows drawn from its group by a seeded hash of ``key``.

    Rows are counted per group and range of the hash.  The counts show in which
    range the group's cut falls; ranges before it are drawn whole, and only
    within it does the order of the rows matter.  So a group that holds most of
    all rows is spread over as many tasks as it has ranges.  The choice depends
    on keys and seed alone, never on partitioning.
    """
    hashed = df.withColumn("_hash", F.xxhash64(F.col(key), F.lit(seed))).withColumn("_range", F.shiftright("_hash", 48))
    ranges = hashed.groupBy(*[F.col(c).alias(f"_by_{c}") for c in by], "_range").count()
    group = Window.partitionBy(*[f"_by_{c}" for c in by])
    wanted = F.floor(F.sum("count").over(group).cast("decimal(20,0)") * F.lit(Decimal(str(fraction))))
    before = F.sum("count").over(group.orderBy("_range")) - F.col("count")
    cuts = (ranges.withColumn("_rest", wanted - before).where((F.col("_rest") > 0) & (F.col("_rest") <= F.col("count")))
            .drop("count").withColumnRenamed("_range", "_cut"))
    same = [hashed[c].eqNullSafe(cuts[f"_by_{c}"]) for c in by]
    place = F.row_number().over(Window.partitionBy(*by, "_range").orderBy("_hash", key))
    drawn = (F.col("_range") < F.col("_cut")) | ((F.col("_range") == F.col("_cut")) & (F.col("_place") <= F.col("_rest")))
    return (hashed.join(cuts, same, "left").withColumn("_place", place)
            .select(*df.columns, F.coalesce(drawn, F.lit(False)).alias(name)))


def sample_per_group(df: DataFrame, by: list[str], fraction: float, key: str, seed: int = 42) -> DataFrame:
    """floor(fraction x size) rows of every group, chosen as by ``mark_per_group``."""
    return mark_per_group(df, by, fraction, key, seed, "_drawn").where("_drawn").drop("_drawn")


def _primes_above(start: int, count: int) -> list[int]:
    primes, candidate = [], max(start + 1, 2)
    while len(primes) < count:
        if all(candidate % p for p in range(2, int(math.isqrt(candidate)) + 1)):
            primes.append(candidate)
        candidate += 1
    return primes


def store_assortment_sample(stores: DataFrame, products: DataFrame, fraction: float = 0.6, seed: int = 42,
                            multipliers: int = 64) -> DataFrame:
    """floor(fraction x products) distinct products per store, reproducibly.

    Products get positions 0..P-1; store s takes positions (a_s * i + b_s)
    mod P for i < k, where a_s is a prime above P (so coprime to P and the
    positions are distinct) and b_s an offset, both from a seeded hash of
    the store.  Only the chosen pairs are generated: no store-by-product
    product is built.  The catalogue has a bounded size, so its positions
    are broadcast.
    """
    catalogue = products.select("product_id").where(F.col("product_id").isNotNull())
    p = catalogue.count()
    k = int((Decimal(str(fraction)) * p).to_integral_value(rounding="ROUND_FLOOR"))
    spark = stores.sparkSession
    if k <= 0:
        return spark.createDataFrame([], "store_id string, product_id string")
    numbered = global_row_number(catalogue, ["product_id"], "_pos")
    primes = F.array(*[F.lit(q) for q in _primes_above(p, multipliers)])
    h = F.xxhash64(F.col("store_id"), F.lit(seed))
    a = F.element_at(primes, (F.pmod(h, F.lit(multipliers)) + 1).cast("int")).cast("long")
    b = F.pmod(F.xxhash64(F.col("store_id"), F.lit(seed + 1)), F.lit(p))
    picks = (stores.select("store_id", a.alias("_a"), b.alias("_b"))
             .select("store_id", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("_i"), "_a", "_b")
             .select("store_id", F.pmod(F.col("_a") * F.col("_i") + F.col("_b"), F.lit(p)).alias("_pos")))
    return picks.join(numbered, "_pos").select("store_id", "product_id")


def calendar(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from start to end inclusive with calendar parts and labels.

    day_of_week numbers Sunday 0; fiscal year and quarter equal the calendar
    ones; holidays are not modelled (always false).
    """
    days = spark.range(1).select(F.explode(F.sequence(lit_date(start), lit_date(end))).alias("date_id"))
    return calendar_of(days)


def calendar_of(days: DataFrame) -> DataFrame:
    """Calendar columns for a frame of distinct dates in ``date_id``."""
    parts, labels = date_parts("date_id"), date_labels("date_id")
    return days.select(
        "date_id", parts["year"].alias("year"), parts["quarter"].alias("quarter"), parts["month"].alias("month"),
        labels["month_name"].alias("month_name"), parts["iso_week"].alias("week"),
        parts["dow_sun0"].alias("day_of_week"), labels["day_name"].alias("day_name"),
        parts["is_weekend"].alias("is_weekend"), F.lit(False).alias("is_holiday"),
        parts["year"].alias("fiscal_year"), parts["quarter"].alias("fiscal_quarter"))


def filter_period(df: DataFrame, year: int | None = None, month: int | None = None, start=None, end=None,
                  date: str = "date") -> DataFrame:
    """Keeps a year, a month of a year, or the dates in [start, end).

    Written as a range on the raw date column so the bounds reach the
    Parquet reader as pushed filters (a year() predicate would not).
    """
    if year is not None and month is not None:
        lo = F.make_date(F.lit(year), F.lit(month), F.lit(1))
        return df.where((F.col(date) >= lo) & (F.col(date) < F.add_months(lo, 1)))
    if year is not None:
        return df.where((F.col(date) >= lit_date(f"{year}-01-01")) & (F.col(date) < lit_date(f"{year + 1}-01-01")))
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(date) >= lit_date(start))
    if end is not None:
        cond = cond & (F.col(date) < lit_date(end))
    return df.where(cond)


def slice_rows(df: DataFrame, columns: list[str] | None = None, **filters) -> DataFrame:
    """Equality (scalar) and membership (list or tuple) filters, then a projection."""
    for name, value in filters.items():
        df = df.where(F.col(name).isin(*value) if isinstance(value, (list, tuple, set)) else F.col(name) == value)
    return df.select(*columns) if columns else df
