"""Period-over-period growth, moving windows and window-based anomaly flags.

Lines are first reduced to one row per period (day, week, month or
quarter, optionally per store or region); windows then run over those
calendar-sized series.  A series without a ``by`` column is bounded by the
number of periods, so its window fits in one task whatever the line count;
per-store series partition the window by store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import div_half_up, lit_date, month_name, ratio
from shelfwise.operators.common import totals
from shelfwise.operators.sales import daily_series

MONEY = "decimal(22,2)"


def monthly_revenue_series(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum("total_revenue").alias("revenue"))


def yoy_monthly(lines: DataFrame) -> DataFrame:
    """Monthly revenue against the same month of the nearest earlier year that has it."""
    m = monthly_revenue_series(lines)
    prev = F.lag("revenue").over(Window.partitionBy("month").orderBy("year"))
    m = m.withColumn("prev_year_revenue", prev)
    return m.select("year", "month", month_name("year", "month").alias("month_name"), "revenue",
                    "prev_year_revenue",
                    div_half_up(F.col("revenue") - F.col("prev_year_revenue"), "prev_year_revenue", 2,
                                factor=100, precision=10).alias("yoy_growth_pct"))


def monthly_kpis(lines: DataFrame) -> DataFrame:
    """Per month: label, revenue, profit, margin, lines, customers, mean line value, growth."""
    keyed = lines.withColumn("year", F.year("date")).withColumn("month", F.month("date"))
    agg = totals(keyed, ["year", "month"], {"revenue": "total_revenue", "profit": "gross_profit"},
                 lines="txns", customers="customers")
    prev = F.lag("revenue").over(Window.orderBy("year", "month"))
    return agg.select(
        F.date_format(F.make_date("year", "month", F.lit(1)), "MMM yyyy").alias("label"),
        "year", "month", "revenue", "profit", ratio("profit", "revenue").alias("margin"), "txns", "customers",
        ratio("revenue", "txns").alias("aov"), (ratio("revenue", prev) - 1).alias("growth"))


def quarterly_growth(lines: DataFrame) -> DataFrame:
    """Revenue per calendar quarter and growth on the previous quarter with lines."""
    q = lines.groupBy(F.year("date").alias("year"), F.quarter("date").alias("quarter")).agg(
        F.sum("total_revenue").alias("revenue"))
    prev = F.lag("revenue").over(Window.orderBy("year", "quarter"))
    return q.select("year", "quarter", "revenue", (ratio("revenue", prev) - 1).alias("growth"))


def weekly_moving_average(lines: DataFrame, weeks: int = 4, compat: bool = False) -> DataFrame:
    """Revenue per ISO week and the mean of this week and up to ``weeks - 1`` earlier weeks.

    Weeks are ISO-8601 (week-numbering year).  With ``compat`` the calendar
    year is paired with the ISO week instead, which merges the first days of
    January into the last week of that same year.
    """
    year = F.year("date") if compat else F.extract(F.lit("YEAROFWEEK"), "date")
    w = lines.groupBy(year.cast("int").alias("iso_year"), F.weekofyear("date").alias("iso_week")).agg(
        F.sum("total_revenue").alias("weekly_revenue"))
    frame = Window.orderBy("iso_year", "iso_week").rowsBetween(-(weeks - 1), 0)
    return w.select("iso_year", "iso_week", "weekly_revenue",
                    div_half_up(F.sum("weekly_revenue").over(frame), F.count("weekly_revenue").over(frame), 2,
                                den_scale=0).alias("moving_avg_4w"))


def rolling_deviation(daily: DataFrame, rows: int = 7, by: tuple[str, ...] = ()) -> DataFrame:
    """Trailing mean of this row and up to ``rows - 1`` earlier rows, and the relative deviation.

    ``daily`` has date and revenue (double); the deviation is 0 where the
    mean is 0 or missing.
    """
    frame = Window.partitionBy(*by).orderBy("date").rowsBetween(-(rows - 1), 0)
    r = daily.withColumn("rolling7", F.avg("revenue").over(frame))
    dev = F.coalesce(F.try_divide(F.col("revenue") - F.col("rolling7"), F.col("rolling7")), F.lit(0.0))
    return r.withColumn("pct_vs_roll", dev)


def expected_value_anomalies(daily: DataFrame, sensitivity: float = 0.85, lookback: int = 28,
                             by: tuple[str, ...] = ()) -> DataFrame:
    """Flags rows far from the mean of the preceding ``lookback`` rows.

    expected and sd are the mean and sample deviation of up to ``lookback``
    earlier rows; z needs at least two of them and sd > 0; a row is flagged
    when |z| > 4 - 2 * sensitivity.
    """
    frame = Window.partitionBy(*by).orderBy("date").rowsBetween(-lookback, -1)
    threshold = 4 - 2 * sensitivity
    d = (daily.withColumn("expected", F.avg("revenue").over(frame))
         .withColumn("_sd", F.stddev_samp("revenue").over(frame))
         .withColumn("_n", F.count("revenue").over(frame)))
    z = F.when((F.col("_n") >= 2) & (F.col("_sd") != 0), (F.col("revenue") - F.col("expected")) / F.col("_sd"))
    d = d.withColumn("z", z)
    pct_vs = F.when((F.col("_n") >= 1) & (F.col("expected") != 0),
                    (F.col("revenue") - F.col("expected")) / F.col("expected") * F.lit(100.0))
    return (d.withColumn("pct_vs_expected", pct_vs)
            .withColumn("is_anomaly", F.coalesce(F.abs("z") > F.lit(threshold), F.lit(False)))
            .drop("_sd", "_n"))


def store_anomaly_flags(lines: DataFrame, sensitivity: float = 0.85) -> DataFrame:
    """Per-store daily anomaly flags against the store's preceding four weeks of rows."""
    daily = daily_series(lines.where(F.col("store_id").isNotNull()), by=("store_id",))
    out = expected_value_anomalies(daily, sensitivity, by=("store_id",))
    return out.select("store_id", "date", "revenue", "expected", "z", "pct_vs_expected", "is_anomaly")


def store_rank_running_total(lines: DataFrame, stores: DataFrame, year: int = 2024) -> DataFrame:
    """Store revenue of a year ranked within its region, with the regional running total.

    The running total uses the default RANGE frame, so tied stores share it.
    """
    start, end = lit_date(f"{year}-01-01"), lit_date(f"{year + 1}-01-01")
    per = (lines.where((F.col("date") >= start) & (F.col("date") < end))
           .groupBy("store_id").agg(F.sum("total_revenue").alias("_rev"))
           .join(stores.select("store_id", "region", "store_name"), "store_id")
           .groupBy("region", "store_name").agg(F.sum("_rev").cast(MONEY).alias("store_revenue")))
    w = Window.partitionBy("region").orderBy(F.col("store_revenue").desc())
    return per.select("region", "store_name", "store_revenue", F.rank().over(w).cast("int").alias("region_rank"),
                      F.sum("store_revenue").over(w).cast(MONEY).alias("running_regional_total"))
