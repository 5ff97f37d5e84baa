"""Report measures evaluated per store region and calendar month.

Each measure reduces lines to (region, year, month) totals first -- a
calendar-by-region grid, tiny next to the facts -- and evaluates the
measure's formula on that grid.  Divisions fall back to 0 where a zero or
missing divisor would leave the measure undefined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import ratio

MONEY = "decimal(22,2)"


def measure_grid(sales: DataFrame, by: list[str] | tuple[str, ...]) -> DataFrame:
    """Revenue, profit and line count per ``by`` (columns of the lines or their dimensions).

    A ``year`` or ``month`` key not present in ``sales`` is derived from its
    date.  The measures below evaluate on this grid.
    """
    derived = {"year": F.year("date"), "month": F.month("date"), "quarter": F.quarter("date")}
    keys = [derived[c].alias(c) if c in derived and c not in sales.columns else F.col(c) for c in by]
    return sales.groupBy(*keys).agg(F.sum("total_revenue").alias("revenue"), F.sum("gross_profit").alias("profit"),
                                    F.count(F.lit(1)).alias("lines"))


def region_month_totals(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """The (region, year, month) grid of lines joined to their store."""
    return measure_grid(lines.join(stores.select("store_id", "region"), "store_id"), ["region", "year", "month"])


REGION_MONTH = ("region", "year", "month")


def measure_total_revenue(grid: DataFrame, keys=REGION_MONTH) -> DataFrame:
    return grid.select(*keys, F.col("revenue").alias("total_revenue"))


def measure_gp_margin(grid: DataFrame, default: float = 0.0, keys=REGION_MONTH) -> DataFrame:
    return grid.select(*keys, F.coalesce(ratio("profit", "revenue"), F.lit(default)).alias("gp_margin"))


def measure_avg_order_value(grid: DataFrame, default: float = 0.0, keys=REGION_MONTH) -> DataFrame:
    return grid.select(*keys, F.coalesce(ratio("revenue", "lines"), F.lit(default)).alias("avg_order_value"))


PERIODS = ("month", "quarter")


def _others(keys) -> list[str]:
    return [k for k in keys if k != "year" and k not in PERIODS]


def _same_month_last_year(grid: DataFrame, keys) -> DataFrame:
    """Each row with the revenue of the same group and period one calendar year earlier.

    The period is the month or quarter key when present, else the whole year.
    The grid has one row per group and period, so the window holds at most one.
    """
    same = Window.partitionBy(*_others(keys), *[k for k in keys if k in PERIODS]).orderBy("year").rangeBetween(-1, -1)
    return grid.withColumn("_prev", F.when(F.col("year").isNotNull(), F.max("revenue").over(same)))


def measure_yoy_growth(grid: DataFrame, default: float = 0.0, keys=REGION_MONTH) -> DataFrame:
    """Growth on the same calendar month a year earlier (not the previous row)."""
    j = _same_month_last_year(grid, keys)
    growth = F.coalesce(ratio(F.col("revenue") - F.col("_prev"), "_prev"), F.lit(default))
    return j.select(*keys, "revenue", growth.alias("yoy_growth"))


def measure_revenue_vs_target(grid: DataFrame, growth: float = 0.10, default: float = 0.0,
                              keys=REGION_MONTH) -> DataFrame:
    """Revenue over a target of last year's same-month revenue grown by ``growth``."""
    j = _same_month_last_year(grid, keys)
    target = F.col("_prev").cast("double") * F.lit(1 + growth)
    j = j.withColumn("target", target)
    return j.select(*keys, "revenue", "target",
                    F.coalesce(ratio("revenue", "target"), F.lit(default)).alias("revenue_vs_target"))


def measure_rolling_3m(grid: DataFrame, months: int = 3, keys=REGION_MONTH) -> DataFrame:
    """Revenue summed over this and the previous ``months - 1`` calendar months (gaps add 0)."""
    idx = F.col("year") * 12 + F.col("month")
    w = Window.partitionBy(*_others(keys)).orderBy(idx).rangeBetween(-(months - 1), 0)
    return grid.select(*keys, F.sum("revenue").over(w).cast(MONEY).alias("rolling_3m_revenue"))


def measure_rolling_3m_daily(daily: DataFrame, months: int = 3, by: tuple[str, ...] = ()) -> DataFrame:
    """Per date: revenue summed over the ``months`` calendar months ending on that date.

    The window of a date d is (add_months(d, -months), d].  Its length
    varies with the calendar, so instead of a frame this is a range join
    made equi on month buckets: each day is matched only with days of its
    own and the ``months`` previous calendar months (at most about 31 x
    (months + 1) rows), then filtered to the exact window.
    """
    by = list(by)
    month_idx = F.year("date") * 12 + F.month("date")
    days = daily.select(*by, "date", "revenue").withColumn("_m", month_idx)
    spread = days.select(*[F.col(c).alias(f"_s_{c}") for c in by], F.col("date").alias("_sd"),
                         F.col("revenue").alias("_sr"),
                         F.explode(F.sequence(F.col("_m"), F.col("_m") + months)).alias("_m"))
    cond = [days["_m"] == spread["_m"]] + [days[c].eqNullSafe(spread[f"_s_{c}"]) for c in by]
    j = days.join(spread, cond).where((F.col("_sd") > F.add_months("date", -months)) & (F.col("_sd") <= F.col("date")))
    return j.groupBy(*[days[c] for c in by], days["date"]).agg(
        F.sum("_sr").cast(MONEY).alias("rolling_3m_revenue"))
