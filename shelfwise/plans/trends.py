"""Time-series jobs: growth, moving windows, anomaly flags and region-month measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import measures, sales, timeseries
from shelfwise.sources.tables import StarTables


def yoy_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue against the same month of the previous observed year."""
    t = StarTables(spark, data_dir)
    return timeseries.yoy_monthly(t.lines("date", "total_revenue"))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-by-month KPIs with a label and month-on-month growth."""
    t = StarTables(spark, data_dir)
    return timeseries.monthly_kpis(t.lines("date", "customer_id", "total_revenue", "gross_profit"))


def quarterly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per quarter and growth on the previous quarter."""
    t = StarTables(spark, data_dir)
    return timeseries.quarterly_growth(t.lines("date", "total_revenue"))


def weekly_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly revenue by ISO week with a four-week moving average."""
    t = StarTables(spark, data_dir)
    return timeseries.weekly_moving_average(t.lines("date", "total_revenue"))


def weekly_moving_average_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly trend keyed by calendar year and ISO week, to reconcile with older reports."""
    t = StarTables(spark, data_dir)
    weeks = timeseries.weekly_moving_average(t.lines("date", "total_revenue"), compat=True)
    return weeks.withColumnsRenamed({"iso_year": "year", "iso_week": "week"})


def rolling_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue against its trailing seven-row mean."""
    t = StarTables(spark, data_dir)
    daily = sales.daily_series(t.lines("date", "total_revenue"))
    return timeseries.rolling_deviation(daily).select("date", "revenue", "rolling7", "pct_vs_roll")


def expected_value_anomalies(spark: SparkSession, data_dir: str, sensitivity: float = 0.85) -> DataFrame:
    """Days far above or below the mean of the preceding 28 rows."""
    t = StarTables(spark, data_dir)
    daily = sales.daily_series(t.lines("date", "total_revenue"))
    return timeseries.expected_value_anomalies(daily, sensitivity).select(
        "date", "revenue", "expected", "z", "pct_vs_expected", "is_anomaly")


def store_anomaly_flags(spark: SparkSession, data_dir: str, sensitivity: float = 0.85) -> DataFrame:
    """Per-store daily anomaly flags against each store's preceding 28 rows."""
    t = StarTables(spark, data_dir)
    return timeseries.store_anomaly_flags(t.lines("date", "store_id", "total_revenue"), sensitivity)


def store_rank_running_total(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Store revenue of a year ranked in its region with the regional running total."""
    t = StarTables(spark, data_dir)
    return timeseries.store_rank_running_total(t.lines("date", "store_id", "total_revenue"), t.stores(), year)


def _grid(spark: SparkSession, data_dir: str) -> DataFrame:
    t = StarTables(spark, data_dir)
    return measures.region_month_totals(t.lines("date", "store_id", "total_revenue", "gross_profit"), t.stores())


def measure_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue per store region and month."""
    return measures.measure_total_revenue(_grid(spark, data_dir))


def measure_gp_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross margin per store region and month (0 without revenue)."""
    return measures.measure_gp_margin(_grid(spark, data_dir))


def measure_avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per line per store region and month."""
    return measures.measure_avg_order_value(_grid(spark, data_dir))


def measure_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth on the same month a year earlier per store region."""
    return measures.measure_yoy_growth(_grid(spark, data_dir))


def measure_revenue_vs_target(spark: SparkSession, data_dir: str, growth: float = 0.10) -> DataFrame:
    """Revenue against last year's same-month revenue plus growth, per store region."""
    return measures.measure_revenue_vs_target(_grid(spark, data_dir), growth)


def measure_rolling_3m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue over each month and the two before it, per store region."""
    return measures.measure_rolling_3m(_grid(spark, data_dir))
