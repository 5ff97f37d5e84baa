"""Customer jobs: 360 view, RFM scores and segments, recency risk and influencers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import customers as ops
from shelfwise.operators import migration, recommendations
from shelfwise.session import fresh_path, materialize
from shelfwise.sources.tables import StarTables


def customer_360(spark: SparkSession, data_dir: str, as_of: str = "2024-12-31") -> DataFrame:
    """Every customer with profile, last purchase, recency, frequency, spend and mean line value."""
    t = StarTables(spark, data_dir)
    return ops.customer_360(t.customers(), t.lines("date", "customer_id", "total_revenue"), as_of)


def churn_by_recency(spark: SparkSession, data_dir: str, as_of: str = "2024-12-31") -> DataFrame:
    """Customers idle more than 60 days, in recency risk bands, longest idle first."""
    t = StarTables(spark, data_dir)
    return ops.churn_by_recency(t.customers(), t.lines("date", "customer_id", "total_revenue"), as_of)


def rfm_ntile_segments(spark: SparkSession, data_dir: str, as_of: str = "2024-12-31") -> DataFrame:
    """Tile-based RFM scores and rule segments of every buyer."""
    t = StarTables(spark, data_dir)
    return ops.rfm_ntile_segments(t.lines("date", "customer_id", "total_revenue"), as_of)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile RFM scores and segment of every buyer (as of the last line date)."""
    t = StarTables(spark, data_dir)
    return ops.rfm_scores(t.lines("date", "customer_id", "total_revenue"))


def rfm_scores_job(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Scores every buyer, writes the rfm_scores table as Parquet and returns it read back."""
    path = output_path or fresh_path(spark, "rfm_scores")
    rfm_scores(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers, retention and revenue per month of first purchase and month since then."""
    t = StarTables(spark, data_dir)
    return ops.cohort_retention(t.lines("date", "customer_id", "total_revenue"))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers and revenue per quarter, by the segments they come from and belong to now."""
    t = StarTables(spark, data_dir)
    return migration.segment_migration(t.lines("date", "customer_id", "total_revenue"))


def product_recommendations(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The products that each buyer most likely wants next."""
    t = StarTables(spark, data_dir)
    # Repeated lines make no difference to who owns what.
    return recommendations.recommend(t.raw("fact_transactions"), t.products(), n)


def campaign_lists(spark: SparkSession, data_dir: str, output_dir: str | None = None, control: float = 0.1) -> DataFrame:
    """Writes a mailing list per RFM segment, and the control group that gets no mail; returns both together."""
    t = StarTables(spark, data_dir)
    out = output_dir or fresh_path(spark, "campaign")
    found = materialize(ops.campaign_lists(rfm_scores(spark, data_dir), t.customers(), control))
    found.where("not in_control").drop("in_control").write.partitionBy("segment").parquet(f"{out}/mailing")
    found.where("in_control").drop("in_control").write.parquet(f"{out}/control")
    return found


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, share of base and mean spend per RFM segment."""
    return ops.segment_distribution(rfm_scores(spark, data_dir))


def segment_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime revenue and its share per RFM segment."""
    return ops.segment_revenue_share(rfm_scores(spark, data_dir))


def _rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend of every buyer, from one pass over the lines."""
    lines = StarTables(spark, data_dir).lines("date", "customer_id", "total_revenue")
    return ops.rfm_base(lines, totals=materialize(ops.customer_totals(lines)))


def lifetime_value_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Buyer count per equal-width band of lifetime spend."""
    return ops.lifetime_value_histogram(_rfm_base(spark, data_dir), bins)


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quintile edges of buyer recency and spend."""
    return ops.approx_spend_quantiles(_rfm_base(spark, data_dir))


def approx_monthly_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buying customers and exact lines per month."""
    t = StarTables(spark, data_dir)
    return ops.approx_monthly_unique_customers(t.lines("date", "customer_id"))


def key_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region, category, tier and segment values ranked by their lift of mean line revenue."""
    t = StarTables(spark, data_dir)
    lines = t.lines("date", "store_id", "product_id", "customer_id", "total_revenue")
    return ops.key_influencers(lines, t.stores(), t.products(), t.customers())
