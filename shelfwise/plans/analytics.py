"""The whole analysis in one run: trends, segments, churn, forecast, anomalies and reviews, saved as tables."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import pct
from shelfwise.ml import forecast, isolation
from shelfwise.operators import customers, reviews, sales, timeseries, topk
from shelfwise.plans import models
from shelfwise.session import fresh_path, materialize
from shelfwise.sources.tables import StarTables

SEGMENTS = {"Champions": "champions", "Loyal Customers": "loyal_customers", "Potential Loyalists": "potential_loyalists",
            "At Risk": "at_risk", "Hibernating": "hibernating"}


def analysis_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All tables of the analysis, computed from one read of the sales lines and one fit of the churn model."""
    t = StarTables(spark, data_dir)
    lines = materialize(t.lines("date", "store_id", "product_id", "customer_id", "quantity", "total_revenue", "gross_profit"))
    stores, products, rated = t.stores(), t.products(), materialize(t.reviews("store_id", "sentiment", "rating"))
    scores = fresh_path(spark, "churn_scores")
    rfm = models.save_churn_scores(spark, data_dir, scores, lines)
    daily = materialize(sales.daily_series(lines))
    deviation = materialize(timeseries.rolling_deviation(daily).select("date", "revenue", "pct_vs_roll"))
    totals = lines.agg(F.sum("total_revenue").cast("decimal(22,2)").alias("revenue"),
                       F.sum("gross_profit").cast("decimal(22,2)").alias("profit"))
    return {
        "sales_totals": totals,
        "monthly_trend": sales.monthly_trend(lines),
        "revenue_by_region": sales.revenue_by_region(lines, stores),
        "category_share": sales.category_share(lines, products),
        "top_stores": topk.top_stores(lines, stores, 10),
        "top_products": topk.top_products(lines, products, 10),
        "rfm_scores": rfm,
        "segment_distribution": customers.segment_distribution(rfm),
        "churn_scores": spark.read.parquet(scores),
        "churn_model_auc": models.churn_model_auc(spark, data_dir, scores),
        "feature_importance": models.feature_importance(spark, data_dir, scores),
        "fit_revenue_trend": forecast.fit_revenue_trend(daily),
        "forecast_revenue": forecast.forecast_revenue(daily),
        "detect_anomalies": isolation.detect_anomalies(deviation),
        "sentiment_by_region": reviews.sentiment_by_region(rated, stores),
        "rating_by_region": reviews.rating_by_region(rated, stores),
    }


def summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row on the saved tables of a run."""
    def saved(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}")

    segments = saved("rfm_scores").agg(*[F.count_if(F.col("segment") == name).alias(column) for name, column in SEGMENTS.items()])
    return saved("sales_totals").select("revenue", "profit", pct("profit", "revenue").alias("margin_pct")).select(
        "*", *[segments.select(column).scalar().alias(column) for column in SEGMENTS.values()],
        saved("churn_scores").agg(F.count_if(F.col("churn_risk_label") == "High Risk")).scalar().alias("high_risk_customers"),
        saved("churn_model_auc").select("auc").scalar().alias("churn_auc"),
        saved("forecast_revenue").agg(F.avg("forecast")).scalar().alias("forecast_daily_mean"),
        saved("detect_anomalies").agg(F.count_if("is_anomaly")).scalar().alias("anomaly_days"))


def latest_run(spark: SparkSession, output_dir: str) -> str:
    """The folder with the tables of the last finished run below ``output_dir``."""
    last = spark.read.parquet(f"{output_dir}/runs").orderBy(F.desc("finished")).first()
    return f"{output_dir}/{last['run']}"


def analytics_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Runs the analysis, saves its tables below ``output_dir`` and returns the closing summary.

    Every run writes a folder of its own.  It takes the place of the last one,
    as ``latest_run`` tells, only when all tables are there, so readers never
    see a half-finished set, and a run that fails changes nothing.
    """
    out = output_dir or fresh_path(spark, "analytics")
    run = f"run-{uuid.uuid4().hex}"
    for name, table in analysis_tables(spark, data_dir).items():
        table.write.parquet(f"{out}/{run}/{name}")
    done = spark.createDataFrame([(run, datetime.now(timezone.utc))], "run string, finished timestamp")
    done.write.mode("append").parquet(f"{out}/runs")
    return summary(spark, f"{out}/{run}")
