"""Management report jobs: headline KPIs, regional scorecard, monthly KPI report and narrative."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.ml import churn
from shelfwise.operators import customers, inventory, sales, timeseries, topk
from shelfwise.operators import reports as ops
from shelfwise.plans import models
from shelfwise.session import fresh_path, materialize
from shelfwise.sources.tables import StarTables


def executive_kpis(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Six headline KPIs of a year against the prior year."""
    t = StarTables(spark, data_dir)
    return ops.executive_kpis(t.lines("date", "customer_id", "total_revenue", "gross_profit"), year)


def kpi_display(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """The headline KPIs as display text."""
    return ops.kpi_display(executive_kpis(spark, data_dir, year), year)


def regional_performance(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Per-region scorecard of a year with a TOTAL row."""
    t = StarTables(spark, data_dir)
    return ops.regional_performance(
        t.lines("date", "store_id", "product_id", "customer_id", "total_revenue", "gross_profit"),
        t.stores(), t.products(), year)


def regional_total_compat(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """The TOTAL row with added-up customer counts and averaged line values, to reconcile with older reports."""
    t = StarTables(spark, data_dir)
    lines = t.lines("date", "store_id", "product_id", "customer_id", "total_revenue", "gross_profit")
    return ops.regional_performance(lines, t.stores(), t.products(), year, compat=True).where("region = 'TOTAL'")


def monthly_kpi_report(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 12) -> DataFrame:
    """Six KPI rows for one month."""
    t = StarTables(spark, data_dir)
    return ops.monthly_kpi_report(t.lines("date", "customer_id", "total_revenue", "gross_profit"), year, month)


def monthly_kpi_function(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 12) -> DataFrame:
    """Registers the monthly KPI report as the SQL table function monthly_kpi and calls it."""
    t = StarTables(spark, data_dir)
    name = ops.register_monthly_kpi_function(
        spark, t.lines("date", "customer_id", "total_revenue", "gross_profit"))
    return spark.sql(f"SELECT * FROM {name}({int(year)}, {int(month)})")


def kpi_narrative(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """One sentence per region on revenue, growth and High Risk (long idle) customers."""
    t = StarTables(spark, data_dir)
    return ops.kpi_narrative(t.lines("date", "store_id", "customer_id", "total_revenue"), t.stores(),
                             t.customers("customer_id"), year)


def churn_scores_report_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                               scores_path: str | None = None) -> DataFrame:
    """Writes the report's two customer tables from saved churn scores and returns the segment summary.

    The scores are those that ``churn_scores_job`` saved at ``scores_path``;
    without a path that job's model is trained and saved first.
    """
    out = output_dir or fresh_path(spark, "customer_tables")
    t = StarTables(spark, data_dir)
    if scores_path is None:
        scores_path = fresh_path(spark, "churn_scores")
        rfm = models.save_churn_scores(spark, data_dir, scores_path)
    else:
        rfm = materialize(customers.rfm_scores(t.lines("date", "customer_id", "total_revenue")))
    intel = customers.customer_intelligence(rfm, spark.read.parquet(scores_path), t.customers())
    customers.segment_summary(intel).write.parquet(f"{out}/segment_summary")
    customers.top_at_risk_customers(intel).write.parquet(f"{out}/top_at_risk_customers")
    return spark.read.parquet(f"{out}/segment_summary").orderBy(F.col("avg_monetary").desc(), "segment")


def report_tables_job(spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2024,
                      churn_scores_path: str | None = None) -> DataFrame:
    """Writes the ten tables of the yearly management report and returns (table_name, row_count).

    The de-duplicated lines are read once and shared as Parquet; every table
    and the churn model are computed from them.  The two customer tables read the scores
    written by the churn job (run first when no path is given).
    """
    out = output_dir or fresh_path(spark, "report_tables")
    t = StarTables(spark, data_dir)
    shared = fresh_path(spark, "lines")
    t.lines("date", "store_id", "product_id", "customer_id", "quantity", "total_revenue", "gross_profit").write.parquet(shared)
    lines = spark.read.parquet(shared)
    inv = materialize(t.inventory())
    stores, products, cust = t.stores(), t.products(), t.customers()
    if churn_scores_path is None:
        # fit the churn model here and keep its RFM scores for the customer tables
        model, rfm = models.train(spark, data_dir, lines=lines)
        scores_path = fresh_path(spark, "churn_scores")
        churn.score_churn(model, rfm).write.parquet(scores_path)
        model.release()
        scores = spark.read.parquet(scores_path)
    else:
        scores = spark.read.parquet(churn_scores_path)
        rfm = materialize(customers.rfm_scores(lines))
    intel = customers.customer_intelligence(rfm, scores, cust)
    kpis = ops.executive_kpis(lines, year)
    tables = {
        "executive_kpis": kpis,
        "regional_performance": ops.regional_performance(lines, stores, products, year),
        "monthly_kpis": timeseries.monthly_kpis(lines),
        "quarterly_growth": timeseries.quarterly_growth(lines),
        "product_ranking": topk.product_ranking(lines, products),
        "category_share": sales.category_share(lines, products),
        "segment_summary": customers.segment_summary(intel),
        "top_at_risk_customers": customers.top_at_risk_customers(intel),
        "inventory_status_counts": inventory.inventory_status_counts(inv),
        "top_inventory_alerts": inventory.top_inventory_alerts(inv, stores, products),
    }
    manifest = []
    for name, df in tables.items():
        df.write.parquet(f"{out}/{name}")
        manifest.append((name, spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(manifest, "table_name string, row_count bigint")
