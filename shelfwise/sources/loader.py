"""Loading the raw star tables into typed, de-duplicated tables and registering them for SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions.columns import lit_date
from shelfwise.operators import customers, sales
from shelfwise.operators.common import spread
from shelfwise.sources.files import read_csv_table
from shelfwise.sources.tables import StarTables

STAR_TABLES = ("dim_stores", "dim_products", "dim_customers", "fact_transactions", "fact_inventory", "fact_reviews")


def read_typed(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A raw table read with the source schema: columns matched by name, never inferred."""
    if fmt == "csv":
        return read_csv_table(spark, f"{data_dir}/{name}.csv", schemas.RAW_SCHEMAS[name])
    return spark.read.schema(schemas.RAW_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def prepare_table(name: str, raw: DataFrame, load_date, rows: int | None = None) -> DataFrame:
    """Load rules: drop the export-only column, fill load defaults, store exact copies once.  ``rows`` is the table's length if known."""
    df = raw
    if name == "dim_customers":
        df = df.drop("lifetime_orders")
    if name == "fact_inventory":
        df = df.withColumn("snapshot_date", F.coalesce("snapshot_date", lit_date(load_date)))
    return spread(df, *df.columns, rows=rows).distinct()


def load_star_schema(spark: SparkSession, data_dir: str, output_dir: str, load_date="2024-12-31",
                     fmt: str = "parquet") -> DataFrame:
    """Writes the six typed tables below ``output_dir`` and registers tables and views.

    Returns one row per table: table_name, rows_read (copies included) and
    rows_written (distinct rows).  Afterwards the six tables and the views
    monthly_revenue, product_performance, customer_360 and store_scorecard
    can be queried by name with ``spark.sql``.
    """
    manifest = []
    for name in STAR_TABLES:
        raw = read_typed(spark, data_dir, name, fmt)
        rows_read = raw.count()
        prepare_table(name, raw, load_date, rows_read).write.parquet(f"{output_dir}/{name}.parquet")
        written = spark.read.parquet(f"{output_dir}/{name}.parquet")
        manifest.append((name, rows_read, written.count()))
    register_views(spark, output_dir, deduplicated=True)
    return spark.createDataFrame(manifest, "table_name string, rows_read bigint, rows_written bigint")


def register_views(spark: SparkSession, data_dir: str, deduplicated: bool = False) -> list[str]:
    """Registers the star tables and the four report views of a folder as temporary views."""
    t = StarTables(spark, data_dir, deduplicated=deduplicated)
    names = []
    for name in STAR_TABLES:
        t.raw(name).createOrReplaceTempView(name)
        names.append(name)
    views = {
        "monthly_revenue": sales.monthly_revenue(
            t.lines("date", "store_id", "customer_id", "total_revenue", "total_cost", "gross_profit"), t.stores()),
        "product_performance": sales.product_performance(
            t.lines("product_id", "quantity", "total_revenue", "gross_profit", "final_unit_price"), t.products()),
        "customer_360": customers.customer_360(t.customers(), t.lines("date", "customer_id", "total_revenue")),
        "store_scorecard": sales.store_scorecard(
            t.stores(), t.lines("store_id", "customer_id", "total_revenue", "gross_profit")),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    return names
