"""Data management jobs: typed load, rule checks, fact layout, calendar and reproducible samples."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import cleaning, quality, sampling
from shelfwise.session import fresh_path
from shelfwise.sources import files, loader
from shelfwise.sources.tables import StarTables


def load_star_schema(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                     load_date: str = "2024-12-31") -> DataFrame:
    """Loads the six raw tables into typed distinct tables and registers tables and views."""
    return loader.load_star_schema(spark, data_dir, output_dir or fresh_path(spark, "star"), load_date)


def load_csv_exports(spark: SparkSession, csv_dir: str, output_dir: str | None = None,
                     load_date: str = "2024-12-31") -> DataFrame:
    """Loads the six CSV exports ``<csv_dir>/<table>.csv`` into typed distinct tables and profiles each stored column.

    Tables and views are registered as by ``load_star_schema``, and no value is
    changed on the way.
    """
    out = output_dir or fresh_path(spark, "star")
    loader.load_star_schema(spark, csv_dir, out, load_date, fmt="csv")
    profiles = [quality.column_profile(spark.read.parquet(f"{out}/{name}.parquet")).select(F.lit(name).alias("table_name"), "*")
                for name in loader.STAR_TABLES]
    return functools.reduce(DataFrame.unionByName, profiles)


def validate_star_schema(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Violation counts per table, rule and column; violating rows go to a quarantine table."""
    tables = {name: loader.read_typed(spark, data_dir, name) for name in loader.STAR_TABLES}
    path = quarantine_path or fresh_path(spark, "quarantine")
    quality.quarantine_rows(tables).write.parquet(path)
    return quality.constraint_violations(tables, spark.read.parquet(path))


def clean_star_schema(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the tables that hold coded values with standard spellings to new folders; returns what changed per column."""
    t = StarTables(spark, data_dir)
    out = output_dir or fresh_path(spark, "clean")
    found = [(name, *counts) for name, codes in cleaning.CODES.items()
             for counts in cleaning.clean_table(t.raw(name), codes, f"{out}/{name}.parquet")]
    return spark.createDataFrame(found, "table_name string, column_name string, rows_written bigint, changed bigint, unknown bigint")


def write_fact_layout(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Writes all sales lines by month, sorted by date and store, and returns them read back."""
    t = StarTables(spark, data_dir)
    return files.write_fact_layout(spark, t.raw("fact_transactions"), output_path or fresh_path(spark, "fact_layout"))


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date dimension over the span of the sales lines, one row per day."""
    t = StarTables(spark, data_dir)
    bounds = t.raw("fact_transactions").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date_id"))
    return sampling.calendar_of(days)


def sample_reviewed_lines(spark: SparkSession, data_dir: str, n: int = 8000, seed: int = 42) -> DataFrame:
    """Exactly n distinct sales lines chosen reproducibly, to collect reviews for."""
    t = StarTables(spark, data_dir)
    return sampling.sample_rows(t.lines("date", "store_id", "customer_id", "product_id"), n, "transaction_id", seed) \
        .select("transaction_id", "date", "store_id", "customer_id", "product_id")


def store_assortment_sample(spark: SparkSession, data_dir: str, fraction: float = 0.6, seed: int = 42) -> DataFrame:
    """A reproducible product assortment of the given fraction for every store."""
    t = StarTables(spark, data_dir)
    return sampling.store_assortment_sample(t.stores("store_id"), t.products("product_id"), fraction, seed)
