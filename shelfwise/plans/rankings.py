"""Top-k jobs: best stores, products and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import topk
from shelfwise.sources.tables import StarTables


def top_stores(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The stores with most revenue and whether their margin beats the mean."""
    t = StarTables(spark, data_dir)
    return topk.top_stores(t.lines("store_id", "total_revenue", "gross_profit"), t.stores(), n)


def top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Best-selling products by revenue with rank and units."""
    t = StarTables(spark, data_dir)
    return topk.top_products(t.lines("product_id", "quantity", "total_revenue"), t.products(), n)


def product_ranking(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Top products with rank, units, profit, lines, margin and weighted price."""
    t = StarTables(spark, data_dir)
    return topk.product_ranking(t.lines("product_id", "quantity", "total_revenue", "gross_profit"), t.products(), n)


def top_products_rated(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Best-selling products with their mean review rating."""
    t = StarTables(spark, data_dir)
    return topk.top_products_rated(t.lines("product_id", "quantity", "total_revenue"), t.products(),
                                   t.reviews("product_id", "rating"), n)


def top_products_rated_compat(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The product ranking of older reports, in which reviews multiply revenue and units."""
    t = StarTables(spark, data_dir)
    return topk.top_products_by_review_weight(t.lines("product_id", "quantity", "total_revenue"), t.products(),
                                              t.reviews("product_id", "rating"), n)


def top_category_per_region(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """The category with most revenue in each region for a year."""
    t = StarTables(spark, data_dir)
    return topk.top_category_per_region(t.lines("date", "store_id", "product_id", "total_revenue"),
                                        t.stores(), t.products(), year)
