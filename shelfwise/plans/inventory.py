"""Stock jobs: status, alerts, counts, value, lost sales and pair ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import inventory as ops
from shelfwise.session import fresh_path
from shelfwise.sources.tables import StarTables


def stock_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock row's status recomputed from quantity and the catalogue's level."""
    t = StarTables(spark, data_dir)
    return ops.stock_status(t.inventory("store_id", "product_id", "qty_on_hand"), t.products())


def stock_status_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock row's status with low stock tested before none, to reconcile with older reports."""
    t = StarTables(spark, data_dir)
    return ops.stock_status(t.inventory("store_id", "product_id", "qty_on_hand"), t.products(), compat=True)


def reorder_alerts(spark: SparkSession, data_dir: str, as_of: str = "2024-12-31") -> DataFrame:
    """Rows at or below their reorder level, lowest quantity first."""
    t = StarTables(spark, data_dir)
    return ops.reorder_alerts(t.inventory(), t.stores(), t.products(), as_of)


def supplier_orders(spark: SparkSession, data_dir: str, output_path: str | None = None, as_of: str = "2024-12-31",
                    days: int = 30) -> DataFrame:
    """Writes one order list per supplier, each in a folder of its own, and returns all of them.

    Products without a supplier have a list of their own.
    """
    t = StarTables(spark, data_dir)
    orders = ops.supplier_orders(t.inventory("store_id", "product_id", "qty_on_hand", "reorder_level"),
                                 t.lines("date", "store_id", "product_id", "quantity"), t.stores(), t.products(), as_of, days)
    path = output_path or fresh_path(spark, "supplier_orders")
    name = F.coalesce(F.concat(F.lit("supplier "), "supplier"), F.lit("unknown"))
    orders.withColumn("order_list", name).repartition("order_list").write.partitionBy("order_list").parquet(path)
    return spark.read.parquet(path).drop("order_list")


def stock_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units to move between stores of a region before anything is ordered."""
    t = StarTables(spark, data_dir)
    return ops.stock_transfers(t.inventory("store_id", "product_id", "qty_on_hand", "reorder_level"), t.stores())


def top_inventory_alerts(spark: SparkSession, data_dir: str, n: int = 60) -> DataFrame:
    """The lowest-quantity rows labelled Low Stock or Out of Stock."""
    t = StarTables(spark, data_dir)
    return ops.top_inventory_alerts(t.inventory(), t.stores(), t.products(), n)


def inventory_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock rows in total, per stored status and in alert."""
    t = StarTables(spark, data_dir)
    return ops.inventory_status_counts(t.inventory("status"))


def inventory_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, stock value and empty rows per category."""
    t = StarTables(spark, data_dir)
    return ops.inventory_by_category(t.inventory("product_id", "qty_on_hand"), t.products())


def stock_status_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock rows per store region and stored status."""
    t = StarTables(spark, data_dir)
    return ops.stock_status_by_region(t.inventory("store_id", "status"), t.stores())


def stockout_lost_revenue(spark: SparkSession, data_dir: str, as_of: str = "2024-12-31", days: int = 30) -> DataFrame:
    """Estimated revenue lost over the next days for each empty store-product row."""
    t = StarTables(spark, data_dir)
    return ops.stockout_lost_revenue(t.inventory("store_id", "product_id", "qty_on_hand"),
                                     t.lines("date", "store_id", "product_id", "total_revenue"), as_of, days)


def assign_inventory_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive ids and padded codes for the distinct stock pairs."""
    t = StarTables(spark, data_dir)
    return ops.assign_inventory_ids(t.inventory("store_id", "product_id"))
