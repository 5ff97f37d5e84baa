"""Stock snapshot reports: status, alerts, counts, value and lost sales.

Inventory rows (one per store-product pair and snapshot) are de-duplicated
on inventory_id by the table reader.  Store and product attributes join on
their keys; the product catalogue has a bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import STOCK_STATUSES, lit_date
from shelfwise.operators.ranking import assign_ids

MONEY = "decimal(22,2)"
IN_STOCK, LOW_STOCK, OUT_OF_STOCK = STOCK_STATUSES


def stock_status(inv: DataFrame, products: DataFrame, compat: bool = False) -> DataFrame:
    """Status recomputed from quantity and the catalogue's reorder level, zero tested first.

    With ``compat`` the level is tested first, so an empty shelf with a
    positive level reads Low Stock.
    """
    j = inv.join(products.select("product_id", F.col("reorder_level").alias("_level")), "product_id", "left")
    qty, level = F.col("qty_on_hand"), F.col("_level")
    if compat:
        status = (F.when(qty.isNull() | level.isNull(), F.lit(None)).when(qty < level, LOW_STOCK)
                  .when(qty == 0, OUT_OF_STOCK).otherwise(IN_STOCK))
    else:
        status = (F.when(qty.isNull(), F.lit(None)).when(qty == 0, OUT_OF_STOCK)
                  .when((qty > 0) & level.isNull(), F.lit(None)).when(qty < level, LOW_STOCK).otherwise(IN_STOCK))
    return j.select("inventory_id", "store_id", "product_id", "qty_on_hand", level.alias("reorder_level"),
                    status.cast("string").alias("status"))


def reorder_alerts(inv: DataFrame, stores: DataFrame, products: DataFrame, as_of="2024-12-31") -> DataFrame:
    """Rows at or below their stored reorder level, with store, product and days since restock."""
    low = inv.where(F.col("qty_on_hand") <= F.col("reorder_level"))
    return (low.join(stores.select("store_id", "store_name", "region"), "store_id")
            .join(products.select("product_id", "product_name", "category"), "product_id")
            .select("inventory_id", "store_id", "store_name", "region", "product_name", "category", "qty_on_hand",
                    "reorder_level", "status", "last_restocked",
                    F.datediff(lit_date(as_of), "last_restocked").cast("int").alias("days_since_restock"))
            .orderBy("qty_on_hand", "inventory_id"))


def supplier_orders(inv: DataFrame, lines: DataFrame, stores: DataFrame, products: DataFrame, as_of="2024-12-31",
                    days: int = 30, history_days: int = 365) -> DataFrame:
    """What to order for each reorder alert: enough to sell for ``days`` days and still hold the reorder level.

    Sales of the last ``history_days`` days are reduced to one row per store and
    product before they meet the alerts.
    """
    end = lit_date(as_of)
    low = (inv.where(F.col("qty_on_hand") <= F.col("reorder_level")).join(stores.select("store_id"), "store_id")
           .join(products.select("product_id", "supplier", "unit_cost"), "product_id"))
    sold = (lines.where((F.col("date") >= F.date_sub(end, history_days - 1)) & (F.col("date") <= end))
            .groupBy("store_id", "product_id").agg(F.sum("quantity").alias("_sold")))
    missing = (F.col("reorder_level") - F.col("qty_on_hand")).cast("bigint")
    units = F.coalesce("_sold", F.lit(0)).cast("bigint")
    # Rounded up once, in whole numbers.
    order = F.expr(f"(units_365 * {days} + missing * {history_days} + {history_days - 1}) div {history_days}")
    return (low.join(sold, ["store_id", "product_id"], "left").withColumn("units_365", units).withColumn("missing", missing)
            .withColumn("order_units", order)
            .select("inventory_id", "supplier", "store_id", "product_id", "units_365", "order_units",
                    (F.col("order_units") * F.col("unit_cost")).cast(MONEY).alias("order_cost")))


def stock_transfers(inv: DataFrame, stores: DataFrame) -> DataFrame:
    """Units to move between stores of a region so that shelves below their reorder level fill up from those above theirs.

    Per product and region, needs and surpluses are laid end to end: needs by
    quantity, lowest first, surpluses by size, largest first, ties by
    inventory_id.  Where a need and a surplus overlap, that many units move.
    The overlaps come from one walk over the places where either begins, so no
    store is compared with every other.
    """
    level = F.col("reorder_level").cast("bigint") - F.col("qty_on_hand")
    rows = (inv.join(stores.select("store_id", "region"), "store_id").withColumn("missing", level)
            .where("product_id is not null and region is not null and missing <> 0")
            .select("product_id", "region", "inventory_id", "store_id", (F.col("missing") > 0).alias("takes"),
                    F.abs("missing").alias("units"), F.when(F.col("missing") > 0, F.col("qty_on_hand")).otherwise(F.col("missing")).alias("turn")))
    line = Window.partitionBy("product_id", "region", "takes").orderBy("turn", "inventory_id").rowsBetween(Window.unboundedPreceding, 0)
    laid = rows.withColumn("end", F.sum("units").over(line)).withColumn("start", F.col("end") - F.col("units"))
    row = F.struct("inventory_id", "store_id", "end")
    walk = Window.partitionBy("product_id", "region").orderBy("start", "takes").rowsBetween(Window.unboundedPreceding, 0)
    met = laid.select("product_id", "region", "start", F.last(F.when(~F.col("takes"), row), True).over(walk).alias("giver"),
                      F.last(F.when(F.col("takes"), row), True).over(walk).alias("taker"))
    return (met.where("giver is not null and taker is not null")
            .withColumn("units", F.least("giver.end", "taker.end") - F.col("start")).where("units > 0")
            .select(F.col("giver.inventory_id").alias("from_inventory_id"), F.col("taker.inventory_id").alias("to_inventory_id"),
                    F.col("giver.store_id").alias("from_store_id"), F.col("taker.store_id").alias("to_store_id"),
                    "product_id", "region", "units"))


def top_inventory_alerts(inv: DataFrame, stores: DataFrame, products: DataFrame, n: int = 60) -> DataFrame:
    """The n rows labelled Low Stock or Out of Stock with the lowest quantity."""
    flagged = inv.where(F.col("status").isin(LOW_STOCK, OUT_OF_STOCK))
    return (flagged.join(stores.select("store_id", "store_name", "region"), "store_id")
            .join(products.select("product_id", "product_name", "category"), "product_id")
            .orderBy(F.col("qty_on_hand").asc_nulls_last(), "inventory_id").limit(n)
            .select("inventory_id", "store_name", "region", "product_name", "category", "qty_on_hand",
                    "reorder_level", "status"))


def inventory_status_counts(inv: DataFrame) -> DataFrame:
    """All rows, rows per stored status and the alert count (Low plus Out of Stock)."""
    s = F.col("status")
    return (inv.agg(F.count(F.lit(1)).alias("total_skus"), F.count_if(s == IN_STOCK).alias("in_stock"),
                    F.count_if(s == LOW_STOCK).alias("low_stock"), F.count_if(s == OUT_OF_STOCK).alias("out_of_stock"))
            .withColumn("alerts", F.col("low_stock") + F.col("out_of_stock")))


def inventory_by_category(inv: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: units on hand, stock value at unit cost and empty rows."""
    j = inv.join(products.select("product_id", "category", "unit_cost"), "product_id")
    return j.groupBy("category").agg(
        F.sum("qty_on_hand").cast("bigint").alias("units"),
        F.sum(F.col("qty_on_hand") * F.col("unit_cost")).cast(MONEY).alias("stock_value"),
        F.count_if(F.col("qty_on_hand") == 0).alias("out_of_stock"))


def stock_status_by_region(inv: DataFrame, stores: DataFrame) -> DataFrame:
    """Rows per store region and stored status; anything else or NULL counts as other."""
    s = F.col("status")
    return (inv.join(stores.select("store_id", "region"), "store_id").groupBy("region")
            .agg(F.count_if(s == IN_STOCK).alias("in_stock"), F.count_if(s == LOW_STOCK).alias("low_stock"),
                 F.count_if(s == OUT_OF_STOCK).alias("out_of_stock"),
                 F.count_if(s.isNull() | ~s.isin(*STOCK_STATUSES)).alias("other")))


def stockout_lost_revenue(inv: DataFrame, lines: DataFrame, as_of="2024-12-31", days: int = 30,
                          history_days: int = 365) -> DataFrame:
    """For each empty store-product row: last year's revenue, its daily mean and the loss over ``days``.

    Lines of the history window are reduced to one row per store-product
    pair, then semi-joined to the empty pairs, before the final join.
    """
    end = lit_date(as_of)
    empty = inv.where(F.col("qty_on_hand") == 0).select("inventory_id", "store_id", "product_id")
    recent = (lines.where((F.col("date") >= F.date_sub(end, history_days - 1)) & (F.col("date") <= end))
              .groupBy("store_id", "product_id").agg(F.sum("total_revenue").alias("_rev")))
    wanted = recent.join(empty.select("store_id", "product_id").distinct(), ["store_id", "product_id"], "left_semi")
    j = empty.join(wanted, ["store_id", "product_id"], "left")
    rev = F.coalesce("_rev", F.lit(0)).cast(MONEY)
    avg = rev.cast("double") / F.lit(float(history_days))
    return j.select("inventory_id", "store_id", "product_id", rev.alias("revenue_365"),
                    avg.alias("avg_daily_revenue"), (avg * F.lit(float(days))).alias("lost_revenue"))


def assign_inventory_ids(inv: DataFrame, prefix: str = "INV", width: int = 10) -> DataFrame:
    """Consecutive ids 1..n for distinct (store_id, product_id) pairs in key order, and a padded code."""
    pairs = (inv.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
             .select("store_id", "product_id").distinct())
    return assign_ids(pairs, ["store_id", "product_id"], "pair_id", prefix, width).select(
        "store_id", "product_id", "pair_id", F.col("pair_id_code").alias("pair_code"))
