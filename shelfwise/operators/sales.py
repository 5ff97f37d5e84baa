"""Sales KPIs: revenue, margin and volume by time, place and product.

Inputs are sales lines with one row per transaction_id (see
``shelfwise.sources.tables``).  Dimension tables join on their keys; the
store and product dimensions are small enough for Spark's size-checked
broadcast, the customer dimension is joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import div_half_up, month_name, pct, ratio
from shelfwise.operators.common import join_dimension, totals, with_mean, with_total
from shelfwise.operators.sampling import filter_period

MONEY = "decimal(22,2)"


def enrich_sales(lines: DataFrame, stores: DataFrame, products: DataFrame,
                 customers: DataFrame, hot_customers: list | None = None) -> DataFrame:
    """Inner star join of lines to store, product and customer attributes.

    Stores and products are bounded and join by broadcast; the customer
    dimension grows with the data and joins by shuffle, with the lines of
    the busiest accounts (such as a shared walk-in account) salted over many
    tasks so no task receives all of their lines.  ``hot_customers`` lists
    those accounts; by default they are estimated from a sample of ``lines``.
    """
    s = stores.select("store_id", "region", "store_type", F.col("city").alias("store_city"))
    p = products.select("product_id", "category", "subcategory", "brand", F.col("unit_price").alias("list_price"))
    c = customers.select("customer_id", "loyalty_tier")
    base = (lines.select("transaction_id", "date", "store_id", "customer_id", "product_id", "quantity",
                         "total_revenue", "gross_profit")
            .join(s, "store_id").join(p, "product_id"))
    return (join_dimension(base, c, "customer_id", hot_customers, salt_by="transaction_id")
            .select("transaction_id", "date", "store_id", "customer_id", "product_id", "quantity",
                    "total_revenue", "gross_profit", "region", "store_type", "store_city", "category",
                    "subcategory", "brand", "list_price", "loyalty_tier"))


def sales_totals(lines: DataFrame) -> DataFrame:
    """One row: line count, first and last date, revenue, profit and margin percent."""
    return (lines.agg(F.count(F.lit(1)).alias("line_count"), F.min("date").alias("first_date"),
                      F.max("date").alias("last_date"), F.sum("total_revenue").alias("revenue"),
                      F.sum("gross_profit").alias("profit"))
            .withColumn("margin_pct", pct("profit", "revenue")))


def monthly_revenue(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, cost, profit, lines, customers and margin per month, region and store type."""
    keyed = (lines.join(stores.select("store_id", "region", "store_type"), "store_id")
             .withColumn("year", F.year("date")).withColumn("month", F.month("date")))
    keys = ["year", "month", "region", "store_type"]
    agg = totals(keyed, keys, {"total_revenue": "total_revenue", "total_cost": "total_cost",
                               "gross_profit": "gross_profit"},
                 lines="num_transactions", customers="unique_customers")
    return agg.select(
        "year", "month", month_name("year", "month").alias("month_name"), "region", "store_type",
        "total_revenue", "total_cost", "gross_profit", "num_transactions", "unique_customers",
        div_half_up("gross_profit", "total_revenue", 2, factor=100, precision=10).alias("gp_margin_pct"))


def monthly_revenue_by_region(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue per year, month and region, ordered by year, month, region (NULL last)."""
    return (lines.join(stores.select("store_id", "region"), "store_id")
            .groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "region")
            .agg(F.sum("total_revenue").alias("revenue"))
            .orderBy("year", "month", F.col("region").asc_nulls_last()))


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Per month start: revenue, profit, lines, margin percent and the mean monthly margin."""
    agg = (lines.groupBy(F.trunc("date", "month").alias("month_start"))
           .agg(F.sum("total_revenue").alias("revenue"), F.sum("gross_profit").alias("profit"),
                F.count(F.lit(1)).alias("txns"))
           .withColumn("margin_pct", pct("profit", "revenue")))
    return with_mean(agg, "margin_pct", "mean_margin_pct")


def daily_series(lines: DataFrame, by: list[str] | tuple[str, ...] = (), as_double: bool = True) -> DataFrame:
    """Revenue per observed date (per ``by`` group) with a 0-based row index ``t``.

    Days without lines get no row.  The index window is partitioned by the
    ``by`` columns; the single series has one row per calendar day, so its
    window stays small however many lines there are.
    """
    by = list(by)
    rev = F.sum("total_revenue")
    daily = lines.groupBy(*by, "date").agg((rev.cast("double") if as_double else rev).alias("revenue"))
    w = Window.partitionBy(*by).orderBy("date")
    return daily.withColumn("t", (F.row_number().over(w) - 1).cast("int"))


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per observed date with day index t, month and weekday (Monday 0)."""
    return (daily_series(lines, as_double=False)
            .select("date", "revenue", "t", F.month("date").alias("month"),
                    F.weekday("date").alias("dow")))


def revenue_by_region(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue per store region, smallest first."""
    return (lines.join(stores.select("store_id", "region"), "store_id")
            .groupBy("region").agg(F.sum("total_revenue").alias("revenue"))
            .orderBy("revenue", F.col("region").asc_nulls_first()))


def category_share(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, percent of total and margin percent per category, largest first."""
    agg = (lines.join(products.select("product_id", "category"), "product_id")
           .groupBy("category")
           .agg(F.sum("total_revenue").alias("revenue"), F.sum("gross_profit").alias("profit")))
    agg = with_total(agg, "revenue", "_all")
    return (agg.select("category", "revenue", pct("revenue", "_all").alias("share_pct"),
                       pct("profit", "revenue").alias("margin_pct"))
            .orderBy(F.col("revenue").desc(), "category"))


def product_performance(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per sold product: units, revenue, profit, mean selling price and margin percent.

    Lines are aggregated per product before the join, so the join sees one
    row per product instead of one per line.
    """
    agg = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"), F.sum("total_revenue").alias("total_revenue"),
        F.sum("gross_profit").alias("gross_profit"), F.sum("final_unit_price").alias("_price_sum"),
        F.count("final_unit_price").alias("_price_n"))
    return (agg.join(products.select("product_id", "product_name", "category", "subcategory", "brand"),
                     "product_id")
            .select("product_id", "product_name", "category", "subcategory", "brand", "units_sold",
                    "total_revenue", "gross_profit",
                    div_half_up("_price_sum", "_price_n", 2, den_scale=0, precision=10)
                    .alias("avg_selling_price"),
                    div_half_up("gross_profit", "total_revenue", 2, factor=100, precision=10)
                    .alias("margin_pct")))


def revenue_by_city(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue per store city and the number of stores with lines there."""
    per_store = lines.groupBy("store_id").agg(F.sum("total_revenue").alias("revenue"))
    return (per_store.join(stores.select("store_id", "city"), "store_id")
            .groupBy("city").agg(F.sum("revenue").cast(MONEY).alias("revenue"),
                                 F.count("store_id").alias("stores")))


def channel_mix(lines: DataFrame) -> DataFrame:
    """Per channel as stored: lines, revenue, their shares of the totals and mean line revenue."""
    agg = lines.groupBy("channel").agg(F.count(F.lit(1)).alias("txns"),
                                       F.sum("total_revenue").alias("revenue"))
    agg = with_total(with_total(agg, "txns", "_t"), "revenue", "_r")
    return agg.select("channel", "txns", "revenue", ratio("txns", "_t").alias("txn_share"),
                      ratio("revenue", "_r").alias("revenue_share"), ratio("revenue", "txns").alias("aov"))


def peak_season_share(lines: DataFrame, months: tuple[int, ...] = (11, 12)) -> DataFrame:
    """Per year: revenue, revenue in the peak months (0 if none) and its share."""
    peak = F.when(F.month("date").isin(*months), F.col("total_revenue"))
    return (lines.groupBy(F.year("date").alias("year"))
            .agg(F.sum("total_revenue").alias("revenue"),
                 F.coalesce(F.sum(peak), F.lit(0)).cast(MONEY).alias("peak_revenue"))
            .withColumn("peak_share", ratio("peak_revenue", "revenue")))


def revenue_per_store_index(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Per region: revenue per store and its percent gap to the chain-wide figure.

    Store counts come from the dimension, so stores without sales count;
    the chain-wide figure divides all revenue in non-NULL regions by all
    stores of non-NULL regions.  Regions without lines are left out.
    """
    regional = (lines.join(stores.select("store_id", "region"), "store_id")
                .where(F.col("region").isNotNull())
                .groupBy("region").agg(F.sum("total_revenue").alias("revenue"),
                                       F.count(F.lit(1)).alias("_lines")))
    counts = (stores.where(F.col("region").isNotNull())
              .groupBy("region").agg(F.count(F.lit(1)).alias("stores")))
    # one row per region of the dimension: a handful of rows, so a global window is cheap
    every = counts.join(regional, "region", "left")
    w = Window.partitionBy()
    network = F.try_divide(F.sum("revenue").over(w).cast("double"), F.sum("stores").over(w).cast("double"))
    out = (every.withColumn("_network", network)
           .withColumn("revenue_per_store", ratio("revenue", "stores"))
           .where(F.col("_lines").isNotNull()))
    return out.select("region", "revenue", "stores", "revenue_per_store",
                      (F.try_divide(F.col("revenue_per_store") - F.col("_network"), F.col("_network"))
                       * F.lit(100.0)).alias("gap_pct"))


def category_hierarchy(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, profit, units and margin per subcategory, category and overall.

    Lines are first reduced to one row per (category, subcategory); the
    roll-up then works on that small result instead of tripling every line.
    """
    base = (lines.join(products.select("product_id", "category", "subcategory"), "product_id")
            .groupBy("category", "subcategory")
            .agg(F.sum("total_revenue").alias("revenue"), F.sum("gross_profit").alias("profit"),
                 F.sum("quantity").alias("units")))
    rolled = base.rollup("category", "subcategory").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("profit").cast(MONEY).alias("profit"),
        F.sum("units").cast("bigint").alias("units"),
        (F.grouping("category") + F.grouping("subcategory")).cast("int").alias("level"))
    return rolled.select("level", "category", "subcategory", "revenue", "profit", "units",
                         ratio("profit", "revenue").alias("margin"))


DECOMPOSITION_PATH = ("region", "store_type", "category", "subcategory", "product_id")


def revenue_decomposition(lines: DataFrame, stores: DataFrame, products: DataFrame,
                          path: tuple[str, ...] = DECOMPOSITION_PATH) -> DataFrame:
    """Revenue at every level of a path with each node's share of its parent.

    Depth 0 is the grand total; depth k groups by the first k path columns.
    Lines are reduced to the finest level before the roll-up.  A node's
    parent revenue equals the sum over its siblings, so the share is a
    window sum over the siblings rather than a join back to the parent.
    """
    path = list(path)
    joined = (lines.join(stores.select("store_id", "region", "store_type"), "store_id")
              .join(products.select("product_id", "category", "subcategory"), "product_id"))
    base = joined.groupBy(*path).agg(F.sum("total_revenue").alias("revenue"))
    rolled = base.rollup(*path).agg(F.sum("revenue").cast(MONEY).alias("revenue"),
                                    *[F.grouping(c).alias(f"_g{i}") for i, c in enumerate(path)])
    depth = sum((1 - F.col(f"_g{i}")) for i in range(len(path)))
    rolled = rolled.withColumn("depth", depth.cast("int"))
    parents = [F.when(F.col("depth") > i + 1, F.col(c)).alias(f"_p{i}") for i, c in enumerate(path)]
    rolled = rolled.select("*", *parents)
    w = Window.partitionBy("depth", *[f"_p{i}" for i in range(len(path))])
    share = F.when(F.col("depth") == 0, F.lit(1.0)).otherwise(
        ratio(F.col("revenue"), F.sum("revenue").over(w)))
    return rolled.select("depth", *path, "revenue", share.alias("share_of_parent"))


def store_scorecard(stores: DataFrame, lines: DataFrame) -> DataFrame:
    """Every store with revenue, profit, customers, lines, revenue per employee and to rent."""
    per_store = totals(lines, ["store_id"], {"total_revenue": "total_revenue", "total_profit": "gross_profit"},
                       lines="total_transactions", customers="unique_customers")
    s = stores.select("store_id", "store_name", "region", "store_type", "num_employees", "monthly_rent")
    return (s.join(per_store, "store_id", "left")
            .select("store_id", "store_name", "region", "store_type", "num_employees", "monthly_rent",
                    "total_revenue", "total_profit",
                    F.coalesce("unique_customers", F.lit(0)).cast("bigint").alias("unique_customers"),
                    F.coalesce("total_transactions", F.lit(0)).cast("bigint").alias("total_transactions"),
                    div_half_up("total_revenue", "num_employees", 0, den_scale=0).alias("revenue_per_employee"),
                    div_half_up("total_revenue", "monthly_rent", 2).alias("revenue_to_rent_ratio")))


def restrict_by_region(lines: DataFrame, stores: DataFrame, grants: DataFrame, principal: str) -> DataFrame:
    """The lines a principal may see: stores in regions granted to its e-mail (any case).

    The grant list is reduced to the principal's distinct regions and used
    in a semi join, so a repeated grant never repeats a line.  This filters
    data for reports; it is not an access-control boundary.
    """
    granted = (grants.where(F.lower("email") == F.lower(F.lit(principal)))
               .select("region").distinct())
    return (lines.select("transaction_id", "date", "store_id", "total_revenue")
            .join(stores.select("store_id", "region"), "store_id")
            .join(granted, "region", "left_semi")
            .select("transaction_id", "date", "store_id", "region", "total_revenue"))


def price_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Price lines from the catalogue: per-unit discount from a rate, cent rounding at each step.

    ``lines`` carries transaction_id, product_id, quantity and rate (the
    discount as a fraction of the price).  A missing unit cost gives NULL
    cost and profit.
    """
    p = products.select("product_id", F.col("unit_price").alias("_price"), F.col("unit_cost").alias("_cost"))
    j = lines.join(p, "product_id")
    discount = F.round(F.col("rate") * F.col("_price"), 2).cast("decimal(10,2)")
    j = j.withColumn("discount_amount", discount)
    j = j.withColumn("final_unit_price", F.round(F.col("_price") - F.col("discount_amount"), 2).cast("decimal(10,2)"))
    return j.select(
        "transaction_id", F.col("rate").cast("decimal(3,2)").alias("rate"),
        F.col("_price").alias("unit_price"), "discount_amount", "final_unit_price",
        F.round(F.col("final_unit_price") * F.col("quantity"), 2).cast("decimal(12,2)").alias("total_revenue"),
        F.round(F.col("_cost") * F.col("quantity"), 2).cast("decimal(12,2)").alias("total_cost"),
        F.round((F.col("final_unit_price") - F.col("_cost")) * F.col("quantity"), 2)
        .cast("decimal(12,2)").alias("gross_profit"))


def price_from_margin(products: DataFrame) -> DataFrame:
    """List price implied by unit cost and margin percent, and its gap to the stored price."""
    margin = F.col("margin_pct")
    derived = F.when(margin < 100, div_half_up("unit_cost", F.lit(100) - margin, 2, factor=100, precision=12))
    return (products.select("product_id", "unit_cost", "margin_pct", "unit_price",
                            derived.alias("derived_price"))
            .select("product_id", "unit_cost", "margin_pct", "derived_price",
                    (F.col("unit_price") - F.col("derived_price")).cast("decimal(12,2)").alias("price_gap")))


def revenue_bridge(lines: DataFrame, year: int = 2024) -> DataFrame:
    """Why each product's revenue changed from the year before: volume, price, or its being new or gone.

    The volume effect values the change in units at the old revenue per unit;
    the price effect is what is left.  A product without units in one of the
    years has a range effect alone.  The three add up to the whole change.
    """
    both = filter_period(lines, start=f"{year - 1}-01-01", end=f"{year + 1}-01-01")
    now = F.year("date") == year
    sums = both.groupBy("product_id").agg(*[
        F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0)).alias(name) for name, when, column in (
            ("base_revenue", ~now, "total_revenue"), ("revenue", now, "total_revenue"),
            ("base_units", ~now, "quantity"), ("units", now, "quantity"))])
    sold = (F.col("units") > 0) & (F.col("base_units") > 0)
    change = F.col("revenue") - F.col("base_revenue")
    volume = div_half_up((F.col("units") - F.col("base_units")) * F.col("base_revenue"), "base_units", 2, den_scale=0)
    effects = sums.withColumn("volume_effect", F.when(sold, volume).otherwise(0).cast(MONEY))
    return effects.select(
        "product_id", F.col("base_revenue").cast(MONEY).alias("base_revenue"), F.col("revenue").cast(MONEY).alias("revenue"), "volume_effect",
        F.when(sold, change - F.col("volume_effect")).otherwise(0).cast(MONEY).alias("price_effect"),
        F.when(sold, 0).otherwise(change).cast(MONEY).alias("range_effect"))
