"""Top-k reports: best stores, products and categories.

Each report aggregates first, then takes the first k rows of a total order
(``orderBy().limit()`` plans as a top-k per partition plus a merge, never a
full sort), and ranks only the kept rows: every row with more revenue sorts
before the cut, so the rank among the kept rows is the rank among all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import div_half_up, lit_date, pct, ratio
from shelfwise.operators.ranking import top_n

MONEY = "decimal(22,2)"


def _year_lines(lines: DataFrame, year: int | None) -> DataFrame:
    if year is None:
        return lines
    return lines.where((F.col("date") >= lit_date(f"{year}-01-01")) & (F.col("date") < lit_date(f"{year + 1}-01-01")))


def top_stores(lines: DataFrame, stores: DataFrame, n: int = 10) -> DataFrame:
    """The n store names with most revenue: profit, lines, margin and whether it beats the mean margin.

    The mean margin is over all store names, computed once as a scalar.
    """
    per_store = lines.groupBy("store_id").agg(F.sum("total_revenue").alias("_r"), F.sum("gross_profit").alias("_p"),
                                               F.count(F.lit(1)).alias("_n"))
    named = (per_store.join(stores.select("store_id", "store_name"), "store_id")
             .groupBy("store_name").agg(F.sum("_r").cast(MONEY).alias("revenue"),
                                        F.sum("_p").cast(MONEY).alias("profit"), F.sum("_n").alias("txns"))
             .withColumn("margin_pct", pct("profit", "revenue")))
    mean_margin = named.agg(F.avg("margin_pct")).scalar()
    top = top_n(named, n, [F.col("revenue").desc(), F.col("store_name")])
    return top.select("store_name", "revenue", "profit", "txns", "margin_pct",
                      (F.col("margin_pct") >= mean_margin).alias("above_avg"))


def _product_groups(lines: DataFrame, products: DataFrame, keys: list[str], extra: dict) -> DataFrame:
    per_product = lines.groupBy("product_id").agg(*[agg.alias(name) for name, agg in extra.items()])
    grouped = per_product.join(products.select("product_id", *keys), "product_id").groupBy(*keys)
    return grouped.agg(*[F.sum(name).alias(name) for name in extra])


def top_products(lines: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The n (product_name, category) groups with most revenue, with rank and units."""
    g = _product_groups(lines, products, ["product_name", "category"],
                        {"revenue": F.sum("total_revenue"), "units": F.sum("quantity")})
    g = g.withColumn("revenue", F.col("revenue").cast(MONEY))
    order = [F.col("revenue").desc(), F.col("product_name"), F.col("category").asc_nulls_first()]
    top = top_n(g, n, order, rank_by=F.col("revenue"))
    return top.select("rank", "product_name", "category", "revenue", F.col("units").cast("bigint").alias("units"))


def product_ranking(lines: DataFrame, products: DataFrame, n: int = 50) -> DataFrame:
    """The n products (name, category, subcategory, brand) with most revenue and their KPIs."""
    keys = ["product_name", "category", "subcategory", "brand"]
    p = products.where(F.col("category").isNotNull() & F.col("subcategory").isNotNull() & F.col("brand").isNotNull())
    g = _product_groups(lines, p, keys, {"units": F.sum("quantity"), "revenue": F.sum("total_revenue"),
                                         "profit": F.sum("gross_profit"), "txns": F.count(F.lit(1))})
    g = g.select(*keys, F.col("units").cast("bigint").alias("units"), F.col("revenue").cast(MONEY).alias("revenue"),
                 F.col("profit").cast(MONEY).alias("profit"), F.col("txns").cast("bigint").alias("txns"))
    top = top_n(g, n, [F.col("revenue").desc(), *[F.col(k) for k in keys]], rank_by=F.col("revenue"))
    return top.select("rank", *keys, "units", "revenue", "profit", "txns", ratio("profit", "revenue").alias("margin"),
                      ratio("revenue", "units").alias("avg_price"))


def top_products_rated(lines: DataFrame, products: DataFrame, reviews: DataFrame, n: int = 10) -> DataFrame:
    """The n (product_name, category) groups with most revenue and their mean review rating.

    Lines and reviews are each aggregated per product before they meet, so
    a product's revenue is never multiplied by its review count.
    """
    keys = ["product_name", "category"]
    g = _product_groups(lines, products, keys, {"revenue": F.sum("total_revenue"), "units": F.sum("quantity")})
    per_product_reviews = reviews.groupBy("product_id").agg(
        F.sum("rating").alias("_rs"), F.count("rating").alias("_rn"))
    rated = (per_product_reviews.join(products.select("product_id", *keys), "product_id")
             .groupBy(*keys).agg(F.sum("_rs").alias("_rs"), F.sum("_rn").alias("_rn")))
    cond = g["product_name"].eqNullSafe(rated["product_name"]) & g["category"].eqNullSafe(rated["category"])
    j = g.join(rated, cond, "left").select(g["product_name"], g["category"], "revenue", "units", "_rs", "_rn")
    j = j.withColumn("revenue", F.col("revenue").cast(MONEY))
    order = [F.col("revenue").desc(), F.col("product_name"), F.col("category").asc_nulls_first()]
    top = top_n(j, n, order, rank_by=F.col("revenue"))
    return top.select("rank", "product_name", "category", "revenue", F.col("units").cast("bigint").alias("units"),
                      div_half_up("_rs", "_rn", 2, num_scale=0, den_scale=0, precision=10).alias("avg_rating"))


def top_category_per_region(lines: DataFrame, stores: DataFrame, products: DataFrame,
                            year: int | None = 2024) -> DataFrame:
    """Per region, the category with most revenue in the year; ties go to the first name."""
    g = (_year_lines(lines, year)
         .join(stores.select("store_id", "region"), "store_id")
         .join(products.select("product_id", "category"), "product_id")
         .where(F.col("region").isNotNull() & F.col("category").isNotNull())
         .groupBy("region", "category").agg(F.sum("total_revenue").alias("revenue")))
    w = Window.partitionBy("region").orderBy(F.col("revenue").desc(), F.col("category"))
    return g.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_products_by_review_weight(lines: DataFrame, products: DataFrame, reviews: DataFrame, n: int = 10) -> DataFrame:
    """The n (product_name, category) groups with most revenue when every line counts once per review of its product.

    That is what a direct join of lines to reviews gives, as older reports
    did; lines of products without reviews count once.  A NULL revenue ranks
    above any number.
    """
    sold = lines.groupBy("product_id").agg(F.sum("total_revenue").alias("_r"), F.sum("quantity").alias("_q"),
                                           F.count(F.lit(1)).alias("_n"))
    rated = reviews.groupBy("product_id").agg(F.sum("rating").alias("_rs"), F.count("rating").alias("_rn"),
                                              F.count(F.lit(1)).alias("_w"))
    weight = F.coalesce("_w", F.lit(1))
    groups = (sold.join(products.select("product_id", "product_name", "category"), "product_id")
              .join(rated, "product_id", "left").groupBy("product_name", "category")
              .agg(F.sum(F.col("_r") * weight).cast(MONEY).alias("revenue"), F.sum(F.col("_q") * weight).alias("units"),
                   F.sum(F.col("_rs") * F.col("_n")).alias("_rs"), F.sum(F.col("_rn") * F.col("_n")).alias("_rn")))
    most = F.col("revenue").desc_nulls_first()
    top = top_n(groups, n, [most, F.col("product_name"), F.col("category").asc_nulls_first()])
    return top.select(F.rank().over(Window.orderBy(most)).cast("int").alias("rank"), "product_name", "category", "revenue",
                      F.col("units").cast("bigint").alias("units"),
                      div_half_up("_rs", "_rn", 2, num_scale=0, den_scale=0, precision=10).alias("avg_rating"))
