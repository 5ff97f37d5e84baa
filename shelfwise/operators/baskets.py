"""Products bought together: pair counts over customer-day baskets.

A basket is the lines of one identified customer on one day.  Lines are
first reduced to one row per (basket, product) with its line count, so a
basket contributes at most one row per distinct product -- bounded by the
catalogue, however many lines it has -- and a product bought n_a times
pairs with one bought n_b times as n_a x n_b without emitting line pairs.
The pair rows are combined map-side per (product_a, product_b) before
the final count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.customers import buyer_lines
from shelfwise.session import fresh_path


def basket_products(lines: DataFrame) -> DataFrame:
    """One row per (customer_id, date, product_id) of identified buyers with its line count."""
    return (buyer_lines(lines).where(F.col("product_id").isNotNull())
            .groupBy("customer_id", "date", "product_id").agg(F.count(F.lit(1)).alias("n")))


def basket_pairs(lines: DataFrame, n: int = 20) -> DataFrame:
    """The n product pairs (a < b) with the highest co-purchase count, ties by product ids."""
    # both sides of the self-join read one stored copy instead of reducing the lines twice; it is
    # nearly as long as the sales table, so it is kept in columns
    path = fresh_path(lines.sparkSession, "baskets")
    basket_products(lines).write.parquet(path)
    items = lines.sparkSession.read.parquet(path)
    a = items.select("customer_id", "date", F.col("product_id").alias("product_a"), F.col("n").alias("n_a"))
    b = items.select("customer_id", "date", F.col("product_id").alias("product_b"), F.col("n").alias("n_b"))
    pairs = (a.join(b, ["customer_id", "date"]).where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum(F.col("n_a") * F.col("n_b")).alias("co_purchase_count")))
    return pairs.orderBy(F.col("co_purchase_count").desc(), "product_a", "product_b").limit(n)
