"""Sales report jobs: read the tables of a folder and run the sales operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import baskets, sales
from shelfwise.operators.common import hot_keys
from shelfwise.sources.tables import StarTables


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, cost, profit, lines, customers and margin per month, region and store type."""
    t = StarTables(spark, data_dir)
    return sales.monthly_revenue(
        t.lines("date", "store_id", "customer_id", "total_revenue", "total_cost", "gross_profit"),
        t.stores())


def monthly_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per year, month and store region, in that order."""
    t = StarTables(spark, data_dir)
    return sales.monthly_revenue_by_region(t.lines("date", "store_id", "total_revenue"), t.stores())


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of all sales lines."""
    t = StarTables(spark, data_dir)
    return sales.sales_totals(t.lines("date", "total_revenue", "gross_profit"))


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines with store, product and customer attributes."""
    t = StarTables(spark, data_dir)
    # busy accounts are found on a sample of the raw rows, before the de-duplicating shuffle
    hot = hot_keys(t.raw("fact_transactions"), "customer_id")
    return sales.enrich_sales(
        t.lines("date", "store_id", "customer_id", "product_id", "quantity", "total_revenue", "gross_profit"),
        t.stores(), t.products(), t.customers(), hot)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit, lines and margin per month with the mean monthly margin."""
    t = StarTables(spark, data_dir)
    return sales.monthly_trend(t.lines("date", "total_revenue", "gross_profit"))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per observed sale date with a day index, month and weekday."""
    t = StarTables(spark, data_dir)
    return sales.daily_revenue(t.lines("date", "total_revenue"))


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per store region, smallest first."""
    t = StarTables(spark, data_dir)
    return sales.revenue_by_region(t.lines("store_id", "total_revenue"), t.stores())


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue share and margin per product category."""
    t = StarTables(spark, data_dir)
    return sales.category_share(t.lines("product_id", "total_revenue", "gross_profit"), t.products())


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue, profit, mean price and margin per product sold."""
    t = StarTables(spark, data_dir)
    return sales.product_performance(
        t.lines("product_id", "quantity", "total_revenue", "gross_profit", "final_unit_price"), t.products())


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and selling stores per store city."""
    t = StarTables(spark, data_dir)
    return sales.revenue_by_city(t.lines("store_id", "total_revenue"), t.stores())


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, revenue, shares and mean line revenue per sales channel."""
    t = StarTables(spark, data_dir)
    return sales.channel_mix(t.lines("channel", "total_revenue"))


def peak_season_share(spark: SparkSession, data_dir: str, months: tuple[int, ...] = (11, 12)) -> DataFrame:
    """Per year, the share of revenue earned in the peak months."""
    t = StarTables(spark, data_dir)
    return sales.peak_season_share(t.lines("date", "total_revenue"), months)


def revenue_per_store_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per store by region against the chain-wide revenue per store."""
    t = StarTables(spark, data_dir)
    return sales.revenue_per_store_index(t.lines("store_id", "total_revenue"), t.stores())


def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit, units and margin by subcategory, category and overall."""
    t = StarTables(spark, data_dir)
    return sales.category_hierarchy(t.lines("product_id", "quantity", "total_revenue", "gross_profit"),
                                    t.products())


def revenue_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue down region > store type > category > subcategory > product with shares of parent."""
    t = StarTables(spark, data_dir)
    return sales.revenue_decomposition(t.lines("store_id", "product_id", "total_revenue"),
                                       t.stores(), t.products())


def store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store with revenue, profit, customers, lines and productivity ratios."""
    t = StarTables(spark, data_dir)
    return sales.store_scorecard(
        t.stores(), t.lines("store_id", "customer_id", "total_revenue", "gross_profit"))


def restrict_by_region(spark: SparkSession, data_dir: str,
                       principal: str = "LEAD.NORTH@example.com") -> DataFrame:
    """The sales lines the principal's granted regions cover."""
    t = StarTables(spark, data_dir)
    return sales.restrict_by_region(t.lines("date", "store_id", "total_revenue"), t.stores(), t.grants(),
                                    principal)


def price_from_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """List price derived from cost and margin per product, with the gap to the stored price."""
    t = StarTables(spark, data_dir)
    return sales.price_from_margin(t.products())


def basket_pairs(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The product pairs most often bought together by one customer on one day."""
    t = StarTables(spark, data_dir)
    return baskets.basket_pairs(t.lines("date", "customer_id", "product_id"), n)


def revenue_bridge(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Each product's change in revenue on the year before, split into volume, price and range."""
    t = StarTables(spark, data_dir)
    return sales.revenue_bridge(t.lines("date", "product_id", "quantity", "total_revenue"), year)
