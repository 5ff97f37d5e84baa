"""Small typed frames built inside the tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = ("transaction_id string, date date, store_id string, customer_id string, product_id string, "
               "quantity int, total_revenue decimal(12,2), gross_profit decimal(12,2), "
               "final_unit_price decimal(10,2), total_cost decimal(12,2)")


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def lines(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (transaction_id, date, store_id, customer_id, product_id, quantity, revenue[, profit])."""
    full = []
    for r in rows:
        tid, date, store, cust, prod, qty, rev = r[:7]
        profit = r[7] if len(r) > 7 else None
        full.append((tid, d(date), store, cust, prod, qty, money(rev), money(profit), money(rev), None))
    return spark.createDataFrame(full, LINE_SCHEMA)


def stores(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (store_id, store_name, region, store_type, num_employees, monthly_rent)."""
    return spark.createDataFrame(
        [(s, n, None, r, t, None, None, e, None, money(rent)) for s, n, r, t, e, rent in rows],
        "store_id string, store_name string, city string, region string, store_type string, open_date date, "
        "sqft int, num_employees int, manager string, monthly_rent decimal(10,2)")


def products(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (product_id, product_name, category, unit_cost, unit_price, reorder_level)."""
    return spark.createDataFrame(
        [(p, n, c, None, None, money(cost), money(price), None, None, lvl, None) for p, n, c, cost, price, lvl in rows],
        "product_id string, product_name string, category string, subcategory string, brand string, "
        "unit_cost decimal(10,2), unit_price decimal(10,2), margin_pct decimal(5,2), supplier string, "
        "reorder_level int, weight_kg decimal(6,2)")


def customers(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (customer_id, first_name, last_name, age, loyalty_tier, email_opt_in)."""
    return spark.createDataFrame(
        [(c, f, la, None, a, None, None, None, t, o) for c, f, la, a, t, o in rows],
        "customer_id string, first_name string, last_name string, email string, age int, gender string, "
        "city string, registration_date date, loyalty_tier string, email_opt_in boolean")
