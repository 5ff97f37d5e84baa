"""Typed schemas of the star tables, as the source system declares them."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, B, TS = StringType(), IntegerType(), LongType(), DateType(), BooleanType(), TimestampType()


def dec(p: int, s: int) -> DecimalType:
    return DecimalType(p, s)


DIM_STORES = _schema(
    ("store_id", S), ("store_name", S), ("city", S), ("region", S), ("store_type", S),
    ("open_date", D), ("sqft", I), ("num_employees", I), ("manager", S), ("monthly_rent", dec(10, 2)))

DIM_PRODUCTS = _schema(
    ("product_id", S), ("product_name", S), ("category", S), ("subcategory", S), ("brand", S),
    ("unit_cost", dec(10, 2)), ("unit_price", dec(10, 2)), ("margin_pct", dec(5, 2)), ("supplier", S),
    ("reorder_level", I), ("weight_kg", dec(6, 2)))

# The raw export adds lifetime_orders (always 0); the loaded table drops it.
DIM_CUSTOMERS_RAW = _schema(
    ("customer_id", S), ("first_name", S), ("last_name", S), ("email", S), ("age", I), ("gender", S),
    ("city", S), ("registration_date", D), ("loyalty_tier", S), ("email_opt_in", B), ("lifetime_orders", I))

DIM_CUSTOMERS = StructType([f for f in DIM_CUSTOMERS_RAW.fields if f.name != "lifetime_orders"])

FACT_TRANSACTIONS = _schema(
    ("transaction_id", S), ("date", D), ("store_id", S), ("customer_id", S), ("product_id", S),
    ("quantity", I), ("unit_price", dec(10, 2)), ("discount_amount", dec(10, 2)),
    ("final_unit_price", dec(10, 2)), ("total_revenue", dec(12, 2)), ("total_cost", dec(12, 2)),
    ("gross_profit", dec(12, 2)), ("payment_method", S), ("channel", S), ("ingested_at", TS))

FACT_INVENTORY = _schema(
    ("inventory_id", L), ("store_id", S), ("product_id", S), ("qty_on_hand", I), ("reorder_level", I),
    ("last_restocked", D), ("status", S), ("snapshot_date", D))

FACT_REVIEWS = _schema(
    ("review_id", S), ("transaction_id", S), ("customer_id", S), ("product_id", S), ("store_id", S),
    ("review_date", D), ("rating", I), ("sentiment", S), ("review_text", S))

USER_REGION_MAP = _schema(("email", S), ("region", S))

# Input schema of each raw table, by table name.
RAW_SCHEMAS = {
    "dim_stores": DIM_STORES,
    "dim_products": DIM_PRODUCTS,
    "dim_customers": DIM_CUSTOMERS_RAW,
    "fact_transactions": FACT_TRANSACTIONS,
    "fact_inventory": FACT_INVENTORY,
    "fact_reviews": FACT_REVIEWS,
    "user_region_map": USER_REGION_MAP,
}

# Primary key (first column) of each table.
PRIMARY_KEYS = {
    "dim_stores": "store_id",
    "dim_products": "product_id",
    "dim_customers": "customer_id",
    "fact_transactions": "transaction_id",
    "fact_inventory": "inventory_id",
    "fact_reviews": "review_id",
}

# Declared widths of the source system's VARCHAR columns, per table.
STRING_WIDTHS = {
    "dim_stores": {"store_id": 10, "store_name": 100, "city": 60, "region": 30, "store_type": 30,
                   "manager": 100},
    "dim_products": {"product_id": 10, "product_name": 150, "category": 60, "subcategory": 60, "brand": 60,
                     "supplier": 60},
    "dim_customers": {"customer_id": 10, "first_name": 50, "last_name": 50, "email": 100, "gender": 10,
                      "city": 60, "loyalty_tier": 20},
    "fact_transactions": {"transaction_id": 15, "store_id": 10, "customer_id": 10, "product_id": 10,
                          "payment_method": 30, "channel": 20},
    "fact_inventory": {"store_id": 10, "product_id": 10, "status": 20},
    "fact_reviews": {"review_id": 10, "transaction_id": 15, "customer_id": 10, "product_id": 10,
                     "store_id": 10, "sentiment": 20},
}

# Columns that must never be NULL, beyond the primary keys.
NOT_NULL = {
    "dim_stores": ["store_name"],
    "dim_products": ["product_name"],
    "fact_transactions": ["date"],
}

# Foreign keys: (table, column) -> (referenced table, referenced column).
FOREIGN_KEYS = {
    ("fact_transactions", "store_id"): ("dim_stores", "store_id"),
    ("fact_transactions", "product_id"): ("dim_products", "product_id"),
    ("fact_transactions", "customer_id"): ("dim_customers", "customer_id"),
    ("fact_inventory", "store_id"): ("dim_stores", "store_id"),
    ("fact_inventory", "product_id"): ("dim_products", "product_id"),
    ("fact_reviews", "store_id"): ("dim_stores", "store_id"),
    ("fact_reviews", "product_id"): ("dim_products", "product_id"),
    ("fact_reviews", "customer_id"): ("dim_customers", "customer_id"),
    ("fact_reviews", "transaction_id"): ("fact_transactions", "transaction_id"),
}

# Inclusive value ranges.
RANGES = {("fact_reviews", "rating"): (1, 5)}
