"""Cleaning, segment moves, transfers, recommendations and review sentiment: hand-built cases and laws."""

import os
import tempfile
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from shelfwise.operators import inventory, migration, recommendations
from shelfwise.plans import loading
from shelfwise.sources.tables import StarTables
from tests import builders as b


def fresh():
    return os.path.join(tempfile.mkdtemp(prefix="planning-"), "out")


def test_cleaning_again_changes_nothing(spark, odd_dir):
    out = fresh()
    first = loading.clean_star_schema(spark, odd_dir, out).collect()
    again = loading.clean_star_schema(spark, out).collect()
    assert any(r.changed for r in first) and not any(r.changed for r in again)
    assert [(r.column_name, r.rows_written, r.unknown) for r in first] == [(r.column_name, r.rows_written, r.unknown) for r in again]


def test_segment_moves_add_up(spark, mid_dir):
    lines = StarTables(spark, mid_dir).lines("date", "customer_id", "total_revenue")
    moves = migration.segment_migration(lines).collect()
    ends = sorted({r.quarter_end for r in moves})
    for now, later in zip(ends, ends[1:]):
        reached, left = Counter(), Counter()
        for r in moves:
            if r.quarter_end == now:
                reached[r.to_segment] += r.customers
            if r.quarter_end == later and r.from_segment is not None:
                left[r.from_segment] += r.customers
        assert reached == left
    cut = ends[len(ends) // 2]
    earlier = migration.segment_migration(lines.where(F.col("date") <= F.lit(cut))).collect()
    assert sorted(map(str, earlier)) == sorted(str(r) for r in moves if r.quarter_end <= cut)


def test_quarters_without_lines(spark):
    lines = b.lines(spark, [("T1", "2023-02-10", "S1", "C1", "P1", 1, None), ("T2", "2023-08-10", "S1", "C2", "P1", 1, 7),
                            ("T3", "2023-08-10", "S1", None, "P1", 1, 7), ("T4", "2023-11-10", "S1", "C000000000", "P1", 1, 7)])
    got = migration.segment_migration(lines).groupBy("quarter_end").agg(F.sum("customers"), F.sum("revenue")).collect()
    assert sorted(tuple(r) for r in got) == [(b.d("2023-03-31"), 1, 0), (b.d("2023-06-30"), 1, 0), (b.d("2023-09-30"), 2, 7)]
    assert migration.segment_migration(lines.limit(0)).collect() == []


def test_transfers_by_turn(spark):
    shops = b.stores(spark, [(s, s, region, None, None, None) for s, region in (("A", "North"), ("B", "North"), ("C", "North"), ("D", "South"), ("E", None))])
    # Needs: 3 lacks 6, 4 lacks 2.  Surpluses: 2 has 5, 1 has 4.  Another region, a full shelf and rows without a value stay out.
    rows = [(1, "A", "P", 14, 10), (2, "B", "P", 15, 10), (3, "C", "P", 4, 10), (4, "C", "P", 8, 10), (5, "D", "P", 99, 1), (6, "A", "P", 10, 10),
            (7, "A", "Q", 0, 10), (8, "E", "P", 99, 1), (9, "A", None, 99, 1), (10, "A", "P", None, 1), (11, "A", "P", 99, None)]
    stock = spark.createDataFrame(rows, "inventory_id long, store_id string, product_id string, qty_on_hand int, reorder_level int")
    got = inventory.stock_transfers(stock, shops).collect()
    assert sorted((r.from_inventory_id, r.to_inventory_id, r.units) for r in got) == [(1, 3, 1), (1, 4, 2), (2, 3, 5)]


def test_transfers_leave_no_gap(spark, odd_dir):
    t = StarTables(spark, odd_dir)
    stock = t.inventory("store_id", "product_id", "qty_on_hand", "reorder_level")
    left = {r.inventory_id: r.qty_on_hand - r.reorder_level for r in stock.where("qty_on_hand + reorder_level is not null").collect()}
    need, spare, moved = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in stock.join(t.stores("store_id", "region"), "store_id").where("region is not null and product_id is not null").collect():
        room = left.get(r.inventory_id, 0)
        (need if room < 0 else spare)[r.product_id, r.region] += abs(room)
    for r in inventory.stock_transfers(stock, t.stores()).collect():
        assert left[r.from_inventory_id] >= r.units > 0 >= left[r.to_inventory_id] + r.units
        left[r.from_inventory_id] -= r.units
        left[r.to_inventory_id] += r.units
        moved[r.product_id, r.region] += r.units
    assert moved and all(moved[key] == min(need[key], spare[key]) for key in need | spare)


def test_recommendations(spark):
    own = {"C1": "AB", "C2": "ABC", "C3": "BC", "C4": "D", "C5": "A", "C000000000": "AD", None: "AD"}
    lines = spark.createDataFrame([(c, p) for c, products in own.items() for p in products + products[0] + "X"], "customer_id string, product_id string")
    products = spark.createDataFrame([(p,) for p in "ABCDE"], "product_id string")
    got = {(r.customer_id, r.rank): (r.product_id, r.score) for r in recommendations.recommend(lines, products).collect()}
    ab, ac, bc = 2 / 3, 1 / 6 ** .5, 2 / 6 ** .5
    assert got == {("C1", 1): ("C", round(ac + bc, 9)), ("C3", 1): ("A", round(ab + ac, 9)),
                   ("C5", 1): ("B", round(ab, 9)), ("C5", 2): ("C", round(ac, 9))}
    assert len(recommendations.recommend(lines, products, 1).collect()) == 3
    in_blocks = recommendations.recommend(lines, products, cells=10).collect()
    assert len(in_blocks) == 4 and {(r.customer_id, r.rank): (r.product_id, r.score) for r in in_blocks} == got
    assert recommendations.recommend(lines.limit(0), products).collect() == recommendations.recommend(lines, products.limit(0)).collect() == []
