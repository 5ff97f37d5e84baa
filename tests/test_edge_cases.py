"""Hand-built boundary cases: ties, NULLs, gaps and the documented compatibility switches.

All rows here are made up for the tests.
"""

from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.functions.columns import churn_risk_band, full_name, rfm_segment
from shelfwise.ml import churn
from shelfwise.operators import (baskets, customers, inventory, ranking, reports, sales, timeseries, topk)
from shelfwise.operators import measures
from tests import builders as b


def test_line_pricing(spark):
    prods = b.products(spark, [("P1", "Lamp", "Home", 60, 100, 10)])
    ln = spark.createDataFrame([("T1", "P1", 3, Decimal("0.15"))], "transaction_id string, product_id string, "
                               "quantity int, rate decimal(3,2)")
    r = sales.price_lines(ln, prods).first()
    assert (r.discount_amount, r.final_unit_price, r.total_revenue, r.total_cost, r.gross_profit) == (
        Decimal("15.00"), Decimal("85.00"), Decimal("255.00"), Decimal("180.00"), Decimal("75.00"))


def test_price_lines_missing_cost_gives_null_cost_and_profit(spark):
    prods = b.products(spark, [("P1", "Lamp", "Home", None, 100, 10)])
    ln = spark.createDataFrame([("T1", "P1", 2, Decimal("0.10"))],
                               "transaction_id string, product_id string, quantity int, rate decimal(3,2)")
    r = sales.price_lines(ln, prods).first()
    assert r.total_revenue == Decimal("180.00") and r.total_cost is None and r.gross_profit is None


def test_review_fan_out(spark):
    prods = b.products(spark, [("P1", "Lamp", "Home", 5, 10, 10)])
    ln = b.lines(spark, [("T1", "2024-01-01", "S1", "C1", "P1", 1, 10), ("T2", "2024-01-02", "S1", "C2", "P1", 2, 20)])
    reviews = spark.createDataFrame([("P1", 5), ("P1", 4), ("P1", 3)], "product_id string, rating int")
    plain = topk.top_products_rated(ln, prods, reviews).first()
    fanned = topk.top_products_by_review_weight(ln, prods, reviews).first()
    assert plain.revenue == Decimal("30.00") and plain.avg_rating == Decimal("4.00")
    assert fanned.revenue == Decimal("90.00")


def _stock(spark):
    inv = spark.createDataFrame(
        [(1, "S1", "P1", 0, 10, None, "Low Stock"), (2, "S1", "P1", 9, 10, None, "Low Stock"),
         (3, "S1", "P1", 10, 10, None, "In Stock"), (4, "S1", "P1", 11, 10, None, "In Stock")],
        "inventory_id bigint, store_id string, product_id string, qty_on_hand int, reorder_level int, "
        "last_restocked date, status string")
    return inv, b.products(spark, [("P1", "Lamp", "Home", 5, 10, 10)]), b.stores(spark, [("S1", "One", "North",
                                                                                           "Express", 5, 100)])


def test_stock_edges(spark):
    inv, prods, st = _stock(spark)
    status = [r.status for r in inventory.stock_status(inv, prods).orderBy("inventory_id").collect()]
    assert status == ["Out of Stock", "Low Stock", "In Stock", "In Stock"]
    compat = [r.status for r in inventory.stock_status(inv, prods, compat=True).orderBy("inventory_id").collect()]
    assert compat == ["Low Stock", "Low Stock", "In Stock", "In Stock"]
    assert inventory.reorder_alerts(inv, st, prods).count() == 3
    assert inventory.top_inventory_alerts(inv, st, prods).count() == 2


def test_risk_band_edges(spark):
    df = spark.createDataFrame([(0.0,), (0.3,), (0.6,), (1.0,)], "p double")
    assert [r[0] for r in df.select(churn_risk_band("p")).collect()] == ["Low Risk", "Low Risk", "Medium Risk",
                                                                         "High Risk"]
    assert [r[0] for r in df.select(churn_risk_band("p", compat=True)).collect()] == [None, "Low Risk",
                                                                                      "Medium Risk", "High Risk"]


def test_idle_day_bands(spark):
    days = [60, 61, 90, 91, 180, 181]
    import datetime as dt
    as_of = dt.date(2024, 12, 31)
    rows = [(f"T{i}", (as_of - dt.timedelta(days=n)).isoformat(), "S1", f"C{i}", "P1", 1, 10) for i, n in enumerate(days)]
    cust = b.customers(spark, [(f"C{i}", "A", "B", 30, "Gold", True) for i in range(len(days))])
    out = {r.days_inactive: r.churn_risk for r in customers.churn_by_recency(cust, b.lines(spark, rows)).collect()}
    assert out == {61: "Active", 90: "Active", 91: "Medium Risk", 180: "Medium Risk", 181: "High Risk"}


def test_rfm_label_rules(spark):
    df = spark.createDataFrame([(4, 1, 1), (1, 2, 2), (1, 4, 4)], "r int, f int, m int")
    quant = df.select(rfm_segment(F.col("r") + F.col("f") + F.col("m"))).collect()
    assert [x[0] for x in quant] == ["At Risk", "At Risk", "Potential Loyalists"]
    tiles = df.select(customers.ntile_segment(F.col("r"), F.col("f"), F.col("m"),
                                              F.col("r") + F.col("f") + F.col("m"))).collect()
    assert [x[0] for x in tiles] == ["New Customers", "Hibernating", "Potential Loyalists"]


def test_uneven_tiles(spark):
    df = spark.createDataFrame([(f"C{i}", i) for i in range(7)], "customer_id string, v int")
    numbered = ranking.global_row_number(df, ["v", "customer_id"], "i")
    tiles = [r.t for r in numbered.select("v", ranking.ntile_of(F.col("i"), F.lit(7), 5).alias("t"))
             .orderBy("v").collect()]
    assert tiles == [1, 1, 2, 2, 3, 4, 5]


def test_tied_stores_share_rank_and_running_total(spark):
    st = b.stores(spark, [("S1", "A", "North", "Express", 5, 1), ("S2", "B", "North", "Express", 5, 1),
                          ("S3", "C", "North", "Express", 5, 1)])
    ln = b.lines(spark, [("T1", "2024-03-01", "S1", "C1", "P1", 1, 100), ("T2", "2024-03-01", "S2", "C1", "P1", 1, 100),
                         ("T3", "2024-03-01", "S3", "C1", "P1", 1, 50)])
    out = sorted((r.region_rank, r.running_regional_total) for r in timeseries.store_rank_running_total(ln, st).collect())
    assert out == [(1, Decimal("200.00")), (1, Decimal("200.00")), (3, Decimal("250.00"))]


def test_repeated_basket_item_counts_line_pairs(spark):
    ln = b.lines(spark, [("T1", "2024-03-01", "S1", "C1", "A", 1, 1), ("T2", "2024-03-01", "S1", "C1", "A", 1, 1),
                         ("T3", "2024-03-01", "S2", "C1", "B", 1, 1), ("T4", "2024-03-01", "S1", "C000000000", "A", 1, 1),
                         ("T5", "2024-03-01", "S1", "C000000000", "B", 1, 1)])
    out = [tuple(r) for r in baskets.basket_pairs(ln).collect()]
    assert out == [("A", "B", 2)]


def test_iso_week_boundary(spark):
    ln = b.lines(spark, [("T1", "2022-01-01", "S1", "C1", "P1", 1, 10), ("T2", "2022-12-30", "S1", "C1", "P1", 1, 20)])
    assert timeseries.weekly_moving_average(ln).count() == 2
    assert timeseries.weekly_moving_average(ln, compat=True).count() == 1


def test_total_row_recomputes_customers_and_mean(spark):
    st = b.stores(spark, [("S1", "A", "North", "Express", 5, 1), ("S2", "B", "South", "Express", 5, 1)])
    prods = b.products(spark, [("P1", "Lamp", "Home", 1, 2, 1)])
    ln = b.lines(spark, [("T1", "2024-02-01", "S1", "C1", "P1", 1, 10), ("T2", "2024-02-02", "S1", "C1", "P1", 1, 20),
                         ("T3", "2024-02-03", "S2", "C1", "P1", 1, 60), ("T4", "2023-02-01", "S1", "C9", "P1", 1, 5),
                         ("T5", "2023-02-01", "S2", "C9", "P1", 1, 5)])
    total = [r for r in reports.regional_performance(ln, st, prods).collect() if r.region == "TOTAL"][0]
    assert total.customers == 1 and total.aov == 30.0
    compat = [r for r in reports.regional_performance(ln, st, prods, compat=True).collect() if r.region == "TOTAL"][0]
    assert compat.customers == 2 and compat.aov == 37.5


def test_missing_year_uses_previous_observed_year_but_measure_needs_calendar_year(spark):
    st = b.stores(spark, [("S1", "A", "North", "Express", 5, 1)])
    ln = b.lines(spark, [("T1", "2022-03-05", "S1", "C1", "P1", 1, 100), ("T2", "2024-03-05", "S1", "C1", "P1", 1, 150)])
    yoy = {r.year: r.yoy_growth_pct for r in timeseries.yoy_monthly(ln).collect()}
    assert yoy == {2022: None, 2024: Decimal("50.00")}
    grid = measures.region_month_totals(ln, st)
    assert {r.year: r.yoy_growth for r in measures.measure_yoy_growth(grid).collect()} == {2022: 0.0, 2024: 0.0}


def test_no_activity(spark):
    cust = b.customers(spark, [("C1", "Ann", "Lee", 40, "Gold", True), ("C2", "Bo", None, None, None, None)])
    ln = b.lines(spark, [("T1", "2024-03-01", "S1", "C1", "P1", 1, 10)])
    view = {r.customer_id: r for r in customers.customer_360(cust, ln).collect()}
    assert view["C2"].frequency == 0 and view["C2"].monetary_value is None and view["C2"].full_name is None
    st = b.stores(spark, [("S1", "A", "North", "Express", 0, 100)])
    card = sales.store_scorecard(st, ln).first()
    assert card.revenue_per_employee is None and card.revenue_to_rent_ratio == Decimal("0.10")
    kpis = reports.monthly_kpi_report(ln, 2024, 6).collect()
    assert len(kpis) == 6
    assert {r.kpi_name: r.kpi_value for r in kpis if r.kpi_unit == "count"} == {
        "Unique Customers": Decimal("0.00"), "Total Transactions": Decimal("0.00")}
    assert all(r.kpi_value is None for r in kpis if r.kpi_unit != "count")


def test_null_attributes_in_features(spark):
    rfm = spark.createDataFrame([("C1", 100, 2, Decimal("5.00"), 1, 1, 1, 3)],
                                "customer_id string, recency int, frequency bigint, monetary decimal(22,2), "
                                "R int, F int, M int, RFM int")
    cust = b.customers(spark, [("C1", "Ann", None, None, None, None)])
    r = churn.churn_features(rfm, cust).first()
    assert (r.label, r.age, r.tier_score, r.email_opt) == (1, 35, 1, 0)
    assert cust.select(full_name()).first()[0] is None


def test_grants(spark):
    st = b.stores(spark, [("S1", "A", "North", "Express", 5, 1), ("S2", "B", "South", "Express", 5, 1),
                          ("S3", "C", "East", "Express", 5, 1)])
    ln = b.lines(spark, [("T1", "2024-03-01", "S1", "C1", "P1", 1, 1), ("T2", "2024-03-01", "S2", "C1", "P1", 1, 1),
                         ("T3", "2024-03-01", "S3", "C1", "P1", 1, 1)])
    grants = spark.createDataFrame([("Boss@Example.com", "North"), ("boss@example.com", "South"),
                                    ("boss@example.com", "South")], "email string, region string")
    seen = sorted(r.transaction_id for r in sales.restrict_by_region(ln, st, grants, "BOSS@example.com").collect())
    assert seen == ["T1", "T2"]
    assert sales.restrict_by_region(ln, st, grants, "nobody@example.com").count() == 0


def test_exact_half_up_rounding(spark):
    from shelfwise.functions.columns import div_half_up
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("8.00")), (Decimal("-1.00"), Decimal("8.00")),
                                (Decimal("2.00"), Decimal("3.00")), (Decimal("5.00"), Decimal("0.00"))],
                               "n decimal(12,2), d decimal(12,2)")
    out = [r[0] for r in df.select(div_half_up("n", "d", 2)).collect()]
    assert out == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.67"), None]


def test_measures_at_another_grouping(spark):
    st = b.stores(spark, [("S1", "A", "North", "Express", 5, 1), ("S2", "B", "North", "Flagship", 5, 1)])
    ln = b.lines(spark, [("T1", "2023-03-05", "S1", "C1", "P1", 1, 100, 10), ("T2", "2024-03-05", "S1", "C1", "P1", 1, 150, 30),
                         ("T3", "2024-03-06", "S2", "C1", "P1", 1, 50, 5)])
    sales_rows = ln.join(st.select("store_id", "store_type"), "store_id")
    keys = ("store_type", "year", "month")
    grid = measures.measure_grid(sales_rows, keys)
    yoy = {(r.store_type, r.year): r.yoy_growth for r in measures.measure_yoy_growth(grid, keys=keys).collect()}
    assert yoy == {("Express", 2023): 0.0, ("Express", 2024): 0.5, ("Flagship", 2024): 0.0}
    margin = {(r.store_type, r.year): r.gp_margin for r in measures.measure_gp_margin(grid, keys=keys).collect()}
    assert margin[("Express", 2024)] == 0.2


def test_rolling_three_months_at_day_grain(spark):
    daily = spark.createDataFrame(
        [(b.d("2024-01-31"), Decimal("10")), (b.d("2024-02-29"), Decimal("20")), (b.d("2024-04-30"), Decimal("40")),
         (b.d("2024-05-01"), Decimal("80"))], "date date, revenue decimal(12,2)")
    out = {r.date.isoformat(): r.rolling_3m_revenue for r in measures.measure_rolling_3m_daily(daily).collect()}
    # windows: (2023-10-31, 01-31], (2023-11-29, 02-29], (01-30, 04-30], (02-01, 05-01]
    assert out == {"2024-01-31": Decimal("10.00"), "2024-02-29": Decimal("30.00"),
                   "2024-04-30": Decimal("70.00"), "2024-05-01": Decimal("140.00")}


def test_yoy_growth_at_quarter_and_year_grain(spark):
    st = b.stores(spark, [("S1", "A", "North", "Express", 5, 1)])
    ln = b.lines(spark, [("T1", "2023-02-05", "S1", "C1", "P1", 1, 100), ("T2", "2024-03-05", "S1", "C1", "P1", 1, 150),
                         ("T3", "2024-07-01", "S1", "C1", "P1", 1, 50)]).join(st.select("store_id", "region"), "store_id")
    q_keys = ("region", "year", "quarter")
    q = {(r.year, r.quarter): r.yoy_growth
         for r in measures.measure_yoy_growth(measures.measure_grid(ln, q_keys), keys=q_keys).collect()}
    assert q == {(2023, 1): 0.0, (2024, 1): 0.5, (2024, 3): 0.0}
    y_keys = ("region", "year")
    y = {r.year: r.yoy_growth for r in measures.measure_yoy_growth(measures.measure_grid(ln, y_keys), keys=y_keys).collect()}
    assert y == {2023: 0.0, 2024: 1.0}


def test_histogram_edges_belong_to_the_upper_band(spark):
    from shelfwise.operators.customers import lifetime_value_histogram
    spend = spark.createDataFrame([("0.00",), ("0.30",), ("0.29",), ("1.00",), (None,)], "m string").selectExpr(
        "cast(m as decimal(22,2)) as monetary")
    found = {r["band"]: r["customers"] for r in lifetime_value_histogram(spend).collect() if r["customers"]}
    assert found == {1: 2, 3: 1, 4: 1, 10: 1}


def test_growth_needs_the_same_month_a_year_earlier(spark):
    from shelfwise.operators.measures import measure_yoy_growth
    grid = spark.createDataFrame(
        [("North", 2022, 1, 100), ("North", 2023, 1, 150), ("North", 2024, 2, 90), (None, 2022, 1, 10), (None, 2023, 1, 20),
         ("North", None, None, 5)], "region string, year int, month int, revenue int")
    found = {tuple(r)[:3]: r["yoy_growth"] for r in measure_yoy_growth(grid).collect()}
    assert found == {("North", 2022, 1): 0, ("North", 2023, 1): 0.5, ("North", 2024, 2): 0, (None, 2022, 1): 0,
                     (None, 2023, 1): 1.0, ("North", None, None): 0}


def test_influencer_without_revenue_leaves_the_others_alone(spark):
    lines = b.lines(spark, [("T1", "2024-01-01", "S1", "C1", "P1", 1, 10), ("T2", "2024-01-02", "S1", "C1", "P1", 1, 20),
                            ("T3", "2024-01-02", "S2", "C1", "P1", 1, None)])
    stores = b.stores(spark, [("S1", "A", "North", "Express", 5, 1), ("S2", "B", "South", "Express", 5, 1)])
    found = customers.key_influencers(lines, stores, b.products(spark, [("P1", "Lamp", "Home", 5, 10, 10)]),
                                      b.customers(spark, [("C1", "A", "B", 50, "Gold", True)])).collect()
    means = {r.value: (r.mean_with, r.mean_without) for r in found}
    assert means["South"] == (None, 15.0) and means["North"] == (15.0, None)


def test_narrative_of_a_region(spark):
    lines = b.lines(spark, [("T1", "2024-12-01", "S1", "C1", "P1", 1, 1_500_000), ("T2", "2023-01-02", "S1", "C2", "P1", 1, 2_000_000),
                            ("T3", "2024-12-02", "S2", "C1", "P1", 1, 40_000)])
    stores = b.stores(spark, [("S1", "A", "North", "Express", 5, 1), ("S2", "B", "South", "Express", 5, 1)])
    known = b.customers(spark, [("C1", "A", "B", 50, "Gold", True), ("C2", "A", "B", 50, "Gold", True)])
    told = {r.region: (r.high_risk_customers, r.narrative) for r in reports.kpi_narrative(lines, stores, known).collect()}
    assert told == {"North": (1, "North: revenue $1.5M in 2024, -25.0% on 2023; 1 High Risk customers."),
                    "South": (0, "South: revenue $0.0M in 2024, no change data on 2023; 0 High Risk customers.")}


def test_sketches_stay_near_the_exact_figures(spark):
    buyers = spark.range(5000).selectExpr("concat('C', id) AS customer_id", "cast(id % 1000 AS int) AS recency",
                                          "cast(id AS decimal(22,2)) AS monetary")
    edges = {r.p: (r.recency_q, r.monetary_q) for r in customers.approx_spend_quantiles(buyers).collect()}
    assert all(abs(r - 1000 * p) <= 2 and abs(m - 5000 * p) <= 2 for p, (r, m) in edges.items()) and len(edges) == 4
    lines = spark.range(9000).selectExpr("date'2024-02-03' AS date", "concat('C', id % 3000) AS customer_id")
    month = customers.approx_monthly_unique_customers(lines).collect()[0]
    assert month.lines == 9000 and abs(month.approx_customers - 3000) < 150
