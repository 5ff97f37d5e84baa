"""Jobs that save models, lists and sets of tables: the laws that hold between what they write."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shelfwise.ml import churn, forecast, isolation
from shelfwise.operators import customers, sales
from shelfwise.plans import analytics, inventory, models, reports
from shelfwise.plans import customers as customer_jobs
from shelfwise.sources.tables import StarTables
from tests import builders as b


def fresh():
    return os.path.join(tempfile.mkdtemp(prefix="run-"), "out")


def test_analysis_can_be_repeated(spark, small_dir):
    out = fresh()
    first = analytics.analytics_run(spark, small_dir, out).collect()
    before = analytics.latest_run(spark, out)
    tables = sorted(os.listdir(before))
    again = analytics.analytics_run(spark, small_dir, out).collect()
    last = analytics.latest_run(spark, out)
    assert first == again and len(first) == 1 and last != before and sorted(os.listdir(last)) == tables
    saved = {name: spark.read.parquet(f"{last}/{name}") for name in tables}
    assert all(rows.count() == spark.read.parquet(f"{before}/{name}").count() for name, rows in saved.items())
    row = first[0]
    assert sum(row[c] for c in analytics.SEGMENTS.values()) == saved["rfm_scores"].count()
    assert row.anomaly_days == saved["detect_anomalies"].where("is_anomaly").count()
    assert saved["forecast_revenue"].count() == 90 and saved["feature_importance"].count() == len(churn.FEATURES)
    assert row.revenue == saved["monthly_trend"].agg(F.sum("revenue")).first()[0]


def test_no_job_replaces_a_folder(spark, small_dir):
    out = fresh()
    inventory.supplier_orders(spark, small_dir, out)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        inventory.supplier_orders(spark, small_dir, out)


def test_customer_tables_use_the_saved_scores(spark, small_dir):
    scores, out = fresh(), fresh()
    saved = models.churn_scores_job(spark, small_dir, scores)
    summary = reports.churn_scores_report_tables(spark, small_dir, out, scores).collect()
    assert sum(r.high_risk for r in summary) == saved.where("churn_risk_label = 'High Risk'").count()
    known = {r.customer_id: r.churn_probability for r in saved.collect()}
    top = spark.read.parquet(f"{out}/top_at_risk_customers").collect()
    assert top and all(r.churn_probability == known[r.customer_id] for r in top)
    assert 0 <= models.churn_model_auc(spark, small_dir, scores).first().auc <= 1
    assert abs(sum(r.importance for r in models.feature_importance(spark, small_dir, scores).collect()) - 1) < 1e-9


def test_churn_snapshots_know_only_the_past(spark):
    lines = b.lines(spark, [
        ("T1", "2024-01-10", "S1", "C1", "P1", 1, 10), ("T2", "2024-02-10", "S1", "C1", "P1", 1, None),
        ("T3", "2024-06-01", "S1", "C1", "P1", 1, 99), ("T4", "2024-05-01", "S1", "C2", "P1", 1, 5),
        ("T5", "2024-01-01", "S1", "C3", "P1", 1, None), ("T6", "2024-01-01", "S1", "C000000000", "P1", 1, 5),
        ("T7", "2024-01-01", "S1", None, "P1", 1, 5)])
    known = b.customers(spark, [("C1", "A", "B", 50, "Gold", True)])
    days = [b.d("2024-03-01"), b.d("2024-05-01")]
    got = {(r.customer_id, r.snapshot): tuple(r)[2:] for r in churn.churn_snapshots(lines, known, days).collect()}
    assert got == {
        ("C1", days[0]): (20, 2, b.money(10), 1, 50, 4, 1), ("C1", days[1]): (81, 2, b.money(10), 0, 50, 4, 1),
        ("C2", days[1]): (0, 1, b.money(5), 1, 35, 1, 0),
        ("C3", days[0]): (60, 1, b.money(0), 1, 35, 1, 0), ("C3", days[1]): (121, 1, b.money(0), 1, 35, 1, 0)}


def test_churn_backtest_ranks_who_leaves(spark, mid_dir):
    out = fresh()
    scored = models.churn_backtest(spark, mid_dir, out)
    assert scored.where("churn_probability between 0 and 1").count() == scored.select("customer_id").distinct().count()
    assert spark.read.parquet(f"{out}-auc").first().auc > 0.65


def test_forecast_backtest_equals_separate_fits(spark, mid_dir):
    daily = sales.daily_series(StarTables(spark, mid_dir).lines("date", "total_revenue")).cache()
    found = forecast.forecast_backtest(daily).collect()
    assert len(found) == 4
    for r in found:
        past = daily.where(F.col("date") <= F.lit(r.origin))
        # The series has a row for the origin itself, so its next day is the first one to forecast.
        expected = forecast.forecast_revenue(past).join(daily.select("date", "revenue"), "date").toPandas()
        off = (expected["forecast"] - expected["revenue"]).abs()
        assert (r.train_days, r.test_days) == (past.count(), len(expected))
        assert np.isclose(r.forecast, expected["forecast"].sum()) and np.isclose(r.error_pct, 100 * off.sum() / expected["revenue"].sum())
        assert np.isclose(r.band_share, (expected["revenue"].between(expected["lower"], expected["upper"])).mean())


def test_cohorts_add_up(spark, odd_dir):
    lines = StarTables(spark, odd_dir).lines("date", "customer_id", "total_revenue")
    cohorts = customers.cohort_retention(lines).toPandas()
    first = cohorts[cohorts["months_since"] == 0]
    buyers = customers.buyer_lines(lines)
    assert (first["retention"] == 1).all() and first["cohort_size"].sum() == buyers.select("customer_id").distinct().count()
    assert cohorts["revenue"].sum() == buyers.agg(F.sum("total_revenue")).first()[0]


def test_stores_are_judged_by_themselves(spark):
    # Made-up revenue with one outlier a store, a store with one day and one with two.
    rng = np.random.default_rng(4)
    rows = [(s, b.d("2024-01-01") + np.timedelta64(i, "D").astype(object), float(rng.normal(100, 5) + 900 * (i == 7 * s)), 0.0)
            for s in range(1, 4) for i in range(300)]
    rows += [(8, b.d("2024-01-01"), 5.0, 0.0), (9, b.d("2024-01-01"), 5.0, 0.0), (9, b.d("2024-01-02"), 6.0, 0.1)]
    frame = spark.createDataFrame(rows, "store_id int, date date, revenue double, pct_vs_roll double")
    alone = isolation.detect_anomalies_by(frame.where("store_id = 2"), "store_id").collect()
    everyone = isolation.detect_anomalies_by(frame.repartition(7), "store_id").collect()
    assert sorted(r for r in everyone if r.store_id == 2) == sorted(alone)
    for store in (1, 2, 3, 8, 9):
        own = [r for r in everyone if r.store_id == store]
        flagged, rest = [r.anomaly_score for r in own if r.is_anomaly], [r.anomaly_score for r in own if not r.is_anomaly]
        assert len(flagged) <= -(-len(own) // 20) and min(flagged, default=2) > max(rest) and 0 < min(rest) and max(flagged + rest) <= 1
        assert store > 3 or max(own, key=lambda r: r.anomaly_score).revenue > 900


def test_every_order_is_on_one_list(spark, odd_dir):
    out = fresh()
    orders = inventory.supplier_orders(spark, odd_dir, out).collect()
    lists = [name for name in os.listdir(out) if name.startswith("order_list=")]
    assert len(orders) == inventory.reorder_alerts(spark, odd_dir).count() == len({r.inventory_id for r in orders})
    assert len(lists) == len({r.supplier for r in orders})


def test_campaigns_hold_back_a_tenth(spark, mid_dir):
    out = fresh()
    found = customer_jobs.campaign_lists(spark, mid_dir, out).toPandas()
    sizes = found.groupby("segment")["in_control"].agg(["size", "sum"])
    assert (sizes["sum"] == sizes["size"] // 10).all() and not found["customer_id"].duplicated().any()
    mailed = {r.customer_id for r in spark.read.parquet(f"{out}/mailing").collect()}
    held = {r.customer_id for r in spark.read.parquet(f"{out}/control").collect()}
    assert not mailed & held and mailed | held == set(found["customer_id"])


@pytest.mark.parametrize("fraction", [0.0, 0.1, 0.5, 1.0])
def test_draws_from_a_group_with_most_rows(spark, fraction):
    from shelfwise.operators import sampling
    rows = spark.range(30_000).select("id", F.when(F.col("id") < 29_000, "hot").when(F.col("id") < 29_900, "cold").alias("g"))
    got = sampling.mark_per_group(rows, ["g"], fraction, "id").groupBy("g").agg(F.count("*").alias("n"), F.count_if("sampled").alias("k")).collect()
    assert {(r.g, r.n, r.k) for r in got} == {(g, n, int(n * fraction)) for g, n in (("hot", 29_000), ("cold", 900), (None, 100))}
