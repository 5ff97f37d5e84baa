"""Model jobs against closed forms, laws and held-out accuracy."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from shelfwise.ml import churn, forecast, isolation
from shelfwise.operators import sales
from shelfwise.plans import models
from shelfwise.sources.tables import StarTables


def _daily(spark, folder, by=()):
    t = StarTables(spark, folder)
    ln = t.lines("date", *by, "total_revenue")
    return sales.daily_series(ln.where(F.col(by[0]).isNotNull()) if by else ln, by=by)


def _closed_form(pdf, alpha=1.0):
    t = pdf["t"].to_numpy(float)
    months = np.array([d.month for d in pdf["date"]])
    x = np.column_stack([np.ones(len(t)), t] + [(months == m).astype(float) for m in range(2, 13)])
    pen = alpha * np.eye(x.shape[1])
    pen[0, 0] = 0.0
    coef = np.linalg.solve(x.T @ x + pen, x.T @ pdf["revenue"].to_numpy(float))
    return x @ coef, coef


def test_ridge_matches_closed_form(spark, small_dir):
    out = forecast.fit_revenue_trend(_daily(spark, small_dir)).orderBy("date").toPandas()
    expected, _ = _closed_form(out)
    np.testing.assert_allclose(out["fitted"].to_numpy(), expected, rtol=1e-7, atol=1e-6)


def test_forecast_rows_band_and_horizon(spark, small_dir):
    daily = _daily(spark, small_dir)
    hist = daily.orderBy("date").toPandas()
    _, coef = _closed_form(hist)
    fc = forecast.forecast_revenue(daily).orderBy("date").toPandas()
    assert len(fc) == 90
    last = hist["date"].max()
    assert fc["date"].iloc[0] == last + dt.timedelta(days=1)
    assert fc["t"].iloc[0] == len(hist)
    months = np.array([d.month for d in fc["date"]])
    x = np.column_stack([np.ones(90), fc["t"].to_numpy(float)] + [(months == m).astype(float) for m in range(2, 13)])
    np.testing.assert_allclose(fc["forecast"], x @ coef, rtol=1e-7, atol=1e-6)
    np.testing.assert_allclose(fc["lower"], 0.85 * fc["forecast"])
    np.testing.assert_allclose(fc["upper"], 1.15 * fc["forecast"])
    np.testing.assert_allclose(fc["horizon_total"], fc["forecast"].sum())
    np.testing.assert_allclose(fc["horizon_mean"], fc["forecast"].mean())


def test_mid_year_forecast_keeps_its_month_effect(spark):
    # a made-up series ending on 31 July with a strong August in the past
    rows, t = [], 0
    day = dt.date(2022, 1, 1)
    while day <= dt.date(2024, 7, 31):
        rows.append((day, t, 100.0 + (500.0 if day.month == 8 else 0.0)))
        day += dt.timedelta(days=1)
        t += 1
    daily = spark.createDataFrame(rows, "date date, t int, revenue double")
    right = forecast.forecast_revenue(daily, horizon=31).agg(F.avg("forecast")).first()[0]
    compat = forecast.forecast_revenue(daily, horizon=31, compat=True).agg(F.avg("forecast")).first()[0]
    assert right > 550 and compat < 200


def test_older_forecast_takes_the_lowest_month_of_the_series_as_baseline(spark):
    # a made-up series from March to July: March is the baseline, so its days carry no weight of their own
    days = [dt.date(2024, 3, 1) + dt.timedelta(days=i) for i in range(150)]
    daily = spark.createDataFrame([(d, i, 100.0 * d.month) for i, d in enumerate(days)], "date date, t int, revenue double")
    got = forecast.forecast_revenue(daily, horizon=3, compat=True).orderBy("date").toPandas()["forecast"]
    x = np.array([[i, *[float(d.month == m) for m in (4, 5, 6, 7)]] for i, d in enumerate(days)])
    y = np.array([100.0 * d.month for d in days])
    centred = x - x.mean(0)
    w = np.linalg.solve(centred.T @ centred + np.eye(5), centred.T @ (y - y.mean()))
    # The horizon lies in July and is its own lowest month.
    np.testing.assert_allclose(got, [y.mean() + (np.array([150 + k, 0, 0, 0, 0]) - x.mean(0)) @ w for k in range(3)])


def test_store_forecasts_are_fitted_per_store(spark, small_dir):
    daily = _daily(spark, small_dir, ("store_id",))
    store = daily.select("store_id").distinct().orderBy("store_id").first()[0]
    fc = forecast.forecast_revenue(daily, by=("store_id",))
    assert fc.groupBy("store_id").count().where("count <> 90").count() == 0
    one = daily.where(F.col("store_id") == store).orderBy("date").toPandas()
    _, coef = _closed_form(one)
    got = fc.where(F.col("store_id") == store).orderBy("date").first()
    month = got.date.month
    x = np.array([1.0, got.t] + [1.0 if month == m else 0.0 for m in range(2, 13)])
    assert got.forecast == pytest.approx(float(x @ coef), rel=1e-6)


def test_forecast_interval_matches_least_squares(spark, small_dir):
    t = StarTables(spark, small_dir)
    monthly = (t.lines("date", "total_revenue").groupBy(F.trunc("date", "month").alias("month_start"))
               .agg(F.sum("total_revenue").cast("double").alias("y")))
    y = monthly.orderBy("month_start").toPandas()["y"].to_numpy()
    n = len(y)
    x = np.arange(n, dtype=float)
    b, a = np.polyfit(x, y, 1)
    s = np.sqrt(((y - a - b * x) ** 2).sum() / (n - 2))
    out = forecast.forecast_interval(monthly).orderBy("month_start").toPandas()
    xf = np.arange(n, n + 3, dtype=float)
    half = 1.959963984540054 * s * np.sqrt(1 + 1 / n + (xf - x.mean()) ** 2 / ((x - x.mean()) ** 2).sum())
    np.testing.assert_allclose(out["forecast"], a + b * xf, rtol=1e-8)
    np.testing.assert_allclose(out["upper"] - out["forecast"], half, rtol=1e-6)


def test_stratified_split_is_exact_and_ignores_partitioning(spark):
    # made-up labelled rows: 37 positives, 64 negatives
    rows = [(f"C{i:09d}", 1 if i % 3 == 0 and i < 111 else 0) for i in range(101)]
    df = spark.createDataFrame(rows, "customer_id string, label int")
    a = churn.stratified_split(df)
    counts = {(r.label, r.split): r["count"] for r in a.groupBy("label", "split").count().collect()}
    pos, neg = sum(1 for _, l in rows if l == 1), sum(1 for _, l in rows if l == 0)
    assert counts[(1, "test")] == int(0.2 * pos + 0.5) and counts[(0, "test")] == int(0.2 * neg + 0.5)
    b = churn.stratified_split(df.repartition(7))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_churn_model_separates_leaky_label(spark, mid_dir):
    model, _ = models.train(spark, mid_dir)
    auc = churn.held_out_auc(model).first()
    assert auc.auc >= 0.95 and auc.test_rows > 0
    probs = model.scored.agg(F.min("churn_probability"), F.max("churn_probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0
    imp = churn.feature_importance(model).collect()
    assert len(imp) == 10 and abs(sum(r.importance for r in imp) - 1.0) < 1e-9
    assert [r.importance for r in imp] == sorted(r.importance for r in imp)


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, 0.9), (0, 0.1)], "label int, churn_probability double")
    assert churn.roc_auc(df) == pytest.approx((1 + 1 + 1 + 0.5) / 4)


def test_isolation_forest_finds_planted_outlier(spark):
    # a made-up calm series with one extreme day
    rng = np.random.default_rng(7)
    rows = [(dt.date(2023, 1, 1) + dt.timedelta(days=i), float(1000 + rng.normal(0, 20)), float(rng.normal(0, 0.02)))
            for i in range(400)]
    rows[200] = (rows[200][0], 50000.0, 3.0)
    daily = spark.createDataFrame(rows, "date date, revenue double, pct_vs_roll double")
    out = isolation.detect_anomalies(daily).toPandas()
    flagged = out[out["is_anomaly"]]
    assert rows[200][0] in set(flagged["date"])
    assert 1 <= len(flagged) <= 0.06 * len(out) + 1
    assert flagged["anomaly_score"].min() >= out[~out["is_anomaly"]]["anomaly_score"].max()
    assert out["anomaly_score"].between(0, 1, inclusive="right").all()
    again = isolation.detect_anomalies(daily.repartition(5)).toPandas().sort_values("date")
    np.testing.assert_allclose(again["anomaly_score"].to_numpy(),
                               out.sort_values("date")["anomaly_score"].to_numpy())


def test_detect_anomalies_job_flags_about_five_percent(spark, small_dir):
    out = models.detect_anomalies(spark, small_dir).toPandas()
    share = out["is_anomaly"].mean()
    assert 0.0 < share <= 0.06


def test_standardize_uses_training_rows_and_population_deviation(spark):
    df = spark.createDataFrame([(1.0, True), (3.0, True), (10.0, False), (5.0, False)], "x double, is_train boolean")
    out = [r.z_x for r in churn.standardize(df, ["x"]).collect()]
    assert out == [-1.0, 1.0, 8.0, 3.0]


def test_isolation_path_constant():
    assert isolation.average_path(256) == pytest.approx(2 * (np.log(255) + 0.5772156649) - 2 * 255 / 256)


def test_seasonal_features_continue_the_index(spark, small_dir):
    out = forecast.seasonal_features(_daily(spark, small_dir)).toPandas()
    hist, fut = out[~out["is_future"]], out[out["is_future"]]
    assert len(fut) == 90 and fut["t"].min() == len(hist)
    jan = out[[d.month == 1 for d in out["date"]]]
    assert (jan[[f"m_{m}" for m in range(2, 13)]].sum(axis=1) == 0).all()


def test_churn_model_trains_on_dirty_tables(spark, odd_dir):
    model, _ = models.train(spark, odd_dir)
    auc = churn.held_out_auc(model).first()
    assert auc.auc >= 0.95
    scores = churn.score_churn(model)
    assert scores.where(F.col("churn_risk_label").isNull()).count() == 0


def test_churn_job_saves_the_model_quality(spark, small_dir, tmp_path):
    path = str(tmp_path / "scores")
    models.churn_scores_job(spark, small_dir, path)
    assert spark.read.parquet(f"{path}-auc").first().auc >= 0.95
    assert spark.read.parquet(f"{path}-importance").count() > 0


def test_churn_model_scores_in_a_session_that_observed_rows(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("rows")).collect()
    assert seen.get["rows"] == 3
    rows = spark.range(40).selectExpr("string(id) AS customer_id", "int(id % 2) AS label", "int(id % 2) * 100 AS recency",
                                      "if(id < 30, 'train', 'test') AS split")
    model = churn.train_churn_model(rows, ("recency",), trees=2)
    assert churn.held_out_auc(model).first().auc == 1
    model.release()
