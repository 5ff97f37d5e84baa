"""Model jobs: churn features, split, scores, AUC and importances; revenue trend, forecasts and anomalies."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.ml import churn, forecast, isolation
from shelfwise.operators import customers, sales, timeseries
from shelfwise.session import fresh_path, materialize
from shelfwise.sources.tables import StarTables


def _features(t: StarTables) -> DataFrame:
    rfm = customers.rfm_scores(t.lines("date", "customer_id", "total_revenue"))
    return churn.churn_features(rfm, t.customers())


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled churn feature rows of every scored buyer with a customer row."""
    return _features(StarTables(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """80/20 train/test split of the churn rows that keeps class proportions exactly."""
    feats = _features(StarTables(spark, data_dir))
    return churn.stratified_split(feats, "label", "customer_id", test, seed).select("customer_id", "label", "split")


def train(spark: SparkSession, data_dir: str, seed: int = 42,
          lines: DataFrame | None = None) -> tuple[churn.ChurnModel, DataFrame]:
    """Fits the churn forest; returns the fitted model and the RFM scores it used.

    ``lines`` are distinct sales lines that the caller has read already.
    """
    t = StarTables(spark, data_dir)
    if lines is None:
        lines = t.lines("date", "customer_id", "total_revenue")
    rfm = materialize(customers.rfm_scores(lines))
    labelled = churn.stratified_split(churn.churn_features(rfm, t.customers()), seed=seed)
    return churn.train_churn_model(labelled, seed=seed), rfm


def churn_scores_job(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Trains the churn model, writes the churn_scores table and returns it read back.

    What else the fit gives is saved beside the scores, so that no other job
    has to repeat it: ``<path>-auc`` has the ROC AUC on held-out customers,
    ``<path>-importance`` the weight of each feature.
    """
    path = output_path or fresh_path(spark, "churn_scores")
    save_churn_scores(spark, data_dir, path)
    return spark.read.parquet(path)


def save_churn_scores(spark: SparkSession, data_dir: str, path: str, lines: DataFrame | None = None) -> DataFrame:
    """Trains the churn model and saves all of its results; returns the RFM scores it was trained on."""
    model, rfm = train(spark, data_dir, lines=lines)
    churn.score_churn(model, rfm).write.parquet(path)
    churn.held_out_auc(model).write.parquet(f"{path}-auc")
    churn.feature_importance(model).write.parquet(f"{path}-importance")
    model.release()
    return rfm


def churn_model_auc(spark: SparkSession, data_dir: str, scores_path: str | None = None) -> DataFrame:
    """Held-out rows, positives and ROC AUC of the churn model whose scores lie at ``scores_path``, or of a new one."""
    if scores_path is not None:
        return spark.read.parquet(f"{scores_path}-auc")
    model, _ = train(spark, data_dir)
    result = materialize(churn.held_out_auc(model))
    model.release()
    return result


def feature_importance(spark: SparkSession, data_dir: str, scores_path: str | None = None) -> DataFrame:
    """Impurity importance of each feature, ascending, in the churn model saved at ``scores_path`` or a new one."""
    if scores_path is not None:
        return spark.read.parquet(f"{scores_path}-importance").orderBy("importance", "feature")
    model, _ = train(spark, data_dir)
    model.release()
    return churn.feature_importance(model)


def churn_backtest(spark: SparkSession, data_dir: str, output_path: str | None = None, window: int = 90) -> DataFrame:
    """Trains churn prediction on an earlier snapshot and scores the customers of a later one.

    The later snapshot lies ``window`` days before the last sale and the earlier
    one as long before it, so the model learns from nothing that happened after
    the date it is tested at.  Writes the scored snapshot and, as
    ``<path>-auc``, the ROC AUC against who then stopped buying.
    """
    t = StarTables(spark, data_dir)
    # The last date is the same with and without repeated lines.
    last = t.raw("fact_transactions").agg(F.max("date")).first()[0]
    earlier, later = last - timedelta(days=2 * window), last - timedelta(days=window)
    rows = churn.churn_snapshots(t.lines("date", "customer_id", "total_revenue"), t.customers(), [earlier, later], window)
    split = F.when(F.col("snapshot") == F.lit(earlier), "train").otherwise("test")
    model = churn.train_churn_model(materialize(rows.withColumn("label", F.col("churned")).withColumn("split", split)), churn.BEHAVIOUR)
    path = output_path or fresh_path(spark, "churn_backtest")
    model.scored.where("split = 'test'").select(
        "customer_id", "recency", "frequency", "monetary", "churned", "churn_probability").write.parquet(path)
    churn.held_out_auc(model).write.parquet(f"{path}-auc")
    model.release()
    return spark.read.parquet(path)


def _daily(spark: SparkSession, data_dir: str, by: tuple[str, ...] = ()) -> DataFrame:
    t = StarTables(spark, data_dir)
    lines = t.lines("date", *by, "total_revenue")
    if by:
        lines = lines.where(F.col(by[0]).isNotNull())
    return sales.daily_series(lines, by=by)


def seasonal_features(spark: SparkSession, data_dir: str, horizon: int = 90) -> DataFrame:
    """Trend index and month indicators of the daily series and the days after it."""
    return forecast.seasonal_features(_daily(spark, data_dir), horizon)


def fit_revenue_trend(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge fit of daily revenue on trend and month indicators, with fitted values."""
    return forecast.fit_revenue_trend(_daily(spark, data_dir), alpha)


def forecast_revenue(spark: SparkSession, data_dir: str, horizon: int = 90) -> DataFrame:
    """Daily revenue forecast for the days after the last sale with a fixed band."""
    return forecast.forecast_revenue(_daily(spark, data_dir), horizon)


def forecast_revenue_compat(spark: SparkSession, data_dir: str, horizon: int = 90) -> DataFrame:
    """The forecast with the horizon's lowest month as baseline, to reconcile with older reports."""
    return forecast.forecast_revenue(_daily(spark, data_dir), horizon, compat=True)


def store_revenue_forecast(spark: SparkSession, data_dir: str, horizon: int = 90) -> DataFrame:
    """Per-store daily forecasts, one ridge fit per store."""
    out = forecast.forecast_revenue(_daily(spark, data_dir, ("store_id",)), horizon, by=("store_id",))
    return out.select("store_id", "date", "t", "forecast", "lower", "upper")


def forecast_backtest(spark: SparkSession, data_dir: str, horizon: int = 90) -> DataFrame:
    """The error of the revenue forecast from four past dates."""
    return forecast.forecast_backtest(_daily(spark, data_dir).withColumn("revenue", F.coalesce("revenue", F.lit(0.0))), horizon=horizon)


def forecast_interval(spark: SparkSession, data_dir: str, months: int = 3) -> DataFrame:
    """Three-month linear-trend forecast of monthly revenue with a 95% interval."""
    t = StarTables(spark, data_dir)
    monthly = (t.lines("date", "total_revenue").groupBy(F.trunc("date", "month").alias("month_start"))
               .agg(F.sum("total_revenue").cast("double").alias("y")))
    return forecast.forecast_interval(monthly, months)


def store_forecast_interval(spark: SparkSession, data_dir: str, months: int = 3) -> DataFrame:
    """Three-month linear-trend forecast of every store's monthly revenue with a 95% interval."""
    t = StarTables(spark, data_dir)
    monthly = (t.lines("date", "store_id", "total_revenue").where("store_id is not null")
               .groupBy("store_id", F.trunc("date", "month").alias("month_start"))
               .agg(F.coalesce(F.sum("total_revenue").cast("double"), F.lit(0.0)).alias("y")))
    return forecast.forecast_interval(monthly, months, by=("store_id",))


def detect_anomalies(spark: SparkSession, data_dir: str, contamination: float = 0.05) -> DataFrame:
    """Isolation-forest flags for the most isolated days by revenue and rolling deviation."""
    daily = timeseries.rolling_deviation(_daily(spark, data_dir)).select("date", "revenue", "pct_vs_roll")
    out = isolation.detect_anomalies(materialize(daily), contamination=contamination)
    return out.select("date", "revenue", "pct_vs_roll", "anomaly_score", "is_anomaly")


def store_isolation_anomalies(spark: SparkSession, data_dir: str, contamination: float = 0.05) -> DataFrame:
    """Every store's most isolated days, judged against that store's own history."""
    daily = _daily(spark, data_dir, ("store_id",)).withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
    daily = timeseries.rolling_deviation(daily, by=("store_id",)).select("store_id", "date", "revenue", "pct_vs_roll")
    return isolation.detect_anomalies_by(daily, "store_id", contamination=contamination)
