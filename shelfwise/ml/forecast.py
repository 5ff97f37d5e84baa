"""Revenue trend models: ridge regression on a time index and month indicators,
daily forecasts with a fixed band, and a monthly linear trend with a
prediction interval.

The ridge fit never gathers a series: each group's normal equations are
built from sums of products with one Spark aggregation (per ``by`` group),
and only those 13 x 13 statistics reach a small pandas function that solves
them (for a single series, the one row of statistics is solved directly).  Forecast rows are generated per group with ``sequence``.
"""

from __future__ import annotations

from datetime import timedelta
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import materialize

MONTHS = tuple(range(2, 13))
MONTH_COLS = tuple(f"m_{m}" for m in MONTHS)
TREND_FEATURES = ("t",) + MONTH_COLS


def month_indicators(date: str | Column = "date") -> list[Column]:
    """m_2 .. m_12: 1 when the date's month is that month; January is the baseline."""
    d = F.col(date) if isinstance(date, str) else date
    return [(F.month(d) == m).cast("int").alias(f"m_{m}") for m in MONTHS]


def seasonal_features(daily: DataFrame, horizon: int = 90, by: tuple[str, ...] = ()) -> DataFrame:
    """History rows (is_future false) and the ``horizon`` days after each series' last date.

    ``daily`` has date and a 0-based row index t per ``by`` group; future t
    continues from the last index.
    """
    by = list(by)
    hist = daily.select(*by, "date", "t", F.lit(False).alias("is_future"), *month_indicators())
    last = daily.groupBy(*by).agg(F.max("date").alias("_last"), F.max("t").alias("_t"))
    future = (last.select(*by, "_last", "_t",
                          F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))).alias("date"))
              .select(*by, "date", (F.col("_t") + F.datediff("date", "_last")).cast("int").alias("t"),
                      F.lit(True).alias("is_future"), *month_indicators()))
    return hist.unionByName(future)


def _solve(alpha: float, features: tuple[str, ...], keys: list[str]):
    k = len(features) + 1

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        row = pdf.iloc[0]
        gram = np.empty((k, k))
        rhs = np.empty(k)
        for i in range(k):
            rhs[i] = row[f"_xy{i}"]
            for j in range(i, k):
                gram[i, j] = gram[j, i] = row[f"_xx{i}_{j}"]
        # ridge penalty on the weights only; the intercept (index 0) is free
        gram[1:, 1:] += alpha * np.eye(k - 1)
        coef = np.linalg.solve(gram, rhs)
        out = {key: [row[key]] for key in keys}
        out["b"] = [float(coef[0])]
        for i, name in enumerate(features):
            out[f"w_{name}"] = [float(coef[i + 1])]
        return pd.DataFrame(out)
    return solve


def normal_equations(target: str = "revenue", features: tuple[str, ...] = TREND_FEATURES) -> list[Column]:
    """The sums of products that a ridge fit needs; those of two sets of rows add up to those of both."""
    cols = [F.lit(1.0)] + [F.col(c).cast("double") for c in features]
    y = F.col(target).cast("double")
    sums = [F.sum(cols[i] * cols[j]).alias(f"_xx{i}_{j}") for i in range(len(cols)) for j in range(i, len(cols))]
    return sums + [F.sum(cols[i] * y).alias(f"_xy{i}") for i in range(len(cols))]


def solve_each(stats: DataFrame, by: list[str], features: tuple[str, ...] = TREND_FEATURES, alpha: float = 1.0) -> DataFrame:
    """Ridge coefficients for each row of normal equations, named by ``by``."""
    key_types = dict(stats.dtypes)
    schema = ", ".join([f"{k} {key_types[k]}" for k in by] + ["b double"] + [f"w_{c} double" for c in features])
    return stats.groupBy(*by).applyInPandas(_solve(alpha, features, by), schema)


def fit_ridge(df: DataFrame, target: str = "revenue", features: tuple[str, ...] = TREND_FEATURES,
              alpha: float = 1.0, by: tuple[str, ...] = ()) -> DataFrame:
    """Ridge coefficients (b, w_<feature>) per ``by`` group, minimising squared error + alpha |w|^2.

    Features are used unscaled and the intercept is not penalised.
    """
    sums = normal_equations(target, features)
    if not by:
        # a single series: its statistics are one row of model parameters, solved where they land
        row = df.agg(*sums).first()
        solved = _solve(alpha, features, [])(pd.DataFrame([row.asDict()]))
        return df.sparkSession.createDataFrame(solved)
    return solve_each(df.groupBy(*by).agg(*sums), list(by), features, alpha)


def linear_prediction(coef_prefix: str = "w_", features: tuple[str, ...] = TREND_FEATURES) -> Column:
    out = F.col("b")
    for c in features:
        out = out + F.col(f"{coef_prefix}{c}") * F.col(c).cast("double")
    return out


def _attach(rows: DataFrame, coef: DataFrame, by: list[str]) -> DataFrame:
    if by:
        return rows.join(coef, by)
    # one coefficient row: its values become constants of the projection
    values = coef.first().asDict()
    return rows.select("*", *[F.lit(v).cast("double").alias(k) for k, v in values.items()])


def fit_revenue_trend(daily: DataFrame, alpha: float = 1.0, by: tuple[str, ...] = ()) -> DataFrame:
    """Fitted ridge values for every row of the daily series."""
    by = list(by)
    # the series feeds both the fit and the fitted values: materialise it once
    rows = materialize(daily.select(*by, "date", "t", F.col("revenue").cast("double").alias("revenue"),
                                    *month_indicators()))
    coef = fit_ridge(rows, alpha=alpha, by=tuple(by))
    j = _attach(rows, coef, by)
    return j.select(*by, "date", "t", "revenue", linear_prediction().alias("fitted"))


def forecast_revenue(daily: DataFrame, horizon: int = 90, band: float = 0.15, alpha: float = 1.0,
                     by: tuple[str, ...] = (), compat: bool = False) -> DataFrame:
    """Daily forecast for the ``horizon`` days after each series' last date, with a fixed band.

    With ``compat`` the indicator of the lowest month number in the horizon
    is zeroed, as a one-hot encoding of the horizon alone that drops its
    first column would do: it is then predicted as the baseline, the lowest
    month number of the series.
    """
    by = list(by)
    # the series feeds both the fit and the future rows: materialise it once
    daily = materialize(daily.select(*by, "date", "t", "revenue"))
    rows = daily.select(*by, "date", "t", F.col("revenue").cast("double").alias("revenue"), *month_indicators())
    if compat:
        # an indicator that is 0 throughout gets no weight, so its month is the baseline
        lowest = F.min(F.month("date")).over(Window.partitionBy(*by))
        rows = rows.withColumn("_lowest", lowest).withColumns(
            {f"m_{m}": F.when(F.col("_lowest") == m, 0).otherwise(F.col(f"m_{m}")) for m in MONTHS}).drop("_lowest")
    coef = fit_ridge(rows, alpha=alpha, by=tuple(by))
    feats = seasonal_features(daily, horizon, tuple(by)).where("is_future")
    if compat:
        first_month = F.min(F.month("date")).over(Window.partitionBy(*by))
        for m in MONTHS:
            feats = feats.withColumn(f"m_{m}", F.when(first_month == m, 0).otherwise(F.col(f"m_{m}")))
    j = _attach(feats, coef, by)
    fc = linear_prediction()
    out = j.select(*by, "date", "t", fc.alias("forecast"), (fc * F.lit(1 - band)).alias("lower"),
                   (fc * F.lit(1 + band)).alias("upper"))
    w = Window.partitionBy(*by)
    return out.withColumn("horizon_mean", F.avg("forecast").over(w)).withColumn(
        "horizon_total", F.sum("forecast").over(w))


def forecast_backtest(daily: DataFrame, ages: tuple[int, ...] = (360, 270, 180, 90), horizon: int = 90,
                      band: float = 0.15, alpha: float = 1.0) -> DataFrame:
    """How well the forecast would have done from several past dates, ``ages`` days before the last one.

    ``daily`` has date, t and revenue.  From each origin the model is fitted to
    the rows up to it and predicts the ``horizon`` days after it, which are
    compared with the rows that exist.  The series is cut at the origins and
    summed once; adding up the parts gives every origin its normal equations.
    """
    rows = materialize(daily.select("date", "t", F.col("revenue").cast("double").alias("revenue"), *month_indicators()))
    last = rows.agg(F.max("date")).first()[0]
    days = [] if last is None else sorted(last - timedelta(days=age) for age in ages)
    origins = rows.sparkSession.createDataFrame([(day,) for day in days], "origin date")
    part = F.lit(None).cast("date")
    for day in reversed(days):
        part = F.when(F.col("date") <= F.lit(day), F.lit(day)).otherwise(part)
    sums = normal_equations()
    names = [f"_xx{i}_{j}" for i in range(len(TREND_FEATURES) + 1) for j in range(i, len(TREND_FEATURES) + 1)]
    names += [f"_xy{i}" for i in range(len(TREND_FEATURES) + 1)]
    parts = rows.groupBy(part.alias("origin")).agg(*sums)
    # one row per origin: a running sum in one small window
    so_far = Window.orderBy("origin").rowsBetween(Window.unboundedPreceding, 0)
    stats = materialize(origins.join(parts, "origin", "left").select(
        "origin", *[F.sum(F.coalesce(F.col(c), F.lit(0.0))).over(so_far).alias(c) for c in names]).where("_xx0_0 > 0"))
    fits = solve_each(stats, ["origin"], alpha=alpha).join(stats.select("origin", F.col("_xx0_0").cast("int").alias("n")), "origin")

    tested = F.filter(F.array(*[F.lit(day) for day in days]).cast("array<date>"),
                      lambda day: (F.col("date") > day) & (F.col("date") <= F.date_add(day, horizon)))
    later = rows.withColumn("origin", F.explode(tested)).join(F.broadcast(fits), "origin")
    later = later.withColumn("t", F.col("n") - 1 + F.datediff("date", "origin")).withColumn("forecast", linear_prediction())
    inside = F.col("revenue").between(F.col("forecast") * (1 - band), F.col("forecast") * (1 + band))
    return later.groupBy("origin").agg(
        F.first("n").alias("train_days"), F.count("*").cast("int").alias("test_days"), F.sum("revenue").alias("actual"),
        F.sum("forecast").alias("forecast"),
        (F.try_divide(F.sum(F.abs(F.col("forecast") - F.col("revenue"))), F.sum(F.abs("revenue"))) * 100).alias("error_pct"),
        F.avg(inside.cast("double")).alias("band_share"))


def forecast_interval(monthly: DataFrame, months: int = 3, level: float = 0.95, by: tuple[str, ...] = ()) -> DataFrame:
    """Linear trend on each ``by`` group's monthly series (x = 0..n-1) with a normal prediction interval.

    ``monthly`` has month_start and y.  The fit uses Spark's regression
    aggregates; the months after the group's last one get forecast and bounds.
    Bounds need three months, a forecast two; they are NULL without.
    """
    z = NormalDist().inv_cdf((1 + level) / 2)
    place = F.row_number().over(Window.partitionBy(*by).orderBy("month_start")) - 1
    indexed = monthly.withColumn("x", place.cast("double"))
    stats = indexed.groupBy(*by).agg(
        F.regr_slope("y", "x").alias("b"), F.regr_intercept("y", "x").alias("a"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"), F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("xbar"), F.max("month_start").alias("last"))
    left = F.col("syy") - F.try_divide(F.col("sxy") * F.col("sxy"), "sxx")
    s = F.when(F.col("n") > 2, F.sqrt(F.try_divide(F.greatest(left, F.lit(0.0)), F.col("n") - 2)))
    fut = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("k"))
    x = (F.col("n") - 1 + F.col("k")).cast("double")
    fc = F.when(F.col("n") > 1, F.col("a") + F.col("b") * x)
    half = F.lit(z) * s * F.sqrt(1 + 1 / F.col("n") + F.try_divide((x - F.col("xbar")) * (x - F.col("xbar")), "sxx"))
    return fut.select(*by, F.add_months("last", F.col("k")).alias("month_start"), fc.alias("forecast"),
                      (fc - half).alias("lower"), (fc + half).alias("upper"))
