"""Churn model: features from RFM and customer attributes, exact stratified split,
standardisation, a weighted random forest, scoring, held-out AUC and importances.

All steps are DataFrame operations or MLlib estimators, so they run on the
executors; the driver only sees model parameters and per-class counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import churn_risk_band, flag, tier_score
from shelfwise.operators.customers import MONEY, buyer_lines
from shelfwise.operators.ranking import global_row_number

# What a model may know that predicts who stops buying later.
BEHAVIOUR = ("recency", "frequency", "monetary", "age", "tier_score", "email_opt")
FEATURES = ("recency", "frequency", "monetary", "R", "F", "M", "RFM", "age", "tier_score", "email_opt")


def churn_features(rfm: DataFrame, customers: DataFrame, idle_days: int = 90, default_age: int = 35) -> DataFrame:
    """RFM buyers with a customer row: label (recency > idle_days) and the ten model features.

    Recency is both a feature and the basis of the label, which is why the
    model separates the classes almost perfectly; drop recency, R and RFM
    from ``FEATURES`` for a model that predicts rather than restates.
    """
    c = customers.select("customer_id", "age", "loyalty_tier", "email_opt_in")
    j = rfm.join(c, "customer_id")
    return j.select(
        "customer_id", (F.col("recency") > idle_days).cast("int").alias("label"),
        "recency", "frequency", "monetary", "R", "F", "M", "RFM",
        F.coalesce("age", F.lit(default_age)).cast("int").alias("age"),
        tier_score("loyalty_tier").alias("tier_score"), flag("email_opt_in").alias("email_opt"))


def churn_snapshots(lines: DataFrame, customers: DataFrame, dates: list[date], window: int = 90,
                    default_age: int = 35) -> DataFrame:
    """What was known of each buyer at several past dates, and whether they then stopped buying.

    One row per date (``snapshot``) and buyer with a line up to then: recency,
    frequency and monetary from those lines, age, tier_score and email_opt from
    the customer's row or their defaults, and churned = 1 without a line in the
    ``window`` days after the date.  Lines are read once, whatever the number
    of dates, and reduced to one row per buyer before anything is shuffled.
    """
    measures = []
    for place, day in enumerate(dates):
        known, end = F.col("date") <= F.lit(day), F.lit(day + timedelta(days=window))
        measures += [F.max(F.when(known, F.col("date"))).alias(f"last{place}"), F.count_if(known).alias(f"lines{place}"),
                     F.sum(F.when(known, F.col("total_revenue"))).alias(f"revenue{place}"),
                     F.count_if(~known & (F.col("date") <= end)).alias(f"later{place}")]
    buyers = buyer_lines(lines).groupBy("customer_id").agg(*measures)
    snapshots = F.array(*[F.struct(
        F.lit(day).alias("snapshot"), F.datediff(F.lit(day), f"last{place}").cast("int").alias("recency"),
        F.col(f"lines{place}").alias("frequency"), F.coalesce(f"revenue{place}", F.lit(0)).cast(MONEY).alias("monetary"),
        (F.col(f"later{place}") == 0).cast("int").alias("churned")) for place, day in enumerate(dates)])
    rows = buyers.select("customer_id", F.explode(snapshots).alias("s")).select("customer_id", "s.*").where("frequency > 0")
    return rows.join(customers.select("customer_id", "age", "loyalty_tier", "email_opt_in"), "customer_id", "left").select(
        *rows.columns, F.coalesce("age", F.lit(default_age)).cast("int").alias("age"),
        tier_score("loyalty_tier").alias("tier_score"), flag("email_opt_in").alias("email_opt"))


def stratified_split(df: DataFrame, label: str = "label", key: str = "customer_id", test: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Adds split = 'test' for exactly round-half-up(test x c) rows of each class of c rows.

    Rows are ordered by a seeded hash of the key inside each class, using a
    distributed row number (a class may hold most rows, so no per-class
    window); the result does not depend on partitioning.
    """
    h = F.xxhash64(F.col(key), F.lit(seed))
    numbered = global_row_number(df.withColumn("_h", h), [F.col(label), F.col("_h"), F.col(key)], "_i")
    classes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    # one row per class: tiny, so the running count and the broadcast are cheap
    classes = classes.select(
        label, F.coalesce(F.sum("_c").over(Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)),
                          F.lit(0)).alias("_start"),
        F.round(F.col("_c").cast("decimal(20,0)") * F.lit(Decimal(str(test))), 0).cast("long").alias("_k"))
    j = numbered.join(F.broadcast(classes), label)
    split = F.when(F.col("_i") - F.col("_start") < F.col("_k"), "test").otherwise("train")
    return j.withColumn("split", split).drop("_h", "_i", "_start", "_k")


def standardize(df: DataFrame, columns=FEATURES, is_train: str = "is_train", prefix: str = "z_") -> DataFrame:
    """z-scores with the training rows' mean and population deviation (0 or undefined counts as 1)."""
    train = df.where(F.col(is_train))
    stats = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in columns],
                      *[F.stddev_pop(F.col(c).cast("double")).alias(f"_s_{c}") for c in columns])
    # one row of model parameters (two numbers per feature): fetched once, applied as constants
    row = stats.first()
    out = [F.col(c) for c in df.columns]
    for c in columns:
        mean, sd = row[f"_m_{c}"], row[f"_s_{c}"]
        sd = 1.0 if sd is None or sd == 0 else sd
        centred = F.col(c).cast("double") - F.lit(mean).cast("double")
        out.append((centred / F.lit(float(sd))).alias(f"{prefix}{c}"))
    return df.select(*out)


@dataclass
class ChurnModel:
    model: RandomForestClassificationModel
    features: tuple[str, ...]
    scored: DataFrame  # every row with label, split, churn_probability
    cached: DataFrame | None = None  # the persisted training input behind ``scored``

    def release(self) -> None:
        """Frees the persisted training input once the scores are no longer needed."""
        if self.cached is not None:
            self.cached.unpersist()


def train_churn_model(labelled: DataFrame, features=FEATURES, trees: int = 100, depth: int = 8,
                      seed: int = 42) -> ChurnModel:
    """Fits a class-weighted random forest on the training split of standardised features.

    ``labelled`` has label, split and the feature columns.  A missing feature
    value (such as the spend of a buyer whose lines all lack revenue) enters
    the model as 0.  Class weights are n / (2 x class count) over the
    training rows.
    """
    filled = labelled.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in features})
    prepared = standardize(filled.withColumn("is_train", F.col("split") == "train"), features)
    zcols = [f"z_{c}" for c in features]
    counts = prepared.where("is_train").groupBy("label").agg(F.count(F.lit(1)).alias("_cc"))
    total = counts.agg(F.sum("_cc")).scalar()
    weights = counts.select("label", (total / (F.lit(2.0) * F.col("_cc"))).alias("weight"))
    prepared = prepared.join(F.broadcast(weights), "label", "left")
    assembled = VectorAssembler(inputCols=zcols, outputCol="features").transform(prepared)
    # partitioning by key (sized by adaptive execution) and a fixed row order make the forest's
    # bootstrap samples repeatable for the same data
    assembled = (assembled.repartition("customer_id").sortWithinPartitions("customer_id")
                 .persist(StorageLevel.MEMORY_AND_DISK))
    # a larger node-statistics budget lets each pass over the data split more nodes of all trees at
    # once; cached node ids spare shipping the growing trees to the executors on every pass
    rf = RandomForestClassifier(labelCol="label", featuresCol="features", weightCol="weight", numTrees=trees,
                                maxDepth=depth, seed=seed, featureSubsetStrategy="sqrt", impurity="gini",
                                maxMemoryInMB=1024, cacheNodeIds=True, checkpointInterval=10)
    # the copy leaves out the training summary, which keeps the model from being sent to tasks once the
    # session has counted rows with an Observation
    model = rf.fit(assembled.where("is_train")).copy()
    scored = model.transform(assembled).withColumn(
        "churn_probability", vector_to_array("probability")[1])
    return ChurnModel(model, tuple(features), scored, assembled)


def score_churn(result: ChurnModel, segments: DataFrame | None = None) -> DataFrame:
    """customer_id, churn probability, risk label and (when given) RFM segment, training rows included."""
    out = result.scored.select("customer_id", "churn_probability",
                               churn_risk_band("churn_probability").alias("churn_risk_label"))
    if segments is not None:
        out = out.join(segments.select("customer_id", "segment"), "customer_id", "left")
    return out


def roc_auc(scored: DataFrame, label: str = "label", score: str = "churn_probability") -> float:
    """Area under the ROC curve, ties counted half (exact thresholds, no binning)."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    return ev.evaluate(scored.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label)))


def held_out_auc(result: ChurnModel) -> DataFrame:
    """One row: held-out rows, held-out positives and AUC on them."""
    test = result.scored.where(F.col("split") == "test")
    auc = roc_auc(test)
    return test.agg(F.count(F.lit(1)).alias("test_rows"),
                    F.count_if(F.col("label") == 1).alias("positives")).withColumn("auc", F.lit(float(auc)))


def feature_importance(result: ChurnModel) -> DataFrame:
    """Impurity importance per feature (summing to 1), ascending."""
    spark = result.scored.sparkSession
    values = result.model.featureImportances.toArray().tolist()
    rows = [(name, float(v)) for name, v in zip(result.features, values)]
    return spark.createDataFrame(rows, "feature string, importance double").orderBy("importance", "feature")
