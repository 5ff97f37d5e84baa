"""Review reports: sentiment by store and region, ratings and label checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import SENTIMENTS, div_half_up, pct

MONEY = "decimal(22,2)"
POSITIVE, NEUTRAL, NEGATIVE = SENTIMENTS


def sentiment_from_rating(reviews: DataFrame) -> DataFrame:
    """Sentiment derived from the rating (4-5, 3, 1-2) and whether the stored label agrees."""
    r = F.col("rating")
    derived = (F.when(r.isin(4, 5), POSITIVE).when(r == 3, NEUTRAL).when(r.isin(1, 2), NEGATIVE))
    return reviews.select("review_id", "rating", F.col("sentiment").alias("stored_sentiment"),
                          derived.alias("derived")) \
        .withColumn("agrees", F.col("stored_sentiment") == F.col("derived"))


def store_sentiment(reviews: DataFrame, lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store name and region: sentiment counts, mean rating, reviewed revenue and positive rate.

    Reviews meet lines on transaction_id (orphans drop out); only the
    revenue column of lines is carried into that join.
    """
    j = (reviews.select("transaction_id", "store_id", "rating", "sentiment")
         .join(lines.select("transaction_id", "total_revenue"), "transaction_id")
         .join(stores.select("store_id", "store_name", "region"), "store_id"))
    s = F.col("sentiment")
    agg = j.groupBy("store_name", "region").agg(
        F.count_if(s == POSITIVE).alias("positive"), F.count_if(s == NEUTRAL).alias("neutral"),
        F.count_if(s == NEGATIVE).alias("negative"), F.sum("rating").alias("_rs"), F.count("rating").alias("_rn"),
        F.sum("total_revenue").alias("reviewed_revenue"), F.count(F.lit(1)).alias("_reviews"))
    return (agg.select("store_name", "region", "positive", "neutral", "negative",
                       div_half_up("_rs", "_rn", 2, num_scale=0, den_scale=0, precision=10).alias("avg_rating"),
                       "reviewed_revenue",
                       div_half_up("positive", "_reviews", 1, factor=100, num_scale=0, den_scale=0, precision=10)
                       .alias("positive_rate_pct"))
            .orderBy(F.col("positive_rate_pct").desc(), "store_name", "region"))


def sentiment_by_region(reviews: DataFrame, stores: DataFrame) -> DataFrame:
    """Review counts per region and sentiment (exact labels, other values apart), with row percentages."""
    s = F.col("sentiment")
    j = reviews.where(s.isNotNull()).join(stores.select("store_id", "region"), "store_id")
    agg = j.groupBy("region").agg(F.count_if(s == POSITIVE).alias("positive"), F.count_if(s == NEUTRAL).alias("neutral"),
                                  F.count_if(s == NEGATIVE).alias("negative"),
                                  F.count_if(~s.isin(*SENTIMENTS)).alias("other"))
    total = F.col("positive") + F.col("neutral") + F.col("negative") + F.col("other")
    return agg.select("region", "positive", "neutral", "negative", "other",
                      *[pct(c, total).alias(f"{c}_pct") for c in ("positive", "neutral", "negative", "other")])


def rating_by_region(reviews: DataFrame, stores: DataFrame) -> DataFrame:
    """Mean rating per region, lowest first, and the unweighted mean of the regional means."""
    agg = (reviews.where(F.col("rating").isNotNull())
           .join(stores.select("store_id", "region"), "store_id")
           .groupBy("region").agg(F.avg(F.col("rating").cast("double")).alias("avg_rating")))
    # one row per region: a global window over a handful of rows
    return (agg.withColumn("overall", F.avg("avg_rating").over(Window.partitionBy()))
            .orderBy("avg_rating", "region"))
