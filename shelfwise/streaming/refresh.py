"""Incremental daily revenue: newly landed sales files folded into revenue per date and store.

Every micro-batch first stores its lines by sale month.  Then the months it touched
are computed anew from their distinct lines and added to the target as a new
version.  A line and its re-sent copies share the sale date and so meet in one
month, however late they land; other months are neither read nor written.  A
replay after a failure stores the same lines again, which count once.  Nothing
is removed: readers take the latest version of each month.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.sources.tables import unique_by


def current_revenue(spark: SparkSession, target: str) -> DataFrame:
    """Revenue and lines per date and store, from the latest version of every month in ``target``."""
    stored = spark.read.parquet(target)
    # One row per month.
    latest = stored.groupBy("month").agg(F.max("version").alias("version"))
    return stored.join(F.broadcast(latest), ["month", "version"]).select("date", "store_id", "revenue", "lines")


def refresh_daily_revenue(spark: SparkSession, source: str, target: str, checkpoint: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Processes every file landed since the last run, brings the target up to date and returns it.

    The lines seen so far are kept in ``<checkpoint>-lines``.
    """
    seen = f"{checkpoint.rstrip('/')}-lines"
    reader = spark.readStream.schema(schemas.FACT_TRANSACTIONS).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    lines = reader.parquet(source).select("transaction_id", "date", "store_id", "total_revenue",
                                          F.date_format("date", "yyyyMM").cast("int").alias("month"))

    def fold(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        path = f"{seen}/batch={batch_id}"
        batch.write.mode("append").partitionBy("month").parquet(path)
        touched = [r["month"] for r in session.read.schema(batch.schema).parquet(path).select("month").distinct().collect()]
        if not touched:
            return
        stored = session.read.schema(batch.schema).option("basePath", seen).parquet(seen).where(F.col("month").isin(touched))
        (unique_by(stored, "transaction_id", ["month", "date", "store_id", "total_revenue"])
         .groupBy("month", "date", "store_id")
         .agg(F.sum("total_revenue").cast("decimal(22,2)").alias("revenue"), F.count(F.lit(1)).alias("lines"))
         .withColumn("version", F.lit(time.time_ns())).write.mode("append").partitionBy("month", "version").parquet(target))

    query = lines.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return current_revenue(spark, target)
