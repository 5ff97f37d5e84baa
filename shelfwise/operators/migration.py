"""How customers move between RFM segments from quarter to quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import rfm_segment
from shelfwise.operators.customers import MONEY, QUINTILES, buyer_lines, quantile_bin
from shelfwise.operators.ranking import global_row_number
from shelfwise.session import materialize


def quarterly_totals(lines: DataFrame) -> DataFrame:
    """Every buyer at the end of every quarter since their first line.

    Returns customer_id, quarter (its first day), revenue (in the quarter), and
    recency, frequency and monetary as known at its end.
    """
    bought = materialize(buyer_lines(lines).groupBy("customer_id", F.trunc("date", "quarter").alias("quarter")).agg(
        F.max("date").alias("last"), F.count("*").alias("lines"), F.coalesce(F.sum("total_revenue"), F.lit(0)).cast(MONEY).alias("revenue")))
    quarters = F.sequence(F.min("quarter"), bought.agg(F.max("quarter")).scalar(), F.expr("interval 3 months"))
    known = bought.groupBy("customer_id").agg(quarters.alias("quarters")).select("customer_id", F.explode("quarters").alias("quarter"))
    so_far = Window.partitionBy("customer_id").orderBy("quarter")
    return known.join(bought, ["customer_id", "quarter"], "left").select(
        "customer_id", "quarter", F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
        F.datediff(F.last_day(F.add_months("quarter", 2)), F.max("last").over(so_far)).alias("recency"),
        F.sum("lines").over(so_far).alias("frequency"), F.sum("revenue").over(so_far).cast(MONEY).alias("monetary"))


def segments_by_quarter(totals: DataFrame) -> DataFrame:
    """Adds to ``quarterly_totals`` each buyer's segment, from quintile edges taken per quarter.

    All quarters are numbered in one distributed sort per measure.  What is
    joined back has one row per quarter.
    """
    placed = global_row_number(totals, ["quarter", "frequency", "customer_id"], "_f")
    placed = global_row_number(placed, ["quarter", "monetary", "customer_id"], "_m")
    sizes = placed.groupBy("quarter").agg(F.min("_f").alias("_start"), F.count("*").alias("_n"))
    cuts = [F.floor((F.col("_n") - 1) * p).alias(f"_k{i}") for i, p in enumerate(QUINTILES)]
    sizes = materialize(sizes.select("quarter", "_start", *cuts))
    placed = placed.join(F.broadcast(sizes), "quarter").withColumns({"_f": F.col("_f") - F.col("_start"), "_m": F.col("_m") - F.col("_start")})
    edges = range(len(QUINTILES))
    money = placed.groupBy("quarter").agg(*[F.max(F.when(F.col("_m") == F.col(f"_k{i}"), F.col("monetary"))).alias(f"_m{i}") for i in edges])
    # Recency has few different values: one per day.
    days = placed.groupBy("quarter", "recency", *[f"_k{i}" for i in edges]).count().withColumn(
        "_upto", F.sum("count").over(Window.partitionBy("quarter").orderBy("recency")))
    recent = days.groupBy("quarter").agg(*[F.min(F.when(F.col("_upto") > F.col(f"_k{i}"), F.col("recency"))).alias(f"_r{i}") for i in edges])
    placed = placed.join(F.broadcast(money), "quarter").join(F.broadcast(recent), "quarter")
    r, f, m = (quantile_bin(F.col(value), [F.col(f"{edge}{i}") for i in edges]) for value, edge in (("recency", "_r"), ("_f", "_k"), ("monetary", "_m")))
    return placed.select(*totals.columns, rfm_segment(F.lit(6) - r + f + m).alias("segment"))


def segment_migration(lines: DataFrame) -> DataFrame:
    """Buyers and their revenue per quarter and pair of segments, one quarter earlier and now.

    ``from_segment`` is null for buyers whose first line falls in the quarter.
    """
    before = F.lag("segment").over(Window.partitionBy("customer_id").orderBy("quarter"))
    moves = segments_by_quarter(quarterly_totals(lines)).withColumn("from_segment", before)
    return moves.groupBy(F.last_day(F.add_months("quarter", 2)).alias("quarter_end"), "from_segment", F.col("segment").alias("to_segment")).agg(
        F.count("*").alias("customers"), F.sum("revenue").cast(MONEY).alias("revenue"))
