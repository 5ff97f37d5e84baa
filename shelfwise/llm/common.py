"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import materialize

# Rows a table may have to be sent whole to every executor.
BROADCAST_ROWS = 200_000


def broadcast_if_small(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Marks a stored table for broadcast when it has at most ``max_rows`` rows.

    Above that the table is returned as it is, and the join shuffles.  Only
    for tables of short rows, and cheap to count.
    """
    return F.broadcast(table) if table.limit(max_rows + 1).count() <= max_rows else table


def text_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hands Python workers at most ``rows`` texts at once, where the session doesn't say otherwise.

    Texts are far larger than the short rows that Spark's default of 10,000 is meant for.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(setting) == "10000":
        spark.conf.set(setting, str(rows))


def unit_interval(*columns: Column | str) -> Column:
    """A repeatable number in [0, 1) drawn from the hash of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def in_parts(texts: Iterable[str | None], chars: int = 500_000) -> Iterator[list[str | None]]:
    """The texts in lists of about ``chars`` characters, or of one longer text."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def connected_components(links: DataFrame) -> DataFrame:
    """Components of an undirected graph given as rows (a, b) of comparable ids.

    Returns (node, component), one row per node that occurs in a link; the
    component is the smallest node id in it.  Alternates large-star and
    small-star steps: each step points the neighbours of every node at the
    smallest of them, so links turn into stars within a few rounds.  Every
    round is stored in the shared checkpoint folder.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Every a now has only smaller neighbours b: join them, and a itself, to the smallest.
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        links = materialize(small)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
