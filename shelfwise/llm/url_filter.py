"""Allow and block rules for web addresses, matched by hashed host and path expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import broadcast_if_small
from shelfwise.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What stands between the host and the next ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def labels_of(host: str) -> Column:
    """The number of labels in a host name, the parts between its dots."""
    return F.length(host) - F.length(F.translate(host, ".", "")) + 1


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judges the column url of ``pages`` by rules (host, path, verdict).

    A rule fits its host and all subdomains when the path of the url starts
    with the rule's path.  Of the rules that fit, the longest decides; of
    contradicting ones with the same host and path, ``block``.  Adds host,
    path, rule (host and path of the rule, or null) and verdict (``default``
    without a rule) to every row; existing columns of these names are replaced.
    A null url, or one without ://, has an empty host and path.

    Each distinct host and beginning of a path is expanded into the host
    suffixes joined with the path prefixes that have as many labels and
    characters as those of some rule.  Expressions meet the rules on 32 bits of
    their digest; the full digest then confirms.
    """
    rules = materialize(rules.where("host is not null and path is not null")
                        .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
                        .select(F.concat("host", "path").alias("rule"), "verdict", F.length("path").alias("cut"),
                                labels_of("host").alias("labels"),
                                F.sha2(F.concat_ws("\n", "host", "path"), 256).alias("digest"))
                        .withColumn("short", F.substring("digest", 1, 8)))
    # Sizes of rules: labels of the host and characters of the path.
    shapes = sorted((r["labels"], r["cut"]) for r in rules.select("labels", "cut").distinct().collect())
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    parts = pages.select(F.struct(*kept).alias("page"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).withColumn(
        "start", F.substring("path", 1, max((cut for _, cut in shapes), default=0)))
    addresses = parts.select("host", "start").distinct().withColumn("labels", labels_of("host")).withColumn("chars", F.length("start"))
    sizes = F.array(*[F.struct(F.lit(labels).alias("labels"), F.lit(cut).alias("cut")) for labels, cut in shapes])
    sizes = F.filter(sizes.cast("array<struct<labels:int,cut:int>>"),
                     lambda s: (s["labels"] <= F.col("labels")) & (s["cut"] <= F.col("chars")))
    expressions = (addresses.select("host", "start", F.explode(sizes).alias("size"))
                   .withColumn("digest", F.sha2(F.concat_ws("\n", F.expr("substring_index(host, '.', -size.labels)"),
                                                            F.expr("substring(start, 1, size.cut)")), 256))
                   .select("host", "start", "digest", F.substring("digest", 1, 8).alias("short")))
    fits = (expressions.alias("e").join(broadcast_if_small(rules).alias("r"), "short").where("e.digest = r.digest")
            .groupBy("host", "start").agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "rule")).alias("found")))
    fits = materialize(fits)
    return (parts.join(broadcast_if_small(fits), ["host", "start"], "left")
            .select("page.*", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", F.lit(default)).alias("verdict")))
