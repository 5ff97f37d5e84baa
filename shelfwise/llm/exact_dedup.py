"""Exact de-duplication of documents by content hash, checked byte by byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import broadcast_if_small
from shelfwise.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalized(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def label_copies(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Finds documents with equal normalised texts among rows (doc_id, text).

    Returns one row per input row: doc_id, keep_id (smallest doc_id of the
    equal texts), group_size, kept and text_sha256.  Exactly one row of each
    group is kept, also where rows repeat a doc_id; a null doc_id comes after
    all others.  Other columns are ignored.

    Rows are grouped by a 128-bit hash.  Texts travel only for hashes that
    occur more than once: those are grouped by their bytes, so each task hands
    on one row per different text however many copies it read, and texts that
    merely share a hash stay apart.
    """
    texts = docs.select("doc_id", normalized(F.col("text")).alias("text"))
    hashed = texts.withColumn("hash", F.unhex(content_hash(F.col("text"))))
    rows = materialize(hashed.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256"),
                                     F.monotonically_increasing_id().alias("row")))
    shared = materialize(rows.groupBy("hash").count().where("count > 1").select("hash"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
    groups = (hashed.join(broadcast_if_small(shared), "hash", "left_semi").groupBy("hash", "text")
              .agg(first.alias("first"), F.count("*").alias("group_size"))
              .select("hash", F.sha2("text", 256).alias("text_sha256"), F.col("first.doc_id").alias("keep_id"), "group_size"))
    groups = materialize(groups)
    # Rows that repeat the smallest doc_id: the first of them stays.
    stays = (rows.join(broadcast_if_small(groups), ["hash", "text_sha256"])
             .where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
             .groupBy("hash", "text_sha256").agg(F.min("row").alias("stays")))
    groups = materialize(groups.join(stays, ["hash", "text_sha256"]))
    alone = F.col("group_size").isNull()
    return rows.join(broadcast_if_small(groups), ["hash", "text_sha256"], "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("stays"))).alias("kept"),
        "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, all columns kept.

    Of equal texts the row with the smallest doc_id stays; rows that repeat
    both a doc_id and its text count as copies too.
    """
    gone = materialize(label_copies(docs).where("not kept")
                       .select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("hash"),
                               F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("again")).distinct())
    # As one column, the documents can have columns of any name.
    marked = docs.select(F.struct("*").alias("doc"), F.sha2(normalized(F.col("text")), 256).alias("text_hash")).join(
        broadcast_if_small(gone), F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
    stay = marked.where("hash is null").select("doc.*")
    if gone.where("again").isEmpty():
        return stay
    # Rows repeated with their doc_id: one of each stays.
    return stay.unionByName(marked.where("again").dropDuplicates(["id", "hash"]).select("doc.*"))
