"""Near-duplicate documents by SimHash fingerprints, with pigeonring filtering.

Two fingerprints link when few of their 64 bits differ.  To find such pairs
without comparing all, the bits are cut into segments laid out as a ring.  If
at most ``t`` bits differ over ``m`` segments, then from some segment on every
chain of ``l`` consecutive segments differs in at most ``l * t / m`` bits.  The
first segment of that chain is equal and one half of the second is, so
documents meet on these bits; pairs whose chain exceeds its budget are dropped
before the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import broadcast_if_small, connected_components, text_batches
from shelfwise.llm.linking import comparison_blocks, spanning_links
from shelfwise.session import materialize

SEED = 42


def fingerprint(text: str | None, words: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned number.

    A-Z are lower-cased and words are split at ASCII white space.  A bit is set
    if more than half of the shingle hashes have it; repeated shingles count
    each time.  A text shorter than a shingle is one shingle; one without words
    has fingerprint 0.
    """
    chunks = (text or "").encode("utf-8", "replace").lower().split()
    if not chunks:
        return 0
    joined = b" ".join(chunks)
    sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
    ends = np.cumsum(sizes + 1) - 1
    width = min(words, len(chunks))
    begins = (ends - sizes)[:len(chunks) - width + 1].tolist()
    counts, total = np.zeros(64, np.int64), len(begins)
    ends = ends[width - 1:].tolist()
    for at in range(0, total, 100_000):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in
                           zip(begins[at:at + 100_000], ends[at:at + 100_000])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > total).view("<u8")[0])


def segments(max_bits: int) -> list[tuple[int, int]]:
    """The ring for links of up to ``max_bits`` bits: (first bit, width) of max_bits + 1 segments."""
    count = max_bits + 1
    edges = [round(64 * i / count) for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _mask(first: int, width: int) -> int:
    return ((1 << width) - 1) << first


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def candidate_keys(max_bits: int) -> list[tuple[int, int]]:
    """Per way to meet: the chain's first segment, and the bits (as a mask) two fingerprints must share."""
    ring = segments(max_bits)
    keys = []
    for i, (first, width) in enumerate(ring):
        if len(ring) == 1:
            return [(0, _mask(0, 64))]
        start, size = ring[(i + 1) % len(ring)]
        # The second segment may differ in one bit, so one of its halves is equal.
        halves = [(start, size // 2), (start + size // 2, size - size // 2)]
        keys += [(i, _mask(first, width) | _mask(*half)) for half in halves]
    return keys


def linked_pairs(prints: np.ndarray, start: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of fingerprints that differ in at most ``max_bits`` bits, for chains from segment ``start``."""
    ring = segments(max_bits)
    found_a, found_b = [], []
    for at in range(0, len(prints), 256):
        a, b = np.nonzero(np.arange(at, min(at + 256, len(prints)))[:, None] < np.arange(len(prints))[None, :])
        a += at
        chain = 0
        for length in range(1, len(ring) + 1):
            chain |= _mask(*ring[(start + length - 1) % len(ring)])
            budget = length * max_bits // len(ring)
            ok = np.bitwise_count((prints[a] ^ prints[b]) & np.uint64(chain)) <= budget
            a, b = a[ok], b[ok]
        found_a.append(a)
        found_b.append(b)
    return np.concatenate(found_a), np.concatenate(found_b)


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups documents (doc_id, text) whose fingerprints differ in at most ``max_bits`` bits.

    Returns one row per input row: doc_id, fingerprint (16 hexadecimal digits)
    and component_id, the smallest doc_id reachable over links.  A null text
    counts as empty; texts without words have fingerprint 0 and link like any
    other.  A null doc_id is never the smallest unless all are null.  Other
    columns are ignored.
    """
    return _grouped(docs, words, max_bits).drop("text_hash")


def drop_near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents with one of each group of near duplicates, all columns kept.

    The document with the smallest doc_id of a group stays; rows that share
    that doc_id all stay.
    """
    gone = materialize(_grouped(docs, words, max_bits).where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
                       .select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct())
    # As one column, the documents can have columns of any name.
    return docs.select(F.struct("*").alias("doc")).join(
        broadcast_if_small(gone, 2_000_000), F.col("doc.doc_id").eqNullSafe(F.col("id"))
        & (F.xxhash64("doc.text") == F.col("hash")), "left_anti").select("doc.*")


def _grouped(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    @F.pandas_udf("long")
    def sketch(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(t, words)) for t in texts], dtype="int64")

    text_batches(docs.sparkSession)
    rows = materialize(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), sketch("text").alias("print")))
    distinct = materialize(rows.groupBy("print").agg(F.min("doc_id").alias("first")))
    ways = candidate_keys(max_bits)
    buckets = distinct.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(_signed(m)) for _, m in ways]))
                              .alias("way", "bits"))
    starts = [i for i, _ in ways]

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def links(ways: pd.Series, members: pd.Series) -> pd.Series:
        out = []
        for way, group in zip(ways, members):
            prints = np.asarray(group, np.int64)
            a, b = linked_pairs(prints.view(np.uint64), starts[way], max_bits)
            if len(a) == 0:
                out.append([])
                continue
            root = spanning_links(len(prints), a, b)
            moved = np.flatnonzero(root != np.arange(len(prints)))
            out.append([{"a": int(prints[i]), "b": int(prints[root[i]])} for i in moved])
        return pd.Series(out)

    found = (comparison_blocks(buckets, ["way", "bits"], "print")
             .select(F.explode(links("way", "members")).alias("link")).select("link.a", "link.b"))
    parts = connected_components(found)
    named = distinct.join(parts.withColumnRenamed("node", "print"), "print").groupBy("component").agg(F.min("first").alias("lowest"))
    # Only linked fingerprints need a look-up; the rest are components of their own.
    linked = materialize(parts.join(named, "component").select(F.col("node").alias("print"), "lowest"))
    firsts = distinct.join(linked, "print", "left").select("print", F.coalesce("lowest", "first").alias("component_id"))
    return rows.join(firsts, "print").select(
        "doc_id", "text_hash", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
