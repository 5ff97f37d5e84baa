"""Packing documents into training sequences of fixed length, with little padding.

Shortest-pack-first packing works on the histogram of lengths, not on the
documents: lengths are placed from the longest down, each into the pack with
the least in it so far, and equal packs are one pattern with a count.  The
patterns are then joined back to the documents by their rank among documents of
equal length.
"""

from __future__ import annotations

import array
import functools
import heapq
import re
import sys
import zlib
from collections import Counter
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from shelfwise.llm.common import broadcast_if_small, in_parts, text_batches
from shelfwise.session import materialize

# Chunks between white space whose ids a task remembers.
CACHE = 120_000
# Documents of one length that are ranked in one task, about.
RANKED_TOGETHER = 200_000


# Next to other punctuation, a full stop or comma can belong to a longer token.
JOINED_MARKS = re.compile(r"[.,](?:(?=[^\w\s]|_)|(?<=[^\w\s].)|(?<=_.))")
# Words of these letters are one unit for the tokenizer, as they are.
PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")


class ChunkEncoder(dict):
    """Maps a chunk of text to its ids as bytes, and remembers the chunks seen first.

    Right for byte-pair tokenizers over bytes that lower-case, never join
    characters across white space, and split words from punctuation.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.pairs = self.tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = filter(PLAIN_WORD.fullmatch, map(chr, range(256)))
        self.bytes = {ord(letter): as_bytes.pre_tokenize_str(letter)[0][0] for letter in letters}

    def __missing__(self, chunk: str) -> bytes:
        if PLAIN_WORD.fullmatch(chunk):
            ids = array.array("I", [token.id for token in self.pairs.tokenize(chunk.translate(self.bytes))])
        else:
            ids = array.array("I", self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        if sys.byteorder == "big":
            ids.byteswap()
        found = ids.tobytes()
        if len(self) < CACHE:
            self[chunk] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text, as little-endian 32-bit numbers."""
        text = text or ""
        lower = text.lower()
        if "\u03a3" not in text and is_normalized("NFC", text) and is_normalized("NFC", lower):
            text = lower
            if not JOINED_MARKS.search(text):
                text = text.replace(",", " , ").replace(".", " . ")
        # Cut where no token can reach across, so that few chunks differ.
        return np.frombuffer(b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))), "<u4")


@functools.cache
def encoder(tokenizer_file: str) -> ChunkEncoder:
    """The encoder of this worker process, shared by its tasks."""
    return ChunkEncoder(tokenizer_file)


def shortest_pack_first(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Packs lengths of up to ``size``: returns patterns (lengths, longest first) with their counts.

    Lengths go, longest first, to the pack with the most room; a new pack is
    opened only when none has room enough.  Packs that are alike are handled
    together, so the work depends on the lengths that occur, not on how many
    documents have them.
    """
    packs: dict[int, Counter] = {}
    rooms: list[int] = []

    def put(room: int, pattern: tuple[int, ...], count: int) -> None:
        if room not in packs:
            packs[room] = Counter()
            heapq.heappush(rooms, -room)
        packs[room][pattern] += count

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = -rooms[0] if rooms else 0
            if room < length:
                # Documents of this length share new packs among themselves.
                fit = size // length
                whole, rest = divmod(left, fit)
                if whole:
                    put(size - fit * length, (length,) * fit, whole)
                if rest:
                    put(size - rest * length, (length,) * rest, 1)
                break
            pattern, count = packs[room].popitem()
            if not packs[room]:
                del packs[room]
                heapq.heappop(rooms)
            if count > left:
                put(room, pattern, count - left)
            put(room - length, (*pattern, length), min(count, left))
            left -= min(count, left)
    return [(pattern, count) for kept in packs.values() for pattern, count in kept.items()]


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> Iterator[tuple[int, int, int, int, int]]:
    """Places for documents: (length, first rank, ranks, first sequence, offset in the sequence)."""
    ranks: Counter = Counter()
    sequence = 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            yield length, ranks[length], count, sequence, offset
            ranks[length] += count
            offset += length
        sequence += count


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 4096, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Packs documents (doc_id, text) into sequences of at most ``size`` tokens.

    A document is the ids of its whole text and ``end_id``; a null text counts
    as empty.  Documents longer than a sequence fill whole sequences first and
    pack what is left.  Returns one row per piece: doc_id, start (ids of the
    document before it), length, ids_crc32 (of the ids as little-endian 32-bit
    numbers), doc_tokens, sequence_id and offset in the sequence; with
    ``with_ids`` also ids.  Each input row is a document of its own, also if it
    repeats a doc_id; other columns are ignored.

    ``tokenizer_file`` must be readable on every executor.
    """
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_file).encode
        end = np.array([end_id], "<u4")
        for frame in frames:
            names = iter(frame["doc_id"])
            for texts in in_parts(frame["text"]):
                rows = []
                for text in texts:
                    name, ids = next(names), np.concatenate([encode(text), end])
                    for start in range(0, len(ids), size):
                        piece = ids[start:start + size]
                        rows.append((name, start, len(piece), zlib.crc32(piece.tobytes()), len(ids),
                                     *([piece.astype(np.int32)] if with_ids else [])))
                yield pd.DataFrame(rows, columns=columns)

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]
    text_batches(docs.sparkSession)
    pieces = materialize(docs.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = docs.sparkSession.createDataFrame(
        list(_slots(shortest_pack_first(histogram, size))), "length long, first long, ranks long, sequence long, offset long")

    # Ranks among documents of equal length; a common length is ranked in several parts.
    parts = 1 + sum(histogram.values()) // RANKED_TOGETHER
    split = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "ids_crc32"), F.lit(parts)))
    before = split.groupBy("length", "part").count().select("length", "part", (F.sum("count").over(
        Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before"))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32", "doc_tokens")
    ranked = (split.withColumn("place", F.row_number().over(order)).join(before, ["length", "part"])
              .withColumn("rank", F.col("before") + F.col("place") - 1))
    held = (ranked["length"] == slots["length"]) & ranked["rank"].between(slots["first"], slots["first"] + slots["ranks"] - 1)
    return ranked.join(broadcast_if_small(slots), held).select(
        *[ranked[c] for c in columns], (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")
