"""Fluency scores from an n-gram language model with stupid backoff.

A word scores the relative frequency of the longest run of words ending in it
that the corpus has often enough; each word left off the run costs a factor.

The count tables are partitioned by hash: equal runs of words meet in one cell,
whichever document they come from.  Documents travel in blocks.  A block sends
each cell its different runs once, sorted and packed, and gets the counts in the
whole corpus back; so a run that is everywhere costs one entry a block, and
nothing but the runs is moved.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BACKOFF = math.log(0.4)
# Words of a block of documents, about, and of the whole corpus for each cell of the count tables.
BLOCK_WORDS = 600_000
CELL_WORDS = 2_000_000
# With fewer cells, small corpora would not fill a cluster; a power of two.
FEWEST_CELLS = 128
# Among 10^13 different runs, one in 7,000 then shares its hash with another one.
HASH_BITS = 56


def words_of(text: Column) -> Column:
    """The words between white space; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


class Runs:
    """The runs of up to ``order`` lower-case words in some texts, by hash.

    ``sizes`` has the words of each text and ``place`` each word's place in its
    text.  ``distinct`` are the different runs in order of hash, ``times`` how
    often each occurs.
    """

    def __init__(self, texts: pd.Series, order: int):
        split = [(text or "").lower().encode().split() for text in texts]
        self.sizes = np.array([len(words) for words in split], dtype=np.int64)
        words = np.empty(self.sizes.sum(), dtype=object)
        words[:] = [word for words in split for word in words]
        self.place = np.arange(len(words)) - np.repeat(self.sizes.cumsum() - self.sizes, self.sizes)
        single = pd.util.hash_array(words)
        ending = [single]
        for _ in range(1, order):
            longer = single.copy()
            longer[1:] += ending[-1][:-1] * np.uint64(0x9E3779B97F4A7C15)
            longer ^= longer >> np.uint64(32)
            longer *= np.uint64(0xD6E8FEB86659FD93)
            ending.append(longer ^ (longer >> np.uint64(32)))
        self.whole = [self.place >= shorter for shorter in range(order)]
        found = np.concatenate([run[whole] for run, whole in zip(ending, self.whole)])
        self.distinct, self._index, self.times = np.unique(
            found >> np.uint64(64 - HASH_BITS), return_inverse=True, return_counts=True)

    def spread(self, counts: np.ndarray) -> list[np.ndarray]:
        """Counts of the different runs as one array per length, by the word that the run ends in; 0 where none does."""
        found, by_length, start = counts[self._index], [], 0
        for whole in self.whole:
            column = np.zeros(len(whole), dtype=np.int64)
            column[whole] = found[start:start + whole.sum()]
            start += whole.sum()
            by_length.append(column)
        return by_length


def pack(numbers: np.ndarray) -> bytes:
    """Compressed numbers, all lowest bytes first, as the high ones are mostly zero."""
    planes = zlib.compressobj(1, strategy=zlib.Z_RLE)
    return planes.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()) + planes.flush()


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), dtype=np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def score(docs: DataFrame, order: int = 3, min_count: int = 2) -> DataFrame:
    """Scores rows (doc_id, text) under the model of all their texts.

    Returns one row per input row: doc_id, words, log_score (natural logarithm,
    summed over the words) and per_word (its mean).  Runs of two and more words
    count when they occur ``min_count`` times; all single words do.  Null and
    empty texts have no words, log_score 0 and per_word null; repeated rows are
    scored, and counted, as often as they occur.  Other columns are ignored.
    """
    total = docs.agg(F.sum(F.size(words_of(F.col("text"))))).first()[0] or 0
    bits = (max(FEWEST_CELLS, total // CELL_WORDS) - 1).bit_length()
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(total // BLOCK_WORDS + 1))
    # As text, ids keep all their digits in pandas where some are null.
    blocks = docs.select(block.alias("block"), F.col("doc_id").cast("string").alias("doc_id"), "text")

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        runs = Runs(rows["text"], order)
        cells, starts = np.unique(runs.distinct >> np.uint64(HASH_BITS - bits), return_index=True)
        ends = [*starts[1:], len(runs.distinct)]
        return pd.DataFrame({
            "block": rows["block"].iloc[0], "cell": cells.astype(np.int64),
            "runs": [pack(np.diff(runs.distinct[a:b], prepend=np.uint64(0))) for a, b in zip(starts, ends)],
            "times": [pack(runs.times[a:b]) for a, b in zip(starts, ends)]})

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        asked = [unpack(data).cumsum(dtype=np.uint64) for data in rows["runs"]]
        _, index = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.bincount(index, weights=np.concatenate([unpack(data) for data in rows["times"]]))[index]
        answers = np.split(counts, np.cumsum([len(part) for part in asked])[:-1])
        return pd.DataFrame({"block": rows["block"], "cell": rows["cell"], "counts": [pack(part) for part in answers]})

    def add_up(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        runs = Runs(rows["text"], order)
        answers = answers.sort_values("cell")["counts"]
        counts = runs.spread(np.concatenate([np.empty(0, dtype=np.uint64), *map(unpack, answers)]))
        # The first words of a text have no longer run to leave words off from.
        longest = np.minimum(runs.place, order - 1)
        scores = np.log(counts[0] / max(total, 1)) + BACKOFF * longest
        for left in range(1, order):
            known = np.flatnonzero(runs.whole[left] & (counts[left] >= min_count))
            scores[known] = np.log(counts[left][known] / counts[left - 1][known - 1]) + BACKOFF * (longest[known] - left)
        text = np.repeat(np.arange(len(rows)), runs.sizes)
        return pd.DataFrame({"doc_id": rows["doc_id"], "words": runs.sizes,
                             "log_score": np.bincount(text, weights=scores, minlength=len(rows))})

    asked = blocks.groupBy("block").applyInPandas(ask, "block long, cell long, runs binary, times binary")
    answers = asked.groupBy("cell").applyInPandas(count, "block long, cell long, counts binary")
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        add_up, "doc_id string, words long, log_score double")
    return scored.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "words", "log_score",
                         F.when(F.col("words") > 0, F.col("log_score") / F.col("words")).alias("per_word"))
