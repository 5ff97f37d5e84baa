"""Language identification by prediction by partial matching (PPM).

Every language gets a byte context tree of variable order with escape
probabilities.  The statistics are frozen after training, so the code length
of a text under each language is a sum of table entries: each byte is looked
up at the longest context the trees know.  The language with the shortest code
is the prediction.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import in_parts, text_batches, unit_interval

UNDETERMINED = "und"

# Every text is coded as if two line breaks stood before it.
ORDER = 3
LEAD = b"\n" * ORDER
# Bytes coded at once; bounds the memory of a task whatever the text length.
CHUNK = 1 << 18


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    """Frozen context trees of all languages, as lookup tables.

    ``symbols`` maps a byte to its symbol; bytes never seen in training share
    one.  ``pairs`` maps two context symbols to a state, ``contexts`` a state
    and the third context symbol to the longest known context, and ``bits``
    holds, per language, the code length of each symbol after each context.
    """

    languages: tuple[str, ...]
    symbols: np.ndarray
    pairs: np.ndarray
    contexts: np.ndarray
    bits: np.ndarray

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits each language needs for each text: an array (texts, languages)."""
        total = np.zeros((len(texts), len(self.languages)))
        width = self.bits.shape[2]
        first = 0
        while first < len(texts):
            last, size = first, 0
            while last < len(texts) and (size == 0 or size + len(texts[last]) <= CHUNK):
                size += len(texts[last]) + ORDER
                last += 1
            stream = self.symbols[np.frombuffer(b"".join(LEAD + t for t in texts[first:last]), np.uint8)]
            sizes = np.array([len(t) for t in texts[first:last]])
            begins = np.cumsum(sizes + ORDER) - sizes
            owner = np.repeat(np.arange(first, last), sizes)
            where = np.arange(sizes.sum()) + np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)
            for start in range(0, len(where), CHUNK):
                at, row = where[start:start + CHUNK], owner[start:start + CHUNK]
                state = self.pairs[stream[at - 1] * width + stream[at - 2]]
                entry = self.contexts[state * width + stream[at - 3]] * width + stream[at]
                edges = np.flatnonzero(np.diff(row, prepend=-1))
                for k in range(len(self.languages)):
                    total[row[edges], k] += np.add.reduceat(self.bits[k].ravel()[entry], edges, dtype=np.float64)
            first = last
        return total


def _gram_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of the runs of ORDER + 1 bytes in each batch, by language."""
    for frame in frames:
        for lang, texts in frame.groupby("lang")["text"]:
            for text in texts:
                raw = np.frombuffer(LEAD + text.encode(), np.uint8).astype(np.int64)
                grams, counts = np.unique(raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:], return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})


def training_sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` texts of each language (lang, text), picked by the hash of the text."""
    known = labelled.where("lang is not null and length(text) > 0").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, per_language / n))).otherwise(share)
    return known.where(unit_interval("text") < share)


def train(labelled: DataFrame, per_language: int = 500, max_contexts: int = 6000) -> LanguageModel:
    """Trains on rows (lang, text); rows with a null language or no text teach nothing.

    About ``per_language`` whole texts of each language are sampled.  Their
    byte runs are counted on the executors, and the trees keep the
    ``max_contexts`` most frequent contexts of full length.  If no row has both
    a language and a text, the model knows no language.
    """
    text_batches(labelled.sparkSession)
    counts = (training_sample(labelled, per_language).mapInPandas(_gram_counts, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        nothing = np.zeros(256, np.int32)
        return LanguageModel((), nothing, nothing, nothing, np.zeros((0, 1, 1), np.float32))
    return _freeze(counts, max_contexts)


def _freeze(counts: pd.DataFrame, max_contexts: int) -> LanguageModel:
    languages = tuple(sorted(counts["lang"].unique()))
    gram = counts["gram"].to_numpy()
    lang = np.searchsorted(languages, counts["lang"].to_numpy(dtype=str))
    seen = np.unique(np.concatenate([gram >> s & 255 for s in (0, 8, 16, 24)]))
    symbols = np.full(256, len(seen), np.int32)
    symbols[seen] = np.arange(len(seen))
    width = len(seen) + 1
    # Symbols of a run, nearest context first: the coded one, then the bytes before it.
    coded, one, two, three = (symbols[gram >> s & 255].astype(np.int64) for s in (0, 8, 16, 24))

    def table(context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct contexts, and counts (language, context, symbol)."""
        keys, place = np.unique(context, return_inverse=True)
        out = np.zeros((len(languages), len(keys), width))
        np.add.at(out, (lang, place, coded), counts["n"].to_numpy())
        return keys, out

    # Bits after a context follow from those after the next shorter one.
    root = np.zeros((len(languages), 1, width))
    np.add.at(root, (lang, 0, coded), counts["n"].to_numpy())
    unseen = np.broadcast_to(1 / np.maximum(1, 256 - (root > 0).sum(2, keepdims=True)), root.shape)
    p0, escaped0 = _predict(root, unseen, unseen)
    keys1, n1 = table(one)
    p1, escaped1 = _predict(n1, *_shorter(root, p0, escaped0, np.zeros(len(keys1), int), n1))
    keys2, n2 = table(one * width + two)
    up = np.searchsorted(keys1, keys2 // width)
    p2, escaped2 = _predict(n2, *_shorter(n1, p1, escaped1, up, n2))
    full = (one * width + two) * width + three
    names, place = np.unique(full, return_inverse=True)
    often = np.argsort(-np.bincount(place, counts["n"].to_numpy()), kind="stable")[:max_contexts]
    known = np.isin(place, often)
    keys3, place = np.unique(full[known], return_inverse=True)
    n3 = np.zeros((len(languages), len(keys3), width))
    np.add.at(n3, (lang[known], place, coded[known]), counts["n"].to_numpy()[known])
    up = np.searchsorted(keys2, keys3 // width)
    p3, _ = _predict(n3, *_shorter(n2, p2, escaped2, up, n3))

    # Contexts in one list: none, one byte, two bytes, three bytes.
    bits = -np.log2(np.concatenate([p0, p1, p2, p3], axis=1)).astype(np.float32)
    at1, at2, at3 = 1, 1 + len(keys1), 1 + len(keys1) + len(keys2)
    longest1 = np.zeros(width, np.int64)
    longest1[keys1] = at1 + np.arange(len(keys1))
    # A state for each known pair of bytes, and one for each single byte in front of an unknown one.
    pairs = np.repeat(len(keys2) + np.arange(width), width)
    pairs[keys2] = np.arange(len(keys2))
    contexts = np.repeat(np.concatenate([at2 + np.arange(len(keys2)), longest1]), width)
    contexts[np.searchsorted(keys2, keys3 // width) * width + keys3 % width] = at3 + np.arange(len(keys3))
    return LanguageModel(languages, symbols, pairs.astype(np.int32), contexts.astype(np.int32), bits)


def _shorter(counts, p, escaped, up, longer):
    """What the shorter contexts ``up`` predict for the longer ones.

    Returns the prediction itself, for a longer context that a language never
    saw, and the prediction after an escape, when the symbols seen in the
    longer context are excluded.
    """
    left = np.where(longer > 0, 0, counts[:, up])
    kinds, total = (left > 0).sum(2, keepdims=True), left.sum(2, keepdims=True)
    rest = np.maximum(total + kinds, 1)
    out = kinds / rest
    out[kinds == 0] = 1.0
    return p[:, up], np.where(left > 0, left / rest, out * escaped[:, up])


def _predict(counts, shorter, escaped):
    """Symbol probabilities after each context, with as many escapes as kinds of symbols seen."""
    kinds, total = (counts > 0).sum(2, keepdims=True), counts.sum(2, keepdims=True)
    rest = np.maximum(total + kinds, 1)
    p = np.where(counts > 0, counts / rest, kinds / rest * escaped)
    return np.where(total == 0, shorter, p), escaped


def predict(docs: DataFrame, model: LanguageModel, text: Column | str = "text") -> DataFrame:
    """Adds lang_pred, score and bits_per_byte to ``docs``.

    ``score`` is the probability of the predicted language given the code
    lengths, all languages being equally likely beforehand.  A text that is
    null or has no letter, or any text if the model knows no language, gets language ``und``, score 0 and null bits.
    Existing columns of these names are replaced; all rows are kept.
    """
    text_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, bits_per_byte double")
    def identify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        names = np.array(model.languages, dtype=object)
        for batch in texts:
            out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "bits_per_byte": np.nan}, index=batch.index)
            out["lang_pred"] = out["lang_pred"].astype(object)
            some = batch.notna().to_numpy()
            if some.any() and model.languages:
                sizes = np.array([len(t.encode()) for t in batch[some]])
                bits = np.concatenate([model.code_lengths([t.encode() for t in part]) for part in in_parts(batch[some])])
                best = bits.argmin(1)
                least = bits.min(1)
                out.loc[some, "lang_pred"] = names[best]
                out.loc[some, "score"] = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
                out.loc[some, "bits_per_byte"] = least / sizes
            yield out

    text = F.col(text) if isinstance(text, str) else text
    found = identify(F.when(text.rlike(r"\p{L}"), text))
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "bits_per_byte")]
    return docs.select(*kept, found.alias("_found")).select(
        *kept, "_found.lang_pred", "_found.score", F.nanvl("_found.bits_per_byte", F.lit(None).cast("double")).alias("bits_per_byte"))
