"""Toxicity scores from a support vector machine over a subsequence string kernel.

Two words are alike as far as they share letters in the same order; gaps are
allowed but count less the wider they are.  So ``i.d.i.o.t``, ``idiooot`` and
``id1ot`` stay close to the word they hide.  The kernel is approximated on a
set of landmark words (Nyström), on which a linear support vector machine is
trained.  A sentence is as toxic as its worst word, a text as its worst
sentence.
"""

from __future__ import annotations

import dataclasses
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import in_parts, text_batches, unit_interval

# Letters a subsequence spans at most, and the weight each spanned letter costs.
SPAN = 6
DECAY = 0.7
# Letters with a code of their own; all others share code 0.
LETTERS = 64
# Words a task remembers with their scores.
CACHE = 400_000

NOT_LETTERS = re.compile(r"[\W\d_]+")
# Three or more single characters in a row, as in "i d i o t".
SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")


def words_of(text: str) -> list[str]:
    """Lower-case chunks between white space; letters written apart are joined."""
    text = text.lower()
    return text.split() + [m.replace(" ", "") for m in SPACED.findall(text)]


class Subsequences:
    """Maps words to weighted three-letter subsequences over a fixed alphabet."""

    # Offsets of the second and third letter, and the weight of the span.
    STEPS = [(j, k, DECAY ** (k + 1)) for k in range(2, SPAN) for j in range(1, k)]

    def __init__(self, alphabet: str):
        self.codes = np.zeros(1 << 16, np.int32)
        self.codes[0] = -1
        for i, letter in enumerate("<>" + alphabet[:LETTERS - 3]):
            self.codes[min(ord(letter), 0xFFFF)] = i + 1

    def __call__(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """For each shape of subsequence: the words that have it, which letters, and its weight."""
        # Marks for the word's ends count as letters.
        cleaned = [f"<{w if w.isalpha() else NOT_LETTERS.sub('', w)}>" for w in words]
        gap = "\0" * (SPAN - 1)
        points = np.frombuffer((gap.join(cleaned) + gap).encode("utf-32-le", "replace"), np.uint32)
        letters = self.codes[np.minimum(points, 0xFFFF)]
        owner = np.repeat(np.arange(len(words)), [len(w) + SPAN - 1 for w in cleaned])
        for j, k, weight in self.STEPS:
            first, second, third = letters[:-k], letters[j:len(letters) - k + j], letters[k:]
            # The gap between words is as long as the widest subsequence, so none reaches from one into the next.
            inside = np.flatnonzero((first >= 0) & (second >= 0) & (third >= 0))
            yield owner[inside], ((first * LETTERS + second) * LETTERS + third)[inside], weight


class Words:
    """A list of words with their subsequences, each word scaled so that long ones don't outweigh short ones."""

    def __init__(self, words: list[str], alphabet: str):
        self.words = words
        self.parts = list(Subsequences(alphabet)(words))
        square = np.full(len(words), 1e-9)
        for owner, _, weight in self.parts:
            square += np.bincount(owner, minlength=len(words)) * weight ** 2
        self.scale = np.sqrt(square)

    def dot(self, profile: np.ndarray) -> np.ndarray:
        """Inner product of every word with a vector over all subsequences."""
        total = np.zeros(len(self.words))
        for owner, gram, weight in self.parts:
            total += weight * np.bincount(owner, profile[gram], len(self.words))
        return total / self.scale

    def profile(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """One word as a sparse vector: its subsequences and their weights."""
        grams, weights = [], []
        for owner, gram, weight in self.parts:
            at = slice(*np.searchsorted(owner, [i, i + 1]))
            grams.append(gram[at])
            weights.append(np.full(len(gram[at]), weight / self.scale[i]))
        grams, place = np.unique(np.concatenate(grams), return_inverse=True)
        return grams, np.bincount(place, np.concatenate(weights), len(grams))


def dense(*profiles: tuple[np.ndarray, np.ndarray], shares: np.ndarray | None = None) -> np.ndarray:
    """The sum of sparse vectors, each times its share, over all subsequences."""
    out = np.zeros(LETTERS ** 3)
    for k, (grams, weights) in enumerate(profiles):
        out[grams] += weights * (1.0 if shares is None else shares[k])
    return out


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    """A trained scorer: the weight of each subsequence, and the slope and offset of the probability."""

    alphabet: str
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margins(self, words: list[str]) -> np.ndarray:
        """How far each word lies on the toxic side."""
        if not words:
            return np.zeros(0)
        return Words(words, self.alphabet).dot(self.weights) + self.bias

    def worst_margins(self, texts: list[str | None], known: dict[str, float]) -> np.ndarray:
        """The largest word margin of each text; ``known`` keeps words already judged."""
        bags = [set(words_of(t or "")) for t in texts]
        everything = set().union(*bags)
        if len(known) > CACHE:
            known.clear()
        new = list(everything.difference(known))
        known.update(zip(new, self.margins(new).tolist()))
        return np.array([max(map(known.__getitem__, bag), default=self.bias) for bag in bags])

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -50, 50)))


def _solve(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by damped Newton steps; last weight: bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6

    def loss(w: np.ndarray) -> float:
        return float(weight @ np.maximum(0, 1 - y * (x @ w)) ** 2 + w @ ridge @ w)

    w = np.zeros(x.shape[1])
    now = loss(w)
    for _ in range(100):
        inside = y * (x @ w) < 1
        near = x[inside]
        step = np.linalg.solve(near.T @ (near * weight[inside, None]) + ridge, near.T @ (weight[inside] * y[inside])) - w
        size = 1.0
        while size > 1e-4 and loss(w + size * step) > now:
            size /= 2
        w = w + size * step
        before, now = now, loss(w)
        if before - now < 1e-6 * before:
            break
    return w


def disguises(word: str) -> list[str]:
    """The word with a letter doubled, a foreign letter put in, or an inner letter left out."""
    at = len(word) // 2
    return [word[:at] + word[at:at + 1] * 2 + word[at:], word[:at] + "x" + word[at:], word[:at - 1] + "q" + word[at - 1:],
            word[:at] + word[at + 1:]]


def fit(bags: list[list[str]], toxic: list[int], landmarks: int = 300, penalty: float = 0.02, rounds: int = 8) -> ToxicityModel:
    """Trains on texts labelled 1 (toxic) or 0, each given as the different words in it.

    Landmarks are words that tell the classes apart, each unlike the others,
    and as many clean words that come close to them.  Which word makes a text
    toxic is not labelled, so training alternates: solve the machine, then add
    the worst word of each text.  Disguised spellings of the telling words are
    trained on as well.
    """
    y = np.array([bool(label) for label, bag in zip(toxic, bags) if bag], bool)
    bags = [bag for bag in bags if bag]
    found = [Counter(), Counter()]
    for bag, label in zip(bags, y):
        found[int(label)].update(bag)
    n_clean, n_toxic = max(1, (~y).sum()), max(1, y.sum())
    vocabulary = sorted(found[0] | found[1])
    prior = ToxicityModel("", np.zeros(LETTERS ** 3), 0.0, 0.0, float(np.log(n_toxic / n_clean)))
    if not vocabulary:
        return prior
    alphabet = "".join(c for c, _ in Counter("".join(NOT_LETTERS.sub("", w) for w in vocabulary)).most_common(LETTERS - 3))
    a = np.array([found[1][w] for w in vocabulary]) / n_toxic
    b = np.array([found[0][w] for w in vocabulary]) / n_clean
    evidence = a * np.log((a + 0.2 / n_toxic) / (b + 0.2 / n_clean))
    everything = Words(vocabulary, alphabet)
    best = [int(i) for i in np.argsort(-evidence, kind="stable")[:4 * landmarks] if a[i] > 5 * b[i]]
    candidates = Words([vocabulary[i] for i in best], alphabet)
    chosen: list[str] = []
    profiles: list[tuple[np.ndarray, np.ndarray]] = []
    closest = np.zeros(len(best))
    for i, word in enumerate(candidates.words):
        if closest[i] < 0.8 and len(chosen) < landmarks // 2:
            chosen.append(word)
            profiles.append(candidates.profile(i))
            closest = np.maximum(closest, candidates.dot(dense(profiles[-1])))
    if not chosen:
        return prior
    disguised = sorted({v for w in chosen[:30] for v in disguises(w)} - set(vocabulary))
    near = np.where(b > 0, everything.dot(dense(*profiles)), -1)
    profiles += [everything.profile(int(i)) for i in np.argsort(-near, kind="stable")[:len(chosen)] if b[i] > 0]
    used = np.unique(np.concatenate([grams for grams, _ in profiles]))
    basis = np.array([dense(p)[used] for p in profiles])
    values, vectors = np.linalg.eigh(basis @ basis.T)
    good = values > 1e-6 * values.max()
    whiten = vectors[:, good] / np.sqrt(values[good])

    place = {w: i for i, w in enumerate(vocabulary)}
    members = [np.array([place[w] for w in bag]) for bag in bags]
    margin = np.where(b > 0, near / max(near.max(), 1e-9), 1) + evidence
    clean: set[int] = set()
    for _ in range(rounds):
        # A toxic text needs one bad word; a clean text none, so all its worst words so far count.
        worst = [int(m[np.argmax(margin[m])]) for m in members]
        guilty = Counter(i for i, label in zip(worst, y) if label)
        clean.update(i for i, label in zip(worst, y) if not label)
        rows = Words([vocabulary[i] for i in guilty] + disguised + [vocabulary[i] for i in sorted(clean)], alphabet)
        features = np.column_stack([rows.dot(dense(p)) for p in profiles]) @ whiten
        share = np.concatenate([np.minimum(np.fromiter(guilty.values(), float), 20), np.full(len(disguised), 0.3), np.ones(len(clean))])
        signs = np.concatenate([np.ones(len(guilty) + len(disguised)), -np.ones(len(clean))])
        w = _solve(features, signs, share, penalty)
        weights = dense(*profiles, shares=whiten @ w[:-1])
        margin = everything.dot(weights) + w[-1]
    slope, offset = _sigmoid(np.array([margin[m].max() for m in members]), y)
    return ToxicityModel(alphabet, weights, float(w[-1]), slope, offset)


def _sigmoid(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Platt), with smoothed targets."""
    target = np.where(y, (y.sum() + 1) / (y.sum() + 2), 1 / ((~y).sum() + 2))
    x = np.column_stack([margin, np.ones(len(margin))])
    w = np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * w)
        w = w + step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def train(docs: DataFrame, labels: DataFrame, per_class: int = 1000) -> ToxicityModel:
    """Trains on documents (doc_id, text) with labels (doc_id, toxic) of 0 or 1; other labels teach nothing.

    The machine is fitted on the driver, on about ``per_class`` documents of
    each class, picked by the hash of their ids before any text is read.  Texts
    of any length teach as a whole: the driver gets their different words, which
    are far fewer than those of a long text.  Without toxic texts to learn from,
    every text gets the same score.
    """
    text_batches(docs.sparkSession)

    @F.pandas_udf("array<string>")
    def different_words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: sorted(set(words_of(text or ""))))

    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, per_class / sizes.get(1, 1)).otherwise(per_class / sizes.get(0, 1))
    picked = known.where(unit_interval("doc_id") < share)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(different_words("text").alias("words"), "toxic").collect()
    # In a fixed order, so that equal labels give equal models.
    sample.sort(key=lambda row: (row["toxic"], row["words"]))
    return fit([row["words"] for row in sample], [row["toxic"] for row in sample])


def score(docs: DataFrame, model: ToxicityModel, text: Column | str = "text") -> DataFrame:
    """Adds the column score, the probability that a whole text is toxic.

    A null or empty text scores as one without any word that matters.  All rows
    stay; an existing column of that name is replaced.
    """
    text_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def worst(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        known: dict[str, float] = {}
        for batch in texts:
            yield pd.Series(model.probability(np.concatenate(
                [model.worst_margins(part, known) for part in in_parts(batch)] or [np.zeros(0)])))

    text = F.col(text) if isinstance(text, str) else text
    return docs.withColumn("score", worst(text))
