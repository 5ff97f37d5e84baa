"""Near-duplicate vectors through an inverted multi-index.

Each half of the vectors has a codebook of its own; a pair of codes is a cell
of a product grid.  Every vector is stored in its own cell and visits the cells
nearest to it, as many as reach the target recall, and is compared there.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import broadcast_if_small, connected_components
from shelfwise.llm.linking import spanning_links
from shelfwise.session import materialize

# Vectors compared in one piece of work, on either side.
BLOCK = 1024


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fitted(vectors: pd.Series, width: int) -> np.ndarray:
    """Unit vectors for the search of cells, cut or filled with zeros to ``width``."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        v = np.asarray(v, np.float64)[:width]
        out[i, :len(v)] = v
    flat = ~out.any(1)
    out[flat, 0] = 1.0
    return unit(out)


@dataclasses.dataclass(frozen=True)
class MultiIndex:
    """Two codebooks, and how many cells a vector visits."""

    books: tuple[np.ndarray, np.ndarray]
    visits: int = 1

    @property
    def width(self) -> int:
        return sum(b.shape[1] for b in self.books)

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distance of each half to each code."""
        cut = self.books[0].shape[1]
        return tuple(np.maximum(0, (h ** 2).sum(1)[:, None] - 2 * h @ b.T + (b ** 2).sum(1))
                     for h, b in zip((vectors[:, :cut], vectors[:, cut:]), self.books))

    def traverse(self, first: np.ndarray, second: np.ndarray, visits: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``visits`` nearest cells of each vector, nearest first, and their distances.

        With the codes of both halves in order of distance, the n-th nearest
        cell lies at ranks i, j with (i + 1)(j + 1) <= n; only those are summed.
        """
        codes = first.shape[1]
        visits = min(visits, codes * codes)
        i, j = np.nonzero((np.arange(codes) + 1)[:, None] * (np.arange(codes) + 1) <= visits)
        near1, near2 = np.argsort(first, 1, kind="stable"), np.argsort(second, 1, kind="stable")
        sums = np.take_along_axis(first, near1, 1)[:, i] + np.take_along_axis(second, near2, 1)[:, j]
        order = np.argsort(sums, 1, kind="stable")[:, :visits]
        cells = near1[:, i] * codes + near2[:, j]
        return np.take_along_axis(cells, order, 1), np.take_along_axis(sums, order, 1)


def build_index(sample: np.ndarray, codes: int, cosine: float, recall: float, seed: int = 7) -> MultiIndex:
    """Fits both codebooks by k-means and finds how many cells to visit.

    For vectors of the sample, partners at exactly the given cosine are drawn
    in random directions; the number of visits covers the cells of the share
    ``recall`` of them.
    """
    rng = np.random.default_rng(seed)
    cut = sample.shape[1] // 2
    codes = min(codes, len(sample))
    books = []
    for half in (sample[:, :cut], sample[:, cut:]):
        book = half[rng.choice(len(half), codes, replace=False)].copy()
        for _ in range(15):
            near = ((book ** 2).sum(1) - 2 * half @ book.T).argmin(1)
            for k in np.unique(near):
                book[k] = half[near == k].mean(0)
        books.append(book)
    index = MultiIndex((books[0], books[1]))
    aside = rng.standard_normal(sample.shape)
    aside -= (aside * sample).sum(1, keepdims=True) * sample
    norm = np.linalg.norm(aside, axis=1, keepdims=True)
    partners = cosine * sample + math.sqrt(1 - cosine ** 2) * aside / np.maximum(norm, 1e-12)
    first, second = index.distances(sample)
    own1, own2 = (d.argmin(1) for d in index.distances(partners))
    reach = first[np.arange(len(sample)), own1] + second[np.arange(len(sample)), own2]
    rank = np.zeros(len(sample), int)
    for at in range(0, len(sample), 256):
        sums = first[at:at + 256, :, None] + second[at:at + 256, None, :]
        rank[at:at + 256] = (sums <= reach[at:at + 256, None, None] + 1e-12).sum((1, 2))
    return MultiIndex(index.books, max(1, int(np.quantile(rank, recall, method="higher"))))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, recall: float = 0.999, sample_size: int = 4096,
                           cell_size: int = 64) -> DataFrame:
    """Links vectors (vec_id, embedding, label) of equal label whose cosine is at least ``cosine``.

    Returns one row per input row: vec_id, n_links (other rows linked to it),
    component_id (smallest vec_id reachable over links) and kept (vec_id equals
    component_id).  A row with a null label, or whose vector is null, empty, all
    zero or holds a null or non-finite component, links with nothing; vectors
    of different length don't link.  Other columns are ignored.

    The index is fitted on ``sample_size`` vectors and holds all of them; cells
    have about ``cell_size`` vectors of a label.  Equal vectors are compared
    once and counted as often as they occur.
    """
    value = F.col("embedding")
    usable = (F.col("label").isNotNull() & value.isNotNull() & F.exists(value, lambda x: x != 0)
              & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    rows = vectors.select("vec_id", "embedding", "label", F.coalesce(usable, F.lit(False)).alias("usable")).withColumn(
        "hash", F.when(F.col("usable"), F.md5(F.concat_ws(",", F.col("label").cast("string"), F.col("embedding").cast("array<string>")))))
    marks = materialize(rows.select("vec_id", "hash"))
    distinct = materialize(rows.where("usable").groupBy("hash").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("n"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding"), F.first(F.size("embedding")).alias("size")))
    shown = distinct.orderBy("hash").limit(sample_size).select("embedding").toPandas()["embedding"]
    if len(shown) == 0:
        return marks.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))
    width = int(shown.map(len).mode().iloc[0])
    per_label = distinct.groupBy("label").count().agg(F.avg("count")).first()[0]
    codes = min(256, max(1, math.ceil(math.sqrt(per_label / cell_size))))
    index = build_index(fitted(shown, width), codes, cosine, recall)
    shared = vectors.sparkSession.sparkContext.broadcast(index)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        for frame in frames:
            cells, sums = index.traverse(*index.distances(fitted(frame["embedding"], index.width)), index.visits)
            yield frame.assign(own=cells[:, 0], reach=sums[:, -1], cells=list(cells))

    placed = materialize(distinct.select("hash", "n", "label", "size", "embedding").mapInPandas(
        place, "hash string, n long, label int, size int, embedding array<float>, own long, reach double, cells array<long>"
        .replace("label int", f"label {dict(distinct.dtypes)['label']}")
        .replace("array<float>", dict(distinct.dtypes)["embedding"])))
    key = ["label", "size", "cell"]
    visits = placed.withColumn("cell", F.explode("cells")).drop("cells")
    sizes = materialize(visits.groupBy(*key).agg(
        F.ceil(F.count_if(F.col("own") == F.col("cell")) / BLOCK).cast("int").alias("stored_parts"),
        F.ceil(F.count("*") / BLOCK).cast("int").alias("guest_parts")).where("stored_parts > 0"))

    def part(parts: str):
        return F.pmod(F.xxhash64("hash"), parts).cast("int")

    there = visits.join(broadcast_if_small(sizes), key)
    stored = (there.where("own = cell").withColumn("stored_part", part("stored_parts"))
              .withColumn("guest_part", F.explode(F.expr("sequence(0, guest_parts - 1)"))).withColumn("guest", F.lit(False)))
    guests = (there.withColumn("guest_part", part("guest_parts"))
              .withColumn("stored_part", F.explode(F.expr("sequence(0, stored_parts - 1)"))).withColumn("guest", F.lit(True)))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        index = shared.value
        home, guest = frame[~frame["guest"]], frame[frame["guest"]]
        a, b = (unit(np.stack(f["embedding"].to_numpy()).astype(np.float64)) if len(f) else None for f in (home, guest))
        if a is None or b is None:
            return pd.DataFrame({"hash": [], "links": [], "root": []})
        linked = (b @ a.T >= cosine) & (guest["hash"].to_numpy()[:, None] != home["hash"].to_numpy()[None, :])
        i, j = np.nonzero(linked)
        links = np.concatenate([np.bincount(i, home["n"].to_numpy()[j], len(guest)), np.zeros(len(home))])
        # A stored vector that never visits its guest's cell learns of the link here.
        first, second = index.distances(fitted(home["embedding"], index.width))
        codes = first.shape[1]
        cell = guest["own"].to_numpy()[i]
        missed = first[j, cell // codes] + second[j, cell % codes] > home["reach"].to_numpy()[j] + 1e-9
        links[len(guest):] += np.bincount(j[missed], guest["n"].to_numpy()[i[missed]], len(home))
        names = np.concatenate([guest["hash"].to_numpy(), home["hash"].to_numpy()])
        root = spanning_links(len(names), i, j + len(guest))
        some = (links > 0) | (root != np.arange(len(names)))
        return pd.DataFrame({"hash": names[some], "links": links[some].astype(np.int64), "root": names[root[some]]})

    columns = [*key, "stored_part", "guest_part", "guest", "hash", "n", "embedding", "own", "reach"]
    found = materialize(stored.select(*columns).unionByName(guests.select(*columns))
                        .groupBy(*key, "stored_part", "guest_part").applyInPandas(compare, "hash string, links long, root string"))
    counted = found.groupBy("hash").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("hash").alias("a"), F.col("root").alias("b")))
    lowest = (parts.withColumnRenamed("node", "hash").join(distinct.select("hash", "id"), "hash")
              .groupBy("component").agg(F.min("id").alias("component_id")))
    groups = parts.join(lowest, "component").select(F.col("node").alias("hash"), "component_id")
    labels = (distinct.select("hash", "id", "n").join(counted, "hash", "left").join(groups, "hash", "left")
              .select("hash", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                      F.coalesce("component_id", "id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return marks.join(labels, "hash", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
