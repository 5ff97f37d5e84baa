"""Graph search against comparing all vectors."""

import math

import numpy as np

from shelfwise.llm import graph_search, vector_search

SCHEMA = "vec_id long, embedding array<float>, shard string, length int"


def nearest(rows, k):
    """The exact answer for every tenth id."""
    usable = [(i, np.array(v, np.float32).astype(float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    answer = {}
    for i, query in usable:
        if i % 10 == 0:
            scores = [(-(v * query).sum(), j) for j, v in usable if j != i and len(v) == len(query)]
            answer[i] = [(j, -s) for s, j in sorted(scores)[:k]]
    return answer


def search(spark, rows, **settings):
    frame = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)
    found = {}
    for r in vector_search.nearest(frame, frame.where("vec_id % 10 = 0"), **settings).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    return found


def test_recall_over_shards(spark):
    rng = np.random.default_rng(3)
    # Vectors of very unlike lengths, one of them huge, and a tight cluster.
    values = rng.standard_normal((3000, 24)) * np.exp(rng.standard_normal((3000, 1)))
    values[:400] = values[0] + rng.standard_normal((400, 24)) * 0.01
    values[7] *= 1e6
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    exact, found = nearest(rows, 20), search(spark, rows, shard=700)
    assert all(len(f) == 20 for f in found.values()) and found.keys() == exact.keys()
    assert np.mean([len({i for i, _ in found[q]} & {i for i, _ in exact[q]}) / 20 for q in exact]) > 0.95
    assert all(np.isclose(score, (np.float32(values[q]).astype(float) * np.float32(values[i])).sum()) for q in found for i, score in found[q])


def test_copies_ties_and_unusable_vectors(spark):
    same = [1.0, 2.0, 3.0]
    rows = [(i, same) for i in range(100)] + [(i, [float(i % 7), 1.0, 0.0]) for i in range(100, 160)]
    rows += [(200, None), (210, []), (220, [0.0] * 3), (230, [1.0, None, 1.0]), (240, [math.nan, 1.0, 1.0]), (250, [math.inf, 1.0, 1.0]), (260, [1.0, 2.0])]
    found = search(spark, rows, k=20)
    assert found == {i: answer for i, answer in nearest(rows, 20).items() if answer}
    assert [i for i, _ in found[0]] == list(range(1, 21))


def test_few_and_no_vectors(spark):
    rows = [(i, [float(i), 1.0]) for i in range(12)]
    assert search(spark, rows) == nearest(rows, 20)
    assert search(spark, []) == {}


def test_every_node_finds_itself():
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((3000, 8))
    layers, order = graph_search.build(vectors, np.arange(3000) % 12 // 11, vector_search.LINKS)
    points = graph_search.level_points(vectors[order])
    assert sorted(order) == list(range(3000)) and [len(layer) for layer in layers] == [3000, 250]
    assert (graph_search.descend(points, layers, points, 128)[:, 0] == np.arange(3000)).all()
