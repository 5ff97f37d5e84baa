"""The Merkle manifest against a tree built in plain Python."""

import hashlib

from pyspark.sql import functions as F

from shelfwise.llm import merkle_manifest

SCHEMA = "doc_id long, text string, lang string, root string, tree string, at int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def encoded(*values):
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def tree(hashes, fanout):
    """The root over ``hashes``, and for each of them what stands before and after it at every level."""
    paths, below = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = range(0, len(hashes), fanout)
        for run in runs:
            for k in range(run, min(run + fanout, len(hashes))):
                for i in below[k]:
                    paths[i].append(("".join(hashes[run:k]), "".join(hashes[k + 1:run + fanout])))
        hashes, below = [sha(*hashes[r:r + fanout]) for r in runs], [sum(below[r:r + fanout], []) for r in runs]
    return hashes[0], paths


def expected(rows, fanout):
    """Per part, the sorted leaves with (leaf, subroot, root, path)."""
    parts = {}
    for doc, text, lang in rows:
        parts.setdefault(lang, []).append((doc is not None, doc or 0, sha(encoded(doc, text))))
    names = sorted(parts, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = {name: tree([leaf for *_, leaf in sorted(parts[name])], fanout) for name in names}
    root, tops = tree([built[name][0] for name in names], fanout)
    return sorted((leaf, built[name][0], root, tuple(path + top)) for name, top in zip(names, tops)
                  for (*_, leaf), path in zip(sorted(parts[name]), built[name][1]))


def proofs(spark, rows, fanout):
    frame = spark.createDataFrame([(d, t, part, "x", "y", 7) for d, t, part in rows], SCHEMA)
    return merkle_manifest.with_proofs(
        frame.withColumn("leaf", merkle_manifest.row_digest(F.col("doc_id"), F.col("text"))), fanout=fanout)


def test_trees_of_odd_rows(spark):
    long = "é" * 70_000
    rows = [(i, f"text {i}", "en") for i in range(75)] + [(i, None, None) for i in range(9)] + [(5, "", "Z"), (6, long, "ä")]
    rows += [(3, "text 3", "en"), (3, "other", "en"), (None, "no id", "en"), *[(i, "a", f"l{i}") for i in range(12)]]
    for fanout in (8, 2):
        got = proofs(spark, rows, fanout)
        assert {"tree", "at", "text", "path"} <= set(got.columns) and got.columns.count("root") == 1
        assert sorted((r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in got.collect()) == expected(rows, fanout)


def test_a_changed_row_misses_the_root(spark):
    rows = [(i, f"text {i}", "en" if i % 3 else None) for i in range(30)]
    received = merkle_manifest.row_digest(F.col("doc_id"), F.when(F.col("doc_id") == 4, "changed").otherwise(F.col("text")))
    got = proofs(spark, rows, 8).withColumn("found", merkle_manifest.folded_root(received, F.col("path"))).select(
        "*", merkle_manifest.proof_digest(F.col("path")).alias("proof")).collect()
    assert [r.doc_id for r in got if r.found != r.root] == [4]
    assert all(r.proof == sha(*[before + after for before, after in r.path]) for r in got)


def test_small_tables(spark):
    lone = proofs(spark, [(1, "a", "en")], 8).collect()[0]
    assert lone.leaf == lone.subroot == lone.root and lone.path == []
    assert proofs(spark, [], 8).count() == 0
