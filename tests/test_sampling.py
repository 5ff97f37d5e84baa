"""Reproducible samples: exact sizes, no repeats, independent of partitioning."""

from pyspark.sql import functions as F

from shelfwise.operators import common, sampling
from shelfwise.plans import loading
from tests import builders as b


def test_sample_rows_is_exact_and_reproducible(spark):
    df = spark.range(5000).select(F.format_string("T%06d", "id").alias("transaction_id"))
    a = sampling.sample_rows(df, 800, "transaction_id")
    c = sampling.sample_rows(df.repartition(11), 800, "transaction_id")
    ids = [r[0] for r in a.collect()]
    assert len(ids) == 800 == len(set(ids))
    assert sorted(ids) == sorted(r[0] for r in c.collect())
    assert sampling.sample_rows(df, 9000, "transaction_id").count() == 5000


def test_sample_reviewed_lines_job(spark, small_dir):
    out = loading.sample_reviewed_lines(spark, small_dir, n=500)
    assert out.count() == 500 == out.select("transaction_id").distinct().count()


def test_store_assortment_exact_per_store(spark, small_dir):
    out = loading.store_assortment_sample(spark, small_dir)
    from shelfwise.sources.tables import StarTables
    t = StarTables(spark, small_dir)
    k = int(0.6 * t.products().count())
    per_store = {r.store_id: r["count"] for r in out.groupBy("store_id").count().collect()}
    assert set(per_store) == {r.store_id for r in t.stores().collect()}
    assert set(per_store.values()) == {k}
    assert out.distinct().count() == out.count()
    again = loading.store_assortment_sample(spark, small_dir)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))


def test_hot_key_split_join_equals_plain_join(spark):
    # made-up lines where one account holds most rows
    rows = [(f"T{i}", "2024-01-01", "S1", "C0" if i % 3 else f"C{i % 7 + 1}", "P1", 1, 1) for i in range(300)]
    ln = b.lines(spark, rows)
    cust = b.customers(spark, [(f"C{i}", "A", "B", 30, "Gold", True) for i in range(8)])
    split = common.join_dimension(ln, cust, "customer_id", hot=["C0"])
    plain = ln.join(cust, "customer_id")
    assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_enrich_sales_keeps_every_matched_line_once(spark, odd_dir):
    from shelfwise.plans import sales as jobs
    out = jobs.enrich_sales(spark, odd_dir)
    assert out.count() == out.select("transaction_id").distinct().count()


def test_sample_per_group_takes_floor_share_of_each_group(spark):
    # made-up rows: one group of 90 rows, one of 7, one of 3, and a NULL group of 5
    rows = [("big", f"k{i}") for i in range(90)] + [("mid", f"m{i}") for i in range(7)] + \
        [("small", f"s{i}") for i in range(3)] + [(None, f"n{i}") for i in range(5)]
    df = spark.createDataFrame(rows, "g string, key string")
    out = sampling.sample_per_group(df, ["g"], 0.6, "key")
    counts = {r.g: r["count"] for r in out.groupBy("g").count().collect()}
    assert counts == {"big": 54, "mid": 4, "small": 1, None: 3}
    again = sampling.sample_per_group(df.repartition(5), ["g"], 0.6, "key")
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_assign_ids_are_consecutive(spark):
    from shelfwise.operators import ranking
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "k string")
    out = [tuple(r) for r in ranking.assign_ids(df, ["k"], "id", "X", 4).orderBy("id").collect()]
    assert out == [("a", 1, "X0001"), ("b", 2, "X0002"), ("c", 3, "X0003")]
