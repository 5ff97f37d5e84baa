"""Sources and sinks: CSV round trip, fact layout, typed load, rule checks and the incremental refresh."""

import datetime
import itertools
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.operators import common, quality
from shelfwise.plans import loading, sales
from shelfwise.sources import files, loader
from shelfwise.sources.tables import StarTables, unique_by
from shelfwise.streaming.refresh import refresh_daily_revenue
from tests import builders as b


def _same(a, c):
    return sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, c.collect()), key=str)


def test_csv_round_trip_is_lossless(spark, small_dir):
    df = StarTables(spark, small_dir).raw("dim_stores")
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "stores")
    files.write_csv_table(df, path)
    back = files.read_csv_table(spark, path, schemas.DIM_STORES)
    assert _same(df, back)


def test_csv_keeps_awkward_text_and_finds_columns_by_name(spark):
    # Made-up texts that CSV dialects tend to change.
    texts = [None, "", " a ", '"', '""', 'a"b', "\\", 'a\\"b', "a,b", "a\nb", "a\r\nb", "\r", "\t", "null", "é 😀", "#x", "'"]
    rows = [(i, x, y, datetime.datetime(2024, 1, 2, 3, 4, 5, i), i % 2 == 0) for i, (x, y) in enumerate(itertools.product(texts, texts))]
    df = spark.createDataFrame(rows, "id int, one string, two string, at timestamp, flag boolean")
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "texts")
    files.write_csv_table(df, path, ["two", "flag", "at", "id", "one"])
    back = files.read_csv_table(spark, path, df.drop("flag").schema)
    assert back.columns == ["id", "one", "two", "at"] and _same(df.drop("flag"), back)


def test_csv_file_is_read_in_parts_unless_fields_hold_line_breaks(spark):
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        # Made-up texts.
        for text, in_parts in (('a "b", c', True), ("a\nb", False), ("a\rb", False), (" ", True)):
            df = spark.range(1000).select("id", F.lit(text).alias("text")).coalesce(1)
            path = os.path.join(tempfile.mkdtemp(prefix="run-"), "texts")
            files.write_csv_table(df, path)
            back = files.read_csv_table(spark, path, df.schema)
            assert _same(df, back) and (back.rdd.getNumPartitions() > 1) == in_parts
        blank = spark.createDataFrame([(" ",), ("x",)], "text string")
        path = os.path.join(tempfile.mkdtemp(prefix="run-"), "blank")
        files.write_csv_table(blank, path)
        assert _same(blank, files.read_csv_table(spark, path, blank.schema))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_csv_with_a_wrong_value_stops(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "wrong")
    files.write_csv_table(spark.createDataFrame([("1",), ("x",)], "id string"), path)
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|CANNOT_PARSE|malformed"):
        files.read_csv_table(spark, path, spark.range(1).schema).collect()


def test_column_profile(spark):
    df = spark.createDataFrame([("a", 1), ("A", None), ("a", None), (None, None)], "x string, y int")
    found = {tuple(r) for r in quality.column_profile(df).collect()}
    assert found == {("x", 4, 1, 2), ("y", 4, 3, 1)}
    assert {tuple(r) for r in quality.column_profile(df.limit(0)).collect()} == {("x", 0, 0, 0), ("y", 0, 0, 0)}


def test_fact_layout_round_trip_and_month_pruning(spark, odd_dir):
    raw = StarTables(spark, odd_dir).raw("fact_transactions")
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "facts")
    back = files.write_fact_layout(spark, raw, path)
    assert back.count() == raw.count()
    expected = raw.withColumn("month_start", F.trunc("date", "month"))
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    months = [p for p in os.listdir(path) if p.startswith("month_start=")]
    assert len(months) == raw.select(F.trunc("date", "month")).distinct().count()
    plan = back.where(F.col("month_start") == "2024-12-01")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_start" in plan


def test_load_registers_tables_and_views(spark, odd_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "star")
    manifest = {r.table_name: r for r in loader.load_star_schema(spark, odd_dir, out).collect()}
    raw = StarTables(spark, odd_dir)
    assert manifest["fact_transactions"].rows_read == raw.raw("fact_transactions").count()
    assert manifest["fact_transactions"].rows_written == raw.raw("fact_transactions").distinct().count()
    assert "lifetime_orders" not in spark.table("dim_customers").columns
    assert spark.sql("SELECT count(*) FROM fact_inventory WHERE snapshot_date IS NULL").first()[0] == 0
    assert _same(spark.sql("SELECT * FROM monthly_revenue"), sales.monthly_revenue(spark, odd_dir))


def test_rule_checks_count_and_quarantine(spark):
    st = b.stores(spark, [("S1", "A", "North", "Express", 5, 1), ("S1", "B", "North", "Express", 5, 1)])
    reviews = spark.createDataFrame(
        [("R1", None, None, None, "S1", None, 6, "Positive", None),
         ("R2", None, None, None, "S9", None, None, "Neutral", None),
         ("R3", None, None, None, "S1", None, 3, "Neutral", None)], schemas.FACT_REVIEWS)
    tables = {"dim_stores": st, "fact_reviews": reviews}
    counts = {(r.table_name, r.rule, r.column_name): r.violations
              for r in quality.constraint_violations(tables).collect()}
    bad = {k: v for k, v in counts.items() if v}
    assert bad == {("dim_stores", "pk", "store_id"): 1, ("fact_reviews", "fk", "store_id"): 1,
                   ("fact_reviews", "range", "rating"): 1}
    assert ("fact_reviews", "length", "sentiment") in counts
    q = quality.quarantine_rows(tables)
    assert q.where("rule = 'pk'").count() == 2 and q.where("rule = 'range'").count() == 1


def test_validate_writes_quarantine(spark, odd_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "quarantine")
    counts = loading.validate_star_schema(spark, odd_dir, path)
    total = counts.agg(F.sum("violations")).first()[0]
    assert total > 0 and spark.read.parquet(path).count() > 0


def test_refresh_equals_batch_with_late_file_and_rerun(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-")
    landing, target, ckpt = f"{root}/landing", f"{root}/target", f"{root}/ckpt"
    raw = StarTables(spark, small_dir).raw("fact_transactions")
    cut = "2024-01-01"
    late = raw.where(F.col("date") < "2022-03-01")
    raw.where(F.col("ingested_at") < cut).exceptAll(late).write.parquet(f"{landing}/a")
    first = refresh_daily_revenue(spark, landing, target, ckpt).count()
    raw.where(F.col("ingested_at") >= cut).exceptAll(late).write.parquet(f"{landing}/b")
    # a file that lands years after its load time, plus re-sent copies of lines already loaded
    late.unionByName(raw.limit(50)).write.parquet(f"{landing}/c")
    refresh_daily_revenue(spark, landing, target, ckpt)
    result = refresh_daily_revenue(spark, landing, target, ckpt)
    lines = StarTables(spark, small_dir).raw("fact_transactions").select(
        "transaction_id", "date", "store_id", "total_revenue").distinct()
    batch = lines.groupBy("date", "store_id").agg(F.sum("total_revenue").cast("decimal(22,2)").alias("revenue"),
                                                  F.count(F.lit(1)).alias("lines"))
    assert first > 0 and _same(result.select(*batch.columns), batch)


def test_report_tables_manifest_matches_the_reports(spark, small_dir):
    from shelfwise.plans import inventory as inv_jobs
    from shelfwise.plans import rankings, reports, trends
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "report")
    manifest = {r.table_name: r.row_count for r in reports.report_tables_job(spark, small_dir, out).collect()}
    assert len(manifest) == 10
    assert manifest["executive_kpis"] == 6
    assert manifest["regional_performance"] == reports.regional_performance(spark, small_dir).count()
    assert manifest["monthly_kpis"] == trends.monthly_kpis(spark, small_dir).count()
    assert manifest["product_ranking"] == rankings.product_ranking(spark, small_dir).count()
    assert manifest["inventory_status_counts"] == 1
    assert manifest["top_inventory_alerts"] == inv_jobs.top_inventory_alerts(spark, small_dir).count()
    assert manifest["top_at_risk_customers"] <= 20
    for name, count in manifest.items():
        assert spark.read.parquet(f"{out}/{name}").count() == count


def test_loaded_tables_skip_deduplication_and_give_the_same_reports(spark, odd_dir):
    from shelfwise.operators import sales as ops
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "star")
    loader.load_star_schema(spark, odd_dir, out)
    clean = StarTables(spark, out, deduplicated=True)
    raw = StarTables(spark, odd_dir)
    cols = ("date", "store_id", "customer_id", "total_revenue", "total_cost", "gross_profit")
    plan = clean.lines(*cols)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert _same(ops.monthly_revenue(clean.lines(*cols), clean.stores()),
                 ops.monthly_revenue(raw.lines(*cols), raw.stores()))


def test_copies_are_found_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_TOGETHER", 20)
    found = unique_by(spark.range(1000).union(spark.range(1000)), "id")
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 40


def test_parts_stay_bounded_with_fewer_shuffle_partitions_than_cores(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_TOGETHER", 500)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        found = unique_by(spark.range(1000).union(spark.range(1000)), "id")
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(sizes) == 1000 and max(sizes) <= 350
