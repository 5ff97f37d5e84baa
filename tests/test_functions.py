"""Column helpers: guarded ratios, date arithmetic and labels, calendar rows and period filters."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.functions.columns import date_arithmetic, date_labels, date_parts, encode_values, format_kpi, safe_ratio
from shelfwise.operators import sampling
from tests import builders as b


def test_safe_ratio_defaults_and_rounding(spark):
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("3.00")), (Decimal("1.00"), Decimal("0.00"))],
                               "n decimal(12,2), d decimal(12,2)")
    rows = df.select(safe_ratio("n", "d").alias("r"), safe_ratio("n", "d", default=0.0).alias("z"),
                     safe_ratio("n", "d", places=2).alias("p")).collect()
    assert rows[0].r == 1 / 3 and rows[0].p == Decimal("0.33")
    assert rows[1].r is None and rows[1].z == 0.0 and rows[1].p is None


def test_date_arithmetic_and_labels(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 31),)], "date date")
    a = date_arithmetic("date", as_of="2024-12-31")
    labels, parts = date_labels("date"), date_parts("date")
    r = df.select(*[c.alias(k) for k, c in {**a, **labels, **parts}.items()]).first()
    assert r.days_to_as_of == 275 and r.month_before == dt.date(2024, 2, 29) and r.month_end == dt.date(2024, 3, 31)
    assert (r.month_name, r.month_short, r.day_name, r.month_label) == ("March", "Mar", "Sunday", "Mar 2024")
    assert (r.dow_sun0, r.dow_mon0, r.is_weekend, r.quarter) == (0, 6, True, 1)


def test_calendar_rows_and_iso_weeks(spark):
    cal = sampling.calendar(spark, "2021-12-31", "2022-01-03").orderBy("date_id").collect()
    assert len(cal) == 4
    assert [r.week for r in cal] == [52, 52, 52, 1]
    assert cal[1].day_name == "Saturday" and cal[1].is_weekend and not cal[1].is_holiday


def test_filter_period_is_a_pushed_date_range(spark):
    ln = b.lines(spark, [("T1", "2023-12-31", "S1", "C1", "P1", 1, 1), ("T2", "2024-06-01", "S1", "C1", "P1", 1, 1),
                         ("T3", "2025-01-01", "S1", "C1", "P1", 1, 1)])
    assert [r.transaction_id for r in sampling.filter_period(ln, year=2024).collect()] == ["T2"]
    assert [r.transaction_id for r in sampling.filter_period(ln, year=2024, month=6).collect()] == ["T2"]
    assert sampling.filter_period(ln, start="2024-01-01").count() == 2
    assert sampling.slice_rows(ln, ["transaction_id"], transaction_id=["T1", "T3"]).count() == 2


def test_kpi_texts_and_encoded_values(spark):
    row = spark.range(1).select(
        format_kpi(F.lit(12.345), "pct").alias("pct"), format_kpi(F.lit(1234.5), "currency").alias("currency"),
        encode_values(F.lit("b"), {"a": 1, "b": 2}).alias("known"), encode_values(F.lit("z"), {"a": 1}).alias("unknown"),
        encode_values(F.lit(None).cast("string"), {"a": 1}, default=7).alias("missing")).first()
    assert tuple(row) == ("12.3%", "$1,234.50", 2, 0, 7)
