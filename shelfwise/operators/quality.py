"""Schema rule checks: keys, not-null, foreign keys, value ranges and text widths.

The keys of each table are read first, to find the values that are repeated
or dangle.  These few values then meet the whole rows in the one pass that also
checks the row-level rules (not-null, range, width).  The violating rows, with
their table, rule and column and the row as JSON, form the quarantine table,
and the counts come from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.operators.common import broadcast_if_small
from shelfwise.session import materialize


def _record() -> Column:
    return F.to_json(F.struct("*"))


def row_rules(table: str, columns: list[str]) -> list[tuple[str, str, Column]]:
    """(rule, column, predicate of a violating row) for the rules checked row by row."""
    rules = []
    for column in schemas.NOT_NULL.get(table, []):
        rules.append(("not_null", column, F.col(column).isNull()))
    for (t, column), (lo, hi) in schemas.RANGES.items():
        if t == table:
            rules.append(("range", column, (F.col(column) < lo) | (F.col(column) > hi)))
    for column, width in schemas.STRING_WIDTHS.get(table, {}).items():
        if column in columns:
            rules.append(("length", column, F.char_length(column) > width))
    return rules


def rule_list(tables: dict[str, DataFrame]) -> list[tuple[str, str, str]]:
    """Every (table, rule, column) checked for the given tables."""
    out = []
    for table, df in tables.items():
        out.append((table, "pk", schemas.PRIMARY_KEYS[table]))
        out += [(table, rule, column) for rule, column, _ in row_rules(table, df.columns)]
    out += [(t, "fk", c) for (t, c), (rt, _) in schemas.FOREIGN_KEYS.items() if t in tables and rt in tables]
    return out


def _foreign_keys(table: str, tables: dict[str, DataFrame]) -> dict[str, tuple[str, str]]:
    """The table's foreign key columns whose referenced table is at hand."""
    return {c: ref for (t, c), ref in schemas.FOREIGN_KEYS.items() if t == table and ref[0] in tables}


def bad_keys(table: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Key values that break a rule: (rule, column_name, value) of repeated primary keys and dangling foreign keys.

    Only keys are read.  They are counted first, so a customer with a tenth of
    all lines is one row when it meets the referenced table.
    """
    df, key = tables[table], schemas.PRIMARY_KEYS[table]
    repeated = df.groupBy(F.col(key).cast("string").alias("value")).count().where("count > 1 and value is not null")
    found = [repeated.select(F.lit("pk").alias("rule"), F.lit(key).alias("column_name"), "value")]
    references = _foreign_keys(table, tables)
    if references:
        fields = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in references])
        used = materialize(df.select(F.explode(fields).alias("field")).select("field.*").where("value is not null").distinct())
        for column, (ref_table, ref_column) in references.items():
            known = tables[ref_table].select(F.col(ref_column).cast("string").alias("value"))
            dangling = used.where(F.col("column_name") == column).join(known, "value", "left_anti")
            found.append(dangling.select(F.lit("fk").alias("rule"), "column_name", "value"))
    return materialize(reduce(DataFrame.unionByName, found))


def _violations(table: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Every violating row of a table, once per broken rule, from one read of whole rows."""
    df, key = tables[table], schemas.PRIMARY_KEYS[table]
    wrong = bad_keys(table, tables)
    checked = df.select("*", _record().alias("_record"))
    rules = [("pk", key, F.col(key).isNull()), *row_rules(table, df.columns)]
    for rule, column in [("pk", key), *[("fk", c) for c in _foreign_keys(table, tables)]]:
        name = f"_{rule}_{column}"
        values = wrong.where((F.col("rule") == rule) & (F.col("column_name") == column)).select(F.col("value").alias(name))
        checked = checked.join(broadcast_if_small(values), F.col(column).cast("string") == F.col(name), "left")
        rules.append((rule, column, F.col(name).isNotNull()))
    broken = F.filter(F.array(*[F.when(pred, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))
                                for rule, column, pred in rules]), lambda x: x.isNotNull())
    return (checked.select(broken.alias("_broken"), F.col("_record").alias("record")).where(F.size("_broken") > 0)
            .select(F.lit(table).alias("table_name"), F.explode("_broken").alias("_b"), "record")
            .select("table_name", "_b.rule", "_b.column_name", "record"))


def quarantine_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violating row as (table_name, rule, column_name, record) with the row as JSON.

    A row breaking several rules appears once per rule; every copy of a
    repeated key is set aside under ``pk``.
    """
    return reduce(DataFrame.unionByName, [_violations(table, tables) for table in tables])


def constraint_violations(tables: dict[str, DataFrame], quarantine: DataFrame | None = None) -> DataFrame:
    """Violation counts per (table, rule, column), zero counts included, counted from ``quarantine`` (built when not given).

    Of the rows that share a primary key all but one count; so does every row without a key.
    """
    spark = next(iter(tables.values())).sparkSession
    q = quarantine if quarantine is not None else quarantine_rows(tables)
    key = F.when(F.col("rule") == "pk", F.from_json("record", "map<string,string>")[F.col("column_name")])
    counted = (q.withColumn("key", key).groupBy("table_name", "rule", "column_name", "key").count()
               .groupBy("table_name", "rule", "column_name")
               .agg((F.sum("count") - F.count("key")).alias("violations")))
    checks = spark.createDataFrame(rule_list(tables), "table_name string, rule string, column_name string")
    return (checks.join(counted, ["table_name", "rule", "column_name"], "left")
            .select("table_name", "rule", "column_name", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: column_name, rows_written (rows of the table), nulls and distinct_values.

    Values are compared as text, exactly as stored.  Each task first counts its
    own rows per column and value, so a value that fills a column travels once.
    """
    fields = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])
    values = df.select(F.explode(fields).alias("field")).groupBy("field.column_name", "field.value").count()
    found = values.groupBy("column_name").agg(
        F.sum("count").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("nulls"),
        F.count("value").alias("distinct_values"))
    # An empty table has columns, too.
    columns = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return columns.join(found, "column_name", "left").select(
        "column_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(name)
                         for c, name in (("rows", "rows_written"), ("nulls", "nulls"), ("distinct_values", "distinct_values"))])
