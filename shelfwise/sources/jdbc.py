"""Star tables from a relational database, read in parallel slices of a numeric column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise import schemas


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    lower: int | None = None, upper: int | None = None, partitions: int = 8,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Reads ``table`` over JDBC.

    With a partition column and its bounds, Spark issues ``partitions``
    range queries in parallel instead of one full-table query.  Columns are
    then cast to the star schema's types when the table is a known one.
    """
    options = {"url": url, "dbtable": table, **(properties or {})}
    if partition_column is not None:
        options.update({"partitionColumn": partition_column, "lowerBound": str(lower),
                        "upperBound": str(upper), "numPartitions": str(partitions)})
    df = spark.read.format("jdbc").options(**options).load()
    schema = schemas.RAW_SCHEMAS.get(table.split(".")[-1].lower())
    if schema is None:
        return df
    present = {c.lower(): c for c in df.columns}
    return df.select(*[df[present[f.name.lower()]].cast(f.dataType).alias(f.name)
                       for f in schema.fields if f.name.lower() in present])
