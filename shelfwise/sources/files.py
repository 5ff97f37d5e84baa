"""CSV interchange and the date-partitioned fact layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from shelfwise import schemas


# Fields keep their spaces, line breaks and backslashes; a quote inside a quoted field is doubled.
CSV_DIALECT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "dateFormat": "yyyy-MM-dd"}
# Stands for an empty field without quotes while reading, so that quoted empty text stays apart from NULL.
NULL_MARK = "\ue000null\ue000"


def breaks_in_fields(spark: SparkSession, path: str) -> bool:
    """Whether some line of the CSV files may not be a whole record.

    The first line of a record with a line break inside a quoted field has an odd
    number of quotes.  Lines of nothing but white space, and carriage returns
    before the end of a line, may belong to a value as well.
    """
    line = F.col("value")
    odd = (F.length(line) - F.length(F.replace(line, F.lit('"')))) % 2 == 1
    unclear = odd | line.rlike(r"\r[^\n]") | line.rlike(r"^[\x00-\x20]+$")
    return not spark.read.text(path, lineSep="\n").where(unclear).isEmpty()


def read_csv_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A headered CSV file, or folder of such files, with ISO dates and true/false booleans.

    The columns of ``schema`` are found by their names in the header, whatever
    their order; others are left out.  Without a schema all columns are read and
    their types inferred.  A value that doesn't fit its type, or a file whose
    header differs from that of the others, stops the job.

    Large files are read in parts by many tasks.  Only where line breaks belong
    to fields, each file is read by one task.
    """
    reader = spark.read.options(**CSV_DIALECT, multiLine=breaks_in_fields(spark, path), nullValue=NULL_MARK, mode="FAILFAST")
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    types = {field.name: field.dataType for field in schema.fields}
    header = reader.csv(path).columns
    found = StructType([StructField(name, types.get(name, StringType())) for name in header])
    return reader.option("enforceSchema", False).schema(found).csv(path).select(*schema.fieldNames())


def write_csv_table(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Writes headered CSV files of the chosen columns, which ``read_csv_table`` reads without loss, to the new folder ``path``."""
    (df.select(*(columns or df.columns)).write.options(**CSV_DIALECT)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))


FACT_LAYOUT_SCHEMA = StructType(schemas.FACT_TRANSACTIONS.fields + [StructField("month_start", DateType())])


def write_fact_layout(spark: SparkSession, tx: DataFrame, path: str, files_per_month: int = 1) -> DataFrame:
    """Stores every sales line under month_start=YYYY-MM-01 folders, sorted by date and store.

    Month folders let date filters skip whole folders; sorted files give
    tight min/max statistics on date and store_id so row groups are skipped
    too.  Range partitioning on (month, date, store) balances the writing
    tasks even when one month or store is much busier than the rest.
    Returns the written data read back.
    """
    laid = tx.withColumn("month_start", F.trunc("date", "month"))
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) * files_per_month)
    (laid.repartitionByRange(parts, "month_start", "date", "store_id")
     .sortWithinPartitions("month_start", "date", "store_id")
     .write.partitionBy("month_start").parquet(path))
    return spark.read.schema(FACT_LAYOUT_SCHEMA).parquet(path)
