"""Access to the star tables stored as Parquet in one folder.

Facts can hold re-sent copies of a row; a copy repeats every column, so the
key decides.  ``StarTables`` hands out facts with one row per key.  The
de-duplication hashes on the unique key, which spreads rows evenly whatever
the skew of stores, products or customers, and runs after column pruning so
only the columns a job needs move through the shuffle.  Tables written by
``load_star_schema`` are already distinct; open them with
``deduplicated=True`` to skip that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.common import spread


def unique_by(df: DataFrame, key: str, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """One row per ``key``, keeping the listed columns (all when None).

    Only valid where rows sharing a key are copies of each other: then the
    distinct rows of the projection are exactly one row per key.  Rows are
    hash-partitioned on the key first, so all copies of a key meet in one
    task and the distinct runs there as a hash aggregate; a map-side combine
    would only cost time, since almost every key is unique.  (De-duplicating
    on the key alone would need a sort-based ``first()`` aggregate for the
    text columns.)
    """
    if columns is not None:
        keep = [key] + [c for c in columns if c != key]
        df = df.select(*keep)
    return spread(df, key).distinct()


class StarTables:
    """The star tables of one data folder: ``<data_dir>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str, deduplicated: bool = False):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.deduplicated = deduplicated

    def raw(self, name: str) -> DataFrame:
        """The table exactly as stored, copies included."""
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    def _unique(self, name: str, key: str, columns) -> DataFrame:
        df = self.raw(name)
        if self.deduplicated:
            return df.select(*columns) if columns is not None else df
        return unique_by(df, key, columns)

    # Facts, one row per key.
    def lines(self, *columns: str) -> DataFrame:
        """Sales lines, one row per transaction_id, with the given columns (all if none)."""
        return self._unique("fact_transactions", "transaction_id", list(columns) or None)

    def inventory(self, *columns: str) -> DataFrame:
        return self._unique("fact_inventory", "inventory_id", list(columns) or None)

    def reviews(self, *columns: str) -> DataFrame:
        return self._unique("fact_reviews", "review_id", list(columns) or None)

    # Dimensions are unique on their keys.
    def stores(self, *columns: str) -> DataFrame:
        df = self.raw("dim_stores")
        return df.select(*columns) if columns else df

    def products(self, *columns: str) -> DataFrame:
        df = self.raw("dim_products")
        return df.select(*columns) if columns else df

    def customers(self, *columns: str) -> DataFrame:
        df = self.raw("dim_customers")
        return df.select(*columns) if columns else df

    def grants(self) -> DataFrame:
        return self.raw("user_region_map")
