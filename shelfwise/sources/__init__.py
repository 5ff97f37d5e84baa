"""Reading and writing the star tables: Parquet, CSV, JDBC and the fact layout."""
