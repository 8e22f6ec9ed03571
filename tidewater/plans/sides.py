"""Side tables read from files and registered under an alias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.side import read_parquet_side


def source_parquet_side(spark: SparkSession, tables_dir: str, alias: str = "t_category") -> DataFrame:
    """The category catalog registered as ``t_category`` and read back through the alias."""
    read_parquet_side(spark, f"{tables_dir.rstrip('/')}/category_catalog.parquet", alias)
    return spark.table(alias)


# Reference SQL (DuckDB dialect) over a view named category_catalog.
CATEGORY_SIDE_SQL = "SELECT * FROM category_catalog"
