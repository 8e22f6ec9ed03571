"""Side tables registered under an alias for the SQL step.

Relational tables are read in parallel slices of a numeric column when one is
given; a predicate is applied by the database itself.  Catalog tables of fixed
size is broadcast by the joins that use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def jdbc_properties(url: str, extra: dict | None = None) -> dict:
    props = dict(extra or {})
    if url.startswith("jdbc:derby:") and "driver" not in props:
        props["driver"] = DERBY_DRIVER
    return props


def read_jdbc_table(spark: SparkSession, url: str, table: str, *, condition: str | None = None,
                    partition_column: str | None = None, num_partitions: int = 8, fetch_size: int = 10000,
                    properties: dict | None = None) -> DataFrame:
    """A relational table, optionally restricted by ``condition`` at the database.

    With ``partition_column`` the read is split into ``num_partitions`` parallel
    range queries; the bounds come from one MIN/MAX query run by the database.
    A null or empty condition reads every row.
    """
    props = {**jdbc_properties(url, properties), "fetchsize": str(fetch_size)}
    source = f"(SELECT * FROM {table} WHERE {condition}) filtered" if condition else table
    if not partition_column:
        return spark.read.jdbc(url, source, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({_quote(partition_column)}) AS lo, MAX({_quote(partition_column)}) AS hi "
             f"FROM {source if not condition else '(SELECT * FROM ' + table + ' WHERE ' + condition + ') b'}) bounds",
        properties=props).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, source, properties=props)
    return spark.read.jdbc(url, source, column=_quote(partition_column), lowerBound=int(bounds[0]),
                           upperBound=int(bounds[1]) + 1, numPartitions=num_partitions, properties=props)


def _quote(name: str) -> str:
    return f'"{name}"' if not name.startswith('"') else name


def read_csv_side(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header, ',' separator, single-quote quoting and ``\\N`` as null; types inferred
    unless a schema is given."""
    reader = (spark.read.option("header", "true").option("sep", ",").option("quote", "'")
                .option("escape", "'").option("nullValue", "\\N"))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_json_lines_side(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One JSON object per line read with a declared schema; missing keys are null."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def read_parquet_side(spark: SparkSession, path: str, alias: str | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    if alias:
        df.createOrReplaceTempView(alias)
    return df


def read_catalog_table(spark: SparkSession, name: str, alias: str | None = None) -> DataFrame:
    """A table of the session catalog by name."""
    df = spark.table(name)
    if alias:
        df.createOrReplaceTempView(alias)
    return df


def read_search_index(spark: SparkSession, location: str, resource: str | None = None,
                      connector: bool = False, options: dict | None = None) -> DataFrame:
    """A search index as a side table.

    With ``connector`` the index is read through the Elasticsearch connector
    (``location`` = nodes, ``resource`` = index, ``options`` such as ``es.port`` and
    ``es.net.http.auth.user``); otherwise ``location`` is a folder
    written by ``tidewater.sinks.index`` and each document's current version is read.
    """
    if connector:
        return (spark.read.format("org.elasticsearch.spark.sql").option("es.nodes", location)
                     .options(**(options or {})).load(resource))
    from tidewater.sinks.index import current_documents
    return current_documents(spark, location)
