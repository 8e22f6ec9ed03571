"""User functions callable from a job's SQL step.

Three kinds are supported, fastest first:

* SQL-bodied functions (``CREATE TEMPORARY FUNCTION ... RETURN expr``), scalar or
  table-valued; they compile into the JVM plan like built-ins.
* Python functions registered with ``spark.udf.register``; a ``pandas_udf`` runs on
  Arrow batches, a plain function row by row.
* Python table functions registered with ``spark.udtf.register``.

A function may return JSON text; ``expand_json_result`` replaces that text with a
typed struct (``nested``) or adds its fields as top-level columns (``flatten``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.prices import DECIMAL_PATTERN

# Shipped SQL-bodied functions: name -> CREATE statement.
SQL_FUNCTIONS = {
    # Price text without ',', yen signs and white space, read as a number; null if not numeric.
    "clean_price": (
        "CREATE OR REPLACE TEMPORARY FUNCTION clean_price(t STRING) RETURNS DOUBLE RETURN "
        "CASE WHEN regexp_replace(t, '[,¥￥円\\\\p{IsWhite_Space}]', '') RLIKE '" + DECIMAL_PATTERN + "' THEN "
        "try_cast(regexp_replace(t, '[,¥￥円\\\\p{IsWhite_Space}]', '') AS DOUBLE) END"),
    # Twelve times the 32-bit string hash (h = 31*h + UTF-16 unit), wrapped to 32 bits, as text.
    "scaled_hash": (
        "CREATE OR REPLACE TEMPORARY FUNCTION scaled_hash(t STRING) RETURNS STRING RETURN "
        "CASE WHEN t IS NULL THEN NULL ELSE CAST(("
        " pmod(12 * (aggregate(transform(regexp_extract_all(hex(encode(t, 'UTF-16BE')), '([0-9A-F]{4})', 1),"
        "   u -> CAST(conv(u, 16, 10) AS BIGINT)), 0L, (h, u) -> pmod(h * 31 + u, 4294967296L))"
        " ), 4294967296L) + 2147483648L) % 4294967296L - 2147483648L AS STRING) END"),
    # Code points and words of a text as JSON text {"chars": n, "words": w}; null stays null.
    "text_stats": (
        "CREATE OR REPLACE TEMPORARY FUNCTION text_stats(t STRING) RETURNS STRING RETURN "
        "CASE WHEN t IS NULL THEN NULL ELSE to_json(named_struct('chars', char_length(t), 'words',"
        " size(regexp_extract_all(t, '([^\\\\p{IsWhite_Space}]+)', 1)))) END"),
    # One row per word (maximal run of non-white-space characters) with its 0-based position.
    "title_words": (
        "CREATE OR REPLACE TEMPORARY FUNCTION title_words(t STRING) RETURNS TABLE (pos INT, word STRING) "
        "RETURN SELECT pos, word FROM (SELECT posexplode("
        "regexp_extract_all(t, '([^\\\\p{IsWhite_Space}]+)', 1)) AS (pos, word))"),
}

TEXT_STATS_SCHEMA = '{"chars": "int", "words": "int"}'


def register_sql_functions(spark: SparkSession, names=None) -> None:
    """Register the shipped SQL-bodied functions (all, or the named ones)."""
    for name, ddl in SQL_FUNCTIONS.items():
        if names is None or name in names:
            spark.sql(ddl)


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """Register a SQL-bodied scalar function, ``returns`` a type or ``TABLE (...)``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def register_python_function(spark: SparkSession, name: str, func, return_type=None):
    """Register a Python scalar function (plain or ``pandas_udf``) under ``name``."""
    if return_type is None:
        return spark.udf.register(name, func)
    return spark.udf.register(name, func, return_type)


def register_table_function(spark: SparkSession, name: str, udtf) -> None:
    """Register a Python table function class (decorated with ``pyspark.sql.functions.udtf``)."""
    spark.udtf.register(name, udtf)


def spread_aggregates(price):
    """A user aggregate as built-in parts (count, least, greatest, spread).

    Being built from partial-aggregatable functions, it combines on each mapper
    before the shuffle and runs unchanged on a stream.
    """
    return [F.count(price).alias("priced"), F.min(price).alias("low"), F.max(price).alias("high"),
            (F.max(price) - F.min(price)).alias("spread")]


def pandas_spread():
    """The same aggregate as a grouped-aggregate pandas function, for batch use from SQL."""
    import pandas as pd

    @F.pandas_udf("double")
    def spread(prices: pd.Series) -> float:
        p = prices.dropna()
        return float(p.max() - p.min()) if len(p) else None

    return spread
