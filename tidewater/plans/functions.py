"""Jobs that call user functions from the SQL step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.prices import clean_price
from tidewater.plans.tables import good_listings, table
from tidewater.udfs import (TEXT_STATS_SCHEMA, expand_json_result, register_sql_functions,
                            spread_aggregates)


def _listing_view(spark: SparkSession, tables_dir: str, name: str = "listings") -> str:
    good_listings(spark, tables_dir).createOrReplaceTempView(name)
    return name


def udf_scalar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """clean_price registered by name and called from SQL."""
    register_sql_functions(spark, ["clean_price"])
    view = _listing_view(spark, tables_dir)
    return spark.sql(f"SELECT topic, partition, offset, clean_price(tax_price) AS price FROM {view}")


def udf_scaled_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shipped hash function applied to listing titles."""
    register_sql_functions(spark, ["scaled_hash"])
    view = _listing_view(spark, tables_dir)
    return spark.sql(f"SELECT topic, partition, offset, scaled_hash(title) AS hash FROM {view}")


def udf_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A table function turning each title into one row per word."""
    register_sql_functions(spark, ["title_words"])
    view = _listing_view(spark, tables_dir)
    return spark.sql(f"SELECT l.topic, l.partition, l.offset, w.pos, w.word "
                     f"FROM {view} l, LATERAL title_words(l.title) w")


def product_price_spread(rows: DataFrame) -> DataFrame:
    priced = rows.withColumn("_price", clean_price(F.col("tax_price")))
    return priced.groupBy("jan_code").agg(*spread_aggregates(F.col("_price"))).where(F.col("priced") > 0)


def udf_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's listing prices reduced to count, least, greatest and spread."""
    return product_price_spread(good_listings(spark, tables_dir))


def _text_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    register_sql_functions(spark, ["text_stats"])
    view = _listing_view(spark, tables_dir)
    return spark.sql(f"SELECT topic, partition, offset, text_stats(title) AS stats FROM {view}")


def udf_json_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A function's JSON result replaced by a typed struct under its alias."""
    return expand_json_result(_text_stats(spark, tables_dir), "stats", TEXT_STATS_SCHEMA, "nested")


def udf_json_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A function's JSON result expanded into top-level columns."""
    return expand_json_result(_text_stats(spark, tables_dir), "stats", TEXT_STATS_SCHEMA, "flatten")


# An example SQL step over the decoded listings and the three registered catalogs:
# listings and distinct items per platform and brand, with the brand's price range.
EXAMPLE_SQL = """
SELECT l.platform, m.brand, c.category,
       count(*) AS listings, count(DISTINCT l.item_id) AS items,
       min(clean_price(l.tax_price)) AS low, max(clean_price(l.tax_price)) AS high
FROM listings l
JOIN t_model m ON l.jan_code = m.jan_code
LEFT JOIN t_category c ON m.category_id = c.category_id
LEFT JOIN t_shop s ON s.platform_name_alias = l.platform AND s.shop_name_alias = l.shop_name
GROUP BY l.platform, m.brand, c.category
"""


def sql_transform(spark: SparkSession, tables_dir: str, sql: str = EXAMPLE_SQL) -> DataFrame:
    """Run a SQL step over the decoded listings and the catalogs registered as side tables."""
    register_sql_functions(spark, ["clean_price"])
    _listing_view(spark, tables_dir)
    for alias, name in (("t_model", "model_catalog"), ("t_shop", "shop_catalog"),
                        ("t_category", "category_catalog")):
        table(spark, tables_dir, name).createOrReplaceTempView(alias)
    return spark.sql(sql)
