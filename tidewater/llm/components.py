"""Connected components of a link table by parallel union-find.

Each step hooks every node on its smallest neighbour, shortens the paths to their
roots, and replaces the ends of all links by those roots.  Links inside a tree vanish,
so the table shrinks fast.  Every step is a Spark join or grouping whose result is a
table under the shared checkpoint folder; nothing reaches the driver but row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import new_work_dir


def save(spark: SparkSession, df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table into the shared work folder and read it back, which cuts its lineage."""
    df.write.parquet(f"{folder}/{name}")
    return spark.read.schema(df.schema).parquet(f"{folder}/{name}")


def component_roots(links: DataFrame, folder: str | None = None) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has bigint columns ``a`` and ``b`` in any direction; repeated links, loops
    and nulls do no harm.  Returns one row ``(node, root)`` per node that has a link to
    another node and isn't the root itself.
    """
    spark = links.sparkSession
    folder = folder or new_work_dir(spark, "components")
    links = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    links = save(spark, links, folder, "links-0")
    roots, step = None, 0
    while not links.isEmpty():
        step += 1
        hooks = _shorten(spark, links.groupBy("high").agg(F.min("low").alias("low")), folder, step)
        if roots is None:
            roots = hooks.select(F.col("high").alias("node"), F.col("low").alias("root"))
        else:
            moved = roots.join(hooks, roots.root == hooks.high, "left").select("node", F.coalesce("low", "root").alias("root"))
            roots = moved.union(hooks.join(roots, hooks.high == roots.node, "left_anti"))
            roots = save(spark, roots, folder, f"roots-{step}")
        ends = links
        for side in ("high", "low"):
            to = hooks.select(F.col("high").alias(side), F.col("low").alias("top"))
            ends = ends.join(to, side, "left").withColumn(side, F.coalesce("top", side)).drop("top")
        ends = ends.where("high <> low").select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"))
        links = save(spark, ends.distinct(), folder, f"links-{step}")
    if roots is None:
        return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return roots


def _shorten(spark: SparkSession, hooks: DataFrame, folder: str, step: int) -> DataFrame:
    """Point every node at the root of its tree; each pass halves the distance."""
    hooks = save(spark, hooks, folder, f"hooks-{step}-0")
    jump = 0
    while True:
        jump += 1
        upper = hooks.select(F.col("high").alias("low"), F.col("low").alias("top"))
        deep = hooks.join(upper, "low")
        if deep.isEmpty():
            return hooks
        hooks = save(spark, hooks.join(upper, "low", "left").select("high", F.coalesce("top", "low").alias("low")),
                     folder, f"hooks-{step}-{jump}")
