"""Relational sinks: schema-checked append and keyed upsert.

Spark's JDBC writer cannot upsert, so an upsert reduces the batch to one row per
key by an explicit order, writes it in parallel to a staging table, and merges
the staging table into the target in one transaction: a failed batch changes
nothing, and re-running a batch changes nothing either, because a row only
replaces one that sorts lower.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.ranking import last_per_group
from tidewater.sources.side import jdbc_properties, read_jdbc_table

VARCHAR = "VARCHAR(32672)"
_SQL_TYPES = {T.LongType: "BIGINT", T.IntegerType: "INTEGER", T.ShortType: "SMALLINT",
              T.ByteType: "SMALLINT", T.DoubleType: "DOUBLE", T.FloatType: "REAL",
              T.BooleanType: "BOOLEAN", T.TimestampType: "TIMESTAMP", T.DateType: "DATE",
              T.StringType: "CLOB"}


def q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def text(value: str) -> str:
    """A text as it is written in a statement."""
    return "'" + value.replace("'", "''") + "'"


def stream_id(batch: DataFrame) -> str:
    """Inside ``foreachBatch``: the id of the running stream, which its checkpoint keeps over restarts."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or ""


def execute(spark: SparkSession, url: str, statements: list[str], properties: dict | None = None) -> None:
    """Run statements in one transaction on the database (rolled back on error)."""
    jvm = spark.sparkContext._jvm
    login = jvm.java.util.Properties()
    for name, value in jdbc_properties(url, properties).items():
        if name == "driver":
            jvm.java.lang.Class.forName(value)
        else:
            login.setProperty(name, str(value))
    conn = jvm.java.sql.DriverManager.getConnection(url, login)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.executeUpdate(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def table_columns(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> list[str] | None:
    """Column names of a table, or None when it does not exist."""
    try:
        return spark.read.jdbc(url, q(table), properties=jdbc_properties(url, properties)).columns
    except Exception as exc:
        if "does not exist" in str(exc) or "42X05" in str(exc):
            return None
        raise


def _sql_type(dt: T.DataType) -> str:
    for cls, name in _SQL_TYPES.items():
        if isinstance(dt, cls):
            return name
    if isinstance(dt, T.DecimalType):
        return f"DECIMAL({dt.precision},{dt.scale})"
    raise ValueError(f"no column type for {dt.simpleString()}")


def append_table(df: DataFrame, url: str, table: str, id_column: str = "id",
                 properties: dict | None = None, batch_id: int | None = None, writer: str = "") -> None:
    """Append rows, creating the table (with an auto-increment id key) if missing.

    An existing table's non-id columns must equal the rows' columns in count,
    names (ignoring case) and order; otherwise nothing is written and the call fails.

    With a ``batch_id`` the rows go through a staging table and enter the table in one
    transaction that also records the writer and id in ``<table>_BATCHES``; a batch that is
    recorded is skipped, so a retried batch doesn't double its rows.  Batch ids start at 0
    in every stream, so streams that share a table need different ``writer`` names;
    ``stream_id`` gives one that lasts as long as the stream's checkpoint.
    """
    spark = df.sparkSession
    existing = table_columns(spark, url, table, properties)
    if existing is None:
        cols = ", ".join(f"{q(f.name)} {_sql_type(f.dataType)}" for f in df.schema.fields)
        execute(spark, url, [f"CREATE TABLE {q(table)} ({q(id_column)} BIGINT GENERATED ALWAYS AS IDENTITY "
                             f"PRIMARY KEY, {cols})"], properties)
    else:
        mine = [c.lower() for c in existing if c.lower() != id_column.lower()]
        theirs = [c.lower() for c in df.columns]
        if mine != theirs:
            raise ValueError(f"table {table} has columns {mine}, rows have {theirs}")
    props = jdbc_properties(url, properties)
    if batch_id is None:
        df.write.jdbc(url, q(table), "append", properties=props)
        return
    done, stage = f"{table}_BATCHES", f"{table}_STAGE_{hashlib.sha256(f'{writer}/{batch_id}'.encode()).hexdigest()[:16]}"
    if table_columns(spark, url, done, properties) is None:
        execute(spark, url, [f"CREATE TABLE {q(done)} ({q('writer')} VARCHAR(200) NOT NULL, {q('batch_id')} BIGINT NOT NULL, "
                             f"PRIMARY KEY ({q('writer')}, {q('batch_id')}))"], properties)
    elif not read_table(spark, url, done, properties).where((F.col("writer") == writer) & (F.col("batch_id") == batch_id)).isEmpty():
        return
    cols = ", ".join(q(c) for c in (existing or [id_column, *df.columns]) if c.lower() != id_column.lower())
    if table_columns(spark, url, stage, properties) is None:
        execute(spark, url, [f"CREATE TABLE {q(stage)} AS SELECT {cols} FROM {q(table)} WITH NO DATA"], properties)
    else:
        execute(spark, url, [f"DELETE FROM {q(stage)}"], properties)
    df.write.jdbc(url, q(stage), "append", properties=props)
    execute(spark, url, [f"INSERT INTO {q(table)} ({cols}) SELECT {cols} FROM {q(stage)}",
                         f"INSERT INTO {q(done)} VALUES ({text(writer)}, {batch_id})", f"DROP TABLE {q(stage)}"], properties)


def upsert(df: DataFrame, url: str, table: str, keys: list[str], order: list[str],
           update_columns: list[str] | None = None, batch_tag: str = "0",
           properties: dict | None = None) -> None:
    """Keyed upsert of ``df`` into ``table`` (created on first use).

    ``order`` names the columns that rank rows of one key (greatest wins, nulls
    lowest); the target keeps them so that an older row never replaces a newer one.  Only ``update_columns`` change on a match (default: all
    non-key columns).
    """
    spark = df.sparkSession
    props = jdbc_properties(url, properties)
    order_names = list(order)
    one = last_per_group(df, keys, [x for c in order_names for x in (df[c].isNotNull(), df[c])], df.columns)
    stage = f"{table}_STAGE_{batch_tag}"
    one.write.jdbc(url, q(stage), "overwrite", properties=props)
    if table_columns(spark, url, table, properties) is None:
        cols = []
        compared = set(keys) | set(order_names)
        for f in df.schema.fields:
            text_key = isinstance(f.dataType, T.StringType) and f.name in compared
            typ = VARCHAR if text_key else _sql_type(f.dataType)
            cols.append(f"{q(f.name)} {typ}{' NOT NULL' if f.name in keys else ''}")
        execute(spark, url, [f"CREATE TABLE {q(table)} ({', '.join(cols)}, "
                             f"PRIMARY KEY ({', '.join(q(k) for k in keys)}))"], properties)
    execute(spark, url, [merge_statement(table, stage, df.schema, keys, order_names, update_columns),
                         f"DROP TABLE {q(stage)}"], properties)


def _src(f: T.StructField, compared: set[str]) -> str:
    """Source column reference; compared text is cast from the staging CLOB to VARCHAR."""
    ref = f"s.{q(f.name)}"
    return f"CAST({ref} AS {VARCHAR})" if isinstance(f.dataType, T.StringType) and f.name in compared else ref


def _newer(schema: T.StructType, order: list[str]) -> str:
    """``(s.o1, s.o2, ...) > (t.o1, t.o2, ...)`` in lexicographic order, nulls lowest."""
    low = {T.LongType: "-9223372036854775808", T.IntegerType: "-2147483648"}

    def side(alias, name):
        dt = schema[name].dataType
        floor = next((v for k, v in low.items() if isinstance(dt, k)), None)
        ref = f"{alias}.{q(name)}"
        if isinstance(dt, T.StringType):
            ref = f"CAST({ref} AS {VARCHAR})"
        if isinstance(dt, T.TimestampType):
            floor = "TIMESTAMP('0001-01-01 00:00:00')"
        return f"COALESCE({ref}, {floor})" if floor else ref

    terms = []
    for i, name in enumerate(order):
        eq = " AND ".join(f"{side('s', o)} = {side('t', o)}" for o in order[:i])
        gt = f"{side('s', name)} > {side('t', name)}"
        terms.append(f"({eq} AND {gt})" if eq else f"({gt})")
    return "(" + " OR ".join(terms) + ")"


def merge_statement(table: str, stage: str, schema: T.StructType, keys: list[str], order: list[str],
                    update_columns: list[str] | None = None) -> str:
    compared = set(keys) | set(order)
    on = " AND ".join(f"t.{q(k)} = {_src(schema[k], compared)}" for k in keys)
    updates = update_columns or [f.name for f in schema.fields if f.name not in keys]
    sets = ", ".join(f"{q(c)} = {_src(schema[c], compared)}" for c in updates)
    cols = ", ".join(q(f.name) for f in schema.fields)
    vals = ", ".join(_src(f, compared) for f in schema.fields)
    return (f"MERGE INTO {q(table)} t USING {q(stage)} s ON {on} "
            f"WHEN MATCHED AND {_newer(schema, order)} THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partition_column: str | None = None) -> DataFrame:
    """A table as it is now, read in parallel ranges of ``partition_column`` where one is given."""
    return read_jdbc_table(spark, url, q(table), partition_column=partition_column, properties=properties)
