"""The newest record of every key, and results that follow from the current records of a group.

A stream brings records in any order, so the newest record of a key may leave one group and
join another.  ``CurrentRecords`` keeps each key's newest record in a relational table and
notes every group that gained or lost one, in the same transaction.  The results of those
groups are then computed anew and replaced as a whole, so results whose reason is gone
disappear.  The notes are dropped last: a job that fails in between finds them again.

Keys and groups are compared by their SHA-256, whatever the length, case or trailing
blanks of their texts.  The statements are plain SQL; names are in double quotes, so a MySQL
address needs ``sessionVariables=sql_mode=ANSI_QUOTES``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.contract import contract_error
from tidewater.operators.ranking import last_per_group
from tidewater.sinks.index import write_index_batch
from tidewater.sinks.jdbc import execute, q, read_table, table_columns, text
from tidewater.sources.side import jdbc_properties
from tidewater.spec import RecordSpec

GROUP = "changed_group"
KEY, VERSION = "record_key", "record_version"
HASH_TYPE = "VARCHAR(64)"
#: Parallel reads of a table, each of the hashes that begin with one digit.
SLICES = [f"{q(KEY)} LIKE '{digit}%'" for digit in "0123456789abcdef"]


@dataclass(frozen=True)
class Database:
    """A relational database and the login for it."""

    url: str
    properties: dict = field(default_factory=dict)

    def run(self, spark: SparkSession, *statements: str) -> None:
        """Run statements in one transaction."""
        execute(spark, self.url, list(statements), self.properties)

    def write(self, rows: DataFrame, table: str, mode: str, types: str = "") -> None:
        options = jdbc_properties(self.url, self.properties) | ({"createTableColumnTypes": types} if types else {})
        rows.write.jdbc(self.url, q(table), mode, options)

    def read(self, spark: SparkSession, source: str, slices: list[str] | None = None) -> DataFrame:
        return spark.read.jdbc(self.url, source, predicates=slices, properties=jdbc_properties(self.url, self.properties))

    def has(self, spark: SparkSession, table: str) -> bool:
        return table_columns(spark, self.url, table, self.properties) is not None

    def create(self, rows: DataFrame, table: str, types: str, indexed: tuple[str, ...]) -> None:
        """An empty table for such rows, unless it is there."""
        if not self.has(rows.sparkSession, table):
            self.write(rows.limit(0), table, "append", types)
            self.run(rows.sparkSession, *[f"CREATE INDEX {q(f'{table}_{name}')} ON {q(table)} ({q(name)})" for name in indexed])

    def count_batch(self, spark: SparkSession, run_key: str, writer: str, batch_id: int, finished: int, error: int) -> None:
        """Store a batch's counts and bring the run's status row up to date, in one transaction; a retried batch counts once."""
        batches, status = "RUN_BATCHES", "RUN_STATUS"
        empty = spark.createDataFrame([], "run_key string, writer string, batch_id bigint, total bigint, finished bigint, error bigint")
        self.create(empty, batches, "run_key VARCHAR(300), writer VARCHAR(64)", ("run_key",))
        self.create(empty.drop("writer", "batch_id"), status, "run_key VARCHAR(300)", ("run_key",))
        run, own = f"{q('run_key')} = {text(run_key)}", f"{q('writer')} = {text(writer)} AND {q('batch_id')} = {batch_id}"
        sums = ", ".join(f"SUM({q(c)})" for c in ("total", "finished", "error"))
        self.run(spark, f"DELETE FROM {q(batches)} WHERE {run} AND {own}",
                 f"INSERT INTO {q(batches)} VALUES ({text(run_key)}, {text(writer)}, {batch_id}, {finished + error}, {finished}, {error})",
                 f"DELETE FROM {q(status)} WHERE {run}",
                 f"INSERT INTO {q(status)} SELECT {q('run_key')}, {sums} FROM {q(batches)} WHERE {run} GROUP BY {q('run_key')}")

    def run_status(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, q("RUN_STATUS"))


def hashed(columns: tuple[str, ...]) -> Column:
    """One SHA-256 for the values of several columns; null differs from every text."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def _sortable(name: str, kind: T.DataType) -> Column:
    """A whole number or time as text of fixed length that sorts the same way, null first."""
    number = F.unix_micros(name) if isinstance(kind, T.TimestampType) else F.col(name).cast("bigint")
    return F.coalesce(F.concat(F.lit("1"), F.lpad(F.hex(number.bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")), F.lit("0" * 17))


def newest_records(rows: DataFrame, spec: RecordSpec) -> DataFrame:
    """The newest record of every key in a batch, with the hashes of its key and group and its version."""
    version = F.concat(*[_sortable(c, rows.schema[c].dataType) for c in spec.order])
    newest = last_per_group(rows.withColumn(VERSION, version), list(spec.keys), [F.col(VERSION)], [*rows.columns, VERSION])
    return newest.select(hashed(spec.keys).alias(KEY), hashed(spec.groups).alias(GROUP), VERSION, *rows.columns)


@dataclass(frozen=True)
class CurrentRecords:
    """Each key's newest record in ``table``, and the changed groups in ``<table>_CHANGED``."""

    database: Database
    table: str
    spec: RecordSpec

    @property
    def _changed(self) -> str:
        return f"{self.table}_CHANGED"

    def add(self, rows: DataFrame) -> None:
        """Take in a batch; rows older than what is stored change nothing, so a batch can come again."""
        spark, db = rows.sparkSession, self.database
        newest = newest_records(rows, self.spec)
        types = f"{KEY} {HASH_TYPE}, {GROUP} {HASH_TYPE}, {VERSION} VARCHAR({17 * len(self.spec.order)})"
        db.create(newest, self.table, types, (KEY, GROUP))
        db.create(newest.select(GROUP), self._changed, f"{GROUP} {HASH_TYPE}", (GROUP,))

        new = f"{self.table}_NEW"
        db.write(newest, new, "overwrite", types)
        db.run(spark, f"CREATE INDEX {q(f'{new}_KEY')} ON {q(new)} ({q(KEY)})")
        same = f"{q(new)}.{q(KEY)} = {q(self.table)}.{q(KEY)}"
        beaten = f"EXISTS (SELECT 1 FROM {q(new)} WHERE {same} AND {q(new)}.{q(VERSION)} > {q(self.table)}.{q(VERSION)})"
        unknown = f"NOT EXISTS (SELECT 1 FROM {q(self.table)} WHERE {same})"
        columns = ", ".join(q(c) for c in newest.columns)
        db.run(spark,
               f"INSERT INTO {q(self._changed)} SELECT DISTINCT {q(GROUP)} FROM {q(self.table)} WHERE {beaten}",
               f"DELETE FROM {q(self.table)} WHERE {beaten}",
               f"INSERT INTO {q(self._changed)} SELECT DISTINCT {q(GROUP)} FROM {q(new)} WHERE {unknown}",
               f"INSERT INTO {q(self.table)} ({columns}) SELECT {columns} FROM {q(new)} WHERE {unknown}",
               f"DROP TABLE {q(new)}")

    def changed_groups(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.database.url, self._changed, self.database.properties).distinct()

    def of_changed_groups(self, spark: SparkSession) -> DataFrame:
        """All current records of the changed groups, read in parallel however large one group is."""
        source = f"(SELECT * FROM {q(self.table)} WHERE {q(GROUP)} IN (SELECT {q(GROUP)} FROM {q(self._changed)})) records"
        return self.database.read(spark, source, SLICES).drop(KEY, VERSION)

    def settle(self, spark: SparkSession) -> None:
        """Forget the changed groups, once their results are written."""
        self.database.run(spark, f"DELETE FROM {q(self._changed)}")


def replace_in_table(results: DataFrame, changed: DataFrame, database: Database, table: str) -> str | None:
    """Put the results of all changed groups in place of what the table has of them, in one transaction.

    The table has the columns of ``results``, then ``changed_group``; it is created if missing.
    If its columns differ in number or type, nothing is written and the kind of mismatch returned.
    """
    spark = results.sparkSession
    results = results.select(*[c for c in results.columns if c != GROUP], GROUP)
    database.create(results, table, f"{GROUP} {HASH_TYPE}", (GROUP,))
    target = read_table(spark, database.url, table, database.properties)
    mismatch = contract_error(results.schema, target.schema)
    if mismatch:
        return mismatch
    new, groups = f"{table}_NEW", f"{table}_GROUPS"
    database.write(results, new, "overwrite", f"{GROUP} {HASH_TYPE}")
    database.write(changed.select(GROUP), groups, "overwrite", f"{GROUP} {HASH_TYPE}")
    columns, given = ", ".join(map(q, target.columns)), ", ".join(map(q, results.columns))
    database.run(spark, f"DELETE FROM {q(table)} WHERE {q(GROUP)} IN (SELECT {q(GROUP)} FROM {q(groups)})",
                 f"INSERT INTO {q(table)} ({columns}) SELECT {given} FROM {q(new)}", f"DROP TABLE {q(new)}", f"DROP TABLE {q(groups)}")
    return None


def replace_in_index(results: DataFrame, changed: DataFrame, database: Database, known: str, ids: tuple[str, ...],
                     batch_id: int, writer: str, **index: object) -> None:
    """Write one document per result, and delete those that the changed groups had and have no more.

    ``known`` is a table of ``database`` that remembers the documents of every group.
    """
    spark = results.sparkSession
    now = spark.sql("SELECT current_timestamp() AS now").first()["now"]
    documents = results.withColumn("doc_id", F.concat_ws("/", *ids))
    pairs = documents.select("doc_id", GROUP)
    database.create(pairs, known, f"{GROUP} {HASH_TYPE}", (GROUP,))
    before = read_table(spark, database.url, known, database.properties).join(changed.select(GROUP), GROUP, "left_semi")
    gone = before.select("doc_id").distinct().join(pairs, "doc_id", "left_anti").withColumn("written_at", F.lit(now))
    write_index_batch(documents.drop(GROUP).withColumn("written_at", F.lit(now)), id_column="doc_id", version=["written_at"],
                      batch_id=batch_id, drop=("written_at",), gone=gone, writer=writer, **index)
    replace_in_table(pairs, changed, database, known)
