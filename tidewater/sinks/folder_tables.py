"""Stored tables in a folder that all machines of a cluster share, for jobs that need no database server.

Every batch of a stream writes a slice of its own, which a retried batch replaces; nothing else
is ever changed.  Readers put the slices together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.contract import contract_error
from tidewater.operators.ranking import last_per_group
from tidewater.sinks.current import GROUP, KEY, VERSION, newest_records
from tidewater.sinks.files import read_batch_folder, read_batch_folders, write_batch_folder
from tidewater.spec import RecordSpec

COUNTS = ("total", "finished", "error")
WRITTEN, REPLACED = "written_at", "group_replaced"


@dataclass(frozen=True)
class FolderTables:
    """Tables by name, each a folder of slices under ``path``."""

    path: str

    def write(self, rows: DataFrame, table: str, batch_id: int, writer: str) -> None:
        write_batch_folder(rows, f"{self.path}/{table}", batch_id, writer=writer)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return read_batch_folders(spark, f"{self.path}/{table}").drop("batch")

    def read_slice(self, spark: SparkSession, table: str, batch_id: int, writer: str) -> DataFrame:
        return read_batch_folder(spark, f"{self.path}/{table}", batch_id, writer)

    def count_batch(self, spark: SparkSession, run_key: str, writer: str, batch_id: int, finished: int, error: int) -> None:
        """Store a batch's counts, then the run's status row with them; a retried batch counts once."""
        counts = zip(COUNTS, (finished + error, finished, error))
        row = spark.range(0, 1, 1, 1).select(F.lit(run_key).alias("run_key"), *[F.lit(n).cast("bigint").alias(c) for c, n in counts])
        self.write(row, "RUN_BATCHES", batch_id, writer)
        batches = self.read(spark, "RUN_BATCHES").where(F.col("run_key") == run_key)
        self.write(batches.groupBy("run_key").agg(*[F.sum(c).alias(c) for c in COUNTS]), "RUN_STATUS", batch_id, writer)

    def run_status(self, spark: SparkSession) -> DataFrame:
        """Each run's newest status row, which is the one that has counted most."""
        return last_per_group(self.read(spark, "RUN_STATUS"), ["run_key"], [F.col("total")], list(COUNTS))

    def upsert(self, rows: DataFrame, table: str, keys: list[str], order: list[str], batch_id: int, writer: str) -> None:
        """Keyed upsert: the row of a key that is greatest by ``order`` counts, null being lowest."""
        self.write(last_per_group(rows, keys, [F.col(c) for c in order], rows.columns), table, batch_id, writer)

    def newest(self, spark: SparkSession, table: str, keys: list[str], order: list[str]) -> DataFrame:
        """The rows of a table that ``upsert`` fills, one per key."""
        rows = self.read(spark, table)
        return last_per_group(rows, keys, [F.col(c) for c in order], rows.columns)

    def replace_results(self, results: DataFrame, changed: DataFrame, table: str, batch_id: int, writer: str) -> str | None:
        """Put the results of all changed groups in place of what the table has of them.

        If the table's columns differ from theirs in number or type, nothing is written and the
        kind of mismatch returned.
        """
        spark = results.sparkSession
        now = F.lit(spark.sql("SELECT current_timestamp() AS now").first()["now"])
        try:
            mismatch = contract_error(results.schema, self.read(spark, table).drop(WRITTEN, REPLACED).schema)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            mismatch = None
        if mismatch:
            return mismatch
        marks = changed.select(GROUP, now.alias(WRITTEN), F.lit(True).alias(REPLACED))
        rows = results.withColumns({WRITTEN: now, REPLACED: F.lit(False)})
        self.write(rows.unionByName(marks, allowMissingColumns=True), table, batch_id, writer)
        return None

    def results(self, spark: SparkSession, table: str) -> DataFrame:
        """What ``replace_results`` has written last for every group."""
        rows = self.read(spark, table)
        last = rows.where(REPLACED).groupBy(GROUP).agg(F.max(WRITTEN).alias(WRITTEN))
        return rows.where(~F.col(REPLACED)).join(last, [GROUP, WRITTEN], "left_semi").drop(WRITTEN, REPLACED)


@dataclass(frozen=True)
class FolderRecords:
    """Each key's newest record, for one batch of a stream: ``table`` holds the newest records of every batch."""

    tables: FolderTables
    table: str
    spec: RecordSpec
    batch_id: int
    writer: str

    def add(self, rows: DataFrame) -> None:
        self.tables.write(newest_records(rows, self.spec), self.table, self.batch_id, self.writer)

    def changed_groups(self, spark: SparkSession) -> DataFrame:
        """The groups of the batch's keys, those that a key has left among them."""
        batch = self.tables.read_slice(spark, self.table, self.batch_id, self.writer)
        return self.tables.read(spark, self.table).join(batch.select(KEY), KEY, "left_semi").select(GROUP).distinct()

    def of_changed_groups(self, spark: SparkSession) -> DataFrame:
        """All current records of the changed groups."""
        stored = self.tables.read(spark, self.table)
        newest = last_per_group(stored, [KEY], [F.col(VERSION)], stored.columns)
        return newest.join(self.changed_groups(spark), GROUP, "left_semi").drop(KEY, VERSION)

    def settle(self, spark: SparkSession) -> None:
        """Nothing to forget: a retried batch finds its changed groups again."""
