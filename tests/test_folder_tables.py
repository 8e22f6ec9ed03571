"""Tables that jobs keep in the shared folder, where every machine of a cluster reaches them."""

from __future__ import annotations

from pathlib import Path
from tidewater.plans import streams
from tidewater.plans.price_history import item_price_history
from tidewater.plans.profiles import profile_text_decode
from tidewater.plans.tables import table
from tidewater.session import checkpoint_root, local_path, new_work_dir
from tidewater.sinks.folder_tables import FolderTables


def databases(spark) -> set[Path]:
    """Embedded databases under the shared folder; each can be opened by a single process only."""
    return set(Path(local_path(checkpoint_root(spark))).rglob("service.properties"))


def test_run_counters_need_no_database(spark, tables):
    before = databases(spark)
    row = streams.run_status_counters(spark, tables).first()
    assert row["total"] == row["finished"] + row["error"] > 0
    assert databases(spark) == before


def test_a_retried_batch_counts_once(spark):
    store = FolderTables(new_work_dir(spark, "counters"))
    for run, writer, batch_id, finished, error in [("a", "x", 0, 3, 1), ("a", "x", 1, 0, 0), ("b", "x", 0, 1, 1), ("a", "y", 0, 2, 0), ("a", "y", 0, 2, 0)]:
        store.count_batch(spark, run, f"{run}{writer}", batch_id, finished, error)
    assert sorted(map(tuple, store.run_status(spark).collect())) == [("a", 6, 5, 1), ("b", 2, 1, 1)]


def test_price_history_needs_no_database(spark, tables):
    before = databases(spark)
    assert item_price_history(spark, tables).count() > 0
    assert databases(spark) == before
