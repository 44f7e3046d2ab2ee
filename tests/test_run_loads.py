"""Loads run by run: what each changed, stops between report and snapshot, and repeated runs."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from vitrine.operators.snapshots import SnapshotStore, latest_records
from vitrine.plans import run_loads
from vitrine.plans.run_loads import apply_runs, changes_by_run
from vitrine.session import new_run_dir

# Made-up records: a is repeated, then changed, then set to NULL; run 3 delivers b twice.
RECORDS = [
    ("a", "new", 1, 1, 0), ("b", "new", 1, 1, 1), ("a", "new", 2, 1, 0), ("c", None, 2, 1, 1),
    ("a", "paid", 3, 1, 0), ("b", "paid", 3, 1, 1), ("b", "new", 3, 2, 0), ("c", None, 3, 2, 1), ("a", None, 5, 1, 0),
]
CHANGES = [(1, 2, 2, 0, 0, 2), (2, 2, 1, 0, 1, 3), (3, 4, 0, 1, 2, 3), (5, 1, 0, 1, 0, 3)]


@pytest.fixture
def landed(spark):
    return spark.createDataFrame(RECORDS, "id string, status string, load_id bigint, page bigint, position int")


@pytest.mark.parametrize("runs_at_once", [1, 3])
def test_changes_do_not_depend_on_how_runs_are_grouped(spark, landed, runs_at_once):
    store = SnapshotStore(spark, new_run_dir(spark, "test-run-loads"))
    apply_runs(store, "orders", landed.filter("load_id < 3"), "id", runs_at_once)
    for _ in range(2):  # the second time nothing is new
        apply_runs(store, "orders", landed, "id", runs_at_once)
        assert_same_rows(changes_by_run(store, "orders").collect(), CHANGES)
        assert_same_rows(store.current("orders").collect(), latest_records(landed, "id").collect())


def test_a_run_stopped_before_its_snapshot_is_reported_once(spark, landed, monkeypatch):
    store = SnapshotStore(spark, new_run_dir(spark, "test-run-loads"))
    apply_runs(store, "orders", landed.filter("load_id = 1"), "id")

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(run_loads, "upsert_snapshot", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            apply_runs(store, "orders", landed, "id")
    assert_same_rows(changes_by_run(store, "orders").collect(), CHANGES[:1])
    apply_runs(store, "orders", landed, "id")
    assert_same_rows(changes_by_run(store, "orders").collect(), CHANGES)


def test_nothing_landed(spark, landed):
    store = SnapshotStore(spark, new_run_dir(spark, "test-run-loads"))
    apply_runs(store, "orders", landed.limit(0), "id")
    assert changes_by_run(store, "orders").count() == 0
