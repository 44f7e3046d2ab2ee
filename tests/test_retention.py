"""Published versions are kept as they were until their grace period is over, then removed."""

from __future__ import annotations

import datetime as dt

import pytest

from vitrine.plans.retention import RetainedTable
from vitrine.session import new_run_dir, path_exists

DAYS = [dt.date(2026, 1, 1) + dt.timedelta(days=10 * n) for n in range(5)]


def test_versions_are_removed_after_their_grace_period(spark):
    table = RetainedTable(spark, new_run_dir(spark, "test-retention"), grace_days=15)
    assert table.read() is None
    for n, day in enumerate(DAYS):
        table.publish(spark.range(n), day)
    history = table.history().orderBy("published_on").collect()
    assert [tuple(v)[1:] for v in history] == [
        (DAYS[0], 0, DAYS[1], DAYS[3]), (DAYS[1], 1, DAYS[2], DAYS[4]),
        (DAYS[2], 2, DAYS[3], None), (DAYS[3], 3, DAYS[4], None), (DAYS[4], 4, None, None),
    ]
    assert [path_exists(spark, v["path"]) for v in history] == [False, False, True, True, True]
    assert table.read(DAYS[0]) is None and table.read(DAYS[2]).count() == 2 and table.read().count() == 4
    with pytest.raises(ValueError, match="published already"):
        table.publish(spark.range(1), DAYS[4])


def test_a_publisher_removes_only_what_it_wrote(spark):
    root = new_run_dir(spark, "test-retention")
    RetainedTable(spark, root, grace_days=0).publish(spark.range(7), DAYS[0])
    later = RetainedTable(spark, root, grace_days=0)
    for day in DAYS[1:4]:
        later.publish(spark.range(1), day)
    assert later.read(DAYS[0]).count() == 7 and later.read(DAYS[1]) is None
    with pytest.raises(ValueError, match="not written by this publisher"):
        later._delete(later.history().filter(f"published_on = '{DAYS[0]}'").first()["path"])


def test_a_stop_while_publishing_leaves_the_version_before(spark, monkeypatch):
    table = RetainedTable(spark, new_run_dir(spark, "test-retention"))
    table.publish(spark.range(3), DAYS[0])

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(RetainedTable, "_log", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            table.publish(spark.range(5), DAYS[1])
    assert table.read().count() == 3
    table.publish(spark.range(5), DAYS[1])
    assert table.read().count() == 5 and table.history().count() == 2
