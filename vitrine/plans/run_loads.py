"""Apply landed API records run by run to the keyed snapshots, and tell what each run changed.

A run is complete once a later one is applied: of an applied run nothing is read again, so its
repetition changes nothing.  Runs that wait are taken a few at a time, and each step writes one
delta with the newest record per key (see ``upsert_snapshot``).

What the runs changed is written before the snapshot that holds them is published.  Readers of the
report leave out runs that the snapshot does not hold yet, and of a run that was repeated after a
stop take the last report.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.operators.snapshots import SnapshotStore, latest_records, upsert_snapshot
from vitrine.session import path_exists
from vitrine.sources.schemas import ENTITY_KEYS, LOAD_ORDER

CHANGES = "load_id bigint, records_read bigint, inserted bigint, changed bigint, unchanged bigint, applied_at timestamp"


def run_changes(batch: DataFrame, held: DataFrame | None, key: str) -> DataFrame:
    """Per run of ``batch``: rows read, and keys that are new, changed or unchanged.

    A key's record is compared, in all columns but the landing order, with that of the run before
    it that delivered the key, or with the snapshot's (``held``).
    """
    content = F.struct(*[c for c in batch.columns if c not in LOAD_ORDER])
    versions = latest_records(batch, [key, "load_id"]).select(key, "load_id", content.alias("_new"))
    earlier = F.lag("_new").over(Window.partitionBy(key).orderBy("load_id"))
    versions = versions.withColumn("_old", earlier)
    if held is not None:
        there = held.select(F.col(key).alias("_key"), content.alias("_held"))
        versions = versions.join(there, F.col(key).eqNullSafe(F.col("_key")), "left").withColumn("_old", F.coalesce("_old", "_held"))
    new, same = F.col("_old").isNull(), F.col("_old").eqNullSafe(F.col("_new"))
    kinds = versions.groupBy("load_id").agg(
        F.count_if(new).alias("inserted"), F.count_if(~new & ~same).alias("changed"), F.count_if(~new & same).alias("unchanged")
    )
    return batch.groupBy("load_id").agg(F.count(F.lit(1)).alias("records_read")).join(kinds, "load_id")


def _changes_path(store: SnapshotStore, name: str) -> str:
    return f"{store.root}/_changes/{name}"


def apply_runs(store: SnapshotStore, name: str, landed: DataFrame, key: str, runs_at_once: int = 40) -> None:
    """Apply the runs in ``landed`` that are newer than the snapshot ``name``, in ascending ``load_id``."""
    head = store.head(name)
    waiting = landed.filter(F.col("load_id") > head["max_load_id"]) if head else landed
    runs = sorted(row[0] for row in waiting.select("load_id").distinct().collect())
    for i in range(0, len(runs), runs_at_once):
        step = runs[i : i + runs_at_once]
        batch = landed.filter(F.col("load_id").between(step[0], step[-1]))
        changes = run_changes(batch, store.current(name), key).withColumn("applied_at", F.current_timestamp())
        changes.coalesce(1).write.mode("append").parquet(_changes_path(store, name))
        upsert_snapshot(store, name, batch, key)


def changes_by_run(store: SnapshotStore, name: str) -> DataFrame:
    """What each applied run changed in the snapshot ``name``, and the snapshot's rows after it."""
    head = store.head(name)
    if head is None or not path_exists(store.spark, _changes_path(store, name)):
        return store.spark.createDataFrame([], CHANGES).drop("applied_at").withColumn("snapshot_rows", F.lit(0).cast("bigint"))
    changes = store.spark.read.schema(CHANGES).parquet(_changes_path(store, name))
    applied = latest_records(changes.filter(F.col("load_id") <= head["max_load_id"]), "load_id", ["applied_at"])
    return applied.drop("applied_at").withColumn("snapshot_rows", F.sum("inserted").over(Window.orderBy("load_id")))


def incremental_upserts(
    spark: SparkSession, store: SnapshotStore, landed: Mapping[str, DataFrame], runs_at_once: int = 40
) -> DataFrame:
    """Bring the snapshots of all keyed entities up to date, side by side, and report every run so far."""
    with ThreadPoolExecutor(len(ENTITY_KEYS)) as pool:
        loads = [
            pool.submit(inheritable_thread_target(spark)(partial(apply_runs, store, f"raw_{entity}", landed[entity], key, runs_at_once)))
            for entity, (_, key) in ENTITY_KEYS.items()
        ]
        for load in loads:
            load.result()
    reports = [changes_by_run(store, f"raw_{entity}").select(F.lit(entity).alias("entity"), "*") for entity in ENTITY_KEYS]
    report = reports[0]
    for other in reports[1:]:
        report = report.unionByName(other)
    return report
