"""Keyed snapshots of landed API records (upsert, append, bookmark).

A keyed entity keeps, per key, the landed record with the greatest
``(load_id, page, position)``; records are never deleted.  Because the last landed
version wins, loading runs one at a time in ``load_id`` order, in any grouping,
yields the same snapshot as one load of everything, and reloading changes nothing.

A snapshot is a base and a few deltas, all bucketed by the key.  A batch writes a delta
with the records that are new or newer, so its cost follows the batch.  Readers take,
of each key, the row of the newest part that has it; equal buckets meet without a
shuffle.  Deltas are folded into a new base once they are many or large.

Each part is written to a new folder and published by appending one line to the
store's log only after the write has committed, so a stopped run never exposes a
partial snapshot and a reader never reads a folder that is being replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.functions.timeparse import iso_timestamp
from vitrine.session import path_exists
from vitrine.sources.bucketed import read_bucketed, write_bucketed
from vitrine.sources.schemas import LOAD_ORDER


def latest_records(df: DataFrame, keys: Sequence[str] | str, order: Sequence[str] = LOAD_ORDER) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, columns unchanged.

    Runs as ``row_number() = 1`` over the key; Spark plans it with a partial group
    limit before the shuffle, so re-sent versions of a key, however many, collapse
    to one row per map task before any data moves.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_version", F.row_number().over(window)).filter("_version = 1").drop("_version")


def order_bookmark(orders: DataFrame, column: str = "creationdate") -> DataFrame:
    """The replication bookmark: latest parsed creation time and the record count.

    Informational only; it filters nothing.
    """
    return orders.agg(
        F.max(iso_timestamp(column)).alias("bookmark"),
        F.count(F.lit(1)).alias("records"),
    )


# The key columns of a snapshot as one text, which is never null.
KEY = "_key"
# Rows of a base behind one bucket, which one task writes and often one task reads, and when deltas are folded into a new base: at so many, or at
# this share of all rows.
BUCKET_ROWS = 100_000
MOST_DELTAS = 8
DELTA_SHARE = 0.25

_LOG_SCHEMA = """version string, path string, max_load_id bigint, row_count bigint, published_at timestamp,
    base string, step int, buckets int, part_rows bigint"""


class SnapshotStore:
    """Published tables under one folder, each a series of immutable versions.

    ``{root}/_log/{name}`` holds one JSON line per published folder.  A line without a
    ``base`` starts a new version of the table; one with a ``base`` adds a part to the
    version that started there, in the order of ``step``.  ``row_count`` and ``max_load_id``
    describe the table as of that line.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log_path(self, name: str) -> str:
        return f"{self.root}/_log/{name}"

    def new_path(self, name: str) -> str:
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def log(self, name: str) -> DataFrame | None:
        if not path_exists(self.spark, self._log_path(name)):
            return None  # never published
        return self.spark.read.schema(_LOG_SCHEMA).json(self._log_path(name))

    def parts(self, name: str) -> list[Row]:
        """The log lines of the newest version of ``name``, oldest first; none if never published."""
        log = self.log(name)
        lines = [] if log is None else log.collect()
        starts = [line for line in lines if line["base"] is None]
        if not starts:
            return []
        start = max(starts, key=lambda line: (line["published_at"], line["version"]))
        return [start, *sorted((line for line in lines if line["base"] == start["path"]), key=lambda line: line["step"])]

    def head(self, name: str) -> Row | None:
        """The newest log line of ``name``, or None."""
        return (self.parts(name) or [None])[-1]

    def current(self, name: str) -> DataFrame | None:
        """The rows of ``name`` as last published, or None."""
        parts = self.parts(name)
        if not parts:
            return None
        if parts[0]["buckets"]:
            return merged_parts(self.spark, parts).drop(KEY)
        return self.spark.read.parquet(*[part["path"] for part in parts])

    def publish(self, name: str, df: DataFrame, max_load_id=None, sort_by: Sequence[str] = ()) -> str:
        """Write ``df`` as a new version of ``name`` and log it; return the version path."""
        path, seen = self.new_path(name), Observation()
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        out.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        self.log_version(name, path, max_load_id, seen.get["rows"])
        return path

    def log_version(
        self, name: str, path: str, max_load_id: int | None, row_count: int | None,
        after: Row | None = None, buckets: int | None = None, part_rows: int | None = None,
    ) -> None:
        """Append the log line that makes ``path`` the newest version of ``name``, or the part that
        follows the one logged in ``after``."""
        base, step = (None, 0) if after is None else (after["base"] or after["path"], after["step"] + 1)
        line = self.spark.createDataFrame(
            [(uuid.uuid4().hex, path, max_load_id, row_count, None, base, step, buckets, part_rows)], _LOG_SCHEMA
        ).withColumn("published_at", F.current_timestamp())
        line.coalesce(1).write.mode("append").json(self._log_path(name))


def merged_parts(spark: SparkSession, parts: Sequence[Row]) -> DataFrame:
    """Of each key, the row of the newest part that has it."""
    tables = [read_bucketed(spark, part["path"], KEY, part["buckets"]) for part in parts]
    merged = tables[0]
    for newer in tables[1:]:
        merged = merged.join(newer.select(KEY), KEY, "left_anti").unionByName(newer)
    return merged


def upsert_snapshot(
    store: SnapshotStore, name: str, batch: DataFrame, keys, order: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Apply a landed batch to the keyed snapshot ``name`` and return the current rows.

    A record counts if it is newer, by ``order``, than what the snapshot holds for its key,
    whichever run delivered it: later pages of a run and late runs are merged like any other.
    A rerun with the same input finds nothing newer and publishes nothing.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    newest = latest_records(batch.withColumn(KEY, F.to_json(F.struct(*keys))), KEY, order)
    parts = store.parts(name)
    if not parts:
        rows = batch.count()
        if not rows:
            return batch
        _write_base(store, name, newest, rows)
        return store.current(name).select(*batch.columns)
    last = parts[-1]
    held = merged_parts(store.spark, parts).select(KEY, F.struct(*order).alias("_held"))
    pending = newest.join(held, KEY, "left").filter(F.col("_held").isNull() | (F.struct(*order) > F.col("_held")))
    path = store.new_path(name)
    counts = {"rows": F.count(F.lit(1)), "added": F.count_if(F.col("_held").isNull()), "newest": F.max("load_id")}
    seen = write_bucketed(pending, path, KEY, last["buckets"], counts, drop=("_held",))
    if seen["rows"]:
        total = last["row_count"] + seen["added"]
        load_id = max(seen["newest"], last["max_load_id"])
        store.log_version(name, path, load_id, total, after=last, buckets=last["buckets"], part_rows=seen["rows"])
        deltas = [part["part_rows"] for part in parts[1:]] + [seen["rows"]]
        if len(deltas) >= MOST_DELTAS or sum(deltas) > DELTA_SHARE * total:
            _write_base(store, name, merged_parts(store.spark, store.parts(name)), total)
    return store.current(name).select(*batch.columns)


def _write_base(store: SnapshotStore, name: str, rows: DataFrame, expected: int) -> None:
    path, buckets = store.new_path(name), 1 + expected // BUCKET_ROWS
    seen = write_bucketed(rows, path, KEY, buckets, {"rows": F.count(F.lit(1)), "newest": F.max("load_id")})
    store.log_version(name, path, seen["newest"], seen["rows"], buckets=buckets, part_rows=seen["rows"])


def append_load(store: SnapshotStore, name: str, batch: DataFrame) -> DataFrame:
    """Append an unkeyed batch (customer profiles) and return every landed row.

    Landed records are told apart by (load_id, page, position).  Those already present are
    skipped, so a rerun appends nothing, and later pages of a run and late runs are added.
    Each call writes a folder of its own, which counts once it is logged: what a stopped
    run left behind is never read.
    """
    parts = store.parts(name)
    pending = batch
    if parts:
        loads = batch.agg(F.min("load_id"), F.max("load_id")).first()
        # Files are sorted by load, so this reads only those of the loads at hand.
        there = store.current(name).filter(F.col("load_id").between(*loads)).select(*LOAD_ORDER)
        pending = batch.join(there, list(LOAD_ORDER), "left_anti").select(*batch.columns)
    path, seen = store.new_path(name), Observation()
    counts = F.count(F.lit(1)).alias("rows"), F.max("load_id").alias("newest")
    pending.sortWithinPartitions(*LOAD_ORDER).observe(seen, *counts).write.parquet(path)
    if seen.get["rows"]:
        last = parts[-1] if parts else None
        total, newest = (last["row_count"], last["max_load_id"]) if last else (0, 0)
        store.log_version(name, path, max(newest, seen.get["newest"]), total + seen.get["rows"], after=last, part_rows=seen.get["rows"])
    elif not parts:
        return batch
    return store.current(name).select(*batch.columns)
