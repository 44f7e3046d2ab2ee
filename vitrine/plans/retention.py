"""Versions of a table that are removed once nobody can still be reading them.

Every version is a folder of its own and counts once it is logged, so readers see only complete
versions, and a stop while publishing leaves the version before current.  A version that was
superseded more than ``grace_days`` days ago is logged as removed, and then its folder is deleted.

A publisher deletes only folders that it wrote itself.  Versions of earlier publishers stay, and
``history`` shows them as superseded and not removed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.session import path_exists

_LOG_SCHEMA = "path string, published_on date, row_count bigint, removed_on date"


class RetainedTable:
    """The versions of one table below the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, grace_days: int = 90):
        self.spark = spark
        self.root = root.rstrip("/")
        self.grace_days = grace_days
        self._written: set[str] = set()

    def history(self) -> DataFrame:
        """Every version ever published: when, its rows, and when it was superseded and removed."""
        log = f"{self.root}/_log"
        if path_exists(self.spark, log):
            lines = self.spark.read.schema(_LOG_SCHEMA).json(log)
        else:
            lines = self.spark.createDataFrame([], _LOG_SCHEMA)
        versions = lines.groupBy("path").agg(*[F.max(c).alias(c) for c in ("published_on", "row_count", "removed_on")])
        following = F.lead("published_on").over(Window.orderBy("published_on"))
        return versions.select("path", "published_on", "row_count", following.alias("superseded_on"), "removed_on")

    def read(self, published_on: dt.date | None = None) -> DataFrame | None:
        """The version published on that day, or the newest; None if there is none or it was removed."""
        kept = self.history().filter(F.col("removed_on").isNull())
        if published_on is not None:
            kept = kept.filter(F.col("published_on") == F.lit(published_on))
        newest = kept.orderBy(F.col("published_on").desc()).first()
        return None if newest is None else self.spark.read.parquet(newest["path"])

    def publish(self, table: DataFrame, on: dt.date) -> None:
        """Write ``table`` as the version of the day ``on``, later than all before, and remove what is overdue."""
        versions = self.history().orderBy("published_on").collect()
        if versions and versions[-1]["published_on"] >= on:
            raise ValueError(f"a version of {versions[-1]['published_on']} is published already")
        path, seen = f"{self.root}/{uuid.uuid4().hex}", Observation()
        self._written.add(path)
        table.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        self._log([(path, on, seen.get["rows"], None)])
        # The version before was superseded today, so only older ones can be overdue.
        overdue = [
            v["path"] for v in versions
            if v["path"] in self._written and v["removed_on"] is None
            and v["superseded_on"] is not None and (on - v["superseded_on"]).days > self.grace_days
        ]
        if overdue:
            self._log([(old, None, None, on) for old in overdue])
        for old in overdue:
            self._delete(old)

    def _log(self, lines: list[tuple]) -> None:
        self.spark.createDataFrame(lines, _LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{self.root}/_log")

    def _delete(self, path: str) -> None:
        if path not in self._written:
            raise ValueError(f"{path} was not written by this publisher")
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        self._written.remove(path)
