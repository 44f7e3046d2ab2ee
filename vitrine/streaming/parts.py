"""Tables that a stream adds to batch by batch, kept in a bounded number of folders.

Each batch writes its rows as a part of their own.  Once ``FAN_IN`` parts of one level have
gathered, they are merged into one part of the next level, so a table of n batches has about
``FAN_IN * log(n)`` parts and a row is rewritten only ``log(n)`` times.

A batch ends by writing a list of the parts that make up the table after it.  It starts from the
list of the batch before, whatever an earlier attempt at the same batch has left, and never touches
a listed folder.  So a batch can stop anywhere and be replayed, also in the middle of a merge, and
readers of earlier lists are not disturbed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import path_exists

FAN_IN = 8


class BatchedTable:
    """Rows of ``schema`` below ``root``.

    ``merge`` reduces the rows of several parts to fewer that mean the same.  ``folders`` names a
    column whose values get a folder each, so that readers open only those they ask for.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, merge: Callable[[DataFrame], DataFrame], folders: str | None = None):
        self.spark, self.root, self.schema, self.merge, self.folders = spark, root.rstrip("/"), schema, merge, folders

    def parts(self, batch_id: int | None = None) -> list[tuple[int, str]]:
        """(level, folder) of each part after a batch, the newest one by default."""
        if batch_id is None:
            batch_id = self._newest()
        if batch_id is None or batch_id < 0:
            return []
        lines = self.spark.read.schema("place int, level int, path string").json(f"{self.root}/_parts/{batch_id}").collect()
        return [(line["level"], line["path"]) for line in sorted(lines, key=lambda line: line["place"])]

    def _newest(self) -> int | None:
        if not path_exists(self.spark, f"{self.root}/_parts"):
            return None
        # Only names are read, not the lists themselves.
        listed = self.spark.read.format("binaryFile").load(f"{self.root}/_parts/*").select("path").collect()
        return max((int(re.search(r"/_parts/(\d+)/", row["path"])[1]) for row in listed), default=None)

    def add(self, batch_id: int, rows: DataFrame) -> str:
        """Make ``rows`` part of the table and return their folder."""
        parts = [*self.parts(batch_id - 1), (0, self._write(batch_id, rows))]
        added = parts[-1][1]
        for level in range(len(parts)):
            full = [part for part in parts if part[0] == level]
            if len(full) < FAN_IN:
                break
            merged = self._write(batch_id, self.merge(self.read([path for _, path in full])))
            parts = [part for part in parts if part[0] > level] + [(level + 1, merged)]
        lines = [(place, *part) for place, part in enumerate(parts)]
        self.spark.createDataFrame(lines, "place int, level int, path string").coalesce(1).write.mode("overwrite").json(f"{self.root}/_parts/{batch_id}")
        return added

    def _write(self, batch_id: int, rows: DataFrame) -> str:
        path = f"{self.root}/part={batch_id}-{uuid.uuid4().hex[:12]}"
        if self.folders:
            # Few files per folder; folders with very many rows are still written by several tasks.
            rows.hint("rebalance", self.folders).write.partitionBy(self.folders).parquet(path)
        else:
            rows.write.parquet(path)
        return path

    def read(self, paths: list[str] | None = None) -> DataFrame:
        """The rows of some parts, all current ones by default."""
        paths = [path for _, path in self.parts()] if paths is None else paths
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.root).parquet(*paths).drop("part")
