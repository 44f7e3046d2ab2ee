"""Parquet folders bucketed by a key, so that joins on the key need no shuffle.

Rows fall into a fixed number of buckets by a hash of the key, one sorted file each.  Spark plans a
join of two such folders with the same number of buckets file by file.  The folder alone holds the
data: its table entry in the session's catalog lasts only as long as a write or the start of a read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def write_bucketed(table: DataFrame, path: str, key: str, buckets: int, counts: dict[str, Column], drop: tuple[str, ...] = ()) -> dict:
    """Write ``table``, without the columns in ``drop``, to the new folder ``path``; return the
    aggregates ``counts``, taken on the way, so that nobody has to read the folder for them."""
    spark, name, seen = table.sparkSession, f"written_{uuid.uuid4().hex}", Observation()
    dealt = table.repartition(buckets, key).observe(seen, *[c.alias(n) for n, c in counts.items()]).drop(*drop)
    try:
        dealt.write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    return seen.get


def read_bucketed(spark: SparkSession, path: str, key: str, buckets: int) -> DataFrame:
    """The rows that ``write_bucketed`` wrote to ``path``."""
    name = f"read_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'")
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
