"""Session settings and the shared working folder.

Jobs never create their own session; they receive one.  ``tune`` applies the
settings the jobs are designed for (UTC, adaptive execution with skew handling),
and ``work_dir`` returns the shared folder named by ``spark.checkpoint.dir``,
where jobs keep snapshots, load state and streaming checkpoints.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Times are UTC throughout; adaptive execution
# coalesces small shuffle partitions and splits skewed join partitions at run time.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply ``JOB_SETTINGS`` to a running session and return it."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


# Bits of a Bloom filter per key (about 2% of other rows pass) and in all (32 MB).
BITS_PER_KEY = 8
MOST_BITS = 1 << 28


def filter_before_joins(spark: SparkSession, keys: int) -> None:
    """Let Spark drop rows of a large table before it shuffles them to a join with up to ``keys`` keys.

    Spark builds a Bloom filter of the keys and applies it to the scan of the large table, but by
    default only for small key tables.  This raises the limits to the size at hand; past
    ``MOST_BITS`` the filter lets more rows through, never fewer.
    """
    bits = min(max(keys, 1_000_000) * BITS_PER_KEY, MOST_BITS)
    prefix = "spark.sql.optimizer.runtime.bloomFilter"
    for name, value in {
        "enabled": "true", "creationSideThreshold": "1t", "expectedNumItems": bits // BITS_PER_KEY,
        "maxNumItems": bits // BITS_PER_KEY, "numBits": bits, "maxNumBits": bits,
    }.items():
        spark.conf.set(f"{prefix}.{name}", str(value))


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written state: ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system that every executor sees; it is
    read from the session and never replaced by a machine-local folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs"
        )
    return folder.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in whatever file system it names."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below ``work_dir`` for one run of ``job``."""
    return f"{work_dir(spark)}/vitrine/{job}-{uuid.uuid4().hex[:12]}"
