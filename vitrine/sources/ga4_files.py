"""Daily clickstream export files: one gzip NDJSON file per day, date in the name.

``read_ga4_files`` reads them with the declared event schema, failing on a
malformed line rather than dropping it, and tags each row with the file that
delivered it.  ``file_date`` extracts the date from a file name: the first run of
eight digits; a name without one fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.schemas import GA4_EVENT_FIELDS

FILE_DATE = r"\d{8}"


def file_date(c="source_file") -> Column:
    """The first 8-digit run of a file name, as text; a name without one fails the job."""
    name = F.col(c) if isinstance(c, str) else c
    found = F.regexp_extract(name, FILE_DATE, 0)
    return F.when(found != "", found).otherwise(
        F.raise_error(F.concat(F.lit("file name without an 8-digit date: "), F.coalesce(name, F.lit("NULL"))))
    )


def read_ga4_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read gzip NDJSON event files with the declared schema.

    Blank lines yield nothing; a line that is not valid JSON, or a path or glob that
    matches no file, fails the job.  ``source_file`` is the file's base name, taken
    from the file metadata, so filters on it can prune whole files.  Each gzip file
    is one task; parallelism comes from the number of daily files.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        raise ValueError("no clickstream files given")
    events = spark.read.schema(GA4_EVENT_FIELDS).option("mode", "FAILFAST").json(paths)
    return events.withColumn("source_file", F.col("_metadata.file_name"))


def stream_ga4_files(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """The daily files of ``folder`` as a stream: each file once, as it arrives, read like
    ``read_ga4_files`` does."""
    reader = spark.readStream.schema(GA4_EVENT_FIELDS).option("mode", "FAILFAST")
    events = reader.option("maxFilesPerTrigger", files_per_batch).option("pathGlobFilter", "*.json.gz").json(folder)
    return events.withColumn("source_file", F.col("_metadata.file_name"))


def files_after_watermark(events: DataFrame, watermark: str | None = "20260101") -> DataFrame:
    """Files still to process: those whose file-name date is strictly after ``watermark``.

    One row per file with its date and row count (repeats counted).  Files at or
    before the watermark are skipped even if they hold later events.  ``None``
    means no watermark.
    """
    per_file = events.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))
    dated = per_file.select("source_file", file_date().alias("file_date"), "row_count")
    if watermark is None:
        return dated
    return dated.filter(F.col("file_date") > F.lit(watermark))


class EventFiles:
    """Daily export files under a glob, as an event source for the loads.

    ``names`` lists the files through Spark's file index (the ``binaryFile``
    source with only its path column selected, so no file is opened), and
    ``events`` reads only the files asked for.
    """

    def __init__(self, spark: SparkSession, glob: str):
        self.spark = spark
        self.glob = glob

    def _paths(self) -> dict[str, str]:
        listed = self.spark.read.format("binaryFile").load(self.glob).select("path").collect()
        if not listed:
            raise FileNotFoundError(f"no clickstream file matches {self.glob}")
        return {p.rsplit("/", 1)[-1]: p for p in (r["path"] for r in listed)}

    def names(self) -> list[str]:
        return sorted(self._paths())

    def events(self, names: Sequence[str] | None = None) -> DataFrame:
        paths = self._paths()
        chosen = [paths[n] for n in (sorted(paths) if names is None else names)]
        return read_ga4_files(self.spark, chosen)


class LandedEvents:
    """Already-landed events carrying ``source_file``, as an event source for the loads."""

    def __init__(self, events: DataFrame):
        self.df = events

    def names(self) -> list[str]:
        names = self.df.select("source_file").distinct().withColumn("_date", file_date())
        return sorted(r["source_file"] for r in names.select("source_file", "_date").collect())

    def events(self, names: Sequence[str] | None = None) -> DataFrame:
        return self.df if names is None else self.df.filter(F.col("source_file").isin(list(names)))

