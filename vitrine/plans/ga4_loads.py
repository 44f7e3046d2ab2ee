"""Incremental clickstream loads: site traffic and known-customer behaviour.

Both loads take an event source: ``EventFiles`` (daily gzip files under a glob,
listed without being opened and read only when pending) or ``LandedEvents`` (a
table of already-landed events carrying ``source_file``); a plain DataFrame is
taken as landed events.  A file's date is the first 8-digit run of its name.

Site traffic (``SiteTrafficLoad``): a run reads the files dated after the latest
``event_date`` already loaded (all files on an empty target), rolls up each file
on its own and appends the rows.  Loaded rows are never revised, and a file
already loaded is never read again (the newest file may hold only rows of an
earlier day, which would otherwise leave it after the watermark).

Behaviour (``BehaviorLoad``): a run reads the files dated after the scan cursor,
keeps the events of known customers (profiles must be loaded first), appends
them with their partial aggregates (counts per user and day, location, device,
viewed category and brand, campaign), and only then advances the cursor to the
last scanned file date, even when nothing matched.  The per-customer behaviour and
promotion-engagement tables are read from the partial aggregates of all runs; the
result equals a rebuild from all kept events.

Each run writes its rows, with their file date and clustered by it, to its own
folder named by a digest of the files it covers, and is published by one line in the
load's log, written last.  Readers and the cursor see only logged runs, and no logged
folder is ever written again, so earlier results stay readable.  A run stopped at any point left no log
line, so the next run finds the same pending files, rewrites the same folder and
publishes it: no duplicates and no gaps.  ``max_days`` bounds a run to the first
n pending files in name order; ``force_reload`` starts a new generation of
state, so every file is read again with the current profiles.  Old generations
are left in place.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import clickstream as E
from vitrine.session import filter_before_joins, path_exists
from vitrine.sources.ga4_files import LandedEvents, file_date


def as_source(events):
    """An event source: ``EventFiles``/``LandedEvents`` as given, a DataFrame as landed events."""
    return LandedEvents(events) if isinstance(events, DataFrame) else events


def pending_files(
    events, after: str | None, max_days: int | None = None, loaded: frozenset = frozenset()
) -> tuple[list[str], bool]:
    """Names of the files dated after ``after`` (all when None) and not ``loaded``
    already, in name order.

    The list is file-listing metadata, one entry per daily file, so it is small
    whatever the event volume.  The flag tells whether the list is every file.
    """
    every = as_source(events).names()
    files = [f for f in every if (after is None or _date_of(f) > after) and f not in loaded]
    if max_days:
        files = files[:max_days]
    return files, len(files) == len(every)


def _only(events, files: tuple[list[str], bool]) -> DataFrame:
    """The events of the pending files; no filter at all when every file is pending."""
    names, every = files
    return as_source(events).events(None if every else names)


class _Generations:
    """State folders of a load; ``force_reload`` switches to a fresh generation."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> str:
        return f"{self.root}/_generations"

    def current(self) -> str:
        if not path_exists(self.spark, self._log()):
            return self.start()
        lines = self.spark.read.schema("generation string, started_at timestamp").json(self._log()).collect()
        newest = max(lines, key=lambda line: (line["started_at"], line["generation"]))
        return f"{self.root}/gen={newest['generation']}"

    def start(self) -> str:
        generation = uuid.uuid4().hex[:12]
        self.spark.createDataFrame([(generation,)], "generation string").withColumn(
            "started_at", F.current_timestamp()
        ).coalesce(1).write.mode("append").json(self._log())
        return f"{self.root}/gen={generation}"


class _RunLog:
    """Published runs of one load table: one JSON line per run, appended last."""

    SCHEMA = (
        "run string, path string, files array<string>, last_file_date string, max_event_date string, "
        "partials array<string>, logged_at timestamp"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def entries(self) -> list:
        if not path_exists(self.spark, self.folder):
            return []
        return self.spark.read.schema(self.SCHEMA).json(self.folder).collect()

    def loaded(self) -> frozenset:
        return frozenset(f for e in self.entries() for f in e["files"])

    def newest(self):
        entries = self.entries()
        return max(entries, key=lambda e: (e["logged_at"], e["run"])) if entries else None

    def append(
        self, run: str, path: str, files: list[str], last_file_date: str, max_event_date: str | None,
        partials: list[str] | None = None,
    ) -> None:
        self.spark.createDataFrame(
            [(run, path, files, last_file_date, max_event_date, partials)],
            "run string, path string, files array<string>, last_file_date string, max_event_date string, "
            "partials array<string>",
        ).withColumn("logged_at", F.current_timestamp()).coalesce(1).write.mode("append").json(self.folder)


def _by_file_date(df: DataFrame) -> DataFrame:
    """Rows with their file date, clustered by it: row-group statistics then let
    readers skip data by date without a folder per day."""
    return df.withColumn("file_date", file_date()).sortWithinPartitions("file_date", "source_file")


def _run_name(files: list[str]) -> str:
    return hashlib.sha1("\n".join(files).encode("utf-8")).hexdigest()[:16]


def _read_runs(spark: SparkSession, entries: list, schema: str) -> DataFrame:
    paths = sorted({e["path"] for e in entries})
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


TRAFFIC_SCHEMA = (
    "source_file string, event_date string, platform string, medium string, sessions bigint, "
    "cart_sessions bigint, purchasing_sessions bigint, visitors bigint"
)


class SiteTrafficLoad:
    """Per-file site-traffic rollups of all visitors, appended run by run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.state = _Generations(spark, root)

    def _log(self) -> _RunLog:
        return _RunLog(self.spark, f"{self.state.current()}/_log/ga4_site_traffic")

    def watermark(self) -> str | None:
        dates = [e["max_event_date"] for e in self._log().entries() if e["max_event_date"] is not None]
        return max(dates) if dates else None

    def run(self, events, max_days: int | None = None, force_reload: bool = False) -> DataFrame:
        if force_reload:
            self.state.start()
        files = pending_files(events, self.watermark(), max_days, self._log().loaded())
        if files[0]:
            run = _run_name(files[0])
            path = f"{self.state.current()}/ga4_site_traffic/run={run}"
            _by_file_date(E.site_traffic(_only(events, files))).write.mode("overwrite").parquet(path)
            written = self.spark.read.schema(TRAFFIC_SCHEMA).parquet(path)
            newest = written.agg(F.max("event_date")).first()[0]
            self._log().append(run, path, files[0], max(_date_of(f) for f in files[0]), newest)
        return self.rows()

    def rows(self) -> DataFrame:
        return _read_runs(self.spark, self._log().entries(), TRAFFIC_SCHEMA).select(*E.TRAFFIC_COLUMNS)


KEPT_EVENT_SCHEMA = (
    "user_pseudo_id string, event_date string, event_datetime timestamp, event_name string, "
    "geo_country string, geo_region string, geo_city string, device_category string, "
    "traffic_source_name string, items array<struct<item_id:string,item_name:string,"
    "item_category:string,item_brand:string,price:double,quantity:bigint>>, source_file string"
)


# Runs whose partial aggregates stay apart; one more run merges them into one folder.
SEPARATE_RUNS = 16


class BehaviorLoad:
    """Known-customer events kept run by run, with their behaviour rollups."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.state = _Generations(spark, root)

    def _path(self, name: str) -> str:
        return f"{self.state.current()}/{name}"

    def _log(self) -> _RunLog:
        return _RunLog(self.spark, self._path("_log/ga4_known_events"))

    def cursor(self) -> str | None:
        dates = [e["last_file_date"] for e in self._log().entries()]
        return max(dates) if dates else None

    def kept_events(self) -> DataFrame:
        return _read_runs(self.spark, self._log().entries(), KEPT_EVENT_SCHEMA).select(*E.FLAT_EVENT_COLUMNS)

    def partials(self) -> DataFrame:
        """The merged partial aggregates of every logged run."""
        newest = self._log().newest()
        return self._merged([] if newest is None else newest["partials"])

    def _merged(self, folders: list[str]) -> DataFrame:
        return E.merge_partials(_read_runs(self.spark, [{"path": f} for f in folders], E.PARTIAL_SCHEMA))

    def behavior(self) -> DataFrame:
        return E.behavior_from_partials(self.partials())

    def promotion_engagement(self) -> DataFrame:
        return E.promotions_from_partials(self.partials())

    def run(
        self,
        events,
        profiles: DataFrame,
        max_days: int | None = None,
        force_reload: bool = False,
    ) -> DataFrame:
        """Keep the pending files' known-customer events and return the behaviour of all.

        Only the new events are aggregated, and only their partial aggregates are
        written: a daily run costs the size of the day.  Every ``SEPARATE_RUNS`` runs
        the partials are merged, so that readers open few folders.
        """
        if force_reload:
            self.state.start()
        files = pending_files(events, self.cursor(), max_days)
        if not files[0]:
            return self.behavior()
        filter_before_joins(self.spark, profiles.count())
        run = _run_name(files[0])
        path = self._path(f"ga4_known_events/run={run}")
        _by_file_date(E.known_customer_events(_only(events, files), profiles)).write.mode("overwrite").parquet(path)
        kept = self.spark.read.schema(KEPT_EVENT_SCHEMA).parquet(path)
        newest = self._log().newest()
        partials = [*(newest["partials"] if newest else []), self._path(f"_partials/run={run}")]
        E.behavior_partials(kept).write.mode("overwrite").parquet(partials[-1])
        if len(partials) > SEPARATE_RUNS:
            merged = self._path(f"_partials/up_to={run}")
            self._merged(partials).write.mode("overwrite").parquet(merged)
            partials = [merged]
        self._log().append(run, path, files[0], max(_date_of(f) for f in files[0]), None, partials)
        return self.behavior()


def _date_of(name: str) -> str:
    found = re.search(r"\d{8}", name)
    if not found:
        raise ValueError(f"file name without an 8-digit date: {name}")
    return found.group(0)
