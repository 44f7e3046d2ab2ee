"""Clickstream loads as Structured Streaming queries over arriving daily files.

Both streams process each micro-batch with ``foreachBatch``, because exact distinct
counts are not available as streaming aggregates.  What later batches may add to is
stored as mergeable rows, so an export file may be spread over any number of batches.

Exactly once: the file source records in its checkpoint which files each batch
read, and a batch replayed after a stop re-reads the same files under the same
batch id.  Every output is a ``BatchedTable``, where a replay starts from the parts
listed by the batch before, so nothing is added twice; parts are merged now and
then, so the number of folders that a batch or a reader opens stays small.

Unlike the batch traffic load, the stream accepts a file that arrives late
(dated before files already processed) and rolls it up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import clickstream as E
from vitrine.plans.ga4_loads import KEPT_EVENT_SCHEMA, TRAFFIC_SCHEMA
from vitrine.session import filter_before_joins
from vitrine.streaming.parts import BatchedTable


# Folders over which the ids of export files are spread.  A batch reads those of its files only.
ID_BUCKETS = 32


def _ids(spark: SparkSession, target: str) -> BatchedTable:
    """Distinct session and visitor ids of every file."""
    schema = f"{E.TRAFFIC_ID_SCHEMA}, bucket int"
    return BatchedTable(spark, f"{target}/ids", schema, lambda ids: _bucketed(E.distinct_traffic_ids(ids)), folders="bucket")


def _bucketed(ids: DataFrame) -> DataFrame:
    return ids.withColumn("bucket", F.pmod(F.xxhash64("source_file"), F.lit(ID_BUCKETS)).cast("int"))


def _counts(spark: SparkSession, target: str) -> BatchedTable:
    """Traffic counts with the batch that made them; a file's later counts replace its earlier ones."""
    return BatchedTable(spark, f"{target}/counts", f"{TRAFFIC_SCHEMA}, batch_id bigint", _newest_counts)


def _newest_counts(counts: DataFrame) -> DataFrame:
    values = [c for c in E.TRAFFIC_COLUMNS if c not in E.TRAFFIC_GROUP]
    last = F.max_by(F.struct(*values), "batch_id").alias("last")
    return counts.groupBy(*E.TRAFFIC_GROUP).agg(last, F.max("batch_id").alias("batch_id")).select(*E.TRAFFIC_GROUP, "last.*", "batch_id")


def _events(spark: SparkSession, target: str) -> BatchedTable:
    """Events of known customers; merging them makes few files of many."""
    return BatchedTable(spark, f"{target}/events", KEPT_EVENT_SCHEMA, lambda events: events)


def _partials(spark: SparkSession, target: str) -> BatchedTable:
    return BatchedTable(spark, f"{target}/partials", E.PARTIAL_SCHEMA, E.merge_partials)


def _files(spark: SparkSession, target: str) -> BatchedTable:
    """The number of events of every file."""
    return BatchedTable(
        spark, f"{target}/files", "source_file string, events bigint",
        lambda files: files.groupBy("source_file").agg(F.sum("events").alias("events")),
    )


def _start(events: DataFrame, process, checkpoint: str, available_now: bool):
    writer = events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def site_traffic_stream(events: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Start the per-file site-traffic stream; returns the ``StreamingQuery``.

    A batch stores the distinct session and visitor ids it saw, then counts the files it touched
    anew from all their ids, opening only the folders that hold these files.  ``read_traffic`` takes
    each file's newest counts.
    """
    return _start(events, _traffic_batch(events.sparkSession, target), checkpoint, available_now)


def _traffic_batch(spark: SparkSession, target: str):
    ids, counts = _ids(spark, target), _counts(spark, target)

    def roll_up(batch: DataFrame, batch_id: int) -> None:
        added = ids.add(batch_id, _bucketed(E.traffic_ids(batch)))
        touched = ids.read([added]).select("bucket", "source_file").distinct().collect()  # a few daily files
        files = E.traffic_from_ids(E.distinct_traffic_ids(ids_of_files(ids, batch_id, touched)))
        counts.add(batch_id, files.withColumn("batch_id", F.lit(batch_id).cast("bigint")))

    return roll_up


def ids_of_files(ids: BatchedTable, batch_id: int, files: list[Row]) -> DataFrame:
    """All ids seen up to a batch in ``files`` (bucket, source_file); other buckets are not opened."""
    names = [row["source_file"] for row in files]
    of_files = F.col("source_file").isin([name for name in names if name is not None])
    if None in names:
        of_files = of_files | F.col("source_file").isNull()
    buckets = sorted({row["bucket"] for row in files})
    return ids.read([path for _, path in ids.parts(batch_id)]).filter(F.col("bucket").isin(buckets) & of_files)


def known_events_stream(
    events: DataFrame,
    profiles: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the known-customer event stream; returns the ``StreamingQuery``.

    ``profiles`` is a static table read when the stream starts (a stream-static
    semi join).  Each batch stores its kept events and their partial aggregates;
    ``read_kept``, ``read_behavior`` and ``read_promotions`` read them.
    """
    return _start(events, _known_batch(profiles, target), checkpoint, available_now)


def _known_batch(profiles: DataFrame, target: str):
    events, partials = _events(profiles.sparkSession, target), _partials(profiles.sparkSession, target)
    filter_before_joins(profiles.sparkSession, profiles.count())

    def keep(batch: DataFrame, batch_id: int) -> None:
        added = events.add(batch_id, E.known_customer_events(batch, profiles))
        partials.add(batch_id, E.behavior_partials(events.read([added])))

    return keep


def export_files_stream(events: DataFrame, profiles: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Start one stream that feeds site traffic (``target/traffic``), known customers
    (``target/known``) and the number of events of every file; returns the ``StreamingQuery``.
    A batch is read once for all three."""
    traffic, known = _traffic_batch(events.sparkSession, f"{target}/traffic"), _known_batch(profiles, f"{target}/known")
    files = _files(events.sparkSession, target)

    def process(batch: DataFrame, batch_id: int) -> None:
        # A task reads whole export files, however large.  What is kept of them for the three is dealt
        # into even parts, without the event parameters that nobody reads.
        batch = E.with_session_parameter_only(batch).hint("rebalance", "event_timestamp").persist()
        try:
            files.add(batch_id, batch.groupBy("source_file").agg(F.count(F.lit(1)).alias("events")))
            traffic(batch, batch_id)
            known(batch, batch_id)
        finally:
            batch.unpersist()

    return _start(events, process, checkpoint, available_now)


def read_file_accounts(spark: SparkSession, target: str) -> DataFrame:
    """Per export file: its events, those of known customers, and its traffic rows with their sums."""
    traffic = read_traffic(spark, f"{target}/traffic").groupBy("source_file").agg(
        F.count(F.lit(1)).alias("traffic_rows"), *[F.sum(c).alias(c) for c in ("sessions", "cart_sessions", "purchasing_sessions")]
    )
    known = read_kept(spark, f"{target}/known").groupBy("source_file").agg(F.count(F.lit(1)).alias("known_events"))
    files = _files(spark, target)
    accounts = files.merge(files.read())
    return accounts.join(known, "source_file", "left").join(traffic, "source_file", "left").select(
        "source_file", "events", F.coalesce("known_events", F.lit(0)).cast("bigint").alias("known_events"),
        "traffic_rows", "sessions", "cart_sessions", "purchasing_sessions",
    )


def read_kept(spark: SparkSession, target: str) -> DataFrame:
    """The kept events; none as long as no known customer has appeared."""
    return _events(spark, target).read().select(*E.FLAT_EVENT_COLUMNS)


def _read_partials(spark: SparkSession, target: str) -> DataFrame:
    return E.merge_partials(_partials(spark, target).read())


def read_behavior(spark: SparkSession, target: str) -> DataFrame:
    """One behaviour row per known customer seen so far."""
    return E.behavior_from_partials(_read_partials(spark, target))


def read_promotions(spark: SparkSession, target: str) -> DataFrame:
    """Promotion engagement of known customers so far."""
    return E.promotions_from_partials(_read_partials(spark, target))


def read_traffic(spark: SparkSession, target: str) -> DataFrame:
    """The traffic counts of every file so far."""
    return _newest_counts(_counts(spark, target).read()).select(*E.TRAFFIC_COLUMNS)
