"""Build the star schema: staging views, mart tables, data tests, publication.

A build writes each mart once, sorted by its keys, into a fresh build folder,
evaluates every declared data test over the written marts and the staging views,
writes the quality report next to them, and publishes the build by one line in the
store's log only when the report is clean.  A failed or dirty build therefore never
replaces the published marts, and readers never see marts of two builds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators.quality import DEFAULT_RULES, is_clean, not_null_columns, quality_report
from vitrine.operators.snapshots import SnapshotStore
from vitrine.plans.models import MART_TABLES, STAGING_VIEWS, ShopModels


# Name of the published builds in the store's log.
MARTS = "marts"


class BuildResult:
    def __init__(self, models: DataFrame, report: DataFrame, published: bool, folder: str):
        self.models = models
        self.report = report
        self.published = published
        self.folder = folder


def build_star_schema(spark: SparkSession, models: ShopModels, store: SnapshotStore, rules=DEFAULT_RULES) -> BuildResult:
    folder = f"{store.root}/builds/{uuid.uuid4().hex[:12]}"
    models.store_orders(f"{folder}/_orders")
    # Staging is stored once in the build folder and published as views over it,
    # so no mart recomputes staging from the raw snapshots.
    staged = {name: f"{folder}/_staging/{name}" for name in STAGING_VIEWS}
    built = models.materialize_all(staged | {name: f"{folder}/{name}" for name in MART_TABLES}, not_null_columns(rules))
    for name in STAGING_VIEWS:
        built[name].createOrReplaceTempView(name)
    report = quality_report(built, rules, models.null_counts)
    report_path = f"{folder}/_quality_report"
    report.coalesce(1).write.mode("errorifexists").parquet(report_path)
    report = spark.read.parquet(report_path)
    clean = is_clean(report)
    kinds = {**{n: "view" for n in STAGING_VIEWS}, **{n: "table" for n in MART_TABLES}}
    counts = [(name, kind, models.row_counts[name]) for name, kind in kinds.items()]
    if clean:
        store.log_version(MARTS, folder, None, sum(n for name, _, n in counts if name in MART_TABLES))
    rows = spark.createDataFrame(counts, "model string, kind string, row_count bigint")
    return BuildResult(rows, report, clean, folder)


def published_marts(store: SnapshotStore) -> dict[str, DataFrame] | None:
    """The marts of the build published last, by name; None if there is none."""
    head = store.head(MARTS)
    return None if head is None else {name: store.spark.read.parquet(f"{head['path']}/{name}") for name in MART_TABLES}
