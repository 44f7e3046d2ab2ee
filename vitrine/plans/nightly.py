"""The scheduled refresh: extraction, both clickstream loads, the model build.

Stages run in dependency order: API entities are landed first (profiles before
the behaviour load, which filters by them), then the two clickstream loads, then
the build with its data tests.  An exception stops the run; later stages do not
run and so publish nothing.  Every stage is restart-safe, so rerunning after a
failure resumes where the state says it stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators.snapshots import SnapshotStore
from vitrine.operators.staging import DEFAULT_AS_OF
from vitrine.plans.extract_load import ENTITY_TABLES, api_extract_load, current_snapshots
from vitrine.plans.ga4_loads import BehaviorLoad, SiteTrafficLoad
from vitrine.plans.models import ShopModels
from vitrine.plans.star_schema import BuildResult, build_star_schema
from vitrine.sources.tables import read_table


def models_from_state(
    store: SnapshotStore, behavior: DataFrame, traffic: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> ShopModels:
    snap = current_snapshots(store)
    return ShopModels(
        orders=snap["orders"],
        products=snap["products"],
        categories=snap["categories"],
        promotions=snap["promotions"],
        affiliates=snap["affiliates"],
        profiles=snap["profiles"],
        behavior=behavior,
        traffic=traffic,
        as_of=as_of,
    )


def nightly_data_run(
    spark: SparkSession,
    landed_folder: str,
    state_root: str,
    events: DataFrame | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
) -> BuildResult:
    """Run every stage over the landed inputs in ``landed_folder``; state lives in
    ``state_root``.  ``events`` overrides the clickstream source (daily files)."""
    store = SnapshotStore(spark, f"{state_root}/warehouse")
    batches = {entity: read_table(spark, landed_folder, table) for entity, table in ENTITY_TABLES.items()}
    api_extract_load(spark, store, batches)
    profiles = current_snapshots(store)["profiles"]
    events = read_table(spark, landed_folder, "ga4_events") if events is None else events
    behavior = BehaviorLoad(spark, f"{state_root}/ga4_behavior")
    behavior.run(events, profiles)
    traffic = SiteTrafficLoad(spark, f"{state_root}/ga4_traffic")
    traffic.run(events)
    models = models_from_state(store, behavior.behavior(), traffic.rows(), as_of)
    return build_star_schema(spark, models, store)
