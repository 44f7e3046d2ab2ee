"""Land the six shop-API entities as raw snapshots.

Keyed entities (orders, products, categories, promotions, affiliates) are
upserted in load order into versioned snapshots; customer profiles have no key
and are appended, each load in a folder of its own; the order stream's bookmark (latest
creation time seen) is recorded alongside.  Rerunning with the same input is a
no-op, and a stopped run publishes nothing partial (see ``SnapshotStore``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.snapshots import SnapshotStore, append_load, order_bookmark, upsert_snapshot
from vitrine.sources.schemas import ENTITY_KEYS

ENTITIES = ("orders", "products", "categories", "promotions", "affiliates", "profiles")
# Landed table of each entity.
ENTITY_TABLES = {**{e: t for e, (t, _) in ENTITY_KEYS.items()}, "profiles": "customer_profiles"}


def api_extract_load(spark: SparkSession, store: SnapshotStore, batches: Mapping[str, DataFrame]) -> DataFrame:
    """Apply landed batches (entity -> records) and report per entity:
    records read, rows in the snapshot after the load, greatest load_id read."""
    report = []
    for entity in ENTITIES:
        batch = batches[entity]
        stats = batch.agg(F.count(F.lit(1)).alias("n"), F.max("load_id").alias("m")).first()
        if entity == "profiles":
            append_load(store, "raw_profiles", batch)
        else:
            _, key = ENTITY_KEYS[entity]
            upsert_snapshot(store, f"raw_{entity}", batch, key)
            if entity == "orders":
                bookmark = order_bookmark(batch)
                store.publish("orders_bookmark", bookmark, max_load_id=stats["m"])
        head = store.head(f"raw_{entity}")
        report.append((entity, stats["n"], head["row_count"] if head else 0, stats["m"]))
    return spark.createDataFrame(report, "entity string, records_read bigint, snapshot_rows bigint, max_load_id bigint")


def current_snapshots(store: SnapshotStore) -> dict[str, DataFrame]:
    """The current raw snapshots and landed profiles from a store."""
    out = {entity: store.current(f"raw_{entity}") for entity in ENTITIES}
    missing = [k for k, v in out.items() if v is None]
    if missing:
        raise RuntimeError(f"entities never loaded: {missing}")
    return out
