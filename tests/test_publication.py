"""Builds are published whole and only when clean; a failed stage publishes nothing."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from vitrine.operators.quality import Rule
from vitrine.operators.snapshots import SnapshotStore
from vitrine.plans import jobs, nightly
from vitrine.plans.models import MART_TABLES, ShopModels
from vitrine.plans.star_schema import build_star_schema, published_marts
from vitrine.session import new_run_dir


def test_only_clean_builds_are_published_and_the_dashboard_reads_them(spark):
    folder = data_dir("sf0.001")
    store = SnapshotStore(spark, new_run_dir(spark, "test-publication"))
    clean, dirty = [Rule("dim_date", "order_date", "not_null")], [Rule("dim_customers", "gender", "unique")]
    assert not build_star_schema(spark, ShopModels.from_folder(spark, folder), store, dirty).published
    assert published_marts(store) is None
    build = build_star_schema(spark, ShopModels.from_folder(spark, folder), store, clean)
    assert build.published and set(published_marts(store)) == set(MART_TABLES)
    build_star_schema(spark, ShopModels.from_folder(spark, folder), store, dirty)
    assert store.head("marts")["path"] == build.folder
    cards = jobs.dashboard_refresh(spark, folder, warehouse=store.root).filter("card = 'never_purchased'").first()
    customers = published_marts(store)["dim_customers"]
    assert cards["row"] == '{"customers":%d}' % customers.filter("total_orders = 0").count()


def test_a_failed_stage_stops_the_nightly_run(spark, monkeypatch):
    class Broken:
        def __init__(self, *args):
            pass

        def run(self, *args):
            raise RuntimeError("no traffic")

    monkeypatch.setattr(nightly, "SiteTrafficLoad", Broken)
    state = new_run_dir(spark, "test-nightly")
    with pytest.raises(RuntimeError, match="no traffic"):
        nightly.nightly_data_run(spark, data_dir("sf0.001"), state)
    assert published_marts(SnapshotStore(spark, f"{state}/warehouse")) is None
