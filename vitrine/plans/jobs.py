"""Ready-to-run jobs over a folder of landed tables.

Each function takes a session and the folder holding the landed Parquet tables
and returns the lazy result DataFrame; parameters keep the dashboard's defaults
(June 2026, ``as_of`` 2026-07-01) and can be overridden by keyword.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.casting import lenient_cast as _lenient_cast
from vitrine.functions.timeparse import utc_date
from vitrine.operators import assortment as A
from vitrine.operators import campaigns as C
from vitrine.operators import clickstream as E
from vitrine.operators import customer_history as H
from vitrine.operators import metrics as K
from vitrine.operators import orders as O
from vitrine.operators import quality as Q
from vitrine.operators import staging as S
from vitrine.operators.snapshots import order_bookmark
from vitrine.plans.models import MART_TABLES, STAGING_VIEWS, ShopModels
from vitrine.session import new_run_dir, tune
from vitrine.sources.tables import read_table

START, END, AS_OF = K.DEFAULT_START, K.DEFAULT_END, S.DEFAULT_AS_OF


def _models(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> ShopModels:
    tune(spark)
    return ShopModels.from_folder(spark, folder, as_of)


def _known_events(spark, folder) -> DataFrame:
    tune(spark)
    return E.known_customer_events(read_table(spark, folder, "ga4_events"), read_table(spark, folder, "customer_profiles"))


def _events(spark, folder) -> DataFrame:
    tune(spark)
    return read_table(spark, folder, "ga4_events")


# ------------------------------------------------------------ clickstream

def known_customer_events(spark: SparkSession, folder: str) -> DataFrame:
    return _known_events(spark, folder)


def ga4_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    return E.user_activity(_known_events(spark, folder))


def ga4_top_location(spark: SparkSession, folder: str) -> DataFrame:
    return E.top_location(_known_events(spark, folder))


def ga4_top_device(spark: SparkSession, folder: str) -> DataFrame:
    return E.top_device(_known_events(spark, folder))


def ga4_viewed_items(spark: SparkSession, folder: str) -> DataFrame:
    return E.viewed_items(_known_events(spark, folder))


def ga4_top_viewed_category(spark: SparkSession, folder: str) -> DataFrame:
    return E.top_viewed_category(E.viewed_items(_known_events(spark, folder)))


def ga4_top_viewed_brand(spark: SparkSession, folder: str) -> DataFrame:
    return E.top_viewed_brand(E.viewed_items(_known_events(spark, folder)))


def ga4_customer_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return E.customer_behavior(_known_events(spark, folder))


def ga4_promotion_engagement(spark: SparkSession, folder: str) -> DataFrame:
    return E.promotion_engagement(_known_events(spark, folder))


def ga4_session_ids(spark: SparkSession, folder: str) -> DataFrame:
    return E.with_session_id(_events(spark, folder))


def ga4_site_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return E.site_traffic(_events(spark, folder))


def site_traffic_approx(spark: SparkSession, folder: str) -> DataFrame:
    return E.site_traffic_approx(_events(spark, folder))


def ga4_load_totals(spark: SparkSession, folder: str) -> DataFrame:
    events = _events(spark, folder)
    profiles = read_table(spark, folder, "customer_profiles")
    known = E.known_customer_events(events, profiles)
    partials = E.behavior_partials(known).checkpoint()  # both rollups of known customers follow from it
    return E.load_totals(E.site_traffic(events), E.behavior_from_partials(partials), E.promotions_from_partials(partials), profiles)


# ------------------------------------------------------------ snapshots and staging

def orders_bookmark(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return order_bookmark(read_table(spark, folder, "shop_orders"))


def lenient_cast(spark: SparkSession, folder: str, types=None) -> DataFrame:
    tune(spark)
    types = types or {"creationdate": "timestamp", "authorizeddate": "timestamp", "refundedat": "timestamp"}
    return _lenient_cast(read_table(spark, folder, "shop_orders"), types)


def dedupe_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).profiles_deduped


def resolve_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return S.resolve_contacts(_models(spark, folder).profiles_deduped)


def stg_categories(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_categories


def stg_promotions(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_promotions


def stg_affiliates(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_affiliates


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_products


def stg_profiles(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _models(spark, folder, as_of).stg_profiles


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_orders


def stg_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_order_items


def stg_refunds(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_refunds


def stg_customer_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_customer_behavior


def stg_site_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_site_traffic


# ------------------------------------------------------------ marts

def dim_categories(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).dim_categories


def dim_brands(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).dim_brands


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).dim_products


def dim_promotions(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).dim_promotions


def dim_affiliates(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).dim_affiliates


def dim_channel(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).dim_channel


def dim_order_status(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).dim_order_status


def dim_payment_methods(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).dim_payment_methods


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).dim_date


def customer_order_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).customer_order_stats


def customer_refund_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).customer_refund_stats


def favorite_category(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).favorite_category


def favorite_brand(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).favorite_brand


def dim_customers(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _models(spark, folder, as_of).dim_customers


def dim_customers_history(
    spark: SparkSession, folder: str, first: dt.date = dt.date(2024, 7, 1), last: dt.date = dt.date(2026, 6, 30)
) -> DataFrame:
    """The customer view as it stood at each month end from ``first`` to ``last``."""
    tune(spark)
    tables = ("customer_profiles", "shop_orders", "ga4_events", "extraction_runs")
    return H.dim_customers_history(*(read_table(spark, folder, t) for t in tables), first, last)


def activation_customer_profile(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The customer-360 measures dashboards use, with the supplied segment label."""
    customers = _models(spark, folder, as_of).dim_customers
    segments = read_table(spark, folder, "customer_segments").select("customer_id", "segment_label")
    return customers.join(segments, "customer_id", "left").select(
        "customer_id", "segment_label", "total_orders", "recency_days", "net_revenue"
    )


def fct_customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).fct_customer_orders


def fct_order_line(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).fct_order_line


def fct_site_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).fct_site_traffic


# ------------------------------------------------------------ dashboard metrics

def gmv_monthly(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    return K.gmv_monthly(_models(spark, folder).fct_order_line, start, end)


def gmv_monthly_sliced(spark: SparkSession, folder: str, start=START, end=END, categories=None, regions=None, channels=None) -> DataFrame:
    lines = _models(spark, folder).fct_order_line
    return K.gmv_monthly_sliced(lines, _located_customers(spark, folder), start, end, categories, regions, channels)


def _located_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with a clickstream location; nothing else of their behaviour is computed."""
    profiles = _models(spark, folder).stg_profiles.filter("user_pseudo_id != ''").select("customer_id", "user_pseudo_id")
    return profiles.join(E.top_location(_known_events(spark, folder)), "user_pseudo_id")


def net_revenue_monthly(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    m = _models(spark, folder)
    return K.net_revenue_monthly(m.fct_order_line, m.orders, m.fct_customer_orders, start, end)


def average_ltv(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return K.average_ltv(_models(spark, folder, as_of).dim_customers)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return K.monthly_revenue(_models(spark, folder).fct_order_line)


def repurchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    return K.repurchase_rate(_models(spark, folder).fct_customer_orders)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return K.cohort_retention(m.fct_customer_orders, read_table(spark, folder, "customer_segments"))


def average_ticket(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    return K.average_ticket(_models(spark, folder).fct_order_line, start, end)


def conversion_rate_monthly(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    return K.conversion_rate_monthly(_models(spark, folder).fct_site_traffic, start, end)


def cancellation_rate(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    return K.cancellation_rate(_models(spark, folder).fct_order_line, start, end)


def never_purchased(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return K.never_purchased(_models(spark, folder, as_of).dim_customers)


def average_recency(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return K.average_recency(_models(spark, folder, as_of).dim_customers)


def order_count_monthly(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    return K.order_count_monthly(_models(spark, folder).fct_order_line, start, end)


def active_customers_monthly(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    return K.active_customers_monthly(_models(spark, folder).fct_order_line, start, end)


def sales_funnel(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    return K.sales_funnel(_models(spark, folder).fct_site_traffic, start, end)


def _stored_customers(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    """What customers are worth, checkpointed once for metrics that read it in several passes."""
    customers = _models(spark, folder, as_of).dim_customers
    return customers.select("customer_id", "total_orders", "recency_days", "net_revenue").checkpoint()


def revenue_boxplot(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return K.revenue_boxplot(_stored_customers(spark, folder, as_of))


def revenue_boxplot_approx(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return K.revenue_boxplot_approx(_stored_customers(spark, folder, as_of))


def traffic_sankey(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    return K.traffic_sankey(_models(spark, folder).fct_site_traffic, start, end)


def revenue_by_region(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return K.revenue_by_region(_models(spark, folder, as_of).fct_order_line, _located_customers(spark, folder))


def affiliate_detail(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    m = _models(spark, folder)
    return K.affiliate_detail(m.dim_affiliates, m.fct_customer_orders, start, end)


def orders_in_status_monthly(spark: SparkSession, folder: str, start=START, end=END, statuses=K.TRACKED_STATUSES) -> DataFrame:
    return K.orders_in_status_monthly(_models(spark, folder).fct_customer_orders, start, end, statuses)


def skus_sold_monthly(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    return K.skus_sold_monthly(_models(spark, folder).fct_order_line, start, end)


def orders_by_weekday(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    return K.orders_by_weekday(_models(spark, folder).fct_customer_orders, start, end)


def opt_in_rates(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return K.opt_in_rates(_models(spark, folder, as_of).dim_customers)


def oldest_open_orders(spark: SparkSession, folder: str, start=START, end=END, n: int = 5) -> DataFrame:
    return K.oldest_open_orders(_models(spark, folder).fct_customer_orders, start, end, n)


def top_brands(spark: SparkSession, folder: str, start=START, end=END, n: int = 10) -> DataFrame:
    return K.top_brands(_models(spark, folder).fct_order_line, start, end, n)


def top_categories(spark: SparkSession, folder: str, start=START, end=END, n: int = 10) -> DataFrame:
    return K.top_categories(_models(spark, folder).fct_order_line, start, end, n)


def top_affiliates(spark: SparkSession, folder: str, start=START, end=END, n: int = 5) -> DataFrame:
    m = _models(spark, folder)
    return K.top_affiliates(m.fct_order_line, m.dim_affiliates, start, end, n)


def revenue_trend_window(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    tune(spark)
    return K.revenue_trend_window(read_table(spark, folder, "revenue_trend"), days)


def order_volume_trend_window(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    tune(spark)
    return K.order_volume_trend_window(read_table(spark, folder, "order_volume_trend"), days)


# ------------------------------------------------------------ carts, campaigns and baskets

def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    return C.abandoned_carts(_events(spark, folder), _models(spark, folder).stg_profiles)


def campaign_attribution(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    timed = _events(spark, folder).filter(F.col("event_timestamp").isNotNull())
    known = E.known_customer_events(timed, read_table(spark, folder, "customer_profiles"))
    return C.campaign_attribution(m.fct_customer_orders, m.stg_profiles, known)


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return O.order_status_history(read_table(spark, folder, "shop_orders"), read_table(spark, folder, "extraction_runs"))


def product_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return O.product_affinity(O.baskets(_models(spark, folder).stg_order_items).checkpoint())


def next_campaign(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2026, 4, 1)) -> DataFrame:
    from vitrine.operators.propensity import next_campaign as predict

    m = _models(spark, folder)
    return predict(m.stg_profiles, m.dim_promotions, m.stg_orders, _known_events(spark, folder), as_of)


# ------------------------------------------------------------ assortment

def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return A.product_performance(m.dim_products, m.stg_order_items, _events(spark, folder))


def order_price_audit(spark: SparkSession, folder: str) -> DataFrame:
    periods = A.price_periods(read_table(spark, folder, "products"), read_table(spark, folder, "extraction_runs"))
    return A.order_price_audit(_models(spark, folder).stg_order_items, periods)


def personal_storefront(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    m = _models(spark, folder)
    interests = A.customer_interests(m.profiles_deduped, m.stg_order_items, _known_events(spark, folder)).checkpoint()
    skus = m.dim_products.select("sku_id").filter("sku_id <> ''").distinct().checkpoint()
    customers = m.profiles_deduped.select(F.col("identity_cdpid").alias("customer_id"))
    return A.personal_storefront(customers, interests, skus, size)


# ------------------------------------------------------------ data tests

def not_null_violations(spark: SparkSession, folder: str, model: str = "fct_customer_orders", column: str = "order_date") -> DataFrame:
    return Q.not_null_violations(_models(spark, folder).model(model), column)


def unique_violations(spark: SparkSession, folder: str, model: str = "dim_products", column: str = "sku_id") -> DataFrame:
    return Q.unique_violations(_models(spark, folder).model(model), column)


def relationship_violations(
    spark: SparkSession,
    folder: str,
    child: str = "fct_customer_orders",
    column: str = "customer_id",
    parent: str = "dim_customers",
    parent_column: str = "customer_id",
) -> DataFrame:
    m = _models(spark, folder)
    return Q.relationship_violations(m.model(child), column, m.model(parent), parent_column)


def quality_report(spark: SparkSession, folder: str, rules=None) -> DataFrame:
    """Failure counts of the declared data tests over freshly built models.

    Every model is written once to a run folder and the rules read the written
    tables, so no rule recomputes the model graph from the raw inputs.
    """
    m = _models(spark, folder)
    run = new_run_dir(spark, "quality-report")
    m.store_orders(f"{run}/_orders")
    rules = Q.DEFAULT_RULES if rules is None else rules
    built = m.materialize_all({name: f"{run}/{name}" for name in STAGING_VIEWS + MART_TABLES}, Q.not_null_columns(rules))
    return Q.quality_report(built, rules, m.null_counts)


# ------------------------------------------------------------ loads, builds and streams
# These jobs write state to a fresh folder below the session's shared working
# folder (``spark.checkpoint.dir``) and return what they published.

def _snapshot_job(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    from vitrine.operators.snapshots import SnapshotStore, upsert_snapshot
    from vitrine.sources.schemas import ENTITY_KEYS

    tune(spark)
    table, key = ENTITY_KEYS[entity]
    store = SnapshotStore(spark, new_run_dir(spark, f"{entity}-snapshot"))
    return upsert_snapshot(store, f"raw_{entity}", read_table(spark, folder, table), key)


def orders_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return _snapshot_job(spark, folder, "orders")


def products_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return _snapshot_job(spark, folder, "products")


def categories_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return _snapshot_job(spark, folder, "categories")


def promotions_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return _snapshot_job(spark, folder, "promotions")


def affiliates_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return _snapshot_job(spark, folder, "affiliates")


def api_extract_load(spark: SparkSession, folder: str) -> DataFrame:
    from vitrine.operators.snapshots import SnapshotStore
    from vitrine.plans.extract_load import ENTITY_TABLES
    from vitrine.plans.extract_load import api_extract_load as run

    tune(spark)
    store = SnapshotStore(spark, new_run_dir(spark, "api-extract-load"))
    batches = {entity: read_table(spark, folder, table) for entity, table in ENTITY_TABLES.items()}
    return run(spark, store, batches)


def incremental_upserts(spark: SparkSession, folder: str, runs_at_once: int = 40) -> DataFrame:
    from vitrine.operators.snapshots import SnapshotStore
    from vitrine.plans.run_loads import incremental_upserts as run
    from vitrine.sources.schemas import ENTITY_KEYS

    tune(spark)
    store = SnapshotStore(spark, new_run_dir(spark, "incremental-upserts"))
    return run(spark, store, {entity: read_table(spark, folder, table) for entity, (table, _) in ENTITY_KEYS.items()}, runs_at_once)


def publish_with_retention(
    spark: SparkSession, folder: str, first=dt.date(2024, 7, 1), last=dt.date(2026, 6, 1), grace_days: int = 90
) -> DataFrame:
    """Publish the order fact as of each month end from the month of ``first`` to that of ``last``, and
    report which versions were removed when."""
    from vitrine.operators.marts import fct_customer_orders as order_fact
    from vitrine.operators.snapshots import latest_records
    from vitrine.plans.retention import RetainedTable

    tune(spark)
    orders, runs = read_table(spark, folder, "shop_orders"), read_table(spark, folder, "extraction_runs")
    versions = RetainedTable(spark, new_run_dir(spark, "order-fact"), grace_days)
    month = first.replace(day=1)
    while month <= last:
        following = (month + dt.timedelta(days=31)).replace(day=1)
        month_end = following - dt.timedelta(days=1)
        landed = orders.join(runs.filter(utc_date("finished_at") <= F.lit(month_end)), "load_id", "left_semi")
        versions.publish(order_fact(S.stg_orders(latest_records(landed, "orderid"))), month_end)
        month = following
    return versions.history().drop("path")


def customer_data_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the customers who refuse every way of contact."""
    from vitrine.operators.snapshots import SnapshotStore
    from vitrine.plans.erasure import ID_COLUMNS, customers_without_consent, erase_customers

    tune(spark)
    tables = {name: read_table(spark, folder, name) for name in ID_COLUMNS}
    store = SnapshotStore(spark, new_run_dir(spark, "erasure"))
    return erase_customers(spark, store, tables, customers_without_consent(tables["customer_profiles"]))


def ga4_files_after_watermark(spark: SparkSession, folder: str, watermark: str | None = "20260101") -> DataFrame:
    from vitrine.sources.ga4_files import files_after_watermark

    return files_after_watermark(_events(spark, folder), watermark)


def ga4_site_traffic_load(spark: SparkSession, folder: str, max_days: int | None = None) -> DataFrame:
    from vitrine.plans.ga4_loads import SiteTrafficLoad

    events = _events(spark, folder)
    return SiteTrafficLoad(spark, new_run_dir(spark, "ga4-site-traffic")).run(events, max_days=max_days)


def ga4_bounded_backfill(spark: SparkSession, folder: str, max_days: int = 30) -> DataFrame:
    return ga4_site_traffic_load(spark, folder, max_days=max_days)


def ga4_behavior_load(spark: SparkSession, folder: str, max_days: int | None = None) -> DataFrame:
    from vitrine.plans.ga4_loads import BehaviorLoad

    events = _events(spark, folder)
    profiles = read_table(spark, folder, "customer_profiles")
    return BehaviorLoad(spark, new_run_dir(spark, "ga4-behavior")).run(events, profiles, max_days=max_days)


def ga4_force_reload(spark: SparkSession, folder: str, prior_days: int = 30) -> DataFrame:
    """A bounded first load, then a forced reload over every file."""
    from vitrine.plans.ga4_loads import BehaviorLoad

    events = _events(spark, folder)
    profiles = read_table(spark, folder, "customer_profiles")
    load = BehaviorLoad(spark, new_run_dir(spark, "ga4-behavior"))
    load.run(events, profiles, max_days=prior_days)
    return load.run(events, profiles, force_reload=True)


def build_star_schema(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    from vitrine.operators.snapshots import SnapshotStore
    from vitrine.plans.star_schema import build_star_schema as build

    models = _models(spark, folder, as_of)
    store = SnapshotStore(spark, new_run_dir(spark, "star-schema"))
    return build(spark, models, store).models


def nightly_data_run(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    from vitrine.plans.nightly import nightly_data_run as run

    tune(spark)
    return run(spark, folder, new_run_dir(spark, "nightly"), as_of=as_of).report


def dashboard_refresh(
    spark: SparkSession, folder: str, start=START, end=END, as_of: dt.date = AS_OF, warehouse: str | None = None
) -> DataFrame:
    """All dashboard cards over the marts published in ``warehouse``; without a published build, over
    marts built from the landed tables for this refresh."""
    from vitrine.operators.snapshots import SnapshotStore
    from vitrine.plans.dashboard import as_rows, dashboard_cards, materialize
    from vitrine.plans.star_schema import published_marts

    models = _models(spark, folder, as_of)
    marts = published_marts(SnapshotStore(spark, warehouse)) if warehouse else None
    if marts is None:
        marts = materialize(spark, models, new_run_dir(spark, "dashboard"))
    cards = dashboard_cards(
        marts,
        models.orders,
        read_table(spark, folder, "customer_segments"),
        read_table(spark, folder, "revenue_trend"),
        read_table(spark, folder, "order_volume_trend"),
        start,
        end,
    )
    return as_rows(cards)


def _event_stream(spark: SparkSession, folder: str) -> DataFrame:
    from vitrine.sources.schemas import GA4_EVENTS

    # Batches are limited by size, to 16 GB: each has a fixed cost, which many small files would multiply,
    # and counts the export files in it anew from all their ids so far.
    stream = spark.readStream.schema(GA4_EVENTS).option("maxBytesPerTrigger", 1 << 34)
    name = "ga4_events.parquet"
    first = read_table(spark, folder, "ga4_events").select("_metadata.file_name").first()
    if first is None or first[0] == name:
        # A stream reads folders only, so a table in a single file is picked out of its folder.
        return stream.option("pathGlobFilter", name).parquet(folder)
    return stream.parquet(f"{folder.rstrip('/')}/{name}")


def ga4_site_traffic_stream(spark: SparkSession, folder: str) -> DataFrame:
    from vitrine.streaming.ga4_streams import read_traffic, site_traffic_stream

    tune(spark)
    run = new_run_dir(spark, "ga4-traffic-stream")
    site_traffic_stream(_event_stream(spark, folder), f"{run}/traffic", f"{run}/_checkpoint").awaitTermination()
    return read_traffic(spark, f"{run}/traffic")


def ga4_known_events_stream(spark: SparkSession, folder: str) -> DataFrame:
    from vitrine.streaming.ga4_streams import known_events_stream, read_kept

    tune(spark)
    run = new_run_dir(spark, "ga4-known-stream")
    profiles = read_table(spark, folder, "customer_profiles")
    known_events_stream(_event_stream(spark, folder), profiles, run, f"{run}/_checkpoint").awaitTermination()
    return read_kept(spark, run)


def customer_segment_assignment(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    from vitrine.operators.segments import rfm_segments

    scored_at = dt.datetime(as_of.year, as_of.month, as_of.day)
    return rfm_segments(_stored_customers(spark, folder, as_of), scored_at)


def revenue_forecast(spark: SparkSession, folder: str, horizon: int = 90) -> DataFrame:
    from vitrine.operators.forecast import revenue_forecast as forecast

    return forecast(_models(spark, folder).fct_customer_orders, horizon)
