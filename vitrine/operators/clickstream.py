"""Clickstream operators: known-customer events, per-user behaviour and site traffic.

Two families:

* Known-customer rollups.  Events whose cookie (``user_pseudo_id``) belongs to a
  customer profile are kept, flattened to ten fields and summarised per cookie:
  activity counts, the most frequent location, device, viewed category and brand,
  and promotion engagement per campaign slug.
* Site traffic over all visitors.  Per export file, day, platform and medium:
  distinct sessions, cart sessions, purchasing sessions and visitors.

Skew: one crawler cookie may carry a large share of all rows.  Every per-user
rollup starts with a partial (map-side) aggregation on (user, value), so a hot
cookie is collapsed per task before the shuffle; the known-id filter is a semi
join that adaptive execution can split when one cookie dominates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.functions.ranking import top_by_weight
from vitrine.functions.timeparse import micros_to_utc_seconds

ITEM_EVENTS = ("view_item", "select_item")
PROMOTION_EVENTS = ("view_promotion", "select_promotion")
# Traffic-source names that are not campaign slugs.
NON_CAMPAIGN_SOURCES = ("", "(direct)", "(email)", "(organic)", "(referral)", "(none)")

FLAT_EVENT_COLUMNS = [
    "user_pseudo_id",
    "event_date",
    "event_datetime",
    "event_name",
    "geo_country",
    "geo_region",
    "geo_city",
    "device_category",
    "traffic_source_name",
    "items",
    "source_file",
]


def profile_ids(profiles: DataFrame) -> DataFrame:
    """The non-empty cookie id of every landed profile version."""
    ids = profiles.select(F.col("identity_userpseudoid").alias("user_pseudo_id"))
    return ids.filter(F.col("user_pseudo_id").isNotNull() & (F.col("user_pseudo_id") != ""))


def known_ids(profiles: DataFrame) -> DataFrame:
    """Distinct non-empty cookie ids over every landed profile version."""
    return profile_ids(profiles).distinct()


def flatten_events(events: DataFrame) -> DataFrame:
    """Project events to the ten stored fields plus ``source_file``.

    Missing strings become ``''``, a missing item list ``[]`` and a missing
    timestamp the epoch; times are UTC truncated to whole seconds.
    """
    empty_items = F.array().cast(events.schema["items"].dataType)

    def text(c):
        return F.coalesce(F.col(c), F.lit(""))

    return events.select(
        F.col("user_pseudo_id"),
        text("event_date").alias("event_date"),
        micros_to_utc_seconds(F.coalesce(F.col("event_timestamp"), F.lit(0))).alias("event_datetime"),
        text("event_name").alias("event_name"),
        text("geo.country").alias("geo_country"),
        text("geo.region").alias("geo_region"),
        text("geo.city").alias("geo_city"),
        text("device.category").alias("device_category"),
        text("traffic_source.name").alias("traffic_source_name"),
        F.coalesce(F.col("items"), empty_items).alias("items"),
        F.col("source_file"),
    )


def known_customer_events(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Events of known customers, flattened; repeated input rows stay repeated.

    The id set is not broadcast by force: it grows with the customer base, so the
    planner chooses broadcast or shuffle from its measured size.
    """
    # A semi join needs no distinct ids, and adaptive execution only splits a cookie with very
    # many events if both sides are shuffled for the join itself.
    kept = events.join(profile_ids(profiles), "user_pseudo_id", "left_semi")
    return flatten_events(kept)


def user_activity(ev: DataFrame) -> DataFrame:
    """Per cookie: event count, distinct active days, first and last event time."""
    return ev.groupBy("user_pseudo_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("event_date").alias("distinct_days_active"),
        F.min("event_datetime").alias("ga4_first_seen_at"),
        F.max("event_datetime").alias("ga4_last_seen_at"),
    )


def top_location(ev: DataFrame) -> DataFrame:
    """Per cookie, the most frequent (country, region, city) triple among located events."""
    located = ev.filter(F.col("geo_country") != "")
    return top_by_weight(
        located,
        ["user_pseudo_id"],
        ["geo_country", "geo_region", "geo_city"],
        out=["location_country", "location_region", "location_city"],
    )


def top_device(ev: DataFrame) -> DataFrame:
    """Per cookie, the most frequent non-empty device category."""
    return top_by_weight(
        ev.filter(F.col("device_category") != ""),
        ["user_pseudo_id"],
        ["device_category"],
        out=["preferred_device_category"],
    )


def viewed_items(ev: DataFrame) -> DataFrame:
    """One row per item of item-view and item-select events: category and brand."""
    views = ev.filter(F.col("event_name").isin(*ITEM_EVENTS))
    item = F.explode("items").alias("item")
    return views.select("user_pseudo_id", item).select(
        "user_pseudo_id",
        F.coalesce(F.col("item.item_category"), F.lit("")).alias("item_category"),
        F.coalesce(F.col("item.item_brand"), F.lit("")).alias("item_brand"),
    )


def top_viewed_category(items: DataFrame) -> DataFrame:
    """Per cookie, the non-empty item category with the most viewed item rows."""
    return top_by_weight(
        items.filter(F.col("item_category") != ""),
        ["user_pseudo_id"],
        ["item_category"],
        out=["viewed_top_category"],
    )


def top_viewed_brand(items: DataFrame) -> DataFrame:
    """Per cookie, the non-empty item brand with the most viewed item rows."""
    return top_by_weight(
        items.filter(F.col("item_brand") != ""),
        ["user_pseudo_id"],
        ["item_brand"],
        out=["viewed_top_brand"],
    )


BEHAVIOR_COLUMNS = [
    "user_pseudo_id",
    "total_events",
    "distinct_days_active",
    "ga4_first_seen_at",
    "ga4_last_seen_at",
    "location_country",
    "location_region",
    "location_city",
    "preferred_device_category",
    "viewed_top_category",
    "viewed_top_brand",
]


# Keys of the mergeable partial aggregates behind the behaviour rollups.
PARTIAL_KEYS = ["user_pseudo_id", "kind", "value"]
PARTIAL_SCHEMA = (
    "user_pseudo_id string, kind string, value array<string>, c bigint, views bigint, first timestamp, last timestamp"
)


def behavior_partials(ev: DataFrame, at: Sequence[str] = ()) -> DataFrame:
    """Partial aggregates of flattened events from which both rollups follow, in one scan.

    Every event is tagged with what it tells about its user: the day, and where present the
    location, the device, the categories and brands of viewed items and the campaign.  One row per
    (user, kind, value) holds the count, promotion views and first and last time, so partials of two
    batches merge by summing and taking min/max.  Their size follows the distinct values, not the
    events, and a hot cookie collapses per task before the shuffle.  ``at`` names further keys, here
    and below, such as the month of a history.
    """

    def told(kind: str, *values):
        return F.struct(F.lit(kind).alias("kind"), F.array(*values).alias("value"))

    def viewed(kind: str, field: str):
        is_view = F.col("event_name").isin(*ITEM_EVENTS)
        return F.transform(F.filter(F.col("items")[field], lambda v: is_view & (v != "")), lambda v: told(kind, v))

    of_event = F.array(
        told("day", F.col("event_date")),
        F.when(F.col("geo_country") != "", told("location", F.col("geo_country"), F.col("geo_region"), F.col("geo_city"))),
        F.when(F.col("device_category") != "", told("device", F.col("device_category"))),
        F.when(_of_campaign(), told("promotion", F.col("traffic_source_name"))),
    )
    told_by_event = F.concat(F.array_compact(of_event), viewed("category", "item_category"), viewed("brand", "item_brand"))
    tagged = ev.select(*at, "user_pseudo_id", "event_name", "event_datetime", F.inline(told_by_event))
    return tagged.groupBy(*at, *PARTIAL_KEYS).agg(
        F.count(F.lit(1)).alias("c"),
        F.count_if(F.col("event_name") == "view_promotion").alias("views"),
        F.min("event_datetime").alias("first"),
        F.max("event_datetime").alias("last"),
    )


def merge_partials(parts: DataFrame, at: Sequence[str] = ()) -> DataFrame:
    """One set of partial aggregates from the rows of several (sums, minima, maxima)."""
    return parts.groupBy(*at, *PARTIAL_KEYS).agg(
        F.sum("c").alias("c"), F.sum("views").alias("views"), F.min("first").alias("first"), F.max("last").alias("last")
    )


def behavior_from_partials(partials: DataFrame, at: Sequence[str] = ()) -> DataFrame:
    """One behaviour row per cookie from merged partial aggregates; a missing signal is ''.

    The most frequent value of a kind wins, ties go to the smallest.  Grouping by the cookie alone
    lets the optimizer see that it is unique, and drop joins whose behaviour columns nobody reads.
    """

    def of(kind: str, column):
        return F.when(F.col("kind") == kind, column)

    def top(kind: str):
        return F.min(of(kind, F.struct((-F.col("c")).alias("order"), F.col("value"))))["value"].alias(f"_{kind}")

    per_user = partials.groupBy(*at, "user_pseudo_id").agg(
        F.sum(of("day", F.col("c"))).cast("bigint").alias("total_events"),
        F.count(of("day", F.col("c"))).alias("distinct_days_active"),
        F.min("first").alias("ga4_first_seen_at"),
        F.max("last").alias("ga4_last_seen_at"),
        *map(top, ("location", "device", "category", "brand")),
    )
    return per_user.select(*at, *BEHAVIOR_COLUMNS[:5], *_top_fields())


def _top_fields() -> list[Column]:
    """The last columns of the behaviour from the top value of each kind."""
    places = [("_location", 0), ("_location", 1), ("_location", 2), ("_device", 0), ("_category", 0), ("_brand", 0)]
    return [F.coalesce(F.col(c)[i], F.lit("")).alias(out) for (c, i), out in zip(places, BEHAVIOR_COLUMNS[5:])]


def behavior_over_time(partials: DataFrame, since: str) -> DataFrame:
    """The behaviour of each cookie after every change, from partial aggregates per value of ``since``.

    Running totals take the place of adding up the whole past for each point in time.  Counts only
    grow, so the greatest running count so far belongs to the value that leads now.
    """
    so_far = Window.partitionBy(*PARTIAL_KEYS).orderBy(since)
    running = partials.withColumns({"_total": F.sum("c").over(so_far), "_new": F.row_number().over(so_far) == 1})

    def of(kind: str, column):
        return F.when(F.col("kind") == kind, column)

    tops = ("location", "device", "category", "brand")
    changes = running.groupBy("user_pseudo_id", since).agg(
        F.coalesce(F.sum(of("day", F.col("c"))), F.lit(0)).alias("total_events"),
        F.count_if((F.col("kind") == "day") & F.col("_new")).alias("distinct_days_active"),
        F.min("first").alias("ga4_first_seen_at"),
        F.max("last").alias("ga4_last_seen_at"),
        *[F.min(of(kind, F.struct((-F.col("_total")).alias("order"), F.col("value")))).alias(f"_{kind}") for kind in tops],
    )
    so_far = Window.partitionBy("user_pseudo_id").orderBy(since)
    sums = {c: F.sum(c).over(so_far).cast("bigint") for c in BEHAVIOR_COLUMNS[1:3]}
    times = {"ga4_first_seen_at": F.min("ga4_first_seen_at").over(so_far), "ga4_last_seen_at": F.max("ga4_last_seen_at").over(so_far)}
    leading = {f"_{kind}": F.min(f"_{kind}").over(so_far)["value"] for kind in tops}
    return changes.withColumns(sums | times | leading).select(since, *BEHAVIOR_COLUMNS[:5], *_top_fields())


def promotions_from_partials(partials: DataFrame) -> DataFrame:
    """The rows of ``promotion_engagement`` from merged partial aggregates."""
    return partials.filter(F.col("kind") == "promotion").select(
        "user_pseudo_id",
        F.col("value")[0].alias("promotion_slug"),
        F.col("views").alias("view_count"),
        (F.col("c") - F.col("views")).alias("select_count"),
        F.col("first").alias("first_seen_at"),
        F.col("last").alias("last_seen_at"),
    )


def customer_behavior(ev: DataFrame) -> DataFrame:
    """One behaviour row per cookie; a missing signal is ``''`` (never NULL).

    Computed through the same partial aggregates the incremental load keeps, so
    batch and incremental results share one definition.
    """
    return behavior_from_partials(behavior_partials(ev))


def _of_campaign():
    return F.col("event_name").isin(*PROMOTION_EVENTS) & ~F.col("traffic_source_name").isin(*NON_CAMPAIGN_SOURCES)


def campaign_touches(ev: DataFrame) -> DataFrame:
    """Promotion views and selects that came with a campaign slug as ``traffic_source_name``."""
    return ev.filter(_of_campaign())


def promotion_engagement(ev: DataFrame) -> DataFrame:
    """Per (cookie, campaign slug): promotion views, selects, first and last exposure."""
    return campaign_touches(ev).groupBy("user_pseudo_id", F.col("traffic_source_name").alias("promotion_slug")).agg(
        F.count_if(F.col("event_name") == "view_promotion").alias("view_count"),
        F.count_if(F.col("event_name") == "select_promotion").alias("select_count"),
        F.min("event_datetime").alias("first_seen_at"),
        F.max("event_datetime").alias("last_seen_at"),
    )


def _session_parameters(params_col: str) -> Column:
    return F.filter(F.col(params_col), lambda p: p["key"] == "ga_session_id")


def session_id(params_col: str = "event_params"):
    """``int_value`` text of the first ``ga_session_id`` parameter, else NULL."""
    return F.get(_session_parameters(params_col), 0)["value"]["int_value"]


def with_session_parameter_only(events: DataFrame) -> DataFrame:
    """Events without all parameters but those that ``session_id`` reads."""
    return events.withColumn("event_params", _session_parameters("event_params"))


def with_session_id(events: DataFrame) -> DataFrame:
    """Every event with its session id; repeats kept."""
    return events.select(
        "source_file", "event_date", "event_timestamp", "event_name", "user_pseudo_id",
        session_id().alias("session_id"),
    )


TRAFFIC_COLUMNS = [
    "source_file",
    "event_date",
    "platform",
    "medium",
    "sessions",
    "cart_sessions",
    "purchasing_sessions",
    "visitors",
]


TRAFFIC_GROUP = TRAFFIC_COLUMNS[:4]
TRAFFIC_ID_SCHEMA = (
    "source_file string, event_date string, platform string, medium string, tag string, id string, "
    "carted boolean, purchased boolean"
)


def traffic_ids(events: DataFrame) -> DataFrame:
    """The distinct session ids (tag ``s``) and cookies (``v``) of each traffic group, and whether
    a cart or purchase event came with them."""
    tagged = events.select(
        "source_file",
        "event_date",
        "platform",
        F.col("traffic_source.medium").alias("medium"),
        F.inline(
            F.array(
                F.struct(F.lit("s").alias("tag"), session_id().alias("id")),
                F.struct(F.lit("v").alias("tag"), F.col("user_pseudo_id").alias("id")),
            )
        ),
        (F.col("event_name") == "add_to_cart").alias("carted"),
        (F.col("event_name") == "purchase").alias("purchased"),
    )
    return distinct_traffic_ids(tagged)


def distinct_traffic_ids(ids: DataFrame) -> DataFrame:
    return ids.groupBy(*TRAFFIC_GROUP, "tag", "id").agg(
        F.max("carted").alias("carted"), F.max("purchased").alias("purchased")
    )


def traffic_from_ids(ids: DataFrame) -> DataFrame:
    """Traffic counts per group from its distinct ids."""
    session = (F.col("tag") == "s") & F.col("id").isNotNull()
    return ids.groupBy(*TRAFFIC_GROUP).agg(
        F.count_if(session).alias("sessions"),
        F.count_if(session & F.col("carted")).alias("cart_sessions"),
        F.count_if(session & F.col("purchased")).alias("purchasing_sessions"),
        F.count_if((F.col("tag") == "v") & F.col("id").isNotNull()).alias("visitors"),
    )


def site_traffic(events: DataFrame) -> DataFrame:
    """Per (file, day, platform, medium): distinct sessions, cart and purchasing
    sessions and visitors, over all visitors.  NULL is a group value of its own.

    Sessions are distinct by id text alone, so two users sharing an id are one
    session, and a purchase needs no cart event.  The four exact distinct counts
    come from one scan: each event is tagged twice, once by its session id and
    once by its cookie, reduced to distinct (group, tag, id) rows with map-side
    partial aggregation (a hot cookie collapses per task), then counted per group.
    Grouping treats NULL keys as equal, so no join is needed.
    """
    return traffic_from_ids(traffic_ids(events))


def load_totals(traffic: DataFrame, behavior: DataFrame, promotion: DataFrame, profiles: DataFrame) -> DataFrame:
    """Post-load audit: row counts and summed session counts of the rollups."""
    t = traffic.agg(
        F.count(F.lit(1)).alias("traffic_rows"),
        F.coalesce(F.sum("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce(F.sum("cart_sessions"), F.lit(0)).cast("bigint").alias("cart_sessions"),
        F.coalesce(F.sum("purchasing_sessions"), F.lit(0)).cast("bigint").alias("purchasing_sessions"),
    )
    b = behavior.agg(F.count(F.lit(1)).alias("behavior_rows"))
    p = promotion.agg(F.count(F.lit(1)).alias("promotion_rows"))
    k = known_ids(profiles).agg(F.count(F.lit(1)).alias("known_ids"))
    return t.crossJoin(b).crossJoin(p).crossJoin(k)


def site_traffic_approx(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate daily sessions and visitors per platform and medium, all files.

    HyperLogLog++ sketches (``approx_count_distinct``) are mergeable and of fixed
    size per group, so this scales to any clickstream and also runs as a streaming
    aggregate.  ``rsd=0.02`` (4,096 registers per group) puts about 95% of
    estimates within 3.2% and practically all within 10%; a smaller ``rsd``
    quadruples the sketch per halving.
    """
    return events.groupBy(
        "event_date", "platform", F.col("traffic_source.medium").alias("medium")
    ).agg(
        F.approx_count_distinct(session_id(), rsd).alias("approx_sessions"),
        F.approx_count_distinct("user_pseudo_id", rsd).alias("approx_visitors"),
    )
