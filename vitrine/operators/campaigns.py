"""What happened before a purchase: abandoned carts and the campaigns that led to orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.functions.timeparse import micros_to_utc_seconds, utc_date
from vitrine.operators.clickstream import campaign_touches, session_id
from vitrine.operators.metrics import CANCELLED


def _with_cookie(profiles: DataFrame) -> DataFrame:
    return profiles.filter(F.col("user_pseudo_id") != "")


def abandoned_carts(events: DataFrame, stg_profiles: DataFrame) -> DataFrame:
    """Sessions of known customers with a cart event and no purchase, with the cart's value.

    A session is a cookie and a session id, across files and days.  Repeated events count once.
    """
    customers = _with_cookie(stg_profiles).select("customer_id", "user_pseudo_id", "email_opt_in")
    in_cart = F.col("event_name") == "add_to_cart"
    relevant = (
        events.filter(F.col("event_name").isin("add_to_cart", "purchase") & session_id().isNotNull())
        .join(customers.select("user_pseudo_id"), "user_pseudo_id", "left_semi")
        .distinct()
    )
    items = relevant.select(
        "user_pseudo_id",
        session_id().alias("session_id"),
        in_cart.alias("in_cart"),
        F.when(in_cart, F.col("event_timestamp")).alias("added_at"),
        F.explode_outer(F.when(in_cart, F.col("items"))).alias("item"),
    )
    sessions = items.groupBy("user_pseudo_id", "session_id").agg(
        F.min("in_cart").alias("abandoned"),
        micros_to_utc_seconds(F.max("added_at")).alias("cart_at"),
        F.count_distinct(F.nullif(F.col("item.item_id"), F.lit(""))).alias("distinct_items"),
        F.coalesce(F.sum(F.col("item.price") * F.col("item.quantity")), F.lit(0.0)).alias("cart_value"),
    )
    return sessions.filter("abandoned").join(customers, "user_pseudo_id").select(
        "customer_id", "session_id", "user_pseudo_id", "cart_at", "distinct_items", "cart_value", "email_opt_in"
    )


def last_touches(touches: DataFrame, moments: DataFrame) -> DataFrame:
    """For each (user_pseudo_id, at) of ``moments``, the slug of the user's latest touch until then.

    ``touches`` has one row per (user_pseudo_id, at) with its slug.  Touches of the same day are
    found within that day, earlier ones among the last touches of each day, so a cookie with very
    many events is spread over its days.
    """
    day = utc_date("at").alias("day")
    touches, moments = touches.select("*", day), moments.select("*", day)
    both = touches.withColumn("asked", F.lit(False)).unionByName(
        moments.select("*", F.lit(None).cast("string").alias("slug"), F.lit(True).alias("asked"))
    )
    within_day = Window.partitionBy("user_pseudo_id", "day").orderBy("at", "asked")
    same_day = both.withColumn("same_day", F.last("slug", ignorenulls=True).over(within_day)).filter("asked")
    days = both.groupBy("user_pseudo_id", "day").agg(F.max_by("slug", F.when(~F.col("asked"), F.col("at"))).alias("slug"))
    before = Window.partitionBy("user_pseudo_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select("user_pseudo_id", "day", F.last("slug", ignorenulls=True).over(before).alias("earlier"))
    return same_day.join(earlier, ["user_pseudo_id", "day"]).select(
        "user_pseudo_id", "at", F.coalesce("same_day", "earlier").alias("slug")
    )


def campaign_attribution(orders: DataFrame, stg_profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Orders, buyers and revenue per campaign; an order counts for the campaign its customer last
    saw or selected before buying, or for NULL if there is none.  ``events`` are flattened events of
    known customers; of touches in the same second the smallest slug counts."""
    live = orders.filter(F.col("purchased_at").isNotNull() & (F.col("order_status_id") != CANCELLED))
    cookies = _with_cookie(stg_profiles).select("customer_id", "user_pseudo_id")
    live = live.select("customer_id", "revenue", F.col("purchased_at").alias("at")).join(cookies, "customer_id", "left")
    touches = campaign_touches(events).groupBy("user_pseudo_id", F.col("event_datetime").alias("at")).agg(
        F.min("traffic_source_name").alias("slug")
    )
    moments = live.filter(F.col("user_pseudo_id").isNotNull()).select("user_pseudo_id", "at").distinct()
    credited = live.join(last_touches(touches, moments), ["user_pseudo_id", "at"], "left")
    return credited.groupBy(F.col("slug").alias("promotion_slug")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("revenue").cast("decimal(28,4)").alias("revenue"),
    )
