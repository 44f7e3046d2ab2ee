"""Marts: the star schema's dimensions and facts, and the customer-360 view.

Dimensions are small distinct projections of staging; facts keep the grain of
their staging input.  Aggregates are computed before they are joined (order,
refund and favourite statistics per customer), so every join in the customer
view is one-to-one on ``customer_id``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.numeric import ratio, round_half_even
from vitrine.functions.ranking import top_by_weight
from vitrine.functions.timeparse import iso_timestamp, utc_date
from vitrine.operators.staging import DEFAULT_AS_OF
from vitrine.sources.schemas import ORDER_ITEMS_JSON, PRODUCT_SKUS_JSON

SUM_MONEY = "decimal(28,4)"


def dim_categories(stg_categories: DataFrame) -> DataFrame:
    return stg_categories.select("category_id", "category_name", "parent_category_id", "level")


def dim_brands(stg_products: DataFrame) -> DataFrame:
    """Distinct (brand id, brand name) pairs; an id with two spellings gives two rows."""
    return stg_products.select("brand_id", F.col("brand").alias("brand_name")).distinct()


def dim_products(stg_products: DataFrame) -> DataFrame:
    """One row per SKU of the current catalogue, with the parent's ids and low selling
    price and the first image (NULL when missing or '')."""
    skus = stg_products.select(
        "product_id",
        "brand_id",
        "category_id",
        "selling_price_low",
        F.explode(F.from_json("bundle_items_json", PRODUCT_SKUS_JSON)).alias("_sku"),
    )
    return skus.select(
        F.coalesce(F.col("_sku.itemId"), F.lit("")).alias("sku_id"),
        F.coalesce(F.col("_sku.nameComplete"), F.lit("")).alias("sku_name"),
        F.nullif(F.get(F.col("_sku.images"), 0)["imageUrl"], F.lit("")).alias("image_url"),
        "product_id",
        "brand_id",
        "category_id",
        F.col("selling_price_low").alias("selling_price"),
    )


def dim_promotions(stg_promotions: DataFrame) -> DataFrame:
    """Promotions keyed by campaign slug, the value order coupons carry."""
    return stg_promotions.select(
        F.col("utm_campaign").alias("promotion_id"),
        "promotion_name",
        "description",
        "promotion_type",
        "is_active",
        "is_archived",
        "has_max_price_per_item",
        "max_usage",
        "last_modified_at",
        "utm_source",
        "condition_ids_json",
    )


def dim_affiliates(stg_affiliates: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Affiliates with the all-time revenue of their orders, every status; 0 if none."""
    revenue = (
        stg_orders.filter(F.col("affiliate_id").isNotNull())
        .groupBy("affiliate_id")
        .agg(F.sum("revenue").alias("_value"))
    )
    return stg_affiliates.join(revenue, "affiliate_id", "left").select(
        "affiliate_id",
        "affiliate_name",
        "follow_up_email",
        "store_handle",
        "commission_rate",
        F.coalesce(F.col("_value"), F.lit(0)).cast(SUM_MONEY).alias("value_accumulated"),
    )


# Sales channel names by id.
CHANNEL_NAMES = {1: "Site", 2: "App", 4: "Marketplace"}


def channel_name(c="channel_id"):
    col = F.col(c)
    expr = None
    for key, name in CHANNEL_NAMES.items():
        expr = F.when(col == key, F.lit(name)) if expr is None else expr.when(col == key, F.lit(name))
    return expr


def dim_channel(stg_orders: DataFrame) -> DataFrame:
    """Channels seen in current orders (NULL included) and their names."""
    return stg_orders.select("channel_id").distinct().select("channel_id", channel_name().alias("channel_name"))


def dim_order_status(stg_orders: DataFrame) -> DataFrame:
    return (
        stg_orders.select("order_status_id", "order_status_code")
        .distinct()
        .withColumn("status_name", F.col("order_status_id"))
    )


def dim_payment_methods(stg_orders: DataFrame) -> DataFrame:
    return stg_orders.select(F.col("payment_type").alias("payment_method_id")).distinct().withColumn(
        "payment_method_name", F.col("payment_method_id")
    )


def calendar(days: DataFrame) -> DataFrame:
    """Calendar attributes of a ``order_date`` column: English names, Monday = 1,
    ISO week numbers."""
    d = F.col("order_date")
    dow = (F.weekday(d) + 1).cast("int")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.weekofyear(d).alias("week_of_year"),
        (dow >= 6).alias("is_weekend"),
    )


def dim_date(stg_orders: DataFrame, fct_site_traffic: DataFrame) -> DataFrame:
    """Gap-free calendar from the least to the greatest order or traffic day.

    The bounds come from one small global aggregate; the day list is generated
    with ``sequence``, so its size is the number of days spanned, not the data.
    """
    order_days = stg_orders.select(utc_date("purchased_at").alias("d"))
    traffic_days = fct_site_traffic.select(F.col("traffic_date").alias("d"))
    bounds = order_days.unionByName(traffic_days).agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("order_date")
    )
    return calendar(days)


def customer_order_stats(stg_orders: DataFrame, at: Sequence[str] = ()) -> DataFrame:
    """Per customer, every status: order count, revenue sum and mean, first and last
    purchase time.  ``at`` names further keys, here and below, such as the month of a history."""
    return stg_orders.groupBy(*at, "customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("revenue").cast(SUM_MONEY).alias("total_revenue"),
        F.avg("revenue").cast("double").alias("avg_order_value"),
        F.min("purchased_at").alias("first_purchase_at"),
        F.max("purchased_at").alias("last_purchase_at"),
    )


def customer_refund_stats(stg_refunds: DataFrame, at: Sequence[str] = ()) -> DataFrame:
    return stg_refunds.groupBy(*at, "customer_id").agg(
        F.count(F.lit(1)).alias("total_refunds"),
        F.sum("refund_value").cast(SUM_MONEY).alias("total_refund_value"),
    )


def favorite_category(stg_order_items: DataFrame, at: Sequence[str] = ()) -> DataFrame:
    """Per customer, the category text with the greatest purchased quantity ('' can win)."""
    return top_by_weight(stg_order_items, [*at, "customer_id"], ["category"], weight="quantity", out=["favorite_category"])


def favorite_brand(stg_order_items: DataFrame, at: Sequence[str] = ()) -> DataFrame:
    return top_by_weight(stg_order_items, [*at, "customer_id"], ["brand"], weight="quantity", out=["favorite_brand"])


DIM_CUSTOMERS_COLUMNS = [
    "customer_id", "user_pseudo_id", "gender", "age", "language_preference",
    "email_opt_in", "sms_opt_in", "push_opt_in", "whatsapp_opt_in", "email_verified", "has_verified_phone",
    "location_country", "location_region", "location_city", "preferred_device_category",
    "viewed_top_category", "viewed_top_brand", "ga4_total_events", "ga4_distinct_days_active",
    "ga4_first_seen_at", "ga4_last_seen_at", "total_orders", "total_revenue", "avg_order_value",
    "first_purchase_at", "last_purchase_at", "recency_days", "total_refunds", "total_refund_value",
    "net_revenue", "favorite_category", "favorite_brand",
]


def dim_customers(
    stg_profiles: DataFrame,
    behavior: DataFrame,
    order_stats: DataFrame,
    refund_stats: DataFrame,
    fav_category: DataFrame,
    fav_brand: DataFrame,
    as_of: dt.date | Column = DEFAULT_AS_OF,
    at: Sequence[str] = (),
) -> DataFrame:
    """Customer 360: one row per profile.

    Order and refund counts and sums default to 0; averages, times, recency,
    favourites and clickstream fields stay NULL when there is nothing to report.
    ``net_revenue`` is order revenue minus refund value.
    """
    ga4 = behavior.select(
        *at,
        "user_pseudo_id",
        "location_country",
        "location_region",
        "location_city",
        "preferred_device_category",
        "viewed_top_category",
        "viewed_top_brand",
        F.col("total_events").alias("ga4_total_events"),
        F.col("distinct_days_active").alias("ga4_distinct_days_active"),
        "ga4_first_seen_at",
        "ga4_last_seen_at",
    )
    zero = F.lit(0)
    # Profiles without a cookie id ('' or NULL) can never match the behaviour table;
    # they bypass that join instead of piling up on one join key.
    has_id = F.col("user_pseudo_id").isNotNull() & (F.col("user_pseudo_id") != "")
    with_ga4 = stg_profiles.filter(has_id).join(ga4, [*at, "user_pseudo_id"], "left")
    without = stg_profiles.filter(~has_id).withColumns(
        {f.name: F.lit(None).cast(f.dataType) for f in ga4.schema.fields if f.name not in (*at, "user_pseudo_id")}
    )
    customer = [*at, "customer_id"]
    joined = (
        with_ga4.unionByName(without)
        .join(order_stats, customer, "left")
        .join(refund_stats, customer, "left")
        .join(fav_category, customer, "left")
        .join(fav_brand, customer, "left")
    )
    total_revenue = F.coalesce(F.col("total_revenue"), zero).cast(SUM_MONEY)
    refund_value = F.coalesce(F.col("total_refund_value"), zero).cast(SUM_MONEY)
    return joined.withColumns(
        {
            "total_orders": F.coalesce(F.col("total_orders"), zero).cast("bigint"),
            "total_revenue": total_revenue,
            "recency_days": F.datediff(F.lit(as_of), utc_date("last_purchase_at")).cast("int"),
            "total_refunds": F.coalesce(F.col("total_refunds"), zero).cast("bigint"),
            "total_refund_value": refund_value,
            "net_revenue": (total_revenue - refund_value).cast("decimal(29,4)"),
        }
    ).select(*at, *DIM_CUSTOMERS_COLUMNS)


def fct_customer_orders(stg_orders: DataFrame) -> DataFrame:
    """Order-grain fact; the coupon becomes ``promotion_id`` ('' kept)."""
    return stg_orders.select(
        "customer_id",
        "order_id",
        F.col("coupon").alias("promotion_id"),
        "purchased_at",
        utc_date("purchased_at").alias("order_date"),
        "revenue",
        "shipping_value",
        "tax_value",
        F.col("payment_type").alias("payment_method_id"),
        "order_status_id",
        "channel_id",
        "affiliate_id",
    )


FCT_ORDER_LINE_COLUMNS = [
    "customer_id", "order_id", "product_id", "category_id", "brand_id", "promotion_id",
    "payment_method_id", "order_status_id", "channel_id", "affiliate_id", "purchased_at",
    "order_date", "sku_id", "item_name", "brand", "category", "variant", "quantity", "price",
    "line_amount",
]


def order_lines(orders: DataFrame) -> DataFrame:
    """Current orders unnested to items, carrying the order attributes along.

    The order columns ride through the explode, so the line fact needs no join
    back to the order table.
    """
    exploded = orders.select(
        F.col("clientid").alias("customer_id"),
        F.col("orderid").alias("order_id"),
        F.col("coupon").alias("promotion_id"),
        F.col("paymentnames").alias("payment_method_id"),
        F.col("statusdescription").alias("order_status_id"),
        F.col("saleschannel").alias("channel_id"),
        F.nullif(F.col("affiliateid"), F.lit("")).alias("affiliate_id"),
        iso_timestamp("authorizeddate").alias("purchased_at"),
        F.explode(F.from_json("items", ORDER_ITEMS_JSON)).alias("_item"),
    )
    quantity = F.coalesce(F.col("_item.quantity"), F.lit(0).cast("bigint"))
    price = F.coalesce(F.col("_item.price"), F.lit(0).cast("decimal(18,4)"))

    def text(c):
        return F.coalesce(F.col(c), F.lit(""))

    return exploded.select(
        "customer_id", "order_id", "promotion_id", "payment_method_id", "order_status_id",
        "channel_id", "affiliate_id", "purchased_at",
        utc_date("purchased_at").alias("order_date"),
        text("_item.itemId").alias("sku_id"),
        text("_item.itemName").alias("item_name"),
        text("_item.brand").alias("brand"),
        text("_item.category").alias("category"),
        text("_item.variant").alias("variant"),
        quantity.alias("quantity"),
        price.alias("price"),
        (quantity.cast("decimal(20,0)") * price).cast("decimal(38,4)").alias("line_amount"),
    )


def fct_order_line(orders: DataFrame, dim_products_df: DataFrame) -> DataFrame:
    """Item-grain fact from the current order snapshot and the SKU dimension.

    Unknown SKUs keep their line with NULL product keys; a SKU listed several times
    in the catalogue repeats the line once per match.  The SKU dimension is not
    broadcast by force: adaptive execution broadcasts it when its measured size is
    small and otherwise shuffles, splitting a hot SKU's partition.
    """
    skus = dim_products_df.select("sku_id", "product_id", "category_id", "brand_id")
    return order_lines(orders).join(skus, "sku_id", "left").select(*FCT_ORDER_LINE_COLUMNS)


def fct_site_traffic(stg_site_traffic: DataFrame) -> DataFrame:
    """Daily traffic per channel and medium with conversion rates (4 places, half
    to even, NULL on a zero denominator)."""
    sums = stg_site_traffic.groupBy("traffic_date", "channel_id", "medium").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("sessions", "cart_sessions", "purchasing_sessions", "visitors")]
    )
    return sums.withColumns(
        {
            "cart_conversion_rate": round_half_even(ratio("cart_sessions", "sessions")),
            "checkout_conversion_rate": round_half_even(ratio("purchasing_sessions", "cart_sessions")),
            "conversion_rate": round_half_even(ratio("purchasing_sessions", "sessions")),
        }
    )
