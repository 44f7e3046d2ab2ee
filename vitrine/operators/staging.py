"""Staging: rename, type, clean and unnest the current raw snapshots.

Each function takes the current snapshot of one entity (see
``operators.snapshots``) and returns the staging view of it.  JSON texts are parsed
once with a declared schema; a missing JSON field gives ``''``, 0 or false, and an
unparseable text behaves like an empty list.  ``keep`` names input columns that a view carries
along in front of its own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.timeparse import iso_date_prefix, iso_timestamp, strict_iso_timestamp, yyyymmdd_date
from vitrine.operators.clickstream import BEHAVIOR_COLUMNS
from vitrine.operators.snapshots import latest_records
from vitrine.sources.schemas import (
    CATEGORY_CHILDREN_JSON,
    EMAILS_JSON,
    ORDER_ITEMS_JSON,
    PHONES_JSON,
)

DEFAULT_AS_OF = dt.date(2026, 7, 1)


def _text(c):
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))


def stg_categories(categories: DataFrame) -> DataFrame:
    """Flatten the three-level category tree: one row per node occurrence.

    Roots are level 1 with a NULL parent; children and grandchildren are levels 2
    and 3.  Deeper nodes are ignored; NULL or unparseable children give no rows.
    """
    roots = categories.select(
        F.col("id").alias("category_id"),
        F.col("name").alias("category_name"),
        F.lit(None).cast("bigint").alias("parent_category_id"),
        F.lit(1).alias("level"),
        F.from_json("children", CATEGORY_CHILDREN_JSON).alias("_children"),
    )
    level2 = roots.select(F.col("category_id").alias("_parent"), F.explode("_children").alias("_node"))
    level3 = level2.select(F.col("_node.id").alias("_parent"), F.explode("_node.children").alias("_node"))

    def nodes(df, level):
        return df.select(
            F.col("_node.id").alias("category_id"),
            _text("_node.name").alias("category_name"),
            F.col("_parent").alias("parent_category_id"),
            F.lit(level).alias("level"),
        )

    return roots.drop("_children").unionByName(nodes(level2, 2)).unionByName(nodes(level3, 3))


def stg_promotions(promotions: DataFrame) -> DataFrame:
    """Renamed promotion records; ``last_modified_at`` parsed strictly (bad text fails)."""
    return promotions.select(
        F.col("name").alias("promotion_name"),
        "description",
        F.col("type").alias("promotion_type"),
        F.col("isactive").alias("is_active"),
        F.col("isarchived").alias("is_archived"),
        F.col("hasmaxpriceperitem").alias("has_max_price_per_item"),
        F.col("maxusage").alias("max_usage"),
        strict_iso_timestamp("lastmodifiedutc", "promotion lastmodifiedutc").alias("last_modified_at"),
        F.col("utmsource").alias("utm_source"),
        F.col("utmicampaign").alias("utm_campaign"),
        F.col("conditionsids").alias("condition_ids_json"),
    )


def stg_affiliates(affiliates: DataFrame) -> DataFrame:
    """Renamed affiliate records; values unchanged (names keep their spaces)."""
    return affiliates.select(
        F.col("id").alias("affiliate_id"),
        F.col("name").alias("affiliate_name"),
        F.col("followupemail").alias("follow_up_email"),
        F.col("storehandle").alias("store_handle"),
        F.col("comission").alias("commission_rate"),
    )


def lenient_int(c) -> F.Column:
    """Base-10 integer text (optional sign, digits only) to int; anything else NULL."""
    s = F.col(c) if isinstance(c, str) else c
    return F.when(s.rlike(r"^[+-]?\d+$"), s.try_cast("int"))


def stg_products(products: DataFrame) -> DataFrame:
    """Renamed product records at parent-product grain, category id cast leniently."""
    return products.select(
        F.col("productid").alias("product_id"),
        F.col("productname").alias("product_name"),
        F.col("productreference").alias("product_reference"),
        "description",
        "brand",
        F.col("brandid").alias("brand_id"),
        "link",
        lenient_int("categoryid").alias("category_id"),
        F.col("pricerange_listprice_lowprice").alias("list_price_low"),
        F.col("pricerange_listprice_highprice").alias("list_price_high"),
        F.col("pricerange_sellingprice_lowprice").alias("selling_price_low"),
        F.col("pricerange_sellingprice_highprice").alias("selling_price_high"),
        F.col("categories").alias("category_paths_json"),
        F.col("categoriesids").alias("category_ids_json"),
        F.col("productclusters").alias("product_clusters_json"),
        F.col("properties").alias("properties_json"),
        F.col("items").alias("bundle_items_json"),
    )


def dedupe_profiles(profiles: DataFrame) -> DataFrame:
    """One profile per customer id: the newest landed version, columns unchanged."""
    return latest_records(profiles, "identity_cdpid")


def contact_columns(emails_json="identity_emails", phones_json="identity_phones") -> list:
    """``primary_email``, ``email_verified`` and ``has_verified_phone`` as expressions.

    The chosen email is the first one flagged primary, else the first one; its
    address is kept verbatim ('' becomes NULL) and its own verified flag decides
    ``email_verified``.  No self-join: everything is evaluated inside the row.
    """
    emails = F.from_json(F.col(emails_json), EMAILS_JSON)
    phones = F.from_json(F.col(phones_json), PHONES_JSON)
    chosen = F.coalesce(F.get(F.filter(emails, lambda e: e["isPrimary"]), 0), F.get(emails, 0))
    return [
        F.nullif(chosen["address"], F.lit("")).alias("primary_email"),
        F.coalesce(chosen["verified"], F.lit(False)).alias("email_verified"),
        F.coalesce(F.exists(phones, lambda p: F.coalesce(p["verified"], F.lit(False))), F.lit(False)).alias(
            "has_verified_phone"
        ),
    ]


def resolve_contacts(deduped: DataFrame) -> DataFrame:
    """Per customer: primary email, whether it is verified, any verified phone."""
    return deduped.select(F.col("identity_cdpid").alias("customer_id"), *contact_columns())


def stg_profiles(deduped: DataFrame, as_of: dt.date = DEFAULT_AS_OF, keep: Sequence[str] = ()) -> DataFrame:
    """Typed customer profile with resolved contacts, lenient birth date and age.

    ``age`` is the difference of calendar years, ignoring the birthday.
    """
    birth = iso_date_prefix("descriptive_birthdate")
    return deduped.select(
        *keep,
        F.col("identity_cdpid").alias("customer_id"),
        F.col("identity_userpseudoid").alias("user_pseudo_id"),
        F.col("identity_firstname").alias("first_name"),
        F.col("identity_lastname").alias("last_name"),
        F.concat(F.col("identity_firstname"), F.lit(" "), F.col("identity_lastname")).alias("full_name"),
        F.col("identity_documentid").alias("document_id"),
        F.col("identity_documenttype").alias("document_type"),
        F.col("descriptive_gender").alias("gender"),
        birth.alias("birth_date"),
        (F.lit(as_of.year) - F.year(birth)).cast("int").alias("age"),
        F.col("descriptive_languagepreference").alias("language_preference"),
        F.col("descriptive_communicationpreferences_emailoptin").alias("email_opt_in"),
        F.col("descriptive_communicationpreferences_smsoptin").alias("sms_opt_in"),
        F.col("descriptive_communicationpreferences_pushoptin").alias("push_opt_in"),
        F.col("descriptive_communicationpreferences_whatsappoptin").alias("whatsapp_opt_in"),
        *contact_columns(),
    )


def stg_orders(orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed current orders.  ``order_status_id`` is the status description text;
    an empty affiliate becomes NULL while an empty coupon stays ''."""
    return orders.select(
        *keep,
        F.col("orderid").alias("order_id"),
        F.col("clientid").alias("customer_id"),
        iso_timestamp("authorizeddate").alias("purchased_at"),
        F.col("totalvalue").alias("revenue"),
        F.col("shippingvalue").alias("shipping_value"),
        F.col("taxvalue").alias("tax_value"),
        "coupon",
        F.col("paymentnames").alias("payment_type"),
        F.col("status").alias("order_status_code"),
        F.col("statusdescription").alias("order_status_id"),
        F.col("saleschannel").alias("channel_id"),
        F.nullif(F.col("affiliateid"), F.lit("")).alias("affiliate_id"),
    )


def stg_order_items(orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of each current order's item list, JSON defaults applied.

    Orders with NULL, empty or unparseable items give no rows.
    """
    exploded = orders.select(
        *keep,
        F.col("clientid").alias("customer_id"),
        F.col("orderid").alias("order_id"),
        iso_timestamp("authorizeddate").alias("purchased_at"),
        F.explode(F.from_json("items", ORDER_ITEMS_JSON)).alias("_item"),
    )
    return exploded.select(
        *keep,
        "customer_id",
        "order_id",
        "purchased_at",
        _text("_item.itemId").alias("item_id"),
        _text("_item.itemName").alias("item_name"),
        _text("_item.brand").alias("brand"),
        _text("_item.category").alias("category"),
        _text("_item.variant").alias("variant"),
        F.coalesce(F.col("_item.quantity"), F.lit(0).cast("bigint")).alias("quantity"),
        F.coalesce(F.col("_item.price"), F.lit(0).cast("decimal(18,4)")).alias("price"),
    )


def stg_refunds(orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Current orders whose raw refund date is present, even if it does not parse."""
    return orders.filter(F.col("refundedat").isNotNull()).select(
        *keep,
        F.col("clientid").alias("customer_id"),
        F.col("orderid").alias("order_id"),
        iso_timestamp("refundedat").alias("refunded_at"),
        F.col("refundvalue").alias("refund_value"),
    )


def stg_customer_behavior(behavior: DataFrame) -> DataFrame:
    """The per-cookie behaviour rollup, passed through."""
    return behavior.select(*BEHAVIOR_COLUMNS)


def channel_of_platform(c="platform"):
    """Sales channel of a clickstream platform: WEB 1, ANDROID and IOS 2, else NULL."""
    p = F.col(c)
    return F.when(p == "WEB", F.lit(1)).when(p.isin("ANDROID", "IOS"), F.lit(2)).cast("int")


def stg_site_traffic(traffic: DataFrame) -> DataFrame:
    """Typed per-file traffic rollups: day parsed, platform mapped to a channel,
    a missing medium labelled ``(not set)``."""
    return traffic.select(
        yyyymmdd_date("event_date").alias("traffic_date"),
        "platform",
        channel_of_platform().alias("channel_id"),
        F.coalesce(F.col("medium"), F.lit("(not set)")).alias("medium"),
        "sessions",
        "cart_sessions",
        "purchasing_sessions",
        "visitors",
    )
