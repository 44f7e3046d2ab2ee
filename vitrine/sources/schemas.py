"""Declared schemas of every raw input and every JSON payload, as Spark DDL text.

Nothing is inferred: landed tables, API page bodies, clickstream files and the JSON
texts inside them are all read with the types below.  ``spark.read.schema``,
``from_json`` and ``readStream.schema`` take these strings directly.  Money is
``decimal(18,4)``.
"""

from __future__ import annotations

# ---------------------------------------------------------------- raw API tables
# Flattened records as landed by extraction runs; load_id, page and position give
# the landing order of a record within a table.

SHOP_ORDERS = (
    "orderid string, clientid string, creationdate string, authorizeddate string, "
    "totalvalue decimal(18,4), shippingvalue decimal(18,4), taxvalue decimal(18,4), "
    "coupon string, paymentnames string, status string, statusdescription string, "
    "saleschannel int, affiliateid string, refundedat string, refundvalue decimal(18,4), "
    "items string, load_id bigint, page bigint, position int"
)

CUSTOMER_PROFILES = (
    "identity_cdpid string, identity_userpseudoid string, identity_documentid string, "
    "identity_documenttype string, identity_firstname string, identity_lastname string, "
    "identity_emails string, identity_phones string, descriptive_gender string, "
    "descriptive_birthdate string, descriptive_languagepreference string, "
    "descriptive_communicationpreferences_emailoptin boolean, "
    "descriptive_communicationpreferences_smsoptin boolean, "
    "descriptive_communicationpreferences_pushoptin boolean, "
    "descriptive_communicationpreferences_whatsappoptin boolean, "
    "load_id bigint, page bigint, position int"
)

PRODUCTS = (
    "productid string, productname string, productreference string, description string, "
    "brand string, brandid bigint, link string, categoryid string, "
    "pricerange_listprice_lowprice decimal(18,4), pricerange_listprice_highprice decimal(18,4), "
    "pricerange_sellingprice_lowprice decimal(18,4), pricerange_sellingprice_highprice decimal(18,4), "
    "categories string, categoriesids string, productclusters string, properties string, "
    "items string, load_id bigint, page int, position int"
)

PRODUCT_CATEGORIES = (
    "id bigint, name string, url string, children string, load_id bigint, page int, position int"
)

PROMOTIONS = (
    "name string, description string, type string, isactive boolean, isarchived boolean, "
    "hasmaxpriceperitem boolean, maxusage bigint, lastmodifiedutc string, utmsource string, "
    "utmicampaign string, conditionsids string, load_id bigint, page int, position int"
)

AFFILIATES = (
    "id string, name string, followupemail string, storehandle string, comission double, "
    "load_id bigint, page int, position int"
)

# One row per extraction run.
EXTRACTION_RUNS = "load_id bigint, started_at timestamp, finished_at timestamp"

# ---------------------------------------------------------------- supplied inputs

CUSTOMER_SEGMENTS = "customer_id string, segment_label string, scored_at timestamp"

REVENUE_TREND = (
    "day date, actual_revenue double, predicted_revenue double, is_forecast boolean"
)

ORDER_VOLUME_TREND = (
    "day date, actual_order_count bigint, predicted_order_count double, is_forecast boolean"
)

# ---------------------------------------------------------------- API records
# Nested records as the shop API sends them; parts kept as JSON text are strings.

PROFILE_RECORD = (
    "identity:struct<cdpId:string,userPseudoId:string,documentId:string,documentType:string,"
    "firstName:string,lastName:string,emails:string,phones:string>,"
    "descriptive:struct<gender:string,birthDate:string,languagePreference:string,communicationPreferences:"
    "struct<emailOptIn:boolean,smsOptIn:boolean,pushOptIn:boolean,whatsappOptIn:boolean>>,position:int"
)

_PRICE_RANGE = "struct<lowPrice:decimal(18,4),highPrice:decimal(18,4)>"

PRODUCT_RECORD = (
    "productId:string,productName:string,productReference:string,description:string,brand:string,"
    f"brandId:bigint,link:string,categoryId:string,priceRange:struct<listPrice:{_PRICE_RANGE},"
    f"sellingPrice:{_PRICE_RANGE}>,categories:string,categoriesIds:string,productClusters:string,"
    "properties:string,items:string,position:int"
)

# ---------------------------------------------------------------- clickstream

GA4_ITEM = (
    "struct<item_id:string,item_name:string,item_category:string,item_brand:string,"
    "price:double,quantity:bigint>"
)

# The fields of one exported event, as they appear in a daily NDJSON file.
GA4_EVENT_FIELDS = (
    "event_date string, event_timestamp bigint, event_name string, user_pseudo_id string, "
    "platform string, geo struct<country:string,region:string,city:string>, "
    "device struct<category:string,operating_system:string>, "
    "traffic_source struct<name:string,medium:string,source:string>, "
    "event_params array<struct<key:string,value:struct<string_value:string,"
    "int_value:string,double_value:double>>>, "
    f"items array<{GA4_ITEM}>"
)

# Landed clickstream: the exported fields plus the daily file that delivered the row.
GA4_EVENTS = GA4_EVENT_FIELDS + ", source_file string"

# ---------------------------------------------------------------- JSON payloads

ORDER_ITEMS_JSON = (
    "array<struct<itemId:string,itemName:string,brand:string,category:string,"
    "variant:string,quantity:bigint,price:decimal(18,4)>>"
)

EMAILS_JSON = "array<struct<address:string,isPrimary:boolean,verified:boolean>>"

PHONES_JSON = "array<struct<number:string,verified:boolean>>"

PRODUCT_SKUS_JSON = (
    "array<struct<itemId:string,nameComplete:string,"
    "images:array<struct<imageUrl:string,imageLabel:string>>>>"
)

CATEGORY_CHILDREN_JSON = (
    "array<struct<id:bigint,name:string,url:string,hasChildren:boolean,"
    "children:array<struct<id:bigint,name:string,url:string,hasChildren:boolean>>>>"
)

RAW_TABLES = {
    "shop_orders": SHOP_ORDERS,
    "customer_profiles": CUSTOMER_PROFILES,
    "products": PRODUCTS,
    "product_categories": PRODUCT_CATEGORIES,
    "promotions": PROMOTIONS,
    "affiliates": AFFILIATES,
    "extraction_runs": EXTRACTION_RUNS,
    "customer_segments": CUSTOMER_SEGMENTS,
    "revenue_trend": REVENUE_TREND,
    "order_volume_trend": ORDER_VOLUME_TREND,
    "ga4_events": GA4_EVENTS,
}

# Keys of the keyed API entities (last landed version per key wins) and the landing
# order that decides which version is last.
ENTITY_KEYS = {
    "orders": ("shop_orders", "orderid"),
    "products": ("products", "productid"),
    "categories": ("product_categories", "id"),
    "promotions": ("promotions", "name"),
    "affiliates": ("affiliates", "id"),
}
LOAD_ORDER = ("load_id", "page", "position")
