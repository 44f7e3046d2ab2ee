"""Reference SQL (DuckDB dialect) stating what the main queries return.

Each constant is an independent statement of one query's result over the landed
tables, registered as views under their own names (``shop_orders``,
``ga4_events``, ...).  The tests run these in DuckDB and compare the results with
the Spark jobs of the same name.  ``REFERENCE_SQL`` maps job names to them.
"""

from __future__ import annotations

from vitrine.sources.schemas import ENTITY_KEYS


def _iso_utc(c: str) -> str:
    """ISO-8601 text to a UTC timestamp in whole seconds; NULL when invalid."""
    zone = r"([+-])(\d{2}):(\d{2})$"
    return f"""(CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:\\d{{2}})?')
      THEN try_strptime(substr({c}, 1, 10) || ' ' || substr({c}, 12, 8), '%Y-%m-%d %H:%M:%S')
         - to_minutes(CASE WHEN regexp_extract({c}, '{zone}', 1) = '' THEN 0
                           ELSE (CASE WHEN regexp_extract({c}, '{zone}', 1) = '-' THEN -1 ELSE 1 END)
                                * (CAST(regexp_extract({c}, '{zone}', 2) AS INTEGER) * 60
                                   + CAST(regexp_extract({c}, '{zone}', 3) AS INTEGER)) END)
    END)"""


_ITEMS_JSON = (
    '[{"itemId":"VARCHAR","itemName":"VARCHAR","brand":"VARCHAR","category":"VARCHAR",'
    '"variant":"VARCHAR","quantity":"BIGINT","price":"DECIMAL(18,4)"}]'
)

# Current orders: the last landed version of each order id.
CURRENT_ORDERS_CTE = """orders_cur AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY load_id DESC, page DESC, position DESC) = 1
)"""

# Typed current orders.
STAGED_ORDERS_CTE = f"""stg_orders AS (
  SELECT orderid AS order_id, clientid AS customer_id, {_iso_utc('authorizeddate')} AS purchased_at,
         totalvalue AS revenue, shippingvalue AS shipping_value, taxvalue AS tax_value, coupon,
         paymentnames AS payment_type, status AS order_status_code, statusdescription AS order_status_id,
         saleschannel AS channel_id, nullif(affiliateid, '') AS affiliate_id
  FROM orders_cur
)"""

# Order lines of current orders, with the order's attributes.
ORDER_LINES_CTE = f"""exploded AS (
  SELECT o.*, unnest(CASE WHEN json_valid(o.items) THEN from_json(o.items, '{_ITEMS_JSON}') END) AS e
  FROM orders_cur o
), lines AS (
  SELECT clientid AS customer_id, orderid AS order_id, statusdescription AS order_status_id,
         nullif(affiliateid, '') AS affiliate_id, saleschannel AS channel_id,
         CAST({_iso_utc('authorizeddate')} AS DATE) AS order_date,
         coalesce(e.itemId, '') AS sku_id, coalesce(e.brand, '') AS brand, coalesce(e.category, '') AS category,
         coalesce(e.quantity, 0) AS quantity, coalesce(e.price, 0) AS price,
         CAST(coalesce(e.quantity, 0) * coalesce(e.price, 0) AS DECIMAL(38,4)) AS line_amount
  FROM exploded
)"""

_ORDERS = f"WITH {CURRENT_ORDERS_CTE}, {STAGED_ORDERS_CTE}"
_LINES = f"WITH {CURRENT_ORDERS_CTE}, {ORDER_LINES_CTE}"
_JUNE = "BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'"

ORDERS_SNAPSHOT_SQL = f"WITH {CURRENT_ORDERS_CTE} SELECT * FROM orders_cur"

STAGED_ORDERS_SQL = f"{_ORDERS} SELECT * FROM stg_orders"

ORDER_FACT_SQL = f"""{_ORDERS}
SELECT customer_id, order_id, coupon AS promotion_id, purchased_at, CAST(purchased_at AS DATE) AS order_date,
       revenue, shipping_value, tax_value, payment_type AS payment_method_id, order_status_id, channel_id, affiliate_id
FROM stg_orders"""

REFUNDS_SQL = f"""WITH {CURRENT_ORDERS_CTE}
SELECT clientid AS customer_id, orderid AS order_id, {_iso_utc('refundedat')} AS refunded_at, refundvalue AS refund_value
FROM orders_cur WHERE refundedat IS NOT NULL"""

CUSTOMER_ORDER_STATS_SQL = f"""{_ORDERS}
SELECT customer_id, count(*) AS total_orders, CAST(sum(revenue) AS DECIMAL(28,4)) AS total_revenue,
       avg(revenue)::DOUBLE AS avg_order_value, min(purchased_at) AS first_purchase_at, max(purchased_at) AS last_purchase_at
FROM stg_orders GROUP BY customer_id"""

MONTHLY_GMV_SQL = f"""{_LINES}
SELECT date_trunc('month', order_date)::DATE AS month, CAST(sum(line_amount) AS DECIMAL(38,4)) AS gmv
FROM lines WHERE order_date {_JUNE} GROUP BY 1 ORDER BY 1"""

MONTHLY_REVENUE_SQL = f"""{_LINES}
SELECT date_trunc('month', order_date)::DATE AS month, CAST(sum(line_amount) AS DECIMAL(38,4)) AS revenue
FROM lines WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1"""

MONTHLY_ORDER_COUNT_SQL = f"""{_LINES}
SELECT date_trunc('month', order_date)::DATE AS month, count(DISTINCT order_id) AS orders
FROM lines WHERE order_date {_JUNE} GROUP BY 1 ORDER BY 1"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""{_LINES}
SELECT date_trunc('month', order_date)::DATE AS month, count(DISTINCT customer_id) AS customers
FROM lines WHERE order_date {_JUNE} GROUP BY 1 ORDER BY 1"""

MONTHLY_SKUS_SOLD_SQL = f"""{_LINES}
SELECT date_trunc('month', order_date)::DATE AS month, count(DISTINCT sku_id) AS skus
FROM lines WHERE order_date {_JUNE} GROUP BY 1 ORDER BY 1"""

MONTHLY_AVERAGE_TICKET_SQL = f"""{_LINES}
SELECT date_trunc('month', order_date)::DATE AS month,
       (sum(line_amount) / nullif(count(DISTINCT order_id), 0))::DOUBLE AS average_ticket
FROM lines WHERE order_date {_JUNE} GROUP BY 1 ORDER BY 1"""

MONTHLY_CANCELLATION_RATE_SQL = f"""{_LINES}
SELECT date_trunc('month', order_date)::DATE AS month,
       count(DISTINCT CASE WHEN order_status_id = 'Cancelado' THEN order_id END)::DOUBLE
         / nullif(count(DISTINCT order_id), 0) AS cancellation_rate
FROM lines WHERE order_date {_JUNE} GROUP BY 1 ORDER BY 1"""

TOP_BRANDS_SQL = f"""{_LINES}
SELECT brand, CAST(sum(line_amount) AS DECIMAL(38,4)) AS revenue
FROM lines WHERE order_date {_JUNE} AND brand <> '' GROUP BY brand ORDER BY revenue DESC, brand LIMIT 10"""

TOP_CATEGORIES_SQL = f"""{_LINES}
SELECT category, CAST(sum(line_amount) AS DECIMAL(38,4)) AS revenue
FROM lines WHERE order_date {_JUNE} AND category <> '' GROUP BY category ORDER BY revenue DESC, category LIMIT 10"""

MONTHLY_ORDERS_IN_STATUS_SQL = f"""{_ORDERS}
SELECT order_status_id AS status, date_trunc('month', CAST(purchased_at AS DATE))::DATE AS month,
       count(DISTINCT order_id) AS orders
FROM stg_orders
WHERE CAST(purchased_at AS DATE) {_JUNE}
  AND order_status_id IN ('Faturado', 'Cancelado', 'Faturando', 'Preparando Entrega', 'Pagamento Aprovado')
GROUP BY 1, 2 ORDER BY 1, 2"""

OLDEST_OPEN_ORDERS_SQL = f"""{_ORDERS}
SELECT order_id, CAST(purchased_at AS DATE) AS order_date, order_status_id AS status,
       CASE channel_id WHEN 1 THEN 'Site' WHEN 2 THEN 'App' WHEN 4 THEN 'Marketplace' END AS channel,
       payment_type AS payment, revenue
FROM stg_orders
WHERE CAST(purchased_at AS DATE) {_JUNE} AND order_status_id NOT IN ('Faturado', 'Cancelado')
ORDER BY order_date, order_id LIMIT 5"""

REPURCHASE_RATE_SQL = f"""{_ORDERS}, live AS (
  SELECT customer_id, CAST(purchased_at AS DATE) AS d,
         row_number() OVER (PARTITION BY customer_id ORDER BY CAST(purchased_at AS DATE)) AS pos
  FROM stg_orders WHERE order_status_id <> 'Cancelado' AND purchased_at IS NOT NULL
), firsts AS (
  SELECT customer_id, min(d) FILTER (WHERE pos = 1) AS first, min(d) FILTER (WHERE pos = 2) AS second
  FROM live GROUP BY customer_id
), w AS (SELECT unnest([30, 60, 90]) AS window_days)
SELECT window_days::INTEGER AS window_days,
       (SELECT count(*) FROM firsts WHERE second - first <= window_days)::DOUBLE
         / nullif((SELECT count(*) FROM firsts), 0) AS repurchase_rate
FROM w ORDER BY window_days"""

# ------------------------------------------------------------------ clickstream

KNOWN_EVENTS_CTE = """known AS (
  SELECT DISTINCT identity_userpseudoid AS id FROM customer_profiles
  WHERE identity_userpseudoid IS NOT NULL AND identity_userpseudoid <> ''
), ev AS (
  SELECT e.user_pseudo_id, coalesce(e.event_date, '') AS event_date,
         to_timestamp(floor(coalesce(e.event_timestamp, 0) / 1000000))::TIMESTAMP AS event_datetime,
         coalesce(e.event_name, '') AS event_name,
         coalesce(e.geo.country, '') AS geo_country, coalesce(e.geo.region, '') AS geo_region,
         coalesce(e.geo.city, '') AS geo_city, coalesce(e.device.category, '') AS device_category,
         coalesce(e.traffic_source.name, '') AS traffic_source_name,
         coalesce(e.items, []) AS items, e.source_file
  FROM ga4_events e WHERE e.user_pseudo_id IN (SELECT id FROM known)
), viewed AS (
  SELECT user_pseudo_id, coalesce(it.item_category, '') AS item_category, coalesce(it.item_brand, '') AS item_brand
  FROM (SELECT user_pseudo_id, unnest(items) AS it FROM ev WHERE event_name IN ('view_item', 'select_item'))
)"""

KNOWN_CUSTOMER_EVENTS_SQL = f"WITH {KNOWN_EVENTS_CTE} SELECT * FROM ev"

USER_ACTIVITY_SQL = f"""WITH {KNOWN_EVENTS_CTE}
SELECT user_pseudo_id, count(*) AS total_events, count(DISTINCT event_date) AS distinct_days_active,
       min(event_datetime) AS ga4_first_seen_at, max(event_datetime) AS ga4_last_seen_at
FROM ev GROUP BY user_pseudo_id"""


def _top1(source: str, value_cols: list[str], out_cols: list[str], where: str) -> str:
    values = ", ".join(value_cols)
    order = ", ".join(value_cols)
    picked = ", ".join(f"{v} AS {o}" for v, o in zip(value_cols, out_cols))
    return f"""WITH {KNOWN_EVENTS_CTE}, counted AS (
  SELECT user_pseudo_id, {values}, count(*) AS c FROM {source} WHERE {where} GROUP BY user_pseudo_id, {values}
)
SELECT user_pseudo_id, {picked} FROM counted
QUALIFY row_number() OVER (PARTITION BY user_pseudo_id ORDER BY c DESC, {order}) = 1"""


TOP_LOCATION_SQL = _top1(
    "ev", ["geo_country", "geo_region", "geo_city"], ["location_country", "location_region", "location_city"],
    "geo_country <> ''",
)
TOP_DEVICE_SQL = _top1("ev", ["device_category"], ["preferred_device_category"], "device_category <> ''")
TOP_VIEWED_CATEGORY_SQL = _top1("viewed", ["item_category"], ["viewed_top_category"], "item_category <> ''")
TOP_VIEWED_BRAND_SQL = _top1("viewed", ["item_brand"], ["viewed_top_brand"], "item_brand <> ''")

VIEWED_ITEMS_SQL = f"WITH {KNOWN_EVENTS_CTE} SELECT * FROM viewed"

PROMOTION_ENGAGEMENT_SQL = f"""WITH {KNOWN_EVENTS_CTE}
SELECT user_pseudo_id, traffic_source_name AS promotion_slug,
       count(*) FILTER (WHERE event_name = 'view_promotion') AS view_count,
       count(*) FILTER (WHERE event_name = 'select_promotion') AS select_count,
       min(event_datetime) AS first_seen_at, max(event_datetime) AS last_seen_at
FROM ev
WHERE event_name IN ('view_promotion', 'select_promotion')
  AND traffic_source_name NOT IN ('', '(direct)', '(email)', '(organic)', '(referral)', '(none)')
GROUP BY 1, 2"""

SESSION_IDS_CTE = """sessions AS (
  SELECT source_file, event_date, event_timestamp, event_name, user_pseudo_id, platform,
         traffic_source.medium AS medium,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS session_id
  FROM ga4_events
)"""

SESSION_IDS_SQL = f"""WITH {SESSION_IDS_CTE}
SELECT source_file, event_date, event_timestamp, event_name, user_pseudo_id, session_id FROM sessions"""

SITE_TRAFFIC_CTE = f"""{SESSION_IDS_CTE}, traffic AS (
  SELECT source_file, event_date, platform, medium,
         count(DISTINCT session_id) AS sessions,
         count(DISTINCT CASE WHEN event_name = 'add_to_cart' THEN session_id END) AS cart_sessions,
         count(DISTINCT CASE WHEN event_name = 'purchase' THEN session_id END) AS purchasing_sessions,
         count(DISTINCT user_pseudo_id) AS visitors
  FROM sessions GROUP BY ALL
), stg_traffic AS (
  SELECT CASE WHEN regexp_full_match(event_date, '\\d{{8}}') THEN try_strptime(event_date, '%Y%m%d')::DATE END AS traffic_date,
         platform,
         CASE WHEN platform = 'WEB' THEN 1 WHEN platform IN ('ANDROID', 'IOS') THEN 2 END AS channel_id,
         coalesce(medium, '(not set)') AS medium, sessions, cart_sessions, purchasing_sessions, visitors
  FROM traffic
), fct_traffic AS (
  SELECT traffic_date, channel_id, medium, sum(sessions)::BIGINT AS sessions, sum(cart_sessions)::BIGINT AS cart_sessions,
         sum(purchasing_sessions)::BIGINT AS purchasing_sessions, sum(visitors)::BIGINT AS visitors
  FROM stg_traffic GROUP BY ALL
)"""

SITE_TRAFFIC_SQL = f"WITH {SITE_TRAFFIC_CTE} SELECT * FROM traffic"

STAGED_SITE_TRAFFIC_SQL = f"WITH {SITE_TRAFFIC_CTE} SELECT * FROM stg_traffic"

TRAFFIC_FACT_SQL = f"""WITH {SITE_TRAFFIC_CTE}
SELECT *, round_even(cart_sessions / nullif(sessions, 0), 4) AS cart_conversion_rate,
       round_even(purchasing_sessions / nullif(cart_sessions, 0), 4) AS checkout_conversion_rate,
       round_even(purchasing_sessions / nullif(sessions, 0), 4) AS conversion_rate
FROM fct_traffic"""

SALES_FUNNEL_SQL = f"""WITH {SITE_TRAFFIC_CTE}, s AS (
  SELECT coalesce(sum(sessions), 0) AS a, coalesce(sum(cart_sessions), 0) AS b, coalesce(sum(purchasing_sessions), 0) AS c
  FROM fct_traffic WHERE traffic_date {_JUNE}
)
SELECT 1 AS step, 'Sessoes' AS stage, a::BIGINT AS sessions FROM s
UNION ALL SELECT 2, 'Adicoes ao carrinho', b::BIGINT FROM s
UNION ALL SELECT 3, 'Compra', c::BIGINT FROM s ORDER BY step"""

MONTHLY_CONVERSION_RATE_SQL = f"""WITH {SITE_TRAFFIC_CTE}
SELECT date_trunc('month', traffic_date)::DATE AS month,
       sum(purchasing_sessions)::DOUBLE / nullif(sum(sessions), 0) AS conversion_rate
FROM fct_traffic WHERE traffic_date {_JUNE} GROUP BY 1 ORDER BY 1"""

# ------------------------------------------------------------------ supplied series

REVENUE_TREND_WINDOW_SQL = """SELECT day, actual_revenue, predicted_revenue FROM revenue_trend
WHERE is_forecast OR day >= (SELECT max(day) FROM revenue_trend WHERE NOT is_forecast) - INTERVAL 29 DAY
ORDER BY day"""

ORDER_VOLUME_TREND_WINDOW_SQL = """SELECT day, actual_order_count, predicted_order_count FROM order_volume_trend
WHERE is_forecast OR day >= (SELECT max(day) FROM order_volume_trend WHERE NOT is_forecast) - INTERVAL 29 DAY
ORDER BY day"""

PROFILES_DEDUPED_SQL = """SELECT * FROM customer_profiles
QUALIFY row_number() OVER (PARTITION BY identity_cdpid ORDER BY load_id DESC, page DESC, position DESC) = 1"""

REFERENCE_SQL = {
    "orders_snapshot": ORDERS_SNAPSHOT_SQL,
    "stg_orders": STAGED_ORDERS_SQL,
    "fct_customer_orders": ORDER_FACT_SQL,
    "stg_refunds": REFUNDS_SQL,
    "customer_order_stats": CUSTOMER_ORDER_STATS_SQL,
    "gmv_monthly": MONTHLY_GMV_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "order_count_monthly": MONTHLY_ORDER_COUNT_SQL,
    "active_customers_monthly": MONTHLY_ACTIVE_CUSTOMERS_SQL,
    "skus_sold_monthly": MONTHLY_SKUS_SOLD_SQL,
    "average_ticket": MONTHLY_AVERAGE_TICKET_SQL,
    "cancellation_rate": MONTHLY_CANCELLATION_RATE_SQL,
    "top_brands": TOP_BRANDS_SQL,
    "top_categories": TOP_CATEGORIES_SQL,
    "orders_in_status_monthly": MONTHLY_ORDERS_IN_STATUS_SQL,
    "oldest_open_orders": OLDEST_OPEN_ORDERS_SQL,
    "repurchase_rate": REPURCHASE_RATE_SQL,
    "known_customer_events": KNOWN_CUSTOMER_EVENTS_SQL,
    "ga4_user_activity": USER_ACTIVITY_SQL,
    "ga4_top_location": TOP_LOCATION_SQL,
    "ga4_top_device": TOP_DEVICE_SQL,
    "ga4_viewed_items": VIEWED_ITEMS_SQL,
    "ga4_top_viewed_category": TOP_VIEWED_CATEGORY_SQL,
    "ga4_top_viewed_brand": TOP_VIEWED_BRAND_SQL,
    "ga4_promotion_engagement": PROMOTION_ENGAGEMENT_SQL,
    "ga4_session_ids": SESSION_IDS_SQL,
    "ga4_site_traffic": SITE_TRAFFIC_SQL,
    "stg_site_traffic": STAGED_SITE_TRAFFIC_SQL,
    "fct_site_traffic": TRAFFIC_FACT_SQL,
    "sales_funnel": SALES_FUNNEL_SQL,
    "conversion_rate_monthly": MONTHLY_CONVERSION_RATE_SQL,
    "revenue_trend_window": REVENUE_TREND_WINDOW_SQL,
    "order_volume_trend_window": ORDER_VOLUME_TREND_WINDOW_SQL,
    "dedupe_profiles": PROFILES_DEDUPED_SQL,
}

# ------------------------------------------------------------------ customers and catalogue

_EMAILS_JSON = '[{"address":"VARCHAR","isPrimary":"BOOLEAN","verified":"BOOLEAN"}]'
_PHONES_JSON = '[{"number":"VARCHAR","verified":"BOOLEAN"}]'
_BIRTH = r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?"

# Newest landed profile per customer, with its contacts resolved.
PROFILES_CTE = f"""prof AS (
  SELECT *,
         CASE WHEN json_valid(identity_emails) THEN from_json(identity_emails, '{_EMAILS_JSON}') END AS emails,
         CASE WHEN json_valid(identity_phones) THEN from_json(identity_phones, '{_PHONES_JSON}') END AS phones
  FROM customer_profiles
  QUALIFY row_number() OVER (PARTITION BY identity_cdpid ORDER BY load_id DESC, page DESC, position DESC) = 1
), contacts AS (
  SELECT identity_cdpid AS customer_id,
         coalesce(list_filter(emails, lambda e: e.isPrimary)[1], emails[1]) AS chosen,
         coalesce(len(list_filter(phones, lambda p: coalesce(p.verified, false))) > 0, false) AS has_verified_phone
  FROM prof
), stg_profiles AS (
  SELECT p.identity_cdpid AS customer_id, p.identity_userpseudoid AS user_pseudo_id,
         p.identity_firstname AS first_name, p.identity_lastname AS last_name,
         p.identity_firstname || ' ' || p.identity_lastname AS full_name,
         p.identity_documentid AS document_id, p.identity_documenttype AS document_type,
         p.descriptive_gender AS gender,
         CASE WHEN regexp_full_match(p.descriptive_birthdate, '{_BIRTH}')
              THEN try_strptime(substr(p.descriptive_birthdate, 1, 10), '%Y-%m-%d')::DATE END AS birth_date,
         p.descriptive_languagepreference AS language_preference,
         p.descriptive_communicationpreferences_emailoptin AS email_opt_in,
         p.descriptive_communicationpreferences_smsoptin AS sms_opt_in,
         p.descriptive_communicationpreferences_pushoptin AS push_opt_in,
         p.descriptive_communicationpreferences_whatsappoptin AS whatsapp_opt_in,
         nullif(c.chosen.address, '') AS primary_email, coalesce(c.chosen.verified, false) AS email_verified,
         c.has_verified_phone
  FROM prof p JOIN contacts c ON c.customer_id = p.identity_cdpid
)"""

RESOLVED_CONTACTS_SQL = f"""WITH {PROFILES_CTE}
SELECT customer_id, nullif(chosen.address, '') AS primary_email, coalesce(chosen.verified, false) AS email_verified,
       has_verified_phone
FROM contacts"""

STAGED_PROFILES_SQL = f"""WITH {PROFILES_CTE}
SELECT customer_id, user_pseudo_id, first_name, last_name, full_name, document_id, document_type, gender,
       birth_date, (2026 - year(birth_date))::INTEGER AS age, language_preference, email_opt_in, sms_opt_in,
       push_opt_in, whatsapp_opt_in, primary_email, email_verified, has_verified_phone
FROM stg_profiles"""

CUSTOMER_REFUND_STATS_SQL = f"""WITH {CURRENT_ORDERS_CTE}
SELECT clientid AS customer_id, count(*) AS total_refunds, CAST(sum(refundvalue) AS DECIMAL(28,4)) AS total_refund_value
FROM orders_cur WHERE refundedat IS NOT NULL GROUP BY clientid"""


def _favorite(field: str, out: str) -> str:
    return f"""{_LINES}, summed AS (
  SELECT customer_id, {field}, sum(quantity) AS q FROM lines GROUP BY customer_id, {field}
)
SELECT customer_id, {field} AS {out} FROM summed
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY q DESC, {field}) = 1"""


FAVORITE_CATEGORY_SQL = _favorite("category", "favorite_category")
FAVORITE_BRAND_SQL = _favorite("brand", "favorite_brand")

_SKUS_JSON = '[{"itemId":"VARCHAR","nameComplete":"VARCHAR","images":[{"imageUrl":"VARCHAR","imageLabel":"VARCHAR"}]}]'

PRODUCTS_CTE = f"""prod AS (
  SELECT * FROM products
  QUALIFY row_number() OVER (PARTITION BY productid ORDER BY load_id DESC, page DESC, position DESC) = 1
), sku AS (
  SELECT productid, brandid,
         CASE WHEN regexp_full_match(categoryid, '[+-]?\\d+') THEN TRY_CAST(categoryid AS INTEGER) END AS category_id,
         pricerange_sellingprice_lowprice AS selling_price,
         unnest(CASE WHEN json_valid(items) THEN from_json(items, '{_SKUS_JSON}') END) AS s
  FROM prod
)"""

SKU_DIMENSION_SQL = f"""WITH {PRODUCTS_CTE}
SELECT coalesce(s.itemId, '') AS sku_id, coalesce(s.nameComplete, '') AS sku_name,
       nullif(s.images[1].imageUrl, '') AS image_url, productid AS product_id, brandid AS brand_id,
       category_id, selling_price
FROM sku"""

BRAND_DIMENSION_SQL = f"""WITH {PRODUCTS_CTE}
SELECT DISTINCT brandid AS brand_id, brand AS brand_name FROM prod"""

_CHILDREN_JSON = '[{"id":"BIGINT","name":"VARCHAR","children":[{"id":"BIGINT","name":"VARCHAR"}]}]'

STAGED_CATEGORIES_SQL = f"""WITH cur AS (
  SELECT *, CASE WHEN json_valid(children) THEN from_json(children, '{_CHILDREN_JSON}') END AS kids
  FROM product_categories
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_id DESC, page DESC, position DESC) = 1
), l2 AS (SELECT id AS parent, unnest(kids) AS n FROM cur),
l3 AS (SELECT n.id AS parent, unnest(n.children) AS n FROM l2)
SELECT id AS category_id, name AS category_name, NULL::BIGINT AS parent_category_id, 1 AS level FROM cur
UNION ALL SELECT n.id, coalesce(n.name, ''), parent, 2 FROM l2
UNION ALL SELECT n.id, coalesce(n.name, ''), parent, 3 FROM l3"""

AFFILIATES_CTE = f"""{CURRENT_ORDERS_CTE}, {STAGED_ORDERS_CTE}, aff AS (
  SELECT * FROM affiliates
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_id DESC, page DESC, position DESC) = 1
), dim_aff AS (
  SELECT a.id AS affiliate_id, a.name AS affiliate_name, a.followupemail AS follow_up_email,
         a.storehandle AS store_handle, a.comission AS commission_rate,
         CAST(coalesce((SELECT sum(o.revenue) FROM stg_orders o WHERE o.affiliate_id = a.id), 0) AS DECIMAL(28,4))
           AS value_accumulated
  FROM aff a
)"""

AFFILIATE_DIMENSION_SQL = f"WITH {AFFILIATES_CTE} SELECT * FROM dim_aff"

AFFILIATE_DETAIL_SQL = f"""WITH {AFFILIATES_CTE}
SELECT affiliate_id, affiliate_name, commission_rate, value_accumulated,
       (SELECT count(DISTINCT o.order_id) FROM stg_orders o
        WHERE o.affiliate_id = d.affiliate_id AND CAST(o.purchased_at AS DATE) {_JUNE}) AS orders_in_period
FROM dim_aff d ORDER BY value_accumulated DESC, affiliate_id"""

CALENDAR_SQL = f"""WITH {CURRENT_ORDERS_CTE}, {STAGED_ORDERS_CTE}, {SITE_TRAFFIC_CTE}, days AS (
  SELECT CAST(purchased_at AS DATE) AS d FROM stg_orders
  UNION ALL SELECT traffic_date FROM fct_traffic
), span AS (SELECT min(d) AS lo, max(d) AS hi FROM days)
SELECT g::DATE AS order_date, year(g)::INTEGER AS year, quarter(g)::INTEGER AS quarter, month(g)::INTEGER AS month,
       strftime(g, '%B') AS month_name, day(g)::INTEGER AS day_of_month, isodow(g)::INTEGER AS day_of_week,
       strftime(g, '%A') AS day_name, week(g)::INTEGER AS week_of_year, isodow(g) >= 6 AS is_weekend
FROM span, generate_series(lo, hi, INTERVAL 1 DAY) AS t(g) WHERE lo IS NOT NULL"""

# Customer 360 over profiles, clickstream behaviour, orders, refunds and favourites.
CUSTOMERS_CTE = f"""{CURRENT_ORDERS_CTE}, {STAGED_ORDERS_CTE}, {ORDER_LINES_CTE}, {PROFILES_CTE}, {KNOWN_EVENTS_CTE},
loc AS (
  SELECT user_pseudo_id, geo_country, geo_region, geo_city FROM (
    SELECT user_pseudo_id, geo_country, geo_region, geo_city, count(*) AS c FROM ev WHERE geo_country <> '' GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY user_pseudo_id ORDER BY c DESC, geo_country, geo_region, geo_city) = 1
), dev AS (
  SELECT user_pseudo_id, device_category FROM (
    SELECT user_pseudo_id, device_category, count(*) AS c FROM ev WHERE device_category <> '' GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY user_pseudo_id ORDER BY c DESC, device_category) = 1
), vcat AS (
  SELECT user_pseudo_id, item_category FROM (
    SELECT user_pseudo_id, item_category, count(*) AS c FROM viewed WHERE item_category <> '' GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY user_pseudo_id ORDER BY c DESC, item_category) = 1
), vbrand AS (
  SELECT user_pseudo_id, item_brand FROM (
    SELECT user_pseudo_id, item_brand, count(*) AS c FROM viewed WHERE item_brand <> '' GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY user_pseudo_id ORDER BY c DESC, item_brand) = 1
), behavior AS (
  SELECT a.user_pseudo_id, count(*) AS total_events, count(DISTINCT event_date) AS distinct_days_active,
         min(event_datetime) AS first_seen, max(event_datetime) AS last_seen
  FROM ev a GROUP BY a.user_pseudo_id
), ostats AS (
  SELECT customer_id, count(*) AS total_orders, sum(revenue) AS total_revenue, avg(revenue)::DOUBLE AS avg_order_value,
         min(purchased_at) AS first_purchase_at, max(purchased_at) AS last_purchase_at
  FROM stg_orders GROUP BY customer_id
), rstats AS (
  SELECT clientid AS customer_id, count(*) AS total_refunds, sum(refundvalue) AS total_refund_value
  FROM orders_cur WHERE refundedat IS NOT NULL GROUP BY clientid
), fq AS (SELECT customer_id, category, brand, sum(quantity) AS q FROM lines GROUP BY ALL),
fcat AS (
  SELECT customer_id, category FROM (SELECT customer_id, category, sum(q) AS q FROM fq GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY q DESC, category) = 1
), fbrand AS (
  SELECT customer_id, brand FROM (SELECT customer_id, brand, sum(q) AS q FROM fq GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY q DESC, brand) = 1
), customers AS (
  SELECT p.customer_id, p.user_pseudo_id, p.gender, (2026 - year(p.birth_date))::INTEGER AS age, p.language_preference,
         p.email_opt_in, p.sms_opt_in, p.push_opt_in, p.whatsapp_opt_in, p.email_verified, p.has_verified_phone,
         CASE WHEN b.user_pseudo_id IS NOT NULL THEN coalesce(loc.geo_country, '') END AS location_country,
         CASE WHEN b.user_pseudo_id IS NOT NULL THEN coalesce(loc.geo_region, '') END AS location_region,
         CASE WHEN b.user_pseudo_id IS NOT NULL THEN coalesce(loc.geo_city, '') END AS location_city,
         CASE WHEN b.user_pseudo_id IS NOT NULL THEN coalesce(dev.device_category, '') END AS preferred_device_category,
         CASE WHEN b.user_pseudo_id IS NOT NULL THEN coalesce(vcat.item_category, '') END AS viewed_top_category,
         CASE WHEN b.user_pseudo_id IS NOT NULL THEN coalesce(vbrand.item_brand, '') END AS viewed_top_brand,
         b.total_events AS ga4_total_events, b.distinct_days_active AS ga4_distinct_days_active,
         b.first_seen AS ga4_first_seen_at, b.last_seen AS ga4_last_seen_at,
         coalesce(o.total_orders, 0) AS total_orders, CAST(coalesce(o.total_revenue, 0) AS DECIMAL(28,4)) AS total_revenue,
         o.avg_order_value, o.first_purchase_at, o.last_purchase_at,
         (DATE '2026-07-01' - CAST(o.last_purchase_at AS DATE))::INTEGER AS recency_days,
         coalesce(r.total_refunds, 0) AS total_refunds,
         CAST(coalesce(r.total_refund_value, 0) AS DECIMAL(28,4)) AS total_refund_value,
         CAST(coalesce(o.total_revenue, 0) - coalesce(r.total_refund_value, 0) AS DECIMAL(29,4)) AS net_revenue,
         fcat.category AS favorite_category, fbrand.brand AS favorite_brand
  FROM stg_profiles p
  LEFT JOIN behavior b ON b.user_pseudo_id = p.user_pseudo_id
  LEFT JOIN loc ON loc.user_pseudo_id = p.user_pseudo_id
  LEFT JOIN dev ON dev.user_pseudo_id = p.user_pseudo_id
  LEFT JOIN vcat ON vcat.user_pseudo_id = p.user_pseudo_id
  LEFT JOIN vbrand ON vbrand.user_pseudo_id = p.user_pseudo_id
  LEFT JOIN ostats o ON o.customer_id = p.customer_id
  LEFT JOIN rstats r ON r.customer_id = p.customer_id
  LEFT JOIN fcat ON fcat.customer_id = p.customer_id
  LEFT JOIN fbrand ON fbrand.customer_id = p.customer_id
)"""

CUSTOMER_360_SQL = f"WITH {CUSTOMERS_CTE} SELECT * FROM customers"

AVERAGE_LTV_SQL = f"WITH {CUSTOMERS_CTE} SELECT avg(net_revenue)::DOUBLE AS average_ltv FROM customers WHERE total_orders > 0"

NEVER_PURCHASED_SQL = f"WITH {CUSTOMERS_CTE} SELECT count(*) FILTER (WHERE total_orders = 0) AS customers FROM customers"

AVERAGE_RECENCY_SQL = f"""WITH {CUSTOMERS_CTE}
SELECT avg(recency_days)::DOUBLE AS average_recency_days FROM customers WHERE total_orders > 0"""

REVENUE_BY_REGION_SQL = f"""WITH {CUSTOMERS_CTE}
SELECT c.location_region AS region, CAST(sum(l.line_amount) AS DECIMAL(38,4)) AS revenue
FROM lines l LEFT JOIN customers c
  ON c.customer_id = l.customer_id AND c.location_region IS NOT NULL AND c.location_region <> ''
GROUP BY 1"""

OPT_IN_RATES_SQL = f"""WITH {CUSTOMERS_CTE}, n AS (SELECT count(*) AS n FROM customers), flags AS (
  SELECT 'Email opt-in' AS flag, count(*) FILTER (WHERE email_opt_in) AS k FROM customers
  UNION ALL SELECT 'SMS opt-in', count(*) FILTER (WHERE sms_opt_in) FROM customers
  UNION ALL SELECT 'Push opt-in', count(*) FILTER (WHERE push_opt_in) FROM customers
  UNION ALL SELECT 'WhatsApp opt-in', count(*) FILTER (WHERE whatsapp_opt_in) FROM customers
  UNION ALL SELECT 'Email verificado', count(*) FILTER (WHERE email_verified) FROM customers
  UNION ALL SELECT 'Telefone verificado', count(*) FILTER (WHERE has_verified_phone) FROM customers
)
SELECT flag, k::DOUBLE / nullif(n, 0) AS share FROM flags, n ORDER BY share DESC, flag"""

REVENUE_BOXPLOT_SQL = f"""WITH {CUSTOMERS_CTE}, banded AS (
  SELECT CASE WHEN recency_days <= 30 THEN '0-30 dias' WHEN recency_days <= 60 THEN '31-60 dias'
              WHEN recency_days <= 90 THEN '61-90 dias' ELSE '90+ dias' END AS band,
         CASE WHEN recency_days <= 30 THEN 1 WHEN recency_days <= 60 THEN 2 WHEN recency_days <= 90 THEN 3 ELSE 4 END
           AS band_order,
         net_revenue AS v
  FROM customers WHERE total_orders > 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY band ORDER BY v) - 1 AS r, count(*) OVER (PARTITION BY band) AS n FROM banded
), q AS (
  SELECT band, band_order,
         max(v) FILTER (WHERE r = floor(n * 0.25)) AS q1, max(v) FILTER (WHERE r = floor(n * 0.5)) AS median,
         max(v) FILTER (WHERE r = floor(n * 0.75)) AS q3, avg(v)::DOUBLE AS mean
  FROM ranked GROUP BY band, band_order
)
SELECT q.band, q.band_order,
       (SELECT max(v) FROM banded b WHERE b.band = q.band AND b.v <= q.q3 + 1.5 * (q.q3 - q.q1))::DOUBLE AS upper_whisker,
       q.q3::DOUBLE AS q3, q.median::DOUBLE AS median, q.mean, q.q1::DOUBLE AS q1,
       (SELECT min(v) FROM banded b WHERE b.band = q.band AND b.v >= q.q1 - 1.5 * (q.q3 - q.q1))::DOUBLE AS lower_whisker
FROM q ORDER BY band_order"""

REFERENCE_SQL.update(
    {
        "resolve_contacts": RESOLVED_CONTACTS_SQL,
        "stg_profiles": STAGED_PROFILES_SQL,
        "customer_refund_stats": CUSTOMER_REFUND_STATS_SQL,
        "favorite_category": FAVORITE_CATEGORY_SQL,
        "favorite_brand": FAVORITE_BRAND_SQL,
        "dim_products": SKU_DIMENSION_SQL,
        "dim_brands": BRAND_DIMENSION_SQL,
        "stg_categories": STAGED_CATEGORIES_SQL,
        "dim_affiliates": AFFILIATE_DIMENSION_SQL,
        "affiliate_detail": AFFILIATE_DETAIL_SQL,
        "dim_date": CALENDAR_SQL,
        "dim_customers": CUSTOMER_360_SQL,
        "average_ltv": AVERAGE_LTV_SQL,
        "never_purchased": NEVER_PURCHASED_SQL,
        "average_recency": AVERAGE_RECENCY_SQL,
        "revenue_by_region": REVENUE_BY_REGION_SQL,
        "opt_in_rates": OPT_IN_RATES_SQL,
        "revenue_boxplot": REVENUE_BOXPLOT_SQL,
    }
)

# ------------------------------------------------------------------ remaining models and cards

def _latest(table: str, key: str) -> str:
    return f"""SELECT * FROM {table}
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY load_id DESC, page DESC, position DESC) = 1"""


STAGED_PROMOTIONS_SQL = f"""WITH cur AS ({_latest('promotions', 'name')})
SELECT name AS promotion_name, description, type AS promotion_type, isactive AS is_active, isarchived AS is_archived,
       hasmaxpriceperitem AS has_max_price_per_item, maxusage AS max_usage, {_iso_utc('lastmodifiedutc')} AS last_modified_at,
       utmsource AS utm_source, utmicampaign AS utm_campaign, conditionsids AS condition_ids_json
FROM cur"""

PROMOTION_DIMENSION_SQL = f"""WITH cur AS ({_latest('promotions', 'name')})
SELECT utmicampaign AS promotion_id, name AS promotion_name, description, type AS promotion_type, isactive AS is_active,
       isarchived AS is_archived, hasmaxpriceperitem AS has_max_price_per_item, maxusage AS max_usage,
       {_iso_utc('lastmodifiedutc')} AS last_modified_at, utmsource AS utm_source, conditionsids AS condition_ids_json
FROM cur"""

STAGED_AFFILIATES_SQL = f"""WITH cur AS ({_latest('affiliates', 'id')})
SELECT id AS affiliate_id, name AS affiliate_name, followupemail AS follow_up_email, storehandle AS store_handle,
       comission AS commission_rate FROM cur"""

STAGED_PRODUCTS_SQL = f"""WITH cur AS ({_latest('products', 'productid')})
SELECT productid AS product_id, productname AS product_name, productreference AS product_reference, description,
       brand, brandid AS brand_id, link,
       CASE WHEN regexp_full_match(categoryid, '[+-]?\\d+') THEN TRY_CAST(categoryid AS INTEGER) END AS category_id,
       pricerange_listprice_lowprice AS list_price_low, pricerange_listprice_highprice AS list_price_high,
       pricerange_sellingprice_lowprice AS selling_price_low, pricerange_sellingprice_highprice AS selling_price_high,
       categories AS category_paths_json, categoriesids AS category_ids_json, productclusters AS product_clusters_json,
       properties AS properties_json, items AS bundle_items_json
FROM cur"""

CHANNEL_DIMENSION_SQL = f"""{_ORDERS}
SELECT DISTINCT channel_id,
       CASE channel_id WHEN 1 THEN 'Site' WHEN 2 THEN 'App' WHEN 4 THEN 'Marketplace' END AS channel_name
FROM stg_orders"""

ORDER_STATUS_DIMENSION_SQL = f"""{_ORDERS}
SELECT DISTINCT order_status_id, order_status_code, order_status_id AS status_name FROM stg_orders"""

PAYMENT_METHOD_DIMENSION_SQL = f"""{_ORDERS}
SELECT DISTINCT payment_type AS payment_method_id, payment_type AS payment_method_name FROM stg_orders"""

STAGED_ORDER_ITEMS_SQL = f"""WITH {CURRENT_ORDERS_CTE}, exploded AS (
  SELECT o.*, unnest(CASE WHEN json_valid(o.items) THEN from_json(o.items, '{_ITEMS_JSON}') END) AS e FROM orders_cur o
)
SELECT clientid AS customer_id, orderid AS order_id, {_iso_utc('authorizeddate')} AS purchased_at,
       coalesce(e.itemId, '') AS item_id, coalesce(e.itemName, '') AS item_name, coalesce(e.brand, '') AS brand,
       coalesce(e.category, '') AS category, coalesce(e.variant, '') AS variant,
       coalesce(e.quantity, 0) AS quantity, coalesce(e.price, 0)::DECIMAL(18,4) AS price
FROM exploded"""

ORDER_LINE_FACT_SQL = f"""WITH {CURRENT_ORDERS_CTE}, {PRODUCTS_CTE}, exploded AS (
  SELECT o.*, unnest(CASE WHEN json_valid(o.items) THEN from_json(o.items, '{_ITEMS_JSON}') END) AS e FROM orders_cur o
), dim_products AS (
  SELECT coalesce(s.itemId, '') AS sku_id, productid AS product_id, brandid AS brand_id, category_id FROM sku
)
SELECT x.clientid AS customer_id, x.orderid AS order_id, d.product_id, d.category_id, d.brand_id,
       x.coupon AS promotion_id, x.paymentnames AS payment_method_id, x.statusdescription AS order_status_id,
       x.saleschannel AS channel_id, nullif(x.affiliateid, '') AS affiliate_id,
       {_iso_utc('x.authorizeddate')} AS purchased_at, CAST({_iso_utc('x.authorizeddate')} AS DATE) AS order_date,
       coalesce(x.e.itemId, '') AS sku_id, coalesce(x.e.itemName, '') AS item_name, coalesce(x.e.brand, '') AS brand,
       coalesce(x.e.category, '') AS category, coalesce(x.e.variant, '') AS variant,
       coalesce(x.e.quantity, 0) AS quantity, coalesce(x.e.price, 0)::DECIMAL(18,4) AS price,
       CAST(coalesce(x.e.quantity, 0) * coalesce(x.e.price, 0) AS DECIMAL(38,4)) AS line_amount
FROM exploded x LEFT JOIN dim_products d ON d.sku_id = coalesce(x.e.itemId, '')"""

MONTHLY_NET_REVENUE_SQL = f"""{_LINES}, months AS (
  SELECT DISTINCT date_trunc('month', order_date)::DATE AS month FROM lines WHERE order_date {_JUNE}
), gross AS (
  SELECT date_trunc('month', order_date)::DATE AS month, sum(line_amount) AS g
  FROM lines WHERE order_date {_JUNE} AND order_status_id <> 'Cancelado' GROUP BY 1
), refunds AS (
  SELECT date_trunc('month', CAST({_iso_utc('authorizeddate')} AS DATE))::DATE AS month, sum(refundvalue) AS r
  FROM orders_cur
  WHERE refundedat IS NOT NULL AND statusdescription <> 'Cancelado'
    AND CAST({_iso_utc('authorizeddate')} AS DATE) {_JUNE}
  GROUP BY 1
)
SELECT m.month, CAST(coalesce(g.g, 0) - coalesce(r.r, 0) AS DECIMAL(38,4)) AS net_revenue
FROM months m LEFT JOIN gross g USING (month) LEFT JOIN refunds r USING (month) ORDER BY m.month"""

TOP_AFFILIATES_SQL = f"""{_LINES}, aff AS ({_latest('affiliates', 'id')})
SELECT coalesce(a.name, 'Sem afiliado') AS affiliate, CAST(sum(l.line_amount) AS DECIMAL(38,4)) AS revenue
FROM lines l LEFT JOIN aff a ON a.id = l.affiliate_id
WHERE l.order_date {_JUNE} AND l.affiliate_id IS NOT NULL
GROUP BY 1 ORDER BY revenue DESC, affiliate LIMIT 5"""

ORDERS_BY_WEEKDAY_SQL = f"""{_ORDERS}, f AS (SELECT *, CAST(purchased_at AS DATE) AS d FROM stg_orders)
SELECT strftime(d, '%A') AS day_name, isodow(d)::INTEGER AS day_of_week,
       coalesce(CASE channel_id WHEN 1 THEN 'Site' WHEN 2 THEN 'App' WHEN 4 THEN 'Marketplace' END, 'Desconhecido') AS channel,
       count(DISTINCT order_id) AS orders
FROM f WHERE d {_JUNE} GROUP BY ALL"""

TRAFFIC_SANKEY_SQL = f"""WITH {SITE_TRAFFIC_CTE}, m AS (
  SELECT medium, sum(sessions)::BIGINT AS s, sum(cart_sessions)::BIGINT AS c, sum(purchasing_sessions)::BIGINT AS p
  FROM fct_traffic WHERE traffic_date {_JUNE} GROUP BY medium
)
SELECT 1 AS step, 'Sessoes no Site' AS source, medium AS target, s AS volume FROM m
UNION ALL SELECT 2, medium, 'Adicionou ao Carrinho', c FROM m
UNION ALL SELECT 3, 'Adicionou ao Carrinho', 'Compra Concluida', p FROM m"""

ORDERS_BOOKMARK_SQL = f"""SELECT max({_iso_utc('creationdate')}) AS bookmark, count(*) AS records FROM shop_orders"""

FILES_AFTER_WATERMARK_SQL = """SELECT source_file, regexp_extract(source_file, '\\d{8}') AS file_date, count(*) AS row_count
FROM ga4_events GROUP BY source_file HAVING regexp_extract(source_file, '\\d{8}') > '20260101'"""

COHORT_RETENTION_SQL = f"""{_ORDERS}, live AS (
  SELECT DISTINCT customer_id, year(purchased_at) * 12 + month(purchased_at) AS m
  FROM stg_orders WHERE order_status_id <> 'Cancelado' AND purchased_at IS NOT NULL
), cohorts AS (SELECT customer_id, min(m) AS cohort FROM live GROUP BY customer_id),
last AS (SELECT max(m) AS last_m FROM live),
seg AS (SELECT customer_id, segment_label FROM customer_segments WHERE segment_label <> 'no_purchase'),
ks AS (SELECT unnest(range(10)) AS k),
base AS (SELECT s.segment_label, c.customer_id, c.cohort FROM cohorts c JOIN seg s USING (customer_id)),
cells AS (
  SELECT b.segment_label, k,
         count(*) FILTER (WHERE b.cohort + k <= (SELECT last_m FROM last)) AS eligible,
         count(*) FILTER (WHERE b.cohort + k <= (SELECT last_m FROM last)
                          AND EXISTS (SELECT 1 FROM live l WHERE l.customer_id = b.customer_id AND l.m = b.cohort + k)) AS active
  FROM base b, ks GROUP BY ALL
)
SELECT segment_label, (SELECT count(*) FROM base x WHERE x.segment_label = c.segment_label) AS customers,
       max(CASE WHEN k = 0 THEN active::DOUBLE / nullif(eligible, 0) END) AS m0,
       max(CASE WHEN k = 1 THEN active::DOUBLE / nullif(eligible, 0) END) AS m1,
       max(CASE WHEN k = 2 THEN active::DOUBLE / nullif(eligible, 0) END) AS m2,
       max(CASE WHEN k = 3 THEN active::DOUBLE / nullif(eligible, 0) END) AS m3,
       max(CASE WHEN k = 4 THEN active::DOUBLE / nullif(eligible, 0) END) AS m4,
       max(CASE WHEN k = 5 THEN active::DOUBLE / nullif(eligible, 0) END) AS m5,
       max(CASE WHEN k = 6 THEN active::DOUBLE / nullif(eligible, 0) END) AS m6,
       max(CASE WHEN k = 7 THEN active::DOUBLE / nullif(eligible, 0) END) AS m7,
       max(CASE WHEN k = 8 THEN active::DOUBLE / nullif(eligible, 0) END) AS m8,
       max(CASE WHEN k = 9 THEN active::DOUBLE / nullif(eligible, 0) END) AS m9
FROM cells c GROUP BY segment_label
ORDER BY CASE segment_label WHEN 'Champions' THEN 0 WHEN 'Loyal' THEN 1 WHEN 'Promising' THEN 2 WHEN 'At Risk' THEN 3
         WHEN 'Hibernating' THEN 4 WHEN 'Lost' THEN 5 ELSE 6 END, segment_label"""

CUSTOMER_BEHAVIOR_SQL = f"""WITH {CUSTOMERS_CTE}
SELECT b.user_pseudo_id, b.total_events, b.distinct_days_active, b.first_seen AS ga4_first_seen_at,
       b.last_seen AS ga4_last_seen_at, coalesce(loc.geo_country, '') AS location_country,
       coalesce(loc.geo_region, '') AS location_region, coalesce(loc.geo_city, '') AS location_city,
       coalesce(dev.device_category, '') AS preferred_device_category,
       coalesce(vcat.item_category, '') AS viewed_top_category, coalesce(vbrand.item_brand, '') AS viewed_top_brand
FROM behavior b
LEFT JOIN loc USING (user_pseudo_id) LEFT JOIN dev USING (user_pseudo_id)
LEFT JOIN vcat USING (user_pseudo_id) LEFT JOIN vbrand USING (user_pseudo_id)"""

ACTIVATION_PROFILE_SQL = f"""WITH {CUSTOMERS_CTE}
SELECT c.customer_id, s.segment_label, c.total_orders, c.recency_days, c.net_revenue
FROM customers c LEFT JOIN customer_segments s ON s.customer_id = c.customer_id"""

REFERENCE_SQL.update(
    {
        "stg_promotions": STAGED_PROMOTIONS_SQL,
        "dim_promotions": PROMOTION_DIMENSION_SQL,
        "stg_affiliates": STAGED_AFFILIATES_SQL,
        "stg_products": STAGED_PRODUCTS_SQL,
        "dim_channel": CHANNEL_DIMENSION_SQL,
        "dim_order_status": ORDER_STATUS_DIMENSION_SQL,
        "dim_payment_methods": PAYMENT_METHOD_DIMENSION_SQL,
        "stg_order_items": STAGED_ORDER_ITEMS_SQL,
        "fct_order_line": ORDER_LINE_FACT_SQL,
        "net_revenue_monthly": MONTHLY_NET_REVENUE_SQL,
        "top_affiliates": TOP_AFFILIATES_SQL,
        "orders_by_weekday": ORDERS_BY_WEEKDAY_SQL,
        "traffic_sankey": TRAFFIC_SANKEY_SQL,
        "orders_bookmark": ORDERS_BOOKMARK_SQL,
        "ga4_files_after_watermark": FILES_AFTER_WATERMARK_SQL,
        "cohort_retention": COHORT_RETENTION_SQL,
        "ga4_customer_behavior": CUSTOMER_BEHAVIOR_SQL,
        "activation_customer_profile": ACTIVATION_PROFILE_SQL,
    }
)

# ------------------------------------------------------------------ snapshots, typing, loads and streams

PRODUCTS_SNAPSHOT_SQL = _latest("products", "productid")
CATEGORIES_SNAPSHOT_SQL = _latest("product_categories", "id")
PROMOTIONS_SNAPSHOT_SQL = _latest("promotions", "name")
AFFILIATES_SNAPSHOT_SQL = _latest("affiliates", "id")

LENIENT_ORDER_TIMES_SQL = f"""SELECT orderid, clientid, {_iso_utc('creationdate')} AS creationdate,
       {_iso_utc('authorizeddate')} AS authorizeddate, totalvalue, shippingvalue, taxvalue, coupon, paymentnames,
       status, statusdescription, saleschannel, affiliateid, {_iso_utc('refundedat')} AS refundedat, refundvalue,
       items, load_id, page, position
FROM shop_orders"""

LOAD_TOTALS_SQL = f"""WITH {SITE_TRAFFIC_CTE}, {KNOWN_EVENTS_CTE}
SELECT (SELECT count(*) FROM traffic) AS traffic_rows,
       (SELECT coalesce(sum(sessions), 0) FROM traffic)::BIGINT AS sessions,
       (SELECT coalesce(sum(cart_sessions), 0) FROM traffic)::BIGINT AS cart_sessions,
       (SELECT coalesce(sum(purchasing_sessions), 0) FROM traffic)::BIGINT AS purchasing_sessions,
       (SELECT count(DISTINCT user_pseudo_id) FROM ev) AS behavior_rows,
       (SELECT count(*) FROM (SELECT DISTINCT user_pseudo_id, traffic_source_name FROM ev
         WHERE event_name IN ('view_promotion', 'select_promotion')
           AND traffic_source_name NOT IN ('', '(direct)', '(email)', '(organic)', '(referral)', '(none)'))) AS promotion_rows,
       (SELECT count(*) FROM known) AS known_ids"""

BOUNDED_BACKFILL_SQL = f"""WITH {SITE_TRAFFIC_CTE}, firsts AS (
  SELECT source_file FROM (SELECT DISTINCT source_file FROM ga4_events) ORDER BY source_file LIMIT 30
)
SELECT * FROM traffic WHERE source_file IN (SELECT source_file FROM firsts)"""

REFERENCE_SQL.update(
    {
        "products_snapshot": PRODUCTS_SNAPSHOT_SQL,
        "categories_snapshot": CATEGORIES_SNAPSHOT_SQL,
        "promotions_snapshot": PROMOTIONS_SNAPSHOT_SQL,
        "affiliates_snapshot": AFFILIATES_SNAPSHOT_SQL,
        "lenient_cast": LENIENT_ORDER_TIMES_SQL,
        "ga4_load_totals": LOAD_TOTALS_SQL,
        "gmv_monthly_sliced": MONTHLY_GMV_SQL,
        "ga4_site_traffic_load": SITE_TRAFFIC_SQL,
        "ga4_bounded_backfill": BOUNDED_BACKFILL_SQL,
        "ga4_site_traffic_stream": SITE_TRAFFIC_SQL,
        "ga4_behavior_load": CUSTOMER_BEHAVIOR_SQL,
        "ga4_force_reload": CUSTOMER_BEHAVIOR_SQL,
        "ga4_known_events_stream": KNOWN_CUSTOMER_EVENTS_SQL,
    }
)

# ------------------------------------------------------------------ data tests, landing report and build counts

ORDERS_WITHOUT_DATE_SQL = f"SELECT * FROM ({ORDER_FACT_SQL}) WHERE order_date IS NULL"

REPEATED_SKUS_SQL = f"""SELECT sku_id AS value, count(*) AS n FROM ({SKU_DIMENSION_SQL})
WHERE sku_id IS NOT NULL GROUP BY sku_id HAVING count(*) > 1"""

ORDERS_WITHOUT_CUSTOMER_SQL = f"""SELECT * FROM ({ORDER_FACT_SQL})
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT identity_cdpid FROM customer_profiles)"""

LANDING_REPORT_SQL = """SELECT 'orders' AS entity, count(*) AS records_read, count(DISTINCT orderid) AS snapshot_rows,
       max(load_id) AS max_load_id FROM shop_orders
UNION ALL SELECT 'products', count(*), count(DISTINCT productid), max(load_id) FROM products
UNION ALL SELECT 'categories', count(*), count(DISTINCT id), max(load_id) FROM product_categories
UNION ALL SELECT 'promotions', count(*), count(DISTINCT name), max(load_id) FROM promotions
UNION ALL SELECT 'affiliates', count(*), count(DISTINCT id), max(load_id) FROM affiliates
UNION ALL SELECT 'profiles', count(*), count(*), max(load_id) FROM customer_profiles"""

# Row counts of every model of a build: (name, kind, statement of its rows).
_BUILD_MODELS = [
    ("stg_categories", "view", STAGED_CATEGORIES_SQL),
    ("stg_promotions", "view", STAGED_PROMOTIONS_SQL),
    ("stg_affiliates", "view", STAGED_AFFILIATES_SQL),
    ("stg_products", "view", STAGED_PRODUCTS_SQL),
    ("stg_profiles", "view", STAGED_PROFILES_SQL),
    ("stg_orders", "view", STAGED_ORDERS_SQL),
    ("stg_order_items", "view", STAGED_ORDER_ITEMS_SQL),
    ("stg_refunds", "view", REFUNDS_SQL),
    ("stg_customer_behavior", "view", CUSTOMER_BEHAVIOR_SQL),
    ("stg_site_traffic", "view", STAGED_SITE_TRAFFIC_SQL),
    ("dim_categories", "table", STAGED_CATEGORIES_SQL),
    ("dim_brands", "table", BRAND_DIMENSION_SQL),
    ("dim_products", "table", SKU_DIMENSION_SQL),
    ("dim_promotions", "table", PROMOTION_DIMENSION_SQL),
    ("dim_affiliates", "table", AFFILIATE_DIMENSION_SQL),
    ("dim_channel", "table", CHANNEL_DIMENSION_SQL),
    ("dim_order_status", "table", ORDER_STATUS_DIMENSION_SQL),
    ("dim_payment_methods", "table", PAYMENT_METHOD_DIMENSION_SQL),
    ("dim_date", "table", CALENDAR_SQL),
    ("dim_customers", "table", CUSTOMER_360_SQL),
    ("fct_customer_orders", "table", ORDER_FACT_SQL),
    ("fct_order_line", "table", ORDER_LINE_FACT_SQL),
    ("fct_site_traffic", "table", TRAFFIC_FACT_SQL),
]

BUILD_MODEL_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS model, '{kind}' AS kind, count(*) AS row_count FROM ({sql})" for name, kind, sql in _BUILD_MODELS
)

REFERENCE_SQL.update(
    {
        "not_null_violations": ORDERS_WITHOUT_DATE_SQL,
        "unique_violations": REPEATED_SKUS_SQL,
        "relationship_violations": ORDERS_WITHOUT_CUSTOMER_SQL,
        "api_extract_load": LANDING_REPORT_SQL,
        "build_star_schema": BUILD_MODEL_COUNTS_SQL,
    }
)


def _rule_sql(rule, models: dict[str, str]) -> str:
    head = f"SELECT '{rule.model}' AS model, '{rule.column}' AS column_name, '{rule.rule}' AS rule"
    child = models[rule.model]
    if rule.rule == "not_null":
        return f"{head}, count(*) FILTER (WHERE {rule.column} IS NULL) AS failures FROM ({child})"
    if rule.rule == "unique":
        return (
            f"{head}, count(*) AS failures FROM (SELECT {rule.column} FROM ({child}) "
            f"WHERE {rule.column} IS NOT NULL GROUP BY {rule.column} HAVING count(*) > 1)"
        )
    parent = models[rule.parent_model]
    return (
        f"{head}, count(*) AS failures FROM ({child}) c WHERE c.{rule.column} IS NOT NULL AND c.{rule.column} "
        f"NOT IN (SELECT {rule.parent_column} FROM ({parent}) WHERE {rule.parent_column} IS NOT NULL)"
    )


def _quality_report_sql() -> str:
    from vitrine.operators.quality import DEFAULT_RULES

    models = {name: sql for name, _, sql in _BUILD_MODELS}
    return "\nUNION ALL ".join(_rule_sql(r, models) for r in DEFAULT_RULES)


# Failure counts of the 88 declared data tests over freshly built models.
QUALITY_REPORT_SQL = _quality_report_sql()

REFERENCE_SQL.update({"quality_report": QUALITY_REPORT_SQL, "nightly_data_run": QUALITY_REPORT_SQL})

ABANDONED_CARTS_SQL = f"""WITH {PROFILES_CTE}, ids AS (
  SELECT *, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS session_id
  FROM (SELECT DISTINCT * FROM ga4_events)
), bought AS (SELECT DISTINCT user_pseudo_id, session_id FROM ids WHERE event_name = 'purchase'),
carts AS (
  SELECT * FROM ids ANTI JOIN bought USING (user_pseudo_id, session_id)
  WHERE event_name = 'add_to_cart' AND session_id IS NOT NULL
), added AS (
  SELECT user_pseudo_id, session_id, to_timestamp(max(event_timestamp) // 1000000) AS cart_at
  FROM carts GROUP BY ALL
), held AS (
  SELECT user_pseudo_id, session_id, count(DISTINCT nullif(i.item_id, '')) AS n, sum(i.price * i.quantity) AS value
  FROM (SELECT user_pseudo_id, session_id, unnest(items) AS i FROM carts) GROUP BY ALL
)
SELECT customer_id, session_id, user_pseudo_id, cart_at, coalesce(n, 0), coalesce(value, 0)::DOUBLE, email_opt_in
FROM added LEFT JOIN held USING (user_pseudo_id, session_id) JOIN stg_profiles USING (user_pseudo_id)
WHERE user_pseudo_id <> ''"""

CAMPAIGN_ATTRIBUTION_SQL = f"""WITH {CURRENT_ORDERS_CTE}, {STAGED_ORDERS_CTE}, {PROFILES_CTE}, touches AS (
  SELECT user_pseudo_id, to_timestamp(event_timestamp // 1000000) AS at, min(traffic_source.name) AS slug
  FROM ga4_events
  WHERE event_name IN ('view_promotion', 'select_promotion') AND event_timestamp IS NOT NULL
    AND traffic_source.name NOT IN ('', '(direct)', '(email)', '(organic)', '(referral)', '(none)')
    AND user_pseudo_id IN (SELECT identity_userpseudoid FROM customer_profiles WHERE identity_userpseudoid <> '')
  GROUP BY ALL
), live AS (
  SELECT o.customer_id, o.revenue, o.purchased_at, p.user_pseudo_id
  FROM stg_orders o LEFT JOIN stg_profiles p ON o.customer_id = p.customer_id AND p.user_pseudo_id <> ''
  WHERE o.purchased_at IS NOT NULL AND o.order_status_id <> 'Cancelado'
), credited AS (
  SELECT live.*, slug FROM live ASOF LEFT JOIN touches
  ON live.user_pseudo_id = touches.user_pseudo_id AND live.purchased_at >= touches.at
)
SELECT slug, count(*), count(DISTINCT customer_id), sum(revenue) FROM credited GROUP BY slug"""

ORDER_STATUS_HISTORY_SQL = """WITH versions AS (
  SELECT DISTINCT orderid, statusdescription AS status, load_id, page, position FROM shop_orders
), marked AS (
  SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w AS starts
  FROM versions WINDOW w AS (PARTITION BY orderid ORDER BY load_id, page, position)
)
SELECT orderid, row_number() OVER w, status, finished_at, lead(finished_at) OVER w,
  row_number() OVER w = count(*) OVER (PARTITION BY orderid)
FROM marked LEFT JOIN extraction_runs USING (load_id) WHERE starts
WINDOW w AS (PARTITION BY orderid ORDER BY load_id, page, position)"""

PRODUCT_AFFINITY_SQL = f"""WITH held AS (
  SELECT DISTINCT order_id, item_id AS sku FROM ({STAGED_ORDER_ITEMS_SQL}) WHERE item_id <> ''
), n AS (SELECT sku, count(*) AS n FROM held GROUP BY sku)
SELECT a.sku, b.sku, count(*), any_value(na.n), any_value(nb.n),
  count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (any_value(na.n)::DOUBLE * any_value(nb.n))
FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku < b.sku
JOIN n na ON na.sku = a.sku JOIN n nb ON nb.sku = b.sku GROUP BY a.sku, b.sku"""

REFERENCE_SQL.update(
    {
        "abandoned_carts": ABANDONED_CARTS_SQL,
        "campaign_attribution": CAMPAIGN_ATTRIBUTION_SQL,
        "order_status_history": ORDER_STATUS_HISTORY_SQL,
        "product_affinity": PRODUCT_AFFINITY_SQL,
        "stg_customer_behavior": CUSTOMER_BEHAVIOR_SQL,
    }
)

PRODUCT_PERFORMANCE_SQL = f"""WITH sold AS (
  SELECT item_id AS sku, sum(quantity) AS units, sum(CAST(quantity * price AS DECIMAL(38,4))) AS revenue
  FROM ({STAGED_ORDER_ITEMS_SQL}) GROUP BY ALL
), seen AS (
  SELECT unnest(items).item_id AS sku, event_name AS step,
    list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS session_id
  FROM ga4_events
), steps AS (
  SELECT sku, count(DISTINCT session_id) FILTER (step IN ('view_item', 'select_item')) AS viewing,
    count(DISTINCT session_id) FILTER (step = 'add_to_cart') AS cart,
    count(DISTINCT session_id) FILTER (step = 'purchase') AS purchasing
  FROM seen GROUP BY sku
), skus AS (
  SELECT sku_id AS sku FROM ({SKU_DIMENSION_SQL}) UNION SELECT sku FROM sold UNION SELECT sku FROM seen
)
SELECT sku, coalesce(viewing, 0), coalesce(cart, 0), coalesce(purchasing, 0), coalesce(units, 0), coalesce(revenue, 0),
  CASE WHEN viewing > 0 THEN cart::DOUBLE / viewing END
FROM skus LEFT JOIN steps USING (sku) LEFT JOIN sold USING (sku) WHERE sku <> ''"""

ORDER_PRICE_AUDIT_SQL = f"""WITH items AS (
  SELECT row_number() OVER () AS n, * FROM ({STAGED_ORDER_ITEMS_SQL}) WHERE purchased_at IS NOT NULL
), versions AS (SELECT * FROM products JOIN extraction_runs USING (load_id)),
in_force AS (
  SELECT i.*, v.* EXCLUDE (items, brand)
    , list_distinct(CASE WHEN json_valid(v.items) THEN from_json(v.items, '[{{"itemId":"VARCHAR"}}]') END) AS skus
  FROM (SELECT DISTINCT purchased_at AS at FROM items) t
  JOIN versions v ON v.finished_at <= t.at::TIMESTAMPTZ
  JOIN items i ON i.purchased_at = t.at
  QUALIFY row_number() OVER (PARTITION BY i.n, v.productid ORDER BY v.load_id DESC, v.page DESC, v.position DESC) = 1
), compared AS (
  SELECT *, pricerange_sellingprice_lowprice AS low, pricerange_sellingprice_highprice AS high
  FROM in_force WHERE item_id <> '' AND list_contains(list_transform(skus, lambda s: s.itemId), item_id)
)
SELECT order_id, item_id, productid, purchased_at, quantity, price, low, high,
  CASE WHEN price < low THEN price - low ELSE price - high END
FROM compared WHERE price < low OR price > high"""

PERSONAL_STOREFRONT_SQL = f"""WITH {PROFILES_CTE}, customers AS (SELECT customer_id, user_pseudo_id FROM stg_profiles),
bought AS (SELECT DISTINCT customer_id, item_id AS sku FROM ({STAGED_ORDER_ITEMS_SQL}) WHERE item_id <> ''),
looked AS (
  SELECT user_pseudo_id, unnest(items).item_id AS sku FROM ga4_events WHERE event_name IN ('view_item', 'select_item', 'add_to_cart')
), interests AS (
  SELECT customer_id, sku FROM bought SEMI JOIN customers USING (customer_id)
  UNION SELECT customer_id, sku FROM looked JOIN customers USING (user_pseudo_id) WHERE user_pseudo_id <> '' AND sku <> ''
), fans AS (SELECT sku, count(*) AS n FROM interests GROUP BY sku),
both_of AS (
  SELECT a.sku AS s, b.sku AS t, count(*) AS n FROM interests a JOIN interests b ON a.customer_id = b.customer_id AND a.sku <> b.sku GROUP BY ALL
), scores AS (
  SELECT customer_id, s AS sku, sum(b.n / sqrt(fs.n * ft.n)) AS score
  FROM interests i JOIN both_of b ON b.t = i.sku JOIN fans fs ON fs.sku = b.s JOIN fans ft ON ft.sku = b.t GROUP BY ALL
), shown AS (
  SELECT c.customer_id, p.sku, round(coalesce(score, 0), 9) AS score, coalesce(n, 0) AS n
  FROM customers c CROSS JOIN (SELECT DISTINCT sku_id AS sku FROM ({SKU_DIMENSION_SQL}) WHERE sku_id <> '') p
  ANTI JOIN bought b ON b.customer_id = c.customer_id AND b.sku = p.sku
  LEFT JOIN scores s ON s.customer_id = c.customer_id AND s.sku = p.sku LEFT JOIN fans f ON f.sku = p.sku
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, n DESC, sku) AS rank, sku, score
FROM shown QUALIFY rank <= 10"""

REFERENCE_SQL.update(
    {
        "product_performance": PRODUCT_PERFORMANCE_SQL,
        "order_price_audit": ORDER_PRICE_AUDIT_SQL,
        "personal_storefront": PERSONAL_STOREFRONT_SQL,
    }
)


def _changes_sql(entity: str, table: str, key: str) -> str:
    return f"""SELECT '{entity}' AS entity, load_id, any_value(records), count(*) FILTER (old IS NULL),
  count(*) FILTER (old <> new), count(*) FILTER (old = new), sum(count(*) FILTER (old IS NULL)) OVER (ORDER BY load_id)
FROM (
  SELECT load_id, new, records, lag(new) OVER (PARTITION BY {key} ORDER BY load_id) AS old
  FROM (
    SELECT {key}, load_id, count(*) OVER (PARTITION BY load_id) AS records, page, position,
      json_merge_patch(to_json(t), '{{"load_id": null, "page": null, "position": null}}')::VARCHAR AS new
    FROM {table} t
    QUALIFY row_number() OVER (PARTITION BY {key}, load_id ORDER BY page DESC, position DESC) = 1
  )
) GROUP BY load_id"""


# What each extraction run changed in the keyed snapshots.
INCREMENTAL_UPSERTS_SQL = "\nUNION ALL ".join(_changes_sql(entity, table, key) for entity, (table, key) in ENTITY_KEYS.items())

PUBLISH_WITH_RETENTION_SQL = """WITH months AS (
  SELECT last_day(CAST(m AS DATE)) AS d FROM generate_series(DATE '2024-07-01', DATE '2026-06-01', INTERVAL 1 MONTH) t(m)
), versions AS (
  SELECT d, (SELECT count(DISTINCT orderid) FROM shop_orders JOIN extraction_runs USING (load_id)
             WHERE CAST(finished_at AT TIME ZONE 'UTC' AS DATE) <= d) AS n, lead(d) OVER (ORDER BY d) AS gone
  FROM months
)
SELECT d, n, gone, (SELECT min(m.d) FROM months m WHERE m.d > gone + 90) FROM versions"""

REFERENCE_SQL.update({"incremental_upserts": INCREMENTAL_UPSERTS_SQL, "publish_with_retention": PUBLISH_WITH_RETENTION_SQL})

CUSTOMER_DATA_ERASURE_SQL = f"""WITH gone AS (
  SELECT identity_cdpid AS id FROM ({PROFILES_DEDUPED_SQL})
  WHERE NOT (descriptive_communicationpreferences_emailoptin OR descriptive_communicationpreferences_smsoptin
    OR descriptive_communicationpreferences_pushoptin OR descriptive_communicationpreferences_whatsappoptin)
), cookies AS (
  SELECT identity_userpseudoid AS id FROM customer_profiles
  WHERE identity_userpseudoid <> '' AND identity_cdpid IN (SELECT id FROM gone)
)
SELECT 'customer_profiles', count(*), count(*) FILTER (identity_cdpid IN (SELECT id FROM gone)), 0 FROM customer_profiles
UNION ALL SELECT 'customer_segments', count(*), count(*) FILTER (customer_id IN (SELECT id FROM gone)), 0 FROM customer_segments
UNION ALL SELECT 'ga4_events', count(*), 0, count(*) FILTER (user_pseudo_id IN (SELECT id FROM cookies)) FROM ga4_events
UNION ALL SELECT 'shop_orders', count(*), 0, count(*) FILTER (clientid IN (SELECT id FROM gone)) FROM shop_orders"""

REFERENCE_SQL["customer_data_erasure"] = CUSTOMER_DATA_ERASURE_SQL
