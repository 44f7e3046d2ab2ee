"""Refresh all dashboard cards for one period over the marts.

Cards read the published marts.  Without a published build, the marts they need (order
lines, orders, traffic, customers, affiliates) are written once to the run folder, so the
32 cards scan stored, date-sorted tables instead of recomputing the model graph each time.  The result
has one row per card row: the card name and the row as JSON.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import metrics as K
from vitrine.plans.models import ShopModels

SHARED_MARTS = ("fct_order_line", "fct_customer_orders", "fct_site_traffic", "dim_customers", "dim_affiliates")


def materialize(spark: SparkSession, models: ShopModels, folder: str, names=SHARED_MARTS) -> dict[str, DataFrame]:
    """Store the marts the cards share."""
    models.store_orders(f"{folder}/_orders")
    return models.materialize_all({name: f"{folder}/{name}" for name in names})


def dashboard_cards(
    marts: dict[str, DataFrame],
    orders_snapshot: DataFrame,
    segments: DataFrame,
    revenue_trend: DataFrame,
    order_volume_trend: DataFrame,
    start=K.DEFAULT_START,
    end=K.DEFAULT_END,
) -> dict[str, DataFrame]:
    """All 32 cards of the dashboard, by card name."""
    lines, orders = marts["fct_order_line"], marts["fct_customer_orders"]
    traffic, customers, affiliates = marts["fct_site_traffic"], marts["dim_customers"], marts["dim_affiliates"]
    # Six cards show one measure each of the same lines: a row per month, computed once.
    months = K.line_measures_monthly(lines, start, end).checkpoint()

    def monthly(measure: str) -> DataFrame:
        return months.select("month", measure)

    cards = {
        "gmv": monthly("gmv"),
        "net_revenue": K.net_revenue_monthly(lines, orders_snapshot, orders, start, end),
        "average_ltv": K.average_ltv(customers),
        "monthly_revenue": K.monthly_revenue(lines),
        "repurchase_rate": K.repurchase_rate(orders),
        "cohort_retention": K.cohort_retention(orders, segments),
        "average_ticket": monthly("average_ticket"),
        "conversion_rate": K.conversion_rate_monthly(traffic, start, end),
        "cancellation_rate": monthly("cancellation_rate"),
        "never_purchased": K.never_purchased(customers),
        "average_recency": K.average_recency(customers),
        "order_count": monthly("orders"),
        "active_customers": monthly("customers"),
        "sales_funnel": K.sales_funnel(traffic, start, end),
        "revenue_boxplot": K.revenue_boxplot(customers),
        "traffic_sankey": K.traffic_sankey(traffic, start, end),
        "revenue_by_region": K.revenue_by_region(lines, customers),
        "affiliate_detail": K.affiliate_detail(affiliates, orders, start, end),
    }
    for status in K.TRACKED_STATUSES:
        cards[f"orders_{status.lower().replace(' ', '_')}"] = K.orders_in_status_monthly(orders, start, end, [status])
    cards.update(
        {
            "skus_sold": monthly("skus"),
            "orders_by_weekday": K.orders_by_weekday(orders, start, end),
            "opt_in_rates": K.opt_in_rates(customers),
            "oldest_open_orders": K.oldest_open_orders(orders, start, end),
            "top_brands": K.top_brands(lines, start, end),
            "top_categories": K.top_categories(lines, start, end),
            "top_affiliates": K.top_affiliates(lines, affiliates, start, end),
            "revenue_trend": K.revenue_trend_window(revenue_trend),
            "order_volume_trend": K.order_volume_trend_window(order_volume_trend),
        }
    )
    return cards


def as_rows(cards: dict[str, DataFrame]) -> DataFrame:
    """One table of all card outputs: (card, row as JSON)."""
    parts = [
        df.select(F.lit(name).alias("card"), F.to_json(F.struct(*df.columns)).alias("row"))
        for name, df in cards.items()
    ]
    return reduce(DataFrame.unionByName, parts)
