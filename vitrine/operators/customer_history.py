"""Customer 360 as it stood at each month end, for charts that need point-in-time values.

A landed record exists from the day its extraction run finished, an event from the date of its
export file.  Every version of a profile or order is current for a span of months.  Orders are added
up per customer and span, and events into running totals, before anything is repeated by month: what
is repeated is as large as the result, not as the inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.functions.timeparse import utc_date, yyyymmdd_date
from vitrine.operators import clickstream as E
from vitrine.operators import marts as M
from vitrine.operators import staging as S
from vitrine.operators.snapshots import latest_records
from vitrine.sources.ga4_files import file_date

MONTH = "month_end"


def month_ends(first: dt.date, last: dt.date) -> Column:
    """The last days of all months from that of ``first`` to that of ``last``."""
    starts = F.sequence(F.lit(first.replace(day=1)), F.lit(last.replace(day=1)), F.expr("interval 1 month"))
    return F.transform(starts, F.last_day)


def current_versions(landed: DataFrame, runs: DataFrame, key: str, months: Column) -> DataFrame:
    """Landed records with ``months``, the month ends at which they are the newest of their key.

    Records of a run that is not in ``runs`` (load_id, finished_at) do not exist yet.  A key is
    reduced to one record per month before its versions are compared, however often it was sent.
    """
    finished = runs.groupBy("load_id").agg(F.last_day(utc_date(F.min("finished_at"))).alias("_since"))
    monthly = latest_records(landed.join(finished.filter("_since is not null"), "load_id"), [key, "_since"])
    newer = Window.partitionBy(key).orderBy("load_id", "page", "position").rowsBetween(1, Window.unboundedFollowing)
    spans = monthly.withColumn("_until", F.min("_since").over(newer))
    current = F.filter(months, lambda m: (m >= F.col("_since")) & (F.col("_until").isNull() | (m < F.col("_until"))))
    return spans.withColumn("months", current).filter(F.size("months") > 0).select(*landed.columns, "months")


def _each_month(table: DataFrame) -> DataFrame:
    return table.withColumn(MONTH, F.explode("months")).drop("months")


def dim_customers_history(
    profiles: DataFrame, orders: DataFrame, events: DataFrame, runs: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """One row per month end and customer with a profile by then: the columns of ``dim_customers``,
    computed from what had landed by that day.

    Records count even if they carry later dates, so ``recency_days`` can be negative.
    """
    months, at = month_ends(first, last), [MONTH]
    known = current_versions(profiles, runs, "identity_cdpid", months)
    customers = _each_month(S.stg_profiles(known, keep=["months"])).withColumn(
        "age", (F.year(MONTH) - F.year("birth_date")).cast("int")
    )

    landed = current_versions(orders, runs, "orderid", months)
    items = S.stg_order_items(landed, keep=["months"])

    known_events = E.known_customer_events(events, profiles)
    dated = known_events.withColumn("_since", F.last_day(yyyymmdd_date(file_date())))
    behavior = E.behavior_over_time(E.behavior_partials(dated.filter("_since is not null"), ["_since"]), "_since")
    until = F.lead("_since").over(Window.partitionBy("user_pseudo_id").orderBy("_since"))
    current = F.filter(months, lambda m: (m >= F.col("_since")) & (F.col("_until").isNull() | (m < F.col("_until"))))
    return M.dim_customers(
        customers,
        _each_month(behavior.withColumn("_until", until).withColumn("months", current)).drop("_since", "_until"),
        _order_stats(S.stg_orders(landed, keep=["months"])),
        _refund_stats(S.stg_refunds(landed, keep=["months"])),
        M.favorite_category(_quantities(items, "category"), at),
        M.favorite_brand(_quantities(items, "brand"), at),
        as_of=F.col(MONTH),
        at=at,
    )


def _order_stats(orders: DataFrame) -> DataFrame:
    """``customer_order_stats`` of each month."""
    spans = orders.groupBy("customer_id", "months").agg(
        F.count(F.lit(1)).alias("n"), F.count("revenue").alias("priced"), F.sum("revenue").alias("revenue"),
        F.min("purchased_at").alias("first"), F.max("purchased_at").alias("last"),
    )
    return _each_month(spans).groupBy(MONTH, "customer_id").agg(
        F.sum("n").alias("total_orders"),
        F.sum("revenue").cast(M.SUM_MONEY).alias("total_revenue"),
        F.try_divide(F.sum("revenue").cast("double"), F.sum("priced")).alias("avg_order_value"),
        F.min("first").alias("first_purchase_at"),
        F.max("last").alias("last_purchase_at"),
    )


def _refund_stats(refunds: DataFrame) -> DataFrame:
    """``customer_refund_stats`` of each month."""
    spans = refunds.groupBy("customer_id", "months").agg(F.count(F.lit(1)).alias("n"), F.sum("refund_value").alias("value"))
    return _each_month(spans).groupBy(MONTH, "customer_id").agg(
        F.sum("n").alias("total_refunds"), F.sum("value").cast(M.SUM_MONEY).alias("total_refund_value")
    )


def _quantities(items: DataFrame, value: str) -> DataFrame:
    """Purchased quantities of each month by customer and ``value``."""
    spans = items.groupBy("customer_id", "months", value).agg(F.sum("quantity").alias("quantity"))
    # With all spans of a customer in one place, what is repeated by month is added up without a shuffle.
    return _each_month(spans.repartition("customer_id"))
