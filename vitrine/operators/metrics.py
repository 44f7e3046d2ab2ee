"""Dashboard metrics over the published marts.

``lines`` is ``fct_order_line``, ``orders`` is ``fct_customer_orders``, ``traffic``
is ``fct_site_traffic`` and ``customers`` is ``dim_customers``.  Periods are
inclusive date ranges; the period filter is applied to each fact before anything
else, so it reaches the scan of a stored fact.  "Live" means the order status is
not 'Cancelado'; a metric includes cancelled orders unless it says otherwise.

Every metric is an aggregate whose output is bounded by months, bands, statuses
or a top-k; nothing collects rows on the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.functions.numeric import ratio
from vitrine.functions.timeparse import month_start
from vitrine.operators.marts import channel_name

DEFAULT_START = dt.date(2026, 6, 1)
DEFAULT_END = dt.date(2026, 6, 30)
CANCELLED = "Cancelado"
INVOICED = "Faturado"
# Order statuses tracked by the status cards, in card order.
TRACKED_STATUSES = ("Faturado", "Cancelado", "Faturando", "Preparando Entrega", "Pagamento Aprovado")
# Segment rows of the retention card come first in this order; other labels follow by name.
SEGMENT_ORDER = ("Champions", "Loyal", "Promising", "At Risk", "Hibernating", "Lost")
NO_PURCHASE = "no_purchase"
UNKNOWN_CHANNEL = "Desconhecido"
NO_AFFILIATE = "Sem afiliado"


def in_period(df: DataFrame, start=DEFAULT_START, end=DEFAULT_END, column: str = "order_date") -> DataFrame:
    """Rows whose date column lies in [start, end]; NULL dates are excluded."""
    return df.filter(F.col(column).between(F.lit(start), F.lit(end)))


def _monthly(df: DataFrame, *aggs, column: str = "order_date") -> DataFrame:
    return df.groupBy(month_start(column).alias("month")).agg(*aggs).orderBy("month")


# ------------------------------------------------------------------ shared filter

def slice_lines(
    lines: DataFrame,
    start=DEFAULT_START,
    end=DEFAULT_END,
    categories: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
    channels: Sequence[int] | None = None,
    customers: DataFrame | None = None,
) -> DataFrame:
    """The dashboard's shared filter: period plus optional category, customer region
    and sales channel lists.  An absent list means no filter; NULL never matches."""
    out = in_period(lines, start, end)
    if categories is not None:
        out = out.filter(F.col("category").isin(list(categories)))
    if channels is not None:
        out = out.filter(F.col("channel_id").isin(list(channels)))
    if regions is not None:
        if customers is None:
            raise ValueError("a region filter needs the customer dimension")
        located = customers.filter(F.col("location_region").isin(list(regions))).select("customer_id")
        out = out.join(located, "customer_id", "left_semi")
    return out


# ------------------------------------------------------------------ revenue

def _line_measures() -> dict[str, Column]:
    """What the monthly cards report about order lines, by column name."""
    orders = F.count_distinct("order_id")
    cancelled = F.count_distinct(F.when(F.col("order_status_id") == CANCELLED, F.col("order_id")))
    return {
        "gmv": F.sum("line_amount").cast("decimal(38,4)"),
        "average_ticket": ratio(F.sum("line_amount"), orders),
        "cancellation_rate": ratio(cancelled, orders),
        "orders": orders,
        "customers": F.count_distinct("customer_id"),
        "skus": F.count_distinct("sku_id"),
    }


def line_measures_monthly(lines: DataFrame, start=DEFAULT_START, end=DEFAULT_END, names: Sequence[str] | None = None) -> DataFrame:
    """Some or all monthly measures of order lines, from one scan."""
    measures = _line_measures()
    return _monthly(in_period(lines, start, end), *[measures[name].alias(name) for name in names or measures])


def gmv_monthly(lines: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return line_measures_monthly(lines, start, end, ["gmv"])


def gmv_monthly_sliced(lines, customers, start=DEFAULT_START, end=DEFAULT_END, categories=None, regions=None, channels=None):
    sliced = slice_lines(lines, start, end, categories, regions, channels, customers)
    return _monthly(sliced, F.sum("line_amount").cast("decimal(38,4)").alias("gmv"))


def monthly_revenue(lines: DataFrame) -> DataFrame:
    dated = lines.filter(F.col("order_date").isNotNull())
    return _monthly(dated, F.sum("line_amount").cast("decimal(38,4)").alias("revenue"))


def net_revenue_monthly(
    lines: DataFrame, orders_snapshot: DataFrame, orders: DataFrame, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Live line revenue minus refunds of live orders, by order month.

    Months come from the period's lines of any status.  Refunds are summed per
    month on the order side first, so the join is month to month.
    """
    period_lines = in_period(lines, start, end)
    live = F.col("order_status_id") != CANCELLED
    gross = period_lines.groupBy(month_start("order_date").alias("month")).agg(
        F.coalesce(F.sum(F.when(live, F.col("line_amount"))), F.lit(0)).alias("gross")
    )
    refunded = orders_snapshot.filter(F.col("refundedat").isNotNull()).select(
        F.col("orderid").alias("order_id"), F.col("refundvalue")
    )
    live_orders = in_period(orders, start, end).filter(live).select("order_id", "order_date")
    refunds = (
        refunded.join(live_orders, "order_id")
        .groupBy(month_start("order_date").alias("month"))
        .agg(F.sum("refundvalue").alias("refunds"))
    )
    return (
        gross.join(refunds, "month", "left")
        .select(
            "month",
            (F.col("gross") - F.coalesce(F.col("refunds"), F.lit(0))).cast("decimal(38,4)").alias("net_revenue"),
        )
        .orderBy("month")
    )


def average_ticket(lines: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return line_measures_monthly(lines, start, end, ["average_ticket"])


def order_count_monthly(lines: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return line_measures_monthly(lines, start, end, ["orders"])


def active_customers_monthly(lines: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return line_measures_monthly(lines, start, end, ["customers"])


def skus_sold_monthly(lines: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return line_measures_monthly(lines, start, end, ["skus"])


def cancellation_rate(lines: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return line_measures_monthly(lines, start, end, ["cancellation_rate"])


def orders_in_status_monthly(
    orders: DataFrame, start=DEFAULT_START, end=DEFAULT_END, statuses: Sequence[str] = TRACKED_STATUSES
) -> DataFrame:
    picked = in_period(orders, start, end).filter(F.col("order_status_id").isin(list(statuses)))
    return (
        picked.groupBy(F.col("order_status_id").alias("status"), month_start("order_date").alias("month"))
        .agg(F.count_distinct("order_id").alias("orders"))
        .orderBy("status", "month")
    )


def _top(df: DataFrame, label: str, n: int) -> DataFrame:
    return df.orderBy(F.col("revenue").desc(), F.col(label).asc()).limit(n)


def top_brands(lines: DataFrame, start=DEFAULT_START, end=DEFAULT_END, n: int = 10) -> DataFrame:
    sums = (
        in_period(lines, start, end)
        .filter(F.col("brand") != "")
        .groupBy("brand")
        .agg(F.sum("line_amount").cast("decimal(38,4)").alias("revenue"))
    )
    return _top(sums, "brand", n)


def top_categories(lines: DataFrame, start=DEFAULT_START, end=DEFAULT_END, n: int = 10) -> DataFrame:
    sums = (
        in_period(lines, start, end)
        .filter(F.col("category") != "")
        .groupBy("category")
        .agg(F.sum("line_amount").cast("decimal(38,4)").alias("revenue"))
    )
    return _top(sums, "category", n)


def top_affiliates(lines: DataFrame, affiliates: DataFrame, start=DEFAULT_START, end=DEFAULT_END, n: int = 5) -> DataFrame:
    """Line revenue by affiliate name; lines without an affiliate are dropped.

    Lines are summed per affiliate id before the join, so the join sees one row per
    affiliate however skewed the lines are.
    """
    per_id = (
        in_period(lines, start, end)
        .filter(F.col("affiliate_id").isNotNull())
        .groupBy("affiliate_id")
        .agg(F.sum("line_amount").alias("_revenue"))
    )
    names = affiliates.select("affiliate_id", "affiliate_name")
    named = per_id.join(names, "affiliate_id", "left").select(
        F.coalesce(F.col("affiliate_name"), F.lit(NO_AFFILIATE)).alias("affiliate"), "_revenue"
    )
    sums = named.groupBy("affiliate").agg(F.sum("_revenue").cast("decimal(38,4)").alias("revenue"))
    return _top(sums, "affiliate", n)


def revenue_by_region(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """All-time line revenue by the buyer's clickstream region; unlocated revenue in
    one NULL group.  Lines are pre-aggregated per customer before the join."""
    per_customer = lines.groupBy("customer_id").agg(F.sum("line_amount").alias("_revenue"))
    regions = customers.filter(F.col("location_region").isNotNull() & (F.col("location_region") != "")).select(
        "customer_id", F.col("location_region").alias("region")
    )
    return (
        per_customer.join(regions, "customer_id", "left")
        .groupBy("region")
        .agg(F.sum("_revenue").cast("decimal(38,4)").alias("revenue"))
    )


def affiliate_detail(dim_affiliates_df: DataFrame, orders: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    counts = (
        in_period(orders, start, end)
        .filter(F.col("affiliate_id").isNotNull())
        .groupBy("affiliate_id")
        .agg(F.count_distinct("order_id").alias("_orders"))
    )
    return (
        dim_affiliates_df.join(counts, "affiliate_id", "left")
        .select(
            "affiliate_id",
            "affiliate_name",
            "commission_rate",
            "value_accumulated",
            F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("orders_in_period"),
        )
        .orderBy(F.col("value_accumulated").desc(), F.col("affiliate_id").asc())
    )


# ------------------------------------------------------------------ customers

def _buyers(customers: DataFrame) -> DataFrame:
    return customers.filter(F.col("total_orders") > 0)


def average_ltv(customers: DataFrame) -> DataFrame:
    return _buyers(customers).agg(F.avg("net_revenue").cast("double").alias("average_ltv"))


def never_purchased(customers: DataFrame) -> DataFrame:
    return customers.agg(F.count_if(F.col("total_orders") == 0).alias("customers"))


def average_recency(customers: DataFrame) -> DataFrame:
    return _buyers(customers).agg(F.avg("recency_days").cast("double").alias("average_recency_days"))


# Contact flags of the opt-in card: (label, dim_customers column), in card order.
OPT_IN_FLAGS = (
    ("Email opt-in", "email_opt_in"),
    ("SMS opt-in", "sms_opt_in"),
    ("Push opt-in", "push_opt_in"),
    ("WhatsApp opt-in", "whatsapp_opt_in"),
    ("Email verificado", "email_verified"),
    ("Telefone verificado", "has_verified_phone"),
)


def opt_in_rates(customers: DataFrame) -> DataFrame:
    """Share of all customers with each contact flag true; one aggregate, then unpivoted."""
    counts = customers.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c) == F.lit(True)).alias(f"_{i}") for i, (_, c) in enumerate(OPT_IN_FLAGS)],
    )
    rows = F.inline(
        F.array(
            *[
                F.struct(F.lit(label).alias("flag"), ratio(F.col(f"_{i}"), F.col("_n")).alias("share"))
                for i, (label, _) in enumerate(OPT_IN_FLAGS)
            ]
        )
    )
    return counts.select(rows).orderBy(F.col("share").desc(), F.col("flag").asc())


# Recency bands of the box plot: (label, order, upper bound in days or None).
RECENCY_BANDS = (("0-30 dias", 1, 30), ("31-60 dias", 2, 60), ("61-90 dias", 3, 90), ("90+ dias", 4, None))


def _banded(customers: DataFrame) -> DataFrame:
    label = order = None
    r = F.col("recency_days")
    for name, rank, bound in RECENCY_BANDS:
        if bound is None:
            label, order = label.otherwise(F.lit(name)), order.otherwise(F.lit(rank))
        elif label is None:
            label, order = F.when(r <= bound, F.lit(name)), F.when(r <= bound, F.lit(rank))
        else:
            label, order = label.when(r <= bound, F.lit(name)), order.when(r <= bound, F.lit(rank))
    return _buyers(customers).select(label.alias("band"), order.alias("band_order"), F.col("net_revenue").alias("v"))


def _whiskers(banded: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach observed whiskers: the most extreme band values inside the 1.5 IQR fences.

    ``stats`` has one row per band (at most four), a proven bound, so it is
    broadcast to the per-customer rows.
    """
    fenced = banded.join(F.broadcast(stats), "band")
    iqr = F.col("q3") - F.col("q1")
    upper_fence = F.col("q3") + F.lit(1.5) * iqr
    lower_fence = F.col("q1") - F.lit(1.5) * iqr
    whiskers = fenced.groupBy("band").agg(
        F.max(F.when(F.col("v") <= upper_fence, F.col("v"))).alias("upper_whisker"),
        F.min(F.when(F.col("v") >= lower_fence, F.col("v"))).alias("lower_whisker"),
    )
    return (
        stats.join(whiskers, "band")
        .select(
            "band",
            "band_order",
            F.col("upper_whisker").cast("double"),
            F.col("q3").cast("double"),
            F.col("median").cast("double"),
            F.col("mean").cast("double"),
            F.col("q1").cast("double"),
            F.col("lower_whisker").cast("double"),
        )
        .orderBy("band_order")
    )


QUARTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))


def exact_quantiles(banded: DataFrame, probabilities=QUARTILES, accuracy: int = 10000) -> DataFrame:
    """Exact quantiles v[floor(p*n)] (ascending, zero-based) of ``v`` per ``band``.

    No task ever sorts a whole band.  An approximate pass (``percentile_approx``,
    rank error at most n/accuracy) gives per band and quantile a value bracket
    [lo, hi] whose ranks surely enclose the target rank; one aggregate counts the
    values below ``lo``; only the values inside the bracket (about 4n/accuracy per
    quantile) are ranked exactly, and the one at the target rank is picked.
    Returns one row per band with one column per quantile name.
    """
    eps = 1.0 / accuracy
    bounds = []
    for _, p in probabilities:
        bounds += [max(0.0, p - 2 * eps), min(1.0, p + 2 * eps)]
    stats = banded.groupBy("band", "band_order").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("v", bounds, accuracy).alias("_b")
    )
    targets = stats.select(
        "band",
        "band_order",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("q"),
                        F.floor(F.col("n") * F.lit(p)).alias("t"),
                        F.col("_b")[2 * i].alias("lo"),
                        F.col("_b")[2 * i + 1].alias("hi"),
                    )
                    for i, (name, p) in enumerate(probabilities)
                ]
            )
        ),
    )
    # At most (bands x quantiles) rows: a proven bound, so it is broadcast.
    joined = banded.select("band", "v").join(F.broadcast(targets), "band")
    below = joined.groupBy("band", "q").agg(F.count_if(F.col("v") < F.col("lo")).alias("below"))
    inside = joined.filter((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi"))).select("band", "q", "t", "v")
    # Equal values are counted first, so that a value shared by most rows is one row to rank.
    counted = inside.groupBy("band", "q", "t", "v").agg(F.count(F.lit(1)).alias("_c"))
    up_to = F.sum("_c").over(Window.partitionBy("band", "q").orderBy("v"))
    rank = F.col("t") - F.col("below")
    picked = (
        counted.withColumn("_end", up_to).join(below, ["band", "q"])
        .filter((F.col("_end") - F.col("_c") <= rank) & (rank < F.col("_end")))
    )
    return (
        picked.join(F.broadcast(targets.select("band", "band_order").distinct()), "band")
        .groupBy("band", "band_order")
        .agg(*[F.max(F.when(F.col("q") == name, F.col("v"))).alias(name) for name, _ in probabilities])
    )


def revenue_boxplot(customers: DataFrame) -> DataFrame:
    """Exact quartiles v[floor(p*n)] of buyers' net revenue per recency band, the
    exact mean and the observed whiskers (see ``exact_quantiles``)."""
    banded = _banded(customers)
    quartiles = exact_quantiles(banded)
    means = banded.groupBy("band").agg(F.avg("v").cast("double").alias("mean"))
    return _whiskers(banded, quartiles.join(means, "band"))


def revenue_boxplot_approx(customers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Box-plot statistics with approximate quartiles (rank error below n/accuracy).

    ``percentile_approx`` keeps a fixed-size mergeable sketch per band, so memory
    does not grow with the customer base; the mean stays exact.
    """
    banded = _banded(customers)
    v = F.col("v").cast("double")
    q = F.percentile_approx(v, [p for _, p in QUARTILES], accuracy)
    stats = banded.groupBy("band", "band_order").agg(q.alias("_q"), F.avg("v").alias("mean")).select(
        "band", "band_order", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "mean"
    )
    banded_double = banded.withColumn("v", v)
    return _whiskers(banded_double, stats)


# ------------------------------------------------------------------ repurchase

def _live_orders(orders: DataFrame) -> DataFrame:
    return orders.filter((F.col("order_status_id") != CANCELLED) & F.col("order_date").isNotNull())


def repurchase_rate(orders: DataFrame, windows: Sequence[int] = (30, 60, 90)) -> DataFrame:
    """Share of live buyers whose second live order came at most N days after the first.

    The first two orders per customer come from ``row_number() <= 2``, which Spark
    limits per task before the shuffle, so a customer with many orders moves only
    two rows.
    """
    w = Window.partitionBy("customer_id").orderBy("order_date")
    firsts = (
        _live_orders(orders)
        .select("customer_id", "order_date", F.row_number().over(w).alias("_pos"))
        .filter(F.col("_pos") <= 2)
        .groupBy("customer_id")
        .agg(
            F.min(F.when(F.col("_pos") == 1, F.col("order_date"))).alias("first"),
            F.min(F.when(F.col("_pos") == 2, F.col("order_date"))).alias("second"),
        )
    )
    gap = F.datediff("second", "first")
    counts = firsts.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(gap <= n).alias(f"_{n}") for n in windows]
    )
    rows = F.inline(
        F.array(
            *[
                F.struct(F.lit(n).cast("int").alias("window_days"), ratio(F.col(f"_{n}"), F.col("_n")).alias("repurchase_rate"))
                for n in windows
            ]
        )
    )
    return counts.select(rows).orderBy("window_days")


def _month_index(c):
    return F.year(c) * 12 + F.month(c)


def cohort_retention(orders: DataFrame, segments: DataFrame, months: int = 10) -> DataFrame:
    """Per segment: customers and retention m0..m(months-1) of acquisition cohorts.

    Live orders are reduced to distinct (customer, month) pairs first, so a
    customer's rows are bounded by the months spanned.  ``mk`` divides customers
    active k months after their cohort month by customers whose cohort month plus
    k is not after the last live month overall (NULL when none).
    """
    active = _live_orders(orders).select("customer_id", _month_index("order_date").alias("m")).distinct()
    by_customer = Window.partitionBy("customer_id")
    offsets = active.withColumn("cohort", F.min("m").over(by_customer)).withColumn("k", F.col("m") - F.col("cohort"))
    per_customer = offsets.groupBy("customer_id", "cohort").agg(
        *[F.max(F.col("k") == k).alias(f"a{k}") for k in range(months)]
    )
    last_month = active.agg(F.max("m").alias("last_m"))
    labelled = segments.filter(F.col("segment_label") != NO_PURCHASE).select("customer_id", "segment_label")
    rows = per_customer.join(labelled, "customer_id").crossJoin(F.broadcast(last_month))
    aggs = [F.count(F.lit(1)).alias("customers")]
    for k in range(months):
        eligible = F.col("cohort") + k <= F.col("last_m")
        aggs.append(ratio(F.count_if(eligible & F.col(f"a{k}")), F.count_if(eligible)).alias(f"m{k}"))
    result = rows.groupBy("segment_label").agg(*aggs)
    order = F.lit(len(SEGMENT_ORDER))
    for i, label in reversed(list(enumerate(SEGMENT_ORDER))):
        order = F.when(F.col("segment_label") == label, F.lit(i)).otherwise(order)
    return result.orderBy(order, F.col("segment_label"))


# ------------------------------------------------------------------ traffic

def _traffic(traffic: DataFrame, start, end) -> DataFrame:
    return in_period(traffic, start, end, column="traffic_date")


def conversion_rate_monthly(traffic: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return _monthly(
        _traffic(traffic, start, end),
        ratio(F.sum("purchasing_sessions"), F.sum("sessions")).alias("conversion_rate"),
        column="traffic_date",
    )


# Funnel steps: (step, stage label, traffic column).
FUNNEL_STEPS = ((1, "Sessoes", "sessions"), (2, "Adicoes ao carrinho", "cart_sessions"), (3, "Compra", "purchasing_sessions"))


def sales_funnel(traffic: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    sums = _traffic(traffic, start, end).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for _, _, c in FUNNEL_STEPS]
    )
    rows = F.inline(
        F.array(
            *[
                F.struct(F.lit(step).alias("step"), F.lit(stage).alias("stage"), F.col(c).alias("sessions"))
                for step, stage, c in FUNNEL_STEPS
            ]
        )
    )
    return sums.select(rows).orderBy("step")


SITE = "Sessoes no Site"
CART = "Adicionou ao Carrinho"
PURCHASE = "Compra Concluida"


def traffic_sankey(traffic: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    sums = _traffic(traffic, start, end).groupBy("medium").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("sessions", "cart_sessions", "purchasing_sessions")]
    )
    edges = F.inline(
        F.array(
            F.struct(F.lit(1).alias("step"), F.lit(SITE).alias("source"), F.col("medium").alias("target"), F.col("sessions").alias("volume")),
            F.struct(F.lit(2).alias("step"), F.col("medium").alias("source"), F.lit(CART).alias("target"), F.col("cart_sessions").alias("volume")),
            F.struct(F.lit(3).alias("step"), F.lit(CART).alias("source"), F.lit(PURCHASE).alias("target"), F.col("purchasing_sessions").alias("volume")),
        )
    )
    return sums.select(edges).orderBy("step", "source", "target")


# ------------------------------------------------------------------ orders

def orders_by_weekday(orders: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Distinct orders by weekday (English name, Monday = 1) and channel name.

    Calendar attributes and channel names are computed from the same expressions
    that build the date and channel dimensions, so no join is needed.
    """
    d = F.col("order_date")
    return (
        in_period(orders, start, end)
        .groupBy(
            F.date_format(d, "EEEE").alias("day_name"),
            (F.weekday(d) + 1).cast("int").alias("day_of_week"),
            F.coalesce(channel_name(), F.lit(UNKNOWN_CHANNEL)).alias("channel"),
        )
        .agg(F.count_distinct("order_id").alias("orders"))
        .orderBy("day_of_week", "channel")
    )


def oldest_open_orders(orders: DataFrame, start=DEFAULT_START, end=DEFAULT_END, n: int = 5) -> DataFrame:
    """The n oldest orders in the period neither invoiced nor cancelled (a top-k)."""
    open_orders = in_period(orders, start, end).filter(~F.col("order_status_id").isin(INVOICED, CANCELLED))
    return (
        open_orders.orderBy(F.col("order_date").asc(), F.col("order_id").asc())
        .limit(n)
        .select(
            "order_id",
            "order_date",
            F.col("order_status_id").alias("status"),
            channel_name().alias("channel"),
            F.col("payment_method_id").alias("payment"),
            "revenue",
        )
    )


# ------------------------------------------------------------------ trends

def _trend_window(trend: DataFrame, columns: Sequence[str], days: int) -> DataFrame:
    last_actual = trend.filter(~F.col("is_forecast")).agg(F.max("day").alias("_last"))
    recent = F.col("day") >= F.date_sub(F.col("_last"), days - 1)
    return (
        trend.crossJoin(F.broadcast(last_actual))
        .filter(F.col("is_forecast") | recent)
        .select("day", *columns)
        .orderBy("day")
    )


def revenue_trend_window(trend: DataFrame, days: int = 30) -> DataFrame:
    """All forecast rows plus actual rows from ``days - 1`` days before the last actual day."""
    return _trend_window(trend, ["actual_revenue", "predicted_revenue"], days)


def order_volume_trend_window(trend: DataFrame, days: int = 30) -> DataFrame:
    return _trend_window(trend, ["actual_order_count", "predicted_order_count"], days)
