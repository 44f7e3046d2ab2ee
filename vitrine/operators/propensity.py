"""How likely each customer is to redeem each active campaign, and which one to send next.

A logistic regression on what a customer did before a day predicts redemptions in the 90 days from
then on.  It is trained on the last such periods that are over when the prediction is made.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.clickstream import campaign_touches

HORIZON = dt.timedelta(days=90)
# Past periods to learn from, and how far the weight of a feature is expected to lie from 0 (for a
# feature of unit variance): with few redemptions the propensities stay close to their mean.
PERIODS = 3
SPREAD = 0.1
PAIR = ["customer_id", "promotion_id"]
OPT_INS = ["email_opt_in", "sms_opt_in", "push_opt_in", "whatsapp_opt_in"]
# What is known of a customer alone, and all that a propensity follows from.
CUSTOMER = [*OPT_INS, "orders", "recent_orders", "coupon_orders"]
FEATURES = [*CUSTOMER, "campaign_orders", "redeemed", "touches"]
# Rows of the result that one task makes, about.
TASK_ROWS = 1_000_000
# Keeps propensities off 0 and 1.
LEAST = 1e-6


def _between(first: dt.datetime | None, end: dt.datetime):
    before = F.col("purchased_at") < F.lit(end)
    return before if first is None else before & (F.col("purchased_at") >= F.lit(first))


def customer_features(profiles: DataFrame, orders: DataFrame, touches: DataFrame, day: dt.date) -> DataFrame:
    """One row per customer with what was known when ``day`` began: the numbers of ``CUSTOMER`` and, by
    campaign, the maps ``redeemed`` and ``touches``.  ``touches`` are the ``campaign_touches`` of known
    customers.
    """
    end = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    recent = _between(end - HORIZON, end)
    past = orders.filter(_between(None, end))
    by_customer = past.groupBy("customer_id").agg(
        F.log1p(F.count(F.lit(1))).alias("orders"),
        F.log1p(F.count_if(recent)).alias("recent_orders"),
        F.log1p(F.count_if(F.col("coupon") != "")).alias("coupon_orders"),
    )
    dated = (F.col("event_datetime") < F.lit(end)) & (F.col("event_date") < day.strftime("%Y%m%d"))
    redeemed = _by_campaign(past, "customer_id", "coupon", "redeemed")
    touches = _by_campaign(touches.filter(dated), "user_pseudo_id", "traffic_source_name", "touches")
    opt_ins = [F.col(c).cast("double").alias(c) for c in OPT_INS]
    known = profiles.select("customer_id", "user_pseudo_id", *opt_ins).join(by_customer, "customer_id", "left")
    return known.join(redeemed, "customer_id", "left").join(touches, "user_pseudo_id", "left").drop("user_pseudo_id").fillna(0.0)


def _by_campaign(rows: DataFrame, key: str, campaign: str, output: str) -> DataFrame:
    """Per ``key`` a map from campaign to log(1 + number of rows)."""
    counts = rows.filter(F.col(campaign).isNotNull()).groupBy(key, campaign).agg(F.log1p(F.count(F.lit(1))).alias("n"))
    return counts.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct(campaign, "n"))).alias(output))


def campaign_orders(campaigns: DataFrame, orders: DataFrame, day: dt.date) -> DataFrame:
    """``campaigns`` (promotion_id) with how much each was redeemed in the 90 days before ``day``."""
    end = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    recent = orders.filter(_between(end - HORIZON, end)).groupBy(F.col("coupon").alias("promotion_id"))
    counts = recent.agg(F.log1p(F.count(F.lit(1))).alias("campaign_orders"))
    return campaigns.join(counts, "promotion_id", "left").fillna(0.0)


def _of(values: str, campaign) -> Column:
    return F.coalesce(F.try_element_at(values, campaign), F.lit(0.0))


def training_counts(customers: DataFrame, campaigns: DataFrame, redeemed: DataFrame) -> DataFrame:
    """How many pairs of a customer and a campaign have the same ``FEATURES`` and ``label`` (1 if in
    ``redeemed``).

    Nearly all pairs have nothing in common, so they are counted by multiplying the numbers of
    customers and of campaigns that are alike; only the others are listed.
    """
    later = redeemed.groupBy("customer_id").agg(F.collect_list("promotion_id").alias("later"))
    alike = customers.groupBy(*CUSTOMER).agg(F.count(F.lit(1)).alias("n")).crossJoin(
        F.broadcast(campaigns.groupBy("campaign_orders").agg(F.count(F.lit(1)).alias("m")))
    )
    nothing = [F.lit(0.0).alias(c) for c in ("redeemed", "touches", "label")]
    keys = [F.coalesce(c, F.array().cast("array<string>")) for c in (F.map_keys("redeemed"), F.map_keys("touches"), F.col("later"))]
    related = (
        customers.join(later, "customer_id", "left")
        .withColumn("promotion_id", F.explode(F.array_distinct(F.concat(*keys)))).join(F.broadcast(campaigns), "promotion_id")
    )
    values = [_of(c, F.col("promotion_id")).alias(c) for c in ("redeemed", "touches")]
    label = F.coalesce(F.array_contains("later", F.col("promotion_id")), F.lit(False)).cast("double").alias("label")
    # Each of these moves from the pairs with nothing in common to those like itself.
    moves = F.array(F.struct(*nothing, F.lit(-1).cast("long").alias("pairs")), F.struct(*values, label, F.lit(1).cast("long").alias("pairs")))
    return alike.select(*CUSTOMER, "campaign_orders", *nothing, (F.col("n") * F.col("m")).alias("pairs")).unionByName(
        related.select(*CUSTOMER, "campaign_orders", F.inline(moves))
    )


def redemptions(orders: DataFrame, day: dt.date) -> DataFrame:
    """Distinct (customer_id, promotion_id) of orders with a coupon in the 90 days from ``day`` on."""
    first = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return orders.filter(_between(first, first + HORIZON)).select("customer_id", F.col("coupon").alias("promotion_id")).distinct()


def next_campaign(profiles: DataFrame, promotions: DataFrame, orders: DataFrame, events: DataFrame, as_of: dt.date) -> DataFrame:
    """Each customer's propensity to redeem each active campaign in the 90 days from ``as_of`` on, ranked.

    Nothing that happened at or after ``as_of`` is read.  If nobody redeemed a campaign in the
    training period, all propensities are alike.
    """
    # Stored, as every period reads them again.
    campaigns = promotions.filter("is_active").select("promotion_id").distinct().checkpoint()
    profiles = profiles.select("customer_id", "user_pseudo_id", *OPT_INS).checkpoint()
    orders = orders.select("customer_id", "coupon", "purchased_at").checkpoint()
    touches = campaign_touches(events).select("user_pseudo_id", "traffic_source_name", "event_datetime", "event_date").checkpoint()
    periods = []
    for n in range(1, PERIODS + 1):
        day = as_of - n * HORIZON
        known = customer_features(profiles, orders, touches, day).checkpoint()
        periods.append(training_counts(known, campaign_orders(campaigns, orders, day), redemptions(orders, day)))
    counts = reduce(DataFrame.unionByName, periods).groupBy(*FEATURES, "label").agg(F.sum("pairs").cast("double").alias("pairs"))
    examples = counts.filter("pairs > 0").checkpoint()
    moments = [F.sum(F.col("pairs") * F.col(c) ** power) for c in FEATURES for power in (1, 2)]
    rows, redeemed, *sums = examples.agg(F.sum("pairs"), F.sum(F.col("pairs") * F.col("label")), *moments).first()
    weights, log_odds = dict.fromkeys(FEATURES, 0.0), None
    if rows and 0 < redeemed < rows:
        # Scaled here: the estimator's own scaling does not take weights for numbers of rows.
        variances = ((square - total**2 / rows) / (rows - 1) for total, square in zip(sums[::2], sums[1::2], strict=True))
        spread = {c: math.sqrt(v) if v > 1e-12 else math.inf for c, v in zip(FEATURES, variances, strict=True)}
        scaled = examples.select("label", "pairs", *((F.col(c) / F.lit(spread[c])).alias(c) for c in FEATURES))
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(scaled)
        model = LogisticRegression(regParam=1 / (rows * SPREAD**2), standardization=False, weightCol="pairs").fit(vectors)
        # Applied as a plain expression: a fitted model holds its session, which tasks cannot always take along.
        log_odds = float(model.intercept)
        weights = {c: float(w) / spread[c] for c, w in zip(FEATURES, model.coefficients, strict=True)}

    def scored(campaign: Column) -> Column:
        odds = F.lit(log_odds) + sum(F.col(c) * weights[c] for c in CUSTOMER) + campaign["campaign_orders"] * weights["campaign_orders"]
        for c in ("redeemed", "touches"):
            odds += _of(c, campaign["promotion_id"]) * weights[c]
        chance = F.lit(LEAST) if log_odds is None else F.greatest(F.lit(LEAST), F.least(1 / (1 + F.exp(-odds)), F.lit(1 - LEAST)))
        return F.struct((-chance).alias("order"), campaign["promotion_id"].alias("promotion_id"))

    # Each customer's campaigns are ranked within the row, so pairs are neither shuffled nor sorted as rows.
    every = campaign_orders(campaigns, orders, as_of).agg(F.collect_list(F.struct("promotion_id", "campaign_orders")).alias("campaigns"))
    today = customer_features(profiles, orders, touches, as_of)
    today = today.repartition(int((rows or 0) / PERIODS / TASK_ROWS) + 1, "customer_id").crossJoin(F.broadcast(every))
    ranked = today.select("customer_id", F.posexplode(F.array_sort(F.transform("campaigns", scored))).alias("place", "campaign"))
    return ranked.select(
        "customer_id", "campaign.promotion_id", (-F.col("campaign.order")).alias("propensity"), (F.col("place") + 1).alias("campaign_rank")
    )
