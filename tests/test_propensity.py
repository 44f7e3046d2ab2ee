"""Campaign propensities beat a constant rate on a later period, and never look ahead."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from vitrine.operators.propensity import CUSTOMER, FEATURES, HORIZON, PAIR, next_campaign, redemptions, training_counts
from vitrine.plans import jobs


def test_log_loss_is_below_that_of_a_constant(spark):
    folder, day = data_dir("sf0.1"), dt.date(2025, 12, 1)
    orders = jobs.stg_orders(spark, folder)
    redeemed = redemptions(orders, day).withColumn("now", F.lit(1))
    earlier = redemptions(orders, day - HORIZON).withColumn("before", F.lit(1))
    scored = jobs.next_campaign(spark, folder, day).join(redeemed, PAIR, "left").join(earlier, PAIR, "left")
    rows = scored.fillna(0).collect()
    rate = sum(r["before"] for r in rows) / len(rows)
    assert sum(r["now"] for r in rows) >= 20 and all(0 < r["propensity"] < 1 for r in rows)

    def log_loss(chance):
        return -sum(math.log(chance(r) if r["now"] else 1 - chance(r)) for r in rows) / len(rows)

    assert log_loss(lambda r: r["propensity"]) < log_loss(lambda r: rate)


def test_later_orders_and_events_change_nothing(spark):
    folder, day = data_dir("sf0.001"), dt.date(2026, 4, 1)
    profiles, promotions = jobs.stg_profiles(spark, folder), jobs.dim_promotions(spark, folder)
    orders, events = jobs.stg_orders(spark, folder), jobs.known_customer_events(spark, folder)
    whole = next_campaign(profiles, promotions, orders, events, day)
    past = next_campaign(profiles, promotions, orders.filter("purchased_at < '2026-04-01'"), events.filter("event_date < '20260401'"), day)
    assert_same_rows(past.collect(), whole.collect())
    assert whole.count() == profiles.count() * promotions.filter("is_active").select("promotion_id").distinct().count()
    # Without any order all customers are alike, and ties go to the smaller campaign.
    nobody = next_campaign(profiles, promotions, orders.limit(0), events, day)
    assert nobody.select("propensity").distinct().count() == 1
    assert nobody.filter("campaign_rank = 1").select("promotion_id").distinct().count() == 1


def test_pairs_are_counted_without_being_listed(spark):
    # Customers with redemptions and touches of a few of four campaigns; "gone" is no longer active.
    redeemed = {"a": {"x": 1.0, "gone": 2.0}, "b": {}, "c": None, "d": {"y": 1.0}}
    touches = {"a": {"x": 3.0}, "b": None, "c": {"z": 1.0}, "d": {"gone": 1.0}}
    later = {("a", "y"), ("c", "z"), ("b", "gone"), ("nobody", "x")}
    size = {"x": 2.0, "y": 0.0, "z": 0.0, "w": 0.0}
    own = {c: [float(c == "a")] * len(CUSTOMER) for c in redeemed}
    schema = "customer_id string, " + "".join(f"{c} double, " for c in CUSTOMER) + "redeemed map<string,double>, touches map<string,double>"
    customers = spark.createDataFrame([(c, *own[c], redeemed[c], touches[c]) for c in redeemed], schema)
    campaigns = spark.createDataFrame(list(size.items()), "promotion_id string, campaign_orders double")
    counted = training_counts(customers, campaigns, spark.createDataFrame(sorted(later), "customer_id string, promotion_id string"))
    found = counted.groupBy(*FEATURES, "label").agg(F.sum("pairs").alias("pairs")).filter("pairs != 0").collect()
    expected = Counter(
        (*own[c], size[p], (redeemed[c] or {}).get(p, 0.0), (touches[c] or {}).get(p, 0.0), float((c, p) in later)) for c in own for p in size
    )
    assert_same_rows(found, [(*values, n) for values, n in expected.items()])
