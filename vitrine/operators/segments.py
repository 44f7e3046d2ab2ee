"""Customer segmentation by recency, frequency and monetary value (RFM).

Buyers get a 1-5 score on each axis from quintile cut points of the whole buyer
base, and the scores map to the retention dashboard's labels; customers without
an order are ``no_purchase``.  Cut points come from ``percentile_approx`` in one
global aggregate of fixed size, so scoring is a plain projection over customers:
no global sort and no single-task window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUINTILES = [0.2, 0.4, 0.6, 0.8]


def _score(value: Column, cuts: Column, higher_is_better: bool = True) -> Column:
    """1-5 by how many cut points the value exceeds (reversed when lower is better)."""
    above = sum(F.when(value > cuts[i], 1).otherwise(0) for i in range(len(QUINTILES)))
    score = F.lit(1) + above
    return score if higher_is_better else F.lit(6) - score


def rfm_segments(customers: DataFrame, scored_at: dt.datetime | None = None) -> DataFrame:
    """Assign every customer of the customer-360 view one segment label."""
    buyers = customers.filter(F.col("total_orders") > 0)
    cuts = buyers.agg(
        F.percentile_approx(F.col("recency_days").cast("double"), QUINTILES, 10000).alias("r_cuts"),
        F.percentile_approx(F.col("total_orders").cast("double"), QUINTILES, 10000).alias("f_cuts"),
        F.percentile_approx(F.col("net_revenue").cast("double"), QUINTILES, 10000).alias("m_cuts"),
    )
    scored = customers.crossJoin(F.broadcast(cuts)).select(
        "customer_id",
        "total_orders",
        _score(F.coalesce(F.col("recency_days"), F.lit(10**6)).cast("double"), F.col("r_cuts"), False).alias("r"),
        _score(F.col("total_orders").cast("double"), F.col("f_cuts")).alias("f"),
        _score(F.col("net_revenue").cast("double"), F.col("m_cuts")).alias("m"),
    )
    fm = (F.col("f") + F.col("m")) / 2
    label = (
        F.when(F.col("total_orders") == 0, F.lit("no_purchase"))
        .when((F.col("r") >= 4) & (fm >= 4), F.lit("Champions"))
        .when((F.col("r") >= 3) & (fm >= 3), F.lit("Loyal"))
        .when(F.col("r") >= 4, F.lit("Promising"))
        .when((F.col("r") <= 2) & (fm >= 3), F.lit("At Risk"))
        .when(F.col("r") == 3, F.lit("Hibernating"))
        .otherwise(F.lit("Lost"))
    )
    stamp = F.current_timestamp() if scored_at is None else F.lit(scored_at).cast("timestamp")
    return scored.select("customer_id", label.alias("segment_label"), stamp.alias("scored_at"))
