"""Daily revenue and order-count forecast for the trend charts.

Model: a least-squares linear trend over the day number plus a day-of-week
offset (the mean residual of each weekday).  Every fit statistic is a Spark
aggregate over the daily series (one row per day), and the 90 future days are
generated with ``sequence``; fitted values are reported for past days too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def daily_actuals(orders: DataFrame) -> DataFrame:
    """Daily live revenue and order counts from the order fact (cancelled excluded)."""
    live = orders.filter((F.col("order_status_id") != "Cancelado") & F.col("order_date").isNotNull())
    return live.groupBy(F.col("order_date").alias("day")).agg(
        F.sum("revenue").cast("double").alias("actual_revenue"),
        F.count_distinct("order_id").alias("actual_order_count"),
    )


def _fit(series: DataFrame, y: str, out: str) -> DataFrame:
    t = F.datediff(F.col("day"), F.lit("2000-01-01")).cast("double")
    base = series.withColumn("_t", t)
    coef = base.filter(F.col(y).isNotNull()).agg(
        (F.covar_pop("_t", y) / F.var_pop("_t")).alias("_slope"),
        F.avg("_t").alias("_tm"),
        F.avg(y).alias("_ym"),
    )
    trended = base.crossJoin(F.broadcast(coef)).withColumn(
        "_trend", F.col("_ym") + F.coalesce(F.col("_slope"), F.lit(0.0)) * (F.col("_t") - F.col("_tm"))
    )
    dow = F.weekday("day")
    offsets = (
        trended.filter(F.col(y).isNotNull())
        .groupBy(dow.alias("_dow"))
        .agg(F.avg(F.col(y) - F.col("_trend")).alias("_offset"))
    )
    fitted = trended.join(F.broadcast(offsets), dow == F.col("_dow"), "left")
    return fitted.select(
        "day", (F.col("_trend") + F.coalesce(F.col("_offset"), F.lit(0.0))).alias(out)
    )


def revenue_forecast(orders: DataFrame, horizon: int = 90) -> DataFrame:
    """Per day: actual revenue and order count (NULL on forecast days), fitted or
    forecast values, and ``is_forecast``."""
    actual = daily_actuals(orders)
    bounds = actual.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", F.date_add("hi", horizon))).alias("day"))
    series = days.join(actual, "day", "left").crossJoin(F.broadcast(bounds.select("hi")))
    revenue = _fit(series.select("day", "actual_revenue"), "actual_revenue", "predicted_revenue")
    volume = _fit(series.select("day", F.col("actual_order_count").cast("double").alias("n")), "n", "predicted_order_count")
    return (
        series.join(revenue, "day")
        .join(volume, "day")
        .select(
            "day",
            "actual_revenue",
            "predicted_revenue",
            F.col("actual_order_count").cast("bigint"),
            "predicted_order_count",
            (F.col("day") > F.col("hi")).alias("is_forecast"),
        )
        .orderBy("day")
    )

