"""Order histories and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.sources.schemas import LOAD_ORDER


def order_status_history(landed: DataFrame, runs: DataFrame) -> DataFrame:
    """The periods that each order spent in a status, from all its landed versions.

    A period starts when the extraction run that first delivered it finished (``runs``: load_id,
    finished_at) and ends with the next one.
    """
    versions = Window.partitionBy("orderid").orderBy(*LOAD_ORDER)
    previous = F.lag(F.struct("statusdescription")).over(versions)
    starts = (
        landed.select("orderid", "statusdescription", *LOAD_ORDER)
        .withColumn("_previous", previous)
        .filter(F.col("_previous").isNull() | ~F.col("_previous.statusdescription").eqNullSafe(F.col("statusdescription")))
    )
    finished = runs.groupBy("load_id").agg(F.max("finished_at").alias("entered_at"))
    dated = starts.join(finished, "load_id", "left")
    return dated.select(
        F.col("orderid").alias("order_id"),
        F.row_number().over(versions).alias("period"),
        F.col("statusdescription").alias("status"),
        "entered_at",
        F.lead("entered_at").over(versions).alias("left_at"),
        F.lead(F.lit(True)).over(versions).isNull().alias("is_current"),
    )


def baskets(order_items: DataFrame) -> DataFrame:
    """The distinct SKUs of each order; '' is no SKU."""
    return order_items.filter(F.col("item_id") != "").select("order_id", F.col("item_id").alias("sku")).distinct()


def product_affinity(skus: DataFrame) -> DataFrame:
    """Pairs of SKUs that orders hold together, and their lift over chance.

    ``skus`` has the distinct (order_id, sku) rows and is read several times, so pass a stored
    table.  Pairs are counted by a join within orders, which splits like any other join.
    """
    other = skus.select(F.col("order_id").alias("_order"), F.col("sku").alias("sku_b"))
    same_order = F.col("order_id").eqNullSafe(F.col("_order")) & (F.col("sku") < F.col("sku_b"))
    pairs = skus.join(other, same_order).groupBy(F.col("sku").alias("sku_a"), "sku_b").agg(
        F.count(F.lit(1)).alias("orders_together")
    )
    holding = skus.groupBy("sku").agg(F.count(F.lit(1)).alias("_n"))
    every = skus.select(F.struct("order_id").alias("_o")).agg(F.count_distinct("_o").alias("_every"))
    counted = (
        pairs.join(holding.select(F.col("sku").alias("sku_a"), F.col("_n").alias("orders_a")), "sku_a")
        .join(holding.select(F.col("sku").alias("sku_b"), F.col("_n").alias("orders_b")), "sku_b")
        .crossJoin(every)
    )
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return counted.select(
        "sku_a", "sku_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * F.col("_every") / chance).alias("lift"),
    )
