"""Top-1 choice per group: the value with the greatest weight, ties to the smallest value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_by_weight(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    weight: str | None = None,
    out: Sequence[str] | None = None,
) -> DataFrame:
    """Per ``keys``, the ``values`` tuple with the greatest count (or summed ``weight``).

    Ties go to the smallest tuple, compared field by field in binary (code point)
    order, which is how Spark compares strings.  The first aggregation is partial
    (map-side) on (keys, values), so a key holding a large share of all rows is
    collapsed before the shuffle.  The top-1 is an aggregate by ``keys`` alone, so the optimizer
    knows that they are unique and drops a left join whose ``out`` columns nobody reads.
    """
    keys, values = list(keys), list(values)
    out = list(out) if out else values
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counted = df.groupBy(*keys, *values).agg(measure.alias("_w"))
    best = F.min(F.struct((-F.col("_w")).alias("_order"), *values)).alias("_best")
    return counted.groupBy(*keys).agg(best).select(
        *keys, *[F.col("_best")[v].alias(o) for v, o in zip(values, out)]
    )
