"""Declarative data tests: not-null, unique and relationship rules.

``not_null_violations``, ``unique_violations`` and ``relationship_violations``
return the offending rows for inspection; ``quality_report`` evaluates a whole
rule set as one table of failure counts, which a build must find all zero before
it publishes.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    model: str
    column: str
    rule: str  # 'not_null', 'unique' or 'relationships'
    parent_model: str | None = None
    parent_column: str | None = None


def _rules(model: str, column: str, *kinds: str) -> list[Rule]:
    return [Rule(model, column, k) for k in kinds]


def _ref(model: str, column: str, parent_model: str, parent_column: str) -> Rule:
    return Rule(model, column, "relationships", parent_model, parent_column)


# The data tests declared on the staging views and marts: not-null and unique on
# keys, relationships from facts and staging children to their parents (88 rules).
DEFAULT_RULES: list[Rule] = [
    *_rules("stg_categories", "category_id", "not_null", "unique"),
    *_rules("stg_promotions", "promotion_name", "not_null", "unique"),
    *_rules("stg_promotions", "utm_campaign", "not_null", "unique"),
    *_rules("stg_affiliates", "affiliate_id", "not_null", "unique"),
    *_rules("stg_products", "product_id", "not_null", "unique"),
    *_rules("stg_profiles", "customer_id", "not_null", "unique"),
    *_rules("stg_orders", "order_id", "not_null", "unique"),
    *_rules("stg_orders", "customer_id", "not_null"),
    _ref("stg_orders", "customer_id", "stg_profiles", "customer_id"),
    _ref("stg_orders", "affiliate_id", "stg_affiliates", "affiliate_id"),
    *_rules("stg_order_items", "order_id", "not_null"),
    _ref("stg_order_items", "order_id", "stg_orders", "order_id"),
    *_rules("stg_refunds", "order_id", "not_null"),
    _ref("stg_refunds", "order_id", "stg_orders", "order_id"),
    *_rules("stg_customer_behavior", "user_pseudo_id", "not_null", "unique"),
    *_rules("stg_site_traffic", "traffic_date", "not_null"),
    *_rules("stg_site_traffic", "sessions", "not_null"),
    *_rules("stg_site_traffic", "cart_sessions", "not_null"),
    *_rules("dim_categories", "category_id", "not_null", "unique"),
    *_rules("dim_products", "sku_id", "not_null", "unique"),
    *_rules("dim_products", "product_id", "not_null"),
    *_rules("dim_customers", "customer_id", "not_null", "unique"),
    *_rules("dim_customers", "total_revenue", "not_null"),
    *_rules("dim_brands", "brand_id", "not_null", "unique"),
    *_rules("dim_date", "order_date", "not_null", "unique"),
    *_rules("dim_payment_methods", "payment_method_id", "not_null", "unique"),
    *_rules("dim_payment_methods", "payment_method_name", "not_null"),
    *_rules("dim_order_status", "order_status_id", "not_null", "unique"),
    *_rules("dim_order_status", "status_name", "not_null"),
    *_rules("dim_channel", "channel_id", "not_null", "unique"),
    *_rules("dim_affiliates", "affiliate_id", "not_null", "unique"),
    *_rules("dim_affiliates", "value_accumulated", "not_null"),
    *_rules("dim_promotions", "promotion_id", "not_null", "unique"),
    *_rules("fct_customer_orders", "order_id", "not_null", "unique"),
    *_rules("fct_customer_orders", "customer_id", "not_null"),
    _ref("fct_customer_orders", "customer_id", "dim_customers", "customer_id"),
    _ref("fct_customer_orders", "promotion_id", "dim_promotions", "promotion_id"),
    *_rules("fct_customer_orders", "payment_method_id", "not_null"),
    _ref("fct_customer_orders", "payment_method_id", "dim_payment_methods", "payment_method_id"),
    *_rules("fct_customer_orders", "order_status_id", "not_null"),
    _ref("fct_customer_orders", "order_status_id", "dim_order_status", "order_status_id"),
    _ref("fct_customer_orders", "affiliate_id", "dim_affiliates", "affiliate_id"),
    *_rules("fct_customer_orders", "channel_id", "not_null"),
    _ref("fct_customer_orders", "channel_id", "dim_channel", "channel_id"),
    *_rules("fct_customer_orders", "order_date", "not_null"),
    _ref("fct_customer_orders", "order_date", "dim_date", "order_date"),
    *_rules("fct_site_traffic", "traffic_date", "not_null"),
    _ref("fct_site_traffic", "traffic_date", "dim_date", "order_date"),
    _ref("fct_site_traffic", "channel_id", "dim_channel", "channel_id"),
    *_rules("fct_site_traffic", "sessions", "not_null"),
    *_rules("fct_site_traffic", "cart_sessions", "not_null"),
    *_rules("fct_site_traffic", "purchasing_sessions", "not_null"),
    *_rules("fct_order_line", "sku_id", "not_null"),
    _ref("fct_order_line", "sku_id", "dim_products", "sku_id"),
    *_rules("fct_order_line", "customer_id", "not_null"),
    _ref("fct_order_line", "customer_id", "dim_customers", "customer_id"),
    _ref("fct_order_line", "product_id", "dim_products", "product_id"),
    _ref("fct_order_line", "category_id", "dim_categories", "category_id"),
    _ref("fct_order_line", "brand_id", "dim_brands", "brand_id"),
    _ref("fct_order_line", "promotion_id", "dim_promotions", "promotion_id"),
    *_rules("fct_order_line", "payment_method_id", "not_null"),
    _ref("fct_order_line", "payment_method_id", "dim_payment_methods", "payment_method_id"),
    *_rules("fct_order_line", "order_status_id", "not_null"),
    _ref("fct_order_line", "order_status_id", "dim_order_status", "order_status_id"),
    *_rules("fct_order_line", "channel_id", "not_null"),
    _ref("fct_order_line", "channel_id", "dim_channel", "channel_id"),
    _ref("fct_order_line", "affiliate_id", "dim_affiliates", "affiliate_id"),
    *_rules("fct_order_line", "order_date", "not_null"),
    _ref("fct_order_line", "order_date", "dim_date", "order_date"),
]


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL ('' is not NULL), columns unchanged."""
    return df.filter(F.col(column).isNull())


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` found in two or more rows, with its row count.

    Counting is a partial aggregation, so a value repeated in a large share of rows
    is pre-counted per task before the shuffle.
    """
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def relationship_violations(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` equals no ``parent_column`` value.

    An anti join; the parent need not be unique.  Its keys are not made distinct first, which would
    keep adaptive execution from splitting a value held by very many child rows.
    """
    keys = parent.select(F.col(parent_column).alias("_parent_key")).filter(F.col("_parent_key").isNotNull())
    candidates = child.filter(F.col(column).isNotNull())
    return candidates.join(keys, candidates[column] == keys["_parent_key"], "left_anti")


REPORT_SCHEMA = "model string, column_name string, rule string, failures bigint"


def _row(model: str, column, rule: str, failures):
    return F.struct(
        F.lit(model).alias("model"),
        (F.lit(column) if isinstance(column, str) else column).alias("column_name"),
        F.lit(rule).alias("rule"),
        failures.cast("bigint").alias("failures"),
    )


def _not_null_counts(model: str, df: DataFrame, columns: list[str]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(columns)])
    return counts.select(F.inline(F.array(*[_row(model, c, "not_null", F.col(f"_{i}")) for i, c in enumerate(columns)])))


def _tagged(df: DataFrame, columns: list[str]) -> DataFrame:
    """Each row once per column: (column index, value as text), NULL values dropped."""
    pairs = F.array(*[F.struct(F.lit(i).alias("_rule"), F.col(c).cast("string").alias("_v")) for i, c in enumerate(columns)])
    return df.select(F.inline(pairs)).filter(F.col("_v").isNotNull())


def _per_rule_counts(model: str, rule: str, columns: list[str], failing: DataFrame) -> DataFrame:
    """Failure rows for every column of one rule kind, 0 where nothing failed.

    ``failing`` holds rows tagged with their rule index and the failures ``_n`` they
    stand for; one global conditional sum turns them into one row per rule without a join.
    """
    failures = [F.sum(F.when(F.col("_rule") == i, F.col("_n"))) for i in range(len(columns))]
    counts = failing.agg(*[F.coalesce(n, F.lit(0)).alias(f"_{i}") for i, n in enumerate(failures)])
    return counts.select(F.inline(F.array(*[_row(model, c, rule, F.col(f"_{i}")) for i, c in enumerate(columns)])))


def _unique_counts(model: str, df: DataFrame, columns: list[str]) -> DataFrame:
    repeated = (
        _tagged(df, columns)
        .groupBy("_rule", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
        .filter(F.col("_c") > 1)
        .withColumn("_n", F.lit(1))
    )
    return _per_rule_counts(model, "unique", columns, repeated)


def _relationship_counts(model: str, df: DataFrame, rules: list[Rule], models: Mapping[str, DataFrame]) -> DataFrame:
    parents = []
    for i, r in enumerate(rules):
        if r.parent_model not in models:
            raise KeyError(f"relationship to unknown model {r.parent_model!r}")
        keys = models[r.parent_model].select(F.lit(i).alias("_rule"), F.col(r.parent_column).cast("string").alias("_v"))
        parents.append(keys.filter(F.col("_v").isNotNull()))
    parent_keys = reduce(DataFrame.unionByName, parents).distinct()
    # Counted per value before the join, so a value held by most rows travels once per task.
    values = _tagged(df, [r.column for r in rules]).groupBy("_rule", "_v").agg(F.count(F.lit(1)).alias("_n"))
    orphans = values.join(parent_keys, ["_rule", "_v"], "left_anti")
    return _per_rule_counts(model, "relationships", [r.column for r in rules], orphans)


def not_null_columns(rules: Iterable[Rule]) -> dict[str, list[str]]:
    """The columns of each model that may not be NULL."""
    columns: dict[str, list[str]] = {}
    for r in rules:
        if r.rule == "not_null":
            columns.setdefault(r.model, []).append(r.column)
    return columns


def quality_report(
    models: Mapping[str, DataFrame], rules: Iterable[Rule] = DEFAULT_RULES, nulls: Mapping[str, Mapping[str, int]] | None = None
) -> DataFrame:
    """Failure counts of every rule: one row per (model, column, rule).

    ``nulls`` holds the NULL counts by model and column that were taken while a model was written;
    not-null rules on these need no scan.

    Each model is read once per rule kind: all its not-null rules in one
    aggregate, all its unique rules in one aggregation over (column, value) pairs,
    and all its relationship rules in one anti join of (rule, key) pairs against
    the union of the parents' distinct keys, which is small enough to broadcast
    whenever the parents are dimensions.
    """
    nulls, known = nulls or {}, []
    by_model: dict[str, list[Rule]] = {}
    for r in rules:
        if r.rule not in ("not_null", "unique", "relationships"):
            raise ValueError(f"unknown rule {r.rule!r}")
        if r.model not in models:
            raise KeyError(f"rule on unknown model {r.model!r}")
        if r.rule == "not_null" and r.column in nulls.get(r.model, {}):
            known.append((r.model, r.column, r.rule, nulls[r.model][r.column]))
        else:
            by_model.setdefault(r.model, []).append(r)

    parts = [next(iter(models.values())).sparkSession.createDataFrame(known, REPORT_SCHEMA)] if known else []
    for model, model_rules in by_model.items():
        df = models[model]
        kinds = {k: [r for r in model_rules if r.rule == k] for k in ("not_null", "unique", "relationships")}
        if kinds["not_null"]:
            parts.append(_not_null_counts(model, df, [r.column for r in kinds["not_null"]]))
        if kinds["unique"]:
            parts.append(_unique_counts(model, df, [r.column for r in kinds["unique"]]))
        if kinds["relationships"]:
            parts.append(_relationship_counts(model, df, kinds["relationships"], models))
    return reduce(DataFrame.unionByName, parts)


def is_clean(report: DataFrame) -> bool:
    """True when every rule of a materialized report has zero failures."""
    return report.filter(F.col("failures") > 0).isEmpty()
