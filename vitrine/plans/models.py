"""The model graph: staging views and marts derived lazily from raw inputs.

``ShopModels`` holds the current raw snapshots, the landed profile rows and the
two clickstream rollups, and derives every staging view and mart from them on
first use.  Each model is built once per instance and reused, so metrics that
share a mart share its plan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import clickstream as E
from vitrine.operators import marts as M
from vitrine.operators import staging as S
from vitrine.operators.snapshots import latest_records
from vitrine.sources.schemas import ENTITY_KEYS
from vitrine.sources.tables import read_table

STAGING_VIEWS = (
    "stg_categories",
    "stg_promotions",
    "stg_affiliates",
    "stg_products",
    "stg_profiles",
    "stg_orders",
    "stg_order_items",
    "stg_refunds",
    "stg_customer_behavior",
    "stg_site_traffic",
)

MART_TABLES = (
    "dim_categories",
    "dim_brands",
    "dim_products",
    "dim_promotions",
    "dim_affiliates",
    "dim_channel",
    "dim_order_status",
    "dim_payment_methods",
    "dim_date",
    "dim_customers",
    "fct_customer_orders",
    "fct_order_line",
    "fct_site_traffic",
)

# Models in the order they are stored; those of a group do not read each other.
_LATER = ("dim_date", "fct_order_line")
BUILD_GROUPS = (STAGING_VIEWS, tuple(name for name in MART_TABLES if name not in _LATER), _LATER)
# Models written at the same time: one alone seldom keeps all executors busy.
WRITES_AT_ONCE = 6

# Sort keys of the mart tables as written.
MART_SORT_KEYS = {
    "dim_categories": ["category_id"],
    "dim_brands": ["brand_id"],
    "dim_products": ["sku_id"],
    "dim_promotions": ["promotion_id"],
    "dim_affiliates": ["affiliate_id"],
    "dim_channel": ["channel_id"],
    "dim_order_status": ["order_status_id"],
    "dim_payment_methods": ["payment_method_id"],
    "dim_date": ["order_date"],
    "dim_customers": ["customer_id"],
    "fct_customer_orders": ["order_date", "order_id"],
    "fct_order_line": ["order_date", "order_id"],
    "fct_site_traffic": ["traffic_date", "channel_id", "medium"],
}
# Marts that queries read by period.
DATED_MARTS = ("fct_customer_orders", "fct_order_line", "fct_site_traffic")


class ShopModels:
    """Staging views and marts over one set of raw inputs.

    ``orders``, ``products``, ``categories``, ``promotions`` and ``affiliates`` are
    the current keyed snapshots; ``profiles`` holds every landed profile row;
    ``behavior`` and ``traffic`` are the clickstream rollups.
    """

    def __init__(
        self,
        *,
        orders: DataFrame,
        products: DataFrame,
        categories: DataFrame,
        promotions: DataFrame,
        affiliates: DataFrame,
        profiles: DataFrame,
        behavior: DataFrame,
        traffic: DataFrame,
        as_of: dt.date = S.DEFAULT_AS_OF,
    ):
        self.orders = orders
        self.products = products
        self.categories = categories
        self.promotions = promotions
        self.affiliates = affiliates
        self.profiles = profiles
        self.behavior = behavior
        self.traffic = traffic
        self.as_of = as_of
        self.row_counts: dict[str, int] = {}
        self.null_counts: dict[str, dict[str, int]] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, as_of: dt.date = S.DEFAULT_AS_OF) -> "ShopModels":
        """Models over landed tables in ``folder``: snapshots and rollups derived lazily."""
        raw = {t: read_table(spark, folder, t) for t in (
            "shop_orders", "products", "product_categories", "promotions", "affiliates", "customer_profiles", "ga4_events"
        )}
        snap = {
            entity: latest_records(raw[table], key)
            for entity, (table, key) in ENTITY_KEYS.items()
        }
        known = E.known_customer_events(raw["ga4_events"], raw["customer_profiles"])
        return cls(
            orders=snap["orders"],
            products=snap["products"],
            categories=snap["categories"],
            promotions=snap["promotions"],
            affiliates=snap["affiliates"],
            profiles=raw["customer_profiles"],
            behavior=E.customer_behavior(known),
            traffic=E.site_traffic(raw["ga4_events"]),
            as_of=as_of,
        )

    # ------------------------------------------------------------ staging
    @cached_property
    def stg_categories(self):
        return S.stg_categories(self.categories)

    @cached_property
    def stg_promotions(self):
        return S.stg_promotions(self.promotions)

    @cached_property
    def stg_affiliates(self):
        return S.stg_affiliates(self.affiliates)

    @cached_property
    def stg_products(self):
        return S.stg_products(self.products)

    @cached_property
    def profiles_deduped(self):
        return S.dedupe_profiles(self.profiles)

    @cached_property
    def stg_profiles(self):
        return S.stg_profiles(self.profiles_deduped, self.as_of)

    @cached_property
    def stg_orders(self):
        return S.stg_orders(self.orders)

    @cached_property
    def stg_order_items(self):
        return S.stg_order_items(self.orders)

    @cached_property
    def stg_refunds(self):
        return S.stg_refunds(self.orders)

    @cached_property
    def stg_customer_behavior(self):
        return S.stg_customer_behavior(self.behavior)

    @cached_property
    def stg_site_traffic(self):
        return S.stg_site_traffic(self.traffic)

    # ------------------------------------------------------------ marts
    @cached_property
    def dim_categories(self):
        return M.dim_categories(self.stg_categories)

    @cached_property
    def dim_brands(self):
        return M.dim_brands(self.stg_products)

    @cached_property
    def dim_products(self):
        return M.dim_products(self.stg_products)

    @cached_property
    def dim_promotions(self):
        return M.dim_promotions(self.stg_promotions)

    @cached_property
    def dim_affiliates(self):
        return M.dim_affiliates(self.stg_affiliates, self.stg_orders)

    @cached_property
    def dim_channel(self):
        return M.dim_channel(self.stg_orders)

    @cached_property
    def dim_order_status(self):
        return M.dim_order_status(self.stg_orders)

    @cached_property
    def dim_payment_methods(self):
        return M.dim_payment_methods(self.stg_orders)

    @cached_property
    def dim_date(self):
        return M.dim_date(self.stg_orders, self.fct_site_traffic)

    @cached_property
    def customer_order_stats(self):
        return M.customer_order_stats(self.stg_orders)

    @cached_property
    def customer_refund_stats(self):
        return M.customer_refund_stats(self.stg_refunds)

    @cached_property
    def favorite_category(self):
        return M.favorite_category(self.stg_order_items)

    @cached_property
    def favorite_brand(self):
        return M.favorite_brand(self.stg_order_items)

    @cached_property
    def dim_customers(self):
        return M.dim_customers(
            self.stg_profiles,
            self.stg_customer_behavior,
            self.customer_order_stats,
            self.customer_refund_stats,
            self.favorite_category,
            self.favorite_brand,
            self.as_of,
        )

    @cached_property
    def fct_customer_orders(self):
        return M.fct_customer_orders(self.stg_orders)

    @cached_property
    def fct_order_line(self):
        return M.fct_order_line(self.orders, self.dim_products)

    @cached_property
    def fct_site_traffic(self):
        return M.fct_site_traffic(self.stg_site_traffic)

    def model(self, name: str) -> DataFrame:
        if name not in STAGING_VIEWS and name not in MART_TABLES:
            raise KeyError(name)
        return getattr(self, name)

    def store_orders(self, path: str) -> None:
        """Write the current orders to ``path`` and use the stored rows from then on, so that the
        landed versions are reduced once and not by every model that reads orders."""
        self.orders.write.mode("errorifexists").parquet(path)
        self.orders = self.orders.sparkSession.read.parquet(path)

    def materialize(self, name: str, path: str, not_null: Sequence[str] = ()) -> DataFrame:
        """Write model ``name`` to ``path`` and use the stored table from then on.

        Models built later read the stored table instead of recomputing it from
        the raw inputs, and the lineage of everything downstream is cut there.
        Rows, and NULLs in the columns ``not_null``, are counted on the way into
        ``row_counts`` and ``null_counts``.
        """
        df, seen, keys = self.model(name), Observation(), MART_SORT_KEYS.get(name, [])
        if name in DATED_MARTS:
            # Each file covers a range of dates, so a query on one month skips the others.
            df = df.repartitionByRange(*keys)
        nulls = [F.count_if(F.col(c).isNull()).alias(f"null_{i}") for i, c in enumerate(not_null)]
        counted = (df.sortWithinPartitions(*keys) if keys else df).observe(seen, F.count(F.lit(1)).alias("rows"), *nulls)
        counted.write.mode("errorifexists").parquet(path)
        self.row_counts[name] = seen.get["rows"]
        self.null_counts[name] = {c: seen.get[f"null_{i}"] for i, c in enumerate(not_null)}
        stored = df.sparkSession.read.parquet(path)
        self.__dict__[name] = stored
        return stored

    def materialize_all(self, paths: Mapping[str, str], not_null: Mapping[str, Sequence[str]] | None = None) -> dict[str, DataFrame]:
        """Write each model named in ``paths`` to its path, group by group, and return the stored tables."""
        stored = {}
        spark = self.orders.sparkSession
        with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
            for group in BUILD_GROUPS:
                writes = {
                    name: pool.submit(inheritable_thread_target(spark)(
                        partial(self.materialize, name, paths[name], (not_null or {}).get(name, ()))
                    ))
                    for name in group if name in paths
                }
                stored |= {name: write.result() for name, write in writes.items()}
        return stored
