"""Erase customers' personal data from the raw tables, while sales and traffic figures stay.

Profiles and segments lose the rows of these customers.  Orders and events keep every row, but the
customer's id and cookies there get new values.  A new value is a digest of the old one and of a
random secret that exists only in this process and in the running tasks: equal ids stay equal, lost
tasks can be repeated, and nothing that is stored leads back.

All tables are written to a new folder, checked there, and come into use together by one line in
the store's log, so a stop leaves the tables as they were.
"""

from __future__ import annotations

import secrets
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.snapshots import SnapshotStore
from vitrine.operators.staging import dedupe_profiles

CLEANED = "cleaned_tables"
# Where each table holds a customer's id or cookie, and whether its rows go or get a new value.
ID_COLUMNS = {
    "customer_profiles": ("identity_cdpid", "customer", "remove"),
    "customer_segments": ("customer_id", "customer", "remove"),
    "ga4_events": ("user_pseudo_id", "cookie", "replace"),
    "shop_orders": ("clientid", "customer", "replace"),
}
OPT_INS = tuple(f"descriptive_communicationpreferences_{c}optin" for c in ("email", "sms", "push", "whatsapp"))


def customers_without_consent(profiles: DataFrame) -> DataFrame:
    """Customers (customer_id) whose newest profile refuses every way of contact; NULL is no refusal."""
    refused = dedupe_profiles(profiles).filter(" AND ".join(f"{c} = false" for c in OPT_INS))
    return refused.select(F.col("identity_cdpid").alias("customer_id"))


def erase_customers(spark: SparkSession, store: SnapshotStore, tables: Mapping[str, DataFrame], requests: DataFrame) -> DataFrame:
    """Write ``tables`` without the personal data of the customers in ``requests`` (customer_id), put
    them into use, and report the rows read, removed and changed of each."""
    customers = requests.select(F.col("customer_id").alias("old_id")).distinct()
    profiles = tables["customer_profiles"]
    theirs = profiles.join(customers, F.col("identity_cdpid") == F.col("old_id"), "left_semi")
    cookies = theirs.select(F.col("identity_userpseudoid").alias("old_id")).filter("old_id <> ''").distinct()
    # As a table of one row the secret appears in no plan or event log.
    secret = F.broadcast(spark.createDataFrame([(secrets.token_hex(32),)], "secret string"))
    new_id = F.sha2(F.concat("secret", "old_id"), 256).alias("new_id")
    # Dealt anew, so that a join shuffles both sides itself: only then does Spark split an id with very many rows.
    erased = {"customer": customers.hint("rebalance"), "cookie": cookies.hint("rebalance")}

    folder, report = f"{store.root}/{CLEANED}/{uuid.uuid4().hex}", []
    for name, (column, kind, action) in ID_COLUMNS.items():
        table, seen = tables[name], Observation()
        new_ids = erased[kind].crossJoin(secret).select("old_id", new_id)
        marked = table.join(new_ids, table[column] == new_ids["old_id"], "left").observe(
            seen, F.count(F.lit(1)).alias("rows"), F.count("new_id").alias("hits")
        )
        if action == "remove":
            cleaned = marked.filter(F.col("new_id").isNull())
        else:
            cleaned = marked.withColumn(column, F.coalesce("new_id", column))
        cleaned.select(*table.columns).write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
        left = spark.read.parquet(f"{folder}/{name}.parquet").join(erased[kind], F.col(column) == F.col("old_id"), "left_semi")
        if not left.isEmpty():
            raise RuntimeError(f"{name} still holds ids that were to be erased")
        rows, hits = seen.get["rows"], seen.get["hits"]
        report.append((name, rows, hits if action == "remove" else 0, hits if action == "replace" else 0))
    store.log_version(CLEANED, folder, None, sum(rows - removed for _, rows, removed, _ in report))
    return spark.createDataFrame(report, "table_name string, rows_read bigint, rows_removed bigint, rows_changed bigint")
