"""Paged shop-API responses landed as one JSON body per page.

A page body looks like ``{"orders": [record, ...], "pagination": {"hasNextPage": b}}``
(bare arrays for some entities).  Bodies are stored one file per page under
``.../load_id=<run>/page=<n>/``, so the extraction run and page number come from
the folder names.  ``read_pages`` reads all bodies in parallel, one row per
record, keeping the page and the record's position in it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Where the records sit in each entity's page body; None means the body is an array.
RECORDS_FIELD = {
    "orders": "orders",
    "profiles": "profiles",
    "products": "products",
    "categories": None,
    "promotions": None,
    "affiliates": None,
}


def _records(spark: SparkSession, path: str, entity: str, record_type: str) -> DataFrame:
    """(load_id, page, position, _record) of every record; ``load_id`` and ``page`` come from the
    folder names, ``position`` is the zero-based index in the page."""
    if entity not in RECORDS_FIELD:
        raise KeyError(f"unknown entity {entity!r}")
    field = RECORDS_FIELD[entity]
    records_type = f"array<{record_type}>"
    body_type = records_type if field is None else f"struct<{field}:{records_type}>"
    bodies = spark.read.option("wholetext", "true").text(path)
    parsed = bodies.select(
        F.col("load_id").cast("bigint").alias("load_id"),
        F.col("page").cast("bigint").alias("page"),
        F.from_json("value", body_type, {"mode": "FAILFAST"}).alias("_body"),
    )
    records = F.col("_body") if field is None else F.col("_body")[field]
    missing = F.raise_error(F.concat(F.lit(f"no records of {entity} in page "), F.col("page").cast("string")))
    records = F.when(records.isNull(), missing.cast(records_type)).otherwise(records)
    return parsed.select("load_id", "page", F.posexplode(records).alias("position", "_record"))


def read_pages(spark: SparkSession, path: str, entity: str, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per record of every landed page body below ``path``, for flat records.

    ``columns`` declares the record's fields as (name, Spark type) pairs.  Record keys are matched
    lower-cased, so ``orderId`` fills ``orderid``.  A body that is not valid JSON, or has no list of
    records, such as an error message, fails the job.  ``load_id`` and ``page`` come from the folder
    names; ``position`` is the record's own ``position`` field when the API sends one (a running
    counter of the extraction), else the zero-based index of the record in its page.
    """
    records = _records(spark, path, entity, "map<string,string>")
    lowered = records.withColumn("_record", F.transform_keys("_record", lambda k, v: F.lower(k)))
    values = [F.col("_record")[name].cast(spark_type).alias(name) for name, spark_type in columns]
    position = F.coalesce(F.col("_record")["position"].cast("int"), F.col("position").cast("int"))
    return lowered.select(*values, "load_id", "page", position.alias("position"))


def read_nested_pages(spark: SparkSession, path: str, entity: str, record: str) -> DataFrame:
    """Like ``read_pages``, for nested records.

    ``record`` declares the record's fields under the names the API sends, including ``position``;
    ``a: {b: ...}`` becomes column ``a_b`` in lower case.  Arrays and objects declared as strings stay
    JSON text.  Absent or null objects and fields give NULL.
    """
    records = _records(spark, path, entity, f"struct<{record}>")
    flat = flatten_records(records.select("_record.*", "load_id", "page", F.col("position").cast("int").alias("_index")))
    position = F.coalesce("position", "_index").alias("position")
    return flat.select(*[c for c in flat.columns if c not in ("load_id", "page", "position", "_index")], "load_id", "page", position)


def incomplete_loads(spark: SparkSession, path: str) -> DataFrame:
    """(load_id, pages, last_page) of the loads that lack a page: no body says that it is the last
    one, or page numbers leave a gap."""
    bodies = spark.read.option("wholetext", "true").text(path)
    ends = F.from_json("value", "struct<pagination:struct<hasNextPage:boolean>>")["pagination"]["hasNextPage"]
    loads = bodies.groupBy(F.col("load_id").cast("bigint").alias("load_id")).agg(
        F.count_distinct("page").alias("pages"),
        F.min(F.col("page").cast("bigint")).alias("_first"),
        F.max(F.col("page").cast("bigint")).alias("last_page"),
        F.bool_or(~ends).alias("_ended"),
    )
    whole = F.coalesce("_ended", F.lit(False)) & (F.col("last_page") - F.col("_first") + 1 == F.col("pages"))
    return loads.filter(~whole).select("load_id", "pages", "last_page")


def flatten_records(df: DataFrame, sep: str = "_") -> DataFrame:
    """Nested objects become lower-case ``parent_child`` columns; arrays become JSON text."""

    def walk(schema: StructType, prefix: list[str]):
        out = []
        for f in schema.fields:
            path = prefix + [f.name]
            ref = F.col(".".join(f"`{p}`" for p in path))
            name = sep.join(p.lower() for p in path)
            if isinstance(f.dataType, StructType):
                out.extend(walk(f.dataType, path))
            elif isinstance(f.dataType, ArrayType):
                out.append(F.to_json(ref).alias(name))
            else:
                out.append(ref.alias(name))
        return out

    return df.select(*walk(df.schema, []))
