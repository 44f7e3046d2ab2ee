"""Readers for landed tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources.schemas import RAW_TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the landed table ``name`` from ``folder/name.parquet`` with its declared schema.

    The schema is declared, so the scan needs no inference pass and column pruning and
    filter pushdown reach the Parquet reader.
    """
    if name not in RAW_TABLES:
        raise KeyError(f"unknown table {name!r}; known: {sorted(RAW_TABLES)}")
    return spark.read.schema(RAW_TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")
