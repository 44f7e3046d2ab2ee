"""Lenient table typing: text columns to typed columns, bad values to NULL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.timeparse import iso_timestamp

_INTEGER = r"^[+-]?\d+$"
_DOUBLE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _to(type_name: str, c: Column) -> Column:
    s = c.cast("string")
    name = type_name.strip().lower()
    if name == "timestamp":
        return iso_timestamp(s)
    if name == "date":
        return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
    if name in ("int", "integer"):
        return F.when(s.rlike(_INTEGER), s.try_cast("int"))
    if name in ("bigint", "long"):
        return F.when(s.rlike(_INTEGER), s.try_cast("bigint"))
    if name in ("double", "float"):
        return F.when(s.rlike(_DOUBLE), s.try_cast("double"))
    raise ValueError(
        f"unsupported type {type_name!r}: use date, timestamp, int, integer, bigint, long, double or float"
    )


def lenient_cast(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Retype the mapped columns; values that do not parse become NULL.

    ``timestamp`` reads ISO-8601 date-times to UTC whole seconds, ``date`` reads
    ``YYYY-MM-DD``, integers read an optional sign and digits within range, doubles
    read decimal or exponent notation.  Any other type name raises ``ValueError``
    before anything runs.  Unmapped columns are unchanged and keep their position.
    """
    missing = [c for c in types if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in the frame: {missing}")
    converted = {c: _to(t, F.col(c)) for c, t in types.items()}
    return df.withColumns(converted)
