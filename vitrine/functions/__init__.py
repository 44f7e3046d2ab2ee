"""Column expressions shared by the operators.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from vitrine.functions.casting import lenient_cast
from vitrine.functions.numeric import ratio, round_half_even
from vitrine.functions.ranking import top_by_weight
from vitrine.functions.timeparse import (
    iso_date_prefix,
    iso_timestamp,
    micros_to_utc_seconds,
    month_start,
    strict_iso_timestamp,
    utc_date,
    yyyymmdd_date,
)

__all__ = [
    "iso_date_prefix",
    "iso_timestamp",
    "lenient_cast",
    "micros_to_utc_seconds",
    "month_start",
    "ratio",
    "round_half_even",
    "strict_iso_timestamp",
    "top_by_weight",
    "utc_date",
    "yyyymmdd_date",
]
