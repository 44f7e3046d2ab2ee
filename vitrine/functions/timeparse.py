"""Time parsing and conversion, independent of the session time zone.

Shop records carry ISO-8601 text in mixed styles: seven fraction digits with an
offset, ``Z``, a space instead of ``T``, ``-03:00``.  ``iso_timestamp`` accepts
exactly ``YYYY-MM-DD`` + ``T`` or space + ``hh:mm:ss`` + optional fraction of up
to nine digits + optional ``Z`` or ``±hh:mm`` (no zone means UTC), converts to
UTC and truncates to whole seconds.  Anything else gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# date, time, dropped fraction, optional zone
ISO_DATETIME = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
_ZONED_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"
_SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_timestamp(c) -> Column:
    """Lenient ISO-8601 text to a UTC timestamp in whole seconds; NULL when invalid.

    The fraction is dropped before parsing.  Offsets are whole minutes, so dropping
    it truncates the UTC instant to the second as well.  A missing zone is read as
    UTC by appending ``Z``, so the session time zone never matters.
    """
    s = _col(c)
    zone = F.regexp_extract(s, ISO_DATETIME, 3)
    text = F.concat(
        F.regexp_extract(s, ISO_DATETIME, 1),
        F.lit("T"),
        F.regexp_extract(s, ISO_DATETIME, 2),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    return F.try_to_timestamp(text, F.lit(_ZONED_FORMAT))


def strict_iso_timestamp(c, what: str) -> Column:
    """As ``iso_timestamp``, but a non-NULL text that does not parse fails the job."""
    s = _col(c)
    parsed = iso_timestamp(s)
    return F.when(s.isNull(), F.lit(None).cast("timestamp")).when(
        parsed.isNull(), F.raise_error(F.concat(F.lit(f"unparseable {what}: "), s))
    ).otherwise(parsed)


def micros_to_utc_seconds(c) -> Column:
    """Microseconds since the epoch to a timestamp truncated to whole seconds."""
    return F.timestamp_seconds(F.floor(_col(c) / F.lit(1_000_000)))


def utc_date(c) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(_SECONDS_PER_DAY)).cast("int"))


def iso_date_prefix(c) -> Column:
    """``YYYY-MM-DD``, optionally followed by an ISO time part, to a date; else NULL.

    Dates before 1970 are kept.
    """
    s = _col(c)
    ok = s.rlike(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?$")
    return F.when(ok, F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))


def yyyymmdd_date(c) -> Column:
    """``YYYYMMDD`` text to a date; NULL when NULL or invalid."""
    s = _col(c)
    return F.when(s.rlike(r"^\d{8}$"), F.try_to_date(s, "yyyyMMdd"))


def month_start(c) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")
