"""Words of whole texts, and column functions that carry texts into Python in bounded pieces."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

_UPPER, _LOWER = string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
_ASCII_BREAKS = bytes(c for c in range(128) if not chr(c).isalnum())

# Byte tables for bytes.translate: ASCII letters in lower case; and the same with every ASCII
# character that is no letter or digit turned into a space.
LOWER_CASE = bytes.maketrans(_UPPER, _LOWER)
PLAIN_WORDS = bytes.maketrans(_UPPER + _ASCII_BREAKS, _LOWER + b" " * len(_ASCII_BREAKS))

# Texts handled together; one longer text makes a piece of its own.
PIECE_BYTES = 4 << 20


def pieces(texts: pa.Array, most_bytes: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The texts as UTF-8 bytes (a null is empty), in lists of bounded total size."""
    piece, size = [], 0
    for text in texts.cast(pa.large_binary()):
        value = text.as_py() or b""
        if piece and size + len(value) > most_bytes:
            yield piece
            piece, size = [], 0
        piece.append(value)
        size += len(value)
    if piece:
        yield piece


def text_function(function: Callable[[list[bytes]], list], returns: str, arrow: pa.DataType):
    """A column function of a text column; ``function`` gets the texts of a piece as bytes.

    It is marked non-deterministic so that a filter on its result is not pushed below it,
    which would read every text twice.
    """

    def batch(texts: pa.Array) -> pa.Array:
        found = [pa.array(function(piece), type=arrow) for piece in pieces(texts)]
        return pa.concat_arrays(found) if found else pa.array([], type=arrow)

    return arrow_udf(batch, returns).asNondeterministic()


def word_count(text):
    """The number of words of a text column, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def sampled(table: DataFrame, key: str, rows: int, by: str | None = None) -> DataFrame:
    """About ``rows`` rows of ``table`` chosen by a hash of ``key``, the same on every run; all of
    them if there are fewer.  Rows without a key are left out.  With ``by``, each value of that
    column has an equal share of ``rows``, and rare values keep all their rows; this needs no more
    values than ``rows``."""
    table = table.where(F.col(key).isNotNull())
    chance = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 52)) / float(1 << 52)
    if by is None:
        return table.where(chance * max(table.count(), 1) < rows)
    sizes = table.groupBy(F.col(by).alias("__value")).agg(F.count("*").alias("__size")).checkpoint()
    values = sizes.count()
    if values > rows:
        return sampled(table, key, rows)
    few = table.join(F.broadcast(sizes), F.col(by) == F.col("__value"))  # at most ``rows`` values
    return few.where(chance * F.col("__size") * max(values, 1) < rows).drop("__value", "__size")
