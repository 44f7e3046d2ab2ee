"""Fill-in-the-middle training texts: each text is cut twice and its parts are put in a new order.

Where a text may be cut is a boundary set: the byte offsets at which a character (or a word) starts,
and the end.  Offsets fall into containers of 65,536, each stored in the smallest of three ways: a
sorted array, a bitmap, or runs.  Cumulative cardinalities lead to the container that holds the nth
boundary, and a select within the container gives its offset.  The parts are then taken from the
text's bytes by Spark itself.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from vitrine.llm.text import pieces

SPAN = 1 << 16
# Shares, in hundredths: texts left as they are, and texts whose suffix comes first among the others.
PLAIN, SUFFIX_FIRST = 10, 20


@dataclass(frozen=True)
class Markers:
    """What stands before the prefix, the suffix and the middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        every = (self.prefix, self.suffix, self.middle)
        overlaps = any(a[-n:] == b[:n] for a in every for b in every for n in range(1, min(len(a), len(b))))
        if len(set(every)) < 3 or overlaps or any(a in b for a in every for b in every if a != b):
            raise ValueError(f"markers must differ and not overlap each other: {every}")


class _Array:
    def __init__(self, marks: np.ndarray):
        self.offsets = np.flatnonzero(marks).astype(np.uint16)

    def select(self, n: int) -> int:
        return int(self.offsets[n])


class _Bitmap:
    def __init__(self, marks: np.ndarray):
        self.bits = np.packbits(marks, bitorder="little")
        self.before = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)

    def select(self, n: int) -> int:
        byte = int(np.searchsorted(self.before, n, "right"))
        left = n - (int(self.before[byte - 1]) if byte else 0)
        return byte * 8 + int(np.flatnonzero(np.unpackbits(self.bits[byte : byte + 1], bitorder="little"))[left])


class _Runs:
    def __init__(self, starts: np.ndarray, ends: np.ndarray):
        self.starts, self.before = starts, np.cumsum(ends - starts)

    def select(self, n: int) -> int:
        run = int(np.searchsorted(self.before, n, "right"))
        return int(self.starts[run]) + n - (int(self.before[run - 1]) if run else 0)


def _container(marks: np.ndarray, cardinality: int) -> _Array | _Bitmap | _Runs:
    edges = np.flatnonzero(marks[1:] != marks[:-1]) + 1
    runs = (len(edges) + int(marks[0]) + 1) // 2
    if 4 * runs <= min(2 * cardinality, SPAN // 8):
        edges = np.concatenate([[0] * bool(marks[0]), edges, [len(marks)] * bool(marks[-1])]).astype(np.int64)
        return _Runs(edges[::2], edges[1::2])
    return _Array(marks) if 2 * cardinality <= SPAN // 8 else _Bitmap(marks)


class BoundarySet:
    """The offsets that ``marks`` (a boolean per offset) names."""

    def __init__(self, marks: np.ndarray):
        spans = [marks[at : at + SPAN] for at in range(0, len(marks), SPAN)]
        counts = [int(np.count_nonzero(span)) for span in spans]
        self.before = np.cumsum(counts)
        self.containers = [_container(span, count) for span, count in zip(spans, counts, strict=True)]

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, n: int) -> int:
        """The nth smallest offset, from 0."""
        at = int(np.searchsorted(self.before, n, "right"))
        return at * SPAN + self.containers[at].select(n - (int(self.before[at - 1]) if at else 0))


def character_starts(text: bytes) -> np.ndarray:
    return (np.frombuffer(text, np.uint8) & 0xC0) != 0x80


def word_starts(text: bytes) -> np.ndarray:
    """Where a word follows white space; the start of the text counts too."""
    marks = np.zeros(len(text), bool)
    marks[[m.start() for m in re.finditer(rb"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]", text)]] = True
    marks[:1] = True
    return marks


UNITS = {"character": character_starts, "word": word_starts}


def boundaries(text: bytes, unit: str = "character") -> BoundarySet:
    return BoundarySet(np.append(UNITS[unit](text), True))


_CUTS = pa.struct([(name, pa.int64()) for name in ("units", "first_unit", "second_unit", "first_byte", "second_byte")])


def _cutter(unit: str):
    def cut(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        draws = zip(one.to_pylist(), other.to_pylist(), strict=True)
        out = []
        for piece in pieces(texts):
            for text in piece:
                allowed = boundaries(text, unit)
                low, high = sorted(draw % len(allowed) for draw in next(draws))
                out.append((len(allowed) - 1, low, high, allowed.select(low), allowed.select(high)))
        columns = np.array(out, np.int64).reshape(-1, len(_CUTS)).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_CUTS))

    return arrow_udf(cut, ", ".join(f"{f.name} long" for f in _CUTS).join(("struct<", ">"))).asNondeterministic()


def fill_in_middle(
    documents: DataFrame, key: str = "doc_id", text: str = "text", output: str = "fim", seed: int = 1, unit: str = "character",
    plain: int = PLAIN, suffix_first: int = SUFFIX_FIRST, markers: Markers = Markers(),
) -> DataFrame:
    """``documents`` with a column ``output``: a struct of ``text`` (the training text), ``form``,
    ``units`` (how many the text has) and ``prefix_units``, ``middle_units``.

    ``form`` is ``psm`` (prefix, suffix, middle, each after its marker), ``spm`` (suffix first) or
    ``plain`` (the text as it is, part lengths null).  Cuts and forms are drawn by a hash of ``seed``
    and ``key``, so reruns agree and rows with the same key and text are cut alike; a null key draws
    like an empty one.  Null and empty texts, and those that contain a marker, stay plain; a null
    text gives an empty one.  A column named ``output`` is replaced, others are kept as they are.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    marked = [F.contains(content, F.lit(m)) for m in (markers.prefix, markers.suffix, markers.middle)]
    form = (
        F.when((content == "") | marked[0] | marked[1] | marked[2] | (draws[2] % 100 >= 100 - plain), "plain")
        .when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    )
    cut = documents.withColumn(output, F.struct(_cutter(unit)(F.col(text).cast("string"), draws[0], draws[1]).alias("cuts"), form.alias("form")))
    cuts, form, whole = F.col(output)["cuts"], F.col(output)["form"], content.cast("binary")

    def part(begin: Column, end: Column) -> Column:
        return F.substring(whole, (begin + 1).cast("int"), (end - begin).cast("int"))

    def mark(value: str) -> Column:
        return F.lit(value).cast("binary")

    prefix = F.concat(mark(markers.prefix), part(F.lit(0), cuts["first_byte"]))
    middle = F.concat(mark(markers.middle), part(cuts["first_byte"], cuts["second_byte"]))
    suffix = F.concat(mark(markers.suffix), part(cuts["second_byte"], F.octet_length(whole)))
    ordered = F.when(form == "psm", F.concat(prefix, suffix, middle)).when(form == "spm", F.concat(suffix, prefix, middle))
    cut_up = form != "plain"
    return cut.withColumn(
        output,
        F.struct(
            F.coalesce(ordered, whole).cast("string").alias("text"), form.alias("form"), cuts["units"].alias("units"),
            F.when(cut_up, cuts["first_unit"]).alias("prefix_units"),
            F.when(cut_up, cuts["second_unit"] - cuts["first_unit"]).alias("middle_units"),
        ),
    )


def restored_text(text: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The original text, from a training text and its form alone."""

    def between(begin: str, end: str | None = None) -> Column:
        head = text if end is None else F.substring_index(text, end, 1)
        return F.substring_index(head, begin, -1)

    p, s, m = markers.prefix, markers.suffix, markers.middle
    return (
        F.when(form == "psm", F.concat(between(p, s), between(m), between(s, m)))
        .when(form == "spm", F.concat(between(p, m), between(m), between(s, p)))
        .otherwise(text)
    )
