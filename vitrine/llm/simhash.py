"""Near-duplicate texts by SimHash fingerprints and a byte-position inverted index.

Two 64-bit fingerprints that differ in at most 4 bits share at least 4 of their 8 bytes, each at
its own position.  The index lists fingerprints by position and value of their bytes.  Single bytes
would give lists of a 256th of all fingerprints, so lists are kept for triples of positions: every
4 positions include one of the 20 triples chosen here, so no pair is missed, and a list holds about
one in 16 million unrelated fingerprints.  Within a list, the shared positional bytes of each pair
are counted, pairs below the guaranteed count are dropped and the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vitrine.llm.components import connected_components
from vitrine.llm.text import LOWER_CASE, text_function

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
# Fingerprints of one list that are compared in one task; longer lists are dealt out in blocks.
BLOCK = 4096


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 without words.

    A bit is set if it is set in over half of the shingles' XXH64 values.
    """
    words = text.translate(LOWER_CASE).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-shingle] + 1).tolist()] if len(words) > shingle else [0]
    hashes = np.array(
        [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :].tolist(), strict=True)],
        dtype="<u8",
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def position_triples() -> list[tuple[int, int, int]]:
    """Triples of the 8 byte positions such that any 4 positions include one of them.

    The positions form three groups in a ring; a triple lies within a group, or has two positions
    in a group and one in the next.
    """
    group = [position % 3 for position in range(8)]

    def chosen(triple: tuple[int, ...]) -> bool:
        counts = [sum(group[p] == g for p in triple) for g in range(3)]
        return 3 in counts or any(counts[g] == 2 and counts[(g + 1) % 3] == 1 for g in range(3))

    return [triple for triple in combinations(range(8), 3) if chosen(triple)]


def link_lists(keys: np.ndarray, prints: np.ndarray, most_bits: int = MOST_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what belongs together within each list of the index.

    ``keys`` is sorted and names the list of each of ``prints`` (unsigned 64-bit).  All pairs of a
    list are considered, but only links between parts not yet connected are kept, so a list gives
    fewer links than it has fingerprints.
    """
    root = np.arange(len(keys))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links: list[tuple[int, int]] = []
    left = np.arange(len(keys))
    apart = 0
    while True:
        apart += 1
        left = left[left < len(keys) - apart]
        left = left[keys[left] == keys[left + apart]]
        if not len(left):
            break
        a = left[root[left] != root[left + apart]]
        differing = prints[a] ^ prints[a + apart]
        shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        enough = shared >= 8 - most_bits
        close = a[enough][np.bitwise_count(differing[enough]) <= most_bits]
        for i in close.tolist():
            x, y = top(i), top(i + apart)
            if x != y:
                root[max(x, y)] = min(x, y)
                links.append((i, i + apart))
        if len(close):
            while (root[root] != root).any():
                root = root[root]
    found = np.array(links, np.int64).reshape(-1, 2)
    return prints[found[:, 0]], prints[found[:, 1]]


def _linker(most_bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by list; the last list of a batch waits for the next batch."""
        rest = np.empty((0, 2), np.int64)

        def linked(rows: np.ndarray) -> pa.RecordBatch:
            a, b = link_lists(rows[:, 0], np.ascontiguousarray(rows[:, 1]).view(np.uint64), most_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            rows = np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            rows = np.concatenate([rest, rows])
            if len(rows):
                cut = np.searchsorted(rows[:, 0], rows[-1, 0])
                rest = rows[cut:]
                yield linked(rows[:cut])
        yield linked(rest)

    return link


def fingerprint_links(prints: DataFrame, most_bits: int = MOST_BITS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) between the distinct values of ``fingerprint`` that connect all fingerprints
    at up to ``most_bits`` (at most 4) differing bits, directly or through others.

    A list longer than ``block`` is dealt out: its fingerprints fall into parts, and each pair of
    parts is compared in a task of its own, so no task gets an unbounded list.
    """
    if not 0 <= most_bits <= 4:
        raise ValueError("the index guarantees links at up to 4 differing bits")
    triples = position_triples()
    value = F.col("fingerprint")

    def key(number: int, triple: tuple[int, ...]):
        bytes_ = [F.shiftrightunsigned(value, 8 * p).bitwiseAND(F.lit(255)) for p in triple]
        return F.lit(number << 24) + bytes_[0] * 65536 + bytes_[1] * 256 + bytes_[2]

    postings = prints.select(
        F.explode(F.array(*(key(n, t) for n, t in enumerate(triples)))).alias("list"), "fingerprint"
    )
    long_lists = (
        postings.groupBy("list").count().where(F.col("count") > block)
        .select("list", F.ceil(F.col("count") / block).cast("int").alias("parts"))
        .checkpoint()
    )
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    dealt = (
        postings.join(long_lists, "list", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            # One number names the list and the two parts that are compared.
            F.when(F.col("parts") == 1, F.col("list").cast("long"))
            .otherwise(F.xxhash64("list", F.least("part", "other"), F.greatest("part", "other")))
            .alias("list"),
            "fingerprint",
        )
    )
    return (
        dealt.repartition("list").sortWithinPartitions("list")
        .mapInArrow(_linker(most_bits), "a long, b long")
    )


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text",
    shingle: int = SHINGLE_WORDS, most_bits: int = MOST_BITS,
) -> DataFrame:
    """(``key``, fingerprint, component_id) for each row of ``documents``.

    Texts are linked when their fingerprints differ in at most ``most_bits`` bits; ``component_id``
    is the smallest ``key`` reachable through links.  Words are split at white space and compared
    without ASCII letter case; a text shorter than a shingle is one shingle; null, empty and blank
    texts have fingerprint 0 and are linked like any other.  Repeated rows stay repeated, rows
    without a key are grouped but never name a component unless nothing else can.

    Copies share a fingerprint, so only distinct fingerprints are indexed, compared and connected.
    """
    simhash = text_function(lambda texts: [fingerprint(t, shingle) for t in texts], "long", pa.int64())
    prints = documents.select(F.col(key).alias("key"), simhash(F.col(text)).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("key").alias("first")).checkpoint()
    groups = connected_components(fingerprint_links(distinct, most_bits))
    members = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = members.join(smallest, "component").select("fingerprint", "component_id").checkpoint()
    return prints.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
