"""Byte strings that repeat across documents, by a partitioned suffix array and its interval tree.

A suffix array of a whole corpus fits no task, so suffixes are partitioned by content.  Every
string of ``least`` bytes belongs to the smallest hashed 24-byte sequence inside it, its anchor.
Equal strings have equal anchors, so they meet in one task, and strings whose anchor occurs only
once need not travel at all.  The steps, each one shuffle:

1. Documents are dealt into blocks; a block sends the distinct anchors of its texts.
2. Anchors found in several blocks are reported back.
3. A block sends the text around its repeated anchors, once for all its documents that share it.
4. A task sorts the suffixes of these passages (a suffix array with common prefix lengths) and
   scans them with a stack for the intervals of the common-prefix tree.  An interval whose
   occurrences are preceded by different bytes is a maximal repeat; all occurrences outside of the
   first document are marked.
5. Marks return to their blocks and are merged.

A phrase that stands in very many different texts can be the anchor of more passages than a task
should sort.  Step 2 counts the passages of each anchor; those of a crowded one are sent in step 3 as
single strings, dealt out by all their bytes, so that only equal strings still meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

LEAST = 50
ANCHOR = 24
# Bytes of text in a block, and the most passages whose suffixes are sorted at a time.
BLOCK_BYTES = 4 << 20
PASSAGES = 4096
PIECE = 1 << 20

_MESSAGE = "bucket int, block int, data binary"
_SCHEMA = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("data", pa.binary())])


def anchor_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 24 bytes that start at each place of ``text``."""
    x = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    sizes = {1: x}
    for size in (1, 2, 4, 8):
        x = x[:-size] * np.uint64(0xD6E8FEB86659FD93) + x[size:]
        x = x ^ (x >> np.uint64(32))
        sizes[size * 2] = x
    x = sizes[16][:-8] * np.uint64(0xA0761D6478BD642F) + sizes[8][16:]
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xE7037ED1A0B428DB)


def passages(text: bytes, least: int = LEAST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, start, end) of the passages of a text.

    A passage is the union of successive strings of ``least`` bytes with the same anchor.  Which
    anchor a string has depends on its bytes alone; of equal hashes the leftmost counts.
    """
    found = []
    for begin in range(0, max(len(text) - least + 1, 0), PIECE):
        piece = np.frombuffer(text, np.uint8)[begin : begin + PIECE + least - 1]
        hashes = anchor_hashes(piece)
        # The low half of a hash picks the anchors and the high half deals them out, so buckets are even.
        value, place = hashes.astype(np.uint32), np.arange(len(hashes), dtype=np.int32)
        size, wanted = 1, least - ANCHOR + 1
        while size < wanted:
            step = min(size, wanted - size)
            later = value[step:] < value[:-step]
            value = np.where(later, value[step:], value[:-step])
            place = np.where(later, place[step:], place[:-step])
            size += step
        first = np.nonzero(np.diff(place, prepend=-1))[0]
        last = np.append(first[1:], len(place)) - 1
        found.append((hashes[place[first]], begin + first, begin + last + least))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def common_prefix_intervals(lengths: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(length, first, last) of the intervals of a suffix array whose suffixes share at least
    ``least`` bytes; ``lengths[i]`` is what suffixes i - 1 and i share."""
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*lengths.tolist(), 0]):
        first = i - 1
        while stack and stack[-1][0] > length:
            shared, first = stack.pop()
            yield shared, first, i - 1
        if length >= least and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def maximal_repeats(texts: list[bytes], least: int = LEAST) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, text numbers, offsets) of every maximal repeat of at least ``least`` bytes in short
    ``texts``, with all its occurrences.

    A repeat is maximal if its occurrences can be extended neither to the left nor to the right
    and stay equal; the ends of a text differ from everything.
    """
    width = max(map(len, texts), default=0)
    if width < least:
        return
    # UTF-8 has no byte 255, so it can stand for 0, which ends a string here.
    table = np.array([t.replace(b"\0", b"\xff") for t in texts], f"S{width}").view(np.uint8).reshape(-1, width)
    starts = np.maximum(np.array([len(t) for t in texts]) - least + 1, 0)
    text = np.repeat(np.arange(len(texts)), starts)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(starts) - starts, starts)
    padded = np.pad(table, ((0, 0), (1, width)))
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, width, axis=1)[text, offset + 1]
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{width}")[:, 0], kind="stable")
    suffixes, text, offset = suffixes[order], text[order], offset[order]
    differ = suffixes[1:] != suffixes[:-1]
    differ |= suffixes[1:] == 0
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    before = padded[text, offset]
    for length, first, last in common_prefix_intervals(np.concatenate([[0], shared]), least):
        left = before[first : last + 1]
        if left[0] == 0 or (left != left[0]).any():
            yield length, text[first : last + 1], offset[first : last + 1]


def _pack(*arrays: np.ndarray | bytes) -> bytes:
    """Arrays one after another, each with its size in front; bytes of equal weight stand together,
    which the shuffle's compression likes."""
    out = []
    for array in arrays:
        raw = array if isinstance(array, bytes) else array.view(np.uint8).reshape(len(array), array.itemsize).T.tobytes()
        out += [len(raw).to_bytes(8, "little"), raw]
    return b"".join(out)


def _unpack(data: bytes, *types: type | None) -> list:
    out, at = [], 0
    for kind in types:
        size = int.from_bytes(data[at : at + 8], "little")
        raw = data[at + 8 : at + 8 + size]
        if kind is not None:
            width = np.dtype(kind).itemsize
            raw = np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, -1).T).view(kind)[:, 0]
        out.append(raw)
        at += 8 + size
    return out


def _table(rows: list[tuple[int, int, bytes]]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, _SCHEMA.types, strict=True)], schema=_SCHEMA)


class _Steps:
    """What the tasks of each step do.  ``bits`` is the size of the anchor numbers exchanged in
    the first two steps: a chance match there only costs a needless passage."""

    def __init__(self, buckets: int, bits: int, least: int, most: int):
        self.buckets, self.bits, self.least, self.most = buckets, bits, least, most

    def bucket(self, numbers: np.ndarray) -> np.ndarray:
        return ((numbers >> np.uint64(self.bits - 20)) * np.uint64(self.buckets) >> np.uint64(20)).astype(np.int64)

    def rows(self, block: pa.Table) -> list[tuple[int | None, bytes]]:
        texts = zip(block["key"].to_pylist(), block["text"].cast(pa.large_binary()).to_pylist(), strict=True)
        return sorted(((k, t or b"") for k, t in texts), key=lambda r: (r[0] is None, r[0] or 0, r[1]))

    def block_passages(self, rows: list[tuple[int | None, bytes]]) -> tuple[np.ndarray, ...]:
        """(anchor number, row, start, end) of all passages of a block."""
        found = [(h, np.full(len(h), i), s, e) for i, (k, t) in enumerate(rows) if k is not None for h, s, e in [passages(t, self.least)]]
        empty = (np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3)
        number, *rest = (np.concatenate(c) for c in zip(empty, *found, strict=True))
        return number >> np.uint64(64 - self.bits), *rest

    def send_anchors(self, block: pa.Table) -> pa.Table:
        rows = self.rows(block)
        number, row, start, end = self.block_passages(rows)
        numbers, index, times = np.unique(number, return_inverse=True, return_counts=True)
        # How many different passages each anchor has here.
        again = np.nonzero(times[index] > 1)[0]
        different = {(n, rows[r][1][s:e]) for n, r, s, e in zip(*(x[again].tolist() for x in (index, row, start, end)), strict=True)}
        counts = np.bincount(np.array([n for n, _ in different], np.int64), minlength=len(numbers))
        counts = np.where(times > 1, counts, 1).astype(np.uint32)
        bucket = self.bucket(numbers)
        own = block["block"][0].as_py()
        edges = [0, *(np.nonzero(np.diff(bucket))[0] + 1).tolist(), len(bucket)]
        return _table([(int(bucket[a]), own, _pack(np.diff(numbers[a:b], prepend=np.uint64(0)), counts[a:b]))
                       for a, b in zip(edges, edges[1:], strict=False) if a < b])

    def find_repeated(self, sent: pa.Table) -> pa.Table:
        """Two bits for each anchor of each block: found in several blocks, and crowded."""
        lists = [_unpack(data, np.uint64, np.uint32) for data in sent["data"].to_pylist()]
        numbers = np.concatenate([np.cumsum(n, dtype=np.uint64) for n, _ in lists])
        _, index, blocks = np.unique(numbers, return_inverse=True, return_counts=True)
        crowded = np.bincount(index, np.concatenate([c for _, c in lists])) > self.most
        edges = np.cumsum([len(n) for n, _ in lists])[:-1]
        marks = [_pack(*map(np.packbits, pair)) for pair in
                 zip(np.split((blocks > 1)[index], edges), np.split(crowded[index], edges), strict=True)]
        return _table(list(zip(sent["bucket"].to_pylist(), sent["block"].to_pylist(), marks, strict=True)))

    def send_passages(self, block: pa.Table, marks: pa.Table) -> pa.Table:
        if not len(block) or not len(marks):
            return _table([])
        rows = self.rows(block)
        number, row, start, end = self.block_passages(rows)
        distinct, index = np.unique(number, return_inverse=True)
        sizes = np.bincount(self.bucket(distinct), minlength=self.buckets)
        by_bucket = sorted(zip(marks["bucket"].to_pylist(), marks["data"].to_pylist(), strict=True))
        bits = [[np.unpackbits(x, count=sizes[b]) for x in _unpack(d, np.uint8, np.uint8)] for b, d in by_bucket]
        repeated, crowded = (np.concatenate(column).astype(bool) for column in zip(*bits, strict=True))
        low, high = np.full(len(distinct), len(rows)), np.full(len(distinct), -1)
        np.minimum.at(low, index, row)
        np.maximum.at(high, index, row)
        chosen = np.nonzero((repeated | (low < high))[index])[0]

        first: dict[bytes, int] = {}
        sent, covered = [], []

        def send(number: int, r: int, s: int, passage: bytes) -> bool:
            """Sends a passage unless an earlier key has it: rows come in order of their keys."""
            key = rows[r][0]
            if first.setdefault(passage, key) < key:
                covered.append((r, s, s + len(passage)))
                return False
            sent.append((number, key, r, s, passage))
            return True

        passages_ = zip(*(x[chosen].tolist() for x in (number, row, start, end, crowded[index])), strict=True)
        for n, r, s, e, crowd in passages_:
            if send(n, r, s, rows[r][1][s:e]) and crowd:
                passage = sent.pop()[-1]
                for at in range(len(passage) - self.least + 1):
                    string = passage[at : at + self.least]
                    send(xxh64_intdigest(string) >> (64 - self.bits), r, s + at, string)
        own = block["block"][0].as_py()
        out = [(own % self.buckets, own, _pack(_ranges(covered).ravel(), *[np.empty(0, np.int64)] * 5, b""))] if covered else []
        bucket = self.bucket(np.array([n for n, *_ in sent], np.uint64))
        order = np.argsort(bucket, kind="stable")
        for part in np.split(order, np.nonzero(np.diff(bucket[order]))[0] + 1):
            if len(part):
                n, key, r, s, text = zip(*(sent[j] for j in part.tolist()), strict=True)
                arrays = [np.array(x, np.int64) for x in (np.array(n, np.uint64).view(np.int64), key, r, s, list(map(len, text)))]
                out.append((int(bucket[part[0]]), own, _pack(np.empty(0, np.int64), *arrays, b"".join(text))))
        return _table(out)

    def mark_repeats(self, sent: pa.Table) -> pa.Table:
        marks: dict[int, list[tuple[int, int, int]]] = {}
        out, found = [], []
        for block, data in zip(sent["block"].to_pylist(), sent["data"].to_pylist(), strict=True):
            ranges, number, key, row, start, size, text = _unpack(data, *[np.int64] * 6, None)
            if len(ranges):
                out.append((0, block, _pack(ranges)))
            ends = np.cumsum(size).tolist()
            found += [(n, text[e - z : e], k, block, r, s) for n, k, r, s, z, e in
                      zip(*(x.tolist() for x in (number, key, row, start, size)), ends, strict=True)]
        found.sort()
        # Of equal passages the first has the smallest key; those with a larger key are repeats.
        kept: list[tuple] = []
        for passage in found:
            if kept and kept[-1][:2] == passage[:2] and kept[-1][2] < passage[2]:
                marks.setdefault(passage[3], []).append((passage[4], passage[5], passage[5] + len(passage[1])))
            else:
                kept.append(passage)
        numbers = np.array([p[0] for p in kept], np.int64)
        groups = np.split(np.arange(len(kept)), np.nonzero(np.diff(numbers))[0] + 1)
        batch: list[int] = []
        for group in [*(g for g in groups if len(g) > 1), None]:
            if batch and (group is None or len(batch) + len(group) > self.most):
                self._mark(kept, batch, marks)
                batch = []
            batch += [] if group is None else group.tolist()
        return _table(out + [(0, block, _pack(_ranges(found).ravel())) for block, found in marks.items()])

    def _mark(self, kept: list[tuple], batch: list[int], marks: dict[int, list[tuple[int, int, int]]]) -> None:
        keys = np.array([kept[i][2] for i in batch], np.int64)
        for length, text, offset in maximal_repeats([kept[i][1] for i in batch], self.least):
            later = keys[text] > keys[text].min()
            for t, o in zip(text[later].tolist(), offset[later].tolist(), strict=True):
                _, _, _, block, row, start = kept[batch[t]]
                marks.setdefault(block, []).append((row, start + o, start + o + length))

    def cut(self, block: pa.Table, marks: pa.Table) -> pa.Table:
        out: dict[str, list] = {"key": [], "n_bytes": [], "spans": [], "kept": []}
        rows = self.rows(block) if len(block) else []
        ranges = [_unpack(data, np.int64)[0].reshape(-1, 3) for data in marks["data"].to_pylist()]
        spans: dict[int, list[dict]] = {}
        for r, s, e in _ranges(np.concatenate(ranges)).tolist() if ranges else ():
            spans.setdefault(r, []).append({"start": s, "end": e})
        for i, (key, text) in enumerate(rows):
            found = spans.get(i, [])
            edges = [0, *(x for s in found for x in (s["start"], s["end"])), len(text)]
            out["key"].append(key)
            out["n_bytes"].append(len(text))
            out["spans"].append(found)
            out["kept"].append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        types = {"key": pa.int64(), "n_bytes": pa.int64(), "spans": pa.list_(span), "kept": pa.binary()}
        return pa.table({name: pa.array(out[name], kind) for name, kind in types.items()})


def _ranges(found: list[tuple[int, int, int]] | np.ndarray) -> np.ndarray:
    """Ranges (row, start, end) in order, with those that touch or overlap in a row joined."""
    table = np.asarray(found, np.int64).reshape(-1, 3)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    if not len(table):
        return table
    # Rows are set far apart on one line, so a running maximum never reaches into the next row.
    apart = table[:, 0] * (table[:, 2].max() + 2)
    reach = np.maximum.accumulate(table[:, 2] + apart)
    first = np.nonzero(np.append(True, table[1:, 1] + apart[1:] > reach[:-1]))[0]
    last = np.append(first[1:], len(table)) - 1
    return np.column_stack([table[first, :2], reach[last] - apart[last]])


def remove_repeats(
    documents: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST, block_bytes: int = BLOCK_BYTES,
    passages_at_once: int = PASSAGES,
) -> DataFrame:
    """(``key``, n_bytes, spans, kept) for each row: a text's UTF-8 bytes without repeats.

    A byte is removed if a string of ``least`` bytes (at least 40) over it also stands in a document
    with a smaller whole-number key; ``spans`` are the removed runs (start, end), ``kept`` is the
    rest.  All strings are judged on the input.  A null text is empty.  Rows with the same key do
    not repeat each other; rows without a key are kept whole and repeat nothing.
    """
    if least < 40:
        raise ValueError("strings must have at least 40 bytes")
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    cores = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(2 * cores, -(-size // block_bytes))
    steps = _Steps(max(cores, -(-size // block_bytes)), min(64, max(size.bit_length() + 9, 32)), least, passages_at_once)
    dealt = documents.select(
        F.pmod(F.xxhash64(F.col(key), F.octet_length(text)), F.lit(blocks)).cast("int").alias("block"),
        F.col(key).cast("long").alias("key"), F.col(text).alias("text"),
    ).groupBy("block")

    anchors = dealt.applyInArrow(lambda t: steps.send_anchors(t), _MESSAGE)
    repeated = anchors.groupBy("bucket").applyInArrow(lambda t: steps.find_repeated(t), _MESSAGE)
    sent = dealt.cogroup(repeated.groupBy("block")).applyInArrow(lambda a, b: steps.send_passages(a, b), _MESSAGE)
    marks = sent.groupBy("bucket").applyInArrow(lambda t: steps.mark_repeats(t), _MESSAGE)
    return dealt.cogroup(marks.groupBy("block")).applyInArrow(
        lambda a, b: steps.cut(a, b), "key long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    ).withColumnRenamed("key", key)
