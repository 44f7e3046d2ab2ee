"""An interpolated n-gram language model with modified Kneser-Ney smoothing.

Spark counts the n-grams of all training texts.  Below the highest order, an n-gram counts by the
number of different words seen before it; for each context the model keeps how much it is followed
by and how many of its continuations are seen once, twice or more often.  All of these are sums, so
frequent words and contexts are added up in parts and never meet as a group.  The counts of an order
form one sorted hash array (see ``hash_arrays``), which workers map into memory to score texts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.hash_arrays import HashArray, Shard, mixed, narrow, shard_of, write_shard
from vitrine.llm.text import LOWER_CASE, pieces, text_function
from vitrine.session import new_run_dir

ORDER = 2
# Bytes of training text behind one shard, and bytes whose n-grams are added up before they are sent on.
SHARD_BYTES = 32 << 20
COUNT_BYTES = 16 << 20
# Tokens handled at a time, however long a text is.
SLICE = 1 << 21

END = np.uint64(0)
_CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _powers(base: int) -> np.ndarray:
    steps = np.full(_CHUNK + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Words:
    """Hashes of the words of texts, from running sums over their bytes."""

    def __init__(self):
        self.codes = np.random.default_rng(11).integers(1, 2**64, 256, np.uint64)
        self.up, self.down = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))

    def hashes(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each word of ``data``, which ends with a space, and the offset where it ends."""
        begins, ends, places = [], [], []
        total, low, high, after_space = np.zeros(1, np.uint64), np.ones(1, np.uint64), np.ones(1, np.uint64), True
        for at in range(0, len(data), _CHUNK):
            part = np.frombuffer(data, np.uint8, min(_CHUNK, len(data) - at), at)
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(self.codes[part] * self.down[: len(part)], out=sums[1:])
            sums = total + low * sums
            space = np.concatenate([[after_space], _SPACE[part]])
            begins.append(sums[np.flatnonzero(space[:-1] & ~space[1:])])
            end = np.flatnonzero(~space[:-1] & space[1:])
            ends.append((sums[end], high * self.up[end]))
            places.append(end + at)
            total, after_space = sums[-1:], bool(space[-1])
            low, high = low * self.down[len(part)], high * self.up[len(part)]
        sums, scales = (np.concatenate(x) for x in zip(*ends, strict=True))
        return mixed((sums - np.concatenate(begins)) * scales), np.concatenate(places)

    def tokens(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes of all texts, each text followed by ``END``, and the number of tokens of each."""
        words, places = self.hashes(b"\n".join([*texts, b""]).translate(LOWER_CASE))
        borders = np.cumsum([len(text) + 1 for text in texts]) - 1
        ends = np.searchsorted(places, borders, "right")
        return np.insert(words, ends, END), np.diff(ends, prepend=0) + 1


def gram_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """The hash of each n-gram; ``columns`` holds the word numbers by position."""
    total = np.zeros(len(columns[0]), np.uint64)
    for distance, words in enumerate(reversed(columns), 1):
        total += mixed(words.astype(np.uint64) + np.uint64(1)) * np.uint64(pow(_BASE, distance, 2**64))
    return mixed(total)


def _grams(words: np.ndarray, size: int) -> list[np.ndarray]:
    return [words[i : len(words) - size + 1 + i] for i in range(size)]


def summed(hashes: np.ndarray, columns: list[np.ndarray], sums: list[np.ndarray]):
    """The different hashes in order, a row of ``columns`` for each, and the totals of ``sums``."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.flatnonzero(np.concatenate([[True] * bool(len(hashes)), hashes[1:] != hashes[:-1]]))
    totals = [np.add.reduceat(s[order].astype(np.int64), first) if len(first) else first for s in sums]
    return hashes[first], [c[order[first]] for c in columns], totals


# Rows between steps hold arrays of one shard.  Those with a negative shard describe a shard that has
# been written; later steps pass them on.
_ROWS = "shard int, arrays array<binary>"
_SCHEMA = pa.schema([("shard", pa.int32()), ("arrays", pa.list_(pa.binary()))])


def _rows(kind: type, rows: list[tuple[int, list[bytes]]]):
    """``rows`` as a ``kind`` of Arrow data, a table or a batch."""
    columns = zip(*rows, strict=True) if rows else ([], [])
    return kind.from_arrays([pa.array(list(x), f.type) for x, f in zip(columns, _SCHEMA, strict=True)], schema=_SCHEMA)


def _dealt(shards: int, hashes: np.ndarray, arrays: list[np.ndarray]) -> Iterator[tuple[int, list[bytes]]]:
    """The arrays cut into the shards of their sorted hashes, in few bytes: a width, then the numbers."""
    ends = np.searchsorted(shard_of(hashes, shards), np.arange(shards), "right")
    arrays = [narrow(a) for a in arrays]
    for shard in np.flatnonzero(np.diff(ends, prepend=0)).tolist():
        part = slice(ends[shard - 1] if shard else 0, ends[shard])
        yield shard, [bytes([a.itemsize]) + a[part].tobytes() for a in arrays]


def _received(rows: pa.Table) -> list[np.ndarray]:
    lists = [[x.as_buffer() for x in row.values] for row in rows["arrays"]]
    return [np.concatenate([np.frombuffer(x, f"u{x[0]}", offset=1) for x in column]) for column in zip(*lists, strict=True)]


def _written(folder: str, order: int, number: int, hashes: np.ndarray, counts: list[np.ndarray]) -> tuple[int, list[bytes]]:
    """Writes a shard; its description, with the rows by count (1, 2, 3, 4 and 3 or more) and in total."""
    shard = write_shard(f"{folder}/{order}", number, hashes, counts)
    by_count = [int((counts[0] == n).sum()) for n in (1, 2, 3, 4)] + [int((counts[0] > 2).sum()), int(counts[0].sum())]
    return -1 - number, [json.dumps([order, number, shard.uri, shard.rows, shard.kinds, by_count]).encode()]


def _count_words(shards: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in batches:
            for piece in pieces(batch.column(0), COUNT_BYTES):
                hashes, _ = words.tokens(piece)
                found, _, (counts,) = summed(hashes, [], [np.ones(len(hashes), np.uint8)])
                yield _rows(pa.RecordBatch, list(_dealt(shards, found, [found, counts])))

    return count


def _merge_words(folder: str):
    def merge(rows: pa.Table) -> pa.Table:
        hashes, counts = _received(rows)
        hashes, _, counts = summed(hashes, [], [counts])
        return _rows(pa.Table, [_written(folder, 0, rows["shard"][0].as_py(), hashes, counts)])

    return merge


def _count_grams(vocabulary: HashArray, order: int, shards: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, begin = Words(), len(vocabulary)
        for batch in batches:
            for piece in pieces(batch.column(0), COUNT_BYTES):
                hashes, lengths = words.tokens(piece)
                numbers = _begun(vocabulary.find(hashes)[0], lengths, order, begin)
                for at in range(0, len(numbers), SLICE):
                    columns = _grams(numbers[at : at + SLICE + order - 1], order)
                    ended = columns[-1] != begin
                    columns = [c[ended] for c in columns]
                    found, columns, (counts,) = summed(gram_hashes(columns), columns, [np.ones(len(columns[0]), np.uint8)])
                    yield _rows(pa.RecordBatch, list(_dealt(shards, found, [*columns, counts])))

    return count


def _begun(numbers: np.ndarray, lengths: np.ndarray, order: int, begin: int) -> np.ndarray:
    """The word numbers with as many begin marks before each text as a context is long."""
    return np.insert(numbers, np.repeat(np.cumsum(lengths) - lengths, order - 1), begin)


def _merge_grams(folder: str, order: int, shards: int, begin: int):
    """Adds up the counts of n-grams, writes them, and sends each on to its context and its suffix."""

    def merge(rows: pa.Table) -> pa.Table:
        number = rows["shard"][0].as_py()
        if number < 0:
            return rows
        arrays = _received(rows)
        hashes, columns, sums = summed(gram_hashes(arrays[:order]), arrays[:order], arrays[order:])
        out = [_written(folder, order, number, hashes, sums)]
        if order > 1:
            del arrays, hashes
            counted = sums[0] > 0
            columns, count = [c[counted] for c in columns], narrow(sums[0][counted])
            # Without a word before it, an n-gram at the start of a text keeps its count.
            suffixes = summed(gram_hashes(columns[1:]), columns[1:], [np.where(columns[1] == begin, count, 1)])
            contexts = summed(gram_hashes(columns[:-1]), columns[:-1], [count, count == 1, count == 2, count > 2])
            shorter = [np.concatenate(pair) for pair in zip(suffixes[1], contexts[1], strict=True)]
            none = [np.zeros(len(part[0]), np.uint8) for part in (suffixes, contexts)]
            sums = [np.concatenate([suffixes[2][0], none[1]])] + [np.concatenate([none[0], x]) for x in contexts[2]]
            found, shorter, sums = summed(gram_hashes(shorter), shorter, sums)
            out += _dealt(shards, found, [*shorter, *sums])
        return _rows(pa.Table, out)

    return merge


def discounts(by_count: np.ndarray) -> list[float]:
    """What is taken off counts of 1, 2 and more, from how many n-grams have the counts 1 to 4; the
    usual 0.5, 1 and 1.5 where these are too few to tell."""
    if min(by_count[:3]) > 0:
        share = by_count[0] / (by_count[0] + 2 * by_count[1])
        found = [n - (n + 1) * share * by_count[n] / by_count[n - 1] for n in (1, 2, 3)]
        if all(0 < d <= n for n, d in enumerate(found, 1)):
            return [float(d) for d in found]
    return [0.5, 1.0, 1.5]


@dataclass
class NgramModel:
    """``vocabulary`` has the training count of each word; ``grams`` has, by order, an array with each
    n-gram's count and, as a context, its followers' total and how many have the counts 1, 2 and more.
    ``followers`` holds the same four numbers for the empty context."""

    tokens: int
    vocabulary: HashArray
    grams: list[HashArray]
    discounts: list[list[float]]
    followers: list[int]

    def probabilities(self, numbers: np.ndarray) -> np.ndarray:
        """The probability of each word number after those before it."""
        likely = np.full(len(numbers), 1 / (len(self.vocabulary) + 1))
        context = [np.full(len(numbers), x, np.int64) for x in self.followers]
        for order, (grams, taken) in enumerate(zip(self.grams, self.discounts, strict=True), 1):
            # Words before the first whole n-gram belong to no result.
            missing = np.zeros(min(order - 1, len(numbers)), np.int64)
            found = grams.find(gram_hashes(_grams(numbers, order)))[1] if len(numbers) >= order else []
            found = [np.concatenate([missing, x]) for x in found] or [np.zeros(len(numbers), np.int64)] * 5
            total, *seen = context
            left = found[0] - np.array([0, *taken])[np.minimum(found[0], 3)]
            mixed_in = sum(d * n for d, n in zip(taken, seen, strict=True)) * likely
            likely = np.where(total > 0, (left + mixed_in) / np.maximum(total, 1), likely)
            context = [np.concatenate([[0], x[:-1]]) for x in found[1:]]
        return likely

    def score(self, words: Words, texts: list[bytes]) -> list[dict]:
        hashes, lengths = words.tokens(texts)
        numbers, counts = self.vocabulary.find(hashes)
        count = counts[0] if counts else np.zeros(len(hashes), np.int64)
        size, order = len(self.vocabulary), len(self.grams)
        numbers = _begun(np.where(numbers < 0, size + 1, numbers), lengths, order, size)
        logs = np.empty(len(numbers))
        for at in range(0, len(numbers), SLICE):
            before = min(at, order - 1)
            logs[at : at + SLICE] = np.log10(self.probabilities(numbers[at - before : at + SLICE])[before:])
        first = np.cumsum(lengths) - lengths
        base = np.log10((count + 0.5) / (self.tokens + 0.5 * (size + 1)))
        sums = [np.add.reduceat(x, first) for x in (count > 0, base, logs[numbers != size])]
        return [
            {"tokens": n, "known": k, "base": b, "score": s, "perplexity": float(np.float64(10) ** (-s / n))}
            for n, k, b, s in zip(lengths.tolist(), *(x.tolist() for x in sums), strict=True)
        ]


def train(texts: DataFrame, text: str = "text", order: int = ORDER, shard_bytes: int = SHARD_BYTES) -> NgramModel:
    """A model of all ``texts``, stored below the session's shared folder.

    Words are split at ASCII white space, with A-Z in lower case; each text ends with a token of its
    own.  A null text is an empty one; repeated rows count each time.  A model of no texts knows no
    word and gives every token the same probability.
    """
    spark = texts.sparkSession
    folder = new_run_dir(spark, "ngrams")
    texts = texts.select(F.col(text).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // shard_bytes

    def arrays(rows: DataFrame) -> dict[int, list[tuple[Shard, list[int]]]]:
        found: dict[int, list] = {}
        for row in rows.where("shard < 0").collect():
            at, number, uri, count, kinds, by_count = json.loads(row["arrays"][0])
            found.setdefault(at, []).append((Shard(number, uri, count, tuple(kinds)), by_count))
        return found

    def array(written: list[tuple[Shard, list[int]]], columns: int) -> HashArray:
        there = {shard.number: shard for shard, _ in written}
        return HashArray([there.get(n) or Shard(n, "", 0, ("u1",) * columns) for n in range(shards)])

    words = arrays(texts.mapInArrow(_count_words(shards), _ROWS).groupBy("shard").applyInArrow(_merge_words(folder), _ROWS)).get(0, [])
    vocabulary = array(words, 1)
    rows = texts.mapInArrow(_count_grams(vocabulary, order, shards), _ROWS)
    for size in range(order, 0, -1):
        rows = rows.groupBy("shard").applyInArrow(_merge_grams(folder, size, shards, len(vocabulary)), _ROWS)
    written = arrays(rows)
    grams = [written.get(size, []) for size in range(1, order + 1)]
    by_count = [np.sum([x for _, x in g] or [[0] * 6], axis=0) for g in grams]
    return NgramModel(
        tokens=sum(x[-1] for _, x in words),
        vocabulary=vocabulary,
        grams=[array(g, 5 if size < order else 1) for size, g in enumerate(grams, 1)],
        discounts=[discounts(x) for x in by_count],
        followers=[int(by_count[0][i]) for i in (5, 0, 1, 4)],
    )


_SCORES = pa.struct([("tokens", pa.int64()), ("known", pa.int64()), *[(name, pa.float64()) for name in ("base", "score", "perplexity")]])


def score_texts(documents: DataFrame, model: NgramModel, text: str = "text", output: str = "lm") -> DataFrame:
    """``documents`` with a column ``output``: a struct of ``tokens`` (the end included), ``known``
    (tokens seen in training), ``score`` (log10 of the text's probability), ``base`` (the same by word
    counts alone, with half a count added to each) and ``perplexity``.

    Null and empty texts have one token, their end.  A column named ``output`` is replaced.
    """
    words = None

    def score(texts: list[bytes]) -> list[dict]:
        nonlocal words
        words = words or Words()
        return model.score(words, texts)

    column = text_function(score, "struct<tokens: long, known: long, base: double, score: double, perplexity: double>", _SCORES)
    return documents.withColumn(output, column(F.col(text).cast("string")))
