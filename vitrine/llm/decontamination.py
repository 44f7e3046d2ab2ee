"""Benchmark passages in training texts, found through a positional inverted index.

The index is partitioned by document: each task holds the postings (word positions) of its own
texts, so no posting list leaves its task and a word in every document costs nothing extra.  A
benchmark phrase starts from the shortest posting list among its words; the lists of its other
words, shifted by their place in the phrase, are intersected in order of length.
"""

from __future__ import annotations

from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text import PLAIN_WORDS, text_function

# Words of a benchmark phrase; how far a word may stand from its place in a proximity match.
WINDOW = 13
SLACK = 2
# Benchmark text that one pass over the documents looks for; more text takes more passes.
PASS_BYTES = 32 << 20
# Posting list entries that are intersected at a time.
POSTINGS = 1 << 20

_SPANS = "array<struct<item: string, start: int, end: int>>"
_RESULT = f"struct<n_words: int, spans: {_SPANS}, near: array<string>>"
_ARROW = pa.struct(
    [
        ("n_words", pa.int32()),
        ("spans", pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
        ("near", pa.list_(pa.string())),
    ]
)


class Phrases:
    """The distinct word windows of benchmark items, as rows of term numbers.

    An item of at least ``window`` words gives all its windows of that length, a shorter one
    gives itself; rows are filled up with the number ``blank``.
    """

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW):
        self.terms: dict[bytes, int] = {}
        self.names: list[str] = []
        rows, lengths, owners = [], [], []
        for name, text in items:
            words = (text or "").encode().translate(PLAIN_WORDS).split()
            if not words:
                continue
            ids = np.array([self.terms.setdefault(w, len(self.terms)) for w in words], np.int32)
            length = min(window, len(ids))
            found = np.unique(np.lib.stride_tricks.sliding_window_view(ids, length), axis=0)
            rows.append(np.pad(found, ((0, 0), (0, window - length)), constant_values=-2))
            lengths += [length] * len(found)
            owners += [len(self.names)] * len(found)
            self.names.append(name)
        self.blank = len(self.terms)
        table = np.concatenate(rows) if rows else np.empty((0, window), np.int32)
        self.table = np.where(table == -2, self.blank, table).astype(np.int32)
        self.lengths = np.array(lengths, np.int64)
        self.owners = np.array(owners, np.int64)


def find_phrases(
    ids: np.ndarray, phrases: Phrases, slack: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(phrase, start, exact) of each place where all words of a phrase stand within ``slack`` of
    their places; ``ids`` are the term numbers of consecutive words, -1 for other words."""
    window = phrases.table.shape[1]
    size = np.bincount(ids + 1, minlength=phrases.blank + 1)[1:]
    size = np.append(size, len(ids) + 1)  # a blank is no term to start from
    alive = np.nonzero((size[phrases.table] > 0).all(axis=1))[0]
    table = phrases.table[alive]
    order = np.argsort(size[table], axis=1, kind="stable")
    anchor = np.take_along_axis(table, order[:, :1], axis=1)[:, 0]

    wanted = np.zeros(phrases.blank + 2, bool)
    wanted[anchor] = True
    postings = np.nonzero(wanted[ids])[0]
    postings = postings[np.argsort(ids[postings], kind="stable")]
    first = np.searchsorted(ids[postings], anchor)

    edge = window + slack
    padded = np.pad(ids, edge, constant_values=-1)
    found = []
    total = np.cumsum(size[anchor])
    for rows in np.split(np.arange(len(alive)), np.nonzero(np.diff(total // POSTINGS))[0] + 1):
        count = size[anchor[rows]]
        row = np.repeat(rows, count)
        rank = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        start = postings[first[row] + rank] - order[row, 0]
        keep = (start >= 0) & (start + phrases.lengths[alive[row]] <= len(ids))
        row, start = row[keep], start[keep]
        for k in range(1, window):
            place = order[row, k]
            term = table[row, place]
            at = start + place + edge
            hit = term == phrases.blank
            for shift in range(-slack, slack + 1):
                hit |= padded[at + shift] == term
            row, start = row[hit], start[hit]
        found.append((row, start))
    row, start = (np.concatenate(column) for column in zip(*found, strict=True))
    at = padded[start[:, None] + edge + np.arange(window)]
    exact = ((at == table[row]) | (table[row] == phrases.blank)).all(axis=1)
    return alive[row], start, exact


def _matcher(phrases: Phrases, slack: int):
    def match(texts: list[bytes]) -> list[dict]:
        words = [text.translate(PLAIN_WORDS).split() for text in texts]
        ends = np.cumsum([len(w) for w in words])
        ids = np.fromiter(map(phrases.terms.get, chain.from_iterable(words), repeat(-1)), np.int32, ends[-1])
        out = [{"n_words": len(w), "spans": [], "near": []} for w in words]
        phrase, start, exact = find_phrases(ids, phrases, slack)
        end = start + phrases.lengths[phrase]
        document = np.searchsorted(ends, start, side="right")
        inside = end <= ends[document] if len(start) else exact
        phrase, start, end, exact, document = (x[inside] for x in (phrase, start, end, exact, document))
        item = phrases.owners[phrase]
        for i in np.lexsort((start, item, document)):
            doc, name = out[document[i]], phrases.names[item[i]]
            offset = ends[document[i]] - doc["n_words"]
            if not exact[i]:
                doc["near"].append(name)
            elif (last := doc["spans"][-1:]) and last[0]["item"] == name and start[i] - offset <= last[0]["end"]:
                last[0]["end"] = max(last[0]["end"], int(end[i] - offset))
            else:
                doc["spans"].append({"item": name, "start": int(start[i] - offset), "end": int(end[i] - offset)})
        for doc in out:
            if doc["near"]:
                doc["near"] = sorted(set(doc["near"]) - {span["item"] for span in doc["spans"]})
        return out

    return match


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    output: str = "benchmark",
    window: int = WINDOW,
    slack: int = SLACK,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """``documents`` with a column ``output`` that tells which benchmark items stand in each text.

    Words are runs of ASCII letters and digits (letter case ignored) and non-ASCII characters.
    ``output`` is a struct: ``n_words``; ``n_hit``, the words inside any exact phrase; ``spans``,
    the exact matches as (item, start, end) in words, end exclusive; ``near``, the items with only
    proximity matches (every word of a phrase within ``slack`` words of its place).  Null and empty
    texts have no words; items without words match nothing; an item without an id is named ''; a
    repeated item counts once; a column of ``documents`` named ``output`` is replaced.

    Benchmark text goes to the tasks in parts of about ``pass_bytes``, each part with its own
    column function, so no task holds more than that of one function.
    """
    items = benchmark.select(
        F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(item_text).alias("text")
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // pass_bytes
    found = documents
    names = [f"__{output}_{part}" for part in range(parts)]
    for part, name in enumerate(names):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        phrases = Phrases(sorted({(r["item"], r["text"] or "") for r in rows}), window)
        found = found.withColumn(name, text_function(_matcher(phrases, slack), _RESULT, _ARROW)(F.col(text)))

    spans = F.array_sort(F.concat(*(F.col(n)["spans"] for n in names)))
    near = F.array_distinct(F.concat(*(F.col(n)["near"] for n in names)))
    result = F.struct(F.col(names[0])["n_words"].alias("n_words"), spans.alias("spans"), near.alias("near"))
    covered = F.aggregate(
        F.array_sort(F.transform(F.col(output)["spans"], lambda s: F.struct(s["start"], s["end"]))),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda seen, s: F.struct(
            F.greatest(seen["end"], s["end"]).alias("end"),
            (seen["words"] + F.greatest(F.lit(0), s["end"] - F.greatest(seen["end"], s["start"]))).alias("words"),
        ),
        lambda seen: seen["words"],
    )
    found = found.withColumn(output, result).drop(*names)
    return found.withColumn(output, F.col(output).withField("n_hit", covered))


def contaminated(output: str = "benchmark", share: int = 20):
    """Whether at least one in ``share`` words of a text stands inside a benchmark phrase."""
    found = F.col(output)
    return (found["n_hit"] > 0) & (found["n_hit"] * share >= found["n_words"])
