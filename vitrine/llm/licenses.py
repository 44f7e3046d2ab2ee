"""License notices in texts by an exact set-similarity join with license templates.

A notice may be wrapped at any width, so its words are looked for in every window of a text that is
``SPREAD`` times as long as the template, wherever lines end.  Words are ordered by how often they
occur in all texts, rarest first.  A window that holds the required share of a template's words must hold one of the template's first few words in that
order (prefix filter), needs enough words at all (length filter), and must still be able to reach
the required overlap after its first shared word (positional filter).  So only the surroundings of
those first words are counted, exactly.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text import PLAIN_WORDS, pieces, text_function

# Share of a template's distinct words that a window must hold, and the window's length in
# template lengths, which leaves room for words in between.
CONTAINMENT = 0.8
SPREAD = 2

# Phrases whose words must stand next to each other, anywhere in a text.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Wordings of license notices, compared with windows of text as sets of words.
NOTICES = {
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "You may not use this file except in compliance with the License": "apache-2.0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3.0",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU": "gpl",
    "This library is licensed under the GNU Lesser General Public License": "lgpl",
    "Licensed under CC BY 4.0": "cc-by-4.0",
    "Licensed under CC BY-SA 4.0": "cc-by-sa-4.0",
    "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
    "Licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl-2.0",
    "This is free and unencumbered software released into the public domain": "unlicense",
}


def words_of(text: str | bytes) -> list[bytes]:
    return (text.encode() if isinstance(text, str) else text).translate(PLAIN_WORDS).split()


class Templates:
    """Phrases and notices, indexed by the first words of each in frequency order."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str], frequency: dict[str, int], share: float):
        terms = set(chain.from_iterable(map(words_of, [*phrases, *notices])))
        self.rank = {w: i for i, w in enumerate(sorted(terms, key=lambda w: (frequency.get(w.decode(), 0), w)))}
        # A phrase needs all its words, so its rarest one is its whole prefix.
        self.phrases: dict[bytes, list[tuple[int, list[bytes], str]]] = {}
        for text, label in phrases.items():
            phrase = words_of(text)
            place = min(range(len(phrase)), key=lambda i: self.rank[phrase[i]])
            self.phrases.setdefault(phrase[place], []).append((place, phrase, label))
        # prefix word -> (template, its place in the template's order)
        self.notices: list[tuple[list[bytes], int, str]] = []
        self.widths = [SPREAD * len(words_of(text)) for text in notices]
        self.prefixes: dict[bytes, list[tuple[int, int]]] = {}
        for text, label in notices.items():
            ordered = sorted(set(words_of(text)), key=self.rank.__getitem__)
            needed = math.ceil(share * len(ordered) - 1e-9)
            for place in range(len(ordered) - needed + 1):
                self.prefixes.setdefault(ordered[place], []).append((len(self.notices), place))
            self.notices.append((ordered, needed, label))
        self.first_words = {*self.phrases, *self.prefixes}

    def find_phrases(self, words: list[bytes]) -> list[dict]:
        found = []
        for at, word in enumerate(words):
            for place, phrase, label in self.phrases.get(word, ()):
                start = at - place
                if start >= 0 and words[start : start + len(phrase)] == phrase:
                    found.append({"label": label, "start": start})
        return found

    def find_notices(self, words: set[bytes]) -> dict[str, float]:
        """Labels of the templates that a block of these words meets, with the share of the
        template's words it holds.

        A template is left out if another one explains the block better: it shares all the words
        that this one shares, and more.  So a notice does not also count as its close relatives.
        """
        block = sorted(words & self.rank.keys(), key=self.rank.__getitem__)
        met: list[tuple[set[bytes], float, str]] = []
        seen = set()
        for at, word in enumerate(block):
            for number, place in self.prefixes.get(word, ()):
                ordered, needed, label = self.notices[number]
                if number in seen or len(block) < needed:
                    continue
                seen.add(number)
                # This is the first word they share, so both can only share words from here on.
                if min(len(ordered) - place, len(block) - at) >= needed:
                    shared = words.intersection(ordered)
                    if len(shared) >= needed:
                        met.append((shared, len(shared) / len(ordered), label))
        found: dict[str, float] = {}
        for shared, share, label in met:
            if not any(shared < other for other, _, _ in met):
                found[label] = max(found.get(label, 0.0), share)
        return found


    def windows(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """(template, start, end) of the stretches of a text that meet a template: of overlapping
        windows the one with most of its words, without other words at its ends."""
        places = [i for i, word in enumerate(words) if word in self.rank]
        # template -> ranges of places around its first words, merged where they overlap
        near: dict[int, list[list[int]]] = {}
        for at in places:
            for number, _ in self.prefixes.get(words[at], ()):
                _, needed, _ = self.notices[number]
                low, high = bisect_right(places, at - self.widths[number]), bisect_left(places, at + self.widths[number])
                if high - low < needed:
                    continue
                ranges = near.setdefault(number, [])
                if ranges and low <= ranges[-1][1]:
                    ranges[-1][1] = high
                else:
                    ranges.append([low, high])
        found = []
        for number, ranges in near.items():
            ordered, needed, _ = self.notices[number]
            wanted = set(ordered)
            for low, high in ranges:
                inside = [at for at in places[low:high] if words[at] in wanted]
                held: Counter = Counter()
                first, best = 0, (0, 0, -1)
                for at in inside:
                    held[words[at]] += 1
                    while at - inside[first] >= self.widths[number] or held[words[inside[first]]] > 1:
                        held[words[inside[first]]] -= 1
                        if not held[words[inside[first]]]:
                            del held[words[inside[first]]]
                        first += 1
                    if len(held) >= needed:
                        if best[0] and inside[first] >= best[2]:
                            found.append((number, *best[1:]))
                            best = (0, 0, -1)
                        if len(held) > best[0]:
                            best = (len(held), inside[first], at + 1)
                if best[0]:
                    found.append((number, *best[1:]))
        return found

    def notices_in(self, words: list[bytes]) -> list[dict]:
        """Notices of a text in order, without those that a related template explains better."""
        found: dict[tuple[int, str], float] = {}
        for number, start, end in self.windows(words):
            label = self.notices[number][2]
            share = self.find_notices(set(words[start:end])).get(label)
            if share is not None:
                found[start, label] = max(found.get((start, label), 0.0), share)
        return [{"label": label, "start": start, "share": share} for (start, label), share in sorted(found.items())]


def _scanner(templates: Templates):
    def scan(texts: list[bytes]) -> list[dict]:
        out = []
        for text in texts:
            words = words_of(text)
            result = {"n_words": len(words), "phrases": [], "notices": []}
            if not templates.first_words.isdisjoint(words):
                result["phrases"] = templates.find_phrases(words)
                result["notices"] = templates.notices_in(words)
            out.append(result)
        return out

    return scan


_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("phrases", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))),
        ("notices", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("share", pa.float64())]))),
    ]
)
_RESULT = (
    "struct<n_words: long, phrases: array<struct<label: string, start: long>>,"
    " notices: array<struct<label: string, start: long, share: double>>>"
)


def word_frequency(documents: DataFrame, text: str, words: set[str]) -> dict[str, int]:
    """How many texts hold each of ``words``, over all documents."""
    wanted = {w.encode() for w in words}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for piece in pieces(batch.column(0)):
                for document in piece:
                    seen.update(wanted.intersection(words_of(document)))
            yield pa.RecordBatch.from_pydict({"word": [w.decode() for w in seen], "n": list(seen.values())},
                                             schema=pa.schema([("word", pa.string()), ("n", pa.int64())]))

    counts = documents.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"]: r["n"] for r in counts.collect()}


def find_licenses(
    documents: DataFrame, text: str = "text", output: str = "licenses", phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES, share: float = CONTAINMENT,
) -> DataFrame:
    """``documents`` with a column ``output`` of the license phrases and notices in each text.

    ``output`` is a struct: ``n_words``; ``phrases``, every place where the words of a phrase stand
    next to each other, as (label, start), words counted from 0; ``notices``, every stretch of at most
    ``SPREAD`` times a notice's length that holds at least ``share`` of its distinct words, as (label,
    start, share held); of closely related notices it counts as the one that shares most of its words.
    Words are runs of ASCII letters and digits (letter case ignored) and non-ASCII characters.
    Null and empty texts have no words and no matches.  A column named ``output`` is replaced.
    """
    terms = {w.decode() for w in chain.from_iterable(map(words_of, [*phrases, *notices]))}
    templates = Templates(phrases, notices, word_frequency(documents, text, terms), share)
    return documents.withColumn(output, text_function(_scanner(templates), _RESULT, _ARROW)(F.col(text)))
