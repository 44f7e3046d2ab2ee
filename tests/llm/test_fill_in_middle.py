"""Fill-in-the-middle texts against plain slicing, and exact round trips.  All texts are made up."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import queries
from vitrine.llm.fill_in_middle import SPAN, BoundarySet, Markers, fill_in_middle, restored_text

TEXTS = [
    None, "", " ", "x", "é", "💡ab", "has <P> in it", "ends with <", "<", "<S", "P>S>M>", "a\0b", "ab " * 30000, "é" * 50000,
    "💡 mixed ü " * 9000, "a" * 200_000, *[f"text {i} – ünd <{i}" for i in range(150)],
]


@pytest.mark.parametrize("share", [0.0, 0.001, 0.3, 0.97, 1.0])
def test_boundary_sets_select_what_a_sorted_list_holds(share):
    marks = np.random.default_rng(5).random(3 * SPAN + 77) < share
    marks[-1] = True
    marks[: SPAN // 2] = share > 0.5
    found, expected = BoundarySet(marks), np.flatnonzero(marks)
    assert len(found) == len(expected)
    for n in {0, len(expected) - 1, *range(0, len(expected), 997)}:
        assert found.select(n) == expected[n]


def expected(key, text):
    """By the definition: plain slices of a Python string."""
    text = text or ""
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return text, "plain", len(text), None, None
    p, m, s = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    spm = h[3] % 100 < 20
    return (s + p + m if spm else p + s + m), "spm" if spm else "psm", len(text), a, b - a


def test_texts_are_cut_as_defined_and_restored(spark):
    rows = [(i, t, 5, "kept") for i, t in enumerate(TEXTS)] + [(3, "x", 5, "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fim int, form string").repartition(3)
    found = fill_in_middle(docs).withColumn("back", restored_text(F.col("fim.text"), F.col("fim.form"))).collect()
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r["fim"]) == expected(r["doc_id"], TEXTS[r["doc_id"]])
        assert r["back"] == (TEXTS[r["doc_id"]] or "") and r["form"] == "kept" and r["text"] == TEXTS[r["doc_id"]]
    assert {r["fim"]["form"] for r in found} == {"plain", "psm", "spm"}


def test_word_cuts_never_split_a_word(spark):
    docs = spark.createDataFrame([(i, f"eins zwei  drei\tvïer fünf {i}") for i in range(60)] + [(None, None)], "doc_id long, text string")
    for r in fill_in_middle(docs, unit="word", plain=0, suffix_first=0).where("doc_id is not null").collect():
        prefix, rest = r["fim"]["text"][3:].split("<S>")
        suffix, middle = rest.split("<M>")
        assert prefix + middle + suffix == r["text"]
        assert (prefix + middle + suffix).split() == prefix.split() + middle.split() + suffix.split()


def test_markers_that_overlap_are_refused():
    for wrong in (("ab", "bc", "x"), ("a", "a", "b"), ("", "a", "b"), ("aba", "x", "y"), ("b", "abc", "x")):
        with pytest.raises(ValueError):
            Markers(*wrong)


def test_digests_of_a_folder(spark, scratch):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs.write.parquet(f"{scratch}/fim/documents.parquet")
    docs.limit(0).write.parquet(f"{scratch}/fim-empty/documents.parquet")
    for r in queries.fill_in_middle_texts(spark, f"{scratch}/fim").collect():
        text = TEXTS[r["doc_id"]]
        output, *rest = expected(r["doc_id"], text)
        digest = [hashlib.sha256(t.encode()).hexdigest() for t in (output, text or "")]
        assert [r["form"], r["n"], r["prefix_chars"], r["middle_chars"], r["output_sha256"], r["restored_sha256"]] == [*rest, *digest]
    assert queries.fill_in_middle_texts(spark, f"{scratch}/fim-empty").count() == 0
