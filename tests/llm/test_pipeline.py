"""The corpus pipeline on a data set with nulls and repeated rows."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir


def test_texts_stay_when_no_language_is_given(spark):
    rows = [(1, "Some words", None), (2, None, None), (3, "12 %", None), (4, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["lang"]) for r in kept) == [(1, "und"), (4, "und")]


def test_pipeline_stages_keep_the_columns_and_use_their_decisions(spark, scratch):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.union(docs.limit(20))  # repeated rows
    columns, counts = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{scratch}/corpus/{number}")
        docs = spark.read.parquet(f"{scratch}/corpus/{number}")
        assert docs.columns[: len(columns)] == columns
        counts.append(docs.count())
        if number < 4:
            assert docs.columns == columns and counts[-1] <= counts[-2]
    assert counts[1] < counts[0] and counts[2] < counts[1] and counts[3] < counts[2]
    assert docs.where("text like '%@mail%'").count() == 0


def staged(spark, docs, folder, scratch, run):
    """What is left after each stage, stored in between."""
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{scratch}/{run}/{number}")
        docs = spark.read.parquet(f"{scratch}/{run}/{number}")
        yield docs


def test_columns_of_any_name_keep_their_values(spark, scratch):
    """Made-up documents: null, empty and very long texts, ties, and columns named like inner ones."""
    texts = [None, "", "12", "word " * 200_000] + [f"Some plain text number {i} about {i * 7} things" for i in range(40)]
    extra = ["copy", "mix_size", "mix_source", "component_id", "language", "personal", "benchmark", "size", "rate"]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, 1, *[f"{c}{i}" for c in extra]) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in extra)
    docs = spark.createDataFrame(rows, schema)
    for number, left in enumerate(staged(spark, docs, data_dir("sf0.001"), scratch, "names")):
        assert left.columns == docs.columns + ["copy_"] * (number == 4)
        kept = left.collect()
        assert len(kept) > 5 and all(r[c] == f"{c}{r['doc_id']}" for r in kept for c in extra)


def test_an_empty_table_stays_empty(spark, scratch):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").limit(0)
    assert [left.count() for left in staged(spark, docs, data_dir("sf0.001"), scratch, "empty")] == [0] * 5
