"""Ready-to-run jobs over a folder of corpus tables, each returning a compact result per row.

Tables are Parquet files or folders named ``documents`` (doc_id, text, lang, source), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding) and ``labels``
(doc_id, quality).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import html_content, language_id, licenses, ngram_model, personal_data, quality, repeats
from vitrine.llm.decontamination import contaminated, find_benchmark_passages
from vitrine.llm.fill_in_middle import fill_in_middle, restored_text
from vitrine.llm.mixing import mix_sources
from vitrine.llm.simhash import near_duplicates
from vitrine.llm.text import word_count
from vitrine.llm.vector_search import nearest


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weights 5, 2, 1 takes from each document."""
    documents = table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(documents.checkpoint(), F.col("size"))
    return mixed.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "source", "mix.rate", "mix.copies",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = near_duplicates(table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best inner products for every 50th vector among all others."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in each document, and whether it counts as contaminated."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_passages(documents, table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.col("benchmark.spans.item")))
    return found.select(
        "doc_id",
        F.col("benchmark.n_words").cast("long").alias("n_words"),
        F.col("benchmark.n_hit").cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
        F.size("benchmark.near").cast("long").alias("n_near_items"),
    )


def held_out(key: str = "doc_id", parts: int = 3):
    """Whether a document is kept from training: one in ``parts``, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == 1, F.lit(False))


def predicted_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, from a model that has not seen the held-out ones."""
    documents = table(spark, folder, "documents")
    model = language_id.train(documents.where(~held_out()))
    found = language_id.identify_language(documents.select("doc_id", "text"), model)
    return found.select(
        "doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.ambiguous"
    )


def predicted_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document, from a model that has not seen the held-out ones."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", "quality").where(~held_out())
    found = quality.score_quality(documents, quality.train(documents, labels), output="score")
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = table(spark, folder, "pages")
    found = html_content.extract_main_text(pages, html_content.learn_weights(pages), output="text")
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in each document."""
    found = licenses.find_licenses(table(spark, folder, "documents").select("doc_id", "text"))
    phrases, notices = F.col("licenses.phrases"), F.col("licenses.notices")
    base = F.array_distinct(phrases["label"])
    return found.select(
        "doc_id", "licenses.n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"), F.array_max(phrases["start"]).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, notices["label"])), ",").alias("labels"),
        F.when(F.size(phrases) > 0, 1.0).otherwise(F.coalesce(F.array_max(notices["share"]), F.lit(0.0))).alias("score"),
    )


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(documents, personal_data.train(documents))
    base = F.filter("personal", lambda s: s["pattern"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("personal")).alias("spans"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that an earlier one has."""
    found = repeats.remove_repeats(table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with digests of the training text
    and of the text restored from it."""
    found = fill_in_middle(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", F.col("fim.units").alias("n"), "fim.form", F.col("fim.prefix_units").alias("prefix_chars"),
        F.col("fim.middle_units").alias("middle_chars"), F.sha2(F.col("fim.text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("fim.text"), F.col("fim.form")).cast("binary"), 256).alias("restored_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to an n-gram model that has not seen a fifth of them."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    model = ngram_model.train(documents.where(~held_out(parts=5)))
    found = ngram_model.score_texts(documents, model)
    return found.select(
        "doc_id", held_out(parts=5).alias("held_out"), F.col("lm.tokens").alias("n_tokens"), F.col("lm.known").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), F.col("lm.base").alias("base_score"), "lm.score", "lm.perplexity",
    )
