"""From raw documents to a training mix, in five stages.

Each stage is a function of (spark, documents, folder) and works on all that its predecessor kept;
``folder`` holds the other tables.  Stages keep the columns of ``documents``, of any name, with their
values; the last one adds a column.  An empty table stays empty, and texts of any length are handled
whole.  ``run`` applies them in order, storing each result below the session's shared
folder so that a lost executor never sets back more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.decontamination import contaminated, find_benchmark_passages
from vitrine.llm.language_id import identify_language
from vitrine.llm.language_id import train as train_language_model
from vitrine.llm.mixing import mix_sources
from vitrine.llm.personal_data import mask_personal_data
from vitrine.llm.personal_data import train as train_personal_data_model
from vitrine.llm.queries import table
from vitrine.llm.simhash import near_duplicates
from vitrine.llm.text import word_count
from vitrine.session import new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without any language (null, or no letter) and fills in missing languages;
    they are ``und`` if no document has one to learn from."""
    found = identify_language(docs, train_language_model(docs), output="__language")
    language = F.coalesce("lang", F.col("__language.lang"))
    return found.where("__language.letters").withColumn("lang", language).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates.

    Rows without an id only stay if their group has no other; of repeated rows one stays.
    """
    # The texts tell rows apart that share an id.
    row = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text")
    )
    marked = docs.withColumn("__row", row)
    groups = near_duplicates(marked, key="__row")
    others = groups.where(F.col("__row") != F.col("component_id")).select("__row")
    return marked.join(others, "__row", "left_anti").dropDuplicates(["__row"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which at least a twentieth stands in benchmark items; null and empty texts
    have no words and stay."""
    found = find_benchmark_passages(docs, table(spark, sf_dir, "benchmark"), output="__benchmark")
    return found.where(~contaminated("__benchmark")).select(docs.columns)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind, such as ``[email]``, and counts ``n_chars`` anew; null texts
    stay null."""
    masked = mask_personal_data(docs, train_personal_data_model(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and drops documents so that sources have their share of the mix; documents without
    words go, and those without a source are a source of their own.

    ``copy`` counts a document's copies from 1; its name gets underscores if it is taken.
    """
    name = "copy"
    while name in {column.lower() for column in docs.columns}:
        name += "_"
    mixed = mix_sources(docs, word_count(F.col("text")), output="__mix").where("__mix.copies > 0")
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("__mix.copies"))).alias(name))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("personal data", mask_people),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
