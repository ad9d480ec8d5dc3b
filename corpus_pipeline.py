"""Preparation of a corpus: from raw documents to a training mix.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, sf_dir)`` and
returns a DataFrame, which ``run`` writes as Parquet and reads again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.decontamination import drop_leaks
from recordflow.llm.language_id import UNDETERMINED, identify_languages, learn_languages
from recordflow.llm.mixing import mix_documents
from recordflow.llm.secret_scan import redact_secrets, train_on_corpus
from recordflow.llm.simhash import drop_near_copies
from recordflow.llm.words import read_corpus_table
from recordflow.session import new_run_dir

#: A text of which no known language explains this share of n-grams is in none of them.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus teaches; a missing language is filled in."""
    found = identify_languages(docs, learn_languages(docs), lang_name="_lang", score_name="_score")
    known = found.where((F.col("_lang") != UNDETERMINED) & (F.col("_score") >= MIN_LANGUAGE_SCORE))
    return known.withColumn("lang", F.coalesce("lang", "_lang")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark")).select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced in their texts."""
    redacted = redact_secrets(docs, *train_on_corpus(docs))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def draw_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents drawn for the training mix, with their topic and probability."""
    return mix_documents(docs).where("_mix.drawn").select(
        *docs.columns, F.col("_mix.topic").alias("topic"), F.col("_mix.probability").alias("probability")
    )


STAGES = [
    ("language identification", keep_known_languages),
    ("near-copy removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", hide_secrets),
    ("source mixing", draw_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs, folder = read_corpus_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
