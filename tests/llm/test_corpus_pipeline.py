"""The whole preparation over a small folder of tables, made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, score string, component_id string, topic string"
#: Made-up value in the form of a credential.
KEY = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"


def prose(seed, count=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 7))) for _ in range(count))


def write_tables(spark, folder, rows, items):
    filled = [(i, text, lang, "web" if i else None, len(text or ""), "own", "own", "own") for i, text, lang in rows]
    spark.createDataFrame(filled, DOCUMENTS).drop("topic").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def stage_outputs(spark, folder):
    """Result of each stage by name, each working on what the one before kept."""
    docs, results = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        results[name] = docs
    return results


def test_each_stage_takes_out_what_it_should_and_keeps_clean_documents(spark, tmp_path):
    clean = [(i, prose(i), "en") for i in range(1, 61)]
    item, copied = prose(900, 40), prose(901)
    rows = [
        *clean, (70, None, "en"), (71, "", None), (72, "12 34 56", "en"), (73, "ωψχφ υτσρ " * 30, None),
        (80, copied, "en"), (81, copied, None), (81, copied, None), (82, f"{prose(902)} {item} {prose(903)}", "en"),
        *[(90 + i, f'{prose(910 + i)} token = "{KEY[i:]}{KEY[:i]}" and {4000000000000000 + i}', "en") for i in range(5)],
        (None, prose(920), "en"),
    ]
    folder = write_tables(spark, tmp_path / "tables", rows, [(1, item), (2, None)])
    results = stage_outputs(spark, folder)
    columns = spark.read.parquet(f"{folder}/documents.parquet").columns
    ids = {name: {r["doc_id"] for r in docs.select("doc_id").collect()} for name, docs in results.items()}
    known, single, unseen, redacted, mixed = (ids[name] for name, _ in corpus_pipeline.STAGES)
    everyone = {row[0] for row in rows}
    assert known == everyone - {70, 71, 72, 73}
    assert single == known - {81}
    assert unseen == single - {82}
    assert redacted == unseen and {row[0] for row in clean} <= redacted
    assert mixed < redacted
    texts = results["secret redaction"]
    assert texts.where(F.col("text").contains("<secret>")).count() == 5
    assert texts.where(F.col("n_chars") != F.length("text")).count() == 0
    assert all(docs.columns == columns for docs in list(results.values())[:-1])


def test_empty_tables_give_an_empty_mix(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "tables", [], [])
    assert corpus_pipeline.run(spark, folder).count() == 0
