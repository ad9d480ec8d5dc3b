"""Merged fingerprints of short and long texts against exact shares of shingles."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from recordflow.llm.sketch import SHINGLE, containment_of, merge_sketches, sketch_of


def made_text(seed: int, length: int) -> str:
    letters = random.Random(seed)
    return "".join(letters.choice("abcdefgh ") for _ in range(length))


def test_merging_a_short_text_keeps_the_containment_of_others(spark):
    long_text, short, other = made_text(1, 30_000), made_text(2, 300), made_text(3, 30_000)
    wanted = {"inside": (long_text[5_000:15_000], [long_text, short]), "short": (long_text[100:250], [long_text, short, ""]),
              "both": (long_text[:9_000] + other[:9_000], [long_text, other]), "none": (made_text(4, 9_000), [long_text, short])}
    rows = spark.createDataFrame([(name, [sketch_of(text) for text in texts]) for name, (_, texts) in wanted.items()], "name string, parts array<string>")
    merged = {row["name"]: row["merged"] for row in rows.select("name", merge_sketches(F.col("parts")).alias("merged")).collect()}
    shingles = lambda text: {text[i : i + SHINGLE] for i in range(len(text) - SHINGLE + 1)}
    for name, (text, texts) in wanted.items():
        exact = len(shingles(text) & set().union(*map(shingles, texts))) / len(shingles(text))
        estimate = containment_of(sketch_of(text), merged[name])
        assert abs(estimate - exact) < 0.1, (name, estimate, exact)


def test_merging_nothing_gives_an_empty_fingerprint(spark):
    row = spark.range(1).select(merge_sketches(F.array(F.lit(""), F.lit(""))).alias("one")).first()
    assert row["one"] in ("", None)
