"""Token ids against the tokenizer library on whole texts, and back to the same bytes."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from recordflow.llm import tokens

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANKS_FILE)
TEXTS = [
    None, "", " ", "\n\n x", "it's  two   words ", "<|endoftext|> is text", "été 你好 \U0001f600‍", "a  b\x1c c　　d",
    "x" * 3000, "1234567 " * 50,
]


def test_ids_are_those_of_the_library_and_decode_to_the_text(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string")
    encoded = docs.withColumn("ids", tokens.encode(F.col("text"), RANKS))
    rows = encoded.withColumn("bytes", tokens.decode(F.col("ids"), RANKS)).collect()
    vocabulary = tokens._vocabulary(open(RANKS, "rb").read())[0]
    for row in rows:
        assert np.frombuffer(row["ids"], "<u4").tolist() == vocabulary.encode_ordinary(row["text"] or "")
        assert bytes(row["bytes"]).decode() == (row["text"] or "")


def test_cutting_long_texts_changes_no_id(monkeypatch):
    ranks = open(RANKS, "rb").read()
    vocabulary = tokens._vocabulary(ranks)[0]
    mixed = "".join(f"{one or ''}{' ' * i}" for i, one in enumerate(TEXTS * 5)) + "\n" * 30
    expected = vocabulary.encode_ordinary(mixed)
    monkeypatch.setattr(tokens, "_LONG_GAP", tokens.re.compile(f"[{tokens._WHITE}]{{5,}}"))
    for block in (1, 7, 50):
        monkeypatch.setattr(tokens, "_BLOCK", block)
        monkeypatch.setattr(tokens.cut_at_words, "__defaults__", (block,))
        assert np.frombuffer(tokens.encode_text(mixed, ranks), "<u4").tolist() == expected


def test_white_space_of_any_length_is_encoded():
    ranks = open(RANKS, "rb").read()
    text = "begin" + " " * 2_000_000 + "end" + "\n" * 1_500_000
    ids = np.frombuffer(tokens.encode_text(text, ranks), "<u4")
    assert tokens._vocabulary(ranks)[0].decode(ids.tolist()) == text


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert tokens.token_digests_job(spark, str(tmp_path)).collect() == []
