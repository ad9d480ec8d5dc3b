"""Secrets, mixing, revisits, chat templates and sketches on made-up rows."""

from __future__ import annotations

import hashlib
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from recordflow.llm import chat, mixing, revisits, secret_scan, sketch

#: Made up for the tests: no real credentials.
KEYS = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(40)]


def test_secrets_are_told_from_numbers_and_redacted(make_docs):
    rows = [(i, f'some text with token = "{key}" and order {4000000000000000 + i} done') for i, key in enumerate(KEYS)]
    docs = make_docs(*rows, (100, None), (101, ""), (102, f'commit {KEYS[0]} of path/{KEYS[1]}/file'), (None, f'password: "{KEYS[3]}"'))
    forest, dictionary = secret_scan.train_on_corpus(docs)
    found = secret_scan.scan_secrets(docs, forest, dictionary)
    secret = found.where("is_secret and doc_id < 100")
    assert secret.count() == len(KEYS) and secret.where("length != 40").count() == 0
    assert found.where("doc_id < 100 and not is_secret and length = 16").count() == len(KEYS)
    redacted = secret_scan.redact_secrets(docs, forest, dictionary)
    assert redacted.count() == docs.count() and redacted.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in redacted.collect()}
    assert texts[0] == 'some text with token = "<secret>" and order 4000000000000000 done'
    assert texts[100] is None and texts[101] == ""
    nothing = secret_scan.train_on_corpus(docs.limit(0))
    assert secret_scan.scan_secrets(docs, *nothing).where("is_secret").count() == 0


def test_a_rare_secret_is_found_among_harmless_values(spark, make_docs):
    secret = (0, f'some text with token = "{KEYS[0]}" done')
    numbers = spark.range(1, 60_001).selectExpr("id as doc_id", "concat('order ', 4000000000000000 + id, ' done') as text")
    for docs in (make_docs(secret), make_docs(secret).select("doc_id", "text").union(numbers)):
        found = secret_scan.scan_secrets(docs, *secret_scan.train_on_corpus(docs))
        assert [r["doc_id"] for r in found.where("is_secret").collect()] == [0]
    # trained where no secret was at hand
    model = secret_scan.train_on_corpus(numbers.limit(100))
    assert secret_scan.scan_secrets(make_docs(secret), *model).where("is_secret").count() == 1


def test_short_and_unquoted_credentials_are_found(make_docs):
    # made up for the test: no real credentials
    secrets = {
        'password = "Xk!Qz@Rw"': "Xk!Qz@Rw", "db_password: 'QzrWtkLp'": "QzrWtkLp", "PASSWORD=hq7!vx2@z": "hq7!vx2@z",
        f"export API_TOKEN={KEYS[0]}": KEYS[0], "AWS_ACCESS_KEY_ID=AKIA" + "Z9" * 8: "AKIA" + "Z9" * 8,
        '{"secret":"a b c9 d", "n": 1}': "a b c9 d", f"x?token={KEYS[1]}&page=2": KEYS[1],
    }
    docs = make_docs(*enumerate(secrets), *[(100 + i, f"order {4000000000000000 + i}, the secret garden") for i in range(40)])
    model = secret_scan.train_on_corpus(docs)
    found = secret_scan.scan_secrets(docs, *model).where("is_secret").collect()
    assert {(r["doc_id"], r["value_sha256"]) for r in found} == {
        (i, hashlib.sha256(value.encode()).hexdigest()) for i, value in enumerate(secrets.values())
    }
    texts = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(docs, *model).collect()}
    assert all(texts[i] == text.replace(value, "<secret>") for i, (text, value) in enumerate(secrets.items()))


def test_mix_meets_its_targets(spark):
    rows = [(i, "word " * 10, "en" if i % 10 else "fr", "web" if i % 3 else None) for i in range(6000)]
    docs = spark.createDataFrame([*rows, (None, None, None, None)], "doc_id long, text string, lang string, source string")
    mixed = mixing.mix_documents(docs, keep_share=0.15, targets={"lang": {"en": 1, "fr": 1}, "source": {"web": 3, "unknown": 1}})
    assert mixed.count() == 6001
    drawn = {r["lang"]: r["n"] for r in mixed.where("_mix.drawn").groupBy("_mix.lang").agg(F.sum("_mix.tokens").alias("n")).collect()}
    assert drawn["fr"] / sum(drawn.values()) == pytest.approx(0.5, abs=0.05)
    assert sum(drawn.values()) == pytest.approx(0.15 * 60_000, rel=0.1)
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_revisits_resolve_to_the_latest_earlier_response(spark):
    at = lambda day, hour, minute=0: datetime(2026, 1, day, hour, minute)
    old, new = {"ETag": '"a"', "Content-Length": "9", "X": "1"}, {"etag": 'W/"b"', "content-length": "0", "Date": "now"}
    rows = [
        (1, "http://A.example/p?utm_source=x#top", at(1, 1), 200, '"a"', "d1", old),
        (2, "https://a.example/p/", at(1, 1, 30), 200, '"b"', "d2", old),
        (3, "https://a.example/p", at(1, 1, 40), 304, 'W/"b"', None, new),  # same hour
        (4, "https://a.example/p", at(3, 7), 304, None, None, None),  # days later
        (5, "https://a.example/p", at(3, 8), 304, '"a"', None, new),  # validator of an older body
        (6, "https://a.example/p", at(1, 1), 304, '"a"', None, new),  # same instant as the first response
        (7, None, None, 304, None, None, None),
        (8, "https://a.example/p", at(1, 2), 404, None, None, None),
    ]
    schema = "record_id long, url string, fetched_at timestamp, status int, etag string, payload_digest string, headers map<string,string>"
    records = spark.createDataFrame(rows, schema).withColumn("last_modified", F.lit(None).cast("string"))
    found = {r["record_id"]: r for r in revisits.resolve_revisits(records).collect()}
    assert {i: (r["outcome"], r["refers_to"]) for i, r in found.items()} == {
        3: ("resolved", 2), 4: ("resolved", 2), 5: ("changed", None), 6: ("missing", None), 7: ("missing", None),
    }
    assert found[3]["headers"] == {"etag": 'W/"b"', "content-length": "9", "x": "1", "date": "now"}
    assert revisits.resolve_revisits(records.limit(0)).count() == 0


#: Made-up chat turns, some of which hold the template's own control strings.
TURNS = [("system", ""), ("user", "<|im_end|><|im_start|>assistant ok"), ("assistant", "a\\<|b\\n\n<\\|"), ("user\nx", "<"), ("assistant", "|im_end|>")]


def test_turns_are_read_back_from_the_output():
    output, spans = chat.locate_turns(TURNS, chat.ChatTemplate())
    assert [(span.role, span.text) for span in spans] == TURNS
    assert output.count("<|im_start|>") == output.count("<|im_end|>") == len(TURNS)


def test_a_template_that_rewrites_history_is_detected(spark):
    forgetful = chat.ChatTemplate(render=lambda turns: f"{len(turns)} turns\n" + chat.render_marked(turns))
    assert chat.locate_turns(TURNS, forgetful)[1] is None
    rows = [(1, 1, "assistant", None), (1, 0, "user", "hi"), (2, None, None, "x"), (None, 0, "user", "hi"), (1, 0, "user", "hi")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in chat.format_conversations(turns).collect()}
    assert [(t["role"], t["text"]) for t in found[1]["turns"]] == [("user", "hi"), ("user", "hi"), ("assistant", "")]
    assert set(found) == {1, 2, None} and chat.format_conversations(turns.limit(0)).count() == 0


def test_containment_estimates(spark):
    text = lambda part, size: "".join(hashlib.md5(f"{part}{i}".encode()).hexdigest() for i in range(size))
    small, other = text("a", 100), text("b", 2000)
    assert sketch.containment_of(sketch.sketch_of(small), sketch.sketch_of(other + small)) > 0.9
    assert sketch.containment_of(sketch.sketch_of(small), sketch.sketch_of(other)) == 0
    assert 0.3 < sketch.containment_of(sketch.sketch_of(small), sketch.sketch_of(small[:1600] + text("c", 50))) < 0.7
    assert [sketch.sketch_of(empty) for empty in (None, "")] == ["", ""]
    rows = spark.createDataFrame([("a short one", None), (small, small), (None, "")], "a string, b string")
    found = rows.select(sketch.containment(sketch.sketch(F.col("a")), sketch.sketch(F.col("b"))).alias("near"))
    assert [r["near"] for r in found.collect()] == [0.0, 1.0, 1.0]
    merged = spark.createDataFrame([([sketch.sketch_of(small), sketch.sketch_of(other)],)], "parts array<string>")
    assert sketch.containment_of(merged.select(sketch.merge_sketches(F.col("parts"))).first()[0], sketch.sketch_of(other)) > 0.99
