"""The audit of filter orders against a count by hand, order by order."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

from recordflow.llm.filter_audit import filter_audit_job

MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audit_by_hand(docs, labels):
    """All rows of the audit from ``(doc_id, source, text)`` rows and ``{doc_id: (quality, toxic)}``."""
    first, failing = {}, {}
    for doc_id, _, text in sorted(docs):
        first.setdefault(text or "", doc_id)
    for doc_id, _, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failing[doc_id] = {
            name for name, failed in {
                "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                "E": first[text] < doc_id,
            }.items() if failed
        }
    rows, taken = defaultdict(Counter), Counter()
    for order in map("".join, permutations("ABCDE")):
        for doc_id, source, _ in docs:
            gone = False
            for step, name in enumerate(order, 1):
                row, fails = rows[source or "", order, step], name in failing[doc_id]
                quality, toxic = labels.get(doc_id, (None, None))
                removed = fails and not gone
                row.update(
                    kept=not fails and not gone, removed=removed, redundant=fails and gone, unique_fails=failing[doc_id] == {name},
                    good_lost=removed and quality == 1, toxic_lost=removed and toxic == 1,
                )
                taken[source or "", name] += removed
                gone = gone or fails
    return sorted((*key, *(row[name] for name in MEASURES[:-1]), taken[key[0], key[1][key[2] - 1]]) for key, row in rows.items())


def run(spark, folder, docs, labels):
    clashing = [(*doc, "own", 5) for doc in docs]
    spark.createDataFrame(clashing, "doc_id long, source string, text string, mask string, part int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, *flags) for i, flags in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return sorted(map(tuple, filter_audit_job(spark, str(folder)).select("part", "filter_order", "step", *MEASURES).collect()))


def test_audit_equals_count_by_hand(spark, tmp_path):
    long_text = " ".join(f"word{i}" for i in range(250))
    texts = [
        None, "", "", "few words", "few  words\t", "SHOUT $ " * 3, long_text, long_text, long_text, long_text + " #",
        "same " * 300, "same " * 300, "ÉTÉ " * 210, "\x1c" * 5, long_text.upper(),
    ]
    docs = [(90 - i, (None, "", "a", "b")[i % 4], text) for i, text in enumerate(texts)]
    labels = {90 - i: ((0, 1, None)[i % 3], i % 2) for i in range(12)} | {1000: (1, 1)}
    assert run(spark, tmp_path, docs, labels) == audit_by_hand(docs, labels)


def test_empty_tables_give_no_rows(spark, tmp_path):
    assert run(spark, tmp_path, [], {}) == []
