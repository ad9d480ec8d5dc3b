"""Hard negatives against sorted scores of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.llm import hard_negatives as hn

VECTORS = "vec_id long, embedding array<double>, label int, score string, rank string"
RESULT = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def by_hand(rows, positives=5, negatives=10):
    usable = [(i, np.floor(256 * np.array(vector)).astype(int), label) for i, vector, label in rows]
    found = []
    for anchor, own, own_label in usable:
        if anchor % 10 == 0:
            scored = sorted((-int(vector @ own), i, label) for i, vector, label in usable if i != anchor)
            for score, positive, _ in [one for one in scored if one[2] == own_label][:positives]:
                close = [one for one in scored if one[2] != own_label and -30 * score <= -100 * one[0] <= -90 * score]
                found += [(anchor, positive, rank, i, -score, -other) for rank, (other, i, _) in enumerate(close[:negatives], 1)]
    return sorted(found)


def mine(spark, rows):
    table = spark.createDataFrame([(*row, "own", "own") for row in rows], VECTORS)
    return sorted(map(tuple, hn.hard_negatives(table, F.col("vec_id") % 10 == 0).select(*RESULT).collect()))


def test_equals_sorted_pairs_with_ties_and_unusable_rows(spark, monkeypatch):
    numbers = np.random.default_rng(3)
    vectors = numbers.normal(0.2, 0.3, (120, 11)).round(1)
    vectors[40:80] = vectors[7]
    rows = [(int(i), vector.tolist(), int(i) % 3) for i, vector in zip(numbers.permutation(120), vectors, strict=True)]
    unusable = [
        (None, rows[0][1], 1), (200, None, 1), (210, rows[1][1], None), (220, [float("nan")] * 11, 1),
        (230, [float("inf")] * 11, 1), (240, [None] * 11, 1),
    ]
    expected = by_hand(rows)
    assert len(expected) > 100
    assert mine(spark, rows + unusable) == expected
    monkeypatch.setattr(hn, "GROUP_ANCHORS", 4)
    assert mine(spark, rows) == expected


def test_lookups_give_inner_products_of_any_size():
    numbers = np.random.default_rng(4)
    for greatest in (1, 300, hn.GREATEST_NUMBER):
        anchors, rows = numbers.integers(-greatest, greatest + 1, (5, 16)), numbers.integers(-greatest, greatest + 1, (9, 16))
        assert (hn.inner_products(hn.subset_sums(anchors), hn.bit_planes(rows)) == rows @ anchors.T).all()


@pytest.mark.parametrize("rows", [[], [(10, [0.5], 1)], [(10, [], 1), (11, [], 1), (12, [], 2)], [(11, [0.5], 1), (12, [0.5, 1.0], 2)]])
def test_few_rows(spark, rows):
    expected = [(10, 11, 1, 12, 0, 0)] if len(rows) == 3 else []
    assert mine(spark, rows) == expected
