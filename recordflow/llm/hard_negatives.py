"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Scores are exact inner products of whole numbers, computed by the method of the Four
Russians.  For each eight dimensions of an anchor, a table holds the sums of all 256
subsets of its components.  A candidate's components are cut into bit planes, and the
eight bits of a plane are a byte that picks the right sum.  The sums of all planes are
shifted and added.

Anchors are a chosen set of rows, and all rows are compared with them.  They are sent
to the tasks in groups of bounded size, one group after the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordflow.session import new_run_dir

#: About how many anchors all tasks hold at once, and for how many the tables fit a processor's cache.
GROUP_ANCHORS = 32_768
BLOCK_ANCHORS = 128
BLOCK_ROWS = 1024
#: With greater components a score and a row's place would not fit 64 bits together.
GREATEST_NUMBER = 1 << 18
_ANY_SCORE = 1 << 48
_FOUND = "anchor_id long, positive_id long, positive_score long, row_id long, score long"


def whole_numbers(vectors: pd.Series, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of all components, with zeros up to the longest vector and a multiple of eight."""
    lengths = vectors.map(len).to_numpy(dtype=int)
    numbers = np.zeros((len(vectors), -(-lengths.max(initial=0) // 8) * 8), dtype=np.int64)
    if lengths.any():
        scaled = np.floor(scale * np.concatenate(vectors.to_list()).astype(float))
        if np.abs(scaled).max() > GREATEST_NUMBER:
            raise ValueError(f"a component of a vector is beyond {GREATEST_NUMBER / scale}")
        numbers[np.arange(numbers.shape[1]) < lengths[:, None]] = scaled
    return numbers


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Bytes ``[plane, eight dimensions, row]`` of whole numbers; the last plane holds the signs."""
    planes = int(np.abs(numbers).max(initial=0)).bit_length() + 1
    bits = (numbers >> np.arange(planes)[:, None, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").transpose(0, 2, 1)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums ``[eight dimensions, subset, anchor]`` of the components in each subset."""
    sums = np.zeros((anchors.shape[1] // 8, 1, len(anchors)), dtype=anchors.dtype)
    for place in range(8):
        sums = np.concatenate([sums, sums + anchors.T[place::8, None]], axis=1)
    return sums


def inner_products(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Exact scores ``[row, anchor]`` from the tables of anchors and the bit planes of rows."""
    scores = np.zeros((planes.shape[2], sums.shape[2]), dtype=sums.dtype)
    picked = np.empty_like(scores)
    for weight, plane in enumerate(planes[::-1]):
        scores <<= 1
        for table, subsets in zip(sums, plane, strict=False):
            np.take(table, subsets, axis=0, out=picked, mode="clip")
            scores += picked
        if weight == 0:
            np.negative(scores, out=scores)
    return scores


@dataclass(frozen=True)
class Anchors:
    """Anchors in order of their labels.  Each has an array of ``wanted`` ranges of
    scores: ``(positive_id, positive_score, least, greatest)``."""

    ids: np.ndarray
    labels: np.ndarray
    numbers: np.ndarray
    wanted: list[np.ndarray]

    def blocks(self) -> Iterator[Anchors]:
        for start in range(0, len(self.ids), BLOCK_ANCHORS):
            part = slice(start, start + BLOCK_ANCHORS)
            yield Anchors(self.ids[part], self.labels[part], self.numbers[part], self.wanted[part])


def best_rows(anchors: Anchors, ids: np.ndarray, labels: np.ndarray, numbers: np.ndarray, limit: int, same_label: bool) -> pd.DataFrame:
    """For every wanted range the ``limit`` best rows, which stand in descending order of ids."""
    greatest = int(np.abs(anchors.numbers).max(initial=0)) * int(np.abs(numbers).max(initial=0)) * anchors.numbers.shape[1]
    sums = subset_sums(anchors.numbers.astype(np.int32 if greatest < 1 << 30 else np.int64))
    planes, width = bit_planes(numbers), len(ids)
    scores = np.concatenate([inner_products(sums, planes[:, :, at : at + BLOCK_ROWS]) for at in range(0, width, BLOCK_ROWS)])
    # keys rise with the score, and at the same score with a smaller id
    keys = scores.T.astype(np.int64) * width + np.arange(width)
    keys[((labels == anchors.labels[:, None]) != same_label) | (ids == anchors.ids[:, None])] = np.iinfo(np.int64).min
    keys.sort(axis=1)
    found = []
    for anchor, own, wanted in zip(anchors.ids, keys, anchors.wanted, strict=True):
        starts, ends = np.searchsorted(own, wanted[:, 2] * width), np.searchsorted(own, (wanted[:, 3] + 1) * width)
        for (positive, positive_score, *_), start, end in zip(wanted, starts, ends, strict=True):
            best = own[max(start, end - limit) : end]
            found.append(np.stack([*np.broadcast_arrays(anchor, positive, positive_score, ids[best % width]), best // width]))
    columns = [column.split()[0] for column in _FOUND.split(", ")]
    return pd.DataFrame(np.concatenate([np.empty((5, 0), dtype=np.int64), *found], axis=1).T, columns=columns)


def _search(rows: DataFrame, anchors: Anchors, scale: int, limit: int, same_label: bool) -> DataFrame:
    """The ``limit`` best rows of all for every wanted range, with their ``rank``."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("id", ascending=False)
            ids, labels, numbers = batch["id"].to_numpy(), batch["label"].to_numpy(), whole_numbers(batch["vector"], scale)
            for block in anchors.blocks():
                # a block has few labels, and only rows with one of them can be positives
                near = np.isin(labels, block.labels) if same_label else slice(None)
                if len(ids[near]):
                    yield best_rows(block, ids[near], labels[near], numbers[near], limit, same_label)

    best = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "row_id"))
    return rows.mapInPandas(search, _FOUND).withColumn("rank", best).where(F.col("rank") <= limit)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    greatest_percent: int = 90,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    An anchor's positives are the best other rows of its label.  The negatives of each
    are the best rows of other labels that score between the two percentages of the
    positive's score, so a positive that scores below zero has none.  A score is the
    inner product of components as ``floor(scale * x)``; ties go to the smaller id.

    Rows without id, label or vector, or with a component that is missing or not
    finite, take no part.  Shorter vectors count as filled with zeros.  Of rows that
    repeat an anchor's id one is the anchor; other repeated rows count each.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"), is_anchor.alias("chosen")
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    anchors = rows.where("chosen").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    rows, folder = rows.drop("chosen"), f"{new_run_dir(spark, 'hard-negatives')}/found"
    groups = max(1, -(-anchors.count() // GROUP_ANCHORS))
    for number in range(groups):
        chosen = anchors.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == number).toPandas().sort_values(["label", "id"])
        any_score = np.array([[0, 0, -_ANY_SCORE, _ANY_SCORE]])
        group = Anchors(chosen["id"].to_numpy(), chosen["label"].to_numpy(), whole_numbers(chosen["vector"], scale), [any_score] * len(chosen))
        close = _search(rows, group, scale, positives, True).select("anchor_id", "row_id", "score").toPandas()
        wanted = dict.fromkeys(group.ids, np.empty((0, 4), dtype=np.int64))
        for anchor, own in close.groupby("anchor_id"):
            score = own["score"].to_numpy()
            wanted[anchor] = np.stack([own["row_id"], score, -(-least_percent * score // 100), greatest_percent * score // 100], axis=1)
        group = Anchors(group.ids, group.labels, group.numbers, [wanted[anchor] for anchor in group.ids])
        _search(rows, group, scale, negatives, False).select(
            "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)
