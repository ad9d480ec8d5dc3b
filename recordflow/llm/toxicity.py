"""Toxic passages: segments of a text whose words speak for toxicity together.

Every word has a log-odds score, learned from labelled documents under a Dirichlet
prior that keeps rare words near zero.  A linear scan finds all maximal-scoring
segments (Ruzzo and Tompa, 1999).  How high a segment scores by chance follows an
extreme-value distribution in the length of the text (Karlin and Altschul, 1990);
it tells which segments are significant and turns the best one into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.language_id import held_out
from recordflow.llm.words import GAPS, read_corpus_table, word_array

_WORD = re.compile(r"[^\W_]+")
#: A word also counts by this many of its first letters, which catches inflected forms.
_STEMS = (5, 4)


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(first, end, score)`` of a sequence, in order and linear time.

    Each segment found holds the place of the nearest one before it that starts from a
    lower sum, so a search for such a one skips all between (Ruzzo and Tompa, 1999).
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, end, sum before, sum after, lower start
    total = 0.0
    for at, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        first, end, low, high, left = at, at + 1, before, total, len(found) - 1
        while True:
            while left >= 0 and found[left][2] >= low:
                left = found[left][4]
            if left < 0 or found[left][3] >= high:
                break
            lower = found[left]
            del found[left:]
            first, low, left = lower[0], lower[2], lower[4]
        found.append((first, end, low, high, left))
    return [(first, end, high - low) for first, end, low, high, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    """``scores`` of telling words and beginnings (``abcd*``) and ``rest`` for all others; ``prior``: share
    of toxic documents; ``rate``: chance segments for each word of clean text."""

    scores: dict[str, float]
    rest: float
    prior: float
    rate: float = 0.0

    @cached_property
    def _beginnings(self) -> frozenset[str]:
        return frozenset(key.rstrip("*")[: min(_STEMS)] for key in self.scores)

    def score(self, word: str) -> float:
        """Score of the word, or else of its longest telling beginning."""
        if word[: min(_STEMS)] not in self._beginnings:
            return self.rest
        found = (self.scores.get(key) for key in (word, *[f"{word[:size]}*" for size in _STEMS]))
        return next((score for score in found if score is not None), self.rest)

    def chance(self, segment: float, n_words: int) -> float:
        """Expected number of segments this good in a clean text of that length."""
        return (1 + self.rate * n_words) * math.exp(-segment)

    def scan(self, text: str | None) -> tuple[float, list[tuple[int, int, float]], int]:
        """Probability of toxicity, the significant segments, and the number of words."""
        words = _WORD.findall((text or "").lower())
        segments = maximal_segments([self.score(word) for word in words])
        chance = self.chance(max((score for *_, score in segments), default=0.0), len(words))
        significant = [segment for segment in segments if self.chance(segment[2], len(words)) < 0.05]
        return self.prior / (self.prior + (1 - self.prior) * chance), significant, len(words)


def _beginning(size: int) -> Callable[[Column], Column]:
    return lambda word: F.concat(F.substring(word, 1, size), F.lit("*"))


def _without_copies(texts: DataFrame, passes: int = 4) -> DataFrame:
    """One of each group of near copies, whose words would all seem to speak for the group's label.

    Each pass keeps one text for each smallest hash of its runs of four words, which
    near copies share about as often as they share such runs.
    """
    rest = lambda array, start: F.slice(array, F.lit(start), F.greatest(F.lit(0), F.size(array) - start + 1))
    for number in range(passes):
        pairs = F.zip_with("words", rest(F.col("words"), 2), lambda a, b: F.xxhash64(F.lit(number), a, b))
        fours = F.zip_with(pairs, rest(pairs, 3), lambda a, b: F.xxhash64(a, b))
        texts = texts.withColumn("least", F.array_min(fours)).dropDuplicates(["toxic", "least"])
    return texts.drop("least")


def learn_toxicity(
    labelled: DataFrame,
    *,
    text_col: str = "text",
    label_col: str = "toxic",
    max_docs: int = 20_000,
    prior_words: float = 10_000.0,
    min_z: float = 4.0,
) -> ToxicityModel:
    """Model from texts labelled 1 (toxic) or 0, of which about ``max_docs`` are read, chosen by a hash of the text.

    ``prior_words`` is the weight of the Dirichlet prior, in words, and ``min_z``
    how many standard errors from zero a word's log-odds must lie to be used.
    Copies of a text count once, near ones too, and a word counts once for each text.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")).where(
        "text is not null and toxic in (0, 1)"
    )
    share = max_docs / max(1, rows.count())
    lot = F.pmod(F.xxhash64(F.lit("toxicity"), "text"), F.lit(1_000_000)) / 1_000_000
    texts = _without_copies(rows.where(lot < share).withColumn("words", word_array(F.col("text"), GAPS))).persist()
    words = (
        texts.select("toxic", F.explode(F.array_distinct(F.concat(
            "words", *[F.transform("words", _beginning(size)) for size in _STEMS]
        ))).alias("word"))
        .groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).persist()
    )
    bad, good = words.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    n_bad, n_good = texts.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    prior = (n_bad + 1) / (n_bad + n_good + 2)
    if not bad or not good:
        return ToxicityModel({}, 0.0, min(prior, 0.25))
    pull = prior_words * (F.col("bad") + F.col("good")) / (bad + good)
    score = F.log((F.col("bad") + pull) / (bad + prior_words)) - F.log((F.col("good") + pull) / (good + prior_words))
    error = F.sqrt(1 / (F.col("bad") + pull) + 1 / (F.col("good") + pull))
    telling = words.select("word", "bad", "good", score.alias("score")).where(score > min_z * error).collect()
    rest_bad, rest_good = bad - sum(row["bad"] for row in telling), good - sum(row["good"] for row in telling)
    rest = min(-0.001, math.log((rest_bad + 1) / (bad + 1)) - math.log((rest_good + 1) / (good + 1)))
    model = ToxicityModel({row["word"]: row["score"] for row in telling}, rest, prior)

    @F.pandas_udf("best double, n_words long")
    def best_segments(texts: pd.Series) -> pd.DataFrame:
        scans = [model.scan(text) for text in texts]
        return pd.DataFrame({
            "best": [max((score for *_, score in segments), default=0.0) for _, segments, _ in scans],
            "n_words": [n_words for *_, n_words in scans],
        })

    clean = texts.where("toxic = 0").select(best_segments("text").alias("scan"))
    weight = clean.agg(F.sum(F.col("scan.n_words") * F.exp(-F.col("scan.best")))).first()[0]
    texts.unpersist()
    words.unpersist()
    return replace(model, rate=n_good / max(1.0, weight or 0.0))


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score, n_words, passages)`` for each row of ``docs``.

    ``passages`` are the significant segments as first word, end and score.  A NULL
    or empty text has no passage and scores no more than the share of toxic
    documents in the labelled ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, n_words long, passages array<struct<first_word: long, end_word: long, score: double>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        scans = [shared.value.scan(text) for text in texts]
        return pd.DataFrame({
            "score": [score for score, _, _ in scans],
            "n_words": [n_words for *_, n_words in scans],
            "passages": [
                [{"first_word": first, "end_word": end, "score": score} for first, end, score in segments]
                for _, segments, _ in scans
            ],
        })

    return docs.select(F.col(id_col), scan(F.col(text_col)).alias("_scan")).select(F.col(id_col), "_scan.*")


def toxicity_job(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out("doc_id", 4, 2))
    model = learn_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"), F.size("passages").alias("n_passages"), "passages",
    )
