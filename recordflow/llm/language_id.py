"""Language of documents by n-gram filters that answer for all languages at once.

One Bloom filter per language would need a look-up for each.  Here the filters lie
side by side, a bit for each language in every slot, so the slots of an n-gram
combined by AND give the set of all languages that use it.  A text's bits are
counted for each language, corrected for the filter's false positives, and the
language that explains the largest share of the text's n-grams wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.words import read_corpus_table

GRAM = 4
UNDETERMINED = "und"
_PROBES = 3


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(point).isalpha() for point in range(0x110000)])


def gram_hashes(text: str | None) -> np.ndarray:
    """Hashes of a text's character n-grams, lower-cased, with a space for all that is no letter."""
    points = np.frombuffer(f" {(text or '').lower()}  ".encode("utf-32-le"), dtype=np.uint32)
    is_letter = _letters()[points]
    if not is_letter.any():
        return np.empty(0, dtype=np.uint64)
    points = np.where(is_letter, points, 32).astype(np.uint64)
    size = len(points) - GRAM + 1
    hashes = np.zeros(size, dtype=np.uint64)
    some = np.zeros(size, dtype=bool)
    for i in range(GRAM):
        hashes = hashes * np.uint64(0x100000001B3) + points[i : i + size]
        some |= is_letter[i : i + size]
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (hashes ^ (hashes >> np.uint64(29)))[some]


@dataclass(frozen=True)
class LanguageFilter:
    """``slots[i]`` holds one bit for each language, packed into bytes."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positives: np.ndarray

    @staticmethod
    def _places(hashes: np.ndarray, slots: int) -> Iterator[np.ndarray]:
        step = (hashes >> np.uint64(32)) | np.uint64(1)
        for probe in range(_PROBES):
            yield ((hashes + np.uint64(probe) * step) % np.uint64(slots)).astype(np.int64)

    @classmethod
    def build(cls, grams: dict[str, np.ndarray], slots: int) -> LanguageFilter:
        table = np.zeros((slots, len(grams)), dtype=bool)
        for number, hashes in enumerate(grams.values()):
            for places in cls._places(hashes, slots):
                table[places, number] = True
        return cls(tuple(grams), np.packbits(table, axis=1), table.mean(axis=0) ** _PROBES)

    def shares(self, hashes: np.ndarray) -> np.ndarray:
        """For each language the share of ``hashes`` that it uses."""
        found = np.bitwise_and.reduce([self.slots[places] for places in self._places(hashes, len(self.slots))])
        counts = np.array([
            np.count_nonzero(found[:, number // 8] & (128 >> number % 8)) for number in range(len(self.languages))
        ])
        return np.clip((counts / len(hashes) - self.false_positives) / (1 - self.false_positives), 0, 1)

    def identify(self, text: str | None) -> tuple[str, float]:
        hashes = gram_hashes(text)
        if not len(hashes) or not self.languages:
            return UNDETERMINED, 0.0
        shares = self.shares(hashes)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def learn_languages(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    docs_per_language: int = 3000,
    min_share: float = 3e-5,
    slots: int = 1 << 20,
) -> LanguageFilter:
    """Filter of the n-grams that make up at least ``min_share`` of a language's text.

    About ``docs_per_language`` documents of each language are read, chosen by a
    hash of their id.  A language has at most ``1 / min_share`` such n-grams, which
    bounds what is gathered.  Rows without text or language teach nothing.
    """
    known = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).where("text is not null and lang is not null")
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageFilter.build({}, 1)
    lot = F.pmod(F.xxhash64(F.lit("language"), "id"), F.lit(1_000_000)) / 1_000_000
    chosen = F.lit(False)
    for lang, count in counts.items():
        chosen |= (F.col("lang") == lang) & (lot < docs_per_language / count)

    def count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, times = np.unique(np.concatenate([gram_hashes(text) for text in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "times": times})

    grams = known.where(chosen).select("lang", "text").mapInPandas(count_grams, "lang string, gram long, times long")
    grams = grams.groupBy("lang", "gram").agg(F.sum("times").alias("times")).persist()
    totals = grams.groupBy("lang").agg(F.sum("times").alias("total"))
    frequent = grams.join(F.broadcast(totals), "lang").where(F.col("times") >= min_share * F.col("total"))
    table = frequent.select("lang", "gram").toPandas()
    grams.unpersist()
    return LanguageFilter.build(
        {lang: part["gram"].to_numpy().view(np.uint64) for lang, part in sorted(table.groupby("lang"))}, slots
    )


def identify_languages(docs: DataFrame, languages: LanguageFilter, *, text_col: str = "text",
                       lang_name: str = "lang_pred", score_name: str = "score") -> DataFrame:
    """``docs`` with the language of each text and the share of its n-grams that the language explains.

    A NULL text or one without a letter is ``und`` with score 0.  Columns of ``docs``
    that already bear a new column's name are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.identify(text) for text in texts], columns=["lang", "score"])

    found = identify(F.col(text_col))
    kept = [F.col(f"`{name}`") for name in docs.columns if name not in (lang_name, score_name)]
    return docs.select(*kept, found.alias("_found")).select(
        *kept, F.col("_found.lang").alias(lang_name), F.col("_found.score").alias(score_name)
    )


def held_out(id_col: str, parts: int, part: int):
    """Whether a row belongs to the part of the data that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == part, F.lit(False))


def language_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of those whose language is known."""
    docs = read_corpus_table(spark, data_dir, "documents")
    languages = learn_languages(docs.where(~held_out("doc_id", 5, 0)))
    return identify_languages(docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "text"), languages).drop("text")
