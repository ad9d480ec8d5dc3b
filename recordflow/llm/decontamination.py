"""Benchmark passages in training documents, found with spaced seeds.

A seed is a fixed mask over consecutive words: ``1`` words are hashed, ``0``
words are ignored, so a changed word on an ignored position does not hide a
passage.  The seeds of all benchmark items are joined to the seeds at every
document word, and around each hit the words of document and item are compared
one by one, in every window that holds the seed: enough equal words prove the leak.

The benchmark is handled in blocks of a stated number of seeds, each broadcast
to one pass over the documents, so that a large benchmark costs more passes and
not more memory.  The words of items are not broadcast with the seeds but joined to the
hits.  Only the words around hits are shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.words import GAPS, read_corpus_table, word_hashes
from recordflow.operators.lookup_join import attach_lookup, materialise

#: Masks for passages from so many words on.  Wherever a fifth of a passage's words
#: are changed, at least one of its masks still finds a place with equal words.
MASKS = {
    5: ("1111", "10111", "11011", "11101"),
    7: ("11011",),
    10: ("1101011", "11001101", "10110011"),
    15: ("11101011", "11001000111", "10110010011"),
}
BLOCK_SEEDS = 1_000_000
#: Passages of up to 48 word hashes each that are broadcast to the hits; more are joined by a shuffle.
BROADCAST_PASSAGES = 100_000


def _seed(start: Column, mask: str) -> Column:
    """Hash of the ``words`` that ``mask`` selects from ``start`` on, NULL beyond the last one."""
    chosen = [F.get("words", start + offset) for offset, bit in enumerate(mask) if bit == "1"]
    return F.when(start + len(mask) <= F.size("words"), F.xxhash64(F.lit(mask), *chosen))


def _with_seeds(texts: DataFrame, masks: dict[str, Column]) -> DataFrame:
    """``(row, id, words, at, seed)`` for each word of each text and each mask whose condition the text meets."""
    places = texts.select("*", F.posexplode("words").alias("at", "word"))
    seeds = F.explode(F.array(*[F.when(wanted, _seed(F.col("at"), mask)) for mask, wanted in masks.items()]))
    return places.select("row", "id", "words", "at", seeds.alias("seed")).where("seed is not null")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    masks: dict[int, tuple[str, ...]] = MASKS,
    window: int = 16,
    min_share: float = 0.8,
    block_seeds: int = BLOCK_SEEDS,
) -> DataFrame:
    """``(id_col, item_col, first_word, n_places, similarity)`` for each document that holds a
    benchmark passage.

    A passage is ``window`` consecutive words of an item, or all of a shorter item,
    of which at least ``min_share`` stand at the same places in the document.
    ``similarity`` is the best such share and ``first_word`` the first place, from
    0.  Words are letters and digits without regard to case and punctuation.
    Items under five words prove nothing and match nothing; NULL and empty texts
    have no passages.  Rows that repeat an id are reported together under it.

    ``masks`` finds every passage of the default ``window`` and ``min_share``; a lower
    share needs masks with fewer words.
    """
    items = word_hashes(benchmark, item_col, item_text_col, GAPS).withColumn("length", F.least(F.lit(window), F.size("words")))
    items = materialise(items.where(F.col("length") >= min(masks)).dropDuplicates(["id", "words"]))
    # each item has the masks for its own length; documents have those that some item has
    lengths = defaultdict(list)
    for length in [row["length"] for row in items.select("length").distinct().collect()] or [window]:
        for mask in masks[max(least for least in masks if least <= length)]:
            lengths[mask].append(length)
    # a seed is compared with the three blocks of item words around it, so seeds close to each other share them
    first_at = lambda at: F.greatest(F.lit(0), at - at % window - window)
    first, last = first_at(F.col("at")), first_at(F.size("words") - 1)
    seeds = materialise(_with_seeds(items, {mask: F.col("length").isin(of) for mask, of in lengths.items()}).select(
        F.col("row").alias("item_row"), (F.col("at") - first).alias("ahead"), first.alias("first"),
        F.least(F.size("words") - first, F.lit(3 * window)).alias("span"), "seed",
    ))
    passages = items.select("row", "id", "words", F.explode(F.sequence(F.lit(0), last, F.lit(window))).alias("first")).select(
        F.col("row").alias("item_row"), F.col("id").alias("item"), "first", F.slice("words", F.col("first") + 1, F.lit(3 * window)).alias("there")
    )
    places = _with_seeds(word_hashes(docs, id_col, text_col, GAPS), dict.fromkeys(lengths, F.lit(True)))
    begin = F.col("at") - F.col("ahead")
    # an item may begin before the document does
    missing = F.greatest(F.lit(0), -F.col("begin"))
    here = F.concat(
        F.array_repeat(F.lit(None).cast("long"), missing),
        F.slice("words", F.greatest(F.lit(0), F.col("begin")) + 1, F.col("span") - missing),
    )
    blocks = max(1, -(-seeds.count() // block_seeds))
    found = []
    for block in range(blocks):
        part = seeds.where(F.pmod("seed", F.lit(blocks)) == block) if blocks > 1 else seeds
        found.append(
            places.join(F.broadcast(part), "seed")
            .select("row", "id", "words", "item_row", "first", "span", begin.alias("begin"))
            .select("row", "id", "item_row", "first", "begin", here.alias("here"))
        )
    # several seeds hit the same words; they are compared once
    hits = reduce(DataFrame.unionByName, found).groupBy("row", "id", "item_row", "first", "begin").agg(F.first("here").alias("here"))
    hits = attach_lookup(hits, passages, ["item_row", "first"], how="inner", max_broadcast_rows=BROADCAST_PASSAGES)
    length = F.least(F.lit(window), F.size("there"))
    part_of = lambda words, start: F.slice(words, start + 1, length)

    def compare(start: Column) -> Column:
        equal = F.zip_with(part_of("here", start), part_of("there", start), lambda a, b: a == b)
        return F.struct(start.alias("start"), (F.size(F.filter(equal, lambda same: same)) / length).alias("share"))

    windows = F.transform(F.sequence(F.lit(0), F.size("there") - length), compare)
    return (
        hits.select("row", "id", "item", "first", "begin", F.explode(windows).alias("window"))
        .where(F.col("window.share") >= min_share)
        .groupBy("row", "id", "item", (F.col("begin") - F.col("first")).alias("diagonal"))
        .agg(F.min(F.greatest(F.lit(0), F.col("begin") + F.col("window.start"))).alias("begin"), F.max("window.share").alias("share"))
        .groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col))
        .agg(F.min("begin").cast("long").alias("first_word"), F.count("*").alias("n_places"), F.max("share").alias("similarity"))
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without those that hold a passage of the benchmark; rows without an id stay."""
    leaks = find_leaks(docs, benchmark, id_col=id_col, **options).select(id_col).distinct()
    return attach_lookup(docs, leaks, id_col, how="left_anti")


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the items they hold."""
    return find_leaks(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark"))
