"""What each filter of a corpus removes, in every order in which the filters could run.

A document's *mask* has a bit for each filter that it fails.  How many documents of
a part have each mask is all that an order needs to be judged, so the documents are
read once, and the orders are folded over these few counts.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordflow.llm.words import read_corpus_table
from recordflow.operators.lookup_join import attach_lookup

#: Runs of ASCII white space.
_GAPS = r"[\x20\x09-\x0D]+"
MOST_FILTERS = 7


def text_failures(text: str = "text") -> dict[str, Column]:
    """Four filters on a text column without NULLs: short, repetitive, shouting and full of signs."""
    words = F.array_remove(F.split(text, _GAPS), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 2 * F.length(text).cast("long"),
        "D": F.col(text).rlike("[#$%&*|]"),
    }


def count_masks(docs: DataFrame, failures: Mapping[str, Column], counted: Mapping[str, Column], *, id_col: str = "doc_id") -> DataFrame:
    """``(part, mask, documents, *counted)``: how many documents of each part fail which filters.

    ``docs`` has ``part``, ``text`` and ``id_col``.  Bit ``i`` of a mask stands for the
    ``i``-th filter of ``failures``, and the bit after them for copies: a text that a
    smaller id has too, in any part.  Of rows with the same id and text one is the
    original, and a row without an id comes last.  ``counted`` are conditions whose
    documents are counted apart.
    """
    bits = [F.when(failed, 1 << place).otherwise(0) for place, failed in enumerate(failures.values())]
    flags = [F.coalesce(held, F.lit(False)).cast("long").alias(name) for name, held in counted.items()]
    judged = docs.select("part", F.unhex(F.sha2("text", 256)).alias("digest"), sum(bits[1:], bits[0]).alias("mask"), F.col(id_col).alias("id"), *flags)
    # copies collapse before the shuffle, however many there are
    texts = judged.groupBy("digest", "part").agg(
        F.first("mask").alias("mask"), F.count("*").alias("documents"), *[F.sum(name).alias(name) for name in counted],
        F.min(F.struct(F.isnull("id").alias("no_id"), "id", *counted)).alias("original"),
    )
    texts = texts.withColumn("first", F.row_number().over(Window.partitionBy("digest").orderBy("original", "part")) == 1)
    original = F.struct("mask", F.lit(1).cast("long").alias("documents"), *[F.col(f"original.{name}").alias(name) for name in counted])
    rest = lambda taken: F.struct(
        F.col("mask").bitwiseOR(1 << len(failures)).alias("mask"), (F.col("documents") - taken).alias("documents"),
        *[(F.col(name) - (F.col(f"original.{name}") if taken else 0)).alias(name) for name in counted],
    )
    split = F.when(F.col("first"), F.array(original, rest(1))).otherwise(F.array(rest(0)))
    return (
        texts.select("part", F.explode(split).alias("cell")).select("part", "cell.*").where("documents > 0")
        .groupBy("part", "mask").agg(*[F.sum(name).alias(name) for name in ("documents", *counted)])
    )


def fold_orders(cells: DataFrame, names: str, counted: Mapping[str, str]) -> DataFrame:
    """One row for each part, order of the filters and step, from the cells of :func:`count_masks`.

    ``names`` has a letter for each bit.  Of a step's filter it is told how many
    documents it leaves (``kept``) and takes (``removed``), how many fail it but were
    gone before (``redundant``) or fail nothing else (``unique_fails``), and its
    ``removed`` over all orders (``shapley``).  ``counted`` names the columns for
    removed documents of each counted kind.  Parts without documents have no rows.
    """
    if len(names) > MOST_FILTERS:
        raise ValueError(f"{len(names)} filters have {factorial(len(names))} orders; at most {MOST_FILTERS} can be compared")
    orders = list(permutations(range(len(names))))
    mask = F.col("mask")

    def step(order: Column, bit: Column, place: Column) -> Column:
        earlier = F.aggregate(F.slice(order, 1, place), F.lit(0), lambda all_bits, one: all_bits.bitwiseOR(one))
        reached, fails = mask.bitwiseAND(earlier) == 0, mask.bitwiseAND(bit) != 0
        weight = lambda held, name="documents": F.when(held, F.col(name)).otherwise(0)
        return F.struct(
            weight(reached & ~fails).alias("kept"), weight(reached & fails).alias("removed"),
            weight(~reached & fails).alias("redundant"), weight(mask == bit).alias("unique_fails"),
            *[weight(reached & fails, name).alias(lost) for name, lost in counted.items()],
        )

    all_orders = F.lit([[1 << place for place in order] for order in orders])
    steps = F.flatten(F.transform(all_orders, lambda order: F.transform(order, lambda bit, place: step(order, bit, place))))
    measures = ("kept", "removed", "redundant", "unique_fails", *counted.values())
    merged = cells.select("part", F.posexplode(steps).alias("at", "step")).groupBy("part", "at").agg(
        *[F.sum(f"step.{name}").alias(name) for name in measures]
    )
    letters = F.element_at(F.lit(["".join(names[place] for place in order) for order in orders]), F.expr(f"int(at div {len(names)}) + 1"))
    placed = merged.select("part", letters.alias("filter_order"), (F.col("at") % len(names) + 1).alias("step"), *measures)
    same_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return placed.withColumn("shapley", F.sum("removed").over(same_filter))


def filter_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of five filters for each source of the documents; NULL texts and sources are empty.

    A to D are those of :func:`text_failures`, E removes copies.  ``good_lost`` and
    ``toxic_lost`` count removed documents that the labels call good or toxic.
    """
    labels = read_corpus_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic")
    )
    empty = lambda name: F.coalesce(F.col(name), F.lit(""))
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", empty("source").alias("part"), empty("text").alias("text"))
    counted = {"good": F.col("good"), "toxic": F.col("toxic")}
    cells = count_masks(attach_lookup(docs, labels.where("good or toxic"), "doc_id"), text_failures(), counted)
    return fold_orders(cells, "ABCDE", {"good": "good_lost", "toxic": "toxic_lost"})
