"""Sampling documents so that sources, languages and topics have target weights.

Iterative proportional fitting (raking) works on the table of cells: one row for
each combination of source, language and topic, with its tokens.  Each step scales
the cells of one dimension to that dimension's targets.  The fitted weight of a
cell, calibrated to the size of the sample, is the probability of its documents.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordflow.llm.words import read_corpus_table
from recordflow.operators.lookup_join import attach_lookup, materialise

#: A document's topic is the first one of which it holds a phrase.
TOPICS: dict[str, tuple[str, ...]] = {
    "legal": ("license", "copyright", "warranty"),
    "software": ("token =", "function ", "import ", "http://", "https://"),
    "contact": ("@", "phone"),
    "tables": (" | ",),
}
DIMENSIONS = ("source", "lang", "topic")


def topic_of(text: Column) -> Column:
    lower = F.lower(text)
    topic = F.lit("general")
    for name, phrases in reversed(TOPICS.items()):
        holds = F.lit(False)
        for phrase in phrases:
            holds |= lower.contains(phrase)
        topic = F.when(holds, name).otherwise(topic)
    return topic


def _target_share(cells: DataFrame, dimension: str, flatten: float, given: Mapping[str, float] | None) -> Column:
    """Target share of the cell's value in ``dimension``."""
    if given is not None:
        pairs = [part for value, weight in given.items() for part in (F.lit(value), F.lit(weight / sum(given.values())))]
        return F.coalesce(F.create_map(*pairs)[F.col(dimension)], F.lit(0.0))
    held = cells.groupBy(dimension).agg(F.sum("tokens").alias("held"))
    total = held.agg(F.sum(F.pow("held", F.lit(flatten)))).first()[0]
    return F.pow(F.sum("tokens").over(Window.partitionBy(dimension)), F.lit(flatten)) / F.lit(total or 1.0)


def rake(
    cells: DataFrame,
    *,
    flatten: float,
    targets: Mapping[str, Mapping[str, float]],
    tolerance: float = 0.01,
    max_rounds: int = 40,
    rounds_at_once: int = 4,
) -> DataFrame:
    """``cells`` (dimensions and ``tokens``) with the ``weight`` that gives each value its target share.

    Rounds end when no weight moves by more than the share ``tolerance``.  If that is not
    reached, a warning tells by how much they still move; targets that no weights can
    meet are the usual reason.  A value that ``targets`` leaves out of its dimension has
    the target 0, so its documents are never drawn.
    """
    for dimension in DIMENSIONS:
        cells = cells.withColumn(f"to_{dimension}", _target_share(cells, dimension, flatten, targets.get(dimension)))
    # a row for each combination of labels, however many documents there are: one task ranks them all without a shuffle
    cells = materialise(cells.withColumn("weight", F.lit(1.0)).coalesce(1))
    for _ in range(0, max_rounds, rounds_at_once):
        raked = cells
        for step in range(rounds_at_once):
            if step == rounds_at_once - 1:
                raked = raked.withColumn("before", F.col("weight"))
            for dimension in DIMENSIONS:
                drawn = F.sum(F.col("tokens") * F.col("weight")).over(Window.partitionBy(dimension))
                raked = raked.withColumn("weight", F.col("weight") * F.col(f"to_{dimension}") / F.greatest(drawn, F.lit(1e-300)))
        raked = materialise(raked)
        moved = raked.agg(F.max(F.abs(F.col("weight") - F.col("before")) / F.greatest("before", F.lit(1e-300)))).first()[0]
        cells = raked.drop("before")
        if (moved or 0) <= tolerance:
            break
    else:
        warnings.warn(f"weights still move by {moved:.1%} after {max_rounds} rounds", stacklevel=2)
    return cells.select(*DIMENSIONS, "tokens", "weight")


def calibrate(cells: DataFrame, keep_share: float, steps: int = 12) -> DataFrame:
    """``cells`` with ``probability``: the weight, scaled so that ``keep_share`` of all tokens is drawn.

    No probability exceeds 1.  What cells with too few documents can't give, the others give.
    """
    total = cells.agg(F.sum("tokens")).first()[0]
    scale = keep_share * (total or 0)
    probability = lambda: F.least(F.lit(1.0), F.lit(scale) * F.col("weight"))
    for _ in range(steps if total else 0):
        full, free = cells.select("tokens", probability().alias("p")).agg(
            F.sum(F.when(F.col("p") >= 1, F.col("tokens")).otherwise(0)), F.sum(F.when(F.col("p") < 1, F.col("tokens") * F.col("p")).otherwise(0))
        ).first()
        if not free or abs(full + free - keep_share * total) < 0.001 * total:
            break
        scale *= max(keep_share * total - full, free / 2) / free
    return cells.select(*DIMENSIONS, probability().alias("probability"))


def mix_documents(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_share: float = 0.5,
    flatten: float = 0.7,
    targets: Mapping[str, Mapping[str, float]] | None = None,
) -> DataFrame:
    """``docs`` with ``_mix``: each document's topic, tokens, probability, and whether it is drawn.

    ``keep_share`` of all tokens is drawn.  ``targets`` names wanted shares by
    dimension (``source``, ``lang``, ``topic``) and value; without them a value's
    target is its share raised to ``flatten``, which lifts rare values.  A missing
    source or language is the value ``unknown``.  Tokens are words between white
    space, and an empty or NULL text counts as one.  The draw depends on id and
    text alone: a run repeated draws the same documents, and repeated rows stay or
    go together.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    with_cell = docs.withColumn("_mix", F.struct(
        F.coalesce(F.col("source"), F.lit("unknown")).alias("source"), F.coalesce(F.col("lang"), F.lit("unknown")).alias("lang"),
        topic_of(text).alias("topic"), F.greatest(F.lit(1), F.regexp_count(text, F.lit(r"\S+"))).alias("tokens"),
    ))
    cells = materialise(with_cell.select("_mix.*").groupBy(*DIMENSIONS).agg(F.sum("tokens").cast("double").alias("tokens")))
    fitted = calibrate(rake(cells, flatten=flatten, targets=targets or {}), keep_share)
    cell = F.struct(*DIMENSIONS)
    placed = with_cell.withColumn("_cell", F.struct(*[F.col(f"_mix.{name}") for name in DIMENSIONS]))
    lot = F.pmod(F.xxhash64(F.lit("mix"), F.col(id_col), text), F.lit(1 << 40)) / (1 << 40)
    return attach_lookup(placed, fitted.select(cell.alias("_cell"), F.col("probability").alias("_probability")), "_cell").withColumn(
        "_mix", F.struct("_mix.*", F.col("_probability").alias("probability"), (lot < F.col("_probability")).alias("drawn"))
    ).drop("_cell", "_probability")


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its cell, the fitted probability and whether the mix draws it."""
    return mix_documents(read_corpus_table(spark, data_dir, "documents")).select("doc_id", "_mix.*")
