"""Near copies of documents, found by SimHash fingerprints a few bits apart.

A 64-bit fingerprint is cut into two halves.  When two fingerprints differ in at
most two bits, one of their halves differs in at most one, so both have an equal
*variant*: that half with the same single bit left out.  Documents are indexed
under their 64 variants, and equality of a variant proposes a link.

Comparing all pairs under one variant would be quadratic in groups of near
copies.  The check is an equality as well: two fingerprints differ in at most two
bits exactly when some value is at most one bit away from both.  At most 65
fingerprints are that close to a value, so no group can grow with the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.words import read_corpus_table
from recordflow.operators.components import connected_components
from recordflow.operators.lookup_join import attach_lookup, materialise

SEED = 42
#: The half at ``place & 32`` without its bit ``place & 31``, marked with the place.
_VARIANT = (
    "(shiftrightunsigned(fingerprint, place & 32) & 4294967295L & ~shiftleft(1L, place & 31))"
    " | shiftleft(cast(place as bigint), 32)"
)
#: The fingerprint itself (place -1) or with bit ``place`` turned.
_WITHIN_ONE_BIT = "fingerprint ^ if(place < 0, 0L, shiftleft(1L, place))"


def fingerprint_of(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text as a signed 64-bit integer; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = range(max(1, len(words) - shingle_words + 1))
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), SEED) for i in shingles], dtype=">u8"
    )
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint column of a text column."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(text, shingle_words) for text in texts], dtype="int64")

    return fingerprints(text)


def _links(prints: DataFrame) -> DataFrame:
    """``(src, dst)`` edges that connect all ``(fingerprint, node)`` rows two or fewer bits apart."""
    variants = prints.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(63)))).select(
        "fingerprint", "node", F.expr(_VARIANT).alias("variant")
    )
    shared = variants.groupBy("variant").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    proposed = variants.join(shared, "variant", "left_semi").select("fingerprint", "node").distinct()
    return (
        proposed.withColumn("place", F.explode(F.sequence(F.lit(-1), F.lit(63))))
        .select("node", F.expr(_WITHIN_ONE_BIT).alias("meeting"))
        .groupBy("meeting").agg(F.min("node").alias("src"), F.collect_set("node").alias("near"))
        .where(F.size("near") > 1)
        .select("src", F.explode("near").alias("dst")).where("src < dst").distinct()
    )


def near_copies(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """``(id_col, fingerprint, component_id)``, one row for each row of ``docs``.

    Fingerprints link at two or fewer differing bits, and ``component_id`` is the
    smallest id reachable over links.  Words are split at ASCII white space and
    ASCII letters lower-cased; a text shorter than a shingle is one shingle; NULL
    and empty texts have fingerprint 0, which links like any other.  Rows that
    repeat an id count as one document.  A row without an id takes the component
    of its equals and has none if they lack ids too.
    """
    prints = materialise(docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), shingle_words).alias("fingerprint")))
    distinct = materialise(prints.groupBy("fingerprint").agg(F.min("id").alias("node")))
    links = materialise(_links(distinct.where("node is not null")))
    components = connected_components(links.select(F.col("src").alias("node")), links)
    classes = distinct.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(classes, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_copies(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """``docs`` with only the document of the smallest id from each group of near copies.

    Rows that repeat an id stay or go together, and rows without an id stay.
    """
    groups = near_copies(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words)
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return attach_lookup(docs, dropped, id_col, how="left_anti")


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_copies(read_corpus_table(spark, data_dir, "documents"))
