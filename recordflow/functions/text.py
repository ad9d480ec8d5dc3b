"""Text normalisation for matching names that differ only in spelling details."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    # Spark has no Unicode normalisation function; this Arrow-batched helper is
    # the only Python step and does nothing but compose characters.
    return s.str.normalize("NFC")


def _fold(c: Column) -> Column:
    folded = F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))
    return F.when(folded != "", folded)


def normalise_name(col: Column | str) -> Column:
    """Unicode NFC, trimmed, inner white-space runs collapsed, lower-cased.

    NULL, and text that is empty after this, gives NULL so callers can drop it.
    """
    c = F.col(col) if isinstance(col, str) else col
    return _fold(_nfc(c))


def with_normalised_name(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target`` = :func:`normalise_name` of ``source`` in one pass.

    NFC leaves ASCII text unchanged, so the Python helper is handed only the
    values that hold non-ASCII characters (NULL for all others, which costs
    nothing to transfer); everything else stays in native expressions.
    """
    c = F.col(source)
    non_ascii = c.isNotNull() & ~c.rlike(r"^[\x00-\x7F]*$")
    composed = F.coalesce(_nfc(F.when(non_ascii, c)), c)
    return df.withColumn(target, _fold(composed))


def normalise_response(col: Column | str) -> Column:
    """Reply answers compared without case or surrounding spaces; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))
