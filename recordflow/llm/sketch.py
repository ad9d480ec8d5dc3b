"""Fingerprints that tell how much of one document is contained in another.

Of all hashes of a text's character shingles, those below a fixed fraction of the
hash range are kept.  The choice depends on the hash alone, so the sketches of two
texts keep the same shingles where the texts agree.  Sketches of parts merge by
union, and a short text can be compared with a very long one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE = 16
KEEP_ONE_IN = 32
#: A short text keeps this many hashes, the smallest, even if they lie above the threshold.
LEAST_KEPT = 16
_DIGITS = 10
_THRESHOLD = f"{(1 << 4 * _DIGITS) // KEEP_ONE_IN:0{_DIGITS}x}"


def shingle_hashes(text: str | None) -> np.ndarray:
    """Hashes of all runs of ``SHINGLE`` code points; a shorter text is one shingle."""
    hashes = np.frombuffer((text or "").encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    if not len(hashes):
        return hashes
    hashes = (hashes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    width, factor = 1, 0x100000001B3
    # runs twice as long are made of two runs each
    while width < SHINGLE and len(hashes) > width:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def sketch_of(text: str | None) -> str:
    """Kept hashes in ascending order, as hexadecimal digits; empty for an empty text."""
    hashes = shingle_hashes(text) >> np.uint64(64 - 4 * _DIGITS)
    kept = np.unique(hashes[hashes < np.uint64(int(_THRESHOLD, 16))])
    if len(kept) < LEAST_KEPT:
        kept = np.unique(hashes)[:LEAST_KEPT]
    return "".join(f"{number:0{_DIGITS}x}" for number in kept.tolist())


def containment_of(one: str, other: str) -> float:
    """Estimated share of the smaller text's shingles that the other text holds too.

    Both sketches are complete up to the threshold, or up to their last hash if that
    is greater, and are compared as far as both are.
    """
    if not one or not other:
        return float(one == other)
    whole = min(max(_THRESHOLD, sketch[-_DIGITS:]) for sketch in (one, other))
    parts = [
        {part for i in range(0, len(sketch), _DIGITS) if (part := sketch[i : i + _DIGITS]) <= whole} for sketch in (one, other)
    ]
    return len(parts[0] & parts[1]) / max(1, min(map(len, parts)))


def sketch(text: Column) -> Column:
    """Fingerprint of a text column; NULL counts as an empty text."""

    @F.pandas_udf("string")
    def sketches(texts: pd.Series) -> pd.Series:
        return pd.Series([sketch_of(text) for text in texts], dtype=object)

    return sketches(text)


def containment(one: Column, other: Column) -> Column:
    """Likeness of two fingerprints from 0 to 1; two empty texts are alike."""

    @F.pandas_udf("double")
    def compare(ones: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([containment_of(a or "", b or "") for a, b in zip(ones, others, strict=True)], dtype=float)

    return compare(one, other)


def merge_sketches(sketches: Column) -> Column:
    """Fingerprint of several texts together, from a column with an array of theirs.

    A short text's fingerprint goes beyond the threshold, where those of longer texts
    have gaps.  The merged one ends where the first of them does, so that it is
    complete up to its last hash, as :func:`containment_of` expects.
    """
    held = F.filter(sketches, lambda one: one != "")
    end = F.array_min(F.transform(held, lambda one: F.greatest(F.lit(_THRESHOLD), F.right(one, F.lit(_DIGITS)))))
    parts = F.flatten(F.transform(held, lambda one: F.regexp_extract_all(one, F.lit(f"(.{{{_DIGITS}}})"))))
    return F.array_join(F.array_sort(F.array_distinct(F.filter(parts, lambda part: part <= end))), "")
