"""Attach values from a lookup table, broadcasting it only when its size is proven small.

The lookup is first materialised as a checkpoint in the shared checkpoint
folder (cutting its lineage, so it is computed once), then counted.  Below
``max_broadcast_rows`` it is broadcast to every task, which also avoids
shuffling the (possibly skewed) record side at all.  Above the bound the join
falls back to a shuffle join; adaptive execution's skew-join handling then
splits partitions of hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    from recordflow.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def attach_lookup(
    records: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    *,
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    materialised: bool = False,
) -> DataFrame:
    """``records.join(lookup, on, how)`` with a size-checked broadcast of ``lookup``."""
    small = lookup if materialised else materialise(lookup)
    if small.count() <= max_broadcast_rows:
        small = F.broadcast(small)
    return records.join(small, on, how)
