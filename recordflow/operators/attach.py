"""Attach rolled-up child tables to a parent table on a shared key.

Each child has at most one row per key (see :mod:`recordflow.operators.rollup`).
Child rows whose key is missing from the parent (orphans) are handled by
policy:

* ``'null_key'``: each orphan child row becomes its own record with a NULL key
  and only that child's columns, the result of chaining full outer joins that
  keep only the parent's key;
* ``'keep_key'``: orphans of all children merge on their key into one record;
* ``'drop'``: orphans are discarded.

The parent is joined to every child with a left join (children already
partitioned by the key need no further shuffle), and orphans are found with
anti joins, instead of a chain of full outer joins that would re-shuffle the
growing row at every link.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def full_join_keep_left_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Full outer equi-join that keeps only the left key column: right-only rows
    get a NULL key (they never match a later join on that key)."""
    renamed = right.withColumnRenamed(key, "_right_key")
    return left.join(renamed, left[key] == renamed["_right_key"], "full").drop("_right_key")


def attach(
    parent: DataFrame, children: Sequence[DataFrame], key: str, *, orphans: str = "null_key"
) -> DataFrame:
    """Parent rows with every child's columns, plus orphan records by policy."""
    if orphans not in ("null_key", "keep_key", "drop"):
        raise ValueError(f"unknown orphan policy: {orphans}")
    out = parent
    for child in children:
        out = out.join(child, key, "left")
    if orphans == "drop":
        return out
    keys = parent.select(key)
    if orphans == "null_key":
        for child in children:
            lost = child.join(keys, key, "left_anti").withColumn(key, F.lit(None).cast(child.schema[key].dataType))
            out = out.unionByName(lost, allowMissingColumns=True)
        return out
    unknown = None
    for child in children:
        lost = child.where(F.col(key).isNotNull()).join(keys, key, "left_anti")
        unknown = lost if unknown is None else unknown.join(lost, key, "full")
    keyless = [
        child.where(F.col(key).isNull()) for child in children
    ]
    out = out.unionByName(unknown, allowMissingColumns=True)
    for part in keyless:
        out = out.unionByName(part, allowMissingColumns=True)
    return out
