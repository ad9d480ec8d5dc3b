"""An expiring key-value store kept as a table, updated by tables of requests.

The store is ``(key, value, expires_at)``; a row is *live* at ``as_of`` when
``expires_at`` is NULL or later.  Each operation takes the whole batch of
requests at once and is a join, so millions of keys cost a shuffle rather than
millions of round trips.  Every operation returns the new store (live rows
only; expired rows are dropped) and, where it changes the store, a second table
``(key, applied)`` with one row per distinct requested key.

Requests carry a ``sequence`` column list; when a key is requested several
times, *insert* uses the first request and *replace* the last.  Repeated
requests are reduced per key with a partial aggregate before any join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STORE_COLUMNS = ("key", "value", "expires_at")


def live(store: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    at = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return store.where(F.col("expires_at").isNull() | (F.col("expires_at") > at)).select(*STORE_COLUMNS)


def _request_keys(requests: DataFrame) -> DataFrame:
    return requests.select("key").distinct()


def _pick(requests: DataFrame, sequence: Sequence[str], last: bool) -> DataFrame:
    order = F.struct(*[F.col(c) for c in sequence], F.col("value"), F.col("expires_at"))
    agg = (F.max if last else F.min)(order).alias("_r")
    return requests.groupBy("key").agg(agg).select("key", "_r.value", "_r.expires_at")


def lookup(store: DataFrame, requests: DataFrame, as_of) -> DataFrame:
    """``(key, value)`` per distinct requested key; NULL when absent or expired."""
    return _request_keys(requests).join(live(store, as_of).select("key", "value"), "key", "left")


def insert_absent(
    store: DataFrame, requests: DataFrame, as_of, sequence: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Insert the first request of every key that has no live row."""
    current = live(store, as_of)
    first = _pick(requests, sequence, last=False)
    inserted = first.join(current.select("key"), "key", "left_anti")
    new_store = current.unionByName(inserted.select(*STORE_COLUMNS))
    applied = first.select("key").join(
        current.select("key").withColumn("_present", F.lit(True)), "key", "left"
    ).select("key", F.col("_present").isNull().alias("applied"))
    return new_store, applied


def replace_present(
    store: DataFrame, requests: DataFrame, as_of, sequence: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Replace value and expiry of live keys with their last request."""
    current = live(store, as_of)
    last = _pick(requests, sequence, last=True)
    untouched = current.join(last.select("key"), "key", "left_anti")
    replaced = last.join(current.select("key"), "key", "left_semi")
    new_store = untouched.unionByName(replaced.select(*STORE_COLUMNS))
    applied = last.select("key").join(
        current.select("key").withColumn("_present", F.lit(True)), "key", "left"
    ).select("key", F.col("_present").isNotNull().alias("applied"))
    return new_store, applied


def delete(store: DataFrame, requests: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Remove the requested keys."""
    current = live(store, as_of)
    keys = _request_keys(requests)
    new_store = current.join(keys, "key", "left_anti")
    applied = keys.join(
        current.select("key").withColumn("_present", F.lit(True)), "key", "left"
    ).select("key", F.col("_present").isNotNull().alias("applied"))
    return new_store, applied
