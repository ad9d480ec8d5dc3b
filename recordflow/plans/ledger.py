"""The batch ledger: which landed reply batches are verified, waiting, running or
migrated, with their counts.

Ledger changes are expressed as joins between the ledger and a table of
updates, never as per-item calls: a new ledger ``DataFrame`` is returned and
the caller writes it to a new location (never over its own input, since the
plan reads that input lazily).

Statuses are compared exactly: ``'Pending'`` and ``' PENDING'`` are not
``'PENDING'``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPLETED, PENDING, RUNNING = "COMPLETED", "PENDING", "RUNNING"
LEDGER_COLUMNS = (
    "process_id", "data_key", "verified_status", "migrated_status", "migrated_count",
    "store_count", "keys_count", "lookup_keys", "created_at",
)
DEFAULT_BASE = "s3a://replies-bucket"


def is_claimable() -> Column:
    return (F.col("verified_status") == COMPLETED) & (F.col("migrated_status") == PENDING)


def pending_batches(ledger: DataFrame) -> DataFrame:
    """Batches verified and still waiting for migration."""
    return ledger.where(is_claimable()).select("process_id", "data_key")


def _blank(c: Column) -> Column:
    return c.isNull() | c.rlike(r"^\s*\z")


def verdict() -> Column:
    """'no_id', 'no_data', 'malformed' (lookup locations are not two non-blank
    comma parts) or 'ok'."""
    parts = F.split(F.coalesce(F.col("lookup_keys"), F.lit("")), ",")
    two_parts = (
        F.col("lookup_keys").isNotNull()
        & (F.size(parts) == 2)
        & ~_blank(F.get(parts, 0))
        & ~_blank(F.get(parts, 1))
    )
    return (
        F.when(_blank(F.col("process_id")), F.lit("no_id"))
        .when(_blank(F.col("data_key")), F.lit("no_data"))
        .when(~two_parts, F.lit("malformed"))
        .otherwise(F.lit("ok"))
    )


def validate_batches(ledger: DataFrame) -> DataFrame:
    return ledger.select("process_id", verdict().alias("verdict"))


def readable_location(loc: Column, base: str = DEFAULT_BASE) -> Column:
    """Replace a leading URI scheme by ``s3a``; a bare location is put under
    ``base`` with exactly one '/' between them."""
    has_scheme = loc.rlike(r"^[A-Za-z0-9+.\-]+://")
    rewritten = F.regexp_replace(loc, r"^[A-Za-z0-9+.\-]+://", "s3a://")
    joined = F.concat(
        F.regexp_replace(F.lit(base), r"/+$", ""), F.lit("/"), F.regexp_replace(loc, r"^/+", "")
    )
    return F.when(has_scheme, rewritten).otherwise(joined)


def resolve_batch_locations(ledger: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    """Readable paths of each valid batch's record file and two lookup files."""
    parts = F.split(F.col("lookup_keys"), ",")
    return ledger.where(verdict() == "ok").select(
        "process_id",
        readable_location(F.col("data_key"), base).alias("data_path"),
        readable_location(F.trim(F.get(parts, 0)), base).alias("event_lookup_path"),
        readable_location(F.trim(F.get(parts, 1)), base).alias("org_lookup_path"),
    )


def next_claimable(ledger: DataFrame) -> DataFrame:
    """The claimable batch with the smallest ``process_id`` (at most one row)."""
    return ledger.where(is_claimable()).orderBy("process_id").limit(1)


def claim_next_batch(ledger: DataFrame) -> DataFrame:
    return next_claimable(ledger).select(
        "process_id", "data_key", "lookup_keys", F.lit(RUNNING).alias("migrated_status")
    )


def release_stalled_batches(ledger: DataFrame, *, changes: bool = False) -> DataFrame:
    """Batches left RUNNING by an interrupted job go back to PENDING; idempotent.
    ``changes`` is as in :func:`merge_batch_status`."""
    stalled = F.coalesce(F.col("migrated_status") == RUNNING, F.lit(False))
    released = ledger.withColumns({
        "migrated_status": F.when(stalled, PENDING).otherwise(F.col("migrated_status")),
        "written": stalled, "added": F.lit(0).cast("long"),
    })
    return released.select(*LEDGER_COLUMNS, *(("written", "added") if changes else ()))


def _last_per_id(updates: DataFrame, value_cols: Sequence[str], seq: str | None) -> DataFrame:
    if seq is None:
        return updates.groupBy("process_id").agg(
            *[F.max(c).alias(c) for c in value_cols]
        )
    best = F.max(F.struct(F.col(seq), *[F.col(c) for c in value_cols])).alias("_b")
    return updates.groupBy("process_id").agg(best).select(
        "process_id", *[F.col(f"_b.{c}").alias(c) for c in value_cols]
    )


def _merge(ledger: DataFrame, updates: DataFrame, values: dict[str, Column], added: Column, changes: bool) -> DataFrame:
    """``ledger`` with ``values`` in the entries that ``updates`` names by ``_pid``; unknown ids become entries."""
    hit = F.col("_pid").isNotNull()
    columns = [F.when(hit, values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c) for c in LEDGER_COLUMNS[1:]]
    if changes:
        columns += [hit.alias("written"), F.coalesce(F.when(hit, added), F.lit(0)).cast("long").alias("added")]
    joined = ledger.join(updates, ledger.process_id == updates._pid, "full")
    return joined.select(F.coalesce("process_id", "_pid").alias("process_id"), *columns)


def merge_batch_status(
    ledger: DataFrame, updates: DataFrame, *, sequence: str | None = None, changes: bool = False
) -> DataFrame:
    """Set ``migrated_status`` by process id; unknown ids are inserted with only
    id and status set.  ``updates``: ``(process_id, status[, sequence])``; when an
    id repeats, the last by ``sequence`` wins.  ``changes`` also gives which entries
    were ``written`` and what was ``added`` to their counts."""
    upd = _last_per_id(updates, ["status"], sequence).withColumnRenamed("process_id", "_pid")
    return _merge(ledger, upd, {"migrated_status": F.col("status")}, F.lit(0), changes)


def merge_batch_counts(
    ledger: DataFrame, updates: DataFrame, *, sequence: str | None = None, changes: bool = False
) -> DataFrame:
    """Record completed migrations: ``migrated_count`` grows by the update's
    records; status, ``store_count`` and ``keys_count`` are overwritten.
    ``updates``: ``(process_id, status, records, store_count, keys[, sequence])``.

    An update whose records or store count is NULL changes the status only.
    Repeated ids add their records, and the last by ``sequence`` gives the other
    values (without one, the greatest).  Unknown ids are inserted.  ``changes`` is as
    in :func:`merge_batch_status`.

    Deliberately additive: applying the same updates twice adds twice.
    """
    counted = F.col("records").isNotNull() & F.col("store_count").isNotNull()
    order = [F.col(sequence)] if sequence else []
    last = lambda *cols: F.max(F.struct(*order, *cols))
    upd = updates.groupBy(F.col("process_id").alias("_pid")).agg(
        F.sum(F.when(counted, F.col("records"))).cast("long").alias("_records"),
        last("status")["status"].alias("_status"),
        F.max(F.when(counted, F.struct(*order, "store_count", "keys"))).alias("_counts"),
    )
    counts = lambda new, old: F.when(F.col("_counts").isNotNull(), new).otherwise(F.col(old))
    values = {
        "migrated_status": F.col("_status"),
        "migrated_count": counts(F.coalesce("migrated_count", F.lit(0)) + F.col("_records"), "migrated_count"),
        "store_count": counts(F.col("_counts.store_count").cast("long"), "store_count"),
        "keys_count": counts(F.col("_counts.keys").cast("long"), "keys_count"),
    }
    return _merge(ledger, upd, values, F.col("_records"), changes)


def add_arrived_records(ledger: DataFrame, arrived: DataFrame, *, changes: bool = False) -> DataFrame:
    """Add ``(process_id, records)`` to ``migrated_count``, with status COMPLETED; other counts stay."""
    upd = arrived.select(F.col("process_id").alias("_pid"), F.col("records").alias("_records"))
    values = {
        "migrated_status": F.lit(COMPLETED), "migrated_count": F.coalesce("migrated_count", F.lit(0)) + F.col("_records")
    }
    return _merge(ledger, upd, values, F.col("_records"), changes)


def correct_batch_counts(ledger: DataFrame, differences: DataFrame, *, changes: bool = False) -> DataFrame:
    """Add ``(process_id, records, keys)``, which may be negative, to the counts of migrated batches; statuses stay."""
    upd = differences.select(F.col("process_id").alias("_pid"), F.col("records").alias("_records"), F.col("keys").alias("_keys"))
    grown = lambda count, by: F.coalesce(count, F.lit(0)) + F.col(by)
    values = {"migrated_count": grown("migrated_count", "_records"), "keys_count": grown("keys_count", "_keys")}
    return _merge(ledger, upd, values, F.col("_records"), changes)


def completion_updates(totals: DataFrame) -> DataFrame:
    """Ledger updates for migrated batches from ``(batch_id, records, keys)``."""
    return totals.select(
        F.col("batch_id").alias("process_id"),
        F.lit(COMPLETED).alias("status"),
        F.col("records").cast("long").alias("records"),
        F.lit(0).cast("long").alias("store_count"),
        F.col("keys").cast("long").alias("keys"),
    )
