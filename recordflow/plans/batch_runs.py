"""Running the reply migration for claimed ledger batches.

One run:

1. claims batches (the next one, or every claimable one) by marking them RUNNING in
   the ledger before any work starts, so that no other run takes them;
2. checks each claimed batch: it must pass :func:`ledger.verdict` and all its
   records must carry blank or strictly valid event ids;
3. archives the records of the batches that pass, with the event lookup built
   from those records and the organisation export;
4. writes the outcome of its own batches: passing ones are COMPLETED with their counts
   added, failed ones PENDING again.  When archiving itself fails, that holds for all
   claimed batches, and the error is passed on.

All batches are handled by the same few jobs (per-batch statistics are one
two-step aggregation), never by a loop over batches on the Spark driver, and a batch's
outcome depends only on its own records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.events import lenient_event_number
from recordflow.operators.lookup_join import materialise
from recordflow.plans import ledger as lg
from recordflow.plans.lookup import event_org_lookup
from recordflow.plans.migration import archive_run, count_groups, org_table
from recordflow.sources.ledger_versions import change_ledger, read_ledger


def batch_statistics(groups: DataFrame) -> DataFrame:
    """Per batch: records, distinct event numbers and records with invalid ids."""
    return groups.groupBy("batch_id").agg(
        F.sum("records").alias("records"),
        F.count("event_number").alias("keys"),
        F.sum(F.when(F.col("event_number").isNull(), F.col("records")).otherwise(0)).alias("invalid"),
    )


def claim_batches(spark: SparkSession, ledger_dir: str, run: str, *, only_next: bool = False) -> DataFrame:
    """Mark the next claimable batch, or all, as RUNNING and return their ledger entries."""

    def claim(ledger: DataFrame) -> DataFrame:
        free = lg.next_claimable(ledger) if only_next else ledger.where(lg.is_claimable())
        return lg.merge_batch_status(ledger, free.select("process_id", F.lit(lg.RUNNING).alias("status")), changes=True)

    return change_ledger(spark, ledger_dir, claim, run)


def finish_batches(spark: SparkSession, ledger_dir: str, run: str, claimed: DataFrame, passed: DataFrame | None) -> None:
    """Record the outcome of ``claimed`` batches: counts of those in ``passed``
    (``batch_id, records, keys``), and PENDING for the others."""
    updates = claimed.select(
        "process_id", F.lit(lg.PENDING).alias("status"), *[F.lit(None).cast("long").alias(c) for c in ("records", "store_count", "keys")]
    )
    if passed is not None:
        done = lg.completion_updates(passed)
        updates = done.unionByName(updates.join(done, "process_id", "left_anti"))
    change_ledger(spark, ledger_dir, lambda ledger: lg.merge_batch_counts(ledger, updates, changes=True), run)


def run_batches(
    ledger_dir: str,
    rsvps: DataFrame,
    rsvp_orgs: DataFrame,
    archive_path: str,
    *,
    only_next: bool = False,
    run: str = "migration",
) -> DataFrame:
    """Run the migration for the claimed batches and return the ledger afterwards.
    ``run`` names this run in the ledger's history."""
    spark = rsvps.sparkSession
    claimed = claim_batches(spark, ledger_dir, run, only_next=only_next)
    try:
        valid = claimed.where(lg.verdict() == "ok").select(F.col("process_id").alias("batch_id"))
        records = rsvps.join(valid, "batch_id", "left_semi")
        groups = count_groups(records, lenient_event_number)
        stats = valid.join(batch_statistics(groups), "batch_id", "left").na.fill(0)
        passed = materialise(stats.where(F.col("invalid") == 0))
        passed_records = records.join(passed, "batch_id", "left_semi")
        lookup = org_table(event_org_lookup(passed_records, rsvp_orgs))
        archive_run(passed_records, groups.join(passed, "batch_id", "left_semi"), archive_path, lookup=lookup, event_number=lenient_event_number)
    except Exception:
        finish_batches(spark, ledger_dir, run, claimed, None)
        raise
    finish_batches(spark, ledger_dir, run, claimed, passed)
    return read_ledger(spark, ledger_dir)
