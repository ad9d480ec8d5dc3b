"""Runnable reply and ledger jobs: each reads its tables from a folder and returns
its result as a DataFrame.  Jobs that write (archives, ledgers, quarantine)
write into a fresh folder under the shared checkpoint root and return what
they wrote, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.plans import ledger as lg
from recordflow.plans import lookup as lk
from recordflow.plans import migration as mg
from recordflow.plans import replies as rp
from recordflow.plans.bookings import event_booking_curve
from recordflow.plans.batch_runs import claim_batches, run_batches
from recordflow.session import new_run_dir
from recordflow.sources.ledger_versions import change_ledger, read_ledger, start_ledger
from recordflow.sources.tables import SCHEMAS, read_table


def _rsvps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rsvps")


def _orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rsvp_orgs")


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "batches")


def write_ledger(ledger: DataFrame, path: str) -> DataFrame:
    """Write a ledger snapshot to a new location and return it read back."""
    ledger.select(*lg.LEDGER_COLUMNS).write.mode("errorifexists").parquet(path)
    return ledger.sparkSession.read.schema(SCHEMAS["batches"]).parquet(path)


# --- reply analytics -----------------------------------------------------------

def distinct_replies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.distinct_replies(_rsvps(spark, data_dir))


def latest_reply_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.latest_reply_state(_rsvps(spark, data_dir))


def late_replies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.late_replies(_rsvps(spark, data_dir))


def event_headcount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.event_headcount(rp.latest_reply_state(_rsvps(spark, data_dir)))


def hourly_replies_per_event_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.hourly_replies_per_event(rp.distinct_replies(_rsvps(spark, data_dir)))


def response_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.response_changes(_rsvps(spark, data_dir))


def member_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.member_activity(rp.latest_reply_state(_rsvps(spark, data_dir)))


def batch_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.batch_reconciliation(_ledger(spark, data_dir), _rsvps(spark, data_dir))


def batch_status_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.batch_status_summary(_ledger(spark, data_dir))


def replies_without_org_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.replies_without_org(_rsvps(spark, data_dir), _orgs(spark, data_dir))


def approx_distinct_members_per_event_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.approx_distinct_members_per_event(_rsvps(spark, data_dir))


def approx_reply_delay_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.approx_reply_delay_quantiles(_rsvps(spark, data_dir))


def reply_time_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.reply_time_keys(_rsvps(spark, data_dir))


def parse_event_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per event id text; rows with invalid ids are written to a
    quarantine folder beside the result."""
    summary, quarantine = rp.parse_event_ids(_rsvps(spark, data_dir))
    quarantine.write.mode("errorifexists").parquet(
        f"{new_run_dir(spark, 'event-id-quarantine')}/invalid"
    )
    return summary


# --- lookup --------------------------------------------------------------------

def event_org_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.event_org_lookup(_rsvps(spark, data_dir), _orgs(spark, data_dir))


def conflicting_event_orgs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.conflicting_event_orgs(_rsvps(spark, data_dir), _orgs(spark, data_dir))


def org_event_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.org_event_summary(_rsvps(spark, data_dir), _orgs(spark, data_dir))


def enrich_replies_with_org_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rsvps = _rsvps(spark, data_dir)
    return lk.enrich_replies_with_org(rsvps, lk.event_org_lookup(rsvps, _orgs(spark, data_dir)))


# --- migration -------------------------------------------------------------------

def count_replies_by_event_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mg.count_replies_by_event(_rsvps(spark, data_dir))


def group_replies_by_event_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mg.group_replies_by_event(_rsvps(spark, data_dir))


def bundle_replies_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mg.bundle_replies_json(_rsvps(spark, data_dir))


def batch_run_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mg.batch_run_counts(_rsvps(spark, data_dir), f"{new_run_dir(spark, 'reply-run')}/archive")


def migrate_replies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rsvps = _rsvps(spark, data_dir)
    lookup = lk.event_org_lookup(rsvps, _orgs(spark, data_dir))
    groups, _ = mg.migrate_replies(rsvps, lookup, f"{new_run_dir(spark, 'migration')}/archive")
    return groups


def archive_replies_bz2_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'reply-archive')}/archive"
    mg.archive_replies_by_day(_rsvps(spark, data_dir), path)
    return mg.read_day_archive(spark, path)


# --- ledger --------------------------------------------------------------------

def pending_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.pending_batches(_ledger(spark, data_dir))


def validate_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.validate_batches(_ledger(spark, data_dir))


def resolve_batch_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.resolve_batch_locations(_ledger(spark, data_dir))


def _ledger_folder(spark: SparkSession, data_dir: str, ledger_dir: str | None) -> str:
    """``ledger_dir`` or a new folder, started from the ledger table if it is empty."""
    ledger_dir = ledger_dir or f"{new_run_dir(spark, 'ledger')}/versions"
    start_ledger(_ledger(spark, data_dir), ledger_dir)
    return ledger_dir


def claim_next_batch_job(spark: SparkSession, data_dir: str, *, ledger_dir: str | None = None) -> DataFrame:
    """Pick the next batch and record it as RUNNING, so that the next claim from the
    same ``ledger_dir`` takes another one."""
    claimed = claim_batches(spark, _ledger_folder(spark, data_dir, ledger_dir), "claim", only_next=True)
    return claimed.select("process_id", "data_key", "lookup_keys", "migrated_status")


def release_stalled_batches_job(spark: SparkSession, data_dir: str, *, ledger_dir: str | None = None) -> DataFrame:
    """Return batches that an interrupted run left RUNNING to PENDING; to be called while no run is at work."""
    folder = _ledger_folder(spark, data_dir, ledger_dir)
    change_ledger(spark, folder, lambda ledger: lg.release_stalled_batches(ledger, changes=True), "release")
    return read_ledger(spark, folder)


def merge_batch_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate all replies, then record per-batch totals in a new ledger snapshot."""
    rsvps = _rsvps(spark, data_dir)
    run = new_run_dir(spark, "migration")
    groups, _ = mg.migrate_replies(rsvps, lk.event_org_lookup(rsvps, _orgs(spark, data_dir)), f"{run}/archive")
    updates = lg.completion_updates(mg.batch_totals(groups))
    return write_ledger(lg.merge_batch_counts(_ledger(spark, data_dir), updates), f"{run}/ledger")


def _run(spark: SparkSession, data_dir: str, ledger_dir: str | None, only_next: bool, run: str) -> DataFrame:
    return run_batches(
        _ledger_folder(spark, data_dir, ledger_dir), _rsvps(spark, data_dir), _orgs(spark, data_dir),
        f"{new_run_dir(spark, 'batches')}/archive", only_next=only_next, run=run,
    )


def run_next_batch_job(spark: SparkSession, data_dir: str, *, ledger_dir: str | None = None) -> DataFrame:
    """Claim, check, migrate and record the next pending batch."""
    return _run(spark, data_dir, ledger_dir, True, "next")


def run_pending_batches_job(spark: SparkSession, data_dir: str, *, ledger_dir: str | None = None) -> DataFrame:
    """Claim, check, migrate and record every pending batch in one run."""
    return _run(spark, data_dir, ledger_dir, False, "pending")


def event_booking_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_booking_curve(_rsvps(spark, data_dir), read_table(spark, data_dir, "event_calendar"))


def forecast_event_attendance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: early reply counts, final yes count where the event is closed,
    and the model's forecast of the final yes count."""
    from recordflow.plans.forecast import forecast_event_attendance

    forecasts, _ = forecast_event_attendance(_rsvps(spark, data_dir))
    return forecasts


def archive_key_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate all replies, then read back the records of the largest archive key
    (ties by key), touching only that key's bucket folder."""
    rsvps = _rsvps(spark, data_dir)
    path = f"{new_run_dir(spark, 'migration')}/archive"
    groups, _ = mg.migrate_replies(rsvps, lk.event_org_lookup(rsvps, _orgs(spark, data_dir)), path)
    key = (
        groups.groupBy("archive_key").agg(F.sum("records").alias("n"))
        .orderBy(F.desc("n"), F.asc("archive_key")).first()["archive_key"]
    )
    return mg.read_archive_key(spark, path, key, mg.ARCHIVED_SCHEMA)
