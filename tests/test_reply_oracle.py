"""Reply, lookup, migration and ledger jobs against the SQL that states their expected results on the
generated tables (resent and changed replies, blank event ids, the hot event,
repeated and conflicting organisation rows, irregular ledger statuses)."""

from __future__ import annotations

import pytest

from sql_check import assert_matches_sql
from recordflow.plans import reply_jobs as rj
from recordflow.plans import reply_sql as sql

CASES = [
    ("distinct_replies", rj.distinct_replies_job, sql.DISTINCT_REPLIES_SQL),
    ("latest_reply_state", rj.latest_reply_state_job, sql.LATEST_REPLY_STATE_SQL),
    ("late_replies", rj.late_replies_job, sql.LATE_REPLIES_SQL),
    ("event_headcount", rj.event_headcount_job, sql.EVENT_HEADCOUNT_SQL),
    ("hourly_replies_per_event", rj.hourly_replies_per_event_job, sql.HOURLY_REPLIES_PER_EVENT_SQL),
    ("response_changes", rj.response_changes_job, sql.RESPONSE_CHANGES_SQL),
    ("member_activity", rj.member_activity_job, sql.MEMBER_ACTIVITY_SQL),
    ("batch_reconciliation", rj.batch_reconciliation_job, sql.BATCH_RECONCILIATION_SQL),
    ("batch_status_summary", rj.batch_status_summary_job, sql.BATCH_STATUS_SUMMARY_SQL),
    ("replies_without_org", rj.replies_without_org_job, sql.REPLIES_WITHOUT_ORG_SQL),
    ("reply_time_keys", rj.reply_time_keys_job, sql.REPLY_TIME_KEYS_SQL),
    ("parse_event_ids", rj.parse_event_ids_job, sql.PARSE_EVENT_IDS_SQL),
    ("event_org_lookup", rj.event_org_lookup_job, sql.EVENT_ORG_LOOKUP_SQL),
    ("conflicting_event_orgs", rj.conflicting_event_orgs_job, sql.CONFLICTING_EVENT_ORGS_SQL),
    ("org_event_summary", rj.org_event_summary_job, sql.ORG_EVENT_SUMMARY_SQL),
    ("enrich_replies_with_org", rj.enrich_replies_with_org_job, sql.ENRICH_REPLIES_WITH_ORG_SQL),
    ("count_replies_by_event", rj.count_replies_by_event_job, sql.COUNT_REPLIES_BY_EVENT_SQL),
    ("batch_run_counts", rj.batch_run_counts_job, sql.BATCH_RUN_COUNTS_SQL),
    ("migrate_replies", rj.migrate_replies_job, sql.MIGRATE_REPLIES_SQL),
    ("archive_replies_bz2", rj.archive_replies_bz2_job, sql.ARCHIVE_REPLIES_BZ2_SQL),
    ("pending_batches", rj.pending_batches_job, sql.PENDING_BATCHES_SQL),
    ("validate_batches", rj.validate_batches_job, sql.VALIDATE_BATCHES_SQL),
    ("resolve_batch_locations", rj.resolve_batch_locations_job, sql.RESOLVE_BATCH_LOCATIONS_SQL),
    ("claim_next_batch", rj.claim_next_batch_job, sql.CLAIM_NEXT_BATCH_SQL),
    ("release_stalled_batches", rj.release_stalled_batches_job, sql.RELEASE_STALLED_BATCHES_SQL),
    ("merge_batch_counts", rj.merge_batch_counts_job, sql.MERGE_BATCH_COUNTS_SQL),
    ("event_booking_curve", rj.event_booking_curve_job, sql.EVENT_BOOKING_CURVE_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_reply_job_matches_sql(spark, mid_dir, name, job, query):
    assert_matches_sql(job(spark, mid_dir), mid_dir, query)


@pytest.mark.parametrize(
    "name,job,query",
    [
        ("run_next_batch", rj.run_next_batch_job, sql.RUN_NEXT_BATCH_SQL),
        ("run_pending_batches", rj.run_pending_batches_job, sql.RUN_PENDING_BATCHES_SQL),
    ],
)
def test_batch_runs_match_sql(spark, mid_dir, name, job, query):
    assert_matches_sql(job(spark, mid_dir), mid_dir, query)


def test_archive_key_records_match_sql(spark, mid_dir):
    assert_matches_sql(rj.archive_key_records_job(spark, mid_dir), mid_dir, sql.ARCHIVE_KEY_RECORDS_SQL)


ODD_CASES = [c for c in CASES if c[0] in {
    "distinct_replies", "latest_reply_state", "response_changes", "member_activity",
    "batch_reconciliation", "event_org_lookup", "conflicting_event_orgs", "migrate_replies",
    "validate_batches", "resolve_batch_locations", "merge_batch_counts",
}]


@pytest.mark.parametrize("name,job,query", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_reply_job_matches_sql_on_odd_rows(spark, odd_dir, name, job, query):
    assert_matches_sql(job(spark, odd_dir), odd_dir, query)
