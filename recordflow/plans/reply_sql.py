"""Expected-result SQL (DuckDB dialect) for the reply jobs, used by the test-suite.

Each constant states what the Spark job of the same name returns over the
input tables registered as views under their own names.  Window functions are
used here for clarity; the Spark plans use single ordered-struct aggregates.
"""

from __future__ import annotations

RESP = "lower(trim(response))"


def strict_event_sql(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') AND "
        f"TRY_CAST({x} AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
        f"THEN TRY_CAST({x} AS HUGEINT)::INTEGER END)"
    )


def lenient_event_sql(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR regexp_full_match({x}, '\\s*') THEN 0 ELSE {strict_event_sql(x)} END)"


DISTINCT_CTE = f"""distinct_r AS (
  SELECT rsvp_id, mtime, event_id, batch_id, member_id, response, guests, received_at FROM (
    SELECT rsvp_id, mtime, event_id, batch_id, member_id, {RESP} AS response, guests, received_at,
      row_number() OVER (PARTITION BY rsvp_id, mtime ORDER BY received_at ASC,
        (response IS NULL) ASC, {RESP} DESC NULLS LAST, guests DESC NULLS LAST,
        member_id DESC NULLS LAST, event_id DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn
    FROM rsvps) WHERE rn = 1)"""

LATEST_CTE = f"""latest AS (
  SELECT l.rsvp_id, l.event_id, l.member_id, l.response, l.guests, l.mtime, v.versions FROM (
    SELECT rsvp_id, event_id, member_id, {RESP} AS response, guests, mtime,
      row_number() OVER (PARTITION BY rsvp_id ORDER BY mtime DESC, received_at DESC,
        (response IS NULL) ASC, {RESP} DESC NULLS LAST, guests DESC NULLS LAST,
        member_id DESC NULLS LAST, event_id DESC NULLS LAST) AS rn
    FROM rsvps) l
  JOIN (SELECT rsvp_id, count(DISTINCT mtime) AS versions FROM rsvps GROUP BY rsvp_id) v
    ON v.rsvp_id = l.rsvp_id
  WHERE l.rn = 1)"""

DISTINCT_REPLIES_SQL = f"WITH {DISTINCT_CTE} SELECT * FROM distinct_r"

LATEST_REPLY_STATE_SQL = f"WITH {LATEST_CTE} SELECT * FROM latest"

LATE_REPLIES_SQL = """
SELECT rsvp_id, batch_id, mtime, received_at,
  ((epoch_us(received_at) - epoch_us(mtime)) // 60000000)::BIGINT AS delay_minutes
FROM rsvps WHERE epoch_us(received_at) - epoch_us(mtime) > 43200000000
"""

HEADCOUNT_CTE = f"""headcount AS (
  SELECT event_id, yes_replies, no_replies, guests, yes_replies + guests AS attendees FROM (
    SELECT {strict_event_sql('event_id')} AS event_id,
      count(*) FILTER (WHERE response = 'yes') AS yes_replies,
      count(*) FILTER (WHERE response = 'no') AS no_replies,
      coalesce(sum(coalesce(guests, 0)) FILTER (WHERE response = 'yes'), 0)::BIGINT AS guests
    FROM latest WHERE {strict_event_sql('event_id')} IS NOT NULL GROUP BY 1))"""

EVENT_HEADCOUNT_SQL = f"WITH {LATEST_CTE}, {HEADCOUNT_CTE} SELECT * FROM headcount"

HOURLY_REPLIES_PER_EVENT_SQL = f"""WITH {DISTINCT_CTE}
SELECT {strict_event_sql('event_id')} AS event_id,
  to_timestamp((epoch_us(mtime) // 3600000000) * 3600) AS hour,
  count(*) AS replies, count(*) FILTER (WHERE response = 'yes') AS yes,
  count(*) FILTER (WHERE response = 'no') AS no
FROM distinct_r WHERE {strict_event_sql('event_id')} IS NOT NULL GROUP BY 1, 2
"""

RESPONSE_CHANGES_SQL = f"""WITH {DISTINCT_CTE}, {LATEST_CTE},
firsts AS (SELECT rsvp_id, response AS first_response FROM (
  SELECT rsvp_id, response, row_number() OVER (PARTITION BY rsvp_id ORDER BY mtime) AS rn
  FROM distinct_r) WHERE rn = 1),
agg AS (SELECT rsvp_id, count(DISTINCT {RESP}) AS answers, count(DISTINCT mtime) AS versions,
  min(mtime) AS first_time, max(mtime) AS last_time FROM rsvps GROUP BY rsvp_id)
SELECT a.rsvp_id, f.first_response, l.response AS last_response, a.versions,
  a.first_time, a.last_time
FROM agg a JOIN firsts f ON f.rsvp_id = a.rsvp_id JOIN latest l ON l.rsvp_id = a.rsvp_id
WHERE a.answers >= 2
"""

MEMBER_ACTIVITY_SQL = f"""WITH {LATEST_CTE}
SELECT member_id, count(*) AS replies,
  count(DISTINCT {strict_event_sql('event_id')}) AS events,
  CASE WHEN count(*) FILTER (WHERE response IN ('yes', 'no')) > 0 THEN
    (count(*) FILTER (WHERE response = 'yes'))::DOUBLE
    / count(*) FILTER (WHERE response IN ('yes', 'no')) END AS yes_share
FROM latest WHERE member_id IS NOT NULL GROUP BY member_id
"""

BATCH_RECONCILIATION_SQL = """
WITH r AS (SELECT batch_id, count(*) AS n, count(DISTINCT (rsvp_id, mtime)) AS d
           FROM rsvps GROUP BY batch_id)
SELECT coalesce(b.process_id, r.batch_id) AS process_id, b.migrated_status,
  b.migrated_count AS ledger_count, coalesce(r.n, 0)::BIGINT AS rows,
  coalesce(r.d, 0)::BIGINT AS distinct_replies,
  b.migrated_count = coalesce(r.n, 0) AS matches
FROM batches b FULL JOIN r ON r.batch_id = b.process_id
"""

BATCH_STATUS_SUMMARY_SQL = """
SELECT verified_status, migrated_status, count(*) AS batches,
  sum(coalesce(migrated_count, 0))::BIGINT AS migrated_records, min(created_at) AS oldest
FROM batches GROUP BY verified_status, migrated_status
"""

REPLIES_WITHOUT_ORG_SQL = """
SELECT rsvp_id, count(*) AS rows, max(batch_id) AS batch_id FROM rsvps r
WHERE NOT EXISTS (SELECT 1 FROM rsvp_orgs o WHERE o.rsvp_id = r.rsvp_id
                  AND o.event_org_id IS NOT NULL AND o.event_org_id <> '')
GROUP BY rsvp_id
"""

REPLY_TIME_KEYS_SQL = """
SELECT rsvp_id, mtime,
  strftime(mtime AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS iso,
  strftime(mtime AT TIME ZONE 'UTC', '%Y/%m/%d/%H/%M/%S/%g') AS path,
  strftime(mtime AT TIME ZONE 'UTC', '%Y%m%dT%H%M%S%g') || 'Z' AS stamp
FROM rsvps
"""

PARSE_EVENT_IDS_SQL = f"""
SELECT event_id, {lenient_event_sql('event_id')} AS event_number,
  CASE WHEN event_id IS NULL OR regexp_full_match(event_id, '\\s*') THEN 'blank'
       WHEN {strict_event_sql('event_id')} IS NOT NULL THEN 'ok' ELSE 'invalid' END AS verdict,
  count(*) AS rows
FROM rsvps GROUP BY event_id
"""

_PAIRS = f"""pairs AS (
  SELECT {lenient_event_sql('a.event_id')} AS event_id, b.event_org_id
  FROM rsvps a JOIN rsvp_orgs b ON a.rsvp_id = b.rsvp_id
  WHERE a.event_id IS NOT NULL AND b.event_org_id IS NOT NULL)"""

EVENT_ORG_LOOKUP_SQL = f"WITH {_PAIRS} SELECT event_id, max(event_org_id) AS event_org_id FROM pairs GROUP BY event_id"

CONFLICTING_EVENT_ORGS_SQL = f"""WITH {_PAIRS}
SELECT event_id, list_sort(list(DISTINCT event_org_id)) AS orgs, count(*) AS pairs,
  max(event_org_id) AS chosen
FROM pairs GROUP BY event_id HAVING count(DISTINCT event_org_id) >= 2
"""

ORG_EVENT_SUMMARY_SQL = f"""WITH {_PAIRS}, {LATEST_CTE}, {HEADCOUNT_CTE},
lookup AS (SELECT event_id, max(event_org_id) AS event_org_id FROM pairs GROUP BY event_id),
replies AS (SELECT {strict_event_sql('event_id')} AS event_id, count(*) AS n FROM latest
            WHERE {strict_event_sql('event_id')} IS NOT NULL GROUP BY 1)
SELECT l.event_org_id, count(*) AS events, coalesce(sum(r.n), 0)::BIGINT AS replies,
  coalesce(sum(h.attendees), 0)::BIGINT AS attendees
FROM lookup l LEFT JOIN replies r ON r.event_id = l.event_id
LEFT JOIN headcount h ON h.event_id = l.event_id
GROUP BY l.event_org_id
"""

ENRICH_REPLIES_WITH_ORG_SQL = f"""WITH {_PAIRS},
lookup AS (SELECT event_id, max(event_org_id) AS event_org_id FROM pairs GROUP BY event_id)
SELECT r.rsvp_id, r.event_id, {lenient_event_sql('r.event_id')} AS event_number, r.batch_id,
  r.member_id, r.response, r.mtime, l.event_org_id
FROM rsvps r LEFT JOIN lookup l ON l.event_id = {lenient_event_sql('r.event_id')}
"""

COUNT_REPLIES_BY_EVENT_SQL = f"""
SELECT 'rsvp-' || {lenient_event_sql('event_id')} AS archive_key, count(*) AS records
FROM rsvps GROUP BY 1
"""

BATCH_RUN_COUNTS_SQL = f"""
SELECT count(*) AS records, 0::BIGINT AS store_records,
  count(DISTINCT {lenient_event_sql('event_id')}) AS keys FROM rsvps
"""

MIGRATE_REPLIES_SQL = f"""WITH {_PAIRS},
lookup AS (SELECT event_id, max(event_org_id) AS event_org_id FROM pairs GROUP BY event_id),
g AS (SELECT batch_id, {lenient_event_sql('event_id')} AS event_id, count(*) AS records
      FROM rsvps GROUP BY 1, 2)
SELECT g.batch_id, 'rsvp-' || g.event_id AS archive_key, g.event_id, l.event_org_id, g.records
FROM g LEFT JOIN lookup l ON l.event_id = g.event_id
"""

ARCHIVE_REPLIES_BZ2_SQL = """
SELECT *, (mtime AT TIME ZONE 'UTC')::DATE AS day FROM rsvps
"""

# --- ledger -------------------------------------------------------------------

_CLAIMABLE = "verified_status = 'COMPLETED' AND migrated_status = 'PENDING'"


def _blank_sql(x: str) -> str:
    return f"({x} IS NULL OR regexp_full_match({x}, '\\s*'))"


_PARTS = "string_split(lookup_keys, ',')"
VERDICT_SQL = (
    f"CASE WHEN {_blank_sql('process_id')} THEN 'no_id' "
    f"WHEN {_blank_sql('data_key')} THEN 'no_data' "
    f"WHEN lookup_keys IS NULL OR len({_PARTS}) <> 2 OR {_blank_sql(_PARTS + '[1]')} "
    f"OR {_blank_sql(_PARTS + '[2]')} THEN 'malformed' ELSE 'ok' END"
)

PENDING_BATCHES_SQL = f"SELECT process_id, data_key FROM batches WHERE {_CLAIMABLE}"

VALIDATE_BATCHES_SQL = f"SELECT process_id, {VERDICT_SQL} AS verdict FROM batches"


def _location_sql(x: str, base: str = "s3a://replies-bucket") -> str:
    scheme = "'^[A-Za-z0-9+.\\-]+://'"
    return (
        f"(CASE WHEN regexp_matches({x}, {scheme}) THEN regexp_replace({x}, {scheme}, 's3a://') "
        f"ELSE regexp_replace('{base}', '/+$', '') || '/' || regexp_replace({x}, '^/+', '') END)"
    )


RESOLVE_BATCH_LOCATIONS_SQL = f"""
SELECT process_id, {_location_sql('data_key')} AS data_path,
  {_location_sql(f'trim({_PARTS}[1])')} AS event_lookup_path,
  {_location_sql(f'trim({_PARTS}[2])')} AS org_lookup_path
FROM batches WHERE ({VERDICT_SQL}) = 'ok'
"""

CLAIM_NEXT_BATCH_SQL = f"""
SELECT process_id, data_key, lookup_keys, 'RUNNING' AS migrated_status FROM batches
WHERE {_CLAIMABLE} ORDER BY process_id LIMIT 1
"""

RELEASE_STALLED_BATCHES_SQL = """
SELECT process_id, data_key, verified_status,
  CASE WHEN migrated_status = 'RUNNING' THEN 'PENDING' ELSE migrated_status END AS migrated_status,
  migrated_count, store_count, keys_count, lookup_keys, created_at
FROM batches
"""

MERGE_BATCH_COUNTS_SQL = f"""
WITH g AS (SELECT batch_id, {lenient_event_sql('event_id')} AS ev, count(*) AS n
           FROM rsvps GROUP BY 1, 2),
t AS (SELECT batch_id, sum(n)::BIGINT AS records, count(*)::BIGINT AS keys FROM g GROUP BY 1)
SELECT coalesce(b.process_id, t.batch_id) AS process_id, b.data_key, b.verified_status,
  CASE WHEN t.batch_id IS NOT NULL THEN 'COMPLETED' ELSE b.migrated_status END AS migrated_status,
  CASE WHEN t.batch_id IS NOT NULL THEN coalesce(b.migrated_count, 0) + t.records
       ELSE b.migrated_count END AS migrated_count,
  CASE WHEN t.batch_id IS NOT NULL THEN 0 ELSE b.store_count END AS store_count,
  CASE WHEN t.batch_id IS NOT NULL THEN t.keys ELSE b.keys_count END AS keys_count,
  b.lookup_keys, b.created_at
FROM batches b FULL JOIN t ON t.batch_id = b.process_id
"""


def _run_sql(claimed: str) -> str:
    return f"""
WITH claimed AS ({claimed}),
valid AS (SELECT process_id FROM claimed WHERE ({VERDICT_SQL}) = 'ok'),
r AS (SELECT batch_id, {lenient_event_sql('event_id')} AS ev FROM rsvps
      WHERE batch_id IN (SELECT process_id FROM valid)),
stats AS (SELECT v.process_id, count(r.batch_id)::BIGINT AS records,
            count(DISTINCT r.ev)::BIGINT AS keys,
            count(r.batch_id) FILTER (WHERE r.ev IS NULL) AS invalid
          FROM valid v LEFT JOIN r ON r.batch_id = v.process_id GROUP BY v.process_id),
ok AS (SELECT * FROM stats WHERE invalid = 0)
SELECT b.process_id, b.data_key, b.verified_status,
  CASE WHEN ok.process_id IS NOT NULL THEN 'COMPLETED' ELSE b.migrated_status END AS migrated_status,
  CASE WHEN ok.process_id IS NOT NULL THEN coalesce(b.migrated_count, 0) + ok.records
       ELSE b.migrated_count END AS migrated_count,
  CASE WHEN ok.process_id IS NOT NULL THEN 0 ELSE b.store_count END AS store_count,
  CASE WHEN ok.process_id IS NOT NULL THEN ok.keys ELSE b.keys_count END AS keys_count,
  b.lookup_keys, b.created_at
FROM batches b LEFT JOIN ok ON ok.process_id = b.process_id
"""


RUN_NEXT_BATCH_SQL = _run_sql(f"SELECT * FROM batches WHERE {_CLAIMABLE} ORDER BY process_id LIMIT 1")
RUN_PENDING_BATCHES_SQL = _run_sql(f"SELECT * FROM batches WHERE {_CLAIMABLE}")


ARCHIVE_KEY_RECORDS_SQL = f"""WITH {_PAIRS},
lookup AS (SELECT event_id, max(event_org_id) AS event_org_id FROM pairs GROUP BY event_id),
r AS (SELECT *, {lenient_event_sql('event_id')} AS event_number FROM rsvps),
top AS (SELECT 'rsvp-' || event_number AS archive_key FROM r GROUP BY 1
        ORDER BY count(*) DESC, archive_key LIMIT 1)
SELECT r.rsvp_id, r.event_id, r.event_name, r.batch_id, r.member_id, r.member_name, r.response,
  r.guests, r.mtime, r.received_at, r.event_number, 'rsvp-' || r.event_number AS archive_key,
  l.event_org_id
FROM r LEFT JOIN lookup l ON l.event_id = r.event_number
WHERE 'rsvp-' || r.event_number = (SELECT archive_key FROM top)
"""

EVENT_BOOKING_CURVE_SQL = f"""
WITH starts AS (SELECT {strict_event_sql('event_id')} AS ev, min(starts_at) AS start FROM event_calendar
  WHERE starts_at IS NOT NULL AND {strict_event_sql('event_id')} IS NOT NULL GROUP BY 1),
cuts AS (SELECT ev, d, start - d * INTERVAL 24 HOUR AS cut FROM starts, range(0, 200) days(d)),
named AS (SELECT DISTINCT {strict_event_sql('event_id')} AS ev, rsvp_id FROM rsvps),
states AS (SELECT c.ev, c.d, r.rsvp_id, arg_max({{'e': {strict_event_sql('r.event_id')}, 'y': {RESP.replace('response', 'r.response')}, 'g': r.guests}},
    {{'m': r.mtime, 'r': r.received_at, 'h': r.response IS NOT NULL, 'a': coalesce({RESP.replace('response', 'r.response')}, ''),
      'g': coalesce(r.guests, -1), 'i': coalesce(r.member_id, -1), 'e': coalesce(r.event_id, '')}}) AS s
  FROM cuts c JOIN named n ON n.ev = c.ev JOIN rsvps r ON r.rsvp_id = n.rsvp_id AND r.mtime <= c.cut GROUP BY ALL),
counts AS (SELECT cuts.ev, cuts.d, count(*) FILTER (WHERE s.e = cuts.ev AND s.y = 'yes') AS yes,
    coalesce(sum(1 + coalesce(s.g, 0)) FILTER (WHERE s.e = cuts.ev AND s.y = 'yes'), 0)::BIGINT AS attendees
  FROM cuts LEFT JOIN states ON states.ev = cuts.ev AND states.d = cuts.d GROUP BY ALL)
SELECT ev AS event_id, d::INTEGER AS days_before, yes AS yes_replies, attendees FROM (
  SELECT *, lag(yes, 1, 0) OVER w AS yes_before, lag(attendees, 1, 0) OVER w AS before FROM counts WINDOW w AS (PARTITION BY ev ORDER BY d DESC))
WHERE yes <> yes_before OR attendees <> before
"""
