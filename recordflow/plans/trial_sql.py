"""What the trial reports return, as DuckDB SQL over the input tables."""

from __future__ import annotations

from recordflow.plans.study_sql import LATEST_CTE, date_sql, norm_sql


def _age_sql(text: str) -> str:
    number = f"TRY_CAST(regexp_extract({text}, '[0-9]+') AS DOUBLE)"
    cases = [
        f"WHEN regexp_full_match({text}, '\\s*[0-9]+\\s+{unit}s?\\s*', 'i') THEN {number} / {per_year}"
        for unit, per_year in (("year", 1), ("month", 12), ("week", 52), ("day", 365))
    ]
    return f"CASE {' '.join(cases)} END"


RECRUITING_TRIAL_SITES_SQL = f"""WITH {LATEST_CTE},
sites AS (SELECT nct_id, {norm_sql('country')} AS country, {norm_sql('city')} AS city, count(*) AS sites
  FROM facilities WHERE status IS NULL OR status = 'Recruiting' GROUP BY ALL),
named AS (SELECT nct_id, list_sort(list(DISTINCT {norm_sql('name')})) AS conditions
  FROM conditions WHERE {norm_sql('name')} IS NOT NULL GROUP BY nct_id)
SELECT l.nct_id, country, city, sites, eligibility.gender AS gender,
  {_age_sql('eligibility.minimum_age')} AS age_from, {_age_sql('eligibility.maximum_age')} AS age_to,
  coalesce(conditions, []) AS conditions
FROM latest l JOIN sites ON sites.nct_id = l.nct_id LEFT JOIN named ON named.nct_id = l.nct_id
WHERE overall_status = 'Recruiting'
"""

DRUGS_BY_CONDITION_SQL = f"""WITH {LATEST_CTE},
phases AS (SELECT * FROM (VALUES ('Early Phase 1', 1), ('Phase 1', 2), ('Phase 1/Phase 2', 3), ('Phase 2', 4),
  ('Phase 2/Phase 3', 5), ('Phase 3', 6), ('Phase 4', 7)) p(phase, reached)),
drugs AS (SELECT DISTINCT nct_id, {norm_sql('name')} AS drug FROM interventions
  WHERE intervention_type IN ('Drug', 'Biological') AND {norm_sql('name')} IS NOT NULL),
named AS (SELECT DISTINCT nct_id, {norm_sql('name')} AS condition FROM conditions WHERE {norm_sql('name')} IS NOT NULL)
SELECT condition, drug, count(*) AS studies, count(*) FILTER (WHERE overall_status = 'Recruiting') AS recruiting,
  coalesce(sum(enrollment), 0)::BIGINT AS enrollment, arg_max(phases.phase, reached) AS furthest_phase
FROM latest l JOIN drugs ON drugs.nct_id = l.nct_id JOIN named ON named.nct_id = l.nct_id LEFT JOIN phases ON phases.phase = l.phase
GROUP BY condition, drug
"""

OVERDUE_RESULTS_BY_SPONSOR_SQL = f"""WITH {LATEST_CTE},
trials AS (SELECT nct_id, ({date_sql('primary_completion_date')} + INTERVAL 1 YEAR)::DATE AS due_day,
    {date_sql('results_first_posted_date')} AS posted
  FROM latest WHERE study_type = 'Interventional' AND overall_status IS DISTINCT FROM 'Withdrawn'),
leads AS (SELECT DISTINCT nct_id, {norm_sql('name')} AS sponsor FROM sponsors
  WHERE lead_or_collaborator = 'lead' AND {norm_sql('name')} IS NOT NULL)
SELECT sponsor, count(*) AS due, count(*) FILTER (WHERE posted <= due_day) AS on_time,
  count(*) FILTER (WHERE posted > due_day AND posted <= DATE '2026-07-01') AS late,
  count(*) FILTER (WHERE posted IS NULL OR (posted > due_day AND posted > DATE '2026-07-01')) AS missing
FROM trials LEFT JOIN leads ON leads.nct_id = trials.nct_id WHERE due_day <= DATE '2026-07-01' GROUP BY sponsor
"""
