"""Expected-result SQL (DuckDB dialect) for the study jobs, used by the test-suite.

Each constant states in plain SQL what the Spark plan of the same name in
``recordflow.plans.study_jobs`` returns, over the input tables registered as
views under their own names.  The SQL is a specification, not the
implementation: the Spark plans are built differently (one tall roll-up, one
join) for scale.
"""

from __future__ import annotations

from recordflow.functions.labels import column_label
from recordflow.sources.tables import DESIGN_ATTRIBUTES


def date_sql(x: str) -> str:
    """Trimmed ``YYYY-MM-DD`` / ``YYYY-MM`` / ``YYYY`` text as a date, else NULL."""
    t = f"trim({x})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime({t}, '%Y-%m-%d')::DATE "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}') "
        f"THEN try_strptime({t} || '-01', '%Y-%m-%d')::DATE "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}') "
        f"THEN try_strptime({t} || '-01-01', '%Y-%m-%d')::DATE END)"
    )


def _rows(table: str) -> str:
    """The rows of a child table; ``own`` sets each row without ``nct_id`` apart from all others."""
    return f"(SELECT *, CASE WHEN nct_id IS NULL THEN uuid() END AS own FROM {table})"


def _list(alias: str, table: str, value: str, sep: str = ",", where: str = "TRUE",
          order: str = "id") -> str:
    source = table if table == "other_elems" else _rows(table)
    return (
        f"{alias} AS (SELECT nct_id, count(*) AS n, "
        f"coalesce(string_agg({value}, '{sep}' ORDER BY {order}) "
        f"FILTER (WHERE {value} IS NOT NULL), '') AS s FROM {source} WHERE {where} "
        f"GROUP BY nct_id, own)"
    )


_DESIGN_LABEL = "concat_ws(';', " + ", ".join(
    f"'{column_label(c)}:' || coalesce({c}, 'N/A')" for c in DESIGN_ATTRIBUTES
) + ")"

LISTS_SQL = ",\n".join([
    _list("cond", "conditions", "name"),
    _list("co_mesh", "browse_terms", "mesh_term", where="vocabulary = 'condition'"),
    _list("interv", "interventions", "name"),
    _list("in_mesh", "browse_terms", "mesh_term", where="vocabulary = 'intervention'"),
    "other_elems AS MATERIALIZED (SELECT nct_id, own, id, unnest(other_names) AS v, "
    f"generate_subscripts(other_names, 1) AS pos FROM {_rows('interventions')})",
    _list("in_other", "other_elems", "v", order="id, pos"),
    _list("ids", "id_information", "id_value"),
    "sponsor AS (SELECT nct_id, count(*) AS n, "
    "coalesce(string_agg(name, ',' ORDER BY id) FILTER (WHERE name IS NOT NULL), '') AS s, "
    "coalesce(string_agg(agency_class, ',' ORDER BY id) FILTER (WHERE agency_class IS NOT NULL), '') "
    f"AS s2 FROM {_rows('sponsors')} GROUP BY nct_id, own)",
    _list("outcome", "design_outcomes", "measure", sep="|", where="outcome_type = 'primary'"),
    "site_rows AS (SELECT id, nct_id, concat_ws(',', name, city, state, zip, country) AS v "
    "FROM facilities)",
    _list("site", "site_rows", "v", sep="|"),
    f"design AS (SELECT id, nct_id, {_DESIGN_LABEL} AS label FROM designs)",
])


def _orphan(alias: str) -> str:
    return f"NOT EXISTS (SELECT 1 FROM studies st WHERE st.nct_id = {alias}.nct_id)"


_DOC_COLS = [
    "NCT_Number", "Status", "Study_Type", "Phase", "Trial_Acronym", "Number_Enrolled",
    "Study_Start", "First_Posted", "Last_Update_Posted", "Results_First_Posted",
    "Primary_Completion", "Study_Completion", "co_mesh_term", "Conditions", "Interventions",
    "in_mesh_term", "in_other_name", "Age", "Designs", "Funder_Type", "Gender",
    "Gender_Description", "Locations", "Other_Ids", "Outcome_Measures", "Sponsors_Collaborator",
]
_TYPES = {"Number_Enrolled": "INTEGER", **{c: "DATE" for c in _DOC_COLS[6:12]}}
_FILLED = ("Gender", "Locations", "Other_Ids", "Outcome_Measures", "Sponsors_Collaborator")


def _orphan_select(cols: list[str], values: dict[str, str], source: str, details: bool) -> str:
    parts = []
    for c in cols:
        v = values.get(c, f"NULL::{_TYPES.get(c, 'VARCHAR')}")
        if details and c in _FILLED:
            v = f"coalesce({v}, 'N/A')"
        parts.append(f"{v} AS {c}")
    return f"SELECT {', '.join(parts)} FROM {source}"


_ORPHAN_SOURCES = [
    ("co_mesh", {"co_mesh_term": "x.s"}, False),
    ("cond", {"Conditions": "x.s"}, False),
    ("interv", {"Interventions": "x.s"}, False),
    ("in_mesh", {"in_mesh_term": "x.s"}, False),
    ("in_other", {"in_other_name": "x.s"}, False),
    ("ids", {"Other_Ids": "x.s"}, True),
    ("sponsor", {"Sponsors_Collaborator": "x.s", "Funder_Type": "x.s2"}, True),
    ("outcome", {"Outcome_Measures": "x.s"}, True),
    ("site", {"Locations": "x.s"}, True),
    ("design", {"Designs": "x.label"}, True),
]


def orphans_sql(cols: list[str], null_key_only: bool = False) -> str:
    selects = []
    for alias, values, details in _ORPHAN_SOURCES:
        values = {k: v for k, v in values.items() if k in cols}
        if not values:
            continue
        cond = "x.nct_id IS NULL" if null_key_only else _orphan("x")
        selects.append(_orphan_select(cols, values, f"{alias} x WHERE {cond}", details))
    return "\nUNION ALL\n".join(selects)


def _known_sql(studies: str) -> str:
    dates = {
        "Study_Start": "start_date",
        "First_Posted": "study_first_posted_date",
        "Last_Update_Posted": "last_update_posted_date",
        "Results_First_Posted": "results_first_posted_date",
        "Primary_Completion": "primary_completion_date",
        "Study_Completion": "completion_date",
    }
    date_cols = ", ".join(f"{date_sql('s.' + src)} AS {out}" for out, src in dates.items())
    return f"""
SELECT s.nct_id AS NCT_Number, s.overall_status AS Status, s.study_type AS Study_Type,
  coalesce(s.phase, 'N/A') AS Phase, coalesce(s.acronym, 'N/A') AS Trial_Acronym,
  s.enrollment AS Number_Enrolled, {date_cols},
  co_mesh.s AS co_mesh_term, cond.s AS Conditions, interv.s AS Interventions,
  in_mesh.s AS in_mesh_term, in_other.s AS in_other_name,
  CASE WHEN s.eligibility IS NOT NULL
       THEN concat_ws('-', s.eligibility.minimum_age, s.eligibility.maximum_age) END AS Age,
  design.label AS Designs, sponsor.s2 AS Funder_Type,
  coalesce(s.eligibility.gender, 'N/A') AS Gender,
  s.eligibility.gender_description AS Gender_Description,
  coalesce(site.s, 'N/A') AS Locations, coalesce(ids.s, 'N/A') AS Other_Ids,
  coalesce(outcome.s, 'N/A') AS Outcome_Measures,
  coalesce(sponsor.s, 'N/A') AS Sponsors_Collaborator
FROM {studies} s
LEFT JOIN design ON design.nct_id = s.nct_id
LEFT JOIN cond ON cond.nct_id = s.nct_id
LEFT JOIN co_mesh ON co_mesh.nct_id = s.nct_id
LEFT JOIN interv ON interv.nct_id = s.nct_id
LEFT JOIN in_mesh ON in_mesh.nct_id = s.nct_id
LEFT JOIN in_other ON in_other.nct_id = s.nct_id
LEFT JOIN ids ON ids.nct_id = s.nct_id
LEFT JOIN sponsor ON sponsor.nct_id = s.nct_id
LEFT JOIN outcome ON outcome.nct_id = s.nct_id
LEFT JOIN site ON site.nct_id = s.nct_id
"""


LATEST_STUDY_VERSIONS_SQL = f"""
SELECT nct_id, overall_status, study_type, phase, acronym, enrollment, start_date,
  study_first_posted_date, last_update_posted_date, results_first_posted_date,
  primary_completion_date, completion_date, eligibility, versions
FROM (
  SELECT *, count(*) OVER (PARTITION BY nct_id) AS versions,
    row_number() OVER (PARTITION BY nct_id ORDER BY
      {date_sql('last_update_posted_date')} DESC NULLS LAST,
      overall_status DESC NULLS LAST, study_type DESC NULLS LAST, phase DESC NULLS LAST,
      acronym DESC NULLS LAST, enrollment DESC NULLS LAST, start_date DESC NULLS LAST,
      study_first_posted_date DESC NULLS LAST, last_update_posted_date DESC NULLS LAST,
      results_first_posted_date DESC NULLS LAST, primary_completion_date DESC NULLS LAST,
      completion_date DESC NULLS LAST, eligibility.gender DESC NULLS LAST,
      eligibility.gender_description DESC NULLS LAST, eligibility.minimum_age DESC NULLS LAST,
      eligibility.maximum_age DESC NULLS LAST) AS rn
  FROM studies) WHERE rn = 1
"""

STUDY_DOCUMENTS_SQL = f"WITH {LISTS_SQL}\n{_known_sql('studies')}\nUNION ALL\n{orphans_sql(_DOC_COLS)}"

STUDY_DOCUMENTS_KNOWN_SQL = f"WITH {LISTS_SQL}\n{_known_sql('studies')}"

LATEST_STUDY_DOCUMENTS_SQL = (
    f"WITH latest AS ({LATEST_STUDY_VERSIONS_SQL}), {LISTS_SQL}\n{_known_sql('latest')}"
    f"\nUNION ALL\n{orphans_sql(_DOC_COLS)}"
)

_KEYED_MERGED = f"""
SELECT k.nct_id AS NCT_Number, NULL::VARCHAR AS Status, NULL::VARCHAR AS Study_Type,
  NULL::VARCHAR AS Phase, NULL::VARCHAR AS Trial_Acronym, NULL::INTEGER AS Number_Enrolled,
  NULL::DATE AS Study_Start, NULL::DATE AS First_Posted, NULL::DATE AS Last_Update_Posted,
  NULL::DATE AS Results_First_Posted, NULL::DATE AS Primary_Completion,
  NULL::DATE AS Study_Completion,
  co_mesh.s AS co_mesh_term, cond.s AS Conditions, interv.s AS Interventions,
  in_mesh.s AS in_mesh_term, in_other.s AS in_other_name, NULL::VARCHAR AS Age,
  design.label AS Designs, sponsor.s2 AS Funder_Type,
  CASE WHEN k.det THEN 'N/A' END AS Gender, NULL::VARCHAR AS Gender_Description,
  CASE WHEN k.det THEN coalesce(site.s, 'N/A') ELSE site.s END AS Locations,
  CASE WHEN k.det THEN coalesce(ids.s, 'N/A') ELSE ids.s END AS Other_Ids,
  CASE WHEN k.det THEN coalesce(outcome.s, 'N/A') ELSE outcome.s END AS Outcome_Measures,
  CASE WHEN k.det THEN coalesce(sponsor.s, 'N/A') ELSE sponsor.s END AS Sponsors_Collaborator
FROM (
  SELECT u.nct_id, bool_or(u.det) AS det FROM (
    SELECT nct_id, FALSE AS det FROM cond UNION ALL SELECT nct_id, FALSE FROM co_mesh
    UNION ALL SELECT nct_id, FALSE FROM interv UNION ALL SELECT nct_id, FALSE FROM in_mesh
    UNION ALL SELECT nct_id, FALSE FROM in_other UNION ALL SELECT nct_id, TRUE FROM ids
    UNION ALL SELECT nct_id, TRUE FROM sponsor UNION ALL SELECT nct_id, TRUE FROM outcome
    UNION ALL SELECT nct_id, TRUE FROM site UNION ALL SELECT nct_id, TRUE FROM design) u
  WHERE u.nct_id IS NOT NULL AND {_orphan('u')} GROUP BY u.nct_id) k
LEFT JOIN design ON design.nct_id = k.nct_id
LEFT JOIN cond ON cond.nct_id = k.nct_id
LEFT JOIN co_mesh ON co_mesh.nct_id = k.nct_id
LEFT JOIN interv ON interv.nct_id = k.nct_id
LEFT JOIN in_mesh ON in_mesh.nct_id = k.nct_id
LEFT JOIN in_other ON in_other.nct_id = k.nct_id
LEFT JOIN ids ON ids.nct_id = k.nct_id
LEFT JOIN sponsor ON sponsor.nct_id = k.nct_id
LEFT JOIN outcome ON outcome.nct_id = k.nct_id
LEFT JOIN site ON site.nct_id = k.nct_id
"""

STUDY_DOCUMENTS_KEYED_SQL = (
    f"WITH {LISTS_SQL}\n{_known_sql('studies')}\nUNION ALL\n{_KEYED_MERGED}"
    f"\nUNION ALL\n{orphans_sql(_DOC_COLS, null_key_only=True)}"
)

CONDITIONS_BLOCK_SQL = f"""WITH {LISTS_SQL}
SELECT k.nct_id, co_mesh.s AS co_mesh_term, cond.s AS Conditions
FROM (SELECT DISTINCT nct_id FROM studies) k
LEFT JOIN co_mesh ON co_mesh.nct_id = k.nct_id LEFT JOIN cond ON cond.nct_id = k.nct_id
UNION ALL
{orphans_sql(['nct_id', 'co_mesh_term', 'Conditions'])}
"""

INTERVENTIONS_BLOCK_SQL = f"""WITH {LISTS_SQL}
SELECT k.nct_id, interv.s AS Interventions, in_mesh.s AS in_mesh_term,
  in_other.s AS in_other_name
FROM (SELECT DISTINCT nct_id FROM studies) k
LEFT JOIN interv ON interv.nct_id = k.nct_id LEFT JOIN in_mesh ON in_mesh.nct_id = k.nct_id
LEFT JOIN in_other ON in_other.nct_id = k.nct_id
UNION ALL
{orphans_sql(['nct_id', 'Interventions', 'in_mesh_term', 'in_other_name'])}
"""

_DETAIL_COLS = ["nct_id", "Other_Ids", "Sponsors_Collaborator", "Funder_Type", "Outcome_Measures",
                "Gender", "Gender_Description", "Age", "Locations", "Designs"]

DETAILS_BLOCK_SQL = f"""WITH {LISTS_SQL}
SELECT s.nct_id, coalesce(ids.s, 'N/A') AS Other_Ids,
  coalesce(sponsor.s, 'N/A') AS Sponsors_Collaborator, sponsor.s2 AS Funder_Type,
  coalesce(outcome.s, 'N/A') AS Outcome_Measures,
  coalesce(s.eligibility.gender, 'N/A') AS Gender,
  s.eligibility.gender_description AS Gender_Description,
  CASE WHEN s.eligibility IS NOT NULL
       THEN concat_ws('-', s.eligibility.minimum_age, s.eligibility.maximum_age) END AS Age,
  coalesce(site.s, 'N/A') AS Locations, design.label AS Designs
FROM studies s
LEFT JOIN design ON design.nct_id = s.nct_id
LEFT JOIN ids ON ids.nct_id = s.nct_id
LEFT JOIN sponsor ON sponsor.nct_id = s.nct_id
LEFT JOIN outcome ON outcome.nct_id = s.nct_id
LEFT JOIN site ON site.nct_id = s.nct_id
UNION ALL
{orphans_sql(_DETAIL_COLS)}
"""


# --- study reports -------------------------------------------------------------


def norm_sql(x: str) -> str:
    """NFC, white-space runs collapsed, trimmed, lower-cased; NULL when empty."""
    return f"NULLIF(lower(trim(regexp_replace(nfc_normalize({x}), '\\s+', ' ', 'g'))), '')"


LATEST_CTE = f"latest AS ({LATEST_STUDY_VERSIONS_SQL})"

DUPLICATE_STUDY_KEYS_SQL = f"""
SELECT nct_id, count(*) AS rows, count(DISTINCT s) AS distinct_rows,
  max({date_sql('last_update_posted_date')}) AS latest_update
FROM (SELECT *, studies AS s FROM studies) GROUP BY nct_id HAVING count(*) >= 2
"""

_CHILDREN = ["conditions", "browse_terms", "interventions", "id_information", "sponsors",
             "design_outcomes", "facilities", "designs"]

ORPHAN_CHILD_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE nct_id IS NULL) AS null_key_rows, "
    f"count(*) FILTER (WHERE nct_id IS NOT NULL AND {_orphan(t)}) AS orphan_rows, "
    f"count(DISTINCT nct_id) FILTER (WHERE nct_id IS NOT NULL AND {_orphan(t)}) AS orphan_keys "
    f"FROM {t}"
    for t in _CHILDREN
)

_DATE_COLUMNS = ["start_date", "study_first_posted_date", "last_update_posted_date",
                 "results_first_posted_date", "primary_completion_date", "completion_date"]

INVALID_STUDY_DATES_SQL = "\nUNION ALL\n".join(
    f"SELECT nct_id, '{c}' AS column_name, {c} AS raw_text FROM studies "
    f"WHERE {c} IS NOT NULL AND trim({c}) <> '' AND {date_sql(c)} IS NULL"
    for c in _DATE_COLUMNS
)

STUDIES_BY_STATUS_PHASE_SQL = f"""WITH {LATEST_CTE}
SELECT overall_status, phase, count(*) AS studies FROM latest GROUP BY overall_status, phase
"""

CONDITION_FREQUENCY_SQL = f"""
SELECT {norm_sql('name')} AS condition, count(DISTINCT nct_id) AS studies, count(*) AS mentions,
  count(DISTINCT name) AS spellings
FROM conditions WHERE {norm_sql('name')} IS NOT NULL GROUP BY 1
"""

TOP_CONDITIONS_BY_PHASE_SQL = f"""WITH {LATEST_CTE},
c AS (SELECT l.phase, {norm_sql('c.name')} AS condition, count(DISTINCT l.nct_id) AS studies
      FROM latest l JOIN conditions c ON c.nct_id = l.nct_id
      WHERE {norm_sql('c.name')} IS NOT NULL GROUP BY 1, 2)
SELECT phase, rank::INTEGER AS rank, condition, studies FROM (
  SELECT *, row_number() OVER (PARTITION BY phase ORDER BY studies DESC, condition ASC) AS rank
  FROM c) WHERE rank <= 10
"""

SPONSOR_PORTFOLIO_SQL = f"""
SELECT {norm_sql('name')} AS sponsor, count(DISTINCT nct_id) AS studies,
  count(DISTINCT nct_id) FILTER (WHERE lead_or_collaborator = 'lead') AS lead_studies,
  list_sort(list(DISTINCT agency_class) FILTER (WHERE agency_class IS NOT NULL)) AS classes
FROM sponsors WHERE {norm_sql('name')} IS NOT NULL GROUP BY 1
"""

COUNTRY_SITE_COUNTS_SQL = """
SELECT country, count(*) AS sites, count(DISTINCT nct_id) AS studies,
  count(DISTINCT state) AS states FROM facilities GROUP BY country
"""

ENROLLMENT_BY_CONDITION_TERM_SQL = f"""WITH {LATEST_CTE},
t AS (SELECT DISTINCT mesh_term, nct_id FROM browse_terms
      WHERE vocabulary = 'condition' AND mesh_term IS NOT NULL)
SELECT t.mesh_term, count(*) AS studies, count(l.enrollment) AS enrolled_studies,
  sum(l.enrollment)::BIGINT AS total_enrollment,
  CASE WHEN count(l.enrollment) > 0 THEN sum(l.enrollment)::DOUBLE / count(l.enrollment) END
    AS mean_enrollment
FROM t JOIN latest l ON l.nct_id = t.nct_id GROUP BY t.mesh_term
"""

TRIAL_DURATIONS_SQL = f"""WITH {LATEST_CTE}
SELECT nct_id, phase, {date_sql('start_date')} AS start,
  {date_sql('primary_completion_date')} AS primary_completion,
  ({date_sql('primary_completion_date')} - {date_sql('start_date')})::INTEGER AS days
FROM latest
"""

OUTCOME_TYPE_VARIANTS_SQL = """
SELECT outcome_type, count(*) AS rows, count(DISTINCT nct_id) AS studies,
  lower(trim(outcome_type)) AS normalised,
  coalesce(outcome_type = 'primary', FALSE) AS counted_as_primary
FROM design_outcomes GROUP BY outcome_type
"""

CONDITION_TERM_AGREEMENT_SQL = f"""WITH {LATEST_CTE},
c AS (SELECT DISTINCT nct_id, {norm_sql('name')} AS t FROM conditions
      WHERE {norm_sql('name')} IS NOT NULL),
m AS (SELECT DISTINCT nct_id, {norm_sql('mesh_term')} AS t FROM browse_terms
      WHERE vocabulary = 'condition' AND {norm_sql('mesh_term')} IS NOT NULL)
SELECT l.nct_id,
  (SELECT count(*) FROM c WHERE c.nct_id = l.nct_id)::INTEGER AS conditions,
  (SELECT count(*) FROM m WHERE m.nct_id = l.nct_id)::INTEGER AS terms,
  (SELECT count(*) FROM c JOIN m ON m.nct_id = c.nct_id AND m.t = c.t
   WHERE c.nct_id = l.nct_id)::INTEGER AS matched
FROM latest l
"""

INTERVENTION_SYNONYMS_SQL = f"""
WITH n AS (SELECT {norm_sql('name')} AS name, nct_id, other_names FROM interventions
           WHERE {norm_sql('name')} IS NOT NULL),
s AS (SELECT name, {norm_sql('syn')} AS syn FROM (SELECT name, unnest(other_names) AS syn FROM n)),
agg AS (SELECT name, list_sort(list(DISTINCT syn) FILTER (WHERE syn IS NOT NULL)) AS synonyms
        FROM s GROUP BY name)
SELECT c.name, c.rows, c.studies, coalesce(agg.synonyms, []::VARCHAR[]) AS synonyms
FROM (SELECT name, count(*) AS rows, count(DISTINCT nct_id) AS studies FROM n GROUP BY name) c
LEFT JOIN agg ON agg.name = c.name
"""

LARGEST_SITE_NETWORKS_SQL = """
WITH c AS (SELECT k.nct_id, count(f.id) AS sites, count(DISTINCT f.country) AS countries
           FROM (SELECT DISTINCT nct_id FROM studies) k LEFT JOIN facilities f
           ON f.nct_id = k.nct_id GROUP BY k.nct_id)
SELECT rank::INTEGER AS rank, nct_id, sites, countries FROM (
  SELECT *, row_number() OVER (ORDER BY sites DESC, nct_id ASC) AS rank FROM c)
WHERE rank <= 100
"""

STUDY_CHILD_COUNTS_SQL = """
SELECT k.nct_id,
  (SELECT count(*) FROM conditions x WHERE x.nct_id = k.nct_id) AS conditions,
  (SELECT count(*) FROM browse_terms x WHERE x.nct_id = k.nct_id AND vocabulary = 'condition')
    AS condition_terms,
  (SELECT count(*) FROM browse_terms x WHERE x.nct_id = k.nct_id AND vocabulary = 'intervention')
    AS intervention_terms,
  (SELECT count(*) FROM interventions x WHERE x.nct_id = k.nct_id) AS interventions,
  (SELECT coalesce(sum(coalesce(len(other_names), 0)), 0) FROM interventions x
    WHERE x.nct_id = k.nct_id)::BIGINT AS other_names,
  (SELECT count(*) FROM id_information x WHERE x.nct_id = k.nct_id) AS ids,
  (SELECT count(*) FROM sponsors x WHERE x.nct_id = k.nct_id) AS sponsors,
  (SELECT count(*) FROM design_outcomes x WHERE x.nct_id = k.nct_id AND outcome_type = 'primary')
    AS primary_outcomes,
  (SELECT count(*) FROM design_outcomes x WHERE x.nct_id = k.nct_id) AS outcomes,
  (SELECT count(*) FROM facilities x WHERE x.nct_id = k.nct_id) AS facilities,
  (SELECT count(*) FROM designs x WHERE x.nct_id = k.nct_id) AS designs
FROM (SELECT DISTINCT nct_id FROM studies) k
"""

SPONSOR_NETWORK_COMPONENTS_SQL = f"""
WITH RECURSIVE s AS (SELECT DISTINCT nct_id, {norm_sql('name')} AS sponsor FROM sponsors
                     WHERE {norm_sql('name')} IS NOT NULL),
nodes AS (SELECT DISTINCT sponsor AS node FROM s),
edges AS (SELECT DISTINCT a.sponsor AS src, b.sponsor AS dst FROM s a JOIN s b
          ON a.nct_id = b.nct_id AND a.sponsor <> b.sponsor WHERE a.nct_id IS NOT NULL),
reach(node, comp) AS (SELECT node, node FROM nodes
                      UNION SELECT e.dst, r.comp FROM reach r JOIN edges e ON e.src = r.node),
comp AS (SELECT node, min(comp) AS network FROM reach GROUP BY node)
SELECT node AS sponsor, network, count(*) OVER (PARTITION BY network) AS size FROM comp
"""

LINKED_REGISTRATIONS_SQL = """
WITH RECURSIVE l AS (SELECT DISTINCT i.nct_id, upper(trim(i.id_value)) AS ident
                     FROM id_information i
                     WHERE upper(trim(i.id_value)) <> ''
                       AND EXISTS (SELECT 1 FROM studies s WHERE s.nct_id = i.nct_id)),
nodes AS (SELECT DISTINCT nct_id AS node FROM l),
edges AS (SELECT DISTINCT a.nct_id AS src, b.nct_id AS dst FROM l a JOIN l b
          ON a.ident = b.ident AND a.nct_id <> b.nct_id),
reach(node, comp) AS (SELECT node, node FROM nodes
                      UNION SELECT e.dst, r.comp FROM reach r JOIN edges e ON e.src = r.node),
comp AS (SELECT node, min(comp) AS group_id FROM reach GROUP BY node),
sized AS (SELECT node, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM comp)
SELECT node AS nct_id, group_id, group_size FROM sized WHERE group_size >= 2
"""

PUBLISH_STUDY_DOCUMENTS_SQL = (
    f"WITH docs AS (WITH {LISTS_SQL}\n{_known_sql('studies')}\nUNION ALL\n{orphans_sql(_DOC_COLS)}) "
    "SELECT count(*) AS source_records, count(*) AS published_records, 1::INTEGER AS files FROM docs"
)

def _display_sql() -> str:
    from recordflow.plans.studies import DISPLAY_NAMES

    cols = ", ".join(f'{c} AS "{DISPLAY_NAMES.get(c, c)}"' for c in _DOC_COLS)
    return f"SELECT {cols} FROM ({STUDY_DOCUMENTS_SQL})"


STUDY_DOCUMENTS_DISPLAY_SQL = _display_sql()
