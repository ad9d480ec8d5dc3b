"""Study reports against the SQL that states their expected results (normalised names with case, space
and Unicode variants; repeated studies; orphan and NULL child keys)."""

from __future__ import annotations

import pytest

from sql_check import assert_matches_sql
from recordflow.plans import study_jobs as sj
from recordflow.plans import study_sql as sql

NAMES = [
    "duplicate_study_keys", "orphan_child_rows", "invalid_study_dates", "studies_by_status_phase",
    "condition_frequency", "top_conditions_by_phase", "sponsor_portfolio", "country_site_counts",
    "enrollment_by_condition_term", "trial_durations", "outcome_type_variants",
    "condition_term_agreement", "intervention_synonyms", "largest_site_networks",
    "study_child_counts", "sponsor_network_components", "linked_registrations",
]


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, mid_dir, name):
    job = getattr(sj, f"{name}_job")
    assert_matches_sql(job(spark, mid_dir), mid_dir, getattr(sql, f"{name.upper()}_SQL"))
