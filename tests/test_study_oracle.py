"""Study jobs against the SQL that states their expected results on the generated tables (with orphans,
NULL keys, repeated studies, multi-design studies and unreadable dates)."""

from __future__ import annotations

import pytest

from sql_check import assert_matches_sql
from recordflow.plans import study_jobs, study_sql, trial_sql

CASES = [
    ("study_documents", study_jobs.study_documents_job, study_sql.STUDY_DOCUMENTS_SQL),
    ("conditions_block", study_jobs.conditions_block_job, study_sql.CONDITIONS_BLOCK_SQL),
    ("interventions_block", study_jobs.interventions_block_job, study_sql.INTERVENTIONS_BLOCK_SQL),
    ("details_block", study_jobs.details_block_job, study_sql.DETAILS_BLOCK_SQL),
    ("study_documents_keyed", study_jobs.study_documents_keyed_job, study_sql.STUDY_DOCUMENTS_KEYED_SQL),
    ("study_documents_known", study_jobs.study_documents_known_job, study_sql.STUDY_DOCUMENTS_KNOWN_SQL),
    ("latest_study_versions", study_jobs.latest_study_versions_job, study_sql.LATEST_STUDY_VERSIONS_SQL),
    ("recruiting_trial_sites", study_jobs.recruiting_trial_sites_job, trial_sql.RECRUITING_TRIAL_SITES_SQL),
    ("drugs_by_condition", study_jobs.drugs_by_condition_job, trial_sql.DRUGS_BY_CONDITION_SQL),
    ("overdue_results_by_sponsor", study_jobs.overdue_results_by_sponsor_job, trial_sql.OVERDUE_RESULTS_BY_SPONSOR_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_study_job_matches_sql(spark, mid_dir, name, job, sql):
    assert_matches_sql(job(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_study_job_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_latest_study_documents_matches_sql(spark, mid_dir):
    assert_matches_sql(
        study_jobs.latest_study_documents_job(spark, mid_dir), mid_dir, study_sql.LATEST_STUDY_DOCUMENTS_SQL
    )


def test_publish_study_documents_matches_sql(spark, mid_dir):
    assert_matches_sql(
        study_jobs.publish_study_documents_job(spark, mid_dir), mid_dir, study_sql.PUBLISH_STUDY_DOCUMENTS_SQL
    )


def test_arrays_join_back_to_text(spark, mid_dir):
    """Joining each array with ',' gives the text documents exactly."""
    from pyspark.sql import functions as F

    from recordflow.plans import studies as st

    tables = study_jobs.study_tables(spark, mid_dir)
    arrays = st.study_documents(tables, arrays=True)
    joined = arrays.select(
        *[
            F.when(F.col(c).isNotNull(), F.concat_ws(",", c)).alias(c) if c in st.ARRAY_COLUMNS else F.col(c)
            for c in arrays.columns
        ]
    )
    text = st.study_documents(tables)
    assert joined.exceptAll(text).count() == 0
    assert text.exceptAll(joined).count() == 0


def test_display_documents_match_sql(spark, mid_dir):
    assert_matches_sql(
        study_jobs.study_documents_display_job(spark, mid_dir), mid_dir, study_sql.STUDY_DOCUMENTS_DISPLAY_SQL
    )
