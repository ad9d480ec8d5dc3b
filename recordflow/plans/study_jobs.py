"""Runnable study jobs: each reads the registry tables from a folder and returns
its result as a DataFrame.  Jobs that publish write their output first and
return what was written, read back with the declared schema.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from recordflow.plans import studies as st
from recordflow.plans import study_reports as rep
from recordflow.plans import trial_reports as trials
from recordflow.plans.study_changes import documents_after_changes, study_change_log
from recordflow.session import new_run_dir, rename_to_new
from recordflow.sources.extracts import read_extracts
from recordflow.sources.jsonl import OutputExistsError, read_json_lines, write_json_fanout, write_json_lines
from recordflow.sources.tables import STUDY_TABLES, read_table, read_tables

log = logging.getLogger(__name__)


def study_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, STUDY_TABLES)


def publish_documents(
    docs: DataFrame,
    work_path: str,
    publish_path: str,
    *,
    overwrite: bool = False,
    single_file: bool = False,
    run: str | None = None,
) -> int:
    """Write documents as JSON lines to a working and a publish folder.

    Fails before writing anything if either folder exists, unless ``overwrite``
    is asked or a stopped run of the name ``run`` left them.  Returns the number
    of records written.
    """
    return write_json_fanout(
        docs, [work_path, publish_path], overwrite=overwrite, single_file=single_file, run=run
    )


def study_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the study documents, write them to a working and a publish folder,
    and return the published records."""
    return _written_documents(spark, st.study_documents(study_tables(spark, data_dir)))


def _written_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    run = new_run_dir(spark, "study-documents")
    written = publish_documents(docs, f"{run}/work", f"{run}/publish")
    log.info("study documents: %d records written to %s", written, run)
    return read_json_lines(spark, f"{run}/publish", docs.schema)


def conditions_block_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.conditions_block(study_tables(spark, data_dir))


def interventions_block_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.interventions_block(study_tables(spark, data_dir))


def details_block_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The details block, materialised as an intermediate JSON-lines dataset and
    read back by later stages."""
    block = st.details_block(study_tables(spark, data_dir))
    path = f"{new_run_dir(spark, 'details-block')}/details"
    write_json_lines(block, path)
    return read_json_lines(spark, path, block.schema)


def study_documents_keyed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.study_documents(study_tables(spark, data_dir), orphans="keep_key")


def study_documents_known_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.study_documents(study_tables(spark, data_dir), orphans="drop")


def study_documents_arrays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the condition and intervention lists as arrays, written in
    parallel (one file per partition) and read back."""
    docs = st.study_documents(study_tables(spark, data_dir), arrays=True)
    path = f"{new_run_dir(spark, 'study-documents-arrays')}/documents"
    write_json_lines(docs, path)
    return read_json_lines(spark, path, docs.schema)


def latest_study_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.latest_study_versions(study_tables(spark, data_dir)["studies"])


# --- reports --------------------------------------------------------------------

def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.latest_study_versions(read_tables(spark, data_dir, ["studies"])["studies"])


def duplicate_study_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.duplicate_study_keys(study_tables(spark, data_dir)["studies"])


def orphan_child_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.orphan_child_rows(spark, study_tables(spark, data_dir))


def invalid_study_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable date texts, written as a quarantine table and returned."""
    rejected = rep.invalid_study_dates(study_tables(spark, data_dir)["studies"])
    path = f"{new_run_dir(spark, 'study-date-quarantine')}/invalid_dates"
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def studies_by_status_phase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.studies_by_status_phase(_latest(spark, data_dir))


def condition_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.condition_frequency(study_tables(spark, data_dir)["conditions"])


def top_conditions_by_phase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.top_conditions_by_phase(_latest(spark, data_dir), study_tables(spark, data_dir)["conditions"])


def sponsor_portfolio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.sponsor_portfolio(study_tables(spark, data_dir)["sponsors"])


def country_site_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.country_site_counts(study_tables(spark, data_dir)["facilities"])


def enrollment_by_condition_term_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.enrollment_by_condition_term(
        _latest(spark, data_dir), study_tables(spark, data_dir)["browse_terms"]
    )


def trial_durations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.trial_durations(_latest(spark, data_dir))


def approx_duration_quantiles_by_phase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.approx_duration_quantiles_by_phase(rep.trial_durations(_latest(spark, data_dir)))


def outcome_type_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.outcome_type_variants(study_tables(spark, data_dir)["design_outcomes"])


def condition_term_agreement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = study_tables(spark, data_dir)
    return rep.condition_term_agreement(_latest(spark, data_dir), t["conditions"], t["browse_terms"])


def intervention_synonyms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.intervention_synonyms(study_tables(spark, data_dir)["interventions"])


def largest_site_networks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = study_tables(spark, data_dir)
    return rep.largest_site_networks(t["studies"], t["facilities"])


def study_child_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.study_child_counts(study_tables(spark, data_dir))


def sponsor_network_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.sponsor_network_components(study_tables(spark, data_dir)["sponsors"])


def linked_registrations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = study_tables(spark, data_dir)
    return rep.linked_registrations(t["studies"], t["id_information"])


def recruiting_trial_sites_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = study_tables(spark, data_dir)
    return trials.recruiting_trial_sites(_latest(spark, data_dir), t["facilities"], t["conditions"])


def drugs_by_condition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = study_tables(spark, data_dir)
    return trials.drugs_by_condition(_latest(spark, data_dir), t["interventions"], t["conditions"])


def overdue_results_by_sponsor_job(
    spark: SparkSession, data_dir: str, *, as_of: dt.date = dt.date(2026, 7, 1)
) -> DataFrame:
    return trials.overdue_results_by_sponsor(_latest(spark, data_dir), study_tables(spark, data_dir)["sponsors"], as_of)


# --- publishing and upserts -----------------------------------------------------

def latest_study_documents_job(
    spark: SparkSession, data_dir: str, *, current: str | None = None, table: str | None = None
) -> DataFrame:
    """Documents rebuilt from each study's newest export and merged into the document
    table at ``current``, if there is one.

    The result is a new table at ``table`` (by default in a new folder), which the
    next run can take as ``current``; the old one stays as it is.
    """
    table = table or f"{new_run_dir(spark, 'document-table')}/documents"
    write_document_table(study_tables(spark, data_dir), table, current)
    return spark.read.parquet(table).drop("_version")


def write_document_table(tables: dict[str, DataFrame], table: str, current: str | None = None) -> None:
    """Write the newest documents, merged into those at ``current``, with the version
    of their study as ``_version``."""
    documents = st.study_documents(tables, latest=True, carry=("_version",))
    if current is not None:
        # the merge reads the new documents several times, so they are computed first
        spark = documents.sparkSession
        incoming = f"{new_run_dir(spark, 'document-table')}/incoming"
        documents.write.parquet(incoming)
        documents = st.merge_documents(spark.read.parquet(current), spark.read.parquet(incoming))
    documents.write.parquet(table)


def _deltas(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "studies_delta"), read_table(spark, data_dir, "children_delta")


def study_documents_changed_job(spark: SparkSession, data_dir: str, *, current: str, table: str) -> DataFrame:
    """Bring the document table at ``current`` up to date and write it to ``table``, a new
    place.  Nothing is seen there before all is written, so a stopped run can be repeated."""
    documents = documents_after_changes(spark.read.parquet(current), study_tables(spark, data_dir), *_deltas(spark, data_dir))
    written = f"{new_run_dir(spark, 'document-table')}/updated"
    documents.write.parquet(written)
    if not rename_to_new(spark, written, table):
        raise OutputExistsError(f"output already exists at {table}")
    return spark.read.parquet(table)


def study_change_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All values that the next export changes, for people who follow studies."""
    return study_change_log(study_tables(spark, data_dir), *_deltas(spark, data_dir))


def study_documents_from_extracts(spark: SparkSession, folder: str, *, sep: str = "|") -> DataFrame:
    """The study documents from a folder of text extracts, written like those of :func:`study_documents_job`."""
    return _written_documents(spark, st.study_documents(read_extracts(spark, folder, sep=sep)))


def publish_study_documents_job(
    spark: SparkSession, data_dir: str, *, delete_source: bool = False
) -> DataFrame:
    """Stage the study documents, then publish them in files near 1024 MB,
    checking record counts; the staging folder is removed only when asked."""
    from recordflow.sources.publish import stage_and_publish

    docs = st.study_documents(study_tables(spark, data_dir))
    run = new_run_dir(spark, "study-documents-publish")
    return stage_and_publish(docs, f"{run}/staged", f"{run}/published", delete_staged=delete_source)


def study_documents_display_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study documents under their display column names ('NCT Number',
    'Sponsors/Collaborator', ...), as the published record format names them."""
    return st.with_display_names(st.study_documents(study_tables(spark, data_dir)))
