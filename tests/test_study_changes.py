"""Documents and log of changed studies against the whole registry before and after the changes."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from recordflow.plans import studies as st
from recordflow.plans import study_changes as sc
from recordflow.plans.study_jobs import study_change_log_job, study_documents_changed_job, study_tables
from recordflow.sources.jsonl import OutputExistsError
from recordflow.sources.tables import STUDY_CHILD_TABLES, read_table


def whole_registry_after(tables, studies_delta, children_delta):
    replaced = lambda rows, changes, key: rows.join(changes.select(key), key, "left_anti").unionByName(
        changes.where("not deleted").select(*rows.columns)
    )
    after = {"studies": replaced(tables["studies"], studies_delta, "nct_id")}
    for name in STUDY_CHILD_TABLES:
        after[name] = replaced(tables[name], children_delta.where(F.col("table_name") == name), "id")
    return after


def rows_by_study(rows):
    found = defaultdict(set)
    for row in rows.where("nct_id is not null").collect():
        found[row["nct_id"]].add(repr(row))
    return found


def changed_studies(before, after):
    changed = set()
    for name in before:
        old, new = rows_by_study(before[name]), rows_by_study(after[name])
        changed |= {key for key in old.keys() | new.keys() if old.get(key) != new.get(key)}
    return changed


def single_values(tables):
    found = set()
    for name, rows in tables.items():
        skipped = () if name == "studies" else ("id", "nct_id")
        for row in rows.where("nct_id is not null").collect():
            for column in set(rows.columns) - set(skipped):
                value, field = row[column], f"{name}.{column}"
                inner = [(f"{field}.{k}", v) for k, v in value.asDict().items()] if isinstance(value, Row) else [
                    (field, v) for v in (value if isinstance(value, list) else [value])
                ]
                found |= {(row["nct_id"], path, str(v)) for path, v in inner if v is not None}
    return found


@pytest.fixture(params=["odd"])
def registry(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    deltas = [read_table(spark, folder, name) for name in ("studies_delta", "children_delta")]
    tables = study_tables(spark, folder)
    return folder, tables, whole_registry_after(tables, *deltas)


def test_updated_documents_equal_a_full_rebuild(spark, registry, tmp_path):
    folder, before, after = registry
    build = lambda tables: st.study_documents(tables, orphans="drop", latest=True)
    build(before).write.parquet(f"{tmp_path}/earlier")
    updated = study_documents_changed_job(spark, folder, current=f"{tmp_path}/earlier", table=f"{tmp_path}/updated")
    expected, got = build(after), updated.drop("rebuilt")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    rebuilt = {r[0] for r in updated.where("rebuilt").select("NCT_Number").collect()}
    assert rebuilt and rebuilt == changed_studies(before, after) & {r[0] for r in expected.select("NCT_Number").collect()}
    with pytest.raises(OutputExistsError):
        study_documents_changed_job(spark, folder, current=f"{tmp_path}/earlier", table=f"{tmp_path}/updated")


def test_change_log_equals_the_difference_of_all_values(spark, registry):
    folder, before, after = registry
    newest = lambda tables: tables | {"studies": st.latest_study_versions(tables["studies"]).drop("versions")}
    old, new = single_values(newest(before)), single_values(newest(after))
    expected = {(*value, "removed") for value in old - new} | {(*value, "added") for value in new - old}
    assert sorted(map(tuple, study_change_log_job(spark, folder).collect())) == sorted(expected)


def test_no_changes(spark, small_dir):
    tables = study_tables(spark, small_dir)
    none = [read_table(spark, small_dir, name).limit(0) for name in ("studies_delta", "children_delta")]
    documents = st.study_documents(tables, orphans="drop", latest=True)
    updated = sc.documents_after_changes(documents, tables, *none)
    assert updated.where("rebuilt").count() == 0 and updated.drop("rebuilt").exceptAll(documents).count() == 0
    assert sc.study_change_log(tables, *none).count() == 0
