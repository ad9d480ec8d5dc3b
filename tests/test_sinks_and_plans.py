"""Sinks (rerun rules, publishing, archives, delimited text) and plan shape."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from recordflow.plans import studies as st
from recordflow.plans.study_jobs import study_tables
from recordflow.sources import jsonl
from recordflow.session import data_files, mark_unfinished
from recordflow.sources.tables import read_table


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="recordflow-sink-")


def test_rerun_rules(spark, scratch):
    df = spark.range(10).withColumn("s", F.lit("x"))
    out = f"{scratch}/out"
    assert jsonl.write_json_lines(df, out) == 10
    with pytest.raises(jsonl.OutputExistsError):
        jsonl.write_json_lines(df, out)
    assert jsonl.write_json_lines(df.limit(3), out, overwrite=True) == 3
    assert spark.read.json(out).count() == 3


def test_foreign_folder_is_never_replaced_without_overwrite(spark, scratch):
    os.makedirs(f"{scratch}/notes")
    with open(f"{scratch}/notes/mine.txt", "w") as fh:
        fh.write("a user's file, made up for the test")
    with pytest.raises(jsonl.OutputExistsError):
        jsonl.write_json_lines(spark.range(3), f"{scratch}/notes")
    with pytest.raises(jsonl.OutputExistsError):
        jsonl.write_json_fanout(spark.range(3), [f"{scratch}/notes", f"{scratch}/b"], run="today")
    assert os.path.exists(f"{scratch}/notes/mine.txt")


def test_restart_after_a_stop_between_two_destinations(spark, scratch):
    paths = [f"{scratch}/work", f"{scratch}/publish"]
    for path in paths:
        mark_unfinished(spark, path, "today")
    jsonl.write_json_lines(spark.range(2), paths[0])  # the run stops here
    with pytest.raises(jsonl.OutputExistsError):  # another job may not take over
        jsonl.write_json_fanout(spark.range(5), paths, run="tomorrow")
    assert jsonl.write_json_fanout(spark.range(5), paths, run="today") == 5
    assert [spark.read.json(path).count() for path in paths] == [5, 5]
    with pytest.raises(jsonl.OutputExistsError):  # the finished output stays
        jsonl.write_json_fanout(spark.range(5), paths, run="today")


def test_fanout_checks_every_destination_first(spark, scratch):
    df = spark.range(5)
    jsonl.write_json_lines(df, f"{scratch}/b")
    with pytest.raises(jsonl.OutputExistsError):
        jsonl.write_json_fanout(df, [f"{scratch}/a", f"{scratch}/b"])
    assert not os.path.exists(f"{scratch}/a")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_document_plan_is_native_and_has_no_cartesian_product(spark, small_dir):
    docs = st.study_documents(study_tables(spark, small_dir))
    plan = _plan(docs)
    assert "Cartesian" not in plan and "BroadcastNestedLoop" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # the scans read only the columns the documents use
    scans = [line for line in docs._jdf.queryExecution().executedPlan().toString().split("\n") if "FileScan" in line]
    assert not any("ReadSchema: struct<id:bigint,nct_id:string,outcome_type:string,measure:string,time_frame" in s
                   for s in scans)


def test_documents_do_not_depend_on_partitioning(spark, mid_dir):
    tables = study_tables(spark, mid_dir)
    a = st.study_documents(tables)
    b = st.study_documents({k: v.repartition(7) for k, v in tables.items()})
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_lookup_broadcast_follows_its_size_check(spark, small_dir):
    from recordflow.plans import lookup as lk

    rsvps = read_table(spark, small_dir, "rsvps")
    lookup = lk.event_org_lookup(rsvps, read_table(spark, small_dir, "rsvp_orgs"))
    small = _plan(lk.enrich_replies_with_org(rsvps, lookup))
    assert "BroadcastHashJoin" in small
    over = lk.enrich_replies_with_org(rsvps, lookup, max_broadcast_rows=0)
    hinted = over._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in hinted.lower()
    assert over.count() == rsvps.count()


def test_event_aggregates_combine_before_the_shuffle(spark, small_dir):
    from recordflow.plans.replies import event_headcount, latest_reply_state

    plan = _plan(event_headcount(latest_reply_state(read_table(spark, small_dir, "rsvps"))))
    assert "partial_count" in plan or "partial_max" in plan


def test_document_plan_has_two_shuffles_and_one_scan_per_table(spark, small_dir):
    docs = st.study_documents(study_tables(spark, small_dir))
    plan = _plan(docs)
    assert plan.count("Exchange hashpartitioning") <= 2
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line or "Scan parquet" in line]
    assert len(scans) == 9, scans


def test_top_k_reports_limit_before_shuffling(spark, small_dir):
    from recordflow.plans import study_jobs

    assert "WindowGroupLimit" in _plan(study_jobs.top_conditions_by_phase_job(spark, small_dir))
    assert "TakeOrderedAndProject" in _plan(study_jobs.largest_site_networks_job(spark, small_dir))


def test_json_parts_read_by_glob_with_declared_schema(spark, scratch):
    df = spark.createDataFrame([(1, None), (2, "b")], "id bigint, s string")
    jsonl.write_json_lines(df.repartition(2), f"{scratch}/parts")
    back = jsonl.read_json_lines(spark, f"{scratch}/parts/part-*.json", df.schema)
    assert sorted(map(tuple, back.collect())) == [(1, None), (2, "b")]


def test_read_table_can_partition_by_key(spark, small_dir):
    df = read_table(spark, small_dir, "conditions", ["id", "nct_id"], partition_by="nct_id")
    assert "hashpartitioning(nct_id" in _plan(df)
    assert df.count() == read_table(spark, small_dir, "conditions").count()


def test_only_names_below_the_folder_hide_files(spark, scratch):
    """A folder whose own name begins like a hidden file still shows what it holds."""
    for parent in ("_a", ".b", "cd_"):
        jsonl.write_json_lines(spark.range(3).coalesce(1), f"{scratch}/{parent}/x")
        assert len(data_files(spark, f"{scratch}/{parent}/x")) == 1
