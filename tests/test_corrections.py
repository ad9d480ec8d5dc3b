"""Corrected record files replace what their batches left; all files are made up for the test."""

from __future__ import annotations

import pytest

from recordflow.plans import corrections
from recordflow.plans.batch_runs import run_batches
from recordflow.session import data_files
from recordflow.sources.ledger_versions import ledger_history, read_ledger, start_ledger
from recordflow.sources.tables import SCHEMAS

HEADER = "rsvp_id,event_id,event_name,batch_id,member_id,member_name,response,guests,mtime,received_at"
#: Replies of the first run as (rsvp_id, event_id, batch).
FIRST = [
    (1, "7", "fewer"), (1, "7", "fewer"), (2, None, "fewer"), (3, "8", "fewer"), (4, "7", "other"), (5, "9", "other"),
    (6, "7", "none-left"), (7, "7", "broken"), (8, "7", "missing"), (9, "7", "zero-bytes"), (10, "10", "moved"), (11, "7", "bad-event"),
]
ORGS = [(1, "org-a"), (4, "org-b"), (10, "org-c")]
#: What the corrected files hold, by batch: replies as (rsvp_id, event_id).
FILES = {"fewer": [(1, "7"), (3, "8")], "none-left": [], "moved": [(10, "11"), (12, "8")], "bad-event": [(11, "7x")]}


def line(number, event):
    return f"{number},{event},Tea,any,1,Ann,yes,0,2026-04-01T10:00:00.000001Z,2026-04-01T11:00:00.000000Z"


@pytest.fixture
def migrated(spark, tmp_path):
    """Ledger and archive that a first run left, and corrected files for all but one batch."""
    names = sorted({batch for *_, batch in FIRST})
    entry = lambda name: {
        "process_id": name, "data_key": f"s3://bucket/{name}.csv", "verified_status": "COMPLETED", "migrated_status": "PENDING",
        "lookup_keys": "s3://bucket/e, s3://bucket/o", "migrated_count": 100 if name == "fewer" else None,
    }
    start_ledger(spark.createDataFrame([tuple(entry(n).get(f) for f in SCHEMAS["batches"].names) for n in names], SCHEMAS["batches"]), f"{tmp_path}/ledger")
    values = ", ".join(f"({number}, {repr(event) if event else 'NULL'}, '{batch}')" for number, event, batch in FIRST)
    rsvps = spark.sql(f"""
        SELECT CAST(id AS BIGINT) AS rsvp_id, event AS event_id, 'Tea' AS event_name, batch AS batch_id, CAST(1 AS BIGINT) AS member_id,
          'Ann' AS member_name, 'yes' AS response, 0 AS guests, TIMESTAMP '2026-04-01 10:00:00.000001Z' AS mtime,
          TIMESTAMP '2026-04-01 11:00:00Z' AS received_at FROM VALUES {values} AS t(id, event, batch)""")
    orgs = spark.createDataFrame(ORGS, "rsvp_id long, event_org_id string")
    run_batches(f"{tmp_path}/ledger", rsvps, orgs, f"{tmp_path}/archive")
    (tmp_path / "bucket").mkdir()
    for name, rows in FILES.items():
        (tmp_path / "bucket" / f"{name}.csv").write_text("\n".join([HEADER, *(line(*row) for row in rows)]) + "\n")
    (tmp_path / "bucket" / "broken.csv").write_text(f"{HEADER}\n{line(7, 8)}\nseven{line(7, 8)}\n")
    (tmp_path / "bucket" / "zero-bytes.csv").write_text("")
    batches = spark.createDataFrame([(name,) for name in names if name != "other"], "process_id string")

    def correct(work):
        return corrections.migrate_corrected_batches(
            spark, f"{tmp_path}/ledger", f"{tmp_path}/archive", batches, orgs, f"{tmp_path}/{work}", store=str(tmp_path)
        )

    return correct


def state(spark, folder):
    rows = corrections.read_run_archive(spark, f"{folder}/archive").select("batch_id", "rsvp_id", "archive_key", "event_org_id").collect()
    ledger = {r["process_id"]: (r["migrated_count"], r["keys_count"]) for r in read_ledger(spark, f"{folder}/ledger").collect()}
    return sorted(map(tuple, rows)), ledger


UNCHANGED = [
    ("bad-event", 11, "rsvp-7", "org-b"), ("broken", 7, "rsvp-7", "org-b"), ("missing", 8, "rsvp-7", "org-b"),
    ("other", 4, "rsvp-7", "org-b"), ("other", 5, "rsvp-9", None), ("zero-bytes", 9, "rsvp-7", "org-b"),
]
CORRECTED = [("fewer", 1, "rsvp-7", "org-b"), ("fewer", 3, "rsvp-8", None), ("moved", 10, "rsvp-11", "org-c"), ("moved", 12, "rsvp-8", None)]
LEDGER = {
    "fewer": (102, 2), "none-left": (0, 0), "moved": (2, 2), "other": (2, 2), "broken": (1, 1), "missing": (1, 1), "zero-bytes": (1, 1),
    "bad-event": (1, 1),
}


def test_only_what_differs_is_replaced_and_a_second_correction_changes_nothing(spark, tmp_path, migrated):
    files = set(data_files(spark, f"{tmp_path}/archive"))
    changed = migrated("work")
    assert sorted(map(tuple, changed.collect())) == [
        ("fewer", "rsvp-0", 1, 0), ("fewer", "rsvp-7", 2, 1), ("moved", "rsvp-10", 1, 0), ("moved", "rsvp-11", 0, 1),
        ("moved", "rsvp-8", 0, 1), ("none-left", "rsvp-7", 1, 0),
    ]
    assert state(spark, tmp_path) == (sorted(UNCHANGED + CORRECTED), LEDGER)
    after = set(data_files(spark, f"{tmp_path}/archive"))
    # the folder of event 9 had nothing to correct
    of_nine = corrections.read_run_archive(spark, f"{tmp_path}/archive").where("archive_key = 'rsvp-9'").first()["bucket"]
    assert {f for f in files if f"bucket={of_nine}/" in f} <= after
    writes = ledger_history(spark, f"{tmp_path}/ledger").count()
    assert migrated("again").count() == 0
    assert set(data_files(spark, f"{tmp_path}/archive")) == after
    assert ledger_history(spark, f"{tmp_path}/ledger").count() == writes


@pytest.mark.parametrize("step", ["replace_folders", "change_ledger", "write_note"])
def test_a_stopped_correction_is_completed_by_the_same_call(spark, tmp_path, migrated, monkeypatch, step):
    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(corrections, step, stop)
        with pytest.raises(KeyboardInterrupt):
            migrated("work")
    migrated("work")
    assert state(spark, tmp_path) == (sorted(UNCHANGED + CORRECTED), LEDGER)
    migrated("work")
    assert state(spark, tmp_path) == (sorted(UNCHANGED + CORRECTED), LEDGER)
