"""Batches with sound, missing and broken files, in one run; all files are made up for the test."""

from __future__ import annotations

from recordflow.plans import batch_files
from recordflow.plans.batch_files import migrate_batch_files
from recordflow.sources.ledger_versions import read_ledger, start_ledger
from recordflow.sources.tables import SCHEMAS

HEADER = "rsvp_id,event_id,event_name,batch_id,member_id,member_name,response,guests,mtime,received_at"


def reply(number, event):
    return f'{number},{event},"Tea, cake",b,1,Ann,yes,0,2026-04-01T10:00:00.000000Z,2026-04-01T11:00:00.000000Z'


def test_a_bad_file_fails_only_the_batches_that_name_it(spark, tmp_path):
    files = {
        "good.csv": [HEADER, reply(1, 7), reply(2, ""), reply(3, 7)],
        "bad-event.csv": [HEADER, reply(4, "7x")],
        "bad-line.csv": [HEADER, reply(5, 7), "six" + reply(6, 7)],
        "other.csv": [HEADER, reply(1, 7)],
        "unpaired.csv": [HEADER, reply(1, 7)],
        "events.csv": ["event_id,rsvp_id", "7,1", "7,3"],
        "bad-events.csv": ["rsvp_id,event_id", "1,seven"],
        "orgs.csv": ["rsvp_id,event_org_id", "1,org-a", "3,org-b"],
        "orgs-2.csv": ["event_org_id,rsvp_id", "org-a,1"],
    }
    for name, lines in files.items():
        (tmp_path / "bucket").mkdir(exist_ok=True)
        (tmp_path / "bucket" / name).write_text("\n".join(lines) + "\n")
    named = {
        "good": ("good", "events", "orgs"), "missing": ("none", "events", "orgs"), "event": ("bad-event", "events", "orgs"),
        "line": ("bad-line", "events", "orgs"), "other": ("other", "events", "orgs-2"), "pair": ("unpaired", "bad-events", "orgs"),
    }
    row = lambda name, data, events, orgs: {
        "process_id": name, "data_key": f"s3://bucket/{data}.csv", "verified_status": "COMPLETED", "migrated_status": "PENDING",
        "lookup_keys": f"s3://bucket/{events}.csv, s3://bucket/{orgs}.csv",
    }
    rows = [tuple(row(name, *paths).get(field) for field in SCHEMAS["batches"].names) for name, paths in named.items()]
    start_ledger(spark.createDataFrame(rows, SCHEMAS["batches"]), f"{tmp_path}/ledger")
    groups = migrate_batch_files(spark, f"{tmp_path}/ledger", f"{tmp_path}/archive", store=str(tmp_path))
    assert sorted(map(tuple, groups.collect())) == [
        ("good", "rsvp-0", 0, None, 1), ("good", "rsvp-7", 7, "org-b", 2), ("other", "rsvp-7", 7, "org-a", 1)
    ]
    ledger = {r["process_id"]: (r["migrated_status"], r["migrated_count"], r["keys_count"]) for r in read_ledger(spark, f"{tmp_path}/ledger").collect()}
    waiting = ("PENDING", None, None)
    assert ledger == {
        "good": ("COMPLETED", 3, 2), "other": ("COMPLETED", 1, 1), "missing": waiting, "event": waiting, "line": waiting, "pair": waiting
    }


def test_tables_kept_on_the_way_do_not_pair_every_batch_with_every_event(spark, tmp_path, monkeypatch):
    (tmp_path / "bucket").mkdir()
    numbers, write = range(1, 21), lambda name, lines: (tmp_path / "bucket" / name).write_text("\n".join(lines) + "\n")
    for number in numbers:
        write(f"{number}.csv", [HEADER, reply(number, number)])
    write("events.csv", ["rsvp_id,event_id", *[f"{number},{number}" for number in numbers]])
    write("orgs.csv", ["rsvp_id,event_org_id", *[f"{number},org-{number}" for number in numbers]])
    row = lambda number: {
        "process_id": str(number), "data_key": f"s3://bucket/{number}.csv", "verified_status": "COMPLETED", "migrated_status": "PENDING",
        "lookup_keys": "s3://bucket/events.csv,s3://bucket/orgs.csv",
    }
    rows = [tuple(row(number).get(field) for field in SCHEMAS["batches"].names) for number in numbers]
    start_ledger(spark.createDataFrame(rows, SCHEMAS["batches"]), f"{tmp_path}/ledger")
    kept, materialise = [], batch_files.materialise

    def counted(table):
        kept.append(materialise(table))
        return kept[-1]

    monkeypatch.setattr(batch_files, "materialise", counted)
    groups = migrate_batch_files(spark, f"{tmp_path}/ledger", f"{tmp_path}/archive", store=str(tmp_path))
    assert sorted(map(tuple, groups.collect())) == sorted((str(n), f"rsvp-{n}", n, f"org-{n}", 1) for n in numbers)
    assert max(table.count() for table in kept) == len(numbers)
