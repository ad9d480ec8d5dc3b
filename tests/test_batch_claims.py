"""Claims and runs over one ledger folder, and chunks that do not depend on the cluster."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recordflow.plans import batch_runs, reply_jobs
from recordflow.plans import ledger as lg
from recordflow.sources.ledger_versions import change_ledger, ledger_history, newest_version, read_ledger, start_ledger
from recordflow.sources.tables import read_table


def test_two_claims_in_a_row_take_different_batches(spark, mid_dir, tmp_path):
    folder = f"{tmp_path}/ledger"
    waiting = sorted(r["process_id"] for r in lg.pending_batches(read_table(spark, mid_dir, "batches")).collect())
    claims = [reply_jobs.claim_next_batch_job(spark, mid_dir, ledger_dir=folder).first() for _ in range(2)]
    assert len(waiting) > 1
    assert [claim["process_id"] for claim in claims] == waiting[:2]
    running = read_ledger(spark, folder).where(F.col("migrated_status") == lg.RUNNING)
    assert {r["process_id"] for r in running.collect()} >= set(waiting[:2])


def test_a_run_that_breaks_leaves_its_batches_pending(spark, small_dir, tmp_path, monkeypatch):
    def full_disk(*args, **kwargs):
        raise OSError("no space left")

    monkeypatch.setattr(batch_runs, "archive_run", full_disk)
    with pytest.raises(OSError):
        reply_jobs.run_pending_batches_job(spark, small_dir, ledger_dir=f"{tmp_path}/ledger")
    before, after = read_table(spark, small_dir, "batches"), read_ledger(spark, f"{tmp_path}/ledger")
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_a_claim_during_a_run_survives_the_end_of_the_run(spark, mid_dir, tmp_path, monkeypatch):
    folder, archive_run, claims = f"{tmp_path}/ledger", batch_runs.archive_run, []

    def claim_meanwhile(*args, **kwargs):
        claims.append(reply_jobs.claim_next_batch_job(spark, mid_dir, ledger_dir=folder).first()["process_id"])
        return archive_run(*args, **kwargs)

    monkeypatch.setattr(batch_runs, "archive_run", claim_meanwhile)
    ledger = reply_jobs.run_next_batch_job(spark, mid_dir, ledger_dir=folder)
    assert [r["migrated_status"] for r in ledger.where(F.col("process_id") == claims[0]).collect()] == [lg.RUNNING]
    released = reply_jobs.release_stalled_batches_job(spark, mid_dir, ledger_dir=folder)
    assert [r["migrated_status"] for r in released.where(F.col("process_id") == claims[0]).collect()] == [lg.PENDING]


def test_a_writer_that_stops_or_comes_second_loses_nothing(spark, small_dir, tmp_path):
    ledger_dir, ledger = f"{tmp_path}/ledger", read_table(spark, small_dir, "batches")
    start_ledger(ledger, ledger_dir)
    ids = [r["process_id"] for r in ledger.orderBy("process_id").limit(2).collect()]
    add = lambda name: lambda now: lg.add_arrived_records(
        now, spark.createDataFrame([(name, 5)], "process_id string, records long"), changes=True
    )

    def stop(now):
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        change_ledger(spark, ledger_dir, stop, "stopped")

    def overtaken(now):
        if newest_version(spark, ledger_dir) == 0:
            change_ledger(spark, ledger_dir, add(ids[0]), "faster")
        return add(ids[1])(now)

    assert [r["process_id"] for r in change_ledger(spark, ledger_dir, overtaken, "slower").collect()] == [ids[1]]
    history = ledger_history(spark, ledger_dir).orderBy("process_id").collect()
    assert [(r["process_id"], r["change"], r["run"], r["added"]) for r in history] == [(ids[0], 1, "faster", 5), (ids[1], 1, "slower", 5)]
    total = lambda table: table.agg(F.sum("migrated_count")).first()[0] or 0
    assert total(read_ledger(spark, ledger_dir)) == total(ledger) + 10


def test_a_micro_batch_is_recorded_once(spark, small_dir, tmp_path):
    ledger_dir = f"{tmp_path}/ledger"
    start_ledger(read_table(spark, small_dir, "batches"), ledger_dir)
    arrived = spark.createDataFrame([("new", 3)], "process_id string, records long")
    for number in (0, 1, 1, 0):
        change_ledger(spark, ledger_dir, lambda now: lg.add_arrived_records(now, arrived, changes=True), "stream", micro_batch=("s", number))
    assert [(r["change"], r["migrated_count"]) for r in ledger_history(spark, ledger_dir).orderBy("change").collect()] == [(1, 3), (2, 6)]
