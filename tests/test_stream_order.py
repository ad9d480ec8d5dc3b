"""Reply streams with files out of order: nothing is dropped as late, and the earliest received copy wins."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from recordflow.session import data_files, delete_own_folder, new_run_dir
from recordflow.sources.tables import SCHEMAS
from recordflow.streaming import replies as rs


def _reply(rsvp_id, response, mtime, received):
    return (rsvp_id, "7", "made up", "b1", 1, "A Member", response, 0, datetime(2026, 3, mtime), datetime(2026, 3, received))


def test_late_replies_stay_and_first_received_copy_wins(spark):
    run = new_run_dir(spark, "stream-order")
    files = [
        [_reply(1, "no", 20, 20), _reply(2, None, 5, 9)],
        [_reply(3, "yes", 2, 11)],  # nine days late, after a file with much later replies
        [_reply(2, "yes", 5, 6)],  # an earlier received copy that arrives last
    ]
    for rows in files:
        spark.createDataFrame(rows, SCHEMAS["rsvps"]).coalesce(1).write.mode("append").parquet(f"{run}/in")
    rs.archive_reply_stream(rs.reply_stream(spark, f"{run}/in", files_per_trigger=1), f"{run}/a", f"{run}/ca").awaitTermination()
    archived = [(r["rsvp_id"], r["response"]) for r in rs.read_stream_archive(spark, f"{run}/a").collect()]
    assert sorted(archived) == [(1, "no"), (2, "yes"), (3, "yes")]
    rs.hourly_event_counts_stream(rs.reply_stream(spark, f"{run}/in", files_per_trigger=1), f"{run}/h", f"{run}/ch").awaitTermination()
    counts = rs.read_hourly_event_counts(spark, f"{run}/h").collect()
    assert (sum(r["replies"] for r in counts), sum(r["yes"] for r in counts)) == (3, 2)


def test_archive_folders_hold_each_reply_once_also_when_a_stopped_micro_batch_is_replayed(spark, monkeypatch):
    run = new_run_dir(spark, "stream-copies")

    def arrive(*rows):
        spark.createDataFrame(rows, SCHEMAS["rsvps"]).coalesce(1).write.mode("append").parquet(f"{run}/in")
        rs.archive_reply_stream(rs.reply_stream(spark, f"{run}/in"), f"{run}/a", f"{run}/c").awaitTermination()

    def lines():
        return sorted((r["rsvp_id"], r["response"], str(r["day"])) for r in spark.read.json(f"{run}/a").collect())

    arrive(_reply(1, "no", 5, 9), _reply(2, "yes", 5, 9), _reply(2, "yes", 5, 9))
    files = set(data_files(spark, f"{run}/a"))
    arrive(_reply(1, "yes", 5, 10), _reply(2, "yes", 5, 9))  # copies received later, and again
    assert lines() == [(1, "no", "2026-03-05"), (2, "yes", "2026-03-05")]
    assert set(data_files(spark, f"{run}/a")) == files

    write = rs.write_archive

    def stop_when_replacing(rows, path, *args, **kwargs):
        if rows.where("rsvp_id = 2").isEmpty():
            return write(rows, path, *args, **kwargs)
        # what an overwrite stopped between its two steps leaves
        delete_own_folder(spark, f"{path}/day=2026-03-05/batch=0")
        raise InterruptedError

    with monkeypatch.context() as stopped:
        stopped.setattr(rs, "write_archive", stop_when_replacing)
        with pytest.raises(StreamingQueryException):
            arrive(_reply(1, "maybe", 5, 6), _reply(3, "no", 6, 11))  # received first, arrives last
    arrive(_reply(4, "no", 6, 12))
    assert lines() == [(1, "maybe", "2026-03-05"), (2, "yes", "2026-03-05"), (3, "no", "2026-03-06"), (4, "no", "2026-03-06")]


def test_the_archive_stream_keeps_its_state_on_disk(spark):
    run = new_run_dir(spark, "stream-state")
    spark.createDataFrame([_reply(1, "no", 20, 20)], SCHEMAS["rsvps"]).write.parquet(f"{run}/in")
    query = rs.archive_reply_stream(rs.reply_stream(spark, f"{run}/in"), f"{run}/a", f"{run}/c")
    query.awaitTermination()
    (state,) = query.lastProgress["stateOperators"]
    assert any(name.startswith("rocksdb") for name in state["customMetrics"])
