"""Live totals of events and organisations: any arrival order, restarts and moving events."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recordflow.plans import replies as rp
from recordflow.plans.lookup import org_event_summary
from recordflow.sources.tables import SCHEMAS, read_table
from recordflow.streaming import event_totals as et
from recordflow.streaming.replies import reply_stream


def same(one, other):
    return one.exceptAll(other.select(*one.columns)).count() == 0 and other.select(*one.columns).exceptAll(one).count() == 0


def test_totals_equal_the_batch_jobs_in_any_order_and_after_a_restart(spark, odd_dir, tmp_path):
    rsvps, orgs = read_table(spark, odd_dir, "rsvps"), read_table(spark, odd_dir, "rsvp_orgs")
    incoming, table, arrived = f"{tmp_path}/in", f"{tmp_path}/totals", None
    for part in range(4):
        # versions and copies of a reply arrive in different parts, in no order of time
        some = rsvps.where(F.pmod(F.xxhash64("rsvp_id", "mtime", "received_at"), F.lit(4)) == part)
        some.repartition(2).write.mode("append").parquet(incoming)
        arrived = some if arrived is None else arrived.unionByName(some)
        if part != 1:
            stream = reply_stream(spark, incoming, files_per_trigger=1)
            et.event_totals_stream(stream, table, f"{tmp_path}/checkpoint", rsvp_orgs=orgs).awaitTermination()
            assert same(et.read_org_event_summary(spark, table), org_event_summary(arrived, orgs))
            assert same(et.read_event_headcount(spark, table), rp.event_headcount(rp.latest_reply_state(arrived)))


def test_an_event_moves_with_all_its_replies_and_bad_ids_fail(spark, tmp_path):
    row = {"event_name": "made up", "batch_id": "b", "member_name": "A", "response": "yes", "guests": 1}
    reply = lambda number, event: tuple((row | {"rsvp_id": number, "event_id": event}).get(name) for name in SCHEMAS["rsvps"].names)
    orgs = spark.createDataFrame([(1, "org-a", None), (2, "org-b", None), (3, "org-a", None)], SCHEMAS["rsvp_orgs"])

    def arrive(*replies):
        spark.createDataFrame(list(replies), SCHEMAS["rsvps"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = reply_stream(spark, f"{tmp_path}/in")
        et.event_totals_stream(stream, f"{tmp_path}/t", f"{tmp_path}/c", rsvp_orgs=orgs).awaitTermination()
        return sorted(map(tuple, et.read_org_event_summary(spark, f"{tmp_path}/t").collect()))

    assert arrive(reply(1, "7")) == [("org-a", 1, 1, 2)]
    assert arrive(reply(2, "7")) == [("org-b", 1, 2, 4)]
    with pytest.raises(Exception, match="not a 32-bit integer"):
        arrive(reply(3, "seven"))


def test_a_micro_batch_goes_through_the_state_once_and_keeps_it_on_disk(spark, tmp_path):
    row = {"rsvp_id": 1, "event_id": "7", "event_name": "made up", "batch_id": "b", "member_name": "A", "response": "yes", "guests": 1}
    reply = tuple(row.get(name) for name in SCHEMAS["rsvps"].names)
    spark.createDataFrame([reply], SCHEMAS["rsvps"]).write.parquet(f"{tmp_path}/in")
    query = et.event_totals_stream(reply_stream(spark, f"{tmp_path}/in"), f"{tmp_path}/t", f"{tmp_path}/c")
    query.awaitTermination()
    (state,) = query.lastProgress["stateOperators"]
    assert state["numRowsTotal"] == 1
    assert any(name.startswith("rocksdb") for name in state["customMetrics"])
    assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", None) is None
