"""Reply, lookup, migration, ledger and key-value store operators on small
hand-built rows, including malformed ids, conflicts and repeated requests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from recordflow.functions.events import event_verdict, lenient_event_number, required_event_number, strict_int
from recordflow.operators import keyed_store as ks
from recordflow.plans import ledger as lg
from recordflow.plans import lookup as lk
from recordflow.sources.tables import SCHEMAS

UTC = dt.timezone.utc


@pytest.mark.parametrize(
    "text,strict,verdict",
    [
        ("123", 123, "ok"),
        ("+5", 5, "ok"),
        ("-0", 0, "ok"),
        ("0000000000000000000042", 42, "ok"),
        ("2147483647", 2147483647, "ok"),
        ("-2147483648", -2147483648, "ok"),
        ("2147483648", None, "invalid"),
        ("99999999999999999999", None, "invalid"),
        (" 7", None, "invalid"),
        ("7 ", None, "invalid"),
        ("7.0", None, "invalid"),
        ("1e3", None, "invalid"),
        ("12a", None, "invalid"),
        ("+", None, "invalid"),
        ("", None, "blank"),
        ("   ", None, "blank"),
        (None, None, "blank"),
    ],
)
def test_event_id_parsing(spark, text, strict, verdict):
    row = spark.createDataFrame([(text,)], "e string").select(
        strict_int("e"), event_verdict("e"), lenient_event_number("e")
    ).first()
    assert row[0] == strict
    assert row[1] == verdict
    assert row[2] == (0 if verdict == "blank" else strict)


def test_invalid_event_id_fails_the_job(spark):
    df = spark.createDataFrame([("12",), ("7.5",)], "e string")
    with pytest.raises(Exception, match="not a 32-bit integer"):
        df.select(required_event_number("e")).collect()


def _rsvps(spark, rows):
    t = dt.datetime(2026, 4, 1, 12, 0, tzinfo=UTC)
    full = [
        (rid, ev, "Event", "b1", mem, "member", resp, 0, t + dt.timedelta(minutes=i), t + dt.timedelta(hours=1))
        for i, (rid, ev, mem, resp) in enumerate(rows)
    ]
    return spark.createDataFrame(full, SCHEMAS["rsvps"])


def test_lookup_keeps_greatest_org_and_blank_as_zero(spark):
    rsvps = _rsvps(spark, [(1, "10", 1, "yes"), (2, "10", 2, "yes"), (3, "20", 3, "no"),
                           (4, None, 4, "yes"), (5, "30", 5, "yes"), (7, " ", 7, "yes")])
    orgs = spark.createDataFrame(
        [(1, "org-a", None), (2, "org-b", None), (3, None, None), (4, "org-c", None),
         (6, "org-d", None), (7, "org-e", None)],
        SCHEMAS["rsvp_orgs"],
    )
    got = {r[0]: r[1] for r in lk.event_org_lookup(rsvps, orgs).collect()}
    assert got == {10: "org-b", 0: "org-e"}
    conflicts = lk.conflicting_event_orgs(rsvps, orgs).collect()
    assert [(r.event_id, r.orgs, r.pairs, r.chosen) for r in conflicts] == [(10, ["org-a", "org-b"], 2, "org-b")]


def test_lookup_fails_on_invalid_id_of_a_kept_pair(spark):
    rsvps = _rsvps(spark, [(1, "10", 1, "yes"), (2, "1.5", 2, "yes")])
    orgs = spark.createDataFrame([(1, "org-a", None), (2, "org-b", None)], SCHEMAS["rsvp_orgs"])
    with pytest.raises(Exception, match="not a 32-bit integer"):
        lk.event_org_lookup(rsvps, orgs).collect()
    # an invalid id without a partner row is not part of any pair
    lone = spark.createDataFrame([(1, "org-a", None)], SCHEMAS["rsvp_orgs"])
    assert lk.event_org_lookup(rsvps, lone).count() == 1


def test_approximate_members_within_bounds(spark, mid_dir):
    from recordflow.plans.replies import approx_distinct_members_per_event
    from recordflow.sources.tables import read_table

    rsvps = read_table(spark, mid_dir, "rsvps")
    approx = approx_distinct_members_per_event(rsvps)
    exact = (
        rsvps.withColumn("event_id", strict_int("event_id")).where("event_id IS NOT NULL")
        .groupBy("event_id").agg(F.count("*").alias("rows_x"), F.countDistinct("member_id").alias("exact"))
    )
    for r in approx.join(exact, "event_id", "full").collect():
        assert r.rows == r.rows_x
        if r.exact < 100:
            assert r.members == r.exact
        else:
            assert abs(r.members - r.exact) <= 0.05 * r.exact


def _rank_ok(values, got, q):
    n = len(values)
    if n < 100:
        import math

        return got == sorted(values)[math.ceil(q * n) - 1]
    below = sum(v < got for v in values)
    at_or_below = sum(v <= got for v in values)
    return got in values and below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_delay_quantiles_within_rank_error(spark, mid_dir):
    from recordflow.plans.replies import approx_reply_delay_quantiles
    from recordflow.sources.tables import read_table

    rsvps = read_table(spark, mid_dir, "rsvps")
    delays = {}
    for r in rsvps.select(
        "batch_id", ((F.unix_micros("received_at") - F.unix_micros("mtime")) / 1e6).alias("d")
    ).collect():
        delays.setdefault(r.batch_id, []).append(r.d)
    for r in approx_reply_delay_quantiles(rsvps).collect():
        vals = delays[r.batch_id]
        assert r.n == len(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p95, 0.95), r.batch_id


def test_duration_quantiles_within_rank_error(spark, mid_dir):
    from recordflow.plans import study_reports as rep
    from recordflow.plans.studies import latest_study_versions
    from recordflow.sources.tables import read_table

    durations = rep.trial_durations(latest_study_versions(read_table(spark, mid_dir, "studies")))
    values = {}
    for r in durations.where("days IS NOT NULL").collect():
        values.setdefault(r.phase, []).append(r.days)
    out = rep.approx_duration_quantiles_by_phase(durations).collect()
    assert {r.phase for r in out} == set(values)
    for r in out:
        assert r.n == len(values[r.phase])
        assert _rank_ok(values[r.phase], r.p50, 0.5) and _rank_ok(values[r.phase], r.p90, 0.9)


def _store(spark, rows):
    return spark.createDataFrame(rows, "key string, value bigint, expires_at timestamp")


def test_key_value_store_operations(spark):
    as_of = dt.datetime(2026, 4, 20, tzinfo=UTC)
    live_until = dt.datetime(2026, 4, 25, tzinfo=UTC)
    gone = dt.datetime(2026, 4, 19, tzinfo=UTC)
    store = _store(spark, [("a", 1, live_until), ("b", 2, gone), ("d", 4, None)])
    requests = spark.createDataFrame(
        [("a", 10, live_until, 1), ("a", 11, live_until, 2), ("b", 20, live_until, 1), ("c", 30, None, 5),
         ("c", 31, None, 3)],
        "key string, value bigint, expires_at timestamp, seq int",
    )
    assert {r.key: r.value for r in ks.lookup(store, requests, as_of).collect()} == {"a": 1, "b": None, "c": None}

    new, applied = ks.insert_absent(store, requests, as_of, ["seq"])
    assert {r.key: r.value for r in new.collect()} == {"a": 1, "b": 20, "c": 31, "d": 4}
    assert {r.key: r.applied for r in applied.collect()} == {"a": False, "b": True, "c": True}

    new, applied = ks.replace_present(store, requests, as_of, ["seq"])
    assert {r.key: r.value for r in new.collect()} == {"a": 11, "d": 4}
    assert {r.key: r.applied for r in applied.collect()} == {"a": True, "b": False, "c": False}

    new, applied = ks.delete(store, requests, as_of)
    assert {r.key: r.value for r in new.collect()} == {"d": 4}
    assert {r.key: r.applied for r in applied.collect()} == {"a": True, "b": False, "c": False}


def _ledger(spark, rows):
    full = [(p, f"s3://x/{p}", v, m, c, None, None, "s3://l/e.csv,s3://l/o.csv", dt.datetime(2026, 3, 1, tzinfo=UTC))
            for p, v, m, c in rows]
    return spark.createDataFrame(full, SCHEMAS["batches"])


def test_ledger_merges(spark):
    ledger = _ledger(spark, [("p1", "COMPLETED", "PENDING", 5), ("p2", "COMPLETED", "RUNNING", None),
                             ("p3", "PENDING", "PENDING", None), ("p4", "Completed", "Pending", None)])
    assert [r.process_id for r in lg.pending_batches(ledger).collect()] == ["p1"]
    updates = spark.createDataFrame([("p1", "COMPLETED", 3, 0, 2)],
                                    "process_id string, status string, records long, store_count long, keys long")
    once = lg.merge_batch_counts(ledger, updates)
    p1 = once.where("process_id = 'p1'").first()
    assert (p1.migrated_status, p1.migrated_count, p1.store_count, p1.keys_count) == ("COMPLETED", 8, 0, 2)
    twice = lg.merge_batch_counts(once, updates).where("process_id = 'p1'").first()
    assert twice.migrated_count == 11 and twice.keys_count == 2
    failed = lg.merge_batch_status(ledger, spark.createDataFrame([("p2", "PENDING")], "process_id string, status string"))
    p2 = failed.where("process_id = 'p2'").first()
    assert p2.migrated_status == "PENDING" and p2.migrated_count is None
    released = lg.release_stalled_batches(lg.release_stalled_batches(ledger))
    assert released.where("migrated_status = 'RUNNING'").count() == 0
    assert released.count() == 4


@pytest.mark.parametrize(
    "lookup_keys,verdict",
    [
        ("s3://a/e.csv,s3://a/o.csv", "ok"),
        (" e.csv , o.csv ", "ok"),
        ("e.csv", "malformed"),
        ("e.csv,", "malformed"),
        ("a,b,c", "malformed"),
        ("", "malformed"),
        (None, "malformed"),
    ],
)
def test_batch_verdicts(spark, lookup_keys, verdict):
    row = ("p", "s3://x/d.csv", "COMPLETED", "PENDING", None, None, None, lookup_keys, None)
    df = spark.createDataFrame([row], SCHEMAS["batches"])
    assert lg.validate_batches(df).first().verdict == verdict


def test_location_rewrite(spark):
    df = spark.createDataFrame(
        [("s3://bucket/a.csv",), ("hdfs+x.y-z://h/p:1:2",), ("/data/a.csv",), ("data/a.csv",)], "loc string"
    )
    got = [r[0] for r in df.select(lg.readable_location(F.col("loc"), "s3a://base/")).collect()]
    assert got == ["s3a://bucket/a.csv", "s3a://h/p:1:2", "s3a://base/data/a.csv", "s3a://base/data/a.csv"]
