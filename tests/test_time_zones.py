"""UTC keys (archive days, hours, time-key texts, delays) do not depend on the
session time zone."""

from __future__ import annotations

from pyspark.sql import functions as F

from recordflow.plans import reply_jobs as rj


def _snapshot(df):
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_results_are_the_same_in_every_session_zone(spark, small_dir):
    jobs = [rj.reply_time_keys_job, rj.hourly_replies_per_event_job, rj.archive_replies_bz2_job]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = {}
        for tz in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results[tz] = [_snapshot(job(spark, small_dir)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results["America/Los_Angeles"] == results["UTC"]
    assert results["Asia/Kolkata"] == results["UTC"]
