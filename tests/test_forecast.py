"""The attendance forecast: one row per strict event, and on held-out past
events it beats the naive forecast (final yes count = early yes count)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from recordflow.functions.events import strict_int
from recordflow.plans.forecast import event_features, forecast_event_attendance
from recordflow.sources.tables import read_table


def test_forecast_beats_naive_on_held_out_events(spark, mid_dir):
    rsvps = read_table(spark, mid_dir, "rsvps")
    out, metrics = forecast_event_attendance(rsvps)
    events = rsvps.select(strict_int("event_id").alias("e")).where("e IS NOT NULL").distinct().count()
    assert out.count() == events
    assert out.select("event_id").distinct().count() == events
    assert metrics["holdout_events"] > 0 and metrics["train_events"] > 0
    assert metrics["holdout_rmse"] < metrics["naive_rmse"]
    assert out.where(F.col("predicted_yes") < F.col("early_yes")).count() == 0


def test_early_features_ignore_later_changes_of_mind(spark):
    columns = "rsvp_id long, event_id string, batch_id string, member_id long, response string, guests int, mtime timestamp, received_at timestamp"
    reply = lambda rsvp, answer, day: (
        rsvp, "5", "b", rsvp, answer, 1, dt.datetime(2026, 1, day), dt.datetime(2026, 1, day, 1)
    )
    # made-up replies: one member declines on the ninth day, another accepts then
    rows = [reply(1, "yes", 1), reply(1, "no", 10), reply(2, "yes", 2), reply(3, "yes", 10), reply(4, "no", 3)]
    event = event_features(spark.createDataFrame(rows, columns)).first()
    assert (event["early_yes"], event["early_no"], event["early_replies"], event["early_guests"]) == (2, 1, 3, 2)
    assert event["final_yes"] == 2


def test_no_replies_and_no_past_events(spark, small_dir):
    rsvps = read_table(spark, small_dir, "rsvps")
    assert forecast_event_attendance(rsvps.limit(0))[0].count() == 0
    forecasts, _ = forecast_event_attendance(rsvps.where("mtime < '2026-03-12'"))
    assert forecasts.where("role in ('train', 'holdout')").count() == 0 and forecasts.count() > 0
