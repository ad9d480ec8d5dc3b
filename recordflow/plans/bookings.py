"""How the expected attendance of events built up before they began."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.events import strict_int
from recordflow.functions.text import normalise_response

_DAY_MICROS = 86_400_000_000


def event_booking_curve(rsvps: DataFrame, calendar: DataFrame) -> DataFrame:
    """``(event_id, days_before, yes_replies, attendees)`` as known so many days before the start.

    Only days on which a number changed have a row.  A version of a reply counts from
    its own time until the next version's, so it adds to one day of its event and is
    taken back on a later one; a running sum over an event's days gives the numbers.
    Nothing that came after the start counts.  Events without a start are left out, and
    of several starts the earliest counts.
    """
    starts = calendar.select(strict_int("event_id").alias("event_id"), F.unix_micros("starts_at").alias("start"))
    starts = starts.where("event_id is not null and start is not null").groupBy("event_id").agg(F.min("start").alias("start"))
    said = normalise_response("response")
    # of copies with the same time the one received last counts, as for current replies
    version = F.max(F.struct("received_at", said.isNotNull().alias("answered"), said.alias("response"), "guests", "member_id", "event_id"))
    versions = rsvps.groupBy("rsvp_id", "mtime").agg(version.alias("v")).select(
        "rsvp_id", F.unix_micros("mtime").alias("since"), strict_int("v.event_id").alias("event_id"),
        (F.col("v.response") == "yes").alias("yes"), F.coalesce("v.guests", F.lit(0)).cast("long").alias("guests"),
    )
    until = F.lead("since").over(Window.partitionBy("rsvp_id").orderBy("since"))
    counting = versions.withColumn("until", until).where("yes and event_id is not null").join(starts, "event_id")
    day = lambda moment: F.floor((F.col("start") - F.col(moment)) / _DAY_MICROS).cast("int")
    steps = F.array(F.struct(day("since").alias("days_before"), F.lit(1).alias("sign")), F.struct(day("until").alias("days_before"), F.lit(-1).alias("sign")))
    changes = counting.select("event_id", "guests", F.explode(steps).alias("step")).where("step.days_before >= 0")
    per_day = changes.groupBy("event_id", "step.days_before").agg(
        F.sum("step.sign").alias("yes_change"), F.sum(F.col("step.sign") * (1 + F.col("guests"))).alias("change")
    ).where("yes_change != 0 or change != 0")
    so_far = Window.partitionBy("event_id").orderBy(F.desc("days_before"))
    return per_day.select(
        "event_id", "days_before", F.sum("yes_change").over(so_far).alias("yes_replies"), F.sum("change").over(so_far).alias("attendees")
    )
