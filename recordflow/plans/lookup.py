"""The event-to-organisation lookup and what is built on it.

Two exports describe replies: the reply records (``rsvp_id``, text
``event_id``) and an organisation export (``rsvp_id``, ``event_org_id``).
Pairing them on ``rsvp_id`` attributes events to organisations; when the
pairs disagree the greatest organisation id (code-point order) is kept.

Because the kept value is a maximum, the organisation side is reduced to one
row per reply id *before* the join: the join then produces one row per reply
record rather than every pairing of repeated rows, and the final
``groupBy(event)`` aggregates partially before its shuffle, so the hot event
does not load one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.events import required_event_number
from recordflow.operators.lookup_join import attach_lookup, materialise
from recordflow.plans.replies import headcount_and_replies, latest_reply_state


def org_per_reply(rsvp_orgs: DataFrame) -> DataFrame:
    """The greatest organisation that each reply is paired with."""
    return (
        rsvp_orgs.where(F.col("event_org_id").isNotNull())
        .groupBy("rsvp_id")
        .agg(F.max("event_org_id").alias("event_org_id"))
    )


def event_org_lookup(rsvps: DataFrame, rsvp_orgs: DataFrame) -> DataFrame:
    """``(event_id int, event_org_id)``: one row per event number with a partner.

    Blank event ids count as event 0; any other id that is not a strict 32-bit
    integer fails the job (only ids of pairs that are kept are checked).
    """
    records = rsvps.where(F.col("event_id").isNotNull()).select("rsvp_id", "event_id")
    pairs = records.join(org_per_reply(rsvp_orgs), "rsvp_id")
    return pairs.groupBy(required_event_number("event_id").alias("event_id")).agg(
        F.max("event_org_id").alias("event_org_id")
    )


def conflicting_event_orgs(rsvps: DataFrame, rsvp_orgs: DataFrame) -> DataFrame:
    """Events whose pairs name two or more organisations.

    Pair counts are computed from per-side counts (``n_a * n_b`` per reply id
    and organisation), so repeated rows never materialise as pairs.
    """
    side_a = (
        rsvps.where(F.col("event_id").isNotNull())
        .groupBy("rsvp_id", "event_id")
        .agg(F.count(F.lit(1)).alias("n_a"))
    )
    side_b = (
        rsvp_orgs.where(F.col("event_org_id").isNotNull())
        .groupBy("rsvp_id", "event_org_id")
        .agg(F.count(F.lit(1)).alias("n_b"))
    )
    per_org = (
        side_a.join(side_b, "rsvp_id")
        .groupBy(required_event_number("event_id").alias("event_id"), "event_org_id")
        .agg(F.sum(F.col("n_a") * F.col("n_b")).alias("pairs"))
    )
    per_event = per_org.groupBy("event_id").agg(
        F.array_sort(F.collect_list("event_org_id")).alias("orgs"),
        F.sum("pairs").cast("long").alias("pairs"),
        F.max("event_org_id").alias("chosen"),
    )
    return per_event.where(F.size("orgs") >= 2)


def org_event_summary(rsvps: DataFrame, rsvp_orgs: DataFrame) -> DataFrame:
    """Per organisation of the lookup: its events, current replies and expected
    attendance over those events."""
    lookup = event_org_lookup(rsvps, rsvp_orgs)
    per_event = headcount_and_replies(latest_reply_state(rsvps)).select("event_id", "replies", "attendees")
    joined = lookup.join(per_event, "event_id", "left")
    return joined.groupBy("event_org_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum("replies"), F.lit(0)).cast("long").alias("replies"),
        F.coalesce(F.sum("attendees"), F.lit(0)).cast("long").alias("attendees"),
    )


def with_event_number(rsvps: DataFrame) -> DataFrame:
    """Add ``event_number`` (blank as 0; anything else not a 32-bit integer fails)."""
    return rsvps.withColumn("event_number", required_event_number("event_id"))


def enrich_replies_with_org(
    rsvps: DataFrame, lookup: DataFrame, *, max_broadcast_rows: int | None = None
) -> DataFrame:
    """Every reply row with its event number and the event's organisation.

    The lookup is materialised once and broadcast when its row count is within
    bounds, so the skewed reply side is never shuffled for this join.
    """
    records = with_event_number(rsvps).select(
        "rsvp_id", "event_id", "event_number", "batch_id", "member_id", "response", "mtime"
    )
    table = materialise(lookup.withColumnRenamed("event_id", "event_number"))
    kwargs = {} if max_broadcast_rows is None else {"max_broadcast_rows": max_broadcast_rows}
    return attach_lookup(records, table, "event_number", materialised=True, **kwargs).select(
        "rsvp_id", "event_id", "event_number", "batch_id", "member_id", "response", "mtime",
        "event_org_id",
    )
