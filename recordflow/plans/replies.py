"""Reply analytics over the merged reply records.

A reply (``rsvp_id``) can arrive several times: resent copies share its reply
time (``mtime``), changed replies carry a later one.  Two views resolve that:

* :func:`distinct_replies`: one row per ``(rsvp_id, mtime)``, the earliest
  received copy.
* :func:`latest_reply_state`: one row per ``rsvp_id``, its newest version.

Both are a single ``groupBy`` with ``max`` over an ordering struct: a native
aggregate with partial aggregation before the shuffle, no window sort and no
per-key list.  Descending-preference fields (the earliest receipt) are turned
into ascending ones by negating their epoch microseconds.

Event ids are text; analytics use the strict 32-bit event number and leave out
blank or malformed ids.  Every aggregate keyed by event runs partial
aggregation first, so the one event holding a tenth of all replies costs one
partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.events import event_verdict, lenient_event_number, strict_int
from recordflow.functions.text import normalise_response
from recordflow.functions.timekeys import compact_stamp, folder_path, iso_instant, utc_hour

_MICROS_PER_SECOND = 1_000_000


def _neg_micros(ts: str) -> Column:
    return -F.unix_micros(F.col(ts))


def first_copy_order() -> Column:
    """A copy of a reply as a struct, of which the greatest is the copy that :func:`distinct_replies` keeps."""
    resp = normalise_response("response")
    return F.struct(
        _neg_micros("received_at").alias("_r"), resp.isNotNull().alias("_has"), resp.alias("response"),
        "guests", "member_id", "event_id", "batch_id", "received_at",
    )


def distinct_replies(rsvps: DataFrame) -> DataFrame:
    """One row per ``(rsvp_id, mtime)``: the copy received first.

    Ties on ``received_at`` prefer a non-NULL response, then the greater
    response, guests, member_id, event_id and batch_id (NULL lowest).  The
    response is returned trimmed and lower-cased.
    """
    return rsvps.groupBy("rsvp_id", "mtime").agg(F.max(first_copy_order()).alias("b")).select(
        "rsvp_id", "mtime", "b.event_id", "b.batch_id", "b.member_id", "b.response",
        "b.guests", "b.received_at",
    )


def latest_reply_state(rsvps: DataFrame) -> DataFrame:
    """One row per ``rsvp_id``: its newest version (greatest ``mtime``, then
    ``received_at``; then non-NULL, greater response, guests, member_id,
    event_id), plus ``versions``, its number of distinct reply times."""
    resp = normalise_response("response")
    best = F.max(
        F.struct(
            F.col("mtime"),
            F.col("received_at"),
            resp.isNotNull().alias("_has"),
            resp.alias("response"),
            F.col("guests"),
            F.col("member_id"),
            F.col("event_id"),
        )
    ).alias("b")
    # the distinct reply times of one reply are few, so a per-key set is bounded
    versions = F.size(F.collect_set("mtime")).cast("long").alias("versions")
    return rsvps.groupBy("rsvp_id").agg(best, versions).select(
        "rsvp_id", "b.event_id", "b.member_id", "b.response", "b.guests", "b.mtime", "versions"
    )


def late_replies(rsvps: DataFrame, hours: int = 12) -> DataFrame:
    """Rows received more than ``hours`` after the member replied, with the delay
    in whole minutes (rounded down)."""
    delay = F.unix_micros("received_at") - F.unix_micros("mtime")
    return rsvps.where(delay > F.lit(hours * 3600 * _MICROS_PER_SECOND)).select(
        "rsvp_id", "batch_id", "mtime", "received_at",
        F.floor(delay / F.lit(60 * _MICROS_PER_SECOND)).cast("long").alias("delay_minutes"),
    )


def _counts_by_response(resp: Column) -> list[Column]:
    return [
        F.count(F.when(resp == "yes", 1)).alias("yes_replies"),
        F.count(F.when(resp == "no", 1)).alias("no_replies"),
        F.sum(F.when(resp == "yes", F.coalesce(F.col("guests"), F.lit(0)))).alias("_guests"),
    ]


def event_headcount(states: DataFrame) -> DataFrame:
    """Expected attendance per strict event number from current reply states."""
    return headcount_and_replies(states).drop("replies")


def headcount_and_replies(states: DataFrame) -> DataFrame:
    """:func:`event_headcount` with the number of all current ``replies``."""
    per_event = (
        states.withColumn("_event", strict_int("event_id"))
        .where(F.col("_event").isNotNull())
        .groupBy(F.col("_event").alias("event_id"))
        .agg(*_counts_by_response(F.col("response")), F.count(F.lit(1)).alias("replies"))
    )
    guests = F.coalesce(F.col("_guests"), F.lit(0)).cast("long")
    return per_event.select(
        "event_id", "yes_replies", "no_replies", guests.alias("guests"),
        (F.col("yes_replies") + guests).alias("attendees"), "replies",
    )


def hourly_replies_per_event(distinct: DataFrame) -> DataFrame:
    """Replies per strict event number and UTC hour of reply (from ``mtime``)."""
    return (
        distinct.withColumn("_event", strict_int("event_id"))
        .where(F.col("_event").isNotNull())
        .groupBy(F.col("_event").alias("event_id"), utc_hour("mtime").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("replies"),
            F.count(F.when(F.col("response") == "yes", 1)).alias("yes"),
            F.count(F.when(F.col("response") == "no", 1)).alias("no"),
        )
    )


def response_changes(rsvps: DataFrame) -> DataFrame:
    """Replies whose normalised answer took two or more values over time.

    One aggregation per ``rsvp_id``: the first answer is the earliest-received
    copy of the earliest version, the last answer that of the current state.
    """
    resp = normalise_response("response")
    first = F.max(
        F.struct(
            _neg_micros("mtime").alias("_m"),
            _neg_micros("received_at").alias("_r"),
            resp.isNotNull().alias("_has"),
            resp.alias("response"),
            F.col("guests"), F.col("member_id"), F.col("event_id"), F.col("batch_id"),
        )
    )
    last = F.max(
        F.struct(
            F.col("mtime"), F.col("received_at"), resp.isNotNull().alias("_has"),
            resp.alias("response"), F.col("guests"), F.col("member_id"), F.col("event_id"),
        )
    )
    agg = rsvps.groupBy("rsvp_id").agg(
        F.size(F.collect_set(resp)).alias("_answers"),
        first["response"].alias("first_response"),
        last["response"].alias("last_response"),
        F.size(F.collect_set("mtime")).cast("long").alias("versions"),
        F.min("mtime").alias("first_time"),
        F.max("mtime").alias("last_time"),
    )
    return agg.where(F.col("_answers") >= 2).drop("_answers")


def member_activity(states: DataFrame) -> DataFrame:
    """Per member: current replies, distinct strict events and share of yes answers."""
    resp = F.col("response")
    agg = (
        states.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("replies"),
            F.size(F.collect_set(strict_int("event_id"))).cast("long").alias("events"),
            F.count(F.when(resp == "yes", 1)).alias("_yes"),
            F.count(F.when(resp.isin("yes", "no"), 1)).alias("_answered"),
        )
    )
    share = F.when(F.col("_answered") > 0, F.col("_yes") / F.col("_answered"))
    return agg.select("member_id", "replies", "events", share.cast("double").alias("yes_share"))


def batch_reconciliation(batches: DataFrame, rsvps: DataFrame) -> DataFrame:
    """Each batch's ledger count beside the reply rows that carry its id.

    Distinct replies per batch are counted in two aggregation steps (per batch
    and reply version, then per batch), so a huge batch never gathers a set.
    """
    per_version = rsvps.groupBy("batch_id", "rsvp_id", "mtime").agg(F.count(F.lit(1)).alias("n"))
    per_batch = per_version.groupBy("batch_id").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_replies")
    )
    ledger = batches.select("process_id", "migrated_status", F.col("migrated_count").alias("ledger_count"))
    joined = ledger.join(per_batch, ledger.process_id == per_batch.batch_id, "full")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    return joined.select(
        F.coalesce(F.col("process_id"), F.col("batch_id")).alias("process_id"),
        "migrated_status",
        "ledger_count",
        rows.alias("rows"),
        F.coalesce(F.col("distinct_replies"), F.lit(0)).cast("long").alias("distinct_replies"),
        (F.col("ledger_count") == rows).alias("matches"),
    )


def batch_status_summary(batches: DataFrame) -> DataFrame:
    """Batches and migrated records per stored (verified, migrated) status pair."""
    return batches.groupBy("verified_status", "migrated_status").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum(F.coalesce(F.col("migrated_count"), F.lit(0))).cast("long").alias("migrated_records"),
        F.min("created_at").alias("oldest"),
    )


def replies_without_org(rsvps: DataFrame, rsvp_orgs: DataFrame) -> DataFrame:
    """Reply ids the organisation export does not cover with a usable organisation."""
    covered = rsvp_orgs.where(
        F.col("event_org_id").isNotNull() & (F.col("event_org_id") != "")
    ).select("rsvp_id")
    per_reply = rsvps.groupBy("rsvp_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("batch_id").alias("batch_id")
    )
    return per_reply.join(covered, "rsvp_id", "left_anti")


def approx_distinct_members_per_event(rsvps: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Rows and estimated distinct members per strict event number.

    A theta sketch per event: exact while an event has fewer distinct members
    than the sketch's nominal size (2**lg_nom_entries), and about 1% relative
    error beyond.  Sketches merge across tasks, so the hot event costs one
    small sketch per task.
    """
    return (
        rsvps.withColumn("_event", strict_int("event_id"))
        .where(F.col("_event").isNotNull())
        .groupBy(F.col("_event").alias("event_id"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.theta_sketch_estimate(F.theta_sketch_agg("member_id", lg_nom_entries))
            .cast("long")
            .alias("members"),
        )
    )


def approx_reply_delay_quantiles(rsvps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per batch: exact row count and approximate median and 95th percentile of
    the landing delay in seconds (rank error about 1/accuracy of n)."""
    delay = (F.unix_micros("received_at") - F.unix_micros("mtime")) / F.lit(float(_MICROS_PER_SECOND))
    q = F.percentile_approx(delay, [0.5, 0.95], accuracy)
    return (
        rsvps.groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("batch_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def reply_time_keys(rsvps: DataFrame) -> DataFrame:
    """UTC archive keys of each reply row: ISO instant, folder path, compact stamp."""
    return rsvps.select(
        "rsvp_id", "mtime",
        iso_instant("mtime").alias("iso"),
        folder_path("mtime").alias("path"),
        compact_stamp("mtime").alias("stamp"),
    )


def parse_event_ids(rsvps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Verdict per distinct event id text, and the reply rows with invalid ids.

    Returns ``(summary, quarantine)``: the summary has one row per distinct
    text (NULL included) with its event number, verdict and row count; the
    quarantine holds the rows whose id is neither blank nor a strict 32-bit
    integer, untouched.
    """
    summary = rsvps.groupBy("event_id").agg(F.count(F.lit(1)).alias("rows")).select(
        "event_id",
        lenient_event_number("event_id").cast("int").alias("event_number"),
        event_verdict("event_id").alias("verdict"),
        "rows",
    )
    quarantine = rsvps.where(event_verdict("event_id") == "invalid")
    return summary, quarantine
