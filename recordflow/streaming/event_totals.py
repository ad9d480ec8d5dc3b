"""Live attendance of events and organisations from the reply stream.

Spark keeps the few versions of every reply as state, each with the micro-batch that
brought it.  When an answer changes, what the old one counted is taken back and the new
one is added.  A micro-batch thus gives a few differences for each event, and these are
added to a table of totals with one row per event.  No earlier replies are read again,
and none is too late.

An event's organisation is the greatest that any of its replies is paired with.  It is
kept with the totals, so an event that moves takes all its replies along.

Each micro-batch writes the totals anew, as a version with its own number, from those of
the micro-batch before it.  A replayed one replaces its own version, so nothing is added
twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from recordflow.functions.events import required_event_number, strict_int
from recordflow.functions.text import normalise_response
from recordflow.plans.lookup import org_per_reply
from recordflow.session import delete_own_folder, list_folder, path_exists
from recordflow.streaming.replies import start_keeping_replies

COUNTS = ("yes_replies", "no_replies", "guests", "replies")
CHANGE = T.StructType([
    T.StructField("event_id", T.StringType()), *[T.StructField(name, T.LongType()) for name in COUNTS], T.StructField("event_org_id", T.StringType())
])
#: The version of a reply that counts is the greatest by these.
_ORDER = ("mtime", "received_at", "response", "guests", "member_id", "event_id")


def _counted(version: Column, sign: int) -> Column:
    """What a version of a reply adds to its event, or takes back."""
    said = lambda answer: F.coalesce(version["response"] == answer, F.lit(False))
    counts = (
        F.when(said("yes"), sign).otherwise(0), F.when(said("no"), sign).otherwise(0),
        F.when(said("yes"), sign * F.coalesce(version["guests"], F.lit(0))).otherwise(0), F.lit(sign),
    )
    return F.struct(
        version["event_id"].alias("event_id"), *[count.cast("long").alias(name) for name, count in zip(COUNTS, counts, strict=True)],
        F.lit(None).cast("string").alias("event_org_id"),
    )


def _changes(replies: DataFrame) -> DataFrame:
    """Differences that each micro-batch makes for events, and the organisations that it pairs with them."""
    # all rows of a micro-batch have the same time, also when it is replayed
    arrived = replies.withColumns({"response": normalise_response("response"), "arrived": F.current_timestamp()})
    # copies and versions of one reply are few, so the set is small
    seen = F.collect_set(F.struct(F.struct(*_ORDER).alias("version"), "event_org_id", "arrived")).alias("seen")
    kept = arrived.groupBy("rsvp_id").agg(seen)
    is_new = lambda one: one["arrived"] == F.col("now")
    versions = lambda some: F.array_max(F.transform(some, lambda one: one["version"]))
    states = kept.select("seen", F.current_timestamp().alias("now")).select(
        versions(F.col("seen")).alias("newest"), versions(F.filter("seen", lambda one: ~is_new(one))).alias("before"),
        F.filter("seen", lambda one: is_new(one) & one["event_org_id"].isNotNull() & one["version"]["event_id"].isNotNull()).alias("paired"),
    )
    none = F.array().cast(T.ArrayType(CHANGE))
    taken_back = F.when(F.col("before").isNotNull(), F.array(_counted(F.col("before"), -1))).otherwise(none)
    changed = F.when(F.col("newest").eqNullSafe(F.col("before")), none).otherwise(F.concat(F.array(_counted(F.col("newest"), 1)), taken_back))
    zero = [F.lit(0).cast("long").alias(name) for name in COUNTS]
    pairs = F.transform("paired", lambda one: F.struct(one["version"]["event_id"].alias("event_id"), *zero, one["event_org_id"].alias("event_org_id")))
    return states.select(F.explode(F.concat(changed, pairs)).alias("change")).select("change.*")


def _add(totals: DataFrame | None, changes: DataFrame) -> DataFrame:
    # in one pass, since each further one would go through the state again
    number = F.when(F.col("event_org_id").isNotNull(), required_event_number("event_id")).otherwise(strict_int("event_id"))
    rows = changes.withColumn("event_id", number).where("event_id is not null")
    if totals is not None:
        rows = totals.unionByName(rows)
    return rows.groupBy("event_id").agg(*[F.sum(name).alias(name) for name in COUNTS], F.max("event_org_id").alias("event_org_id"))


def _by_organisation(totals: DataFrame) -> DataFrame:
    return totals.where("event_org_id is not null").groupBy("event_org_id").agg(
        F.count("*").alias("events"), F.sum("replies").alias("replies"), F.sum(F.col("yes_replies") + F.col("guests")).alias("attendees")
    )


def event_totals_stream(
    replies: DataFrame, table: str, checkpoint: str, *, rsvp_orgs: DataFrame | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the totals of all events in ``table`` current, and with ``rsvp_orgs`` those of organisations."""
    written: list[int] = []
    if rsvp_orgs is None:
        paired = replies.withColumn("event_org_id", F.lit(None).cast("string"))
    else:
        paired = replies.join(org_per_reply(rsvp_orgs), "rsvp_id", "left")

    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        before = spark.read.parquet(f"{table}/events/version={number - 1}") if number else None
        _add(before, batch).write.mode("overwrite").parquet(f"{table}/events/version={number}")
        totals = spark.read.parquet(f"{table}/events/version={number}")
        _by_organisation(totals).write.mode("overwrite").parquet(f"{table}/organisations/version={number}")
        written.append(number)
        if len(written) > 2:
            old = written.pop(0)
            for part in ("events", "organisations"):
                delete_own_folder(spark, f"{table}/{part}/version={old}")

    writer = _changes(paired).writeStream.outputMode("update").foreachBatch(write)
    return start_keeping_replies(replies.sparkSession, writer, checkpoint, trigger)


def _newest(spark: SparkSession, folder: str) -> DataFrame:
    numbers = sorted((int(name.removeprefix("version=")) for name in list_folder(spark, folder)), reverse=True)
    complete = (number for number in numbers if path_exists(spark, f"{folder}/version={number}/_SUCCESS"))
    return spark.read.parquet(f"{folder}/version={next(complete)}")


def read_event_headcount(spark: SparkSession, table: str) -> DataFrame:
    """Current attendance per event, as the batch job of the same name gives it."""
    return _newest(spark, f"{table}/events").where("replies > 0").select(
        "event_id", "yes_replies", "no_replies", "guests", (F.col("yes_replies") + F.col("guests")).alias("attendees")
    )


def read_org_event_summary(spark: SparkSession, table: str) -> DataFrame:
    """Current events, replies and expected attendance per organisation."""
    return _newest(spark, f"{table}/organisations")
