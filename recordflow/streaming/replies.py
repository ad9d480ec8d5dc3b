"""Structured Streaming versions of the reply jobs.

Replies arrive as files in roughly ``received_at`` order, up to ten days after
the member replied, and none may be dropped as late.

The archive holds every reply once, so its day folders can be read by any job.  Spark
keeps the copies of each reply as state: one that comes again adds nothing, and one that
was received before the archived copy takes its place.

For hourly counts and reply states no state is kept.  Each micro-batch is reduced to one
copy per ``(rsvp_id, mtime)`` and written to a folder of its own, which is replaced if the
micro-batch is replayed after a failure.  Readers reduce the folders again by the same
rule, which picks the same copy in whatever order copies arrive.  Attendance, which is
asked for often, is kept current instead: see :mod:`recordflow.streaming.event_totals`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from recordflow.functions.text import normalise_response
from recordflow.functions.timekeys import utc_day
from recordflow.operators.lookup_join import attach_lookup, materialise
from recordflow.plans import ledger as lg
from recordflow.plans.replies import (
    distinct_replies,
    first_copy_order,
    hourly_replies_per_event,
    latest_reply_state,
)
from recordflow.session import delete_own_folder, path_exists
from recordflow.sources.archive import read_archive, write_archive
from recordflow.sources.ledger_versions import change_ledger
from recordflow.sources.tables import SCHEMAS

COPY_COLUMNS = ("rsvp_id", "mtime", "event_id", "batch_id", "member_id", "response", "guests", "received_at")
COPY_SCHEMA = T.StructType([SCHEMAS["rsvps"][c] for c in COPY_COLUMNS])
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # a micro-batch saves what it changed, not the whole state
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def reply_stream(spark: SparkSession, source: str, *, files_per_trigger: int = 8) -> DataFrame:
    """Reply files under ``source`` as a stream, read with the declared schema."""
    return (
        spark.readStream.schema(SCHEMAS["rsvps"])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source)
    )


def start_stream(writer: DataStreamWriter, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def start_keeping_replies(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Start a query whose state has every reply: on the executors' disks, since it outgrows their memory.

    Settings of the session go first, and a checkpoint keeps the kind of store that it began with.
    """
    unset = {name: value for name, value in _STATE_ON_DISK.items() if spark.conf.get(name, None) is None}
    for name, value in unset.items():
        spark.conf.set(name, value)
    try:
        return start_stream(writer, checkpoint, trigger)
    finally:
        # the query has its own copy of the settings
        for name in unset:
            spark.conf.unset(name)


# --- archive -----------------------------------------------------------------------

ARCHIVE_SCHEMA = T.StructType(
    COPY_SCHEMA.fields + [T.StructField("day", T.DateType()), T.StructField("batch", T.LongType())]
)
_REPLY = ["rsvp_id", "mtime"]


def _first_copies(replies: DataFrame, keep_days: int | None) -> DataFrame:
    """Copies that a micro-batch adds to the archive, or puts (``replaces``) in place of archived ones."""
    if keep_days is not None:
        replies = replies.withWatermark("mtime", f"{keep_days} days")
    # all rows of a micro-batch have the same time, also when it is replayed
    arrived = replies.withColumn("arrived", F.current_timestamp())
    # copies of one reply are few, so the set is small
    seen = F.collect_set(F.struct(first_copy_order().alias("copy"), "arrived")).alias("seen")
    kept = arrived.groupBy(*_REPLY).agg(seen).withColumn("now", F.current_timestamp())
    first = lambda some: F.array_max(F.transform(some, lambda one: one["copy"]))
    earlier = F.filter("seen", lambda one: one["arrived"] != F.col("now"))
    states = kept.select(*_REPLY, first(F.col("seen")).alias("copy"), first(earlier).alias("archived")).where("not copy <=> archived")
    return states.select(*_REPLY, *[f"copy.{c}" for c in COPY_COLUMNS[2:]], F.col("archived").isNotNull().alias("replaces"))


def _write_folders(rows: DataFrame, archive: str) -> None:
    # ranges of equal size: nearly all of a live micro-batch has the same day
    write_archive(rows, archive, ["day", "batch"], replace_folders=True, range_columns=["mtime", "rsvp_id"])


def _read_folders(spark: SparkSession, archive: str) -> DataFrame:
    return read_archive(spark, archive, ARCHIVE_SCHEMA)


def _replace_copies(copies: DataFrame, archive: str, content: str) -> None:
    """Put ``copies`` in place of those archived for the same replies.

    Only the folders that hold these are rewritten, from ``content``, where a replayed
    micro-batch finds them whole if it was stopped meanwhile.
    """
    spark = copies.sparkSession
    if not path_exists(spark, f"{content}/_SUCCESS"):
        # as literals the days keep other folders from being read
        days = [row["day"] for row in copies.select("day").distinct().collect()]
        archived = _read_folders(spark, archive).where(F.col("day").isin(days))
        replaced = materialise(copies.select(*_REPLY))
        places = materialise(attach_lookup(archived.select(*_REPLY, "day", "batch"), replaced, _REPLY, how="left_semi", materialised=True))
        rewritten = attach_lookup(archived, places.select("day", "batch").distinct(), ["day", "batch"], how="left_semi")
        others = attach_lookup(rewritten, replaced, _REPLY, how="left_anti", materialised=True)
        others.unionByName(copies.drop("day").join(places, _REPLY)).write.mode("overwrite").parquet(content)
    _write_folders(spark.read.parquet(content), archive)


def archive_reply_stream(
    replies: DataFrame, archive: str, checkpoint: str, *, trigger: dict | None = None, keep_days: int | None = None
) -> StreamingQuery:
    """Archive each reply once, as bzip2 JSON lines in folders by UTC day of ``mtime``.

    A micro-batch writes ``archive/day=<d>/batch=<id>/``; a replayed one replaces only its
    own folders.  The copy received first is archived.  In the rare case that it arrives
    after another one, the folder of that one is rewritten.

    Copies are remembered for good, so no reply is lost or repeated however late it comes.
    ``keep_days`` bounds this state: replies whose ``mtime`` lies more days than that before
    the newest one are then dropped.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, work = batch.sparkSession, f"{archive}/_unfinished/{batch_id}"
        resumed = path_exists(spark, f"{work}/content")
        batch.withColumn("day", utc_day("mtime")).write.mode("overwrite").parquet(f"{work}/copies")
        copies = spark.read.parquet(f"{work}/copies")
        _write_folders(copies.where("not replaces").drop("replaces").withColumn("batch", F.lit(batch_id).cast("long")), archive)
        earlier = copies.where("replaces").drop("replaces")
        if not earlier.isEmpty():
            _replace_copies(earlier, archive, f"{work}/content")
        # what a stopped run left stays
        delete_own_folder(spark, f"{work}/copies" if resumed else work)

    writer = _first_copies(replies, keep_days).writeStream.outputMode("update").foreachBatch(write)
    return start_keeping_replies(replies.sparkSession, writer, checkpoint, trigger)


def read_stream_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archived replies with their ``day``."""
    return _read_folders(spark, archive).drop("batch")


# --- per-micro-batch tables ---------------------------------------------------------

def last_copies(rsvps: DataFrame) -> DataFrame:
    """One row per ``(rsvp_id, mtime)``: the copy that decides a reply's current state."""
    order = ("received_at", "_has", "response", "guests", "member_id", "event_id", "batch_id")
    copies = rsvps.withColumn("response", normalise_response("response")).withColumn("_has", F.col("response").isNotNull())
    return copies.groupBy("rsvp_id", "mtime").agg(F.max(F.struct(*order)).alias("_b")).select(
        "rsvp_id", "mtime", *[F.col(f"_b.{c}").alias(c) for c in COPY_COLUMNS[2:]]
    )


#: How the rows of each kind of table are reduced, in a micro-batch as over all of them.
_TABLES = {
    "hourly_counts": distinct_replies,
    "reply_states": last_copies,
}


def _table_stream(replies: DataFrame, table: str, kind: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    reduce = _TABLES[kind]

    def write(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    return start_stream(replies.writeStream.foreachBatch(write), checkpoint, trigger)


def _read_copies(spark: SparkSession, table: str, kind: str) -> DataFrame:
    return _TABLES[kind](spark.read.schema(COPY_SCHEMA).parquet(table))


def hourly_event_counts_stream(
    replies: DataFrame, table: str, checkpoint: str, *, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the distinct replies from which hours are counted; late ones revise their hour."""
    return _table_stream(replies, table, "hourly_counts", checkpoint, trigger)


def read_hourly_event_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current counts per strict event and UTC hour."""
    return hourly_replies_per_event(_read_copies(spark, table, "hourly_counts"))


def latest_state_stream(
    replies: DataFrame, table: str, checkpoint: str, *, trigger: dict | None = None
) -> StreamingQuery:
    """Keep each reply's versions; its state only ever moves to a newer one, whatever the arrival order."""
    return _table_stream(replies, table, "reply_states", checkpoint, trigger)


def read_latest_state(spark: SparkSession, table: str) -> DataFrame:
    """Per reply, its newest version and the number of versions."""
    return latest_reply_state(_read_copies(spark, table, "reply_states"))


# --- ledger counts ------------------------------------------------------------------------

def ledger_counts_stream(
    replies: DataFrame, ledger_dir: str, checkpoint: str, *, trigger: dict | None = None, run: str = "stream"
) -> StreamingQuery:
    """Add each micro-batch's reply rows per batch to the ledger in ``ledger_dir``.

    Batch runs may write the same ledger meanwhile.  The ledger keeps the number of the
    stream's last micro-batch, so a replayed one is not counted again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.groupBy(F.col("batch_id").alias("process_id")).agg(F.count("*").alias("records"))
        add = lambda ledger: lg.add_arrived_records(ledger, arrived, changes=True)
        change_ledger(batch.sparkSession, ledger_dir, add, run, micro_batch=(checkpoint, batch_id))

    return start_stream(replies.select("batch_id").writeStream.foreachBatch(write), checkpoint, trigger)
