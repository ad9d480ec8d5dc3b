"""Corrected record files: what a batch left in the archive is replaced, not added to.

The corrected files are compared with the archive by batch and archive key.  Only groups
of records that differ are replaced, and only the archive folders of their keys are
rewritten.  The new content of these folders is first written to a work folder.  From
there the folders are replaced, which can be done again at any time, and then the ledger
takes the differences in one change, which it accepts once.  So a stopped correction is
completed by the same call, and one that finds no difference changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.events import lenient_event_number
from recordflow.operators.lookup_join import attach_lookup, materialise
from recordflow.plans import ledger as lg
from recordflow.plans.batch_files import locate_files, read_lines
from recordflow.plans.lookup import event_org_lookup
from recordflow.plans.migration import ARCHIVED_SCHEMA, DEFAULT_BUCKETS, key_bucket, keyed_records, org_table
from recordflow.session import new_run_dir, path_exists, write_note
from recordflow.sources.archive import read_archive, replace_folders
from recordflow.sources.ledger_versions import change_ledger, read_ledger
from recordflow.sources.tables import SCHEMAS

_GROUP = ["batch_id", "archive_key"]


def read_run_archive(spark: SparkSession, archive: str) -> DataFrame:
    """All records that a migration run archived, with the ``bucket`` that names their folder."""
    return read_archive(spark, archive, T.StructType([*ARCHIVED_SCHEMA, T.StructField("bucket", T.IntegerType())]))


def _corrected_records(spark: SparkSession, entries: DataFrame, store: str | None) -> tuple[DataFrame, DataFrame]:
    """The batches whose files are whole and have sound event ids, and their records."""
    places = locate_files(entries, store)
    lines, whole = read_lines(spark, places, "data_path", f"{new_run_dir(spark, 'corrections')}/lines")
    readable = materialise(places.join(whole, "data_path", "left_semi").select("data_path", F.col("process_id").alias("batch_id")))
    records = attach_lookup(lines.drop("batch_id"), readable, "data_path", how="inner", materialised=True)
    records = keyed_records(records.select(*SCHEMAS["rsvps"].names), lenient_event_number)
    sound = materialise(readable.select("batch_id").join(records.where("event_number is null"), "batch_id", "left_anti"))
    return sound, attach_lookup(records, sound, "batch_id", how="left_semi", materialised=True)


def _groups(records: DataFrame, side: str) -> DataFrame:
    """Number and digest of the records of each batch and key, in columns named for ``side``."""
    names = SCHEMAS["rsvps"].names
    # a hash passes over NULLs, so it is also told where they are
    digest = F.xxhash64(*names, *[F.col(name).isNull() for name in names]).cast("decimal(20,0)")
    return records.groupBy(*_GROUP).agg(F.count("*").alias(side), F.sum(digest).alias(f"{side}_digest"))


def _prepare(
    spark: SparkSession, entries: DataFrame, archive: str, rsvp_orgs: DataFrame, work_dir: str, store: str | None, buckets: int
) -> None:
    """Write the groups that differ, and before them all that their archive folders shall hold."""
    sound, records = _corrected_records(spark, entries, store)
    archived = read_run_archive(spark, archive)
    before = _groups(attach_lookup(archived, sound, "batch_id", how="left_semi", materialised=True), "before")
    pairs = before.join(_groups(records, "records"), _GROUP, "full").where("not before_digest <=> records_digest or not before <=> records")
    changed = materialise(pairs.select(*_GROUP, *[F.coalesce(side, F.lit(0)).alias(side) for side in ("before", "records")]))
    added = materialise(attach_lookup(records, changed.select(*_GROUP), _GROUP, how="left_semi", materialised=True))
    folder = key_bucket("archive_key", buckets)
    # at most as many values as the archive has folders; as literals they keep the others from being read
    touched = [row[0] for row in changed.select(folder).distinct().collect()]
    kept = attach_lookup(archived.where(F.col("bucket").isin(touched)), changed.select(*_GROUP), _GROUP, how="left_anti", materialised=True)
    # all records of an event lie in one folder, so its organisation is found from these
    events = materialise(changed.select("archive_key").distinct())
    of_events = attach_lookup(kept, events, "archive_key", how="left_semi", materialised=True)
    pairs = of_events.select("rsvp_id", "event_id").unionByName(added.select("rsvp_id", "event_id"))
    with_org = attach_lookup(added, org_table(event_org_lookup(pairs, rsvp_orgs)), "event_number", materialised=True)
    kept.unionByName(with_org.withColumn("bucket", folder)).write.mode("overwrite").parquet(f"{work_dir}/content")
    changed.withColumn("bucket", folder).write.mode("overwrite").parquet(f"{work_dir}/changed")


def migrate_corrected_batches(
    spark: SparkSession,
    ledger_dir: str,
    archive: str,
    batches: DataFrame,
    rsvp_orgs: DataFrame,
    work_dir: str,
    *,
    store: str | None = None,
    run: str = "correction",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Replace what ``batches`` (``process_id``) left in ``archive`` and in the ledger by
    what their record files hold now.

    ``archive`` is that of the run which migrated these batches, with its number of
    ``buckets``.  Returns ``(batch_id, archive_key, before, records)``: the groups that
    differed, with their numbers of records.  A batch keeps what it has if its file is
    missing, empty, has a line that does not fit or an event id that is neither blank nor
    a number, and also if the ledger does not have it as COMPLETED.  A file with nothing
    but its header takes all records of its batch away.  Corrected records get the
    organisation that their event now has; records of other batches stay as they are.

    A stopped correction is completed by the same call with the same ``work_dir``; the
    next one needs a new ``work_dir``.  Nothing else may write to the archive meanwhile.
    ``store`` is as in :func:`~recordflow.plans.batch_files.locate_files`.
    """
    # the groups are written last, so they stand for complete content
    if not path_exists(spark, f"{work_dir}/changed/_SUCCESS"):
        migrated = read_ledger(spark, ledger_dir).where(F.col("migrated_status") == lg.COMPLETED)
        entries = attach_lookup(migrated, batches.select("process_id").distinct(), "process_id", how="left_semi")
        _prepare(spark, entries, archive, rsvp_orgs, work_dir, store, buckets)
    changed = spark.read.parquet(f"{work_dir}/changed")
    if not path_exists(spark, f"{work_dir}/_finished"):
        touched = [row["bucket"] for row in changed.select("bucket").distinct().collect()]
        if touched:
            content = spark.read.parquet(f"{work_dir}/content")
            replace_folders(content, archive, "bucket", touched, range_columns=[*_GROUP, "rsvp_id", "mtime"])
            differences = changed.groupBy(F.col("batch_id").alias("process_id")).agg(
                F.sum(F.col("records") - F.col("before")).alias("records"),
                (F.count_if(F.col("records") > 0) - F.count_if(F.col("before") > 0)).alias("keys"),
            )
            correct = lambda ledger: lg.correct_batch_counts(ledger, differences, changes=True)
            change_ledger(spark, ledger_dir, correct, run, micro_batch=(work_dir, 0))
        write_note(spark, f"{work_dir}/_finished", {})
    return changed.drop("bucket")


def archived_groups(spark: SparkSession, archive: str, ledger_dir: str) -> DataFrame:
    """Records by batch and archive key as they stand in the archive, beside the batch's counts in the ledger."""
    counts = read_ledger(spark, ledger_dir).select(F.col("process_id").alias("batch_id"), "migrated_count", "keys_count")
    return read_run_archive(spark, archive).groupBy(*_GROUP).agg(F.count("*").alias("records")).join(counts, "batch_id")
