"""Migration of reply batches from their own files.

A ledger entry names three text files: the batch's records, and two that pair replies
with events and with organisations.  Batches of one day share the latter two.  All
claimed batches are read together, by a few jobs, and every line knows its file.  So a
missing file, a line that does not fit or a bad event id fails only the batches that
name that file; they go back to PENDING.

The lines are parsed once and kept as a table in the run's folder, from which the
checks, the counts, the lookup and the archive are made.  The file names go through the
Spark driver, as for any read by path.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.events import lenient_event_number
from recordflow.operators.lookup_join import attach_lookup, materialise
from recordflow.plans import ledger as lg
from recordflow.plans.batch_runs import batch_statistics, claim_batches, finish_batches
from recordflow.plans.migration import archive_run, count_groups
from recordflow.session import list_folder, new_run_dir
from recordflow.sources.delimited import CORRUPT, FILE, parse_files
from recordflow.sources.tables import SCHEMAS

_FILES = {"data_path": "rsvps", "event_lookup_path": "rsvps", "org_lookup_path": "rsvp_orgs"}
_COLUMNS = {
    "data_path": SCHEMAS["rsvps"].names, "event_lookup_path": ["rsvp_id", "event_id"], "org_lookup_path": ["rsvp_id", "event_org_id"]
}


def _existing(spark: SparkSession, files: Iterable[str]) -> list[str]:
    """Those of ``files`` that exist and have a header, found by listing each of their folders once."""
    files = sorted(set(files))
    names = {folder: set(list_folder(spark, folder, least_bytes=1)) for folder in {file.rpartition("/")[0] for file in files}}
    return [file for file in files if file.rpartition("/")[2] in names[file.rpartition("/")[0]]]


def _same_form(path: str | F.Column) -> F.Column:
    """Paths as Spark reports and as ledgers name them, without scheme of local files and repeated slashes."""
    return F.regexp_replace(F.regexp_replace(path, r"^file:", ""), r"(?<!:)/+", "/")


def read_lines(spark: SparkSession, batches: DataFrame, column: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """All lines of the files in ``column``, and the files of which every line was read and fits."""
    named = [row[0] for row in batches.select(column).distinct().collect()]
    files, declared = _existing(spark, named), SCHEMAS[_FILES[column]]
    schema = T.StructType([declared[name] for name in _COLUMNS[column]])
    parse_files(spark, files, schema).withColumn(column, _same_form(F.col(FILE))).write.parquet(f"{folder}/{column}")
    lines = spark.read.parquet(f"{folder}/{column}")
    present = spark.createDataFrame([(file,) for file in files], f"{column} string").select(_same_form(column).alias(column))
    return lines, present.join(lines.where(F.col(CORRUPT).isNotNull()), column, "left_anti")


def locate_files(batches: DataFrame, store: str | None = None) -> DataFrame:
    """The paths of the three files of each ledger entry.

    ``store`` is a folder that stands for the object store named by the ledger, with a
    sub-folder for each bucket.
    """
    places = lg.resolve_batch_locations(batches)
    if store is not None:
        places = places.withColumns({c: F.regexp_replace(c, "^s3a://", f"{store}/") for c in _FILES})
    return materialise(places.withColumns({c: _same_form(c) for c in _FILES}))


def _orgs_by_event(events: DataFrame, orgs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The organisation of each event for each of ``pairs``, which number the pairs of lookup
    files as ``lookup``; the event number is NULL where the id is none.  The greatest of
    several organisations counts."""
    best = orgs.where("event_org_id is not null").groupBy("org_lookup_path", "rsvp_id").agg(F.max("event_org_id").alias("event_org_id"))
    named = attach_lookup(
        events.where("event_id is not null").select("event_lookup_path", "rsvp_id", "event_id"), pairs, "event_lookup_path", how="inner", materialised=True
    )
    return named.join(best, ["org_lookup_path", "rsvp_id"]).groupBy("lookup", lenient_event_number("event_id").alias("event_number")).agg(
        F.max("event_org_id").alias("event_org_id")
    )


def _migrate(spark: SparkSession, batches: DataFrame, archive_path: str) -> tuple[DataFrame, DataFrame]:
    """Archive all sound batches; returns their totals and their groups of records."""
    folder = f"{new_run_dir(spark, 'batch-files')}/lines"
    lines, sound = {}, batches
    for column in _FILES:
        lines[column], whole = read_lines(spark, batches, column, folder)
        sound = sound.join(whole, column, "left_semi")
    sound = materialise(sound)
    files = ["event_lookup_path", "org_lookup_path"]
    pairs = materialise(sound.select(*files).distinct().withColumn("lookup", F.monotonically_increasing_id()))
    lookup = materialise(_orgs_by_event(lines["event_lookup_path"], lines["org_lookup_path"], pairs))
    sound = sound.join(pairs, files).join(lookup.where("event_number is null"), "lookup", "left_anti")
    batch_of_file = materialise(sound.select("data_path", F.col("process_id").alias("batch_id"), "lookup"))
    records = attach_lookup(
        lines["data_path"].drop("batch_id", CORRUPT, FILE), batch_of_file.drop("lookup"), "data_path", how="inner", materialised=True
    )
    groups = count_groups(records, lenient_event_number)
    totals = batch_of_file.select("batch_id").join(batch_statistics(groups), "batch_id", "left").na.fill(0)
    passed = materialise(totals.where("invalid = 0"))
    # lookup files name the events of all batches of a day, so only those that a batch has are paired with it
    numbered = groups.join(passed.select("batch_id"), "batch_id", "left_semi").join(batch_of_file.select("batch_id", "lookup"), "batch_id")
    groups = materialise(numbered.join(lookup, ["lookup", "event_number"], "left").drop("lookup"))
    orgs = groups.select("batch_id", "event_number", "event_org_id")
    with_org = lambda rows: attach_lookup(rows, orgs, ["batch_id", "event_number"], materialised=True)
    migrated = records.join(passed.select("batch_id"), "batch_id", "left_semi").select(*SCHEMAS["rsvps"].names)
    archive_run(migrated, groups, archive_path, transforms=[with_org], event_number=lenient_event_number)
    return passed, groups


def migrate_batch_files(
    spark: SparkSession, ledger_dir: str, archive_path: str, *, store: str | None = None, run: str = "batch files"
) -> DataFrame:
    """Claim all claimable batches and migrate each from its own files.

    Returns ``(batch_id, archive_key, event_id, event_org_id, records)`` for each batch
    and event number.  ``store`` is as in :func:`locate_files`.
    """
    claimed = claim_batches(spark, ledger_dir, run)
    try:
        passed, groups = _migrate(spark, locate_files(claimed, store), archive_path)
    except Exception:
        finish_batches(spark, ledger_dir, run, claimed, None)
        raise
    finish_batches(spark, ledger_dir, run, claimed, passed)
    return groups.select("batch_id", "archive_key", F.col("event_number").alias("event_id"), "event_org_id", "records")
