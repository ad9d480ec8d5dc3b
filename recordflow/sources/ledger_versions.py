"""The batch ledger as a folder of versions, shared by everything that writes it.

``version=<n>`` holds the whole ledger as one change left it.  Entries that the change
wrote stand in a sub-folder of their own, so the history of all writes is read from
these alone.  A version is first written beside the others and then renamed, which is
atomic on HDFS and fails if another writer has taken the number.  That writer's version
is then read, and the change made again on top of it.  What a stopped writer leaves is
never seen.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from recordflow.session import list_folder, read_note, rename_to_new, write_note
from recordflow.sources.tables import SCHEMAS

COLUMNS = SCHEMAS["batches"].names
_STORED = T.StructType(SCHEMAS["batches"].fields + [
    T.StructField("added", T.LongType()), T.StructField("run", T.StringType()), T.StructField("written", T.BooleanType()),
    T.StructField("version", T.LongType()),
])
_MICRO_BATCHES = "_micro_batches"


def newest_version(spark: SparkSession, ledger_dir: str) -> int | None:
    versions = [int(name.removeprefix("version=")) for name in list_folder(spark, ledger_dir) if name.startswith("version=")]
    return max(versions, default=None)


def _write(spark: SparkSession, ledger: DataFrame, ledger_dir: str, version: int, run: str, streams: dict[str, int]) -> bool:
    """Write a version; False if another writer was first."""
    attempt = f"{ledger_dir}/_attempts/{uuid.uuid4().hex}"
    ledger.select(*COLUMNS, "added", F.lit(run).alias("run"), "written").write.partitionBy("written").parquet(attempt)
    write_note(spark, f"{attempt}/{_MICRO_BATCHES}", streams)
    return rename_to_new(spark, attempt, f"{ledger_dir}/version={version}")


def start_ledger(ledger: DataFrame, ledger_dir: str) -> None:
    """Write the starting ledger, unless the folder has a version already."""
    spark = ledger.sparkSession
    if newest_version(spark, ledger_dir) is None:
        untouched = ledger.withColumns({"written": F.lit(False), "added": F.lit(0)})
        _write(spark, untouched, ledger_dir, 0, "start", {})


def _read(spark: SparkSession, ledger_dir: str, version: int) -> DataFrame:
    return spark.read.schema(_STORED).option("basePath", ledger_dir).parquet(f"{ledger_dir}/version={version}")


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The ledger in its newest version."""
    version = newest_version(spark, ledger_dir)
    if version is None:
        raise FileNotFoundError(f"no starting ledger under {ledger_dir}")
    return _read(spark, ledger_dir, version).select(*COLUMNS)


def change_ledger(
    spark: SparkSession,
    ledger_dir: str,
    change: Callable[[DataFrame], DataFrame],
    run: str,
    *,
    micro_batch: tuple[str, int] | None = None,
) -> DataFrame | None:
    """Apply ``change`` to the newest ledger and return the entries that it wrote.

    ``change`` gives the whole new ledger, and of each entry whether it was ``written``
    and what was ``added`` to ``migrated_count``.  It is called again
    if another writer was faster, so it must take all it knows of the ledger from its
    argument.  ``run`` names the writer in the history.  A stream passes its own name
    and the number of the micro-batch; one that is in the ledger already changes
    nothing and gives None.  So does any job that may be repeated, with number 0.
    """
    while True:
        newest = newest_version(spark, ledger_dir)
        streams = read_note(spark, f"{ledger_dir}/version={newest}/{_MICRO_BATCHES}")
        if micro_batch is not None:
            stream, number = micro_batch
            if streams.get(stream, -1) >= number:
                return None
            streams[stream] = number
        if _write(spark, change(_read(spark, ledger_dir, newest).select(*COLUMNS)), ledger_dir, newest + 1, run, streams):
            return _read(spark, ledger_dir, newest + 1).where("written").select(*COLUMNS)


def ledger_history(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Every write of every entry: its values after the write, the run that made it and
    what that added to ``migrated_count``; ``change`` numbers the writes of an entry."""
    writes = spark.read.schema(_STORED).parquet(ledger_dir).where("written")
    number = F.row_number().over(Window.partitionBy("process_id").orderBy("version")).cast("long")
    return writes.select(
        "process_id", number.alias("change"), "run", "migrated_status", "migrated_count", "store_count", "keys_count", "added"
    )
