"""JSON-lines sinks and readers.

Writes go through Spark's file committer: task files are staged under
``_temporary`` and appear only when the job commits.  An existing destination is
refused unless overwrite is asked.  The one exception is what a stopped run of the
same name left: a run may be given a name, which stands beside its destinations
until all of them are complete.  Record counts are taken with
``DataFrame.observe`` during the write, so no second pass over the data is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.session import mark_finished, mark_unfinished, path_exists, unfinished_run

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"


class OutputExistsError(FileExistsError):
    """A destination already exists and overwrite was not asked."""


def save_mode(spark: SparkSession, path: str, overwrite: bool, run: str | None = None) -> str:
    """Mode for writing ``path``: refuse an existing one unless ``overwrite`` is
    asked or a stopped run of the name ``run`` left it."""
    if not path_exists(spark, path):
        return "errorifexists"
    if overwrite or (run is not None and unfinished_run(spark, path) == run):
        return "overwrite"
    raise OutputExistsError(f"output already exists at {path}")


def write_json_lines(
    df: DataFrame,
    path: str,
    *,
    overwrite: bool = False,
    single_file: bool = False,
    compression: str | None = None,
    partition_by: Sequence[str] = (),
    mode: str | None = None,
    replace_folders: bool = False,
) -> int:
    """Write ``df`` as JSON lines (NULL fields omitted) and return the record count.

    With ``replace_folders`` only the folders of ``partition_by`` that ``df`` has rows
    for are overwritten.

    ``single_file`` adds a shuffle to one partition *after* the upstream work,
    which stays parallel.  Timestamps keep microseconds and are written in UTC.
    """
    spark = df.sparkSession
    mode = mode or save_mode(spark, path, overwrite)
    observed = Observation()
    out = df.observe(observed, F.count(F.lit(1)).alias("records"))
    if single_file:
        out = out.repartition(1)
    writer = (
        out.write.mode(mode)
        .option("ignoreNullFields", "true")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", DATE_FORMAT)
        .option("timeZone", "UTC")
    )
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_folders:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.json(path)
    return int(observed.get["records"])


def read_json_lines(
    spark: SparkSession, path: str, schema: T.StructType, *, base_path: str | None = None
) -> DataFrame:
    """Read JSON lines with a declared schema (no inference pass)."""
    reader = (
        spark.read.schema(schema)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", DATE_FORMAT)
        .option("timeZone", "UTC")
        .option("mode", "FAILFAST")
    )
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.json(path)


def write_json_fanout(
    df: DataFrame,
    paths: Sequence[str],
    *,
    overwrite: bool = False,
    single_file: bool = False,
    run: str | None = None,
) -> int:
    """Write the same records to several destinations, which count as one output.

    Every destination is checked before anything is written.  The plan runs
    once: later destinations are copied from the first written output rather
    than recomputed or cached in executor memory.  A run stopped at any point can
    be started again under the same ``run`` name and replaces what it left.
    """
    spark = df.sparkSession
    modes = [save_mode(spark, p, overwrite, run) for p in paths]
    if run is not None:
        for p in paths:
            mark_unfinished(spark, p, run)
    count = write_json_lines(df, paths[0], single_file=single_file, mode=modes[0])
    first = read_json_lines(spark, paths[0], df.schema)
    for p, m in zip(paths[1:], modes[1:]):
        copied = write_json_lines(first, p, single_file=single_file, mode=m)
        if copied != count:
            raise RuntimeError(f"copy to {p} wrote {copied} records, expected {count}")
    if run is not None:
        for p in paths:
            mark_finished(spark, p)
    return count
