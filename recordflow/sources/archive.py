"""Compressed JSON-lines archives laid out in folders by a partition column.

Archives are written with Spark's partitioned file sink (one folder per value
of the partition column, e.g. the UTC day of a reply), bzip2-compressed, with
NULL fields omitted and timestamps kept to the microsecond.  bzip2 is
splittable, so large archive files are still read in parallel.

Reading one folder touches only that folder: the reader opens the folder path
directly and adds the folder's value as a column; a missing folder yields an
empty table instead of an error.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.session import path_exists
from recordflow.sources.jsonl import read_json_lines, write_json_lines

CODEC = "bzip2"


def write_archive(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    *,
    overwrite: bool = False,
    replace_folders: bool = False,
    range_columns: Sequence[str] = (),
) -> int:
    """Write ``df`` as bzip2 JSON lines partitioned by ``partition_by``.

    With ``range_columns`` the rows are first range-partitioned on
    ``partition_by + range_columns``: each task then writes into one or two
    folders, a large folder is split over many tasks by the range boundaries,
    and folders get few, evenly sized files.  Returns the rows written.

    An archive is written to a new location: an existing path fails the job
    (complete or not) unless ``overwrite`` is asked.  ``replace_folders`` overwrites
    those folders of an existing archive that ``df`` has rows for.
    """
    if range_columns:
        df = df.repartitionByRange(*partition_by, *range_columns)
    return write_json_lines(
        df, path, compression=CODEC, partition_by=partition_by,
        mode="overwrite" if overwrite else "errorifexists", replace_folders=replace_folders,
    )


def replace_folders(
    rows: DataFrame, path: str, column: str, values: Iterable[dt.date | int], *, range_columns: Sequence[str] = ()
) -> None:
    """Make ``rows`` all that the folders ``values`` of an archive hold; other folders stay.

    It can be repeated after a stop, so ``rows`` must not come from these folders.
    """
    write_archive(rows, path, [column], replace_folders=True, range_columns=range_columns)
    filled = {row[0] for row in rows.select(column).distinct().collect()}
    for value in set(values) - filled:
        write_json_lines(rows.drop(column).limit(0), f"{path}/{column}={value}", overwrite=True)


def read_archive(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a whole archive (all partition folders) with a declared schema.

    ``schema`` must include the partition columns with their types.
    """
    return read_json_lines(spark, path, schema, base_path=path)


def read_archive_folder(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    column: str,
    value: dt.date | str,
    *,
    with_column: bool = False,
) -> DataFrame:
    """Rows of one partition folder (``column=value``) only."""
    folder = f"{path.rstrip('/')}/{column}={value}"
    if not path_exists(spark, folder):
        out = spark.createDataFrame([], schema)
    else:
        out = read_json_lines(spark, folder, schema)
    if with_column:
        out = out.withColumn(column, F.lit(value))
    return out
