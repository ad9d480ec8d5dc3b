"""Erasing members from the reply archive.

A reply goes with all its copies and versions as soon as one of them names an erased
member.  Only days that hold such replies are rewritten.  Their other replies are first
copied to a work folder.  The days are then replaced from these copies, which can be
done again at any time: a stop loses nothing, and the next call goes on where the last
one ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.lookup_join import attach_lookup, materialise
from recordflow.plans.migration import read_day_archive
from recordflow.session import delete_own_folder, path_exists, write_note
from recordflow.sources.archive import replace_folders


def _copy_others(spark: SparkSession, archive: str, members: DataFrame, work_dir: str) -> None:
    """Copy the replies that stay, of all days that lose some, and count those that go."""
    # the archive's compressed text is slow to read, so it is read once
    read_day_archive(spark, archive).write.mode("overwrite").parquet(f"{work_dir}/replies")
    replies = spark.read.parquet(f"{work_dir}/replies")
    named = attach_lookup(replies.select("rsvp_id", "member_id"), members.select("member_id").distinct(), "member_id", how="left_semi")
    erased = materialise(named.select("rsvp_id").distinct())
    per_day = attach_lookup(replies.select("rsvp_id", "day"), erased, "rsvp_id", how="left_semi", materialised=True)
    report = materialise(per_day.groupBy("day").agg(F.count("*").alias("erased")))
    # one value for each day of the archive at most; as literals they keep other days from being read
    days = [row["day"] for row in report.select("day").collect()]
    others = attach_lookup(replies.where(F.col("day").isin(days)), erased, "rsvp_id", how="left_anti", materialised=True)
    others.write.mode("overwrite").parquet(f"{work_dir}/others")
    # it has the erased replies too
    delete_own_folder(spark, f"{work_dir}/replies")
    report.write.mode("overwrite").parquet(f"{work_dir}/report")


def erase_members(spark: SparkSession, archive: str, members: DataFrame, work_dir: str) -> DataFrame:
    """Remove every reply of ``members`` (``member_id``) from a day archive.

    Returns ``(day, erased)``, the rows removed from each day.  A stopped erasure is
    completed by the same call with the same ``work_dir``, and a completed one is not
    repeated: other members need a new ``work_dir``.  Nothing else may write to the
    archive meanwhile.  Replies without any member stay.
    """
    # the report is written last, so it stands for complete copies
    if not path_exists(spark, f"{work_dir}/report/_SUCCESS"):
        _copy_others(spark, archive, members, work_dir)
    report = spark.read.parquet(f"{work_dir}/report")
    if not path_exists(spark, f"{work_dir}/_finished"):
        others = spark.read.parquet(f"{work_dir}/others")
        days = [row["day"] for row in report.select("day").collect()]
        replace_folders(others, archive, "day", days, range_columns=["mtime", "rsvp_id"])
        write_note(spark, f"{work_dir}/_finished", {})
    return report
