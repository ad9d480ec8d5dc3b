"""Words of texts as arrays of 64-bit hashes.

Word grams are made from these arrays after ``posexplode``: there Spark compiles
the arithmetic, whereas a lambda over the words would be interpreted for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.sources.tables import table_path

#: Runs of ASCII characters that are neither letters nor digits, each listed: the quickest form to match.
ASCII_GAPS = "[" + "".join(rf"\x{c:02x}" for c in range(128) if not chr(c).isalnum()) + "]+"
#: Runs of anything but letters and digits of any script.
GAPS = r"[^\p{L}\p{N}]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def word_array(text: Column, gaps: str) -> Column:
    """Lower-case words of ``text`` between ``gaps``; NULL and empty texts have none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), gaps), "")


def word_hashes(texts: DataFrame, id_col: str, text_col: str, gaps: str) -> DataFrame:
    """``(row, id, words)``: a number for each input row, and the hashes of its words.

    The row number also keeps Spark from moving later filters below the array,
    where it would be made once for each use.
    """
    return texts.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.transform(word_array(F.col(text_col), gaps), lambda word: F.xxhash64(word)).alias("words"),
    )
