"""Rules of event numbers and of the ledger's counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from recordflow.functions.events import strict_int
from recordflow.plans import ledger as lg
from recordflow.sources.tables import SCHEMAS


def test_event_number_has_nothing_after_its_digits(spark):
    rows = spark.createDataFrame([("7",), ("7\n",), (" 7",), ("+7",), ("2147483648",)], "id string")
    assert [r[0] for r in rows.select(strict_int("id")).collect()] == [7, None, None, 7, None]


def test_missing_counts_change_the_status_only_and_the_last_update_wins(spark):
    item = {"process_id": "p", "migrated_status": "RUNNING", "migrated_count": 5, "store_count": 2, "keys_count": 1}
    ledger = spark.createDataFrame([tuple(item.get(f.name) for f in SCHEMAS["batches"])], SCHEMAS["batches"])
    schema = "process_id string, status string, records long, store_count long, keys long, at int"
    merged = lambda *rows: lg.merge_batch_counts(ledger, spark.createDataFrame(rows, schema), sequence="at").select(
        "migrated_status", "migrated_count", "store_count", "keys_count").first()
    assert tuple(merged(("p", "PENDING", None, None, None, 1))) == ("PENDING", 5, 2, 1)
    assert tuple(merged(("p", "RUNNING", 3, 0, 4, 1), ("p", "COMPLETED", 2, 0, 3, 2))) == ("COMPLETED", 10, 0, 3)
    assert ledger.where(F.col("process_id").isNull()).count() == 0
