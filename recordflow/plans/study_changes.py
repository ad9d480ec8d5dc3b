"""What a new registry export changes: documents rebuilt for changed studies only, and
a log of all values that studies gained or lost.

Changes come as two tables.  A row of ``studies_delta`` replaces all rows of its study,
and one of ``children_delta`` replaces the row with its id in the child table that it
names.  ``deleted`` rows only remove.

The studies that a change may touch are found first: those named by a change, and those
to which a replaced child row belonged.  Everything after that reads the rows of these
studies alone, so the work grows with the changes and not with the registry, but for one
scan of its tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.operators.lookup_join import attach_lookup, materialise
from recordflow.plans.studies import latest_study_versions, study_documents
from recordflow.sources.tables import SCHEMAS, STUDY_CHILD_TABLES

Tables = dict[str, DataFrame]


def _child_changes(children_delta: DataFrame, name: str) -> DataFrame:
    return children_delta.where(F.col("table_name") == name).select(*SCHEMAS[name].names, "deleted")


def touched_studies(tables: Tables, studies_delta: DataFrame, children_delta: DataFrame) -> DataFrame:
    """``nct_id`` of every study that a change names or takes a child row from."""
    keys = [studies_delta.select("nct_id"), children_delta.where(F.col("table_name").isin(*STUDY_CHILD_TABLES)).select("nct_id")]
    for name in STUDY_CHILD_TABLES:
        replaced = _child_changes(children_delta, name).select("id")
        keys.append(attach_lookup(tables[name].select("id", "nct_id"), replaced, "id", how="left_semi").select("nct_id"))
    return materialise(reduce(DataFrame.unionByName, keys).where("nct_id is not null").distinct())


def before_and_after(tables: Tables, studies_delta: DataFrame, children_delta: DataFrame) -> tuple[Tables, Tables]:
    """The rows of all touched studies in the nine tables, without and with the changes."""
    touched = touched_studies(tables, studies_delta, children_delta)
    before = {name: attach_lookup(rows, touched, "nct_id", how="left_semi", materialised=True) for name, rows in tables.items()}
    after = {}
    for name, rows in before.items():
        key, changes = ("nct_id", studies_delta) if name == "studies" else ("id", _child_changes(children_delta, name))
        kept = rows.join(changes.select(key), key, "left_anti")
        after[name] = kept.unionByName(changes.where("not deleted and nct_id is not null").drop("deleted"))
    return before, after


def _difference(before: Tables, after: Tables, values: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """``(nct_id, field, value, side)`` of all ``values`` that a study has only before (1) or only after (2)."""
    sides = [
        values(name, rows).withColumn("side", F.lit(side)) for side, tables in ((1, before), (2, after)) for name, rows in tables.items()
    ]
    both = reduce(DataFrame.unionByName, sides).groupBy("nct_id", "field", "value").agg(F.bit_or("side").alias("side"))
    return both.where("side < 3")


def _whole_rows(name: str, rows: DataFrame) -> DataFrame:
    return rows.select("nct_id", F.lit(name).alias("field"), F.to_json(F.struct(*[c for c in rows.columns if c != "nct_id"])).alias("value"))


def documents_after_changes(
    current: DataFrame, tables: Tables, studies_delta: DataFrame, children_delta: DataFrame
) -> DataFrame:
    """The document table ``current`` brought up to date, with ``rebuilt`` for documents made anew.

    ``current`` holds the documents of known studies, made of their newest exports from
    ``tables``.  Only studies of which a row differs are built again; a row sent again
    unchanged rebuilds nothing.  Removed studies have no document afterwards.
    """
    before, after = before_and_after(tables, studies_delta, children_delta)
    changed = materialise(_difference(before, after, _whole_rows).select("nct_id").distinct())
    rows = {name: attach_lookup(one, changed, "nct_id", how="left_semi", materialised=True) for name, one in after.items()}
    rebuilt = study_documents(rows, orphans="drop", latest=True)
    kept = attach_lookup(current, changed.withColumnRenamed("nct_id", "NCT_Number"), "NCT_Number", how="left_anti", materialised=True)
    return kept.select(*rebuilt.columns, F.lit(False).alias("rebuilt")).unionByName(rebuilt.withColumn("rebuilt", F.lit(True)))


def _single_values(name: str, rows: DataFrame) -> DataFrame:
    """Each value of each column; fields of a struct and elements of a list count by themselves."""

    def texts(field: T.StructField, column: Column, path: str) -> list[Column]:
        if isinstance(field.dataType, T.StructType):
            return [part for inner in field.dataType for part in texts(inner, column[inner.name], f"{path}.{inner.name}")]
        several = column if isinstance(field.dataType, T.ArrayType) else F.array(column)
        pair = lambda value: F.struct(F.lit(path).alias("field"), value.cast("string").alias("value"))
        return [F.coalesce(F.transform(several, pair), F.array().cast("array<struct<field: string, value: string>>"))]

    own = {"id", "nct_id"} if name != "studies" else set()
    parts = [part for field in rows.schema if field.name not in own for part in texts(field, F.col(field.name), f"{name}.{field.name}")]
    return rows.select("nct_id", F.explode(F.concat(*parts)).alias("one")).select("nct_id", "one.*").where("value is not null")


def study_change_log(tables: Tables, studies_delta: DataFrame, children_delta: DataFrame) -> DataFrame:
    """``(nct_id, field, value, change)``: every value that a study gained (``added``) or lost (``removed``).

    A study's values are those of its newest export and of its child rows, whether or
    not the registry has the study itself.  They are compared exactly.
    """
    sides = [
        {**side, "studies": latest_study_versions(side["studies"]).drop("versions")}
        for side in before_and_after(tables, studies_delta, children_delta)
    ]
    change = F.when(F.col("side") == 1, "removed").otherwise("added").alias("change")
    return _difference(*sides, _single_values).select("nct_id", "field", "value", change)
