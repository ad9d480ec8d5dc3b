"""Declared schemas of the input tables and a reader that never infers types.

Every table is read with its declared ``StructType``; Parquet binds columns by
name, so a file with extra or reordered columns still reads correctly.  Readers
select only the columns a job asks for, so the scan's ``ReadSchema`` stays
narrow and filters reach the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ELIGIBILITY = _schema(
    ("gender", S), ("gender_description", S), ("minimum_age", S), ("maximum_age", S)
)

STUDY_DATE_COLUMNS = (
    "start_date",
    "study_first_posted_date",
    "last_update_posted_date",
    "results_first_posted_date",
    "primary_completion_date",
    "completion_date",
)

DESIGN_ATTRIBUTES = (
    "allocation",
    "intervention_model",
    "observational_model",
    "primary_purpose",
    "time_perspective",
    "masking",
    "masking_description",
    "intervention_model_description",
    "subject_masked",
    "caregiver_masked",
    "investigator_masked",
    "outcomes_assessor_masked",
)

SCHEMAS: dict[str, T.StructType] = {
    "studies": _schema(
        ("nct_id", S),
        ("overall_status", S),
        ("study_type", S),
        ("phase", S),
        ("acronym", S),
        ("enrollment", I),
        *[(c, S) for c in STUDY_DATE_COLUMNS],
        ("eligibility", ELIGIBILITY),
    ),
    "conditions": _schema(("id", L), ("nct_id", S), ("name", S)),
    "browse_terms": _schema(
        ("id", L), ("nct_id", S), ("vocabulary", S), ("mesh_term", S), ("mesh_type", S)
    ),
    "interventions": _schema(
        ("id", L),
        ("nct_id", S),
        ("intervention_type", S),
        ("name", S),
        ("description", S),
        ("other_names", T.ArrayType(S, True)),
    ),
    "id_information": _schema(("id", L), ("nct_id", S), ("id_source", S), ("id_value", S)),
    "sponsors": _schema(
        ("id", L), ("nct_id", S), ("agency_class", S), ("lead_or_collaborator", S), ("name", S)
    ),
    "design_outcomes": _schema(
        ("id", L),
        ("nct_id", S),
        ("outcome_type", S),
        ("measure", S),
        ("time_frame", S),
        ("description", S),
    ),
    "facilities": _schema(
        ("id", L),
        ("nct_id", S),
        ("status", S),
        ("name", S),
        ("city", S),
        ("state", S),
        ("zip", S),
        ("country", S),
    ),
    "designs": _schema(("id", L), ("nct_id", S), *[(c, S) for c in DESIGN_ATTRIBUTES]),
    "rsvps": _schema(
        ("rsvp_id", L),
        ("event_id", S),
        ("event_name", S),
        ("batch_id", S),
        ("member_id", L),
        ("member_name", S),
        ("response", S),
        ("guests", I),
        ("mtime", TS),
        ("received_at", TS),
    ),
    "rsvp_orgs": _schema(("rsvp_id", L), ("event_org_id", S), ("exported_at", TS)),
    "batches": _schema(
        ("process_id", S),
        ("data_key", S),
        ("verified_status", S),
        ("migrated_status", S),
        ("migrated_count", L),
        ("store_count", L),
        ("keys_count", L),
        ("lookup_keys", S),
        ("created_at", TS),
    ),
    "event_calendar": _schema(("event_id", S), ("starts_at", TS)),
}

STUDY_CHILD_TABLES = (
    "conditions",
    "browse_terms",
    "interventions",
    "id_information",
    "sponsors",
    "design_outcomes",
    "facilities",
    "designs",
)

STUDY_TABLES = ("studies",) + STUDY_CHILD_TABLES

#: Changes since an export: the columns of ``studies``, and those of all child tables, each once.
SCHEMAS["studies_delta"] = T.StructType([*SCHEMAS["studies"], T.StructField("deleted", T.BooleanType())])
_CHILD_FIELDS = {field.name: field for name in STUDY_CHILD_TABLES for field in SCHEMAS[name]}
SCHEMAS["children_delta"] = T.StructType(
    [*_CHILD_FIELDS.values(), T.StructField("table_name", S), T.StructField("deleted", T.BooleanType())]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Iterable[str] | None = None,
    *,
    partition_by: str | None = None,
) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    ``partition_by`` hash-partitions the rows by that key right after the scan
    (off by default: aggregations on the key already shuffle once, after
    their partial aggregation).
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    if partition_by is not None:
        df = df.repartition(partition_by)
    return df


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}
