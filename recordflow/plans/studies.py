"""Study documents: one flat record per study, with its child tables rolled up.

The registry export has a parent table (``studies``) and eight child tables
keyed by ``nct_id``.  A study document carries the study's own fields plus
ordered comma lists of its conditions, interventions, identifiers, sponsors,
primary outcomes and sites, its eligibility, and one rendered design.

Plan shape (what makes it scale):

* All child values are tagged with a *kind* and unioned into one tall table,
  then rolled up with a **single** ``groupBy(nct_id)``: one shuffle for all
  lists instead of one aggregation and one join per child table.  Partial
  aggregation runs before the shuffle.
* Designs are collected as a per-study array in the same aggregation and
  exploded after the join, so a study with two designs yields two records
  without a second join.
* The parent rows meet the rolled-up table in one full outer join on the key.
  The rolled-up side is already hash-partitioned by the key, so only the
  parent is shuffled: two exchanges for the whole job, each table scanned
  once.  Repeated parent rows give repeated records (``n``, not ``n^4``).
* One generator then emits, per joined row, either the study's records or,
  for a child key missing from ``studies`` (an orphan), keyless records, one
  per child source and key, as the export format requires.  Alternative
  orphan policies: ``'keep_key'`` merges them into one record per unknown key,
  ``'drop'`` discards them.
* A child row without ``nct_id`` belongs to no other row, so it gets a key of its
  own and becomes its own keyless record.  As one group, such rows would end up in
  a single list that grows with the registry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.dates import parse_registry_date
from recordflow.functions.labels import label_fields
from recordflow.operators.rollup import join_text, non_null_array, rollup_kinds
from recordflow.sources.tables import STUDY_CHILD_TABLES, DESIGN_ATTRIBUTES

# --- child value kinds -------------------------------------------------------

CONDITION_KINDS = ("co_mesh", "cond")
INTERVENTION_KINDS = ("interv", "in_mesh", "in_other")
DETAIL_KINDS = ("ids", "sponsor", "outcome", "site", "design")
ALL_KINDS = CONDITION_KINDS + INTERVENTION_KINDS + DETAIL_KINDS

# list column(s) produced by each kind: (column, value field, separator)
KIND_COLUMNS: dict[str, tuple[tuple[str, str, str], ...]] = {
    "co_mesh": (("co_mesh_term", "v1", ","),),
    "cond": (("Conditions", "v1", ","),),
    "interv": (("Interventions", "v1", ","),),
    "in_mesh": (("in_mesh_term", "v1", ","),),
    "in_other": (("in_other_name", "v1", ","),),
    "ids": (("Other_Ids", "v1", ","),),
    "sponsor": (("Sponsors_Collaborator", "v1", ","), ("Funder_Type", "v2", ",")),
    "outcome": (("Outcome_Measures", "v1", "|"),),
    "site": (("Locations", "v1", "|"),),
}

ARRAY_COLUMNS = ("co_mesh_term", "Conditions", "Interventions", "in_mesh_term", "in_other_name")
FILLED_COLUMNS = ("Gender", "Locations", "Other_Ids", "Outcome_Measures", "Sponsors_Collaborator")
MISSING = "N/A"

DATE_OUTPUTS = {
    "start_date": "Study_Start",
    "study_first_posted_date": "First_Posted",
    "last_update_posted_date": "Last_Update_Posted",
    "results_first_posted_date": "Results_First_Posted",
    "primary_completion_date": "Primary_Completion",
    "completion_date": "Study_Completion",
}

STUDY_COLUMNS = (
    "NCT_Number", "Status", "Study_Type", "Phase", "Trial_Acronym", "Number_Enrolled",
    *DATE_OUTPUTS.values(),
)
DOCUMENT_COLUMNS = STUDY_COLUMNS + (
    "co_mesh_term", "Conditions", "Interventions", "in_mesh_term", "in_other_name",
    "Age", "Designs", "Funder_Type", "Gender", "Gender_Description", "Locations",
    "Other_Ids", "Outcome_Measures", "Sponsors_Collaborator",
)
CONDITIONS_BLOCK_COLUMNS = ("nct_id", "co_mesh_term", "Conditions")
INTERVENTIONS_BLOCK_COLUMNS = ("nct_id", "Interventions", "in_mesh_term", "in_other_name")
DETAILS_BLOCK_COLUMNS = (
    "nct_id", "Other_Ids", "Sponsors_Collaborator", "Funder_Type", "Outcome_Measures",
    "Gender", "Gender_Description", "Age", "Locations", "Designs",
)

_TYPES: dict[str, T.DataType] = {
    "Number_Enrolled": T.IntegerType(),
    **{c: T.DateType() for c in DATE_OUTPUTS.values()},
}


def _type(col: str, arrays: bool) -> T.DataType:
    if arrays and col in ARRAY_COLUMNS:
        return T.ArrayType(T.StringType())
    return _TYPES.get(col, T.StringType())


# --- tall child table ----------------------------------------------------------

#: Starts the keys given to child rows without ``nct_id``; registry numbers are printable.
OWN_KEY = "\0"


def _with_own_keys(rows: DataFrame, source: str) -> DataFrame:
    """Give each row without ``nct_id`` a key that no other row has."""
    own = F.concat(F.lit(f"{OWN_KEY}{source}-"), F.monotonically_increasing_id().cast("string"))
    return rows.withColumn("nct_id", F.coalesce("nct_id", own))


def _tall_part(df: DataFrame, kind: Column | str, o2: Column, v1: Column, v2: Column | None = None):
    return df.select(
        F.col("nct_id"),
        (F.lit(kind) if isinstance(kind, str) else kind).alias("kind"),
        F.col("id").cast("long").alias("o1"),
        o2.cast("int").alias("o2"),
        v1.cast("string").alias("v1"),
        (v2 if v2 is not None else F.lit(None)).cast("string").alias("v2"),
    )


def child_values(tables: dict[str, DataFrame], kinds: Sequence[str] = ALL_KINDS) -> DataFrame:
    """All child list values as ``(nct_id, kind, o1, o2, v1, v2)``.

    ``o1`` (child id) and ``o2`` (position inside a synonym list) fix the list
    order.  Each child table is scanned once, reading only the columns used.
    """
    kinds = set(kinds)
    zero = F.lit(0)
    rows = lambda name, where=None: _with_own_keys(tables[name] if where is None else tables[name].where(where), name)
    parts: list[DataFrame] = []
    if "cond" in kinds:
        parts.append(_tall_part(rows("conditions"), "cond", zero, F.col("name")))
    vocab = [v for k, v in (("co_mesh", "condition"), ("in_mesh", "intervention")) if k in kinds]
    if vocab:
        terms = rows("browse_terms", F.col("vocabulary").isin(*vocab))
        kind = F.when(F.col("vocabulary") == "condition", "co_mesh").otherwise("in_mesh")
        parts.append(_tall_part(terms, kind, zero, F.col("mesh_term")))
    if "interv" in kinds or "in_other" in kinds:
        iv = rows("interventions")
        pieces = []
        if "interv" in kinds:
            pieces.append(
                F.array(F.struct(F.lit("interv").alias("k"), zero.alias("p"), F.col("name").alias("v")))
            )
        if "in_other" in kinds:
            pieces.append(
                F.transform(
                    F.coalesce(F.col("other_names"), F.array().cast("array<string>")),
                    lambda x, i: F.struct(F.lit("in_other").alias("k"), i.alias("p"), x.alias("v")),
                )
            )
        exploded = iv.select("nct_id", "id", F.explode(F.concat(*pieces)).alias("e"))
        parts.append(_tall_part(exploded, F.col("e.k"), F.col("e.p"), F.col("e.v")))
    if "ids" in kinds:
        parts.append(_tall_part(rows("id_information"), "ids", zero, F.col("id_value")))
    if "sponsor" in kinds:
        parts.append(
            _tall_part(rows("sponsors"), "sponsor", zero, F.col("name"), F.col("agency_class"))
        )
    if "outcome" in kinds:
        primary = rows("design_outcomes", F.col("outcome_type") == "primary")
        parts.append(_tall_part(primary, "outcome", zero, F.col("measure")))
    if "site" in kinds:
        site = F.concat_ws(",", *[F.col(c) for c in ("name", "city", "state", "zip", "country")])
        parts.append(_tall_part(rows("facilities"), "site", zero, site))
    if "design" in kinds:
        parts.append(_tall_part(rows("designs"), "design", zero, label_fields(DESIGN_ATTRIBUTES)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def child_lists(tables: dict[str, DataFrame], kinds: Sequence[str] = ALL_KINDS) -> DataFrame:
    """One row per child key, named ``_key``, with a sorted item array per kind."""
    tall = child_values(tables, kinds).withColumnRenamed("nct_id", "_key")
    item = F.struct("o1", "o2", "v1", "v2")
    return rollup_kinds(tall, "_key", list(kinds), item)


def _list_exprs(kinds: Sequence[str], arrays: bool) -> dict[str, Column]:
    out: dict[str, Column] = {}
    for k in kinds:
        for col, field, sep in KIND_COLUMNS.get(k, ()):
            if arrays and col in ARRAY_COLUMNS:
                out[col] = non_null_array(F.col(k), field)
            else:
                out[col] = join_text(F.col(k), field, sep)
    return out


# --- parent side --------------------------------------------------------------


def _eligibility_columns() -> dict[str, Column]:
    e = F.col("eligibility")
    return {
        "Gender": e["gender"],
        "Gender_Description": e["gender_description"],
        "Age": F.when(e.isNotNull(), F.concat_ws("-", e["minimum_age"], e["maximum_age"])),
    }


def _study_columns() -> dict[str, Column]:
    cols = {
        "NCT_Number": F.col("nct_id"),
        "Status": F.col("overall_status"),
        "Study_Type": F.col("study_type"),
        "Phase": F.coalesce(F.col("phase"), F.lit(MISSING)),
        "Trial_Acronym": F.coalesce(F.col("acronym"), F.lit(MISSING)),
        "Number_Enrolled": F.col("enrollment").cast("int"),
    }
    for src, out in DATE_OUTPUTS.items():
        cols[out] = parse_registry_date(src)
    return cols


# --- documents ------------------------------------------------------------------


def study_version(studies: DataFrame) -> Column:
    """Ordering of study exports: parsed ``last_update_posted_date`` (NULL lowest),
    then the remaining columns in table order (NULL lowest)."""
    rest = [c for c in studies.columns if c not in ("nct_id", "_version")]
    return F.struct(
        parse_registry_date("last_update_posted_date").alias("_updated"),
        *[F.col(c) for c in rest if c != "eligibility"],
        *[F.col("eligibility")[f].alias(f"_e_{f}") for f in
          ("gender", "gender_description", "minimum_age", "maximum_age")],
        F.col("eligibility"),
    )


def latest_study_versions(studies: DataFrame, *, with_version: bool = False) -> DataFrame:
    """Newest export of each study, one row per ``nct_id``, with ``versions``.

    The greatest parsed ``last_update_posted_date`` wins (NULL lowest); ties go
    to the greatest remaining columns in table order, NULL lowest.  Computed by
    ``max`` over a struct, a native aggregate with partial aggregation, so a
    study repeated many times never gathers its rows in one place.
    """
    rest = [c for c in studies.columns if c != "nct_id"]
    order = F.struct(study_version(studies).alias("_version"), *[F.col(c) for c in rest])
    agg = studies.groupBy("nct_id").agg(F.max(order).alias("_best"), F.count(F.lit(1)).alias("versions"))
    extra = [F.col("_best._version").alias("_version")] if with_version else []
    return agg.select("nct_id", *[F.col(f"_best.{c}").alias(c) for c in rest], "versions", *extra)


def _record(values: dict[str, Column], columns: Sequence[str], types: dict[str, T.DataType],
            fill: bool) -> Column:
    """One output record as a struct; missing columns are typed NULLs and, when
    ``fill`` is set, the five filled columns default to 'N/A'."""
    fields = []
    for c in columns:
        v = values.get(c, F.lit(None).cast(types[c]))
        if fill and c in FILLED_COLUMNS:
            v = F.coalesce(v, F.lit(MISSING))
        fields.append(v.alias(c))
    return F.struct(*fields)


def _per_design(design: Column, make) -> Column:
    """One record per design item, or a single record without a design."""
    return F.when(F.size(design) > 0, F.transform(design, lambda d: make(d["v1"]))).otherwise(
        F.array(make(F.lit(None).cast("string")))
    )


def study_documents(
    tables: dict[str, DataFrame],
    *,
    orphans: str = "null_key",
    arrays: bool = False,
    latest: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """The 26-column study documents.

    ``orphans``: ``'null_key'`` (keyless records per child source and unknown
    key), ``'keep_key'`` (one merged record per unknown key and design; child
    rows with a NULL key stay keyless) or ``'drop'``.
    ``arrays``: deliver the five condition and intervention lists as arrays.
    ``latest``: build from each study's newest export only.
    ``carry``: extra ``studies`` columns passed through (NULL on orphan records).

    One pass: the parent rows and the rolled-up child lists meet in a single
    full outer join on the key (the lists are already partitioned by it, so
    only the parent side is shuffled), and one generator turns each joined row
    into its records: a study's records (one per design), or the orphan
    records of a child key missing from the parent.
    """
    if orphans not in ("null_key", "keep_key", "drop"):
        raise ValueError(f"unknown orphan policy: {orphans}")
    studies = tables["studies"]
    if latest:
        studies = latest_study_versions(studies, with_version="_version" in carry).drop("versions")
    if orphans == "drop":
        tables = tables | {name: tables[name].where("nct_id is not null") for name in STUDY_CHILD_TABLES}
    lists = child_lists(tables, ALL_KINDS)
    list_cols = _list_exprs(ALL_KINDS, arrays)

    parent = studies.select(
        *[e.alias(c) for c, e in _study_columns().items()],
        *[e.alias(c) for c, e in _eligibility_columns().items()],
        *[F.col(c) for c in carry],
        F.lit(True).alias("_parent"),
    )
    columns = list(DOCUMENT_COLUMNS) + list(carry)
    types = {c: _type(c, arrays) for c in DOCUMENT_COLUMNS}
    types.update({c: parent.schema[c].dataType for c in carry})
    joined = parent.join(lists, parent["NCT_Number"] == lists["_key"], "left" if orphans == "drop" else "full")

    study_values = {c: F.col(c) for c in STUDY_COLUMNS + ("Age", "Gender", "Gender_Description")}
    study_values.update({c: F.col(c) for c in carry})
    study_values.update(list_cols)
    known = _per_design(
        F.col("design"), lambda d: _record({**study_values, "Designs": d}, columns, types, True)
    )

    pieces = _orphan_piece_list(ALL_KINDS, columns, types, arrays)
    if orphans == "drop":
        orphan_records_ = F.array().cast(T.ArrayType(_record_type(columns, types)))
    elif orphans == "null_key":
        orphan_records_ = F.concat(*pieces)
    else:
        has_details = F.lit(False)
        for k in DETAIL_KINDS:
            has_details = has_details | (F.size(F.col(k)) > 0)
        merged_values = {**list_cols, "NCT_Number": F.col("_key")}
        merged = _per_design(
            F.col("design"),
            lambda d: F.when(
                has_details, _record({**merged_values, "Designs": d}, columns, types, True)
            ).otherwise(_record({**merged_values, "Designs": d}, columns, types, False)),
        )
        orphan_records_ = F.when(~F.col("_key").startswith(OWN_KEY), merged).otherwise(F.concat(*pieces))

    records = F.when(F.col("_parent"), known).otherwise(orphan_records_)
    return (
        joined.select(F.explode(records).alias("r"))
        .where(F.col("r").isNotNull())
        .select(*[F.col(f"r.{c}").alias(c) for c in columns])
    )


def _record_type(columns: Sequence[str], types: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(c, types[c], True) for c in columns])


def _orphan_piece_list(
    kinds: Sequence[str], columns: Sequence[str], types: dict[str, T.DataType], arrays: bool
) -> list[Column]:
    """Arrays of keyless records of one orphan child group: one record per child
    source present (one per design row); detail records get the N/A fill."""
    lists = _list_exprs(kinds, arrays)
    pieces = []
    for k in kinds:
        if k == "design":
            pieces.append(
                F.transform(F.col("design"), lambda d: _record({"Designs": d["v1"]}, columns, types, True))
            )
            continue
        values = {col: lists[col] for col, _, _ in KIND_COLUMNS[k] if col in columns}
        if values:
            rec = _record(values, columns, types, k in DETAIL_KINDS)
            pieces.append(F.array(F.when(F.size(F.col(k)) > 0, rec)))
    return pieces


def _block(
    parent: DataFrame,
    tables: dict[str, DataFrame],
    kinds: Sequence[str],
    columns: Sequence[str],
    extra: Sequence[str] = (),
    fill: bool = False,
) -> DataFrame:
    """Parent rows (``nct_id`` plus ``extra`` columns) with their child lists for
    ``kinds``, one record per design when designs are among the kinds, plus
    keyless orphan records; the same single-join shape as the documents."""
    lists = child_lists(tables, kinds)
    types = {c: _type(c, False) for c in columns}
    parent = parent.withColumn("_parent", F.lit(True))
    joined = parent.join(lists, parent["nct_id"] == lists["_key"], "full")
    values = {"nct_id": F.col("nct_id"), **{c: F.col(c) for c in extra}, **_list_exprs(kinds, False)}
    if "design" in kinds:
        known = _per_design(F.col("design"), lambda d: _record({**values, "Designs": d}, columns, types, fill))
    else:
        known = F.array(_record(values, columns, types, fill))
    orphans = F.concat(*_orphan_piece_list(kinds, columns, types, False))
    records = F.when(F.col("_parent"), known).otherwise(orphans)
    return (
        joined.select(F.explode(records).alias("r"))
        .where(F.col("r").isNotNull())
        .select(*[F.col(f"r.{c}").alias(c) for c in columns])
    )


def conditions_block(tables: dict[str, DataFrame]) -> DataFrame:
    """Per distinct study, its condition names and condition terms as comma lists,
    plus keyless rows for orphan child groups."""
    keys = tables["studies"].select("nct_id").distinct()
    return _block(keys, tables, CONDITION_KINDS, CONDITIONS_BLOCK_COLUMNS)


def interventions_block(tables: dict[str, DataFrame]) -> DataFrame:
    """Per distinct study, intervention names, intervention terms and synonyms as
    comma lists, plus keyless rows for orphan child groups."""
    keys = tables["studies"].select("nct_id").distinct()
    return _block(keys, tables, INTERVENTION_KINDS, INTERVENTIONS_BLOCK_COLUMNS)


def details_block(tables: dict[str, DataFrame]) -> DataFrame:
    """Per studies row and design: identifiers, sponsors, primary outcomes,
    eligibility, sites and the rendered design, with five missing values as N/A,
    plus keyless rows for orphan child groups."""
    eligibility = _eligibility_columns()
    parent = tables["studies"].select("nct_id", *[e.alias(c) for c, e in eligibility.items()])
    return _block(parent, tables, DETAIL_KINDS, DETAILS_BLOCK_COLUMNS, extra=tuple(eligibility), fill=True)


def merge_documents(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert documents carrying a ``_version`` column into an existing table.

    Per ``NCT_Number`` the side holding the newer study version wins, all its
    records together (ties go to the incoming side), so versions can arrive in
    any order.  Keyless orphan records are replaced wholesale by the incoming
    ones.
    """
    key = "NCT_Number"
    inc = incoming.where(F.col(key).isNotNull()).groupBy(key).agg(F.max("_version").alias("_vi"))
    old = existing.where(F.col(key).isNotNull()).groupBy(key).agg(F.max("_version").alias("_ve"))
    newer = F.col("_vi").isNotNull() & (F.col("_ve").isNull() | (F.col("_vi") >= F.col("_ve")))
    decide = inc.join(old, key, "full").select(key, F.coalesce(newer, F.lit(False)).alias("_take_incoming"))
    take_new = decide.where("_take_incoming").select(key)
    keep_old = decide.where(~F.col("_take_incoming")).select(key)
    return (
        existing.join(keep_old, key, "left_semi")
        .unionByName(incoming.join(take_new, key, "left_semi"))
        .unionByName(incoming.where(F.col(key).isNull()))
    )


# Display names of document columns in the published record format.
DISPLAY_NAMES = {
    "NCT_Number": "NCT Number",
    "Study_Type": "Study Type",
    "Trial_Acronym": "Trial Acronym",
    "Number_Enrolled": "Number Enrolled",
    "Study_Start": "Study Start",
    "First_Posted": "First Posted",
    "Last_Update_Posted": "Last Update Posted",
    "Results_First_Posted": "Results First Posted",
    "Primary_Completion": "Primary Completion",
    "Study_Completion": "Study Completion",
    "Funder_Type": "Funder Type",
    "Gender_Description": "Gender Description",
    "Other_Ids": "Other Ids",
    "Outcome_Measures": "Outcome Measures",
    "Sponsors_Collaborator": "Sponsors/Collaborator",
}


def with_display_names(docs: DataFrame) -> DataFrame:
    """Rename document columns to their display names (spaces and a slash)."""
    return docs.withColumnsRenamed({k: v for k, v in DISPLAY_NAMES.items() if k in docs.columns})
