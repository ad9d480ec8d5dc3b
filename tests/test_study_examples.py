"""Study documents on a small hand-built registry: a complete study, a sparse one,
one without children, and child rows of a study missing from the parent."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from recordflow.functions.dates import parse_registry_date
from recordflow.plans import studies as st
from recordflow.sources.tables import SCHEMAS


def _tables(spark, **overrides):
    e = ("All", "Self-reported", "18 Years", "65 Years")
    rows = {
        "studies": [
            ("T1", "Completed", "Interventional", "Phase 2", "ALPHA", 120, "2019-01-15", "2019-01-02",
             "2020-07-01", "2020-06-30", "2020-01-31", "2020-03-31", e),
            ("T2", "Recruiting", "Observational", None, None, 40, "March 2020", "2020-02-10",
             "2020-05-05", None, None, None, (None, None, None, "70 Years")),
            ("T3", "Withdrawn", "Interventional", "Phase 1", None, None, None, "2018-04-04",
             "2018-09-09", None, None, None, None),
        ],
        "conditions": [(1, "T1", "Cough"), (2, "T1", "Asthma"), (3, "T1", "Cough"), (4, "T2", None),
                       (5, "T9", "Fever")],
        "browse_terms": [(1, "T1", "condition", "Lung Diseases", "mesh-list"),
                         (2, "T1", "intervention", "Bronchodilators", "mesh-list")],
        "interventions": [(1, "T1", "Drug", "Drug A", None, ["A-100"]),
                          (2, "T1", "Drug", "Placebo", None, None)],
        "id_information": [(1, "T1", "org_study_id", "X-1"), (2, "T1", "secondary_id", "X-2"),
                           (3, "T2", "org_study_id", None)],
        "sponsors": [(1, "T1", None, "lead", "North Lab"), (2, "T1", "Industry", "collaborator", "South Fund"),
                     (3, "T9", "Other", "lead", "West Trust")],
        "design_outcomes": [(1, "T1", "primary", "Lung volume", None, None),
                            (2, "T1", "secondary", "Sleep", None, None),
                            (3, "T1", "primary", "Attack rate", None, None),
                            (4, "T2", "Primary", "Weight", None, None)],
        "facilities": [(1, "T1", None, "Clinic One", "Boston", "MA", "02115", "US"),
                       (2, "T1", None, "Clinic Two", "Lyon", None, None, "France")],
        "designs": [(1, "T1", "Randomized", "Parallel", None, "Treatment", None, "Double", None, None,
                     "t", "f", "t", None)],
    }
    rows.update(overrides)
    return {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}


def _by_key(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["NCT_Number"], []).append(r.asDict())
    return out


def test_worked_example(spark):
    docs = st.study_documents(_tables(spark))
    got = _by_key(docs)
    assert set(got) == {None, "T1", "T2", "T3"} and len(got[None]) == 2
    t1 = got["T1"][0]
    assert t1["Conditions"] == "Cough,Asthma,Cough"
    assert t1["co_mesh_term"] == "Lung Diseases"
    assert t1["Interventions"] == "Drug A,Placebo"
    assert t1["in_mesh_term"] == "Bronchodilators"
    assert t1["in_other_name"] == "A-100"
    assert t1["Age"] == "18 Years-65 Years"
    assert t1["Designs"] == (
        "Allocation:Randomized;Intervention Model:Parallel;Observational Model:N/A;"
        "Primary Purpose:Treatment;Time Perspective:N/A;Masking:Double;Masking Description:N/A;"
        "Intervention Model Description:N/A;Subject Masked:t;Caregiver Masked:f;"
        "Investigator Masked:t;Outcomes Assessor Masked:N/A"
    )
    assert t1["Funder_Type"] == "Industry"
    assert t1["Sponsors_Collaborator"] == "North Lab,South Fund"
    assert t1["Locations"] == "Clinic One,Boston,MA,02115,US|Clinic Two,Lyon,France"
    assert t1["Other_Ids"] == "X-1,X-2"
    assert t1["Outcome_Measures"] == "Lung volume|Attack rate"
    assert t1["Study_Start"] == dt.date(2019, 1, 15)

    t2 = got["T2"][0]
    assert (t2["Phase"], t2["Trial_Acronym"]) == ("N/A", "N/A")
    assert t2["Study_Start"] is None  # 'March 2020' is not a date
    assert t2["Conditions"] == ""  # rows exist, every value NULL
    assert t2["Age"] == "70 Years"
    assert t2["Gender"] == "N/A" and t2["Gender_Description"] is None
    assert (t2["Other_Ids"], t2["Outcome_Measures"], t2["Locations"]) == ("", "N/A", "N/A")
    assert t2["Funder_Type"] is None and t2["Designs"] is None

    t3 = got["T3"][0]
    assert t3["Age"] is None and t3["Conditions"] is None
    assert (t3["Gender"], t3["Sponsors_Collaborator"]) == ("N/A", "N/A")

    keyless = sorted(got[None], key=lambda r: r["Conditions"] or "")
    assert keyless[0]["Sponsors_Collaborator"] == "West Trust"
    assert keyless[0]["Funder_Type"] == "Other"
    assert keyless[0]["Gender"] == "N/A" and keyless[0]["Locations"] == "N/A"
    assert keyless[1]["Conditions"] == "Fever"
    assert keyless[1]["Gender"] is None  # condition orphans get no fill


def test_orphan_policies(spark):
    tables = _tables(spark)
    keyed = _by_key(st.study_documents(tables, orphans="keep_key"))
    assert set(keyed) == {"T1", "T2", "T3", "T9"}
    t9 = keyed["T9"][0]
    assert (t9["Conditions"], t9["Sponsors_Collaborator"], t9["Gender"]) == ("Fever", "West Trust", "N/A")
    assert t9["Phase"] is None and t9["Status"] is None
    dropped = st.study_documents(tables, orphans="drop")
    assert dropped.count() == 3


def test_repeated_parent_and_designs_multiply_linearly(spark):
    base = _tables(spark)
    studies = base["studies"].unionByName(base["studies"].where("nct_id = 'T3'"))
    designs = base["designs"].unionByName(
        base["designs"].withColumn("id", F.lit(2).cast("long")).withColumn("allocation", F.lit("Single|Group"))
    )
    docs = st.study_documents({**base, "studies": studies, "designs": designs}, orphans="drop")
    counts = {r[0]: r[1] for r in docs.groupBy("NCT_Number").count().collect()}
    assert counts == {"T1": 2, "T2": 1, "T3": 2}
    # a pipe inside a design value is kept whole
    assert docs.where(F.col("Designs").contains("Single|Group")).count() == 1


def test_empty_child_table_keeps_all_columns(spark):
    docs = st.study_documents(_tables(spark, facilities=[]), orphans="drop")
    assert docs.columns == list(st.DOCUMENT_COLUMNS)
    assert {r[0] for r in docs.select("Locations").collect()} == {"N/A"}


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2020-03-05", dt.date(2020, 3, 5)),
        (" 2020-03-05 ", dt.date(2020, 3, 5)),
        ("2020-03", dt.date(2020, 3, 1)),
        ("2020", dt.date(2020, 1, 1)),
        ("2019-02-30", None),
        ("/07/04", None),
        ("March 2020", None),
        ("2020/07/04", None),
        ("", None),
        (None, None),
        ("2020-3-5", None),
    ],
)
def test_registry_dates(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_registry_date("s")).first()[0]
    assert got == expected


def test_latest_versions_prefer_newest_update_then_greatest_columns(spark):
    rows = [
        ("N1", "Recruiting", None, None, None, 1, None, None, "2020-01", None, None, None, None),
        ("N1", "Completed", None, None, None, 2, None, None, "2020-01-01", None, None, None, None),
        ("N1", "Active", None, None, None, 3, None, None, "March 2021", None, None, None, None),
        ("N2", "A", None, None, None, None, None, None, None, None, None, None, None),
        ("N2", "A", None, None, None, None, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["studies"])
    out = {r["nct_id"]: r for r in st.latest_study_versions(df).collect()}
    # '2020-01' and '2020-01-01' are the same day; then 'Recruiting' > 'Completed'
    assert out["N1"]["overall_status"] == "Recruiting" and out["N1"]["versions"] == 3
    assert out["N2"]["versions"] == 2


def test_document_upsert_is_independent_of_arrival_order(spark, mid_dir):
    from recordflow.plans.study_jobs import study_tables

    tables = study_tables(spark, mid_dir)
    studies = tables["studies"]
    newest = st.latest_study_versions(studies).drop("versions")
    older = studies.exceptAll(newest)
    assert older.count() > 0
    docs_new = st.study_documents(tables, latest=True, carry=("_version",))
    docs_old = st.study_documents({**tables, "studies": older}, latest=True, carry=("_version",))
    keyed = F.col("NCT_Number").isNotNull()
    expected = docs_new.where(keyed).drop("_version")
    for existing, incoming in ((docs_old, docs_new), (docs_new, docs_old)):
        merged = st.merge_documents(existing, incoming).drop("_version")
        got = merged.where(keyed)
        # study records: the newest version wins whichever run came last
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
        # keyless orphan records: those of the latest run, replaced wholesale
        orphans, latest_run = merged.where(~keyed), incoming.where(~keyed).drop("_version")
        assert orphans.exceptAll(latest_run).count() == 0 and latest_run.exceptAll(orphans).count() == 0


def test_child_rows_without_a_study_stay_apart(spark):
    """Each becomes a keyless record; only the synonyms of one row share theirs."""
    conditions = [(n, None, f"Condition {n % 50}") for n in range(200)]
    interventions = [(1, None, "Drug", "Drug A", None, ["A-1", "A-2"]), (2, None, "Drug", "Drug B", None, ["B-1"])]
    tables = _tables(spark, conditions=conditions, interventions=interventions, sponsors=[])
    for orphans in ("null_key", "keep_key"):
        keyless = st.study_documents(tables, orphans=orphans).where("NCT_Number is null").collect()
        assert sorted(r["Conditions"] for r in keyless if r["Conditions"]) == sorted(c[2] for c in conditions)
        assert {r["in_other_name"] for r in keyless if r["in_other_name"]} == {"A-1,A-2", "B-1"}
        assert {r["Interventions"] for r in keyless if r["Interventions"]} == {"Drug A", "Drug B"}
        assert len(keyless) == 204
    assert st.conditions_block(tables).where("nct_id is null").count() == 200
