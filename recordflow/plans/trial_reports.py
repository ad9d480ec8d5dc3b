"""Reports for people who look for trials, and for those who watch over them.

All build on the newest export of each study (``latest``).  Names of places, conditions,
drugs and sponsors are compared in their normalised form, so case and spacing don't
matter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.dates import parse_registry_date
from recordflow.functions.text import with_normalised_name

RECRUITING = "Recruiting"
DRUG_TYPES = ("Drug", "Biological")
#: Phases in the order in which a drug goes through them.
PHASES = ("Early Phase 1", "Phase 1", "Phase 1/Phase 2", "Phase 2", "Phase 2/Phase 3", "Phase 3", "Phase 4")
#: How many of a unit make a year.
UNITS_PER_YEAR = {"year": 1, "month": 12, "week": 52, "day": 365}


def age_in_years(text: str | Column) -> Column:
    """``'18 Years'`` as 18.0 and ``'6 Months'`` as 0.5; NULL for any text that is no whole number with a unit."""
    whole = F.lower(F.trim(F.col(text) if isinstance(text, str) else text))
    parts = lambda group: F.regexp_extract(whole, rf"^([0-9]+)\s+({'|'.join(UNITS_PER_YEAR)})s?\z", group)
    per_year = F.create_map(*[F.lit(part) for pair in UNITS_PER_YEAR.items() for part in pair])
    return parts(1).try_cast("double") / F.try_element_at(per_year, parts(2))


def _names(rows: DataFrame, target: str, source: str = "name") -> DataFrame:
    """Distinct ``(nct_id, target)`` with normalised names."""
    named = with_normalised_name(rows.select("nct_id", source), source, target)
    return named.where(F.col("nct_id").isNotNull() & F.col(target).isNotNull()).select("nct_id", target).distinct()


def recruiting_trial_sites(latest: DataFrame, facilities: DataFrame, conditions: DataFrame) -> DataFrame:
    """Each recruiting study and place where it has open sites, with the people it admits.

    A site without a status counts as open.  Ages are in years, as :func:`age_in_years`
    reads them.  A study's conditions are few, so they stand in one list.
    """
    studies = latest.where(F.col("overall_status") == RECRUITING).select(
        "nct_id", F.col("eligibility.gender").alias("gender"),
        age_in_years("eligibility.minimum_age").alias("age_from"), age_in_years("eligibility.maximum_age").alias("age_to"),
    )
    is_open = F.col("status").isNull() | (F.col("status") == RECRUITING)
    sites = facilities.where(is_open).select("nct_id", F.col("country").alias("_country"), F.col("city").alias("_city"))
    sites = with_normalised_name(with_normalised_name(sites, "_country", "country"), "_city", "city")
    places = sites.groupBy("nct_id", "country", "city").agg(F.count("*").alias("sites"))
    named = _names(conditions, "condition").groupBy("nct_id").agg(F.array_sort(F.collect_list("condition")).alias("conditions"))
    return studies.join(places, "nct_id").join(named, "nct_id", "left").select(
        "nct_id", "country", "city", "sites", "gender", "age_from", "age_to",
        F.coalesce("conditions", F.array().cast("array<string>")).alias("conditions"),
    )


def drugs_by_condition(latest: DataFrame, interventions: DataFrame, conditions: DataFrame) -> DataFrame:
    """Every drug that a study links with a condition: how many studies do, how many of
    them recruit, how many people they enrol, and the furthest phase any has reached."""
    place = F.create_map(*[part for number, phase in enumerate(PHASES, 1) for part in (F.lit(phase), F.lit(number))])
    studies = latest.select("nct_id", "overall_status", "enrollment", F.try_element_at(place, F.col("phase")).alias("reached"))
    drugs = _names(interventions.where(F.col("intervention_type").isin(*DRUG_TYPES)), "drug")
    linked = studies.join(drugs, "nct_id").join(_names(conditions, "condition"), "nct_id")
    return linked.groupBy("condition", "drug").agg(
        F.count("*").alias("studies"), F.count_if(F.col("overall_status") == RECRUITING).alias("recruiting"),
        F.coalesce(F.sum("enrollment"), F.lit(0)).cast("long").alias("enrollment"), F.max("reached").alias("reached"),
    ).select("condition", "drug", "studies", "recruiting", "enrollment", F.get(F.lit(list(PHASES)), F.col("reached") - 1).alias("furthest_phase"))


def overdue_results_by_sponsor(latest: DataFrame, sponsors: DataFrame, as_of: dt.date) -> DataFrame:
    """Per lead sponsor, the trials whose results were due by ``as_of``: posted in time, late or missing.

    Results are due a year after primary completion.  A trial with several leads counts
    for each, and one without a named lead under NULL.
    """
    due_day = F.add_months(parse_registry_date("primary_completion_date"), 12)
    trials = latest.where((F.col("study_type") == "Interventional") & ~F.col("overall_status").eqNullSafe("Withdrawn")).select(
        "nct_id", due_day.alias("due_day"), parse_registry_date("results_first_posted_date").alias("posted")
    ).where(F.col("due_day") <= F.lit(as_of))
    leads = _names(sponsors.where(F.col("lead_or_collaborator") == "lead"), "sponsor")
    on_time = F.coalesce(F.col("posted") <= F.col("due_day"), F.lit(False))
    posted = F.coalesce(F.col("posted") <= F.lit(as_of), F.lit(False))
    return trials.join(leads, "nct_id", "left").groupBy("sponsor").agg(
        F.count("*").alias("due"), F.count_if(on_time).alias("on_time"), F.count_if(posted & ~on_time).alias("late"),
        F.count_if(~posted).alias("missing"),
    )
