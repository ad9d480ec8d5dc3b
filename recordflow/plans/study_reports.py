"""Reports over the study registry: data-quality profiles and domain summaries.

"Current studies" means :func:`recordflow.plans.studies.latest_study_versions`
(one row per ``nct_id``).  Names compared across studies (conditions,
sponsors, interventions) are normalised with
:func:`recordflow.functions.text.normalise_name`.

Distinct counts use Spark's distinct-aggregate rewrite (or an explicit
two-step aggregation), never per-key sets of unbounded size; top-k reports let
Spark insert a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.dates import is_unreadable_date, parse_registry_date
from recordflow.functions.text import with_normalised_name
from recordflow.operators.components import connected_components
from recordflow.sources.tables import STUDY_CHILD_TABLES, STUDY_DATE_COLUMNS


def duplicate_study_keys(studies: DataFrame) -> DataFrame:
    """Registry numbers with two or more study rows: rows, distinct rows (all
    columns, NULLs equal) and the latest parsed update date."""
    per_row = studies.groupBy(*studies.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy("nct_id").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max(parse_registry_date("last_update_posted_date")).alias("latest_update"),
    )
    return per_key.where(F.col("rows") >= 2)


def orphan_child_rows(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Per child table: rows with a NULL registry number, rows naming a study
    absent from ``studies`` and how many distinct such numbers there are."""
    tall = None
    for name in STUDY_CHILD_TABLES:
        part = tables[name].groupBy("nct_id").agg(F.count(F.lit(1)).alias("n")).withColumn(
            "table_name", F.lit(name)
        )
        tall = part if tall is None else tall.unionByName(part)
    known = tables["studies"].select("nct_id").distinct().withColumn("_known", F.lit(True))
    flagged = tall.join(known, "nct_id", "left")
    orphan = F.col("nct_id").isNotNull() & F.col("_known").isNull()
    counts = flagged.groupBy("table_name").agg(
        F.sum(F.when(F.col("nct_id").isNull(), F.col("n")).otherwise(0)).cast("long").alias("null_key_rows"),
        F.sum(F.when(orphan, F.col("n")).otherwise(0)).cast("long").alias("orphan_rows"),
        F.count(F.when(orphan, 1)).cast("long").alias("orphan_keys"),
    )
    names = spark.createDataFrame([(n,) for n in STUDY_CHILD_TABLES], "table_name string")
    zero = F.lit(0).cast("long")
    return names.join(counts, "table_name", "left").select(
        "table_name",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("null_key_rows", "orphan_rows", "orphan_keys")],
    )


def invalid_study_dates(studies: DataFrame) -> DataFrame:
    """Date texts that are present but unreadable: one row per study row and column."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text")) for c in STUDY_DATE_COLUMNS])
    )
    return (
        studies.select("nct_id", cells.alias("c"))
        .select("nct_id", "c.column_name", "c.raw_text")
        .where(is_unreadable_date("raw_text"))
    )


def studies_by_status_phase(latest: DataFrame) -> DataFrame:
    return latest.groupBy("overall_status", "phase").agg(F.count(F.lit(1)).alias("studies"))


def condition_frequency(conditions: DataFrame) -> DataFrame:
    """Studies, mentions and stored spellings per normalised condition name."""
    named = with_normalised_name(conditions, "name", "condition").where(F.col("condition").isNotNull())
    return named.groupBy("condition").agg(
        F.countDistinct("nct_id").alias("studies"),
        F.count(F.lit(1)).alias("mentions"),
        F.countDistinct("name").alias("spellings"),
    )


def top_conditions_by_phase(latest: DataFrame, conditions: DataFrame, k: int = 10) -> DataFrame:
    """Per phase, the ``k`` conditions named by most current studies (ties by name)."""
    named = with_normalised_name(conditions.select("nct_id", "name"), "name", "condition").where(
        F.col("condition").isNotNull()
    )
    pairs = latest.select("nct_id", "phase").join(named, "nct_id").select(
        "phase", "condition", "nct_id"
    ).distinct()
    counts = pairs.groupBy("phase", "condition").agg(F.count(F.lit(1)).alias("studies"))
    order = Window.partitionBy("phase").orderBy(F.col("studies").desc(), F.col("condition").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("phase", F.col("rank").cast("int"), "condition", "studies")


def sponsor_portfolio(sponsors: DataFrame) -> DataFrame:
    """Per normalised sponsor: studies, studies it leads and its funder classes."""
    named = with_normalised_name(sponsors, "name", "sponsor").where(F.col("sponsor").isNotNull())
    return named.groupBy("sponsor").agg(
        F.countDistinct("nct_id").alias("studies"),
        F.countDistinct(F.when(F.col("lead_or_collaborator") == "lead", F.col("nct_id"))).alias(
            "lead_studies"
        ),
        # funder classes are a handful of codes per sponsor
        F.array_sort(F.collect_set("agency_class")).alias("classes"),
    )


def country_site_counts(facilities: DataFrame) -> DataFrame:
    return facilities.groupBy("country").agg(
        F.count(F.lit(1)).alias("sites"),
        F.countDistinct("nct_id").alias("studies"),
        F.countDistinct("state").alias("states"),
    )


def enrollment_by_condition_term(latest: DataFrame, browse_terms: DataFrame) -> DataFrame:
    """Per condition vocabulary term: current studies carrying it and their enrolment."""
    terms = (
        browse_terms.where((F.col("vocabulary") == "condition") & F.col("mesh_term").isNotNull())
        .select("mesh_term", "nct_id")
        .distinct()
    )
    joined = terms.join(latest.select("nct_id", "enrollment"), "nct_id")
    agg = joined.groupBy("mesh_term").agg(
        F.count(F.lit(1)).alias("studies"),
        F.count("enrollment").alias("enrolled_studies"),
        F.sum("enrollment").cast("long").alias("total_enrollment"),
    )
    mean = F.when(F.col("enrolled_studies") > 0, F.col("total_enrollment") / F.col("enrolled_studies"))
    return agg.withColumn("mean_enrollment", mean.cast("double"))


def trial_durations(latest: DataFrame) -> DataFrame:
    start = parse_registry_date("start_date")
    done = parse_registry_date("primary_completion_date")
    return latest.select(
        "nct_id", "phase", start.alias("start"), done.alias("primary_completion"),
        F.datediff(done, start).cast("int").alias("days"),
    )


def approx_duration_quantiles_by_phase(durations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per phase: exact count and approximate median and 90th percentile of days."""
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return (
        durations.where(F.col("days").isNotNull())
        .groupBy("phase")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("phase", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))
    )


def outcome_type_variants(design_outcomes: DataFrame) -> DataFrame:
    """Stored outcome type spellings and whether the primary-outcome rule counts them."""
    agg = design_outcomes.groupBy("outcome_type").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("nct_id").alias("studies")
    )
    return agg.select(
        "outcome_type", "rows", "studies",
        F.lower(F.trim("outcome_type")).alias("normalised"),
        F.coalesce(F.col("outcome_type") == "primary", F.lit(False)).alias("counted_as_primary"),
    )


def condition_term_agreement(
    latest: DataFrame, conditions: DataFrame, browse_terms: DataFrame
) -> DataFrame:
    """Per current study: distinct normalised conditions, condition terms and how
    many conditions match a term."""
    conds = with_normalised_name(conditions.select("nct_id", "name"), "name", "t").where(
        F.col("t").isNotNull()
    ).select("nct_id", "t").distinct().withColumn("_c", F.lit(1))
    terms = with_normalised_name(
        browse_terms.where(F.col("vocabulary") == "condition").select("nct_id", "mesh_term"), "mesh_term", "t"
    ).where(F.col("t").isNotNull()).select("nct_id", "t").distinct().withColumn("_m", F.lit(1))
    both = conds.join(terms, ["nct_id", "t"], "full")
    per_study = both.groupBy("nct_id").agg(
        F.count("_c").alias("conditions"),
        F.count("_m").alias("terms"),
        F.count(F.when(F.col("_c").isNotNull() & F.col("_m").isNotNull(), 1)).alias("matched"),
    )
    out = latest.select("nct_id").join(per_study, "nct_id", "left")
    return out.select(
        "nct_id", *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in ("conditions", "terms", "matched")]
    )


def intervention_synonyms(interventions: DataFrame) -> DataFrame:
    """Per normalised intervention name: rows, studies and all normalised synonyms."""
    named = with_normalised_name(interventions, "name", "_name").where(F.col("_name").isNotNull())
    counts = named.groupBy(F.col("_name").alias("name")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("nct_id").alias("studies")
    )
    syns = (
        with_normalised_name(
            named.select(F.col("_name").alias("name"), F.explode("other_names").alias("raw")), "raw", "s"
        )
        .select("name", "s")
        .where(F.col("s").isNotNull())
        .distinct()
        .groupBy("name")
        .agg(F.array_sort(F.collect_list("s")).alias("synonyms"))
    )
    empty = F.array().cast("array<string>")
    return counts.join(syns, "name", "left").select(
        "name", "rows", "studies", F.coalesce(F.col("synonyms"), empty).alias("synonyms")
    )


def largest_site_networks(studies: DataFrame, facilities: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` studies with most sites (ties by registry number) and their countries."""
    sites = facilities.groupBy("nct_id").agg(
        F.count(F.lit(1)).alias("sites"), F.countDistinct("country").alias("countries")
    )
    cands = studies.select("nct_id").distinct().join(sites, "nct_id", "left").select(
        "nct_id",
        F.coalesce(F.col("sites"), F.lit(0)).cast("long").alias("sites"),
        F.coalesce(F.col("countries"), F.lit(0)).cast("long").alias("countries"),
    )
    top = cands.orderBy(F.col("sites").desc(), F.col("nct_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("sites").desc(), F.col("nct_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "nct_id", "sites", "countries")


_CHILD_COUNTS = (
    "conditions", "condition_terms", "intervention_terms", "interventions", "other_names", "ids",
    "sponsors", "primary_outcomes", "outcomes", "facilities", "designs",
)


def study_child_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per distinct study: row counts of each child table (one shuffle for all)."""
    def part(df: DataFrame, kind, n=F.lit(1)) -> DataFrame:
        k = F.lit(kind) if isinstance(kind, str) else kind
        return df.select("nct_id", k.alias("kind"), n.cast("long").alias("n"))

    bt = tables["browse_terms"].where(F.col("vocabulary").isin("condition", "intervention"))
    outcomes = tables["design_outcomes"]
    iv = tables["interventions"]
    parts = [
        part(tables["conditions"], "conditions"),
        part(bt, F.when(F.col("vocabulary") == "condition", "condition_terms").otherwise("intervention_terms")),
        part(iv, "interventions"),
        part(iv, "other_names", F.when(F.col("other_names").isNull(), 0).otherwise(F.size("other_names"))),
        part(tables["id_information"], "ids"),
        part(tables["sponsors"], "sponsors"),
        part(outcomes.where(F.col("outcome_type") == "primary"), "primary_outcomes"),
        part(outcomes, "outcomes"),
        part(tables["facilities"], "facilities"),
        part(tables["designs"], "designs"),
    ]
    tall = parts[0]
    for p in parts[1:]:
        tall = tall.unionByName(p)
    tall = tall.where(F.col("nct_id").isNotNull())
    per_study = tall.groupBy("nct_id").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).cast("long").alias(k) for k in _CHILD_COUNTS]
    )
    keys = tables["studies"].select("nct_id").distinct()
    return keys.join(per_study, "nct_id", "left").select(
        "nct_id", *[F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k) for k in _CHILD_COUNTS]
    )


def _star_edges(members: DataFrame, group: str, node: str) -> DataFrame:
    """Edges joining every member of a group to the group's smallest member:
    linear in the group size (a star), never all pairs."""
    smallest = members.groupBy(group).agg(F.min(node).alias("_root"))
    return (
        members.join(smallest, group)
        .where(F.col(node) != F.col("_root"))
        .select(F.col("_root").alias("src"), F.col(node).alias("dst"))
    )


def sponsor_network_components(sponsors: DataFrame) -> DataFrame:
    """Sponsors connected by any chain of shared studies form one network; each
    sponsor gets its network's smallest name and size."""
    named = with_normalised_name(sponsors.select("nct_id", "name"), "name", "sponsor").where(
        F.col("sponsor").isNotNull()
    ).select("nct_id", "sponsor")
    nodes = named.select(F.col("sponsor").alias("node")).distinct()
    members = named.where(F.col("nct_id").isNotNull()).distinct()
    comps = connected_components(nodes, _star_edges(members, "nct_id", "sponsor"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("sponsor"), F.col("component").alias("network"), "size"
    )


def linked_registrations(studies: DataFrame, id_information: DataFrame) -> DataFrame:
    """Studies sharing any identifier, directly or through a chain, form one group;
    only groups of two or more studies are returned."""
    ident = F.upper(F.trim("id_value"))
    links = (
        id_information.select("nct_id", ident.alias("ident"))
        .where(F.col("ident").isNotNull() & (F.col("ident") != ""))
        .join(studies.select("nct_id").distinct(), "nct_id", "left_semi")
        .distinct()
    )
    nodes = links.select(F.col("nct_id").alias("node")).distinct()
    comps = connected_components(nodes, _star_edges(links, "ident", "nct_id"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        comps.join(sizes, "component")
        .where(F.col("group_size") >= 2)
        .select(F.col("node").alias("nct_id"), F.col("component").alias("group_id"), "group_size")
    )
