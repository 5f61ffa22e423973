"""Every job of the library as a function of (spark, data folder).

Each function opens the tables of ``folder`` (``case_records``,
``municipality_population``, ``municipality_register``, ``view_requests``
as Parquet files), runs one job over the whole tables and returns its result
as a lazy DataFrame. Parameters keep the defaults documented at the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmetrics import streaming
from socialmetrics.operators import (
    approximate,
    comparisons,
    corrections,
    domains,
    dossiers,
    enrich,
    explanations,
    indicators,
    quality,
    regions,
    selection,
    selection_counts,
    timeline,
    uncertainty,
)
from socialmetrics.session import checkpointed, new_work_dir
from socialmetrics.sources import load_municipality_cantons, open_tables


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return enrich.enrich(t.case_records, t.population, t.labels)


# Sources -------------------------------------------------------------------


def load_case_records(spark: SparkSession, folder: str) -> DataFrame:
    """The case-record extract in its declared schema."""
    return open_tables(spark, folder).case_records


def load_population(spark: SparkSession, folder: str) -> DataFrame:
    """The population table in its declared schema."""
    return open_tables(spark, folder).population


def load_municipality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Municipality numbers and trimmed names from the register sheet."""
    return open_tables(spark, folder).labels


# Enrichment ----------------------------------------------------------------


def facts_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Case records with a register entry, with the trimmed name."""
    t = open_tables(spark, folder)
    return enrich.facts_labelled(t.case_records, t.labels)


def population_in_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Population rows of the years present in the labelled case records."""
    t = open_tables(spark, folder)
    return enrich.population_in_scope(t.population, t.case_records, t.labels)


def case_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Every case record classified by the sign of its expense."""
    return enrich.case_classification(open_tables(spark, folder).case_records)


def enrich_case_records(spark: SparkSession, folder: str) -> DataFrame:
    """Case records with name, population and case type."""
    return _enriched(spark, folder)


# Indicator tables ----------------------------------------------------------


def caseload_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Caseload per year, municipality and case type, wide."""
    return indicators.caseload_wide_levels(_enriched(spark, folder), (indicators.DETAIL,))


def caseload_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All-municipality caseload per year and case type, wide."""
    return indicators.caseload_wide_levels(_enriched(spark, folder), (indicators.TOTAL,))


def caseload_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """The long caseload table, detail and ``Alle`` rows."""
    return indicators.caseload_long(indicators.caseload_wide_levels(_enriched(spark, folder)))


def cost_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Cost of social-assistance cases per year and municipality, wide."""
    return indicators.cost_wide_levels(_enriched(spark, folder), (indicators.DETAIL,))


def cost_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All-municipality cost per year, wide."""
    return indicators.cost_wide_levels(_enriched(spark, folder), (indicators.TOTAL,))


def cost_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """The long cost table, detail and ``Alle`` rows."""
    return indicators.cost_long(indicators.cost_wide_levels(_enriched(spark, folder)))


def component_sums(spark: SparkSession, folder: str) -> DataFrame:
    """The 34 component sums per year and municipality and ``Alle``, wide."""
    return indicators.component_sums(_enriched(spark, folder))


def component_shares(spark: SparkSession, folder: str) -> DataFrame:
    """The long component-share table, sorted."""
    return indicators.component_shares_from_sums(indicators.component_sums(_enriched(spark, folder)))


def net_expense_per_person(spark: SparkSession, folder: str) -> DataFrame:
    """Net expense per supported person by year and municipality and ``Alle``."""
    wide = indicators.cost_wide_levels(_enriched(spark, folder))
    return wide.select("year", "municipality_nr", "municipality", "NettoaufwandpP")


# Selections and domains ----------------------------------------------------


def caseload_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Caseload rows for the default selection: every value of every list."""
    t = open_tables(spark, folder)
    return selection.caseload_selection(t.case_records, t.population, t.labels)


def cost_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Cost rows for the default selection: every value of every list."""
    t = open_tables(spark, folder)
    return selection.cost_selection(t.case_records, t.population, t.labels)


def component_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Component-share rows for the default selection: every value."""
    t = open_tables(spark, folder)
    return selection.component_selection(t.case_records, t.population, t.labels)


def municipality_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Selectable municipality names plus ``Alle``."""
    t = open_tables(spark, folder)
    return domains.municipality_domain(t.case_records, t.labels)


def year_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Selectable years, ascending."""
    t = open_tables(spark, folder)
    return domains.year_domain(t.case_records, t.labels)


def component_share_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Each municipality's component shares against the ``Alle`` shares."""
    shares = indicators.component_shares_from_sums(
        indicators.component_sums(_enriched(spark, folder)), ordered=False
    )
    return comparisons.component_share_gap(shares)


# Comparisons ---------------------------------------------------------------


def assistance_rate_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """All-municipality rate with each municipality's population once."""
    return comparisons.assistance_rate_corrected(_enriched(spark, folder))


def cost_per_inhabitant(spark: SparkSession, folder: str) -> DataFrame:
    """Net social-assistance expense per inhabitant."""
    return comparisons.cost_per_inhabitant(_enriched(spark, folder))


def inkasso_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """What collection-only dossiers recover."""
    return comparisons.inkasso_recovery(_enriched(spark, folder))


def canton_caseload(spark: SparkSession, folder: str) -> DataFrame:
    """Caseload per canton, year and case type."""
    t = open_tables(spark, folder)
    enriched = enrich.enrich(t.case_records, t.population, t.labels)
    return comparisons.canton_caseload(enriched, load_municipality_cantons(t.register))


def canton_cost_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Gross and net cost per canton and year."""
    t = open_tables(spark, folder)
    enriched = enrich.enrich(t.case_records, t.population, t.labels)
    return comparisons.canton_cost_indicators(enriched, load_municipality_cantons(t.register))


def size_class_cost_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Net expense per person and rate per municipality size class."""
    return comparisons.size_class_cost_indicators(_enriched(spark, folder))


def year_over_year_cost_change(spark: SparkSession, folder: str) -> DataFrame:
    """Every cost indicator against the previous year."""
    long = indicators.cost_long(indicators.cost_wide_levels(_enriched(spark, folder)))
    return comparisons.year_over_year_change(long)


def municipality_cost_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Municipalities ranked per year by net expense per person."""
    detail = indicators.cost_wide_levels(_enriched(spark, folder), (indicators.DETAIL,))
    return comparisons.municipality_cost_ranking(detail)


# Dossiers ------------------------------------------------------------------


def dossier_support_history(spark: SparkSession, folder: str) -> DataFrame:
    """Span and volume of support per dossier."""
    return dossiers.dossier_support_history(open_tables(spark, folder).case_records)


def dossier_case_type_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Year-to-year flows between case types, entry and exit."""
    return dossiers.dossier_case_type_transitions(open_tables(spark, folder).case_records)


def cross_municipality_dossiers(spark: SparkSession, folder: str) -> DataFrame:
    """Dossiers in more than one municipality in one year."""
    return dossiers.cross_municipality_dossiers(open_tables(spark, folder).case_records)


def household_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Dossiers per number of persons, per year."""
    return dossiers.household_size_distribution(open_tables(spark, folder).case_records)


def top_cost_dossiers(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` dossiers with the highest net expense per year."""
    return dossiers.top_cost_dossiers(_enriched(spark, folder), k)


def dossier_support_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Spells of consecutive support years per dossier."""
    return dossiers.dossier_support_spells(open_tables(spark, folder).case_records)


def support_duration_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of support spells that outlast each number of years."""
    return dossiers.support_duration_survival(open_tables(spark, folder).case_records)


def dossier_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Dossiers moving between municipalities from one year to the next."""
    return dossiers.dossier_moves(open_tables(spark, folder).case_records)


def support_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Regions of municipalities between which case files seldom move."""
    t = open_tables(spark, folder)
    return regions.support_regions(t.case_records, t.labels)


def entry_cohort_costs(spark: SparkSession, folder: str) -> DataFrame:
    """What case files cost in the years after they enter support."""
    return explanations.entry_cohort_costs(open_tables(spark, folder).case_records)


# Explanations and uncertainty ----------------------------------------------


def cost_change_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Changes in net expense by persons, months and cost per month."""
    return explanations.cost_change_decomposition(_enriched(spark, folder))


def case_mix_adjusted_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Net expense beside what the same households cost elsewhere."""
    return explanations.case_mix_adjusted_costs(_enriched(spark, folder))


def component_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Benefits and incomes that case files often have together."""
    return explanations.component_combinations(_enriched(spark, folder))


def net_expense_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Net expense per person with 95% intervals."""
    return uncertainty.net_expense_intervals(_enriched(spark, folder))


def smoothed_assistance_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Assistance rates drawn towards the general level."""
    return uncertainty.smoothed_assistance_rates(_enriched(spark, folder))


# Approximations ------------------------------------------------------------


def approx_dossier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct dossier counts per caseload group."""
    return approximate.approx_dossier_counts(_enriched(spark, folder))


def approx_net_expense_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of net expense per person row and year."""
    return approximate.approx_net_expense_quantiles(_enriched(spark, folder))


def sampled_cost_totals(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    """Yearly expense totals estimated from a Bernoulli sample of rows."""
    return approximate.sampled_cost_totals(_enriched(spark, folder), fraction)


# Data quality --------------------------------------------------------------


def case_record_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Failing rows per data-quality check."""
    t = open_tables(spark, folder)
    return quality.case_record_quality_report(t.case_records, t.population, t.labels)


def duplicate_record_report(spark: SparkSession, folder: str) -> DataFrame:
    """Case records delivered more than once."""
    return quality.duplicate_record_report(open_tables(spark, folder).case_records)


def link_corrected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Case records with corrected ones replaced by their corrections."""
    return corrections.link_corrected_records(open_tables(spark, folder).case_records)


def unmatched_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    """Years and numbers whose rows drop out of the indicators."""
    t = open_tables(spark, folder)
    return quality.unmatched_municipalities(t.case_records, t.population, t.labels)


def label_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Register names shared by several numbers."""
    return quality.label_name_collisions(open_tables(spark, folder).register)


def population_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Population keys with more than one row."""
    return quality.population_key_conflicts(open_tables(spark, folder).population)


# Export times --------------------------------------------------------------


def late_arrivals_by_year(spark: SparkSession, folder: str, late_days: int = 90) -> DataFrame:
    """Rows exported during or long after their support year."""
    return timeline.late_arrivals_by_year(open_tables(spark, folder).case_records, late_days)


def caseload_as_of(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The caseload table counting only rows exported by ``as_of`` (default:
    all rows exported so far)."""
    t = open_tables(spark, folder)
    records = timeline.exported_by(t.case_records, as_of)
    enriched = enrich.enrich(records, t.population, t.labels)
    return indicators.caseload_long(indicators.caseload_wide_levels(enriched))


def annual_extract_cutoff(case_records: DataFrame, days: int = 75) -> tuple[dt.datetime, dt.datetime]:
    """(end of the latest annual extract, latest export time): the extract
    of the last support year closes ``days`` after that year ends; later
    exports are corrections."""
    row = case_records.agg(F.max("N_Jahr"), F.max("exported_at")).first()
    last_year, latest = row[0] or 1970, row[1] or dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)  # no records yet
    cutoff = dt.datetime(last_year + 1, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=days)
    return cutoff, latest


def late_correction_nowcast(spark: SparkSession, folder: str) -> DataFrame:
    """Case records that each year will reach once late corrections are in."""
    return timeline.late_correction_nowcast(open_tables(spark, folder).case_records)


def indicator_revisions(
    spark: SparkSession,
    folder: str,
    before: dt.datetime | None = None,
    after: dt.datetime | None = None,
) -> DataFrame:
    """Cost indicators revised between two export times (default: the end
    of the latest annual extract and the latest export)."""
    t = open_tables(spark, folder)
    if before is None or after is None:
        cutoff, latest = annual_extract_cutoff(t.case_records)
        before = before or cutoff
        after = after or latest

    def costs_as_of(moment):
        records = timeline.exported_by(t.case_records, moment)
        enriched = enrich.enrich(records, t.population, t.labels)
        return indicators.cost_long(indicators.cost_wide_levels(enriched))

    return timeline.revisions(
        costs_as_of(before), costs_as_of(after), ["year", "municipality_nr", "municipality", "name"]
    )


# Jobs that write -----------------------------------------------------------


# Dashboard requests --------------------------------------------------------


def selection_dossier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct case files that each saved request covers as a whole."""
    patterns = selection_counts.presence_patterns(_enriched(spark, folder))
    return selection_counts.selection_dossier_counts(open_tables(spark, folder).view_requests, patterns)


# Streams -------------------------------------------------------------------


def _extract_files(folder: str, name: str) -> str:
    """Glob of the extract files of table ``name`` in ``folder``: the table
    itself and any further extract delivered beside it."""
    return f"{folder.rstrip('/')}/{name}*.parquet"


# Analytics -----------------------------------------------------------------


def _cost_detail(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.cost_wide_levels(_enriched(spark, folder), (indicators.DETAIL,))


def caseload_corrected_rate(spark: SparkSession, folder: str) -> DataFrame:
    """The long caseload table with the corrected all-municipality rate."""
    wide = comparisons.caseload_with_corrected_rate(_enriched(spark, folder))
    return indicators.caseload_long(wide)


# Known amounts and model quality ------------------------------------------
