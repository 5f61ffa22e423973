"""Selections of the indicator tables, as the dashboard charts receive them.

A selection is a list per dimension: ``None`` applies no filter, an empty list
selects nothing, values match exactly (case, blanks and Unicode form count).

Where a filter is placed matters for both the answer and the cost:

* years (and, for the caseload table, case types) are part of every grouping
  set, so they are applied to the case records before aggregating, case types
  as a range of the expense; both filters reach the Parquet scan;
* indicators are applied by unpivoting only the chosen ones, so aggregates no
  chosen indicator needs (for example the distinct dossier count) are pruned;
* municipalities are applied after aggregating, otherwise ``Alle`` would cover
  only the chosen municipalities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialmetrics.catalogue import (
    CASELOAD_INDICATORS,
    COLLECTION_ONLY,
    COMPONENT_NAMES,
    COST_INDICATORS,
    SOCIAL_ASSISTANCE,
)
from socialmetrics.operators.enrich import enrich
from socialmetrics.operators.indicators import (
    caseload_long,
    caseload_wide_levels,
    component_shares_from_sums,
    component_sums,
    cost_long,
    cost_wide_levels,
)


def member_of(col: str, values: Sequence | None) -> Column:
    """``col IN values``; TRUE for ``None`` (no filter), FALSE for ``[]``."""
    if values is None:
        return F.lit(True)
    values = list(values)
    if not values:
        return F.lit(False)
    return F.col(col).isin(values)


def of_case_types(case_types: Sequence[str] | None) -> Column:
    """Rows of the chosen case types, stated by the sign of their expense."""
    if case_types is None:
        return F.lit(True)
    expense = F.col("N_Aufwand")
    chosen = F.lit(False)
    if SOCIAL_ASSISTANCE in case_types:
        chosen = chosen | (expense > 0)
    if COLLECTION_ONLY in case_types:
        chosen = chosen | (expense <= 0)
    return chosen


def _chosen(all_names: Sequence[str], chosen: Sequence[str] | None) -> Sequence[str]:
    return list(all_names) if chosen is None else [n for n in all_names if n in set(chosen)]


def caseload_selection(
    case_records: DataFrame,
    population: DataFrame,
    labels: DataFrame,
    years: Sequence[int] | None = None,
    municipalities: Sequence[str] | None = None,
    case_types: Sequence[str] | None = None,
    indicators: Sequence[str] | None = None,
) -> DataFrame:
    """Rows of the long caseload table in the chosen years, municipalities,
    case types and indicators. ``Alle`` always covers every municipality; rows
    with a NULL case type pass only when no case-type list is given."""
    facts = case_records.where(member_of("N_Jahr", years)).where(of_case_types(case_types))
    enriched = enrich(facts, population, labels)
    long = caseload_long(caseload_wide_levels(enriched), _chosen(CASELOAD_INDICATORS, indicators))
    return long.where(member_of("municipality", municipalities))


def cost_selection(
    case_records: DataFrame,
    population: DataFrame,
    labels: DataFrame,
    years: Sequence[int] | None = None,
    municipalities: Sequence[str] | None = None,
    indicators: Sequence[str] | None = None,
    case_types: Sequence[str] | None = None,
) -> DataFrame:
    """Rows of the long cost table in the chosen years, municipalities and
    indicators. A case-type choice is ignored: costs cover social-assistance
    rows only."""
    facts = case_records.where(member_of("N_Jahr", years))
    enriched = enrich(facts, population, labels)
    long = cost_long(cost_wide_levels(enriched), _chosen(COST_INDICATORS, indicators))
    return long.where(member_of("municipality", municipalities))


def component_selection(
    case_records: DataFrame,
    population: DataFrame,
    labels: DataFrame,
    years: Sequence[int] | None = None,
    municipalities: Sequence[str] | None = None,
    indicators: Sequence[str] | None = None,
    case_types: Sequence[str] | None = None,
) -> DataFrame:
    """Rows of the component-share table in the chosen years, municipalities
    and components, in the table's order. A case-type choice is ignored."""
    facts = case_records.where(member_of("N_Jahr", years))
    enriched = enrich(facts, population, labels)
    shares = component_shares_from_sums(
        component_sums(enriched), _chosen(COMPONENT_NAMES, indicators), ordered=False
    )
    return shares.where(member_of("municipality", municipalities)).orderBy(
        "municipality", "name", "year", "municipality_nr"
    )
