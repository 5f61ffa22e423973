"""The three indicator tables: caseload (A), costs (B) and components (C).

Each table has two levels: the detail level (year, municipality[, case type]) and
the total level (year[, case type]) labelled ``Alle``. Sums are taken per
municipality, and those few rows are added up for the total. Distinct dossiers
can't be added up (one may be seen in two municipalities), so a second, narrow
pass counts them at both levels.

Semantics kept on purpose:

* a sum is NULL as soon as one input is NULL (see ``null_mask``),
* a NULL dossier number counts as one distinct dossier,
* ratios are NULL instead of infinite or an error when the divisor is 0,
* the ``Alle`` rate divides by the population summed over person rows, so each
  municipality's population counts once per person. This understates the rate;
  ``assistance_rate_corrected`` gives the rate with each population once.

The aggregation works on "measure rows": either one row per enriched record, or
partial sums per group with the different dossiers beside them, as the streaming
jobs keep them. Both give the same result because every measure is a sum, a max
or a distinct count over the dossier column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialmetrics.catalogue import (
    CASELOAD_INDICATORS,
    COMPONENTS,
    COST_INDICATORS,
    TOTAL_LABEL,
)
from socialmetrics.functions import distinct_count_null_as_value, null_mask, ratio, strict
from socialmetrics.operators.enrich import social_assistance_rows

DETAIL_KEYS = ("year", "municipality_nr", "municipality")
COST_MONEY = ("N_Aufwand", "N_Ertrag")
COMPONENT_MONEY = ("N_TotalOU",) + tuple(col for _, col in COMPONENTS)

# Bit positions in the NULL mask: months, population, then the money columns.
_MONTHS_BIT = 0
_POP_BIT = 1
_MONEY_BIT0 = 2

DETAIL = "detail"
TOTAL = "total"
BOTH = (DETAIL, TOTAL)


def measure_rows(enriched: DataFrame, money: Sequence[str]) -> DataFrame:
    """One measure row per enriched record: keys, dossier, and the additive
    parts of every measure (row count, sums, population max and sum, NULL mask).
    """
    return enriched.select(
        F.col("N_Jahr").alias("year"),
        F.col("N_GemeindeNr").alias("municipality_nr"),
        F.col("GDENAME").alias("municipality"),
        "case_type",
        "N_DossierNr",
        F.lit(1).cast("bigint").alias("_rows"),
        F.col("N_AzMonate").cast("bigint").alias("_months"),
        F.col("Einwohnerzahl").alias("_pop_max"),
        F.col("Einwohnerzahl").alias("_pop_sum"),
        *[F.col(c) for c in money],
        null_mask(["N_AzMonate", "Einwohnerzahl", *money]).alias("_mask"),
    )


def group_partials(measures: DataFrame, money: Sequence[str]) -> DataFrame:
    """The additive parts of measure rows, added up per year, municipality and case type.

    Used by the incremental jobs: partials of several batches can be stored, added up
    again and given to :func:`aggregate_levels`, beside :func:`dossier_keys`.
    """
    return measures.groupBy(*DETAIL_KEYS, "case_type").agg(
        F.sum("_rows").alias("_rows"),
        F.sum("_months").alias("_months"),
        F.max("_pop_max").alias("_pop_max"),
        F.sum("_pop_sum").alias("_pop_sum"),
        *[F.sum(c).alias(c) for c in money],
        F.bit_or("_mask").alias("_mask"),
    )


def dossier_keys(measures: DataFrame) -> DataFrame:
    """The different dossiers per year, municipality and case type: what exact distinct
    counts need to know of earlier batches."""
    return measures.select(*DETAIL_KEYS, "case_type", "N_DossierNr").distinct()


def aggregate_levels(
    measures: DataFrame,
    money: Sequence[str],
    by_case_type: bool,
    levels: Sequence[str] = BOTH,
    dossiers: DataFrame | None = None,
) -> DataFrame:
    """Aggregate measure rows at the detail and/or total level. Dossiers are counted in
    ``dossiers`` if ``measures`` are partial sums, which no longer have them.

    Returns the keys, ``_is_total``, ``Dossier``, ``Personen`` and the raw
    aggregates (``_months``, ``_pop_max``, ``_pop_sum``, money sums, ``_mask``)
    from which the table measures are derived.

    The additive measures and the distinct dossier count are two separate
    aggregations joined on the group keys. The sums shrink to one row per
    group in every task before the shuffle; only the distinct count needs a
    shuffle at (group, dossier) grain, and it carries three narrow columns
    instead of every money buffer. Both branches prune the scan to the columns
    they read.
    """
    detail = [*DETAIL_KEYS] + (["case_type"] if by_case_type else [])
    total = ["year"] + (["case_type"] if by_case_type else [])
    sums = [
        F.sum("_rows").alias("Personen"),
        F.sum("_months").alias("_months"),
        F.max("_pop_max").alias("_pop_max"),
        F.sum("_pop_sum").alias("_pop_sum"),
        *[F.sum(c).alias(c) for c in money],
        F.bit_or("_mask").alias("_mask"),
    ]
    seen = measures if dossiers is None else dossiers
    if tuple(levels) == (DETAIL,):
        keys = detail
        grouped = measures.groupBy(*detail)
        counted = seen.select(*detail, "N_DossierNr").groupBy(*detail)
        tag = F.lit(0)
    elif tuple(levels) == (TOTAL,):
        keys = total
        grouped = measures.groupBy(*total)
        counted = seen.select(*total, "N_DossierNr").groupBy(*total)
        tag = F.lit(1)
    else:
        keys = detail
        by_municipality = measures.groupBy(*detail).agg(*sums)
        grouped = by_municipality.groupingSets([detail, total], *detail)
        sums = _sums_of_sums(by_municipality, len(detail))
        counted = seen.select(*detail, "N_DossierNr").groupingSets([detail, total], *detail)
        tag = F.grouping("municipality_nr")
    left = grouped.agg(tag.alias("_grouping"), *sums)
    right = counted.agg(tag.alias("_grouping"), distinct_count_null_as_value("N_DossierNr").alias("Dossier"))
    on = [left[k].eqNullSafe(right[k]) for k in [*keys, "_grouping"]]
    out = left.join(right, on, "inner").select(left["*"], right["Dossier"])
    out = out.withColumn("_is_total", F.col("_grouping") == 1).drop("_grouping")
    if "municipality_nr" not in keys:
        out = out.withColumn("municipality_nr", F.lit(None).cast("bigint")).withColumn(
            "municipality", F.lit(TOTAL_LABEL)
        )
    else:
        out = out.withColumn(
            "municipality",
            F.when(F.col("_is_total"), F.lit(TOTAL_LABEL)).otherwise(F.col("municipality")),
        )
    return out


def _sums_of_sums(by_municipality: DataFrame, n_keys: int) -> list[Column]:
    """The aggregates after the first ``n_keys`` columns, combined over groups and
    in the types they have."""
    combine = {"_pop_max": F.max, "_mask": F.bit_or}
    return [
        combine.get(field.name, F.sum)(field.name).cast(field.dataType).alias(field.name)
        for field in by_municipality.schema.fields[n_keys:]
    ]


def _mask() -> Column:
    return F.col("_mask")


def _money(col: str, money: Sequence[str]) -> Column:
    return strict(F.col(col), _mask(), _MONEY_BIT0 + list(money).index(col))


def _person_months() -> Column:
    return strict(F.col("_months"), _mask(), _MONTHS_BIT)


def caseload_from_levels(agg: DataFrame) -> DataFrame:
    """Caseload measures: Dossier, Personen, Quote and PUMt."""
    detail_rate = ratio(F.col("Personen"), F.col("_pop_max"))
    total_rate = ratio(F.col("Personen"), strict(F.col("_pop_sum"), _mask(), _POP_BIT))
    return agg.select(
        F.col("year").cast("int").alias("year"),
        F.col("municipality_nr").cast("bigint").alias("municipality_nr"),
        F.col("municipality").cast("string").alias("municipality"),
        F.col("case_type").cast("string").alias("case_type"),
        F.col("Dossier").cast("bigint").alias("Dossier"),
        F.col("Personen").cast("bigint").alias("Personen"),
        F.when(F.col("_is_total"), total_rate).otherwise(detail_rate).alias("Quote"),
        _person_months().cast("bigint").alias("PUMt"),
    )


def cost_from_levels(agg: DataFrame, money: Sequence[str] = COST_MONEY) -> DataFrame:
    """Cost measures: the nine indicators of the cost table, wide.

    ``money`` is the money-column layout the aggregate was built with (it
    fixes the NULL-mask bits); it must contain expense and income."""
    aufwand = _money("N_Aufwand", money)
    ertrag = _money("N_Ertrag", money)
    netto = aufwand - ertrag
    pumt = _person_months()
    return agg.select(
        F.col("year").cast("int").alias("year"),
        F.col("municipality_nr").cast("bigint").alias("municipality_nr"),
        F.col("municipality").cast("string").alias("municipality"),
        F.col("Dossier").cast("bigint").alias("Dossier"),
        F.col("Personen").cast("bigint").alias("Personen"),
        pumt.cast("bigint").alias("PUMt"),
        aufwand.alias("Aufwand"),
        ertrag.alias("Ertrag"),
        ratio(ertrag, aufwand).alias("Ertragsanteil"),
        netto.alias("Nettoaufwand"),
        ratio(netto, F.col("Personen")).alias("NettoaufwandpP"),
        ratio(netto, pumt).alias("NettoaufwandpPm"),
    )


def component_sums_from_levels(agg: DataFrame) -> DataFrame:
    """Component measures, wide: counts, population summed over person rows,
    ordinary support expense and the 34 component sums."""
    return agg.select(
        F.col("year").cast("int").alias("year"),
        F.col("municipality_nr").cast("bigint").alias("municipality_nr"),
        F.col("municipality").cast("string").alias("municipality"),
        F.col("Dossier").cast("bigint").alias("Dossier"),
        F.col("Personen").cast("bigint").alias("Personen"),
        _person_months().cast("bigint").alias("PUMt"),
        strict(F.col("_pop_sum"), _mask(), _POP_BIT).cast("bigint").alias("Einwohner"),
        _money("N_TotalOU", COMPONENT_MONEY).alias("TotalOrdUnterstAufw"),
        *[_money(col, COMPONENT_MONEY).alias(name) for name, col in COMPONENTS],
    )


# ---------------------------------------------------------------------------
# Wide tables from enriched rows


def caseload_wide_levels(enriched: DataFrame, levels: Sequence[str] = BOTH) -> DataFrame:
    """Caseload per year, municipality and case type (a NULL case type is its
    own group), and/or the ``Alle`` rows per year and case type."""
    measures = measure_rows(enriched, ())
    return caseload_from_levels(aggregate_levels(measures, (), True, levels))


def cost_wide_levels(enriched: DataFrame, levels: Sequence[str] = BOTH) -> DataFrame:
    """Cost of social-assistance rows per year and municipality and/or ``Alle``."""
    social = social_assistance_rows(enriched)
    measures = measure_rows(social, COST_MONEY)
    return cost_from_levels(aggregate_levels(measures, COST_MONEY, False, levels))


def component_sums(enriched: DataFrame, levels: Sequence[str] = BOTH) -> DataFrame:
    """The 34 component sums of social-assistance rows, detail and ``Alle``."""
    social = social_assistance_rows(enriched)
    measures = measure_rows(social, COMPONENT_MONEY)
    return component_sums_from_levels(aggregate_levels(measures, COMPONENT_MONEY, False, levels))


# ---------------------------------------------------------------------------
# Long tables


def caseload_long(wide: DataFrame, indicators: Sequence[str] = CASELOAD_INDICATORS) -> DataFrame:
    """Unpivot the caseload table: name and double value per indicator.

    ``PUMt`` is published as ``Personen-Monate``. Only the requested
    indicators are unpivoted, so unused aggregates are pruned from the plan.
    """
    source = {
        "Dossier": F.col("Dossier"),
        "Personen": F.col("Personen"),
        "Quote": F.col("Quote"),
        "Personen-Monate": F.col("PUMt"),
    }
    wanted = [n for n in CASELOAD_INDICATORS if n in set(indicators)]
    ids = ["year", "municipality_nr", "municipality", "case_type"]
    return _unpivot(wide, ids, {n: source[n] for n in wanted})


def cost_long(wide: DataFrame, indicators: Sequence[str] = COST_INDICATORS) -> DataFrame:
    """Unpivot the cost table: nine indicators, values as doubles."""
    wanted = [n for n in COST_INDICATORS if n in set(indicators)]
    ids = ["year", "municipality_nr", "municipality"]
    return _unpivot(wide, ids, {n: F.col(n) for n in wanted})


def component_shares_from_sums(
    sums: DataFrame, components: Sequence[str] | None = None, ordered: bool = True
) -> DataFrame:
    """Each component as a share of ordinary support expense, long.

    value = component sum / TotalOrdUnterstAufw, both as doubles, NULL when
    either is NULL or the divisor is 0. Rows ordered by municipality (binary),
    name, year.
    """
    names = [n for n, _ in COMPONENTS if components is None or n in set(components)]
    ids = [
        "year", "municipality_nr", "municipality", "Dossier", "Personen", "PUMt", "Einwohner",
        "TotalOrdUnterstAufw",
    ]
    base = sums.withColumn("TotalOrdUnterstAufw", F.col("TotalOrdUnterstAufw").cast("double"))
    long = _unpivot(base, ids, {n: F.col(n) for n in names})
    shares = long.withColumn("value", ratio(F.col("value"), F.col("TotalOrdUnterstAufw")))
    if ordered:
        shares = shares.orderBy("municipality", "name", "year", "municipality_nr")
    return shares


def _unpivot(wide: DataFrame, ids: Sequence[str], values: dict[str, Column]) -> DataFrame:
    """Long form with ``name`` and double ``value``; NULL values stay as rows.

    An empty indicator list gives an empty table with the same schema.
    """
    if not values:
        return wide.select(
            *ids, F.lit(None).cast("string").alias("name"), F.lit(None).cast("double").alias("value")
        ).where(F.lit(False))
    staged = wide.select(*ids, *[col.cast("double").alias(name) for name, col in values.items()])
    return staged.unpivot(
        list(ids), [F.col(f"`{n}`") for n in values], "name", "value"
    )
