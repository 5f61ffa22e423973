"""Enrichment of the case records: names, populations and case type.

Both dimensions are small and fixed in size (a few thousand municipalities,
one population row per year and municipality), so they are broadcast after a
size check and the case records are never shuffled for the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialmetrics.catalogue import CASE_RECORD_COLUMNS, COLLECTION_ONLY, SOCIAL_ASSISTANCE
from socialmetrics.operators.joins import bounded_broadcast


def case_type(expense: Column | str = "N_Aufwand") -> Column:
    """``SHDossier`` for positive expense, ``InkassoDossier`` for zero or
    negative expense, NULL when the expense is missing.

    Deliberately no ``otherwise``: a missing expense must not be classified.
    """
    col = F.col(expense) if isinstance(expense, str) else expense
    return F.when(col > 0, F.lit(SOCIAL_ASSISTANCE)).when(col <= 0, F.lit(COLLECTION_ONLY))


def social_assistance_rows(df: DataFrame) -> DataFrame:
    """Rows of social-assistance cases (positive expense).

    Filtering on the expense itself rather than on the derived case type
    lets the predicate reach the Parquet scan as a pushed filter."""
    return df.where(F.col("N_Aufwand") > 0)


def collection_only_rows(df: DataFrame) -> DataFrame:
    """Rows of collection-only cases (zero or negative expense)."""
    return df.where(F.col("N_Aufwand") <= 0)


def case_classification(case_records: DataFrame) -> DataFrame:
    """Every case record with its year, municipality, dossier, expense and
    case type; no join, so every row appears."""
    return case_records.select(
        "N_Jahr", "N_GemeindeNr", "N_DossierNr", "N_Aufwand", case_type().alias("case_type")
    )


def label_dimension(labels: DataFrame) -> DataFrame:
    """Distinct (number, trimmed name) pairs with a number, ready to join."""
    return labels.where(F.col("N_GemeindeNr").isNotNull()).dropDuplicates(
        ["N_GemeindeNr", "GDENAME"]
    )


def population_dimension(population: DataFrame) -> DataFrame:
    """Population rows with both keys, exact repeats counted once."""
    return (
        population.where(F.col("Jahr").isNotNull() & F.col("ID_Gemeinde").isNotNull())
        .select("Jahr", "ID_Gemeinde", "Einwohnerzahl")
        .distinct()
    )


def facts_labelled(case_records: DataFrame, labels: DataFrame) -> DataFrame:
    """Case records whose municipality number is in the register, with the
    trimmed name ``GDENAME``. Rows with a NULL or unlisted number drop out."""
    return case_records.join(
        bounded_broadcast(label_dimension(labels)), on="N_GemeindeNr", how="inner"
    ).select(*CASE_RECORD_COLUMNS, "GDENAME")


def population_in_scope(
    population: DataFrame, case_records: DataFrame, labels: DataFrame
) -> DataFrame:
    """Population rows whose year occurs among the labelled case records.

    The year list is an aggregate of the facts with one row per year, so the
    semi join is turned into a broadcast by adaptive execution at run time.
    """
    years = facts_labelled(case_records, labels).select("N_Jahr").distinct()
    return population.join(
        years, population["Jahr"] == years["N_Jahr"], "left_semi"
    ).select("ID_Gemeinde", "Einwohnerzahl", "Jahr")


def enrich(case_records: DataFrame, population: DataFrame, labels: DataFrame) -> DataFrame:
    """Case records joined to municipality names and populations, classified.

    A row is kept when its number is in the register and its (year, number)
    has a population row; NULL keys never match. Exactly repeated population
    rows count once; a row matching several distinct population rows appears
    once per match. Adds ``Einwohnerzahl``, ``GDENAME`` and ``case_type``.
    """
    pop = bounded_broadcast(population_dimension(population))
    labelled = facts_labelled(case_records, labels)
    joined = labelled.join(
        pop,
        (labelled["N_Jahr"] == pop["Jahr"]) & (labelled["N_GemeindeNr"] == pop["ID_Gemeinde"]),
        "inner",
    )
    return joined.select(
        *[labelled[c] for c in CASE_RECORD_COLUMNS],
        pop["Einwohnerzahl"],
        labelled["GDENAME"],
        case_type(labelled["N_Aufwand"]).alias("case_type"),
    )
