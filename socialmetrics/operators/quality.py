"""Data-quality views of the inputs: what the indicators drop or turn NULL.

The register and population key sets are small and fixed in size, so every
match check is a broadcast left join that keeps the case records in place.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from socialmetrics.catalogue import CASE_RECORD_COLUMNS, MONEY_COLUMNS
from socialmetrics.functions import distinct_count_null_as_value, trim_blanks_and_tabs
from socialmetrics.operators.enrich import label_dimension, population_dimension
from socialmetrics.operators.joins import bounded_broadcast

QUARANTINE_REASONS = ("null_year", "null_municipality", "unknown_municipality", "no_population")

QUALITY_CHECKS = (
    "null_year",
    "null_municipality",
    "null_dossier",
    "null_months",
    "months_out_of_range",
    "null_expense",
    "nonpositive_expense",
    "null_any_money",
    "unknown_municipality",
    "no_population",
    "repeated_row",
)


def _with_match_flags(case_records: DataFrame, population: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``_known`` (number in the register) and ``_has_pop`` (a population
    row for year and number); both NULL when there is no match."""
    known = bounded_broadcast(
        label_dimension(labels).select(F.col("N_GemeindeNr").alias("_nr")).distinct()
    ).withColumn("_known", F.lit(True))
    keys = bounded_broadcast(
        population_dimension(population)
        .select(F.col("Jahr").alias("_jahr"), F.col("ID_Gemeinde").alias("_id"))
        .distinct()
    ).withColumn("_has_pop", F.lit(True))
    flagged = case_records.join(known, case_records["N_GemeindeNr"] == known["_nr"], "left")
    flagged = flagged.join(
        keys,
        (flagged["N_Jahr"] == keys["_jahr"]) & (flagged["N_GemeindeNr"] == keys["_id"]),
        "left",
    )
    return flagged.drop("_nr", "_jahr", "_id")


def quarantine_reason() -> Column:
    """The first reason a row cannot enter the indicators, or NULL."""
    return (
        F.when(F.col("N_Jahr").isNull(), F.lit("null_year"))
        .when(F.col("N_GemeindeNr").isNull(), F.lit("null_municipality"))
        .when(F.col("_known").isNull(), F.lit("unknown_municipality"))
        .when(F.col("_has_pop").isNull(), F.lit("no_population"))
    )


def quarantined_rows(case_records: DataFrame, population: DataFrame, labels: DataFrame) -> DataFrame:
    """Case records that do not enter the indicators, each with the first
    reason: null_year, null_municipality, unknown_municipality, no_population."""
    flagged = _with_match_flags(case_records, population, labels)
    return flagged.withColumn("reason", quarantine_reason()).where(
        F.col("reason").isNotNull()
    ).select(*CASE_RECORD_COLUMNS, "reason")


def case_record_quality_report(
    case_records: DataFrame, population: DataFrame, labels: DataFrame
) -> DataFrame:
    """Failing rows and their share per data-quality check, all eleven checks.

    Ten checks are flags summed in one pass; ``repeated_row`` counts what
    :func:`duplicate_record_report` finds beyond the first row of each group.
    """
    flagged = _with_match_flags(case_records, population, labels)
    any_money_null = F.lit(False)
    for c in MONEY_COLUMNS:
        any_money_null = any_money_null | F.col(c).isNull()
    checks = {
        "null_year": F.col("N_Jahr").isNull(),
        "null_municipality": F.col("N_GemeindeNr").isNull(),
        "null_dossier": F.col("N_DossierNr").isNull(),
        "null_months": F.col("N_AzMonate").isNull(),
        "months_out_of_range": (F.col("N_AzMonate") < 0) | (F.col("N_AzMonate") > 12),
        "null_expense": F.col("N_Aufwand").isNull(),
        "nonpositive_expense": F.col("N_Aufwand") <= 0,
        "null_any_money": any_money_null,
        "unknown_municipality": F.col("N_GemeindeNr").isNotNull() & F.col("_known").isNull(),
        "no_population": F.col("N_Jahr").isNotNull()
        & F.col("N_GemeindeNr").isNotNull()
        & F.col("_known").isNotNull()
        & F.col("_has_pop").isNull(),
    }
    flags = flagged.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.sum(F.coalesce(cond, F.lit(False)).cast("bigint")).alias(name) for name, cond in checks.items()],
    )
    repeated = duplicate_record_report(case_records).agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("repeated_row")
    )
    names = ["_total", *checks, "repeated_row"]
    # two rows, each with the columns the other lacks
    counts = flags.unionByName(repeated, allowMissingColumns=True).agg(*[F.sum(name).alias(name) for name in names])
    report = counts.unpivot(["_total"], names[1:], "check", "rows")
    return report.select(
        "check",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.try_divide(F.col("rows").cast("double"), F.col("_total").cast("double")).alias("share"),
    )


def duplicate_record_report(case_records: DataFrame) -> DataFrame:
    """Groups of case records identical in all 40 columns (NULLs equal) with
    more than one member, with the group size as ``copies``.

    A first pass counts 64-bit row hashes, which shuffles one number per record.
    Only records whose hash occurs again are compared in full, so records with
    equal hashes but different values stay apart."""
    hashed = case_records.select(*CASE_RECORD_COLUMNS, F.xxhash64(*CASE_RECORD_COLUMNS).alias("_hash"))
    again = hashed.groupBy("_hash").agg(F.count("*").alias("n")).where("n > 1").select("_hash")
    return (
        hashed.join(again, "_hash", "left_semi")
        .groupBy(*CASE_RECORD_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
    )


def unmatched_municipalities(
    case_records: DataFrame, population: DataFrame, labels: DataFrame
) -> DataFrame:
    """(year, number) pairs whose rows drop out for lack of a register entry or
    a population row, with their rows and distinct non-NULL dossiers.

    Unmatched rows are filtered right after the broadcast joins, so only they
    reach the aggregation."""
    rows = case_records.where(F.col("N_Jahr").isNotNull() & F.col("N_GemeindeNr").isNotNull())
    flagged = _with_match_flags(rows, population, labels)
    reason = F.when(F.col("_known").isNull(), F.lit("unknown_municipality")).when(
        F.col("_has_pop").isNull(), F.lit("no_population")
    )
    unmatched = flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return unmatched.groupBy("N_Jahr", "N_GemeindeNr", "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("N_DossierNr").alias("dossiers")
    )


@pandas_udf(T.StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode canonical composition (NFC) of each string."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def label_name_collisions(register: DataFrame) -> DataFrame:
    """Names (trimmed, NFC) held by two or more distinct register numbers.

    The register has a fixed size; the normalisation is a vectorised pandas
    UDF because Spark SQL has no Unicode normalisation function.
    """
    names = register.where(F.col("GDENR").isNotNull()).select(
        nfc(trim_blanks_and_tabs(F.col("GDENAME"))).alias("name"),
        F.col("GDENR").cast("bigint").alias("nr"),
    )
    grouped = names.groupBy("name").agg(F.array_sort(F.collect_set("nr")).alias("numbers"))
    return grouped.select(
        "name", "numbers", F.size("numbers").cast("int").alias("n")
    ).where(F.col("n") >= 2)


def population_key_conflicts(population: DataFrame) -> DataFrame:
    """(year, municipality) keys with two or more population rows, with the
    number of distinct values (NULL counted as one) and whether they differ."""
    rows = population.where(F.col("Jahr").isNotNull() & F.col("ID_Gemeinde").isNotNull())
    per = rows.groupBy("Jahr", "ID_Gemeinde").agg(
        F.count(F.lit(1)).alias("rows"),
        distinct_count_null_as_value("Einwohnerzahl").alias("distinct_values"),
    )
    return per.where(F.col("rows") >= 2).withColumn(
        "conflict", F.col("distinct_values") > 1
    )


# Indicators whose 'Alle' value is the sum of the municipality values.
ADDITIVE_INDICATORS = ("Personen", "Personen-Monate", "PUMt", "Aufwand", "Ertrag", "Nettoaufwand")
RELATIVE_TOLERANCE = 1e-9


def total_consistency_check(published: DataFrame) -> DataFrame:
    """Groups of the published caseload and cost tables whose ``Alle`` value
    breaks a rule: additive indicators must equal the sum of the municipality
    values (relative 1e-9, or both NULL), and ``Dossier`` must lie between the
    largest municipality value and their sum. Empty on correct tables.

    One aggregation per (dataset, year, case type, indicator) over a table
    bounded by years times municipalities times indicators."""
    names = [*ADDITIVE_INDICATORS, "Dossier"]
    rows = published.where(
        F.col("dataset").isin("caseload", "costs") & F.col("name").isin(names)
    )
    is_total = F.col("municipality_nr").isNull()
    detail_value = F.when(~is_total, F.col("value"))
    groups = rows.groupBy("dataset", "year", "case_type", "name").agg(
        F.max(F.when(is_total, F.col("value"))).alias("alle"),
        F.sum(F.when(is_total, 1).otherwise(0)).alias("_totals"),
        F.sum(detail_value).alias("_sum"),
        F.count(detail_value).alias("_values"),
        F.sum(F.when(~is_total, 1).otherwise(0)).alias("_details"),
        F.max(detail_value).alias("_max"),
    )
    detail_sum = F.when(
        (F.col("_details") > 0) & (F.col("_values") == F.col("_details")), F.col("_sum")
    )
    groups = groups.withColumn("detail_sum", detail_sum)
    both_null = F.col("alle").isNull() & F.col("detail_sum").isNull()
    scale = F.greatest(F.abs(F.col("alle")), F.abs(F.col("detail_sum")))
    equal = F.abs(F.col("alle") - F.col("detail_sum")) <= F.lit(RELATIVE_TOLERANCE) * scale
    additive_ok = both_null | F.coalesce(equal, F.lit(False))
    bounded_ok = F.coalesce(
        (F.col("alle") >= F.col("_max")) & (F.col("alle") <= F.col("detail_sum")), F.lit(False)
    )
    ok = F.when(F.col("name") == "Dossier", bounded_ok).otherwise(additive_ok)
    return groups.where(~ok).select(
        "dataset", "year", "case_type", "name", "alle", "detail_sum"
    )
