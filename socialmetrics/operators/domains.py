"""Value domains a dashboard selection can take."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmetrics.catalogue import TOTAL_LABEL
from socialmetrics.operators.enrich import label_dimension
from socialmetrics.operators.joins import bounded_broadcast


def municipality_domain(case_records: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct (number, trimmed name) of the labelled case records plus the
    total ``Alle`` (number NULL), in number order with ``Alle`` last.

    The distinct numbers are taken before the label join, so partial
    aggregation shrinks the case records to one row per number and task.
    """
    numbers = case_records.select("N_GemeindeNr").distinct()
    named = (
        numbers.join(bounded_broadcast(label_dimension(labels)), "N_GemeindeNr", "inner")
        .select(
            F.col("N_GemeindeNr").alias("municipality_nr"), F.col("GDENAME").alias("municipality")
        )
        .distinct()
    )
    total = named.sparkSession.range(1).select(
        F.lit(None).cast("bigint").alias("municipality_nr"),
        F.lit(TOTAL_LABEL).alias("municipality"),
    )
    return named.unionByName(total).orderBy(
        F.col("municipality_nr").asc_nulls_last(), "municipality"
    )


def year_domain(case_records: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct non-NULL years of the labelled case records, ascending."""
    pairs = (
        case_records.where(F.col("N_Jahr").isNotNull())
        .select("N_Jahr", "N_GemeindeNr")
        .distinct()
    )
    labelled = pairs.join(
        bounded_broadcast(label_dimension(labels).select("N_GemeindeNr").distinct()),
        "N_GemeindeNr",
        "left_semi",
    )
    return labelled.select(F.col("N_Jahr").alias("year")).distinct().orderBy("year")
