"""Approximate indicators for fast previews at national scale.

Each estimate runs in bounded memory per group: theta sketches for
distinct counts, Greenwald-Khanna summaries for quantiles, and Bernoulli
sampling for sums. All are Spark built-ins with partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmetrics.catalogue import TOTAL_LABEL
from socialmetrics.functions import approx_distinct_null_as_value
from socialmetrics.operators.enrich import social_assistance_rows

# The sketches keep 2 ** 14 values: smaller groups are counted exactly, larger
# ones with a relative standard deviation of 0.8%.
DISTINCT_LOG_ENTRIES = 14

# Rank accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000

DEFAULT_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_dossier_counts(enriched: DataFrame, log_entries: int = DISTINCT_LOG_ENTRIES) -> DataFrame:
    """Estimated distinct dossiers per year, municipality and case type and
    for ``Alle`` per year and case type, with exact person counts.

    One grouping-sets aggregation with a sketch per group replaces the exact
    distinct count's shuffle on (group, dossier)."""
    keys = ["year", "municipality_nr", "municipality", "case_type"]
    rows = enriched.select(
        F.col("N_Jahr").alias("year"),
        F.col("N_GemeindeNr").alias("municipality_nr"),
        F.col("GDENAME").alias("municipality"),
        "case_type",
        "N_DossierNr",
    )
    agg = rows.groupingSets([keys, ["year", "case_type"]], *keys).agg(
        F.grouping("municipality_nr").alias("_g"),
        approx_distinct_null_as_value("N_DossierNr", log_entries).alias("dossiers_estimate"),
        F.count(F.lit(1)).alias("Personen"),
    )
    return agg.select(
        "year",
        "municipality_nr",
        F.when(F.col("_g") == 1, F.lit(TOTAL_LABEL)).otherwise(F.col("municipality")).alias(
            "municipality"
        ),
        "case_type",
        "dossiers_estimate",
        "Personen",
    )


def approx_net_expense_quantiles(
    enriched: DataFrame,
    quantiles: Sequence[float] = DEFAULT_QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate quantiles of net expense per social-assistance person row,
    per year, with the exact number of rows. Each value is an observed row
    value whose rank is within n / accuracy of q n."""
    rows = social_assistance_rows(enriched).where(
        F.col("N_Aufwand").isNotNull()
        & F.col("N_Ertrag").isNotNull()
    ).select(
        F.col("N_Jahr").alias("year"),
        (F.col("N_Aufwand") - F.col("N_Ertrag")).cast("double").alias("x"),
    )
    qs = [float(q) for q in quantiles]
    agg = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("x", qs, accuracy).alias("values"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("value"))
    return agg.select("year", "n", F.explode(pairs).alias("p")).select(
        "year", F.col("p.q").alias("q"), "n", F.col("p.value").cast("double").alias("value")
    )


def sampled_cost_totals(enriched: DataFrame, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """Yearly gross and net social-assistance expense estimated from a
    Bernoulli sample of person rows (each row kept with probability
    ``fraction``), scaled by 1 / fraction. Rows with a NULL term are skipped
    in the sum they would make NULL."""
    rows = social_assistance_rows(enriched).select(
        F.col("N_Jahr").alias("year"), "N_Aufwand", "N_Ertrag"
    )
    sample = rows.sample(withReplacement=False, fraction=fraction, seed=seed)
    agg = sample.groupBy("year").agg(
        F.count(F.lit(1)).alias("sample_rows"),
        F.sum(F.col("N_Aufwand").cast("double")).alias("aufwand"),
        F.sum((F.col("N_Aufwand") - F.col("N_Ertrag")).cast("double")).alias("netto"),
    )
    return agg.select(
        "year",
        "sample_rows",
        (F.coalesce(F.col("aufwand"), F.lit(0.0)) / F.lit(fraction)).alias("Aufwand_estimate"),
        (F.coalesce(F.col("netto"), F.lit(0.0)) / F.lit(fraction)).alias("Nettoaufwand_estimate"),
    )
