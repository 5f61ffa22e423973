"""Comparisons built on the indicator tables: cantons, size classes, rates
per inhabitant, rankings, year-over-year change and share gaps.

The indicator tables have one row per year, municipality and indicator, so
they are bounded by the register and the year range, not by the number of
case records. Windows over them (per year, per municipality) therefore hold at
most a few thousand rows each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialmetrics.catalogue import TOTAL_LABEL
from socialmetrics.functions import distinct_count_null_as_value, ratio, strict, strict_sum
from socialmetrics.operators.enrich import collection_only_rows, social_assistance_rows
from socialmetrics.operators.indicators import aggregate_levels, measure_rows
from socialmetrics.operators.joins import bounded_broadcast

INKASSO_MONEY = ("N_Ertrag", "N_PersRE", "N_Alimente", "N_Aufwand")


def _social(enriched: DataFrame) -> DataFrame:
    return social_assistance_rows(enriched)


def assistance_rate_corrected(enriched: DataFrame) -> DataFrame:
    """All-municipality rate per year and case type with each municipality's
    population counted once (its largest value if several).

    The population of a year is the sum over the municipalities with any
    enriched row that year, of any case type; NULL if one of them is NULL.
    """
    persons = enriched.groupBy(F.col("N_Jahr").alias("year"), "case_type").agg(
        F.count(F.lit(1)).alias("Personen")
    )
    per_municipality = enriched.groupBy("N_Jahr", "N_GemeindeNr").agg(
        F.max("Einwohnerzahl").alias("pop")
    )
    population = per_municipality.groupBy(F.col("N_Jahr").alias("year")).agg(
        strict_sum("pop").alias("population")
    )
    return persons.join(population, "year", "inner").select(
        "year",
        "case_type",
        "Personen",
        F.col("population").cast("bigint").alias("population"),
        ratio("Personen", "population").alias("rate"),
    )


def cost_per_inhabitant(enriched: DataFrame) -> DataFrame:
    """Net social-assistance expense per inhabitant, per municipality and
    year, and per year for ``Alle`` (populations of the municipalities present,
    each once). The ``Alle`` row is derived from the per-municipality rows,
    which are exact decimal sums, so no second pass over the records runs."""
    detail = (
        _social(enriched)
        .groupBy(
            F.col("N_Jahr").alias("year"),
            F.col("N_GemeindeNr").alias("municipality_nr"),
            F.col("GDENAME").alias("municipality"),
        )
        .agg(
            (strict_sum("N_Aufwand") - strict_sum("N_Ertrag")).alias("Nettoaufwand"),
            F.max("Einwohnerzahl").alias("population"),
        )
    )
    total = detail.groupBy("year").agg(
        strict_sum("Nettoaufwand").cast("decimal(29,2)").alias("Nettoaufwand"),
        strict_sum("population").alias("population"),
    )
    total = total.select(
        "year",
        F.lit(None).cast("bigint").alias("municipality_nr"),
        F.lit(TOTAL_LABEL).alias("municipality"),
        "Nettoaufwand",
        "population",
    )
    both = detail.unionByName(total)
    return both.select(
        "year",
        "municipality_nr",
        "municipality",
        F.col("Nettoaufwand").cast("decimal(29,2)").alias("Nettoaufwand"),
        F.col("population").cast("bigint").alias("population"),
        ratio("Nettoaufwand", "population").alias("per_inhabitant"),
    )


def inkasso_recovery(enriched: DataFrame) -> DataFrame:
    """What collection-only case files recover, per year and municipality and
    for ``Alle``: dossiers, persons, income, repayments, maintenance and the
    (non-positive) expense. Sums are NULL if any input is NULL."""
    collection = collection_only_rows(enriched)
    agg = aggregate_levels(measure_rows(collection, INKASSO_MONEY), INKASSO_MONEY, False)
    bit = {c: 2 + i for i, c in enumerate(INKASSO_MONEY)}
    return agg.select(
        F.col("year").cast("int").alias("year"),
        "municipality_nr",
        "municipality",
        "Dossier",
        "Personen",
        *[
            strict(F.col(c), F.col("_mask"), bit[c]).alias(c[2:])
            for c in ("N_Ertrag", "N_PersRE", "N_Alimente", "N_Aufwand")
        ],
    )


def with_canton(enriched: DataFrame, cantons: DataFrame) -> DataFrame:
    """Attach the canton code ``GDEKT`` of each row's municipality."""
    dim = cantons.where(F.col("N_GemeindeNr").isNotNull()).dropDuplicates(["N_GemeindeNr"])
    return enriched.join(bounded_broadcast(dim), "N_GemeindeNr", "inner")


def canton_caseload(enriched: DataFrame, cantons: DataFrame) -> DataFrame:
    """Dossiers, persons and person-months per canton, year and case type; a
    dossier in two municipalities of one canton counts once."""
    rows = with_canton(enriched, cantons)
    return rows.groupBy(
        F.col("N_Jahr").alias("year"), F.col("GDEKT").alias("canton"), "case_type"
    ).agg(
        distinct_count_null_as_value("N_DossierNr").alias("Dossier"),
        F.count(F.lit(1)).alias("Personen"),
        strict_sum("N_AzMonate").cast("bigint").alias("PUMt"),
    )


def canton_cost_indicators(enriched: DataFrame, cantons: DataFrame) -> DataFrame:
    """Gross and net social-assistance cost per canton and year."""
    rows = with_canton(_social(enriched), cantons)
    agg = rows.groupBy(F.col("N_Jahr").alias("year"), F.col("GDEKT").alias("canton")).agg(
        distinct_count_null_as_value("N_DossierNr").alias("Dossier"),
        F.count(F.lit(1)).alias("Personen"),
        strict_sum("N_Aufwand").alias("Aufwand"),
        strict_sum("N_Ertrag").alias("Ertrag"),
    )
    netto = F.col("Aufwand") - F.col("Ertrag")
    return agg.select(
        "year",
        "canton",
        "Dossier",
        "Personen",
        "Aufwand",
        "Ertrag",
        netto.alias("Nettoaufwand"),
        ratio(netto, F.col("Personen")).alias("NettoaufwandpP"),
    )


# Municipality size classes: population below 1000 is class 1, from 1000 class
# 2, from 5000 class 3, from 20000 class 4, from 100000 class 5.
SIZE_CLASS_BOUNDS = (1000, 5000, 20000, 100000)


def size_class(population: str, bounds=SIZE_CLASS_BOUNDS):
    cls = F.lit(1)
    for b in bounds:
        cls = cls + F.when(F.col(population) >= b, 1).otherwise(0)
    return cls.cast("int")


def size_class_cost_indicators(enriched: DataFrame, bounds=SIZE_CLASS_BOUNDS) -> DataFrame:
    """Net expense per person and assistance rate per municipality size class
    and year. A municipality's class comes from its largest population that
    year; rows without a population are left out."""
    rows = _social(enriched).where(F.col("Einwohnerzahl").isNotNull())
    per_municipality = rows.groupBy("N_Jahr", "N_GemeindeNr").agg(
        F.count(F.lit(1)).alias("rows"),
        (strict_sum("N_Aufwand") - strict_sum("N_Ertrag")).alias("net"),
        F.max("Einwohnerzahl").alias("pop"),
    )
    classes = per_municipality.withColumn("size_class", size_class("pop", bounds))
    agg = classes.groupBy(F.col("N_Jahr").alias("year"), "size_class").agg(
        F.count(F.lit(1)).alias("municipalities"),
        F.sum("rows").alias("Personen"),
        strict_sum("net").cast("decimal(29,2)").alias("Nettoaufwand"),
        F.sum("pop").alias("population"),
    )
    return agg.select(
        "year",
        "size_class",
        "municipalities",
        "Personen",
        "Nettoaufwand",
        ratio("Nettoaufwand", "Personen").alias("NettoaufwandpP"),
        "population",
        ratio("Personen", "population").alias("rate"),
    )


def municipality_reports(source: DataFrame, enriched: DataFrame) -> DataFrame:
    """Every value of the combined indicator tables beside those of the municipality's peers.

    ``source`` has ``dataset``, ``year``, ``municipality_nr`` (NULL for ``Alle``), ``municipality``,
    ``case_type``, ``name`` and ``value``. Peers are the municipalities of the same size class
    that year with a value, itself included. Adds ``size_class``, ``peers``, the ``median`` of
    their values, the ``position`` from the highest value down, and ``all_value``, the value of
    ``Alle``. Without a known population there are no peers.
    """
    population = enriched.groupBy(F.col("N_Jahr").alias("year"), F.col("N_GemeindeNr").alias("municipality_nr"))
    population = population.agg(F.max("Einwohnerzahl").alias("pop")).where("pop is not null")
    classes = population.select("year", "municipality_nr", size_class("pop").alias("size_class"))
    rows = source.where("municipality_nr is not null").join(classes, ["year", "municipality_nr"], "left")
    # a window holds one row per municipality of a size class
    alike = Window.partitionBy("dataset", "year", "case_type", "name", "size_class")
    known = F.col("size_class").isNotNull()
    position = F.when(F.col("value").isNotNull(), F.rank().over(alike.orderBy(F.col("value").desc_nulls_last())))
    rows = rows.withColumns({
        "peers": F.when(known, F.count("value").over(alike)),
        "median": F.when(known, F.median("value").over(alike)),
        "position": F.when(known, position).cast("bigint"),
    })
    total = source.where("municipality_nr is null").select(
        F.col("dataset").alias("of_dataset"), F.col("year").alias("of_year"), F.col("case_type").alias("of_type"),
        F.col("name").alias("of_name"), F.col("value").alias("all_value"),
    )
    same = (F.col("dataset") == F.col("of_dataset")) & (F.col("year") == F.col("of_year")) & (F.col("name") == F.col("of_name"))
    joined = rows.join(total, same & F.col("case_type").eqNullSafe(F.col("of_type")), "left")
    return joined.select(
        "dataset", "year", "municipality_nr", "municipality", "case_type", "name", "value", "size_class", "peers", "median", "position", "all_value"
    )


def year_over_year_change(cost_long: DataFrame) -> DataFrame:
    """Each cost indicator against the same indicator of the previous year.

    ``previous`` is the value at year - 1 for the same municipality (number
    and name) and indicator, found with a range frame of exactly one year, so
    a missing year gives NULL rather than an older year."""
    series = Window.partitionBy("municipality_nr", "municipality", "name").orderBy("year")
    previous = F.max("value").over(series.rangeBetween(-1, -1))
    out = cost_long.withColumn("previous", previous)
    change = F.col("value") - F.col("previous")
    return out.select(
        "year",
        "municipality_nr",
        "municipality",
        "name",
        "value",
        "previous",
        change.alias("change"),
        F.try_divide(change, F.col("previous")).alias("rel_change"),
    )


def municipality_cost_ranking(cost_detail: DataFrame) -> DataFrame:
    """Rank municipalities within each year by net expense per person,
    highest first; equal values share a rank. The window per year holds one
    row per municipality."""
    rows = cost_detail.where(F.col("NettoaufwandpP").isNotNull())
    by_year = Window.partitionBy("year")
    return rows.select(
        "year",
        "municipality_nr",
        "municipality",
        "NettoaufwandpP",
        F.rank().over(by_year.orderBy(F.col("NettoaufwandpP").desc())).cast("int").alias("rank"),
        F.count(F.lit(1)).over(by_year).cast("int").alias("ranked"),
    )


def component_share_gap(shares: DataFrame) -> DataFrame:
    """Each municipality's component share against the ``Alle`` share of the
    same year and component."""
    detail = shares.where(F.col("municipality_nr").isNotNull())
    total = shares.where(F.col("municipality_nr").isNull()).select(
        "year", "name", F.col("value").alias("alle_share")
    )
    joined = detail.join(total, ["year", "name"], "left")
    return joined.select(
        "year",
        "municipality_nr",
        "municipality",
        "name",
        F.col("value").alias("share"),
        "alle_share",
        (F.col("value") - F.col("alle_share")).alias("gap"),
    )


def detail_only(levels_df: DataFrame) -> DataFrame:
    """Rows of a two-level table that are not ``Alle`` rows."""
    return levels_df.where(F.col("municipality_nr").isNotNull())


__all__ = [
    "assistance_rate_corrected",
    "canton_caseload",
    "canton_cost_indicators",
    "component_share_gap",
    "cost_per_inhabitant",
    "detail_only",
    "inkasso_recovery",
    "municipality_cost_ranking",
    "size_class_cost_indicators",
    "with_canton",
    "year_over_year_change",
]


def caseload_with_corrected_rate(enriched: DataFrame) -> DataFrame:
    """The wide caseload table with the ``Alle`` rate counting each
    municipality's population once (as in :func:`assistance_rate_corrected`)
    instead of once per person row; municipality rows are unchanged."""
    from socialmetrics.operators.indicators import caseload_wide_levels

    wide = caseload_wide_levels(enriched)
    corrected = assistance_rate_corrected(enriched).select(
        "year", F.col("case_type").alias("_case_type"), F.col("rate").alias("_rate")
    )
    joined = wide.join(
        corrected,
        (wide["year"] == corrected["year"])
        & wide["case_type"].eqNullSafe(corrected["_case_type"])
        & wide["municipality_nr"].isNull(),
        "left",
    )
    quote = F.when(wide["municipality_nr"].isNull(), F.col("_rate")).otherwise(wide["Quote"])
    return joined.select(
        wide["year"],
        wide["municipality_nr"],
        wide["municipality"],
        wide["case_type"],
        wide["Dossier"],
        wide["Personen"],
        quote.alias("Quote"),
        wide["PUMt"],
    )
