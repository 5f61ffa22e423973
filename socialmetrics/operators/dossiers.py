"""Case-file (dossier) analytics over the raw case records.

Everything here groups by dossier, or by dossier and year. Partial
aggregation runs before every shuffle, so a dossier with very many rows costs
one row per task, not one row per record. Year-to-year comparisons are done by
emitting each (dossier, year) twice, once as "this year" and once as "the
previous year's next year", and grouping, which replaces a self join by a
single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialmetrics.catalogue import COLLECTION_ONLY, SOCIAL_ASSISTANCE
from socialmetrics.functions import strict_sum
from socialmetrics.operators.enrich import social_assistance_rows
from socialmetrics.session import checkpointed


def _complete(col: str) -> Column:
    """1 when no value of ``col`` in the group is NULL, else 0."""
    return (F.count(F.col(col)) == F.count(F.lit(1))).cast("int")


def dossier_support_history(case_records: DataFrame) -> DataFrame:
    """Per dossier: first and last year, years supported, the largest number
    of persons in one year, rows, person-months, net cost and municipalities.
    Sums are NULL if any input is NULL."""
    rows = case_records.where(F.col("N_DossierNr").isNotNull())
    per_year = rows.groupBy("N_DossierNr", "N_Jahr").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("N_AzMonate").alias("months"),
        _complete("N_AzMonate").alias("months_ok"),
        F.sum("N_Aufwand").alias("aufwand"),
        F.sum("N_Ertrag").alias("ertrag"),
        (_complete("N_Aufwand") * _complete("N_Ertrag")).alias("money_ok"),
        F.collect_set("N_GemeindeNr").alias("municipalities"),
    )
    agg = per_year.groupBy("N_DossierNr").agg(
        F.min("N_Jahr").alias("first_year"),
        F.max("N_Jahr").alias("last_year"),
        F.count("N_Jahr").cast("int").alias("years"),
        F.max("rows").alias("max_persons"),
        F.sum("rows").alias("rows"),
        F.when(F.min("months_ok") == 1, F.sum("months")).cast("bigint").alias("person_months"),
        F.when(F.min("money_ok") == 1, F.sum("aufwand") - F.sum("ertrag"))
        .cast("decimal(29,2)")
        .alias("net"),
        F.size(F.array_distinct(F.flatten(F.collect_list("municipalities"))))
        .cast("int")
        .alias("municipalities"),
    )
    return agg


def _yearly_type(case_records: DataFrame) -> DataFrame:
    """(dossier, year, type): SHDossier if any row has positive expense, else
    InkassoDossier if any has zero or negative expense, else unknown."""
    rows = case_records.where(F.col("N_DossierNr").isNotNull() & F.col("N_Jahr").isNotNull())
    flags = rows.groupBy("N_DossierNr", "N_Jahr").agg(
        F.max((F.col("N_Aufwand") > 0).cast("int")).alias("sh"),
        F.max((F.col("N_Aufwand") <= 0).cast("int")).alias("ink"),
    )
    kind = (
        F.when(F.col("sh") == 1, F.lit(SOCIAL_ASSISTANCE))
        .when(F.col("ink") == 1, F.lit(COLLECTION_ONLY))
        .otherwise(F.lit("unknown"))
    )
    return flags.select("N_DossierNr", "N_Jahr", kind.alias("type"))


def _year_bounds(df: DataFrame, col: str) -> tuple[int | None, int | None]:
    """Smallest and largest value of ``col`` (one aggregate row)."""
    row = df.agg(F.min(col), F.max(col)).first()
    return row[0], row[1]


def _pair_consecutive(per_year: DataFrame, value: str) -> DataFrame:
    """(dossier, Y, value in Y, value in Y + 1) without a self join.

    Each (dossier, year) row is emitted as the "from" side of Y = year and as
    the "to" side of Y = year - 1; grouping by (dossier, Y) pairs them.
    """
    current = per_year.select(
        "N_DossierNr",
        F.col("N_Jahr").alias("Y"),
        F.col(value).alias("from_value"),
        F.lit(None).cast(per_year.schema[value].dataType).alias("to_value"),
    )
    following = per_year.select(
        "N_DossierNr",
        (F.col("N_Jahr") - 1).alias("Y"),
        F.lit(None).cast(per_year.schema[value].dataType).alias("from_value"),
        F.col(value).alias("to_value"),
    )
    return (
        current.unionByName(following)
        .groupBy("N_DossierNr", "Y")
        .agg(F.max("from_value").alias("from_value"), F.max("to_value").alias("to_value"))
    )


def dossier_case_type_transitions(case_records: DataFrame) -> DataFrame:
    """Flows of dossiers between social assistance, collection only, entry
    and exit from each year Y to Y + 1, for Y from the first year of the input
    to its last year minus one."""
    types = _yearly_type(case_records)
    first, last = _year_bounds(
        case_records.where(F.col("N_DossierNr").isNotNull()), "N_Jahr"
    )
    if first is None:
        return types.select(
            F.col("N_Jahr").alias("year"),
            F.col("type").alias("from_type"),
            F.col("type").alias("to_type"),
            F.lit(0).cast("bigint").alias("dossiers"),
        ).where(F.lit(False))
    pairs = _pair_consecutive(types, "type").where(F.col("Y").between(first, last - 1))
    return pairs.groupBy(
        F.col("Y").cast("int").alias("year"),
        F.coalesce("from_value", F.lit("entry")).alias("from_type"),
        F.coalesce("to_value", F.lit("exit")).alias("to_type"),
    ).agg(F.count(F.lit(1)).alias("dossiers"))


def dossier_moves(case_records: DataFrame) -> DataFrame:
    """Dossiers moving from one municipality to another between consecutive
    years; a year defines a municipality only if all rows carry one number."""
    rows = case_records.where(
        F.col("N_DossierNr").isNotNull()
        & F.col("N_Jahr").isNotNull()
        & F.col("N_GemeindeNr").isNotNull()
    )
    per_year = (
        rows.groupBy("N_DossierNr", "N_Jahr")
        .agg(F.min("N_GemeindeNr").alias("lo"), F.max("N_GemeindeNr").alias("hi"))
        .where(F.col("lo") == F.col("hi"))
        .select("N_DossierNr", "N_Jahr", F.col("lo").alias("municipality"))
    )
    pairs = _pair_consecutive(per_year, "municipality").where(
        F.col("from_value").isNotNull()
        & F.col("to_value").isNotNull()
        & (F.col("from_value") != F.col("to_value"))
    )
    return pairs.groupBy(
        F.col("Y").cast("int").alias("year"),
        F.col("from_value").alias("from_municipality"),
        F.col("to_value").alias("to_municipality"),
    ).agg(F.count(F.lit(1)).alias("dossiers"))


def cross_municipality_dossiers(case_records: DataFrame) -> DataFrame:
    """Dossiers present in two or more municipalities in one year."""
    rows = case_records.where(
        F.col("N_Jahr").isNotNull()
        & F.col("N_DossierNr").isNotNull()
        & F.col("N_GemeindeNr").isNotNull()
    )
    per = rows.groupBy("N_Jahr", "N_DossierNr").agg(
        F.array_sort(F.collect_set("N_GemeindeNr")).alias("municipalities"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per.where(F.size("municipalities") >= 2)


def household_size_distribution(case_records: DataFrame) -> DataFrame:
    """How many dossiers have one, two, three or more persons, per year."""
    rows = case_records.where(F.col("N_Jahr").isNotNull() & F.col("N_DossierNr").isNotNull())
    sizes = rows.groupBy("N_Jahr", "N_DossierNr").agg(F.count(F.lit(1)).alias("persons"))
    return sizes.groupBy("N_Jahr", "persons").agg(F.count(F.lit(1)).alias("dossiers"))


def top_cost_dossiers(enriched: DataFrame, k: int = 100) -> DataFrame:
    """Per year the ``k`` social-assistance dossiers with the largest net
    expense (ties: smaller number first), across municipalities.

    The ranking filter ``row_number() <= k`` lets Spark insert a group limit
    before the shuffle, so each task sends at most ``k`` rows per year to the
    final ranking instead of every dossier.
    """
    rows = social_assistance_rows(enriched).where(F.col("N_DossierNr").isNotNull())
    per = rows.groupBy(F.col("N_Jahr").alias("year"), "N_DossierNr").agg(
        (strict_sum("N_Aufwand") - strict_sum("N_Ertrag")).alias("net"),
        F.array_sort(F.collect_set("N_GemeindeNr")).alias("municipalities"),
    )
    per = per.where(F.col("net").isNotNull())
    order = Window.partitionBy("year").orderBy(F.col("net").desc(), F.col("N_DossierNr").asc())
    ranked = per.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        "year",
        F.col("rank").cast("int").alias("rank"),
        "N_DossierNr",
        F.col("net").cast("decimal(29,2)").alias("net"),
        "municipalities",
    )


def dossier_support_spells(case_records: DataFrame) -> DataFrame:
    """Runs of consecutive support years per dossier (gaps and islands).

    Windows are partitioned by dossier over one row per (dossier, year), so
    each holds at most the number of distinct years.
    """
    rows = case_records.where(F.col("N_DossierNr").isNotNull() & F.col("N_Jahr").isNotNull())
    years = rows.groupBy("N_DossierNr", "N_Jahr").agg(F.count(F.lit(1)).alias("rows"))
    by_dossier = Window.partitionBy("N_DossierNr").orderBy("N_Jahr")
    islands = years.withColumn("island", F.col("N_Jahr") - F.row_number().over(by_dossier))
    spells = islands.groupBy("N_DossierNr", "island").agg(
        F.min("N_Jahr").alias("spell_start"),
        F.max("N_Jahr").alias("spell_end"),
        F.sum("rows").alias("rows"),
    )
    order = Window.partitionBy("N_DossierNr").orderBy("spell_start")
    return spells.select(
        "N_DossierNr",
        F.row_number().over(order).cast("int").alias("spell_no"),
        F.col("spell_start").cast("int").alias("spell_start"),
        F.col("spell_end").cast("int").alias("spell_end"),
        (F.col("spell_end") - F.col("spell_start") + 1).cast("int").alias("years"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def support_duration_survival(case_records: DataFrame) -> DataFrame:
    """Share of support spells that outlast 1, 2, ... years (Kaplan-Meier), per
    municipality and, with a NULL ``municipality_nr``, overall.

    A spell is a run of years in which a dossier has rows with positive or
    missing expense in one municipality; overall, in any. Spells that start in the
    first year of the data are left out, as their true start is unknown; those that
    reach the last year still run, so they count as ``at_risk`` only for the years
    before. Rows without dossier, municipality or year are left out. Repeated rows
    change nothing; an empty table gives an empty result.

    The records shrink to one row per municipality, dossier and year before the
    windows, which hold one dossier's years each.
    """
    years = (
        case_records.where("N_DossierNr is not null and N_GemeindeNr is not null and N_Jahr is not null")
        .where("N_Aufwand > 0 or N_Aufwand is null")
        .select(F.explode(F.array("N_GemeindeNr", F.lit(None))).alias("municipality_nr"), "N_DossierNr", "N_Jahr")
        .distinct()
    )
    years = checkpointed(years)
    first, last = _year_bounds(years, "N_Jahr")
    by_dossier = Window.partitionBy("municipality_nr", "N_DossierNr").orderBy("N_Jahr")
    spells = (
        years.withColumn("island", F.col("N_Jahr") - F.row_number().over(by_dossier))
        .groupBy("municipality_nr", "N_DossierNr", "island")
        .agg(F.min("N_Jahr").alias("start"), F.max("N_Jahr").alias("end"))
        .where(F.col("start") > F.lit(first))
    )
    lengths = spells.groupBy("municipality_nr", (F.col("end") - F.col("start") + 1).alias("length")).agg(
        F.count("*").alias("spells"), F.count_if(F.col("end") < F.lit(last)).alias("ended")
    )
    at_end = F.col("years") == F.col("length")
    table = (
        lengths.withColumn("years", F.explode(F.sequence(F.lit(1), "length")))
        .groupBy("municipality_nr", "years")
        .agg(
            F.sum(F.when(at_end, F.col("ended")).otherwise(F.col("spells"))).alias("at_risk"),
            F.sum(F.when(at_end, F.col("ended")).otherwise(0)).alias("ended"),
        )
        .where("at_risk > 0")
    )
    up_to = Window.partitionBy("municipality_nr").orderBy("years")
    return table.withColumn("survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(up_to))
