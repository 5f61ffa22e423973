"""Why costs differ: changes from year to year, the mix of households, new case files
and combinations of need."""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialmetrics.catalogue import COMPONENTS, TOTAL_LABEL
from socialmetrics.functions import ratio
from socialmetrics.operators.enrich import social_assistance_rows
from socialmetrics.session import checkpointed

KEYS = {"N_Jahr": "year", "N_GemeindeNr": "municipality_nr", "GDENAME": "municipality"}


def _effect(changed: Column, first: tuple[Column, Column], second: tuple[Column, Column]) -> Column:
    """The mean change of a product when one factor changes by ``changed``, over the orders
    in which it and the two others (before, after) can change."""
    (a0, a1), (b0, b1) = first, second
    return changed * (2 * a0 * b0 + a0 * b1 + a1 * b0 + 2 * a1 * b1) / 6


def cost_change_decomposition(enriched: DataFrame) -> DataFrame:
    """Each year's change in net expense per municipality and for ``Alle``, and how much of
    it comes from persons, months per person and net expense per month.

    The three effects add up to the change. Records without months or income are left
    out and counted in ``missing_rows``; the effects are NULL if a year has no months.
    Needs known records in both years.
    """
    known = F.col("N_AzMonate").isNotNull() & F.col("N_Ertrag").isNotNull()
    rows = social_assistance_rows(enriched).withColumnsRenamed(KEYS)
    by_place = rows.groupBy(*KEYS.values()).agg(
        F.count_if(known).alias("persons"),
        F.coalesce(F.sum(F.when(known, F.col("N_AzMonate"))), F.lit(0)).cast("bigint").alias("months"),
        F.coalesce(F.sum(F.when(known, F.col("N_Aufwand") - F.col("N_Ertrag"))), F.lit(0)).cast("decimal(29,2)").alias("net"),
        F.count_if(~known).alias("missing"),
    )
    # no case file is counted, so the few municipality rows can be added up
    sums = [F.sum(name).cast(by_place.schema[name].dataType).alias(name) for name in ("persons", "months", "net", "missing")]
    total = by_place.groupBy("year").agg(F.lit(None).cast("bigint").alias("municipality_nr"), F.lit(TOTAL_LABEL).alias("municipality"), *sums)
    series = Window.partitionBy("municipality_nr", "municipality").orderBy("year")
    both = by_place.unionByName(total).where("persons > 0")
    both = both.withColumn("before", F.lag(F.struct("year", "persons", "months", "net", "missing")).over(series)).where("before.year = year - 1")

    def double(name: str) -> Column:
        return F.col(name).cast("double")

    # factors before and after; equal ones are found exactly, so that their effect is 0
    persons = double("before.persons"), double("persons")
    months = ratio("before.months", "before.persons"), ratio("months", "persons")
    cost = ratio("before.net", "before.months"), ratio("net", "months")
    exact = {name: F.col(name).cast("decimal(12,0)") for name in ("months", "before.months")}
    same_cost = F.col("net").cast("decimal(25,2)") * exact["before.months"] == F.col("before.net").cast("decimal(25,2)") * exact["months"]
    effects = {
        "persons_effect": _effect(persons[1] - persons[0], months, cost),
        "months_effect": _effect(months[1] - months[0], persons, cost),
        "cost_effect": F.when(same_cost, cost[0] * 0).otherwise(_effect(cost[1] - cost[0], persons, months)),
    }
    return both.select(
        *KEYS.values(),
        F.col("before.net").alias("previous"),
        F.col("net").alias("Nettoaufwand"),
        (F.col("net") - F.col("before.net")).alias("change"),
        *[F.when(cost[0].isNotNull() & cost[1].isNotNull(), effect).alias(name) for name, effect in effects.items()],
        (F.col("missing") + F.col("before.missing")).alias("missing_rows"),
    )


def case_mix_adjusted_costs(enriched: DataFrame) -> DataFrame:
    """Net expense per year and municipality beside what its persons would cost at the mean
    of all persons of that year with the same household size and months.

    ``ratio`` is above 1 where persons cost more than such persons elsewhere; it is NULL
    unless the expected cost is positive. Records without dossier, months or income are
    left out.
    """
    rows = social_assistance_rows(enriched).where("N_DossierNr is not null and N_AzMonate is not null and N_Ertrag is not null")
    # persons of a household with equal months stay together from the first aggregation on
    households = rows.withColumnsRenamed(KEYS).groupBy(*KEYS.values(), "N_DossierNr", "N_AzMonate").agg(
        F.count("*").alias("n"), F.sum(F.col("N_Aufwand") - F.col("N_Ertrag")).alias("net")
    )
    size = F.sum("n").over(Window.partitionBy("year", "municipality_nr", "N_DossierNr"))
    cells = households.withColumn("size", size).groupBy(*KEYS.values(), "size", "N_AzMonate").agg(
        F.sum("n").alias("n"), F.sum("net").cast("decimal(29,2)").alias("net")
    )
    cells = checkpointed(cells)
    alike = ["year", "size", "N_AzMonate"]
    means = cells.groupBy(*alike).agg(ratio(F.sum("net"), F.sum("n")).alias("mean"))
    found = cells.join(means, alike).groupBy(*KEYS.values()).agg(
        F.sum("n").alias("Personen"),
        F.sum("net").cast("decimal(29,2)").alias("Nettoaufwand"),
        F.sum(F.col("n") * F.col("mean")).alias("expected"),
    )
    return found.withColumn("ratio", F.when(F.col("expected") > 0, ratio("Nettoaufwand", "expected")))


def entry_cohort_costs(case_records: DataFrame) -> DataFrame:
    """What the case files that entered support in a year cost in that and later years.

    A case file enters with its first record that isn't collection only; those that enter
    in the first year of the data are left out, as they may have entered before. ``net``
    covers records with both amounts known, ``missing_rows`` counts the others.
    """
    support = (F.col("N_Aufwand") > 0) | F.col("N_Aufwand").isNull()
    known = F.col("N_Aufwand").isNotNull() & F.col("N_Ertrag").isNotNull()
    rows = case_records.where("N_Jahr is not null")
    first_year = rows.where("N_DossierNr is not null").agg(F.min("N_Jahr")).first()[0]
    by_year = rows.where("N_DossierNr is not null").groupBy("N_DossierNr", F.col("N_Jahr").alias("year")).agg(
        F.max(support).alias("supported"),
        F.coalesce(F.sum(F.when(known, F.col("N_Aufwand") - F.col("N_Ertrag"))), F.lit(0)).cast("decimal(29,2)").alias("net"),
        F.count_if(~known).alias("missing"),
    )
    entry = F.min(F.when(F.col("supported"), F.col("year"))).over(Window.partitionBy("N_DossierNr"))
    cohort = by_year.withColumn("entry_year", entry).where((F.col("year") >= F.col("entry_year")) & (F.col("entry_year") > F.lit(first_year)))
    costs = cohort.groupBy("entry_year", "year").agg(
        F.count_if("supported").alias("supported"), F.sum("net").cast("decimal(29,2)").alias("net"), F.sum("missing").alias("missing_rows")
    )
    # every case file of a cohort has support in its year of entry
    own = Window.partitionBy("entry_year").orderBy("year")
    entered, so_far = F.first("supported").over(own), F.sum("net").over(own)
    return costs.select(
        "entry_year", "year", entered.alias("entered"), "supported", "net", "missing_rows", ratio(so_far, entered).alias("cumulative_per_dossier")
    )


def component_combinations(enriched: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Sets of two or more benefits and incomes that at least ``least_share`` of all case
    files have together in a year, found by frequent-pattern growth.

    A case file has a component if one of its records has a positive amount. ``lift``
    compares the share with that expected if the components were independent.
    """
    names = {name: column for name, column in COMPONENTS if not name.startswith("Total")}
    rows = social_assistance_rows(enriched).where("N_DossierNr is not null")
    has = [F.coalesce(F.max(F.col(column) > 0), F.lit(False)).alias(f"has_{k}") for k, column in enumerate(names.values())]
    cases = rows.groupBy("N_DossierNr", "N_Jahr").agg(*has)
    items = F.array(*[F.when(F.col(f"has_{k}"), F.lit(name)) for k, name in enumerate(names)])
    cases = checkpointed(cases.select(F.array_compact(items).alias("items")))
    n = cases.count()
    # a little less than the share, so that rounding loses none; then the exact bound
    model = FPGrowth(itemsCol="items", minSupport=least_share * (1 - 1e-6)).fit(cases)
    needed = Decimal(str(least_share)) * n
    sets = checkpointed(model.freqItemsets.where(F.col("freq") >= F.lit(needed)))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / n).alias("own"))
    larger = sets.where(F.size("items") > 1).select(F.array_sort("items").alias("components"), F.col("freq").alias("case_years"))
    shares = larger.select("components", F.explode("components").alias("item")).join(single, "item").groupBy("components")
    expected = shares.agg(F.array_sort(F.collect_list("own")).alias("shares"))
    chance = F.aggregate("shares", F.lit(1.0), lambda total, share: total * share)
    share = F.col("case_years") / n
    return larger.join(expected, "components").select("components", "case_years", share.alias("share"), (share / chance).alias("lift"))
