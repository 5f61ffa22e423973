"""Figures of small municipalities with the chance in them taken into account."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmetrics.catalogue import SOCIAL_ASSISTANCE, TOTAL_LABEL
from socialmetrics.functions import ratio
from socialmetrics.operators.enrich import social_assistance_rows
from socialmetrics.session import checkpointed

KEYS = ["year", "municipality_nr", "municipality"]
GROUP = "year int, municipality_nr bigint, municipality string"
#: Replicates of a quotient. With so many, a limit that should leave out 2.5% leaves out
#: between 1 and 4%.
REPLICATES = 2000
#: Case files whose replicates one task adds up at a time.
PART = 20_000


def _poisson_table() -> np.ndarray:
    """Draws from a Poisson distribution with mean 1 for each of 65,536 equal chances."""
    chances = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)])
    return np.searchsorted(chances, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float32)


def _replicated(table: pa.Table) -> pa.Table:
    """Sums of net expense and persons of one part of a group, for every replicate."""
    net, persons = (table[name].to_numpy().astype(np.float64) for name in ("net", "persons"))
    # the same case files give the same draws, in whatever order they arrive
    order = np.lexsort((persons, net))
    values = np.stack([net[order], persons[order]])
    seed = [table[name][0].as_py() or 0 for name in ("year", "municipality_nr", "part")]
    rng, draws = np.random.default_rng([abs(one) for one in seed]), _poisson_table()
    sums = np.zeros((2, REPLICATES))
    for at in range(0, len(net), 1024):
        some = values[:, at : at + 1024]
        sums += some @ draws[rng.integers(0, 1 << 16, (some.shape[1], REPLICATES), np.uint16)]
    group = [table[name].slice(0, 1).combine_chunks() for name in (*KEYS, "part")]
    return pa.Table.from_arrays([*group, *[pa.array([one]) for one in sums]], names=[*KEYS, "part", "net", "persons"])


def _added(table: pa.Table) -> pa.Table:
    sums = [np.stack([one.values.to_numpy() for one in table[name]]).sum(axis=0) for name in ("net", "persons")]
    group = [table[name].slice(0, 1).combine_chunks() for name in (*KEYS, "part")]
    return pa.Table.from_arrays([*group, *[pa.array([one]) for one in sums]], names=[*KEYS, "part", "net", "persons"])


def _limits(table: pa.Table) -> pa.Table:
    """The middle 95% of the replicates that have a person."""
    found = _added(table)
    net, persons = (found[name][0].values.to_numpy() for name in ("net", "persons"))
    quotients = np.sort(net[persons > 0] / persons[persons > 0])
    cut = int(0.025 * len(quotients))
    ends = [pa.array([quotients[cut] if len(quotients) else None], pa.float64()), pa.array([quotients[-1 - cut] if len(quotients) else None], pa.float64())]
    return pa.Table.from_arrays([*[found[name].combine_chunks() for name in KEYS], *ends], names=[*KEYS, "low", "high"])


def _limits_of_small_groups(table: pa.Table) -> pa.Table:
    """The limits of many groups that have one part each."""
    keys = [table["year"].to_numpy(), table["municipality_nr"].fill_null(-1).to_numpy()]
    keys.append(table["municipality"].fill_null("").combine_chunks().dictionary_encode().indices.to_numpy())
    order = np.lexsort(keys)
    table, keys = table.take(pa.array(order)), np.stack(keys)[:, order]
    starts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)]).tolist()
    return pa.concat_tables([_limits(_replicated(table.slice(a, b - a))) for a, b in zip(starts, [*starts[1:], len(table)])])


def net_expense_intervals(enriched: DataFrame) -> DataFrame:
    """Net expense per person with the middle 95% of its bootstrap distribution, per year and
    municipality and for ``Alle``.

    In each of 2,000 replicates every case file counts 0, 1 or more times (Poisson with mean
    1), all in one pass. Persons of a case file go together, as their costs do. A record
    without dossier number is a case file of its own. With one case file there is no
    spread, and both limits equal the figure. Large groups are dealt into parts whose
    replicates are added up.
    """
    rows = social_assistance_rows(enriched).where("N_Ertrag is not null").select(
        F.col("N_Jahr").alias("year"), F.col("N_GemeindeNr").alias("municipality_nr"), F.col("GDENAME").alias("municipality"),
        "N_DossierNr", F.when(F.col("N_DossierNr").isNull(), F.monotonically_increasing_id()).alias("alone"),
        (F.col("N_Aufwand") - F.col("N_Ertrag")).alias("net"),
    )
    file = ["N_DossierNr", "alone"]
    sums = [F.sum("net").cast("decimal(29,2)").alias("net")]
    detail = checkpointed(rows.groupBy(*KEYS, *file).agg(F.count("*").alias("persons"), *sums))
    # a case file in two municipalities is one for the total
    total = detail.groupBy("year", *file).agg(F.sum("persons").alias("persons"), *sums)
    total = total.withColumns({"municipality_nr": F.lit(None).cast("bigint"), "municipality": F.lit(TOTAL_LABEL)})
    files = detail.unionByName(total)
    groups = checkpointed(files.groupBy(*KEYS).agg(F.count("*").alias("dossiers"), F.sum("persons").alias("n"), F.sum("net").alias("net")))
    groups = groups.withColumn("NettoaufwandpP", ratio("net", "n"))

    sizes = groups.where("dossiers > 1").select(*[F.col(name).alias(f"of_{name}") for name in KEYS], F.ceil(F.col("dossiers") / PART).alias("parts"))
    same = F.lit(True)
    for name in KEYS:
        same = same & F.col(name).eqNullSafe(F.col(f"of_{name}"))
    parts = files.join(sizes, same).select(*KEYS, F.pmod(F.xxhash64(*file), "parts").cast("int").alias("part"), F.col("net").cast("double").alias("net"), "persons", "parts")
    limits_schema = f"{GROUP}, low double, high double"
    # most groups are small, so one call takes about a part's worth of them
    calls = groups.agg(F.coalesce(F.sum("dossiers"), F.lit(0))).first()[0] // PART + 1
    small = parts.where("parts = 1").withColumn("call", F.pmod(F.xxhash64(*KEYS), F.lit(calls * 8)))
    small = small.groupBy("call").applyInArrow(_limits_of_small_groups, limits_schema)
    schema = f"{GROUP}, part int, net array<double>, persons array<double>"
    replicates = parts.where("parts > 1").groupBy(*KEYS, "part").applyInArrow(_replicated, schema)
    # thousands of parts are added up in two steps
    replicates = replicates.withColumn("part", F.col("part") % 64).groupBy(*KEYS, "part").applyInArrow(_added, schema)
    limits = replicates.groupBy(*KEYS).applyInArrow(_limits, limits_schema).unionByName(small)
    limits = limits.withColumnsRenamed({name: f"of_{name}" for name in KEYS})
    joined = groups.join(limits, same, "left")
    ends = [F.coalesce(name, "NettoaufwandpP").alias(name) for name in ("low", "high")]
    return joined.select(*KEYS, "dossiers", "NettoaufwandpP", *ends)


def _digamma(x: np.ndarray) -> np.ndarray:
    """The derivative of the logarithm of the gamma function, for positive numbers."""
    x, below = np.array(x, np.float64), 0.0
    for _ in range(8):
        small = x < 8
        below = below + np.where(small, 1 / x, 0.0)
        x = np.where(small, x + 1, x)
    square = 1 / x**2
    return np.log(x) - 0.5 / x - square * (1 / 12 - square * (1 / 120 - square * (1 / 252 - square / 240))) - below


def _best_rate(a: float, persons: np.ndarray, population: np.ndarray) -> float:
    """The most likely ``b`` for a given ``a``."""
    low, high = -60.0, 60.0
    for _ in range(100):
        middle = (low + high) / 2
        b = math.exp(middle)
        if (a / b - (persons + a) / (population + b)).sum() > 0:
            low = middle
        else:
            high = middle
    return math.exp((low + high) / 2)


def _slope(a: float, persons: np.ndarray, population: np.ndarray) -> float:
    """How the highest likelihood changes with ``a``."""
    b = _best_rate(a, persons, population)
    return float((_digamma(persons + a) - _digamma(np.array(a)) - np.log1p(population / b)).sum())


def fitted_gamma(persons: np.ndarray, population: np.ndarray) -> tuple[float, float] | None:
    """Shape and rate of the gamma distribution of true rates under which ``persons`` are most
    likely, or None if the rates differ no more than by chance."""
    rate = persons.sum() / population.sum()
    if not rate or ((persons - rate * population) ** 2 - persons).sum() <= 0:
        return None
    # the likelihood rises up to the best shape and falls from there on
    low, high = math.log(1e-6), math.log(1e9)
    for _ in range(80):
        middle = (low + high) / 2
        if _slope(math.exp(middle), persons, population) > 0:
            low = middle
        else:
            high = middle
    a = math.exp((low + high) / 2)
    return a, _best_rate(a, persons, population)


def _smoothed(rows: pd.DataFrame) -> pd.DataFrame:
    """The rates of one year; it has a row per municipality, a few thousand."""
    persons, population = (rows[name].to_numpy(np.float64) for name in ("Personen", "population"))
    fitted = fitted_gamma(persons, population)
    a, b = fitted or (0.0, 0.0)
    smoothed = (persons + a) / (population + b) if fitted else np.full(len(rows), persons.sum() / population.sum())
    return rows.assign(rate=persons / population, smoothed_rate=smoothed)


def smoothed_assistance_rates(enriched: DataFrame) -> DataFrame:
    """Assistance rates per year and municipality, and the same drawn towards the general
    level, the more the fewer inhabitants they rest on (an empirical Bayes estimate).

    Municipalities without a positive population are left out.
    """
    by_place = enriched.groupBy(F.col("N_Jahr").alias("year"), F.col("N_GemeindeNr").alias("municipality_nr"), F.col("GDENAME").alias("municipality")).agg(
        F.count_if(F.col("case_type") == SOCIAL_ASSISTANCE).alias("Personen"), F.max("Einwohnerzahl").alias("population")
    )
    schema = f"{GROUP}, Personen bigint, population bigint, rate double, smoothed_rate double"
    return by_place.where("population > 0").groupBy("year").applyInPandas(_smoothed, schema)
