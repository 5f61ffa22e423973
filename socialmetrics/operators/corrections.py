"""Late case records that correct earlier ones of the same person and year.

The extract has no person number, so a correction is recognised by what it leaves
unchanged. How much each field tells is learnt from the records themselves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialmetrics.catalogue import COMPONENTS
from socialmetrics.functions import null_mask
from socialmetrics.operators.joins import bounded_broadcast
from socialmetrics.session import checkpointed

AMOUNTS = [column for name, column in COMPONENTS if not name.startswith("Total")]
FIELDS = [*AMOUNTS, "N_AzMonate", "N_GemeindeNr"]
HOUSEHOLD = ["N_Jahr", "N_DossierNr"]


def _record_key(columns: list[str]) -> Column:
    """128 bits that tell records apart; hashes skip NULLs, so these are marked."""
    missing = null_mask(columns)
    return F.struct(F.xxhash64(missing, *columns).alias("a"), F.xxhash64(*reversed(columns), missing).alias("b"))


def _agreement(later: Column, earlier: Column) -> Column:
    """1 for equal values, 0 for different ones, NULL where a value is missing or both are 0."""
    return F.when((later != 0) | (earlier != 0), (later == earlier).cast("int"))


def _pairs(household_records: DataFrame) -> DataFrame:
    """Pairs of records of one household and year, exported at different times, that share
    an amount other than 0. Each pair comes once, from the first amount it shares."""
    spread = household_records.select("*", F.posexplode(F.slice("values", 1, len(AMOUNTS))).alias("place", "amount")).where("amount != 0")
    keys = [*HOUSEHOLD, "place", "amount"]
    later = spread.select(*keys, F.struct("record", "exported_at", "values").alias("later"), "late")
    earlier = spread.select(*keys, F.struct("record", "exported_at", "values").alias("earlier"))
    both = later.join(earlier, keys).where("earlier.exported_at < later.exported_at")
    both = both.withColumn("agree", F.zip_with("later.values", "earlier.values", _agreement))
    first = F.array_position(F.transform("agree", lambda one: F.coalesce(one, F.lit(0))), 1) - 1
    return both.where(F.col("place") == first).select(
        F.col("later.record").alias("later"),
        F.col("later.exported_at").alias("later_at"),
        F.col("earlier.record").alias("earlier"),
        F.col("earlier.exported_at").alias("earlier_at"),
        "late",
        "agree",
    )


def _probability(same: list[float], other: list[float], share: float) -> Column:
    """How likely a pair is one person, from the chance that each field agrees for one
    person (``same``) and for two (``other``)."""
    equal = F.lit([math.log(m / u) for m, u in zip(same, other)])
    different = F.lit([math.log((1 - m) / (1 - u)) for m, u in zip(same, other)])
    evidence = F.transform("agree", lambda agrees, k: F.when(agrees == 1, F.get(equal, k)).when(agrees == 0, F.get(different, k)).otherwise(0.0))
    total = F.aggregate(evidence, F.lit(math.log(share / (1 - share))), lambda so_far, one: so_far + one)
    return 1 / (1 + F.exp(-total))


def _agreeing(patterns: DataFrame, weight: Column) -> tuple[float, list[float], list[float]]:
    """The weight of all pairs, of those that agree in each field, and of those that can be
    compared in it."""
    # one more place, in which all pairs agree, counts the pairs
    places = patterns.select(weight.alias("weight"), F.array_append("agree", F.lit(1)).alias("agree")).select("weight", F.posexplode("agree").alias("k", "agrees"))
    sums = places.where("agrees is not null").groupBy("k").agg(F.sum(F.col("weight") * F.col("agrees")), F.sum("weight"))
    found = {k: (float(agree), float(seen)) for k, agree, seen in sums.collect()}
    agree, seen = zip(*[found.get(k, (0.0, 0.0)) for k in range(len(FIELDS) + 1)])
    return agree[-1], list(agree[:-1]), list(seen[:-1])


def _fitted(pairs: DataFrame, rounds: int) -> Column:
    """The probability that a late record and an earlier one are the same person.

    Pairs inside the annual extract are different persons and show how often fields agree by
    chance. For late records, expectation maximisation finds how often they agree for one
    person. Both start from a guess with the weight of ten pairs: one field in ten agrees by
    chance, and nine in ten for one person.
    """
    patterns = checkpointed(pairs.groupBy("late", "agree").agg(F.count("*").alias("n")))
    _, agree, seen = _agreeing(patterns.where("not late"), F.col("n"))
    other = [(one + 1) / (all_ + 10) for one, all_ in zip(agree, seen)]
    late = patterns.where("late")
    total, _, _ = _agreeing(late, F.col("n"))
    same, share = [max(0.9, u) for u in other], 0.1
    for _ in range(rounds if total else 0):
        matched, agree, seen = _agreeing(late, F.col("n") * _probability(same, other, share))
        # agreement never speaks against one person
        fitted = [max((one + 9) / (all_ + 10), u) for one, all_, u in zip(agree, seen, other)]
        new_share = (matched + 1) / (total + 10)
        settled = abs(new_share - share) < 1e-3 and max(abs(a - b) for a, b in zip(fitted, same)) < 1e-2
        same, share = fitted, new_share
        if settled:
            break
    return _probability(same, other, share)


def link_corrected_records(case_records: DataFrame, extract_days: int = 75, least_probability: float = 0.9, rounds: int = 15) -> DataFrame:
    """The case records with each person once a year: corrected records are replaced by their
    latest correction, and repeated deliveries of a record are dropped.

    A correction is exported more than ``extract_days`` days after its year ends, belongs to the
    same case file and year, shares an amount with the earlier record and is the same person with
    at least ``least_probability``. A record corrects one earlier record at most, and
    is corrected by one at most. ``previous_*`` describe the record that was corrected; they
    are NULL in all other rows. Records without year or case file are never linked.
    """
    columns = case_records.columns
    extract_closed = F.make_timestamp(F.col("N_Jahr") + 1, *[F.lit(part) for part in (1, 1, 0, 0, 0)], F.lit("UTC")) + F.make_dt_interval(F.lit(extract_days + 1))
    records = case_records.withColumn("record", _record_key(columns))
    # few records come again, so only these are gathered by key; the others stay where they are
    repeated = bounded_broadcast(checkpointed(records.groupBy("record").count().where("count > 1").select("record")))
    again = records.join(repeated, "record", "left_semi").dropDuplicates(["record"])
    records = records.join(repeated, "record", "left_anti").unionByName(again)
    late = F.col("exported_at") >= extract_closed
    touched = bounded_broadcast(case_records.where(late & F.col("N_DossierNr").isNotNull()).select(*HOUSEHOLD).distinct())
    # up to 18 digits a value takes 8 bytes, beyond that 24
    values = F.array(*[F.col(name).try_cast("decimal(18,2)") for name in FIELDS])
    households = records.join(touched, HOUSEHOLD, "left_semi").select(*HOUSEHOLD, "record", "exported_at", late.alias("late"), values.alias("values"))
    pairs = checkpointed(_pairs(checkpointed(households)))

    # equally certain pairs go to the records next to each other in time
    likely = pairs.where("late").withColumn("probability", F.round(_fitted(pairs, rounds), 3)).where(F.col("probability") >= least_probability)
    nearest = Window.partitionBy("later").orderBy(F.desc("probability"), F.desc("earlier_at"), "earlier")
    soonest = Window.partitionBy("earlier").orderBy(F.desc("probability"), "later_at", "later")
    ranked = likely.withColumn("of_later", F.row_number().over(nearest)).withColumn("of_earlier", F.row_number().over(soonest))
    # corrections are few beside the records, which then stay where they are
    links = bounded_broadcast(checkpointed(ranked.where("of_later = 1 and of_earlier = 1").select("later", "earlier", "probability")))

    before = records.select(F.col("record").alias("earlier"), "exported_at", "N_Aufwand", "N_Ertrag").join(links, "earlier")
    previous = F.struct(
        F.col("exported_at").alias("previous_exported_at"),
        F.col("N_Aufwand").alias("previous_Aufwand"),
        F.col("N_Ertrag").alias("previous_Ertrag"),
        F.col("probability").alias("previous_probability"),
    )
    corrections = bounded_broadcast(checkpointed(before.select(F.col("later").alias("record"), previous.alias("previous"))))
    current = records.join(links.select(F.col("earlier").alias("record")), "record", "left_anti")
    return current.join(corrections, "record", "left").select(*columns, "previous.*")
