"""How many case files a saved selection covers as a whole.

Case files that occur in the same municipalities, years and case types can't be told
apart by any selection. They are counted once per such pattern, with the years as bits
of a mask.

A selection doesn't look at each pattern. It adds up the case files of its municipalities,
which are few numbers per municipality, and takes off those counted in more than one: for
these, only pairs of its municipalities that share case files are looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialmetrics.catalogue import COLLECTION_ONLY, DATASET_CASELOAD, DATASET_INDICATORS, SOCIAL_ASSISTANCE, TOTAL_LABEL
from socialmetrics.operators.joins import bounded_broadcast
from socialmetrics.operators.requests import distinct_requests
from socialmetrics.session import checkpointed

#: Years in one mask; later years go into further masks.
ERA = 60
#: Masks of a pattern: years as social assistance, as collection only, and of any type.
MASKS = {"assistance": SOCIAL_ASSISTANCE, "collection": COLLECTION_ONLY, "any_type": None}
#: What a selection's case types can ask for, and the mask that answers it.
KINDS = ("assistance", "collection", "assistance | collection", "any_type")
#: Municipalities (per 60 years) beyond which a pattern, such as that of a placeholder number, is looked at by itself.
WIDE = 16


def _year_bit(year: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(year, F.lit(ERA)).cast("int"))


def _era(year: Column) -> Column:
    return F.floor(year / ERA).cast("int")


def _patterns(cells: DataFrame, files: str, n: Column) -> DataFrame:
    """``cells`` and ``n``, the case files that have them, from ``place``, ``era`` and masks."""
    of_file = F.sort_array(F.collect_list(F.struct("place", "era", *MASKS))).alias("cells")
    return cells.groupBy(files).agg(of_file, F.first("n").alias("n")).groupBy("cells").agg(n.alias("n"))


def _rows(patterns: DataFrame) -> DataFrame:
    width = F.size("cells").alias("width")
    return patterns.select("pattern", "n", width, F.explode("cells").alias("cell")).select("pattern", "n", "width", "cell.*")


def presence_patterns(enriched: DataFrame) -> DataFrame:
    """``pattern``, ``n`` (its case files), ``width`` (its rows), ``place``, ``era`` and the masks
    of years: one row per pattern and municipality name, and per pattern over all
    municipalities, whose ``place`` is NULL. Records without a dossier number count as one case file."""
    bit = _year_bit(F.col("N_Jahr"))
    none = F.lit(0).cast("bigint")
    masks = {
        name: F.bit_or(bit if kind is None else F.when(F.col("case_type") == kind, bit).otherwise(none)).alias(name)
        for name, kind in MASKS.items()
    }
    keys = ["N_DossierNr", F.col("GDENAME").alias("place"), _era(F.col("N_Jahr")).alias("era")]
    cells = enriched.groupBy(*keys).agg(*masks.values()).withColumn("n", F.lit(1))
    by_place = checkpointed(_patterns(cells, "N_DossierNr", F.count("*")).withColumn("pattern", F.monotonically_increasing_id()))
    rows = _rows(by_place)
    # over all municipalities, many patterns become one
    merged = rows.groupBy("pattern", "era").agg(F.first("n").alias("n"), *[F.bit_or(name).alias(name) for name in MASKS])
    everywhere = _patterns(merged.withColumn("place", F.lit(None).cast("string")), "pattern", F.sum("n"))
    everywhere = everywhere.withColumn("pattern", -1 - F.monotonically_increasing_id())
    return checkpointed(rows.unionByName(_rows(everywhere)))


def _same_place(one: str, other: str) -> Column:
    # NULL, for all municipalities, is matched by a name that no municipality has
    return F.coalesce(one, F.lit("\0")) == F.coalesce(other, F.lit("\0"))


def _touched_files(asked: DataFrame, files: DataFrame) -> DataFrame:
    """``selection`` and ``n``, to be added up: how many case files each selection touches.

    ``asked`` has the cells (municipality, era and kind of case type) of each selection with
    the years chosen, ``files`` those of each pattern with the years present.
    """
    touches = F.col("years").bitwiseAND(F.col("mask")) != 0
    narrow = files.where(F.col("width") <= WIDE)
    per_cell = narrow.groupBy("cell", "mask").agg(F.sum("n").alias("n"))
    once_per_cell = asked.join(bounded_broadcast(per_cell), "cell").where(touches).groupBy("selection").agg(F.sum("n").alias("n"))

    # A file touched in several cells counts once, so each cell after its first is taken off. In
    # patterns of two cells that is the pair's second one, and equal pairs are added up.
    several = narrow.where("width > 1")
    second = several.select("pattern", "kind", F.col("cell").alias("cell_2"), F.col("mask").alias("mask_2"))
    by_itself = F.when(F.col("width") > 2, F.col("pattern")).alias("pattern")
    shared = several.join(second, ["pattern", "kind"]).where("cell < cell_2")
    shared = checkpointed(shared.groupBy("cell", "cell_2", "mask", "mask_2", by_itself).agg(F.sum("n").alias("n")))
    both = asked.join(asked.select("selection", F.col("cell").alias("cell_2"), F.col("years").alias("years_2")), "selection").where("cell < cell_2")
    both = both.join(bounded_broadcast(shared), ["cell", "cell_2"]).where(touches & (F.col("years_2").bitwiseAND(F.col("mask_2")) != 0))
    again = both.groupBy("selection", "pattern", F.when(F.col("pattern").isNotNull(), F.col("cell_2")).alias("cell_2"))
    again = again.agg(F.when(F.col("pattern").isNull(), F.sum("n")).otherwise(F.max("n")).alias("n"))

    wide = files.where(F.col("width") > WIDE).select("pattern", "n", "cell", "mask")
    wide = asked.join(wide, "cell").where(touches).select("selection", "pattern", "n").distinct()
    return once_per_cell.unionByName(again.select("selection", (-F.col("n")).alias("n"))).unionByName(wide.select("selection", "n"))


def selection_dossier_counts(requests: DataFrame, patterns: DataFrame) -> DataFrame:
    """``request_id``, ``dataset`` and ``dossiers``, the distinct case files of each request.

    ``patterns`` are those of ``presence_patterns``. A NULL list chooses everything, an
    empty one nothing, and ``Alle`` every municipality. Costs and components cover social
    assistance only, whatever case types are chosen. Requests for an unknown dataset
    are left out; a repeated request counts once. Equal selections are evaluated once.
    """
    req = distinct_requests(requests).where(F.col("dataset").isin(list(DATASET_INDICATORS)))
    types = F.when(F.col("dataset") == DATASET_CASELOAD, F.col("case_types")).otherwise(F.array(F.lit(SOCIAL_ASSISTANCE)))
    everywhere = F.coalesce(F.array_contains("municipalities", TOTAL_LABEL), F.col("municipalities").isNull())
    places = F.when(everywhere, F.array(F.lit(None).cast("string"))).otherwise(F.filter("municipalities", lambda name: name.isNotNull()))
    chosen = {
        "types": F.array_sort(F.array_distinct(types)),
        "years": F.array_sort(F.array_distinct(F.array_compact("years"))),
        "places": F.array_sort(F.array_distinct(places)),
    }
    req = checkpointed(req.select("request_id", "dataset", F.xxhash64(*chosen.values()).alias("hash"), *[value.alias(name) for name, value in chosen.items()]))
    same = ["hash", *chosen]
    selections = checkpointed(req.select(same).distinct().withColumn("selection", F.monotonically_increasing_id()))

    eras = [row.era for row in patterns.select("era").distinct().collect()]  # one per 60 years

    def mask_of(era: Column) -> Column:
        own = F.filter("years", lambda year: _era(year) == era)
        return F.aggregate(own, F.lit(0).cast("bigint"), lambda mask, year: mask.bitwiseOR(_year_bit(year)))

    of_years = F.transform(F.array_distinct(F.transform("years", _era)), lambda era: F.struct(era, mask_of(era)))
    every_year = F.array(*[F.struct(F.lit(era).alias("era"), F.lit(-1).cast("bigint").alias("mask")) for era in eras])
    masks = "array<struct<era: int, mask: bigint>>"
    by_era = F.when(F.col("years").isNull(), every_year.cast(masks)).otherwise(of_years.cast(masks))
    types = {name: F.coalesce(F.array_contains("types", kind), F.lit(False)).cast("int") for name, kind in MASKS.items() if kind}
    kind = F.when(F.col("types").isNull(), len(KINDS) - 1).otherwise(types["assistance"] + 2 * types["collection"] - 1)
    asked = selections.select("selection", kind.alias("kind"), F.explode("places").alias("of_place"), by_era.alias("eras"))
    asked = asked.select("selection", "kind", "of_place", F.explode("eras").alias("one"))
    asked = asked.select("selection", F.col("kind").alias("of_kind"), "of_place", F.col("one.era").alias("of_era"), F.col("one.mask").alias("years"))

    files = patterns.select("pattern", "n", "width", "place", "era", F.posexplode(F.array(*[F.expr(mask) for mask in KINDS])).alias("kind", "mask")).where("mask != 0")
    # a few per municipality; numbers make the joins below short
    numbered = F.row_number().over(Window.orderBy("place", "era", "kind")).alias("cell")
    cells = checkpointed(files.select("place", "era", "kind").distinct().select("*", numbered))
    of_cell = cells.select(F.col("place").alias("of_place"), F.col("era").alias("of_era"), F.col("kind").alias("of_kind"), "cell")
    files = files.join(bounded_broadcast(of_cell), _same_place("place", "of_place") & (F.col("era") == F.col("of_era")) & (F.col("kind") == F.col("of_kind")))
    files = checkpointed(files.select("pattern", "n", "width", "kind", "cell", "mask"))
    asked = asked.join(bounded_broadcast(cells), _same_place("of_place", "place") & (F.col("of_era") == F.col("era")) & (F.col("of_kind") == F.col("kind")))
    touched = _touched_files(checkpointed(asked.select("selection", "cell", "years")), files)
    counts = selections.join(touched.groupBy("selection").agg(F.sum("n").alias("dossiers")), "selection", "left")
    on = F.lit(True)
    for name in same:
        on = on & req[name].eqNullSafe(counts[name])
    return req.join(counts, on).select("request_id", "dataset", F.coalesce("dossiers", F.lit(0)).cast("bigint").alias("dossiers"))
