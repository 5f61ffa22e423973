"""Mix sources to target weights by budgets that follow a tree of sources.

The tree has one level per grouping column, such as domain, language and source.
A token budget is handed down from the root by weight. A branch can't take more
than its texts hold over the allowed epochs; what it leaves goes to its siblings
first, and only what a whole branch can't take goes to the branches beside its
parent. Each source then gives the documents that come first in a seeded order,
until its budget is reached.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialmetrics.llm.encoder import with_token_counts
from socialmetrics.session import checkpointed

#: Most sources (leaves of the tree) of a mixture; their totals go to the driver.
MAX_SOURCES = 100_000


@dataclass(frozen=True)
class Mixture:
    """What a mixture aims at.

    ``levels``: grouping columns from the root down. ``weights``: by path, such as
    ``("web",)`` or ``("web", "en")``; a branch that isn't named weighs
    ``other_weight``, and weight 0 leaves it out. ``share``: the budget, as a share of
    all tokens. ``max_epochs``: how often a text may be used. ``seed``: another
    one gives another selection.
    """

    levels: tuple[str, ...]
    weights: dict[tuple, float]
    share: float
    max_epochs: int = 1
    other_weight: float = 1.0
    seed: int = 42


def divide(budget: float, wanted: dict, room: dict) -> dict:
    """Divide a budget by weight; what one can't take goes to the others."""
    given = dict.fromkeys(wanted, 0.0)
    open_ = {name for name in wanted if wanted[name] > 0 and room[name] > 0}
    while open_ and budget > 0:
        total = sum(wanted[name] for name in open_)
        full = {name for name in open_ if budget * wanted[name] / total >= room[name]}
        if not full:
            return given | {name: budget * wanted[name] / total for name in open_}
        for name in full:
            given[name] = room[name]
        budget -= sum(room[name] for name in full)
        open_ -= full
    return given


def budgets(tokens: dict[tuple, int], mixture: Mixture) -> dict[tuple, float]:
    """The token budget of every leaf, from the tokens that each leaf holds."""
    room: dict[tuple, float] = {}

    def weight(path: tuple) -> float:
        return mixture.weights.get(path, mixture.other_weight)

    for leaf, n in tokens.items():
        if all(weight(leaf[:k]) > 0 for k in range(1, len(leaf) + 1)):
            for k in range(len(leaf) + 1):
                room[leaf[:k]] = room.get(leaf[:k], 0) + n * mixture.max_epochs
    children: dict[tuple, list[tuple]] = {}
    for path in room:
        if path:
            children.setdefault(path[:-1], []).append(path)
    given = {(): min(mixture.share * sum(tokens.values()), room.get((), 0))}
    for path in sorted(room, key=len):
        below = children.get(path, [])
        given |= divide(given[path], {child: weight(child) for child in below}, {child: room[child] for child in below})
    return {leaf: given.get(leaf, 0.0) for leaf in tokens}


def word_count(text: str = "text") -> Column:
    """Words between white space, a measure of tokens where no tokenizer is given; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def _place(seed: int, epoch: Column) -> Column:
    """A document's place in the order of an epoch."""
    return F.xxhash64(F.lit(seed), epoch, "doc_id", "text_hash")


def _leaf_plan(measured: DataFrame, mixture: Mixture) -> DataFrame:
    """Per leaf: ``full`` epochs, and the last place taken in the next one."""
    levels = list(mixture.levels)
    totals = measured.groupBy(*levels).agg(F.sum("n_tokens").alias("n")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them into fewer")
    tokens = {tuple(row[:-1]): row.n for row in totals}
    plan = []
    for leaf, budget in budgets(tokens, mixture).items():
        full = min(int(budget // tokens[leaf]), mixture.max_epochs) if tokens[leaf] else 0
        rest = budget - full * tokens[leaf] if full < mixture.max_epochs else 0.0
        plan.append((*leaf, full, float(rest)))
    keys = ", ".join(f"`{name}` {measured.schema[name].dataType.simpleString()}" for name in levels)
    table = measured.sparkSession.createDataFrame(plan, f"{keys}, full int, rest double")

    # The place at which a leaf's budget is reached: sums of 4,096 ranges of
    # places find the range, and only its rows are put in order.
    ranked = _with_plan(measured, table, levels).where("rest > 0").withColumn("place", _place(mixture.seed, F.col("full")))
    ranked = ranked.withColumn("range", F.shiftright("place", 52))
    ranges = ranked.groupBy(*levels, "range", "rest").agg(F.sum("n_tokens").alias("n"))
    up_to = F.sum("n").over(Window.partitionBy(*levels).orderBy("range"))
    ranges = ranges.select(*levels, "range", (up_to - F.col("n")).alias("before"), up_to.alias("up_to"), "rest")
    cut = ranges.where("before < rest and up_to >= rest").drop("rest", "up_to")
    in_order = Window.partitionBy(*levels, "range").orderBy("place")
    taken = F.col("before") + F.sum("n_tokens").over(in_order) - F.col("n_tokens")
    last = (
        _with_plan(ranked, cut, [*levels, "range"])
        .withColumn("taken", taken)
        .where("taken < rest")
        .groupBy(*levels)
        .agg(F.max("place").alias("last_place"))
    )
    return checkpointed(_with_plan(table, last, levels, "left").drop("rest"))


def _with_plan(rows: DataFrame, plan: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on keys under which NULL equals NULL. ``plan`` has one row per leaf,
    ``MAX_SOURCES`` at most, so it may be broadcast."""
    renamed = plan.withColumnsRenamed({key: f"plan_{n}" for n, key in enumerate(keys)})
    on = [rows[key].eqNullSafe(renamed[f"plan_{n}"]) for n, key in enumerate(keys)]
    return rows.join(F.broadcast(renamed), on, how).drop(*[f"plan_{n}" for n in range(len(keys))])


def _copies(seed: int) -> Column:
    partly = _place(seed, F.col("full")) <= F.col("last_place")
    return F.col("full") + F.coalesce(partly, F.lit(False)).cast("int")


def mixture_plan(docs: DataFrame, mixture: Mixture, tokenizer_path: str | None = None) -> DataFrame:
    """One row per selected document: ``doc_id``, the levels, ``n_tokens`` and
    ``copies``, the number of epochs it is used in.

    Tokens are those of the tokenizer file; without one, words are counted. A source's
    selection passes its budget by less than one document. Rows with equal id and
    text share their place in the order and are taken together. A NULL level is a
    branch of its own, named by None in a path; texts without tokens are taken
    with the documents around them. An empty table gives an empty result.
    """
    measured = _measured(docs, mixture, tokenizer_path)
    chosen = _with_plan(measured, _leaf_plan(measured, mixture), list(mixture.levels))
    chosen = chosen.withColumn("copies", _copies(mixture.seed)).where("copies > 0")
    return chosen.select("doc_id", *mixture.levels, "n_tokens", "copies")


def _measured(docs: DataFrame, mixture: Mixture, tokenizer_path: str | None) -> DataFrame:
    """The documents' places in the tree and their tokens, counted once."""
    texts = docs.select("doc_id", *mixture.levels, F.xxhash64("text").alias("text_hash"), "text")
    if tokenizer_path is None:
        return checkpointed(texts.withColumn("n_tokens", word_count()).drop("text"))
    return checkpointed(with_token_counts(texts, tokenizer_path))


def mixed(docs: DataFrame, mixture: Mixture, tokenizer_path: str | None = None) -> DataFrame:
    """The rows of ``docs`` that ``mixture_plan`` selects, once per epoch."""
    plan = _leaf_plan(_measured(docs, mixture, tokenizer_path), mixture)
    levels = list(mixture.levels)
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_hash"), *levels)
    chosen = _with_plan(rows, plan, levels).select("doc", _copies(mixture.seed).alias("copies"))
    if mixture.max_epochs == 1:
        return chosen.where("copies > 0").select("doc.*")
    return chosen.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")
