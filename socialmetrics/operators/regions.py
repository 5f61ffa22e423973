"""Regions of municipalities between which case files seldom move."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialmetrics.operators.dossiers import dossier_moves
from socialmetrics.session import new_work_dir


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written under the checkpoint folder and read back.

    A checkpoint would hand on what the planner knows of its columns, which doubles from round
    to round and soon takes longer to plan than to run; a file doesn't.
    """
    path = new_work_dir(df.sparkSession, "regions")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _settled_groups(edges: DataFrame, rounds: int) -> DataFrame:
    """(node, label): nodes grouped by the weight of their edges.

    ``edges`` (node, other, weight) holds each edge in both directions, and edges of a node with itself.
    In each round about half of the nodes may join the group of a neighbour, if they have more
    weight with it, beyond what their sizes let expect, than with their own. Which half is
    fixed by a hash, so that neighbours don't swap groups for ever and each run is alike.
    Nodes are municipalities of the register, few enough to be broadcast.
    """
    sizes = _stored(edges.groupBy("node").agg(F.sum("weight").alias("size")))
    total = sizes.agg(F.sum("size")).first()[0]
    labels = sizes.select("node", "size", F.col("node").alias("label"))
    for turn in range(rounds):
        group_sizes = labels.groupBy("label").agg(F.sum("size").alias("group_size"))
        around = edges.where("node != other").join(F.broadcast(labels.select(F.col("node").alias("other"), "label")), "other")
        own = labels.select("node", "label", F.lit(0).cast("bigint").alias("weight"))
        ties = around.select("node", "label", "weight").unionByName(own).groupBy("node", "label").agg(F.sum("weight").alias("weight"))
        ties = ties.join(F.broadcast(labels.select("node", "size", F.col("label").alias("present"))), "node").join(F.broadcast(group_sizes), "label")
        others = F.col("group_size") - F.when(F.col("label") == F.col("present"), F.col("size")).otherwise(0)
        # whole numbers, so that equal gains are equal on every run
        gain = F.col("weight").cast("decimal(19,0)") * F.lit(total).cast("decimal(19,0)") - F.col("size").cast("decimal(19,0)") * others.cast("decimal(19,0)")
        choice = F.max_by("label", F.struct(gain, F.col("label") == F.col("present"), -F.col("label")))
        best = ties.groupBy("node", "size", "present").agg(choice.alias("best"))
        moves = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
        following = _stored(best.select("node", "size", F.when(moves, F.col("best")).otherwise(F.col("present")).alias("label"), (F.col("best") != F.col("present")).alias("restless")))
        labels = following.select("node", "size", "label")
        if following.where("restless").isEmpty():
            break
    return labels.select("node", "label")


def support_regions(case_records: DataFrame, labels: DataFrame, rounds: int = 8) -> DataFrame:
    """Each registered municipality with its region, between which case files seldom move.

    Municipalities are joined while more case files move between them than their numbers of
    moves let expect; regions are then joined in the same way until none gains. ``region`` is the
    smallest municipality number in it. ``moves_inside`` and ``moves_outside`` count the moves of a
    municipality, in and out, within its region and beyond. Municipalities without moves have no
    region; moves from or to unregistered numbers are left out.
    """
    # the register bounds the nodes, so all tables below stay small
    names = labels.groupBy(F.col("N_GemeindeNr").alias("municipality_nr")).agg(F.min("GDENAME").alias("municipality"))
    known = names.select(F.col("municipality_nr").alias("node"))
    moves = dossier_moves(case_records).select(F.col("from_municipality").alias("node"), F.col("to_municipality").alias("other"), "dossiers")
    both = moves.unionByName(moves.select(F.col("other").alias("node"), F.col("node").alias("other"), "dossiers"))
    edges = both.groupBy("node", "other").agg(F.sum("dossiers").alias("weight"))
    edges = _stored(edges.join(known, "node", "left_semi").join(known.withColumnRenamed("node", "other"), "other", "left_semi"))

    regions = edges.select("node", F.col("node").alias("region")).distinct()
    level = edges
    while not level.isEmpty():
        groups = _settled_groups(level, rounds)
        nodes, left = groups.agg(F.count("*"), F.count_distinct("label")).first()
        if left == nodes:
            break
        regions = _stored(regions.join(groups.withColumnsRenamed({"node": "region", "label": "joined"}), "region").select("node", F.col("joined").alias("region")))
        ends = groups.withColumnsRenamed({"node": "other", "label": "other_label"})
        between = level.join(groups, "node").join(ends, "other").groupBy(F.col("label").alias("node"), F.col("other_label").alias("other"))
        level = _stored(between.agg(F.sum("weight").alias("weight")))

    smallest = F.min("node").over(Window.partitionBy("region"))
    regions = _stored(regions.select("node", smallest.alias("region")))
    ends = regions.withColumnsRenamed({"node": "other", "region": "other_region"})
    same = F.col("region") == F.col("other_region")
    counts = edges.join(regions, "node").join(ends, "other").groupBy(F.col("node").alias("municipality_nr"), "region").agg(
        F.coalesce(F.sum(F.when(same, F.col("weight"))), F.lit(0)).alias("moves_inside"),
        F.coalesce(F.sum(F.when(~same, F.col("weight"))), F.lit(0)).alias("moves_outside"),
    )
    return names.join(counts, "municipality_nr", "left").select("municipality_nr", "municipality", "region", "moves_inside", "moves_outside")
