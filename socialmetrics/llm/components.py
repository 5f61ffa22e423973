"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmetrics.session import checkpointed


def _towards_minimum(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them.

    ``larger_only`` moves the larger neighbours (a large star); otherwise the
    smaller neighbours and the node itself move (a small star). The smallest
    neighbour is found by an aggregation that combines before its shuffle, and
    the join that follows has one row per node on its other side, so Spark can
    split a node that holds many links.
    """
    if larger_only:
        around = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = around.groupBy("src").agg(F.min("dst").alias("least"))
        moved = around.where("dst > src").join(least, "src").select(
            F.col("dst").alias("src"), F.least("src", "least").alias("dst")
        )
    else:
        # every edge is stored as (larger, smaller)
        least = edges.groupBy("src").agg(F.min("dst").alias("least"))
        joined = edges.join(least, "src")
        moved = joined.select(F.col("dst").alias("src"), F.col("least").alias("dst")).union(
            least.select("src", F.col("least").alias("dst"))
        )
    return moved.where("src > dst").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of linked nodes.

    ``links`` holds two bigint columns named ``a`` and ``b``. Links with a NULL
    end and links of a node with itself are ignored; repeated links count once.
    Nodes without a link to another node are not returned. An empty table gives
    an empty result. Each round is checkpointed, so a lost executor repeats one
    round at most; the number of rounds grows with the logarithm of the size of
    the largest component.
    """
    edges = checkpointed(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst"))
        .distinct()
    )
    print_of = F.struct(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")))
    before = edges.agg(print_of).first()
    while before[0][0]:
        edges = checkpointed(_towards_minimum(_towards_minimum(edges, True), False))
        after = edges.agg(print_of).first()
        if after == before:
            break
        before = after
    roots = edges.select(F.col("dst").alias("node")).distinct()
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
