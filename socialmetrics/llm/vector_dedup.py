"""Near-duplicate embeddings by an inverted multi-index.

The two halves of a vector have codebooks of their own, and a pair of centroids is
a cell of their product grid. Every vector is stored in its nearest cell and, as a
query, visits cells in the order of the sum of both distances. The number of visits
is fitted on some queries whose near neighbours are looked up among all vectors, so
that the target recall is met. Only in visited cells, exact cosines are computed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmetrics.llm.components import connected_components
from socialmetrics.llm.shared import add_columns
from socialmetrics.session import checkpointed

#: Vectors of the largest label per cell on average, and centroids per half at most. The
#: grid grows with the vectors, so a cell, and with it the comparisons of a vector, stay
#: as they are.
PER_CELL, MOST_CENTROIDS = 128, 4096
#: Vectors that the codebooks are fitted on: so many, or so many per centroid.
SAMPLE, PER_CENTROID = 10_000, 16
#: Further vectors whose near neighbours are looked up among all, at most.
QUERIES = 1000
#: With fewer queries that have neighbours, made ones at the least cosine count too.
ENOUGH = 50
RECALL = 0.99
#: Vectors on either side of one comparison; larger cells are compared in blocks.
BLOCK = 2048
#: Rows that a Python call compares, cell by cell.
ROWS = 8192


def codebook(half: np.ndarray, size: int, seed: int = 7) -> np.ndarray:
    """Centroids of half vectors by k-means."""
    rng = np.random.default_rng(seed)
    centres = half[rng.choice(len(half), min(size, len(half)), replace=False)]
    for _ in range(12):
        nearest = np.concatenate([_distances(half[at : at + BLOCK], centres).argmin(axis=1) for at in range(0, len(half), BLOCK)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, half)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows**2).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(axis=1)


def nearest_cells(left: np.ndarray, right: np.ndarray, visits: int) -> list[int]:
    """The cells with the smallest sums of a left and a right distance, in order:
    from each visited cell the traversal goes on to the next in both halves."""
    by_left, by_right = left.argsort(), right.argsort()
    queue, seen, cells = [(left[by_left[0]] + right[by_right[0]], 0, 0)], {(0, 0)}, []
    while queue and len(cells) < visits:
        _, i, j = heapq.heappop(queue)
        cells.append(int(by_left[i]) * len(right) + int(by_right[j]))
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(left) and b < len(right) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(queue, (left[by_left[a]] + right[by_right[b]], a, b))
    return cells


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def matrix(vectors: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Unit vectors in double precision, from lists of one length without NULLs."""
    values = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return unit(values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1))


class MultiIndex:
    """Codebooks of both halves, and the number of cells a query visits.

    The index has a width of its own. Shorter vectors are filled up with zeros, which
    changes no cosine among them; longer ones are folded, one half of the parts with
    changed sign, which brings near ones near each other too.
    """

    def __init__(self, sample: np.ndarray, centroids: int):
        self.width, self.half = sample.shape[1], sample.shape[1] // 2
        self.books = [codebook(sample[:, : self.half], centroids), codebook(sample[:, self.half :], centroids)]
        self.visits = len(self.books[0]) * len(self.books[1])

    def fitted(self, vectors: np.ndarray) -> np.ndarray:
        return fitted_to(vectors, self.width)

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        vectors = self.fitted(vectors)
        return _distances(vectors[:, : self.half], self.books[0]), _distances(vectors[:, self.half :], self.books[1])

    def cells(self, vectors: np.ndarray) -> list[list[int]]:
        """The cells that each vector visits, its own first."""
        return [nearest_cells(a, b, self.visits) for a, b in zip(*self.distances(vectors))]

    def own_cells(self, vectors: np.ndarray) -> np.ndarray:
        left, right = self.distances(vectors)
        return left.argmin(axis=1) * right.shape[1] + right.argmin(axis=1)

    def places(self, queries: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """The place of a cell in the order of a query's visits: how many are nearer."""
        left, right = self.distances(queries)
        right_sorted = np.sort(right, axis=1)
        reach = left[np.arange(len(cells)), cells // right.shape[1]] + right[np.arange(len(cells)), cells % right.shape[1]]
        return np.array([np.searchsorted(b, t - a - 1e-12).sum() for a, b, t in zip(left, right_sorted, reach)], np.int64)


def fitted_to(vectors: np.ndarray, width: int) -> np.ndarray:
    """Vectors filled up or folded to ``width``."""
    parts = -(-vectors.shape[1] // width)
    if parts == 1 and vectors.shape[1] == width:
        return vectors
    filled = np.zeros((len(vectors), parts * width))
    filled[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(3).choice([-1.0, 1.0], parts * width)
    signs[:width] = 1.0
    return (filled * signs).reshape(len(vectors), parts, width).sum(axis=1)


def visits_for(query: np.ndarray, place: np.ndarray, n: np.ndarray, recall: float) -> int:
    """How many visits reach ``recall``, from the number of each query's neighbours by
    place. Queries with neighbours weigh alike, however many they have."""
    if not len(query):
        return 1
    share = n / np.bincount(query, n)[query]
    order = np.argsort(place, kind="stable")
    reached = share[order].cumsum() / len(np.unique(query))
    return int(place[order][min(np.searchsorted(reached, recall - 1e-9), len(order) - 1)]) + 1


def made_places(queries: np.ndarray, index: MultiIndex, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Query and place of random vectors whose cosine with the query is just ``least``:
    the farthest that must be found."""
    rng, rows = np.random.default_rng(11), np.arange(len(queries))
    places = []
    for _ in range(10):
        aside = rng.normal(size=queries.shape)
        aside -= (aside * queries).sum(axis=1, keepdims=True) * queries
        size = np.sqrt((aside**2).sum(axis=1, keepdims=True))
        made = least * queries + np.sqrt(max(0.0, 1 - least**2)) * aside / np.maximum(size, 1e-12)
        places.append(index.places(queries, index.own_cells(made)))
    return np.tile(rows, len(places)), np.concatenate(places)


def fitted_visits(searched: DataFrame, index: MultiIndex, asked: pa.Table, least: float, recall: float) -> int:
    """The visits that ``recall`` takes, by the near neighbours of the vectors in
    ``asked`` among all vectors of the same length, found in one pass."""
    queries, width = matrix(asked["embedding"]), len(asked["embedding"][0])
    shared = searched.sparkSession.sparkContext.broadcast((index, queries, asked["node"].to_numpy(), asked["label"].to_numpy()))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, queries, nodes, labels = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                vectors = matrix(part.column("embedding"))
                near = vectors @ queries.T >= least
                near &= part.column("label").to_numpy()[:, None] == labels
                near &= part.column("node").to_numpy()[:, None] != nodes
                row, query = np.nonzero(near)
                hit, row = np.unique(row, return_inverse=True)
                cells = index.own_cells(vectors[hit])[row] if len(hit) else row
                pairs, n = np.unique(query << 32 | cells, return_counts=True)
                query, cells = pairs >> 32, pairs & 0xFFFFFFFF
                places = index.places(queries[query], cells) if len(query) else cells
                columns = [pa.array(query, pa.int32()), pa.array(places, pa.int64()), pa.array(n, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["query", "place", "n"])

    rows = searched.where(F.size("embedding") == width).select("node", "embedding", F.hash("label").alias("label"))
    # at most one row per query and cell
    found = rows.mapInArrow(look, "query int, place bigint, n bigint").groupBy("query", "place").agg(F.sum("n").alias("n")).toArrow()
    query, place, n = (found[name].to_numpy() for name in ("query", "place", "n"))
    visits = visits_for(query, place, n, recall)
    if len(np.unique(query)) < ENOUGH:
        made = made_places(queries, index, least)
        visits = max(visits, visits_for(*made, np.ones(len(made[0])), recall))
    return min(visits, index.visits)


def block_links(node, copies, asks, cells, vectors, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between the queries and the stored vectors of one block of a cell: a linked
    node, the smallest node it reaches within the block, and its number of links."""
    q, m = np.flatnonzero(asks), np.flatnonzero(~asks)
    hits_q, hits_m = np.nonzero(vectors[q] @ vectors[m].T >= least) if len(q) and len(m) else (q[:0], m[:0])
    a, b = q[hits_q], m[hits_m]
    other = node[a] != node[b]
    a, b = a[other], b[other]
    # a link counts for the stored vector too, unless that finds it itself
    back = np.concatenate([~(cells[b[at : at + ROWS]] == cells[a[at : at + ROWS], :1]).any(axis=1) for at in range(0, len(a) or 1, ROWS)])
    links = np.bincount(a, copies[b], len(node)) + np.bincount(b[back], copies[a][back], len(node))
    group = node.copy()
    while len(a):
        before = group.copy()
        np.minimum.at(group, a, group[b])
        np.minimum.at(group, b, group[a])
        if (before == group).all():
            break
    linked = np.flatnonzero((links > 0) | (group != node))
    return node[linked], group[linked], links[linked].astype(np.int64)


def _compare(least: float):
    """Compare many blocks in one call: rows of a block have all of its keys alike."""

    def run(table: pa.Table) -> pa.Table:
        label = table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        keys = np.stack([label, *[table[name].to_numpy() for name in ("size", "cell", "part", "asker")]])
        order = np.lexsort(keys)
        keys, table = keys[:, order], table.take(pa.array(order))
        starts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        asks = table["asks"].to_numpy()
        cells = table["cells"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        found = []
        for start, end in zip(starts, [*starts[1:], len(node)]):
            own = slice(start, end)
            if asks[own].any() and not asks[own].all() and (node[own] != node[start]).any():
                found.append(block_links(node[own], copies[own], asks[own], cells[own], matrix(table["embedding"][start:end]), least))
        columns = [pa.array(np.concatenate(one), pa.int64()) for one in zip(*found)] or [pa.array([], pa.int64())] * 3
        return pa.Table.from_arrays(columns, names=["node", "near", "links"])

    return run


def near_duplicate_vectors(
    embeddings: DataFrame, least: float = 0.93, centroids: int | None = None, recall: float = RECALL, block: int = BLOCK
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept``, one row per vector.

    Vectors of the same ``label`` and length link when their cosine in double precision
    is ``least`` or more. ``component_id`` is the smallest ``vec_id`` reachable over links;
    ``kept`` marks the vector that has it. A NULL label, a NULL or zero vector, or one
    with NULL or non-finite components links with nothing. Equal vectors are
    compared once and count as links of each other. ``centroids`` per half follow from
    the number of vectors unless given. An empty table gives an empty result.
    """
    exact = "array<float>" if embeddings.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = embeddings.select(F.col("vec_id").cast("bigint"), "label", F.col("embedding").cast(exact).alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    distinct = rows.where("usable").groupBy("label", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    distinct = checkpointed(distinct.withColumns({"node": F.monotonically_increasing_id(), "size": F.size("embedding")}))
    sizes = distinct.groupBy("size", "label").count().groupBy("size").agg(F.sum("count").alias("n"), F.max("count").alias("largest"))
    width, n, largest = sizes.agg(F.max_by("size", F.struct("n", "size")), F.sum("n"), F.max("largest")).first()
    if width is None:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    centroids = centroids or min(MOST_CENTROIDS, max(4, round((largest / PER_CELL) ** 0.5)))
    fitted_on = max(SAMPLE, PER_CENTROID * centroids)
    # the index is fitted on vectors of the most frequent length
    drawn = distinct.where(F.col("size") == width).orderBy(F.xxhash64("embedding", "label")).limit(fitted_on + QUERIES)
    sample = drawn.select("node", "embedding", F.hash("label").alias("label")).toArrow()
    index = MultiIndex(matrix(sample["embedding"].slice(0, fitted_on)), centroids)
    # vectors that the codebooks are fitted on lie closer to the centroids than others
    asked = sample.slice(max(0, sample.num_rows - QUERIES))
    index.visits = fitted_visits(distinct, index, asked, least, recall)
    shared = embeddings.sparkSession.sparkContext.broadcast(index)

    def make():
        def cells(vectors):
            found: list = [None] * len(vectors)
            for size in set(map(len, vectors)):
                rows = [row for row, vector in enumerate(vectors) if len(vector) == size]
                for row, own in zip(rows, shared.value.cells(unit(np.array([vectors[row] for row in rows], np.float64)))):
                    found[row] = own
            return (found,)

        return cells

    placed = checkpointed(add_columns(distinct, make, "cells array<int>", ["embedding"]))
    stored = placed.withColumns({"cell": F.col("cells")[0], "asks": F.lit(False)})
    asking = placed.withColumns({"cell": F.explode("cells"), "asks": F.lit(True)})
    # both sides of a large cell are dealt into blocks, and every pair of blocks meets
    cell = ["label", "size", "cell"]
    sizes = stored.groupBy(cell).agg(F.ceil(F.count("*") / block).cast("int").alias("parts"))
    askers = asking.groupBy(cell).agg(F.ceil(F.count("*") / block).cast("int").alias("askers"))
    sizes = checkpointed(sizes.join(askers, cell))
    stored = stored.join(sizes, cell).withColumns(
        {"part": F.pmod(F.hash("node"), "parts"), "asker": F.explode(F.sequence(F.lit(0), F.col("askers") - 1))}
    )
    asking = asking.join(sizes, cell).withColumns(
        {"asker": F.pmod(F.hash("node"), "askers"), "part": F.explode(F.sequence(F.lit(0), F.col("parts") - 1))}
    )
    keys = [*cell, "part", "asker"]
    columns = [*keys, "node", "copies", "embedding", "cells", "asks"]
    # cells are many and small, so one call compares the blocks of many of them
    calls = n * (index.visits + 1) // ROWS + 1
    meeting = stored.select(columns).union(asking.select(columns)).withColumn("call", F.pmod(F.xxhash64(*keys), F.lit(calls)))
    found = checkpointed(meeting.groupBy("call").applyInArrow(_compare(least), "node bigint, near bigint, links bigint"))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "node", "near").join(distinct.select("node", "first_id"), "node")
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = groups.join(smallest, "component").select("node", "component_id")
    known = distinct.join(links, "node", "left").join(groups, "node", "left").select(
        F.col("label").alias("of_label"),
        F.col("embedding").alias("of_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component_id", "first_id").alias("component"),
    )
    same = F.col("usable") & (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of_embedding"))
    return rows.join(known, same, "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
