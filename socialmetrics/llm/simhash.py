"""Near-duplicate documents by SimHash and covering bit masks.

A fingerprint has 64 bits. Each bit position gets a vector of ``distance + 1``
bits, and each non-zero vector of that length defines one mask: the positions
whose vectors have an odd product with it. Any ``distance`` positions leave at
least one mask that contains none of them, so two fingerprints that differ in no
more bits than that agree under at least one mask and meet in its table. No pair
within the distance is missed, whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialmetrics.llm.components import connected_components
from socialmetrics.llm.shared import add_columns
from socialmetrics.session import checkpointed

BITS = 64
#: Shingles whose bits are counted at once, which bounds the memory of a long text.
BLOCK = 1 << 15
#: Fingerprints that are compared with each other in one table entry; a larger
#: entry is divided by further masks over the bits it leaves open.
ENTRY = 1 << 14


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends[:-1]]
    last = ends[words_per_shingle - 1 :] or ends[-1:]
    hashed = xxhash.xxh64_intdigest
    totals = np.zeros(BITS, np.int64)
    for at in range(0, len(last), BLOCK):
        part = [hashed(joined[a : b - 1], 42) for a, b in zip(starts[at : at + BLOCK], last[at : at + BLOCK])]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        totals += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(totals * 2 > len(last), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as bigint) of every document."""

    def make():
        return lambda texts: ([fingerprint(text, words_per_shingle) for text in texts],)

    return add_columns(docs.select(F.col("doc_id").cast("bigint"), "text"), make, "bits bigint", ["text"]).drop("text")


def covering_masks(open_bits: int, distance: int) -> list[int]:
    """Masks over the set bits of ``open_bits`` of which any ``distance``
    positions leave at least one untouched."""
    positions = [i for i in range(BITS) if open_bits >> i & 1]
    vectors = 1 << (distance + 1)
    return [
        sum(1 << i for n, i in enumerate(positions) if (n % vectors & v).bit_count() % 2) for v in range(1, vectors)
    ]


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _groups(entry: np.ndarray, distance: int) -> Iterator[tuple[int, list[int]]]:
    """The connected groups of an entry: one member, and the others."""
    left = entry
    while left.size > 1:
        root, left = left[0], left[1:]
        reached, members = [root], []
        while reached and left.size:
            near = np.bitwise_count(left ^ reached.pop()) <= distance
            if near.any():
                reached.extend(left[near])
                members += left[near].view(np.int64).tolist()
                left = left[~near]
        if members:
            yield int(root.view(np.int64)), members


def _compare_entries(distance: int, entry_size: int):
    """Go through rows of (mask, key, bits) sorted by table entry (mask, key).

    Yields links (a, b) between the fingerprints of an entry. The rows of an
    entry with more than ``entry_size`` fingerprints come back unchanged, with
    their mask, to be divided further; at most that many rows are held.
    """
    names = ("a", "b", "mask")

    def out(a, b, mask) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (a, b, mask)], names=names)

    def too_large(rows: np.ndarray) -> pa.RecordBatch:
        return out(rows[:, 2], rows[:, 2], rows[:, 0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, passed_on = np.zeros((0, 3), np.int64), None
        for batch in chain(batches, [None]):
            rows = held
            if batch is not None:
                rows = np.concatenate([held, np.column_stack([column.to_numpy() for column in batch.columns])])
            if passed_on is not None:
                more = int((rows[:, :2] == passed_on).all(axis=1).sum())
                yield too_large(rows[:more])
                rows = rows[more:]
            if not len(rows):
                held = rows
                continue
            passed_on = None
            starts = np.flatnonzero(np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])
            ends = np.r_[starts[1:], len(rows)]
            whole = len(starts) - (batch is not None)  # the last entry may go on in the next batch
            roots, members = [], []
            for k in np.flatnonzero(ends[:whole] - starts[:whole] > 1):
                entry = rows[starts[k] : ends[k]]
                if len(entry) > entry_size:
                    yield too_large(entry)
                    continue
                for root, found in _groups(entry[:, 2].copy().view(np.uint64), distance):
                    roots += [root] * len(found)
                    members += found
            if roots:
                yield out(roots, members, [None] * len(roots))
            held = rows[starts[whole] :] if whole < len(starts) else rows[:0]
            if len(held) > entry_size:
                yield too_large(held)
                held, passed_on = held[:0], held[0, :2]

    return run


def near_fingerprints(prints: DataFrame, distance: int, entry_size: int = ENTRY) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct fingerprints ``bits`` that
    differ in at most ``distance`` bits, directly or through others.

    Each round sorts the fingerprints into the tables of their masks. Entries
    with more than ``entry_size`` fingerprints go through another round, with
    masks that also cover the bits their first mask leaves open, so the size of
    an entry is bounded and no link is lost.
    """
    every = (1 << BITS) - 1
    rows = prints.select("bits", F.lit(0).cast("bigint").alias("mask")).distinct()
    fixed, links = [0], None
    while True:
        finer = {_signed(m): [_signed(m | n) for n in covering_masks(every & ~m, distance)] for m in fixed}
        masks = F.create_map(*[F.lit(x) if k == 0 else _longs(x) for pair in finer.items() for k, x in enumerate(pair)])
        tables = rows.select("bits", F.explode(masks[F.col("mask")]).alias("mask")).select(
            "mask", F.col("bits").bitwiseAND(F.col("mask")).alias("key"), "bits"
        )
        compared = checkpointed(
            tables.repartition("mask", "key")
            .sortWithinPartitions("mask", "key")
            .mapInArrow(_compare_entries(distance, entry_size), "a bigint, b bigint, mask bigint")
        )
        found = compared.where("mask is null").select("a", "b")
        links = found if links is None else links.union(found)
        rows = compared.where("mask is not null").select(F.col("a").alias("bits"), "mask").distinct()
        fixed = [row.mask % (1 << BITS) for row in rows.select("mask").distinct().collect()]
        if not fixed:
            return links


def _longs(values: list[int]) -> Column:
    return F.array(*[F.lit(value).cast("bigint") for value in values])


def near_duplicate_groups(
    docs: DataFrame, words_per_shingle: int = 4, distance: int = 4, entry_size: int = ENTRY
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint``, ``component_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are
    lower-cased in A-Z and split at ASCII white space into overlapping shingles
    of ``words_per_shingle`` words. Documents whose fingerprints differ in at
    most ``distance`` bits are linked; ``component_id`` is the smallest
    ``doc_id`` reachable over links.

    A NULL, empty or blank text has fingerprint 0 and links like any other. A
    text of fewer words is one shingle. A repeated row gives a repeated result
    row; NULL ids count for links but never name a component, unless all of its
    ids are NULL. An empty table gives an empty result.
    """
    prints = checkpointed(with_fingerprints(docs, words_per_shingle))
    first = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    links = near_fingerprints(first, distance, entry_size)
    linked = connected_components(links, "a", "b").join(first.withColumnRenamed("bits", "node"), "node")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(smallest, "component").select(F.col("node").alias("bits"), "component_id")
    named = first.join(linked, "bits", "left").select("bits", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, words_per_shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` without the near copies: of each group, the document with the
    smallest id stays, with all its columns. Rows with the same ``doc_id`` are
    one document, of which one row stays. Rows without an id stay."""
    groups = near_duplicate_groups(docs, words_per_shingle, distance)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    known = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return known.select(docs.columns).union(docs.where("doc_id is null"))
