"""Pack tokenised documents into training sequences of a fixed length.

A document longer than a sequence is cut into whole sequences and a rest. All pieces
are dealt at random into groups of a set size. In each group the longest piece goes
first, and every piece goes into the first sequence with room for it (first-fit
decreasing). A tournament tree over the room left finds that sequence in a number of
steps that grows with the logarithm of the sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from socialmetrics.llm.encoder import TEXTS, piece_encoder

#: Text of one group in bytes: it gives about a thousand sequences or more, so that the
#: last one, which may stay half empty, hardly counts.
GROUP_BYTES = 16 << 20


class Room:
    """The room left in open sequences, as a tournament tree: every inner node holds
    the most room below it."""

    def __init__(self, sequences: int, length: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.most = [length] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Take ``size`` from the first sequence with that much room; returns its number."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        sequence = node - self.leaves
        most[node] -= size
        while node > 1:
            node //= 2
            best = max(most[2 * node], most[2 * node + 1])
            if most[node] == best:
                break
            most[node] = best
        return sequence


def first_fit(sizes: np.ndarray, length: int) -> np.ndarray:
    """The sequence of each piece. ``sizes`` are in descending order, ``length`` at most."""
    whole = int(np.count_nonzero(sizes == length))
    room = Room(len(sizes) - whole, length)
    rest = [whole + room.place(size) for size in sizes[whole:].tolist()]
    return np.r_[np.arange(whole), np.array(rest, np.int64)]


def document_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, length: int) -> DataFrame:
    """``doc_id``, ``start``, ``doc_tokens`` and ``token_ids`` of the pieces of each text,
    ``length`` tokens at most, with ``end_id`` after the last."""
    doc_id = docs.schema["doc_id"]
    target = StructType([doc_id, *StructType.fromDDL("start bigint, doc_tokens bigint, token_ids array<int>").fields])
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                ids = [one + end for one in encoder.encode(part.column("text").to_pylist())]
                sizes = np.array([len(one) // 4 for one in ids], np.int64)
                pieces = -(-sizes // length)
                doc = np.repeat(np.arange(len(ids)), pieces)
                start = (np.arange(len(doc)) - np.repeat(pieces.cumsum() - pieces, pieces)) * length
                cuts = np.r_[0, np.minimum(length, sizes[doc] - start).cumsum()]
                values = pa.Array.from_buffers(pa.int32(), int(cuts[-1]), [None, pa.py_buffer(b"".join(ids))])
                lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), values)
                columns = [part.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(sizes[doc]), lists]
                yield pa.RecordBatch.from_arrays(columns, names=target.names)

    return docs.select("doc_id", "text").mapInArrow(run, target)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 2048, seed: int = 42, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """The pieces of all documents with their places in sequences of ``length`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens of the document before it),
    ``doc_tokens`` (with the end token), ``token_ids``, ``length``, ``sequence_id``, ``offset``
    (tokens of the sequence before it) and ``ids_crc32`` (CRC-32 of the ids as little-endian
    32-bit integers, to check written sequences). The pieces of a sequence follow each other without a
    gap; what is left at its end is for padding. A NULL or empty text is the end
    token alone. Repeated rows are packed each. An empty table gives an empty result.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    pieces = document_pieces(docs, tokenizer_path, end_id, length)
    # the order depends on the pieces alone, so a repeated task packs them alike
    draw = F.xxhash64(F.lit(seed), "doc_id", "start", "token_ids")
    pieces = pieces.withColumn("draw", draw).withColumn("group", F.pmod("draw", F.lit(size // group_bytes + 1)))
    added = StructType.fromDDL("length bigint, sequence_id bigint, offset bigint, ids_crc32 bigint")
    target = StructType([*pieces.schema.fields[:4], *added.fields])

    def pack(table: pa.Table) -> pa.Table:
        lists = table["token_ids"].combine_chunks()
        cuts, ids = 4 * lists.offsets.to_numpy().astype(np.int64), memoryview(lists.values.to_numpy()).cast("B")
        sizes = np.diff(cuts) // 4
        order = np.lexsort((table["draw"].to_numpy(), -sizes))
        sequence = np.empty(len(sizes), np.int64)
        sequence[order] = first_fit(sizes[order], length)
        # tokens before each piece: those of its sequence that were placed earlier
        order = order[np.argsort(sequence[order], kind="stable")]
        before = sizes[order].cumsum() - sizes[order]
        first = np.r_[True, np.diff(sequence[order]) > 0]
        offset = np.empty(len(sizes), np.int64)
        offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        sums = np.array([zlib.crc32(ids[a:b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())], np.int64)
        columns = [sizes, (table["group"].to_numpy() << 32) + sequence, offset, sums]
        return pa.Table.from_arrays([*[table[name] for name in target.names[:4]], *map(pa.array, columns)], names=target.names)

    return pieces.groupBy("group").applyInArrow(pack, target)
