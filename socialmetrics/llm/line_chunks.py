"""Remove passages of several lines that occur in more than one place.

A rolling hash over the hashes of the last lines cuts a text into chunks. A cut depends
on the lines around it alone, so a passage is cut alike wherever it stands. Chunks that
occur again are the anchors of repeated passages. A chunk seldom ends where a passage
does, so pairs of neighbouring lines that occur again extend it to the first and the
last line of the passage. What repeats is compared byte by byte, and all but its first
occurrence goes, if the whole passage is long enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmetrics.llm.shared import add_columns
from socialmetrics.session import checkpointed

#: Lines that a cut depends on, and lines of a chunk on average and at most.
WINDOW, AVERAGE, LONGEST = 3, 6, 64
#: Words that a passage needs to be removed: with a whole chunk in it, and without.
LEAST_WORDS, LEAST_WITHOUT_CHUNK = 20, 40
#: Factor of the rolling hash, which has 64 bits.
FACTOR, BITS = 0x9E3779B97F4A7C15, (1 << 64) - 1
LEAVING = pow(FACTOR, WINDOW, 1 << 64)


def chunk_cuts(hashes: list[int]) -> list[int]:
    """Numbers of the lines before which a new chunk begins, and the end of the last."""
    cuts, rolling = [0], 0
    for n, one in enumerate(hashes):
        rolling = rolling * FACTOR + one - (hashes[n - WINDOW] * LEAVING if n >= WINDOW else 0) & BITS
        size = n + 1 - cuts[-1]
        if size >= LONGEST or (size > 1 and (rolling >> 32) % AVERAGE == 0):
            cuts.append(n + 1)
    return cuts if cuts[-1] == len(hashes) else [*cuts, len(hashes)]


def line_spans(text: str | None) -> list[tuple[int, int, bytes, bool]]:
    """First line, line after the last, 128-bit hash, and whether it is a chunk, of every
    chunk and every pair of neighbouring lines. Blank lines are passed over: they
    neither make nor end a span."""
    lines = [(n, line) for n, line in enumerate((text or "").split("\n")) if line.strip()]
    hashes = [xxhash.xxh3_128_digest(line.encode("utf-8", "replace")) for _, line in lines]
    cuts = chunk_cuts([int.from_bytes(one[:8], "little") for one in hashes])
    spans = [(a, b, True) for a, b in zip(cuts, cuts[1:]) if b - a > 2]  # a chunk of two lines is a pair
    whole = {(a, b) for a, b in zip(cuts, cuts[1:]) if b - a == 2}
    spans += [(k, k + 2, (k, k + 2) in whole) for k in range(len(lines) - 1)]
    return [(lines[a][0], lines[b - 1][0] + 1, xxhash.xxh3_128_digest(b"".join(hashes[a:b])), is_chunk) for a, b, is_chunk in spans]


def span_text(text: str, start: int, end: int) -> str:
    """The lines of a span, without blank ones."""
    return "\n".join(line for line in text.split("\n")[start:end] if line.strip())


def repeated_passages(lines: list[str], spans: list[tuple[int, int, bool]]) -> list[tuple[int, int]]:
    """First line and line after the last of the passages that repeated spans form: spans
    that share a line belong together. Passages with too few words stay."""
    found: list[list] = []
    for start, end, is_chunk in sorted(spans):
        if found and start < found[-1][1]:
            found[-1][1:] = max(end, found[-1][1]), found[-1][2] or is_chunk
        else:
            found.append([start, end, is_chunk])
    return [
        (start, end)
        for start, end, has_chunk in found
        if sum(len(line.split()) for line in lines[start:end]) >= (LEAST_WORDS if has_chunk else LEAST_WITHOUT_CHUNK)
    ]


def _spans_by_document(spans: DataFrame) -> DataFrame:
    """A document has fewer than two spans per line, so a group is no larger than it."""
    return spans.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "end", "hash", "is_chunk")).alias("spans"))


def _with_spans(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    spans = _spans_by_document(spans).withColumnsRenamed({"doc_id": "span_doc", "text_hash": "span_text"})
    same = (F.col("text_hash") == F.col("span_text")) & F.col("doc_id").eqNullSafe(F.col("span_doc"))
    return docs.join(spans, same, how).drop("span_doc", "span_text")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``start``, ``end``, ``hash`` and ``is_chunk`` of every chunk and
    pair of lines that occurs earlier too: in a document with a smaller id, or further
    up without sharing a line. ``docs`` has ``doc_id``, ``text`` and ``text_hash``."""

    def make():
        names = ("start", "end", "hash", "is_chunk")
        return lambda texts: ([[dict(zip(names, one)) for one in line_spans(text)] for text in texts],)

    found = add_columns(docs, make, "found array<struct<start: int, end: int, hash: binary, is_chunk: boolean>>", ["text"])
    found = found.select("doc_id", "text_hash", F.explode("found").alias("one")).select("doc_id", "text_hash", "one.*")
    found = checkpointed(found.distinct())
    place = F.struct("doc_id", "text_hash", "start", "end")
    first = found.groupBy("hash").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1").drop("n")
    # of three equal lines, the second pair shares a line with the first one
    same_text = F.struct("doc_id", "text_hash").eqNullSafe(F.struct("first.doc_id", "first.text_hash"))
    is_first = same_text & (F.col("start") < F.col("first.end"))
    again = checkpointed(found.join(first, "hash").withColumn("is_first", is_first).drop("first"))

    # bytes are compared by the smallest and largest text of each hash, which
    # combines copies before the shuffle
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = {}
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                texts |= {(one["hash"], span_text(text, one["start"], one["end"])): None for one in spans}
            columns = [pa.array([one[0] for one in texts], pa.binary()), pa.array([one[1] for one in texts], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["hash", "lines"])

    texts = _with_spans(docs, again, "inner").select("text", "spans").mapInArrow(read, "hash binary, lines string")
    differing = texts.groupBy("hash").agg(F.min("lines").alias("a"), F.max("lines").alias("b")).where("a <> b")
    return again.where("not is_first").drop("is_first").join(differing.select("hash"), "hash", "left_anti")


def without_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` without the repeated passages, ``n_lines`` before and
    ``removed``, the numbers of the lines that went.

    A passage has two or more lines, and 20 words or more if it holds a whole chunk,
    else 40; shorter ones, such as common closing lines, stay. Its occurrence in the
    document with the smallest id stays, but for lines that belong to another passage
    seen earlier. Equal rows are one document and get the same result. A NULL text
    stays NULL; a text of one line has no pair and stays. Should two different spans
    have the same hash, both stay. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))

    def make():
        def clean(texts, all_spans):
            kept, sizes, removed = [], [], []
            for text, spans in zip(texts, all_spans):
                lines = [] if text is None else text.split("\n")
                passages = repeated_passages(lines, [(one["start"], one["end"], one["is_chunk"]) for one in spans or ()])
                gone = [n for start, end in passages for n in range(start, end)]
                drop = set(gone)
                kept.append(text if not gone else "\n".join(line for n, line in enumerate(lines) if n not in drop))
                sizes.append(len(lines))
                removed.append(gone)
            return kept, sizes, removed

        return clean

    marked = _with_spans(docs, repeated_spans(docs), "left").select("doc_id", "text", "spans")
    cleaned = add_columns(marked, make, "clean string, n_lines bigint, removed array<int>", ["text", "spans"])
    return cleaned.select("doc_id", F.col("clean").alias("text"), "n_lines", "removed")
