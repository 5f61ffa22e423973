"""Tokenised documents as Parquet files for training, and reading them back.

The files hold the documents in ascending ``doc_id`` order, one list of token ids
each. Token ids are dictionary-encoded (a vocabulary fits into a dictionary page),
ids and counts are delta-encoded. Row groups and pages have a set size, and page
indexes let a reader take single documents or only the metadata columns.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from socialmetrics.llm.encoder import TEXTS, piece_encoder

ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 256 << 10
LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(ROW_GROUP_BYTES),
    "parquet.page.size": str(PAGE_BYTES),
    "parquet.dictionary.page.size": str(4 << 20),
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}


def encoded(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``token_ids`` in place of ``text``."""
    kept = [field for field in docs.schema.fields if field.name != "text"]
    target = StructType([*kept, *StructType.fromDDL("n_tokens bigint, token_ids array<int>").fields])
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                ids = [one + end for one in encoder.encode(part.column("text").to_pylist())]
                sizes = np.array([len(one) // 4 for one in ids], np.int64)
                values = pa.Array.from_buffers(pa.int32(), int(sizes.sum()), [None, pa.py_buffer(b"".join(ids))])
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, sizes.cumsum()], pa.int32()), values)
                columns = [part.column(field.name) for field in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(sizes), lists], names=target.names)

    return docs.mapInArrow(run, target)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, metadata: tuple[str, ...] = ("lang", "source")
) -> None:
    """Write ``doc_id``, ``metadata``, ``n_tokens`` and ``token_ids`` to ``path``.

    Each text is encoded whole, without added special tokens, and ends with
    ``end_id``. A NULL or empty text is that id alone. Documents without an id
    come first; rows with the same id follow each other in the order of a hash of
    their text. Metadata columns that ``docs`` lacks are left out. An empty table
    gives files without rows.
    """
    columns = ["doc_id", *[name for name in metadata if name in docs.columns], "text"]
    order = ["doc_id", "tie"]
    ranged = (
        docs.select(*columns, F.xxhash64("text").alias("tie")).repartitionByRange(*order).sortWithinPartitions(*order)
    )
    encoded(ranged.drop("tie"), tokenizer_path, end_id).write.options(**LAYOUT).parquet(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's tokens lie, read from the files in ``path``.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (CRC-32 of its ids as little-endian 32-bit integers).
    """
    rows = spark.read.parquet(path).select(
        "doc_id", "token_ids", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")
    )
    target = "doc_id bigint, file string, row bigint, n_tokens bigint, ids_crc32 bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            ids = memoryview(lists.values.to_numpy().astype("<i4", copy=False)).cast("B")
            cuts = lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(cuts[:-1], cuts[1:])]
            kept = [batch.column(name) for name in ("doc_id", "file", "row")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(np.diff(cuts), pa.int64()), pa.array(sums, pa.int64())],
                names=["doc_id", "file", "row", "n_tokens", "ids_crc32"],
            )

    found = rows.withColumn("doc_id", F.col("doc_id").cast("bigint")).mapInArrow(run, target)
    # one small row per file gives the ids before it; then a window per file
    files = spark.read.parquet(path).groupBy(F.col("_metadata.file_name").alias("file")).agg(F.sum("n_tokens").alias("n"))
    # names count the files up with five digits or more: part-99999, part-100000
    number = F.regexp_extract("file", r"^part-(\d+)", 1).cast("bigint")
    before = F.coalesce(F.sum("n").over(Window.orderBy(number, "file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = files.select("file", before.alias("before"))
    within = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return found.join(files, "file").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")
