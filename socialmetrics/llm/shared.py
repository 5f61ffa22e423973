"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from socialmetrics.session import checkpointed


#: Maps bytes: A-Z to a-z, digits, a-z and bytes of non-ASCII characters to
#: themselves, all others to a blank.
NORMAL = bytes(
    code + 32 if 65 <= code <= 90 else code if 48 <= code <= 57 or 97 <= code <= 122 or code >= 128 else 32
    for code in range(256)
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def add_columns(
    df: DataFrame, make: Callable[[], Callable[..., tuple[list, ...]]], added: str, reads: list[str], drops: tuple[str, ...] = ()
) -> DataFrame:
    """``df`` with columns that Python computes batch by batch.

    ``make`` runs once per task and returns a function that takes the values of
    the columns ``reads`` as lists (NULL as None) and returns one list for each
    column of the schema ``added``. Other columns pass through as they are,
    but for those in ``drops``.
    """
    new = StructType.fromDDL(added)
    types = to_arrow_schema(new)
    kept = [field for field in df.schema.fields if field.name not in drops]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            columns = compute(*[batch.column(name).to_pylist() for name in reads])
            arrays = [pa.array(values, field.type) for values, field in zip(columns, types, strict=True)]
            rest = batch.select([name for name in batch.schema.names if name not in drops])
            yield pa.RecordBatch.from_arrays([*rest.columns, *arrays], names=[*rest.schema.names, *types.names])

    return df.mapInArrow(run, StructType([*kept, *new.fields]))


def words(text: str | None) -> list[bytes]:
    """The normalised words of a text: runs of digits, letters and non-ASCII
    characters, A-Z in lower case. NULL has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMAL).split()


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``text`` and the columns of ``labels`` for at most ``rows`` labelled
    documents, chosen by a hash of their ids. The labels kept are few enough to be
    sent to every task."""
    chosen = labels.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return checkpointed(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
