"""Readers for the four input tables.

Every reader takes a DataFrame as the source delivered it (Parquet, CSV, JSON,
ORC or a JDBC table) and conforms it to a declared schema: required columns
must exist under their exact name, every column is cast to its declared type,
extra columns are dropped, and a value that cannot be cast fails the job with
an error naming the column. Nothing is inferred and nothing is collected.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialmetrics.catalogue import (
    CASE_RECORD_SCHEMA,
    POPULATION_SCHEMA,
    VIEW_REQUEST_SCHEMA,
)
from socialmetrics.functions import trim_blanks_and_tabs


class MissingColumnError(ValueError):
    """A source lacks a column the declared schema requires."""


def read_source(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Open a table in any format Spark reads natively.

    CSV is read with a header and without schema inference (all strings); the
    conforming readers below then cast it. ``fmt="jdbc"`` takes its connection
    from ``options`` (``url``, ``dbtable``, and for parallel reads
    ``partitionColumn``, ``lowerBound``, ``upperBound``, ``numPartitions``).
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "false")
    if schema is not None and fmt in ("json", "csv"):
        reader = reader.schema(schema)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if fmt == "jdbc":
        return reader.load()
    return reader.load(path)


def _checked_cast(col: Column, name: str, source_type: T.DataType, target: T.DataType) -> Column:
    """Cast ``col`` to ``target``; a value that does not fit raises an error
    that names the column. Floating-point NaN becomes NULL first."""
    if isinstance(source_type, (T.FloatType, T.DoubleType)):
        col = F.when(F.isnan(col), F.lit(None)).otherwise(col)
    if isinstance(source_type, T.StringType) and isinstance(target, T.NumericType):
        col = F.when(F.lower(F.trim(col)) != "nan", col)
    if source_type == target:
        return col
    cast = col.try_cast(target)
    if isinstance(target, T.IntegralType) and not isinstance(source_type, T.IntegralType):
        # a fraction would be cut off in silence
        exact = col.try_cast("decimal(38,10)")
        cast = F.when(exact == F.floor(exact), cast)
    failure = F.raise_error(
        F.concat(
            F.lit(f"column {name}: value '"),
            col.cast("string"),
            F.lit(f"' cannot be cast to {target.simpleString()}"),
        )
    )
    return F.when(col.isNotNull() & cast.isNull(), failure.cast(target)).otherwise(cast)


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the declared columns of ``schema`` from ``df``, cast to their types.

    Raises :class:`MissingColumnError` naming every missing column before any
    job runs. Names must match exactly, umlauts and case included.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in types]
    if missing:
        raise MissingColumnError(f"{table}: missing required column(s) {', '.join(missing)}")
    return df.select(
        *[
            _checked_cast(F.col(f"`{f.name}`"), f.name, types[f.name], f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def load_case_records(source: DataFrame) -> DataFrame:
    """The raw case-record extract in its declared 40-column schema.

    One row per source row, exact repeats kept; values unchanged.
    """
    return conform(source, CASE_RECORD_SCHEMA, "case_records")


def load_population(source: DataFrame) -> DataFrame:
    """Population per year and municipality (``Jahr``, ``ID_Gemeinde``,
    ``Einwohnerzahl``), one row per source row, no deduplication."""
    return conform(source, POPULATION_SCHEMA, "municipality_population")


def load_view_requests(source: DataFrame) -> DataFrame:
    """Saved dashboard selections in their declared schema."""
    return conform(source, VIEW_REQUEST_SCHEMA, "view_requests")


def load_municipality_labels(register: DataFrame) -> DataFrame:
    """Municipality number and name from the register sheet.

    Columns are taken by position, as the sheet is laid out: the third column
    is the number (``N_GemeindeNr``), the fourth the name (``GDENAME``). The
    name loses leading and trailing blanks and tabs only; case, inner blanks
    and Unicode form stay as stored. One row per register row.
    """
    if len(register.columns) < 4:
        raise MissingColumnError(
            "municipality_register: needs at least 4 columns (number third, name fourth), "
            f"got {register.columns}"
        )
    fields = register.schema.fields
    number, name = fields[2], fields[3]
    return register.select(
        _checked_cast(F.col(f"`{number.name}`"), number.name, number.dataType, T.LongType()).alias(
            "N_GemeindeNr"
        ),
        trim_blanks_and_tabs(F.col(f"`{name.name}`").cast("string")).alias("GDENAME"),
    )


def load_municipality_cantons(register: DataFrame) -> DataFrame:
    """Municipality number with its canton code ``GDEKT`` from the register."""
    for required in ("GDEKT", "GDENR"):
        if required not in register.columns:
            raise MissingColumnError(f"municipality_register: missing required column {required}")
    return register.select(
        F.col("GDENR").cast("bigint").alias("N_GemeindeNr"), F.col("GDEKT").cast("string")
    )
