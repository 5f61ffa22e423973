"""Open the four input tables of a folder, conformed to their schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from socialmetrics.sources.readers import (
    load_case_records,
    load_municipality_labels,
    load_population,
    load_view_requests,
    read_source,
)


@dataclass(frozen=True)
class Tables:
    """Lazy DataFrames of one data folder; nothing is read until an action."""

    case_records: DataFrame
    population: DataFrame
    register: DataFrame
    view_requests: DataFrame

    @property
    def labels(self) -> DataFrame:
        return load_municipality_labels(self.register)


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def open_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> Tables:
    """Open ``case_records``, ``municipality_population``,
    ``municipality_register`` and ``view_requests`` under ``folder``."""

    def raw(name: str) -> DataFrame:
        return read_source(spark, table_path(folder, name, fmt), fmt)

    return Tables(
        case_records=load_case_records(raw("case_records")),
        population=load_population(raw("municipality_population")),
        register=raw("municipality_register"),
        view_requests=load_view_requests(raw("view_requests")),
    )
