"""Readers that conform raw sources to the declared schemas."""

from socialmetrics.sources.readers import (
    MissingColumnError,
    conform,
    load_case_records,
    load_municipality_cantons,
    load_municipality_labels,
    load_population,
    load_view_requests,
    read_source,
)
from socialmetrics.sources.tables import Tables, open_tables

__all__ = [
    "MissingColumnError",
    "Tables",
    "conform",
    "load_case_records",
    "load_municipality_cantons",
    "load_municipality_labels",
    "load_population",
    "load_view_requests",
    "open_tables",
    "read_source",
]
