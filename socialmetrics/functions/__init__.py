"""Column expressions: trimming, safe ratios, strict sums and distinct counts."""

from socialmetrics.functions.columns import (
    approx_distinct_null_as_value,
    distinct_count_null_as_value,
    null_mask,
    ratio,
    strict,
    strict_sum,
    trim_blanks_and_tabs,
)

__all__ = [
    "approx_distinct_null_as_value",
    "distinct_count_null_as_value",
    "null_mask",
    "ratio",
    "strict",
    "strict_sum",
    "trim_blanks_and_tabs",
]
