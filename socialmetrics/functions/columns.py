"""Column expressions shared by the indicator tables.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_blanks_and_tabs(col: Column | str) -> Column:
    """Strip leading and trailing spaces (U+0020) and tabs (U+0009) only.

    ``F.trim`` removes spaces but keeps tabs, and other whitespace (no-break
    spaces, line breaks) must survive, so the characters are named exactly.
    """
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(" \t"))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as doubles; NULL when either side is NULL or
    the divisor is zero (instead of an ANSI division error or an infinity)."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def null_mask(columns: Sequence[str]) -> Column:
    """One bigint per row with bit ``i`` set when ``columns[i]`` is NULL.

    Aggregated with ``bit_or``, the mask tells for every column at once whether
    any input of a group was NULL, so a strict sum needs one extra aggregate for
    the whole table instead of one per column. That keeps the widest aggregate
    (36 sums) under the code-generation field limit.
    """
    if len(columns) > 62:
        raise ValueError("a null mask holds at most 62 columns")
    terms = [
        F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint")
        for i, c in enumerate(columns)
    ]
    mask = terms[0]
    for term in terms[1:]:
        mask = mask + term
    return mask


def strict(value: Column, mask: Column, bit: int) -> Column:
    """``value`` unless bit ``bit`` of the aggregated NULL ``mask`` is set.

    Used to give sums the semantics of a plain sum in R or SQL arithmetic: one
    missing input makes the total missing, where Spark's ``sum`` would skip it.
    """
    return F.when((mask.bitwiseAND(F.lit(1 << bit))) == 0, value)


def strict_sum(col: str) -> Column:
    """Sum that is NULL as soon as one input is NULL (small aggregates)."""
    return F.when(F.count(F.col(col)) == F.count(F.lit(1)), F.sum(F.col(col)))


def distinct_count_null_as_value(col: str) -> Column:
    """Exact distinct count in which NULL counts as one more value.

    ``count(DISTINCT x)`` skips NULL; adding ``max(x IS NULL)`` counts it once.
    Only one distinct aggregate remains, which Spark plans with a single
    extra shuffle on (group keys, x).
    """
    return (F.count_distinct(F.col(col)) + F.max(F.col(col).isNull().cast("bigint"))).cast(
        "bigint"
    )


def approx_distinct_null_as_value(col: str, log_entries: int) -> Column:
    """Theta-sketch distinct estimate plus one when a NULL occurs. Up to
    ``2 ** log_entries`` values are counted exactly."""
    sketch = F.theta_sketch_agg(F.col(col), log_entries)
    return (
        F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)) + F.max(F.col(col).isNull().cast("bigint"))
    ).cast("double")
