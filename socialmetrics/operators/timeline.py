"""Export-time views: late arrivals, past states, revisions, expected growth.

Every case record carries the time it was exported. Filtering on
``exported_at`` reproduces the table as it stood at any past time, and the
difference between two such tables shows what late corrections changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialmetrics.session import checkpointed

MICROS_PER_DAY = 86_400 * 1_000_000

# Default lateness threshold in days after the end of the support year.
DEFAULT_LATE_DAYS = 90


def year_end(year: Column) -> Column:
    """Midnight UTC starting 1 January of ``year + 1``, as a timestamp."""
    return F.make_timestamp(year + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def lag_micros() -> Column:
    """Microseconds between the export and the end of the support year."""
    return F.unix_micros(F.col("exported_at")) - F.unix_micros(year_end(F.col("N_Jahr")))


def late_arrival_parts(case_records: DataFrame, late_days: int = DEFAULT_LATE_DAYS) -> DataFrame:
    """Per row: year, early flag, late flag and lag, ready to aggregate."""
    lag = lag_micros()
    return case_records.where(F.col("N_Jahr").isNotNull()).select(
        "N_Jahr",
        (lag < 0).cast("bigint").alias("early"),
        (lag > F.lit(late_days * MICROS_PER_DAY)).cast("bigint").alias("late"),
        lag.alias("lag"),
    )


def late_arrivals_from_parts(parts: DataFrame) -> DataFrame:
    """Aggregate :func:`late_arrival_parts` per support year."""
    agg = parts.groupBy("N_Jahr").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("early").alias("early_rows"),
        F.sum("late").alias("late_rows"),
        F.max("lag").alias("max_lag"),
    )
    return agg.select(
        "N_Jahr",
        "rows",
        F.col("early_rows").cast("bigint").alias("early_rows"),
        F.col("late_rows").cast("bigint").alias("late_rows"),
        F.floor(F.col("max_lag") / F.lit(MICROS_PER_DAY)).cast("bigint").alias("max_lag_days"),
    )


def late_arrivals_by_year(case_records: DataFrame, late_days: int = DEFAULT_LATE_DAYS) -> DataFrame:
    """Per support year: rows, rows exported during the year, rows exported
    more than ``late_days`` after it ended, and the largest lag in whole days
    (rounded down)."""
    return late_arrivals_from_parts(late_arrival_parts(case_records, late_days))


def exported_by(case_records: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    """Case records exported at or before ``as_of`` (all rows for ``None``).

    The predicate is a plain comparison on a column, so it reaches the
    Parquet scan as a pushed filter."""
    if as_of is None:
        return case_records
    return case_records.where(F.col("exported_at") <= F.lit(as_of))


def revisions(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose value differs (NULL-safe) between two versions of a long
    table, with both values and the delta; absent rows count as NULL."""
    b = before.select(*keys, F.col("value").alias("before"))
    a = after.select(*keys, F.col("value").alias("after"))
    cond = None
    for k in keys:
        c = b[k].eqNullSafe(a[k])
        cond = c if cond is None else cond & c
    joined = b.join(a, cond, "full_outer")
    out = joined.select(
        *[F.coalesce(b[k], a[k]).alias(k) for k in keys],
        F.col("before"),
        F.col("after"),
        (F.col("after") - F.col("before")).alias("delta"),
    )
    return out.where(~F.col("before").eqNullSafe(F.col("after")))


def _first_cutoff() -> Column:
    """How many years after the first one the cutoff lies by which a row was
    exported. Cutoffs are 1 April, midnight UTC; the first follows the support
    year. 0 for rows exported before it."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("exported_at") / 86_400).cast("int"))
    return F.greatest(F.year(F.add_months(day, -3)) - F.col("N_Jahr"), F.lit(0))


def late_correction_nowcast(case_records: DataFrame, closed: int | None = None) -> DataFrame:
    """Per support year: rows ``reported`` so far, rows ``expected`` once late
    corrections are in, and their ratio ``completeness``.

    ``closed`` is the year just closed (default: the latest one); rows exported
    from 1 April after its end on are left out. How much a year still grows from
    one annual cutoff to the next is taken from all earlier years that have
    reached both (chain ladder). The records are counted once per year and
    cutoff; everything after that works on those few counts. An empty table
    gives an empty result, a year without rows in time a NULL ``completeness``.
    """
    counts = checkpointed(
        case_records.where("N_Jahr is not null").groupBy("N_Jahr", _first_cutoff().alias("age")).agg(F.count("*").alias("n"))
    )
    if closed is None:
        closed = counts.agg(F.max("N_Jahr")).first()[0]
    ages = F.explode(F.sequence(F.lit(0), F.lit(closed) - F.col("N_Jahr"))).alias("age")
    reached = counts.where(F.col("N_Jahr") <= F.lit(closed)).select("N_Jahr").distinct().select("N_Jahr", ages)
    by_age = Window.partitionBy("N_Jahr").orderBy("age")
    totals = reached.join(counts, ["N_Jahr", "age"], "left").select(
        "N_Jahr", "age", F.coalesce(F.sum("n").over(by_age), F.lit(0)).alias("total")
    )
    growth = (
        totals.withColumn("next", F.lead("total").over(by_age))
        .where("next is not null")
        .groupBy("age")
        .agg(F.coalesce(F.try_divide(F.sum("next").cast("double"), F.sum("total")), F.lit(1.0)).alias("growth"))
        .select("age", F.product("growth").over(Window.orderBy(F.desc("age"))).alias("still_to_come"))
    )
    latest = totals.where(F.col("age") == F.lit(closed) - F.col("N_Jahr")).join(growth, "age", "left")
    expected = F.col("total") * F.coalesce("still_to_come", F.lit(1.0))
    return latest.select("N_Jahr", F.col("total").alias("reported"), expected.alias("expected")).withColumn(
        "completeness", F.try_divide(F.col("reported").cast("double"), "expected")
    )
