"""Join helpers that broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (register, population, indicator domains) have a few
# thousand to about a million rows whatever the size of the case records.
# Beyond this bound a side is joined by shuffle instead of being broadcast.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, counted: DataFrame | None = None) -> DataFrame:
    """``F.broadcast(df)`` if ``df`` has at most ``max_rows`` rows, else ``df``.
    If ``df`` nests the rows of another table, that is ``counted``.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even if
    the side turns out to be large; the fallback is an ordinary shuffle join,
    which adaptive query execution may still turn into a broadcast at run time.
    """
    if (df if counted is None else counted).limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
