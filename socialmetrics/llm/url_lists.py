"""Check captured pages against URL lists as they stood at fetch time.

List changes are turned into intervals in which an entry is valid. Each URL names
the entries that could cover it: its host and those above, each with every leading
part of its path. They are looked up by host and path, so the work for a capture
depends on its URL and not on how many entries its host has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Scheme and user, then the host in group 1, a port, and the path in group 2.
URL = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?([^?#]*)"


def host_of(url: str) -> Column:
    """The host of a URL in lower case, without a final dot."""
    return F.rtrim(F.lower(F.regexp_extract(url, URL, 1)), F.lit("."))


def path_of(url: str) -> Column:
    return F.regexp_extract(url, URL, 2)


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``list``, ``host``, ``path``, ``valid_from`` and ``valid_until`` of entries.

    ``changes`` has ``list``, ``entry`` (a host such as ``example.com``, or a host and
    path such as ``example.com/shop``), ``changed_at`` and ``listed`` (added or
    removed). Rows with a NULL are left out and repeated rows count once. Of an
    addition and a removal at the same time the addition holds. An entry that is
    not removed has a NULL ``valid_until``.
    """
    at_once = (
        changes.where("list is not null and changed_at is not null and listed is not null")
        .withColumns({"host": host_of("entry"), "path": F.rtrim(path_of("entry"), F.lit("/"))})
        .where("host <> ''")
        .groupBy("list", "host", "path", "changed_at")
        .agg(F.max("listed").alias("listed"))
    )
    changes_of_entry = Window.partitionBy("list", "host", "path").orderBy("changed_at")
    return (
        at_once.withColumn("before", F.lag("listed", 1, False).over(changes_of_entry))
        .where("listed <> before")
        .withColumn("valid_until", F.lead("changed_at").over(changes_of_entry))
        .where("listed")
        .select("list", "host", "path", F.col("changed_at").alias("valid_from"), "valid_until")
    )


def _joined_parts(parts: Column, mark: str, longest: int, part: Callable[[Column, Column], Column]) -> Column:
    """``part(parts, k)`` for each k up to the number of parts and ``longest``, joined by ``mark``."""
    return F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(longest))), lambda k: F.array_join(part(parts, k), mark))


def check_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` with ``lists``, the sorted names of the lists with an entry for
    the URL that was valid at ``fetched_at``, and ``blocked`` (any such list).

    ``captures`` has ``url`` and ``fetched_at``. An entry covers its host, all hosts
    below it and, if it has a path, that path and those below. An entry is valid
    from its addition up to, but not at, its removal. A NULL URL or fetch time is
    on no list. Repeated captures stay; columns named ``lists`` or ``blocked`` are
    replaced.
    """
    rows = captures.select(F.struct("*").alias("capture"), F.col("url").alias("of_url"), F.col("fetched_at").alias("of_time"))
    visits = rows.select("of_url", "of_time").where("of_url is not null and of_time is not null").distinct()
    intervals = validity_intervals(changes)
    # parts beyond those of the longest entries can't be listed, however long a URL is
    longest = intervals.agg(*[F.coalesce(F.max(F.size(F.split(name, mark))), F.lit(0)) for name, mark in (("host", r"\."), ("path", "/"))]).first()
    host = host_of("of_url")
    above = _joined_parts(F.split(host, r"\."), ".", longest[0], lambda parts, k: F.slice(parts, -k, k))
    leading = _joined_parts(F.split(F.rtrim(path_of("of_url"), F.lit("/")), "/"), "/", longest[1], lambda parts, k: F.slice(parts, F.lit(1), k))
    keys = visits.where(host != "").select("*", F.explode(above).alias("host"), leading.alias("paths"))
    keys = keys.select("of_url", "of_time", "host", F.explode("paths").alias("path"))
    in_time = (F.col("valid_from") <= F.col("of_time")) & (F.col("valid_until").isNull() | (F.col("of_time") < F.col("valid_until")))
    matching = keys.join(intervals, ["host", "path"]).where(in_time)
    listed = matching.groupBy("of_url", "of_time").agg(F.array_sort(F.collect_set("list")).alias("found"))
    lists = F.coalesce("found", F.array().cast("array<string>"))
    kept = [F.col("capture")[name].alias(name) for name in captures.columns if name not in ("lists", "blocked")]
    checked = rows.join(listed, ["of_url", "of_time"], "left").select(*kept, lists.alias("lists"))
    return checked.withColumn("blocked", F.size("lists") > 0)
