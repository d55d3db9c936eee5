"""URL filtering with block lists as they were when a page was fetched.

List entries are dated: an entry is added, removed and perhaps added again.
Consecutive entries for one pattern and category become validity intervals.  Every capture
is joined to the intervals that were open at its fetch time, so a later change
of the list never changes the verdict on an older capture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

ADDRESS = r"^(?i:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)(?::[0-9]*)?([^?#]*)"


def intervals(entries: DataFrame) -> DataFrame:
    """``pattern``, ``category``, ``since`` and ``until`` (exclusive, null while
    open) from ``pattern``, ``category``, ``action`` (``add`` or ``remove``) and
    ``listed_at``.  Of entries with the same time, a removal counts last."""
    order = Window.partitionBy("pattern", "category").orderBy("listed_at", "action")
    return (
        entries.where(F.col("pattern").isNotNull() & F.col("listed_at").isNotNull())
        .select(F.lower("pattern").alias("pattern"), "category", "action", "listed_at")
        .withColumn("until", F.lead("listed_at").over(order))
        .where((F.col("action") == "add") & (F.col("until").isNull() | (F.col("until") > F.col("listed_at"))))
        .select("pattern", "category", F.col("listed_at").alias("since"), "until")
    )


def patterns(url: Column) -> Column:
    """All patterns that cover a URL: its host and the domains above it, and
    the host with each leading part of the path."""
    host = F.lower(F.rtrim(F.regexp_extract(url, ADDRESS, 1), F.lit(".")))
    names, parts = F.split(host, r"\."), F.filter(F.split(F.regexp_extract(url, ADDRESS, 2), "/"), lambda part: part != "")
    domains = F.transform(names, lambda _, i: F.array_join(F.slice(names, i + 1, F.size(names)), "."))
    paths = F.transform(parts, lambda _, i: F.concat(host, F.lit("/"), F.lower(F.array_join(F.slice(parts, 1, i + 1), "/"))))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``fetched_at`` and whether the capture was
    ``blocked`` at that time, with the longest ``pattern`` that applied, its
    ``category`` and ``since`` when.

    Captures without a usable URL or fetch time are not blocked.  Repeated rows
    give repeated rows.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    asked = captures.distinct().select("page_id", "url", "fetched_at", F.explode(patterns(F.col("url"))).alias("pattern"))
    open_then = (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    hits = (
        asked.join(intervals(entries), "pattern").where(open_then)
        .groupBy(F.col("page_id").alias("_page"), F.col("url").alias("_url"), F.col("fetched_at").alias("_time"))
        .agg(F.max(F.struct(F.length("pattern").alias("length"), "pattern", "category", "since")).alias("hit"))
    )
    same = F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("url") == F.col("_url")) & (F.col("fetched_at") == F.col("_time"))
    return captures.join(hits, same, "left").select("page_id", "url", "fetched_at", F.col("hit").isNotNull().alias("blocked"), "hit.pattern", "hit.category", "hit.since")
