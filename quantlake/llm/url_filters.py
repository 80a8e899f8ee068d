"""URL filters: blocklists that change over time, joined to captures as of their fetch time.

A list is a log of dated entries: from ``listed_at`` on, ``pattern`` has
``category``, or none when the entry takes it off the list (null category). The
entries of a pattern become validity intervals, each ending where the next one
starts. A capture is tested with every pattern that can match its URL: its host
and the parent domains of that, alone or followed by leading path segments. The
as-of join keeps the entry that was active when the capture was fetched; of
several active patterns the longest decides.

Everything is built-in DataFrame functions and equi-joins. Captures that share a
popular host are a plain shuffled side, which Spark splits when it is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _plain(pattern):
    """Patterns as they are compared: lower case, no surrounding white space or closing slash."""
    return F.regexp_replace(F.lower(F.trim(pattern)), "/+$", "")


def deepest_path(entries: DataFrame) -> int:
    """Greatest number of path segments in a pattern of the list."""
    segments = F.size(F.split(_plain(F.col("pattern")), "/")) - 1
    return entries.where(F.col("pattern").isNotNull()).agg(F.max(segments).alias("n")).first()["n"] or 0


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``pattern, category, valid_from, valid_to`` from ``pattern, category, listed_at``.

    ``valid_to`` is exclusive and null for the newest entry. Patterns are compared
    in lower case without surrounding white space or a closing slash. Of entries with one pattern and
    time the one with the greatest category counts, an actual category before a
    removal. Entries without pattern or time are ignored.
    """
    dated = (
        entries.select(_plain(F.col("pattern")).alias("pattern"), "category", F.col("listed_at").alias("valid_from"))
        .where((F.col("pattern") != "") & F.col("valid_from").isNotNull())
        .groupBy("pattern", "valid_from")
        .agg(F.max("category").alias("category"))
    )
    # The log of one pattern: its length is the number of times the pattern was relisted.
    history = Window.partitionBy("pattern").orderBy("valid_from")
    return dated.select(
        "pattern", "category", "valid_from", F.lead("valid_from").over(history).alias("valid_to")
    ).where(F.col("category").isNotNull())


def url_patterns(url, path_segments: int):
    """Array of the patterns with up to ``path_segments`` path segments that can match a URL column.

    Scheme, user, port, query and fragment play no part; hosts are compared in
    lower case. A URL without a host has none.
    """
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^?#]*)"
    trimmed = F.trim(F.coalesce(url, F.lit("")))
    host = F.regexp_replace(F.lower(F.regexp_extract(trimmed, parts, 1)), r"\.$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    segments = F.filter(F.split(F.lower(F.regexp_extract(trimmed, parts, 2)), "/"), lambda s: s != "")
    paths = F.transform(
        F.sequence(F.lit(0), F.least(F.lit(path_segments), F.size(segments))),
        lambda n: F.array_join(F.concat(F.array(F.lit("")), F.slice(segments, 1, n)), "/"))
    both = F.flatten(F.transform(domains, lambda d: F.transform(paths, lambda p: F.concat(d, p))))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.array_distinct(both))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``page_id, fetched_at, blocked, pattern, category, listed_at`` for every capture.

    ``pattern``, ``category`` and ``listed_at`` describe the deciding entry and are
    null for captures that no active entry matches, among them those without a
    URL or fetch time. Equal captures have a row each.
    """
    tested = captures.select(
        "page_id", "fetched_at", "url", F.posexplode_outer(url_patterns(F.col("url"), deepest_path(entries))).alias("nth", "tested"))
    active = (
        (F.col("tested") == F.col("pattern"))
        & (F.col("valid_from") <= F.col("fetched_at"))
        & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    )
    hit = F.struct(F.length("pattern").alias("length"), "pattern", "category", "valid_from")
    return (
        tested.join(validity_intervals(entries), active, "left")
        .groupBy("page_id", "fetched_at", "url")
        # A pattern has one entry at a time, so each capture has one row for its first pattern.
        .agg(F.max(F.when(F.col("pattern").isNotNull(), hit)).alias("hit"),
             F.count_if(F.coalesce("nth", F.lit(0)) == 0).alias("captures"))
        .withColumn("capture", F.explode(F.sequence(F.lit(1), F.col("captures").cast("int"))))
        .select(
            "page_id", "fetched_at", F.col("hit").isNotNull().alias("blocked"), F.col("hit.pattern").alias("pattern"),
            F.col("hit.category").alias("category"), F.col("hit.valid_from").alias("listed_at"))
    )
