"""Tickers without metadata, and the listed ticker that each of them probably stands for.

Two texts are one edit apart exactly if removing at most one character from each leaves
the same text, and the removed characters stand in the same place (a replacement) or are
one character in neighbouring places (a swap). So every text is filed under itself and
under what is left without each of its characters, and only texts that meet there are
compared. No pair is missed and nothing is compared with the whole list.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def plain_ticker(c: str) -> F.Column:
    """The ticker without outer spaces, a-z as A-Z."""
    return F.translate(F.trim(c), string.ascii_lowercase, string.ascii_uppercase)


def filed(tickers: DataFrame, name: str) -> DataFrame:
    """A row per ticker and shortened form, with the place and text of what was removed (place 0: nothing)."""
    def shortened(i):
        without = F.concat(F.substring("plain", F.lit(1), i - 1), F.substring("plain", i + 1, F.length("plain")))
        return F.struct(F.when(i == 0, F.col("plain")).otherwise(without).alias("form"), i.alias("place"),
                        F.substring("plain", i, F.lit(1)).alias("removed"))

    return tickers.withColumn("plain", plain_ticker("ticker")).select(
        F.col("ticker").alias(name),
        F.inline(F.transform(F.sequence(F.lit(0), F.length("plain")), shortened))
    ).withColumnsRenamed({"place": f"{name}_place", "removed": f"{name}_removed"})


def listed_tickers(bars: list[DataFrame], lists: list[DataFrame]) -> DataFrame:
    """Every distinct ticker of tables with a ``ticker`` and of tables with a list of ``tickers``."""
    parts = [b.select("ticker") for b in bars] + [t.select(F.explode("tickers").alias("ticker")) for t in lists]
    return reduce(DataFrame.union, [p.distinct() for p in parts]).where(F.col("ticker").isNotNull()).distinct()


def ticker_aliases(tickers: DataFrame, meta: DataFrame) -> DataFrame:
    """``ticker, candidates, distance, meta_ticker`` for each of the distinct ``tickers`` without metadata.

    Candidates are the listed tickers with the fewest edits, at most one, between them and
    the text; case and outer spaces don't count. ``meta_ticker`` is set if there is only one.
    """
    unknown = tickers.join(meta, "ticker", "left_anti")
    own, other = F.col("own_place"), F.col("meta_place")
    distance = F.when((own == 0) & (other == 0), 0).when(
        (own == 0) | (other == 0) | (own == other)
        | ((F.abs(own - other) == 1) & (F.col("own_removed") == F.col("meta_removed"))), 1)
    pairs = filed(unknown, "own").join(filed(meta.select("ticker"), "meta"), "form").select(
        F.col("own").alias("ticker"), F.col("meta").alias("meta_ticker"), distance.alias("distance"))
    at_distance = pairs.where(F.col("distance").isNotNull()).distinct().groupBy("ticker", "distance").agg(
        F.count(F.lit(1)).alias("candidates"), F.min("meta_ticker").alias("meta_ticker"))
    nearest = at_distance.groupBy("ticker").agg(
        F.min(F.struct("distance", "candidates", "meta_ticker")).alias("best")).select("ticker", "best.*")
    return unknown.join(nearest, "ticker", "left").select(
        "ticker", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"), "distance",
        F.when(F.col("candidates") == 1, F.col("meta_ticker")).alias("meta_ticker"))
