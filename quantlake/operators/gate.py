"""Row-level quality rules that split current bars into gated and quarantined.

Every feature and summary reads the gated bars. A failing bar is set apart
with the first rule it breaks, so the run goes on without it; it is never
replaced by an older delivery of the same key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantlake.functions import is_finite_value

GATED_COLUMNS = (
    "ticker", "date", "open", "high", "low", "close", "volume",
    "source", "ingested_at", "extract_id",
)
QUARANTINE_COLUMNS = ("ticker", "date", "extract_id", "ingested_at", "reason")

#: Quarantine reasons, in the order the rules are tested.
REASONS = ("null_price", "null_volume", "price_integrity", "volume_not_positive")


def prices_contradict() -> Column:
    """Open or close outside the day's range, a range upside down, or a close that is not positive."""
    o, h, l, c = (F.col(x) for x in ("open", "high", "low", "close"))
    return (h < l) | (o < l) | (o > h) | (c < l) | (c > h) | (c <= 0)


def rejection_reason() -> Column:
    """The first rule a bar breaks, or NULL when it passes all of them."""
    o, h, l, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    prices_present = (
        is_finite_value(o) & is_finite_value(h) & is_finite_value(l) & is_finite_value(c)
    )
    return (
        F.when(~prices_present, F.lit("null_price"))
        .when(v.isNull(), F.lit("null_volume"))
        .when(prices_contradict(), F.lit("price_integrity"))
        .when(v <= 0, F.lit("volume_not_positive"))
    )


def gated_bars(current: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Current bars that pass every row rule (the gated columns present, after the columns ``per``)."""
    return current.where(rejection_reason().isNull()).select(
        *per, *[c for c in GATED_COLUMNS if c in current.columns]
    )


def bar_quarantine(current: DataFrame) -> DataFrame:
    """Current bars that fail a row rule, with the first failing rule."""
    return (
        current.withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select(*QUARANTINE_COLUMNS)
    )
