"""Window specifications over a ticker's bars in date order.

Every frame counts rows, not days, so calendar gaps are invisible. Rolling
values follow the warm-up rule of the features: a value exists only once the
frame holds enough non-null inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def by_ticker(per: tuple[str, ...] = ()) -> WindowSpec:
    """Rows of one ticker, oldest first; ``per`` names columns that keep series of one ticker apart."""
    return Window.partitionBy(*per, "ticker").orderBy("date")


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and the n - 1 rows before it."""
    return w.rowsBetween(-(n - 1), Window.currentRow)


def running(w: WindowSpec) -> WindowSpec:
    """Every row up to and including the current one."""
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(per: tuple[str, ...] = ()) -> WindowSpec:
    """Every row of the ticker, whatever the current row."""
    return Window.partitionBy(*per, "ticker")


def rolling(func, c, n: int, w: WindowSpec, min_count: int | None = None,
            ready: Column | None = None) -> Column:
    """``func`` over the last n rows, NULL until the frame holds ``min_count``
    non-null inputs (n by default).

    ``ready`` replaces the counting guard when the caller knows from the row
    position when the frame is full (an input that is never NULL), which
    saves one sliding aggregate per value.
    """
    c = F.col(c) if isinstance(c, str) else c
    frame = trailing(w, n)
    if ready is None:
        need = n if min_count is None else min_count
        ready = F.count(c).over(frame) >= need
    return F.when(ready, func(c).over(frame))
