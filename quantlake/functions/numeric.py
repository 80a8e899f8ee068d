"""Null-safe arithmetic and rounding on columns.

All helpers are built-in Spark expressions, so they stay inside whole-stage
code generation and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Two values closer than this are treated as equal in comparisons that decide
#: a flag (a close against its average, a MACD sign). It absorbs last-bit noise
#: of floating-point sums without moving any real decision.
TIE_TOLERANCE = 5e-10


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; every other value, NULL included, passes through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_finite_value(c) -> Column:
    """True when the value is present and not NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def safe_div(num, den) -> Column:
    """num / den, NULL when den is 0 or either side is NULL."""
    return F.try_divide(_col(num), _col(den))


def round_to(c, places: int) -> Column:
    """Round half away from zero to ``places`` decimals."""
    return F.round(_col(c), places)


def clip_unit(c) -> Column:
    """Clamp to [0, 1], keeping NULL (``greatest``/``least`` would not)."""
    c = _col(c)
    return F.when(c < 0, F.lit(0.0)).when(c > 1, F.lit(1.0)).otherwise(c)


def above(a, b, tol: float = TIE_TOLERANCE) -> Column:
    """1 when a exceeds b by more than ``tol``, else 0 (NULL gives 0)."""
    return F.when((_col(a) - _col(b)) > tol, F.lit(1)).otherwise(F.lit(0))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
