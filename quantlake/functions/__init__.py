"""Column-level helpers shared by the operators."""

from quantlake.functions.numeric import (
    above,
    clip_unit,
    is_finite_value,
    nan_to_null,
    round_to,
    safe_div,
)
from quantlake.functions.windows import by_ticker, rolling, running, trailing, whole
from quantlake.functions.decay import add_decayed_sums, block_size

__all__ = [
    "above", "clip_unit", "is_finite_value", "nan_to_null", "round_to", "safe_div",
    "by_ticker", "rolling", "running", "trailing", "whole",
    "add_decayed_sums", "block_size",
]
