"""Exponentially decayed running sums as Spark window expressions.

Spark has no exponentially weighted window function, and the plain recursion
``s[t] = x[t] + d * s[t-1]`` is inherently sequential. It is evaluated here with
a blocked formulation that stays in the JVM and is linear in the rows:

* rows of a series are numbered 0, 1, ... and cut into blocks of ``B`` rows;
  ``j`` is a row's position in its block;
* inside a block, ``local[j] = d^j * sum_{i <= j} x[i] * d^-i`` is an ordinary
  running sum, partitioned by (series, block);
* the value carried in from the previous block is its last ``local`` value,
  weighted by ``d^(j+1)``.

``B`` is chosen per decay factor so that ``d^-B`` stays far from overflow and
``d^B`` is below 1e-60: what a block older than the previous one would add is
far below double precision of every non-zero sum. All terms are non-negative
for the features that use this (prices, gains, losses), so the running sums
lose no precision to cancellation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Column with the block of each row, which ``add_decayed_sums`` leaves behind. Windows ordered by it
#: and then by the series' order go through the rows in the same order and need no further sort.
BLOCK = "_decay_block"

_TAIL_EXPONENT = 140.0  # d^B <= e^-140 (about 1e-61)
_MAX_SCALE_EXPONENT = 600.0  # d^-B <= e^600, far below the double limit e^709


def block_size(*factors: float) -> int:
    """A block length that suits every decay factor given."""
    rates = [-math.log(d) for d in factors if 0.0 < d < 1.0]
    size = max([64] + [math.ceil(_TAIL_EXPONENT / r) for r in rates])
    for r in rates:
        if size * r > _MAX_SCALE_EXPONENT:
            raise ValueError("decay factors too far apart for one shared block size")
    return int(size)


def add_decayed_sums(
    df: DataFrame,
    sums: dict[str, tuple],
    partition: str | tuple[str, ...],
    order: str,
    row_index: str,
) -> DataFrame:
    """Add one column per entry of ``sums``: name -> (input column, factor d).

    Factors that suit one block size share their windows; others get their own.

    ``row_index`` is the 0-based position of the row in its series (by
    ``order``). Factors of 0 give the input itself; a factor of 1 gives the
    plain running sum.
    """
    series = (partition,) if isinstance(partition, str) else partition
    for group in _shared_blocks(sums):
        df = _add_sums(df, group, series, order, row_index)
    return df


def _shared_blocks(sums: dict[str, tuple]) -> list[dict[str, tuple]]:
    """The sums in groups, each of which has a common block size."""
    groups: list[dict[str, tuple]] = []
    for name, entry in sorted(sums.items(), key=lambda item: item[1][1]):
        try:
            block_size(*[d for _, d in groups[-1].values()], entry[1])
            groups[-1][name] = entry
        except (IndexError, ValueError):
            groups.append({name: entry})
    return groups


def _add_sums(df: DataFrame, sums: dict[str, tuple], series: tuple[str, ...], order: str, row_index: str) -> DataFrame:
    size = block_size(*[d for _, d in sums.values()])
    blk = BLOCK
    pos = "_decay_pos"
    df = df.withColumn(blk, F.floor(F.col(row_index) / F.lit(size))).withColumn(
        pos, (F.col(row_index) % F.lit(size)).cast("int")
    )
    in_block = Window.partitionBy(*series, blk).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Same sort order as ``in_block`` (partition, block, order), so Spark sorts once.
    earlier = Window.partitionBy(*series).orderBy(blk, order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_pos = F.lit(size - 1)
    plain = {}
    local_exprs = {}
    factors_by_name = {}
    for name, (x, d) in sums.items():
        x = F.col(x) if isinstance(x, str) else x
        if d <= 0.0:
            plain[name] = x
        elif d >= 1.0:
            plain[name] = F.sum(x).over(
                Window.partitionBy(*series).orderBy(order).rowsBetween(
                    Window.unboundedPreceding, Window.currentRow))
        else:
            dl = F.lit(float(d))
            factors_by_name[name] = dl
            local_exprs[f"_decay_local_{name}"] = F.pow(dl, F.col(pos)) * F.sum(
                x * F.pow(dl, -F.col(pos))
            ).over(in_block)
    # One withColumns per stage, so the sums of all decays share one Window
    # operator and the carries another.
    if local_exprs:
        df = df.withColumns(local_exprs)
        carried = {}
        for name, dl in factors_by_name.items():
            local = F.col(f"_decay_local_{name}")
            carry = F.last(F.when(F.col(pos) == last_pos, local), ignorenulls=True).over(earlier)
            carried[name] = local + F.coalesce(F.pow(dl, F.col(pos) + 1) * carry, F.lit(0.0))
        df = df.withColumns(carried)
    if plain:
        df = df.withColumns(plain)
    return df.drop(pos, *local_exprs.keys())
