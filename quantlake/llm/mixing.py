"""Mixing sources to target weights by entropy balancing.

Every token of the corpus starts with the same rate. Entropy balancing finds the
rates closest to that start, in relative entropy, under which each source
supplies its target number of tokens. The solution tilts the starting rates
exponentially: ``rate = min(limit, start * exp(lambda of the source))``. The
multipliers solve the convex dual by Newton steps; each step is one aggregate
over the distributed table of source and starting-rate sums. The rates are then
rounded into whole copies.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantlake.llm.common import word_count
from quantlake.session import materialize

#: Weights of the sources in their order, repeated as often as needed.
SOURCE_WEIGHTS = (5, 2, 1)
#: Size of the mix as a multiple of the corpus.
BUDGET = 1.5
#: Most copies of a document, and of a source's size.
LIMIT = 2.0
#: Documents that are rounded together; a group of them is one task's unit of work.
ROUNDED_TOGETHER = 5_000


def source_targets(sizes: DataFrame, weights=SOURCE_WEIGHTS, budget: float = BUDGET, limit: float = LIMIT) -> DataFrame:
    """``source, source_size, docs, target`` from ``source, source_size, docs``, a row per source.

    Sources take the weights in turn, in code point order with null last, and
    share ``budget`` times all sizes by weight. No target exceeds ``limit`` times
    its source's size; what is cut goes to the others by weight. The shares are
    found in one pass: sources are capped in the order of ``size / weight``.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    by_cap = Window.orderBy((F.col("source_size") / F.col("weight")), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = budget * F.sum("source_size").over(everything)
    # Were this source and all after it uncapped, a unit of weight would get this much.
    level = (total - limit * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(after)
    fits = level * F.col("weight") <= limit * F.col("source_size")
    levelled = weighted.withColumn("level", F.when(fits, level))
    share = F.first("level", ignorenulls=True).over(by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least(limit * F.col("source_size"), F.coalesce(share * F.col("weight"), limit * F.col("source_size")))
    return levelled.select("source", "source_size", "docs", target.cast("double").alias("target"))


def balanced_rates(
    cells: DataFrame, targets: DataFrame, limit: float = LIMIT, tolerance: float = 1e-6, steps: int = 30
) -> DataFrame:
    """``source, tilt``: the exponential of each source's multiplier.

    ``cells`` has ``source, start, size``: the tokens of each source that share a
    starting rate. The first step is exact where no rate meets the limit.
    """
    cells = materialize(cells, "cells")
    tilts = targets.select("source", "target", F.lit(0.0).alias("multiplier"), F.lit(1.0).alias("gap"))
    for _ in range(steps):
        rate = F.col("start") * F.exp("multiplier")
        free = F.when(rate < limit, rate * F.col("size")).otherwise(0.0)
        sums = (
            cells.join(tilts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .groupBy("source", "target", "multiplier")
            .agg(F.sum(F.least(rate, F.lit(limit)) * F.col("size")).alias("taken"), F.sum(free).alias("slope"))
        )
        gap = F.col("taken") - F.col("target")
        # In the multiplier's exponential the tokens taken are piecewise linear, so this Newton step can't diverge.
        step = F.log(F.greatest(1 - gap / F.col("slope"), F.lit(1e-12)))
        moved = F.when((F.col("slope") > 0) & (F.abs(gap) > tolerance * F.col("target")), step).otherwise(0.0)
        tilts = materialize(sums.select(
            "source", "target", (F.col("multiplier") + moved).alias("multiplier"), F.abs(moved).alias("gap")
        ), "tilts")
        if not tilts.where(F.col("gap") > tolerance).limit(1).count():
            break
    return tilts.select("source", F.exp("multiplier").alias("tilt"))


def _round_group(rows: pd.DataFrame, limit: float) -> pd.DataFrame:
    """Whole copies for one group, from the longest document to the shortest.

    Each document gets the copies that bring the tokens taken closest to the
    tokens due so far, so that the short documents settle what the long ones leave.
    """
    rows = rows.sort_values(["size", "doc_id"], ascending=[False, True])
    most, due, copies = int(limit + 1e-9), 0.0, []
    for size, rate in zip(rows["size"].tolist(), rows["rate"].tolist()):
        due += size * rate
        copies.append(min(most, max(0, int((due / size if size else rate) + 0.5))))
        due -= size * copies[-1]
    return rows.assign(copies=copies)[["doc_id", "size", "source_size", "target", "copies"]]


def mix_sources(
    docs: DataFrame, weights=SOURCE_WEIGHTS, budget: float = BUDGET, limit: float = LIMIT, start: Column | None = None
) -> DataFrame:
    """``doc_id, size, source_size, target, copies``: how often the mix takes each document.

    A size is a document's number of words (null text: 0). ``start`` gives the
    starting rate of a document, by default 1. Documents without words get the
    copies their rate rounds to; they add nothing. The result depends on the rows
    alone, not on their order or partitions. Two rows with one ``doc_id`` are two
    documents. A source whose target falls between copies of one document that outweighs
    all its others comes as near as whole copies allow. An empty table gives an empty result.
    """
    sized = docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        (F.lit(1.0) if start is None else start).cast("double").alias("start"))
    sized = materialize(sized, "sizes")
    cells = sized.groupBy("source", "start").agg(F.sum("size").alias("size"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    targets = materialize(source_targets(sources, weights, budget, limit), "targets")
    tilts = balanced_rates(cells, targets, limit)
    plan = targets.join(tilts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rated = sized.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    # A source of any length falls into groups of bounded length, each with its own share of the target.
    groups = F.ceil(F.col("docs") / ROUNDED_TOGETHER)
    part = F.pmod(F.xxhash64("doc_id"), groups)
    grouped = rated.select(
        "doc_id", "size", "source_size", "target", F.coalesce("source", F.lit("")).alias("of"),
        F.col("source").isNull().alias("unnamed"), part.alias("part"),
        F.least(F.lit(limit), F.col("start") * F.col("tilt")).alias("rate"))
    # Dealt out by all three columns: a large source then spreads over the tasks.
    dealt = grouped.repartition("of", "unnamed", "part")
    return dealt.groupBy("of", "unnamed", "part").applyInPandas(
        lambda rows: _round_group(rows, limit), "doc_id long, size long, source_size long, target double, copies long")
