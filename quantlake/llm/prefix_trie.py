"""The trie of conversation prefixes.

Two conversations share a node for as long as they begin with the same turns. Every
prefix gets a 128-bit digest, the sum of digests of its turns and their positions. A
count-min sketch of all prefix digests then screens them: its estimates never fall
below the truth, so an estimate of one proves that a prefix belongs to one
conversation alone. Such tails become nodes where they are. Only prefixes that may be
shared are shuffled and grouped exactly. Texts are never shuffled.

A node is named by its smallest member and its depth. The nodes of one name lie below
each other and form a chain, so sums over a subtree are sums over its members' chains.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.session import materialize

#: Turns of a conversation that one task numbers together.
BLOCK = 1_000
#: Cells of the sketch for each prefix, and the most cells of each of its two rows.
CELLS_EACH, MOST_CELLS = 8, 1 << 26
#: Cells in one of Spark's bitmaps.
MAP_CELLS = 32_768

PREFIX = ["depth", "high", "low"]
PARENT = ["parent_high", "parent_low"]


def _running(rows: DataFrame, block, order: list[str], sums: list[str]) -> DataFrame:
    """Replace ``sums`` by their running totals along each conversation, and add its ``<name>_total``.

    ``block`` rises with ``order``. Each block is summed up by itself and starts from the
    totals of those before it, so a conversation of any length spreads over tasks.
    """
    rows = rows.withColumn("block", block)
    inside = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(*[F.sum(s).alias(s) for s in sums]).select(
        "conv_id", "block", *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"{s}_before") for s in sums],
        *[F.sum(s).over(whole).alias(f"{s}_total") for s in sums])
    summed = rows.withColumns({s: F.sum(s).over(inside) for s in sums}).join(blocks, ["conv_id", "block"])
    return summed.withColumns({s: F.col(s) + F.col(f"{s}_before") for s in sums}).drop("block", *[f"{s}_before" for s in sums])


def number_turns(turns: DataFrame, ties: list[str]) -> DataFrame:
    """The turns with ``depth``, their place in the conversation from 1, and ``depth_total``, its length.

    Turns are ordered by ``turn``, null first, then by the columns ``ties``. Rows
    without a ``conv_id`` belong to no conversation and are left out.
    """
    block = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 62)))
    return _running(turns.where(F.col("conv_id").isNotNull()).withColumn("depth", F.lit(1).cast("long")), block,
                    ["turn", *ties], ["depth"])


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, high, low, parent_high, parent_low, chars, last``: a row per turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256)
    # From here on there are only numbers and digests, so written copies are small.
    digested = materialize(
        turns.select("conv_id", "turn", turn.alias("digest"), F.length(text).cast("long").alias("chars")), "turn-digests")
    numbered = number_turns(digested, ["digest"])
    # Four sums of 32-bit numbers: no sum overflows below two billion turns.
    placed = F.sha2(F.concat_ws(":", F.col("depth").cast("string"), "digest"), 256)
    parts = {f"part{i}": F.conv(F.substring("placed", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)}
    terms = numbered.withColumn("placed", placed).withColumns(parts).select(
        "conv_id", "depth", "chars", (F.col("depth") == F.col("depth_total")).alias("last"), *parts,
        F.struct(*parts).alias("own"))
    summed = _running(materialize(terms, "turn-terms"), F.floor(F.col("depth") / BLOCK), ["depth"], list(parts))
    low_bits = F.lit((1 << 32) - 1)
    joined = lambda a, b: F.shiftleft(a, 32).bitwiseOR(b.bitwiseAND(low_bits))
    now, earlier = [F.col(p) for p in parts], [F.col(p) - F.col(f"own.{p}") for p in parts]
    return summed.select(
        "conv_id", "depth", joined(*now[:2]).alias("high"), joined(*now[2:]).alias("low"),
        joined(*earlier[:2]).alias("parent_high"), joined(*earlier[2:]).alias("parent_low"), "chars", "last")


def _screen(prefixes: DataFrame):
    """A function of two digest columns: false proves that at most one conversation has the prefix.

    The sketch only needs to tell one from more, so each cell that was hit twice becomes
    one bit. Its size is bounded whatever the number of prefixes: with more of them it
    proves less, and more of them are grouped exactly.
    """
    cells = 1 << min(MOST_CELLS.bit_length() - 1, max(15, (prefixes.count() * CELLS_EACH).bit_length()))
    hit = prefixes.select(F.explode(F.array(
        F.col("high").bitwiseAND(cells - 1), F.col("low").bitwiseAND(cells - 1) + cells)).alias("cell"))
    often = hit.groupBy("cell").count().where(F.col("count") > 1)
    # Spark numbers bits from 1, in maps of MAP_CELLS that it numbers from 1 too.
    maps = often.groupBy(F.bitmap_bucket_number(F.col("cell") + 1).alias("map")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(F.col("cell") + 1)).alias("bits")).collect()
    bits = np.zeros((-(-2 * cells // MAP_CELLS), MAP_CELLS // 8), np.uint8)
    for row in maps:
        bits[row["map"] - 1] = np.frombuffer(row["bits"], np.uint8)
    shared = prefixes.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def may_be_shared(high: pd.Series, low: pd.Series) -> pd.Series:
        found = np.ones(len(high), bool)
        for digests, row in ((high, 0), (low, cells)):
            cell = (digests.to_numpy() & (cells - 1)) + row
            found &= (shared.value[cell // MAP_CELLS, cell % MAP_CELLS // 8] >> (cell % 8) & 1).astype(bool)
        return pd.Series(found)

    return may_be_shared


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may list further ids,
    those of conversations without turns. Null roles and texts count as empty. Turns of
    one number are ordered by a digest, and repeated rows are turns of their own. Rows
    without a ``conv_id`` are left out; other columns are ignored. Without any conversation both
    results are empty.

    Nodes: ``conv_id`` (smallest member), ``depth`` (0 for the root), ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in the subtree)
    and ``saved_chars``, the characters of text that the subtree stores once instead of
    once per member. Ends: ``conv_id``, the ``end_conv_id`` and ``depth`` of its node, and
    the ``n_convs`` of that node.
    """
    prefixes = materialize(_prefixes(turns), "prefixes")
    may_be_shared = _screen(prefixes)
    prefixes = materialize(prefixes.withColumns({
        "shared": may_be_shared("high", "low"),
        "parent_shared": (F.col("depth") == 1) | may_be_shared("parent_high", "parent_low")}), "screened-prefixes")
    alone = prefixes.where(~F.col("shared"))

    turned = prefixes.where(F.col("depth") == 1).select("conv_id", F.lit(False).alias("last"))
    if conversations is not None:
        listed = conversations.select("conv_id").where(F.col("conv_id").isNotNull()).distinct()
        turned = turned.unionByName(listed.join(turned, "conv_id", "left_anti").withColumn("last", F.lit(True)))
    nothing = F.lit(0).cast("long")
    roots = turned.select("conv_id", "last", *[nothing.alias(c) for c in (*PREFIX, *PARENT, "chars")])
    members = materialize(prefixes.where("shared").select(*roots.columns).unionByName(roots), "shared-prefixes")

    nodes = materialize(members.groupBy(*PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *[F.max(c).alias(c) for c in ("chars", *PARENT)]), "shared-nodes")
    below = [(F.col("depth") - 1).alias("depth"), *[F.col(p).alias(c) for p, c in zip(PARENT, PREFIX[1:])]]
    children = nodes.where(F.col("depth") > 0).select(*below).unionByName(
        alone.where("parent_shared").select(*below)).groupBy(*PREFIX).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(nodes.join(children, PREFIX, "left").withColumns({
        "n_children": F.coalesce("n_children", nothing), "saved": (F.col("n_convs") - 1) * F.col("chars")}), "counted-nodes")

    # What each conversation's chain adds to every node that the conversation is a member of.
    ends = nodes.select("conv_id", "saved", (F.col("n_children") == 0).cast("long").alias("leaves")).unionByName(
        alone.where("last").select("conv_id", nothing.alias("saved"), F.lit(1).cast("long").alias("leaves")))
    chains = ends.groupBy("conv_id").agg(F.sum("saved").alias("chain_saved"), F.sum("leaves").alias("chain_leaves"))
    subtrees = members.select("conv_id", *PREFIX).join(chains, "conv_id").groupBy(*PREFIX).agg(
        F.sum("chain_saved").alias("chain_saved"), F.sum("chain_leaves").alias("n_leaves"))
    # A node's own chain may start above it; that part is not in its subtree.
    down = _running(nodes.withColumn("down", F.col("saved")), F.floor(F.col("depth") / BLOCK), ["depth"], ["down"])
    summed = down.join(subtrees, PREFIX).select(
        "conv_id", "depth", *PARENT, "n_convs", "n_children", "n_leaves",
        (F.col("chain_saved") - F.col("down") + F.col("saved")).alias("saved_chars"))
    single = alone.select(
        "conv_id", "depth", *PARENT, F.lit(1).cast("long").alias("n_convs"),
        F.when(F.col("last"), 0).otherwise(1).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), nothing.alias("saved_chars"), "parent_shared")

    parents = nodes.select((F.col("depth") + 1).alias("depth"), *[F.col(c).alias(p) for p, c in zip(PARENT, PREFIX[1:])],
                           F.col("conv_id").alias("parent_conv_id"))
    hanging = summed.unionByName(single.where("parent_shared").drop("parent_shared")).join(
        parents, ["depth", *PARENT], "left")
    # A parent that isn't among the shared nodes has no other member than its child.
    hanging = hanging.withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")))
    tails = single.where(~F.col("parent_shared")).withColumn("parent_conv_id", F.col("conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]
    trie = materialize(hanging.select(*columns).unionByName(tails.select(*columns)), "trie")

    named = nodes.select(*PREFIX, F.col("conv_id").alias("end_conv_id"), "n_convs")
    ended = ["conv_id", "end_conv_id", "depth", "n_convs"]
    return trie, members.where("last").join(named, PREFIX).select(*ended).unionByName(
        alone.where("last").select("conv_id", F.col("conv_id").alias("end_conv_id"), "depth", F.lit(1).cast("long").alias("n_convs")))
