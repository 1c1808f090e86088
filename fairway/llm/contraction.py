"""Sums over all subtrees of a forest, by contracting it.

Each round takes away all leaves, which hand their sums to their parents, and takes nodes
with one child out of their chains. A bushy tree shrinks by its leaves, a long chain by the
nodes within it, so the number of rounds grows with the logarithm of the nodes and not with
the depth. Nodes taken out of a chain get their sums at the end, from the node below them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairway.llm.storage import stored


def _coin(node: str, toss: int) -> Column:
    return F.xxhash64(F.col(node), F.lit(toss)) % 2 == 0


def subtree_totals(nodes: DataFrame, values: Sequence[str]) -> DataFrame:
    """``id`` with each of ``values`` summed over the node and everything below it.

    ``nodes`` has ``id, parent`` (long; a root's parent is NULL), ``n_children`` and the
    ``values`` (long, none NULL). No nodes give no rows.
    """
    # ``below_v`` is what the nodes taken out between a node and its present parent add to v.
    live = nodes.select("id", "parent", "n_children", *values, *[F.lit(0).cast("long").alias(f"below_{v}") for v in values])
    leaf = F.col("n_children") == 0
    finished, linked, toss = [], [], 0
    while True:
        raked = live.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(
            F.count_if(leaf).alias("raked"), F.min(F.when(~leaf, F.col("id"))).alias("child"),
            *[F.sum(F.when(leaf, F.col(v) + F.col(f"below_{v}"))).alias(f"add_{v}") for v in values],
            *[F.max(F.when(~leaf, F.col(f"below_{v}"))).alias(f"between_{v}") for v in values])
        left = F.col("n_children") - F.coalesce("raked", F.lit(0))
        # Of two neighbours in a chain at most the upper one goes: its coin shows heads, the lower one's tails.
        taken_out = (left == 1) & _coin("id", toss) & ~_coin("child", toss)
        marked = stored(live.join(raked, "id", "left").select(
            "id", "parent", "child", left.alias("n_children"),
            *[f"{side}_{v}" for v in values for side in ("below", "between")],
            *[(F.col(v) + F.coalesce(f"add_{v}", F.lit(0))).alias(v) for v in values],
            F.when(leaf, "leaf").when(taken_out, "link").otherwise("live").alias("state")), "contraction")
        finished.append(marked.where("state = 'leaf'").select("id", *values))
        links = marked.where("state = 'link'")
        linked.append(links.select("id", F.col("child").alias("next"),
                                   *[(F.col(v) + F.col(f"between_{v}")).alias(v) for v in values]))
        rest = marked.where("state = 'live'")
        if rest.isEmpty():
            break
        # The child of a node taken out moves up to that node's parent and brings its sums along.
        moved = links.select(F.col("child").alias("id"), F.col("parent").alias("moved_to"), F.lit(True).alias("moved"),
                             *[(F.col(v) + F.col(f"below_{v}")).alias(f"add_{v}") for v in values])
        live = rest.join(moved, "id", "left").select(
            "id", F.when(F.col("moved"), F.col("moved_to")).otherwise(F.col("parent")).alias("parent"), "n_children", *values,
            *[(F.col(f"below_{v}") + F.coalesce(f"add_{v}", F.lit(0))).alias(f"below_{v}") for v in values])
        toss += 1
    return _expanded(reduce(DataFrame.unionByName, finished), reduce(DataFrame.unionByName, linked), values)


def _expanded(finished: DataFrame, linked: DataFrame, values: Sequence[str]) -> DataFrame:
    """Give every node of ``linked`` the sums of its ``next`` node on top of its own.

    Where that one still waits for its own next node, the link then leads there; so all chains
    of links halve in each round.
    """
    while not linked.isEmpty():
        known = finished.withColumn("next", F.lit(None).cast("long")).unionByName(linked)
        onward = known.select(F.col("id").alias("next"), F.col("next").alias("after"),
                              *[F.col(v).alias(f"add_{v}") for v in values])
        linked = stored(linked.join(onward, "next").select(
            "id", F.col("after").alias("next"), *[(F.col(v) + F.col(f"add_{v}")).alias(v) for v in values]), "contraction")
        finished = finished.unionByName(linked.where("next is null").drop("next"))
        linked = linked.where("next is not null")
    return finished
