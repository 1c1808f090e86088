"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairway.llm.storage import stored


#: Pairs that one task takes; fewer are not worth a shuffle.
TASK_PAIRS = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every end of the edges ``a, b`` (long ids, none NULL).

    A component is named by its smallest id. In each round every id ties itself and all its
    neighbours to the smallest of them, until each component is a star; the number of rounds
    grows with the logarithm of a component's extent.
    """
    def written(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        pairs = stored(pairs.where("a <> b").distinct(), "edges")
        state = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        return pairs.coalesce(max(1, -(-state[0] // TASK_PAIRS))), state

    pairs, before = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = pairs.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        pairs, after = written(
            both.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")))
        if after == before:
            break
        before = after
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        pairs.select("b", "b").distinct())
