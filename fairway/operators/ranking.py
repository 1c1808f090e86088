"""Ranks, previous-period values and per-group top-n.

Ordering follows Spark's double ordering: NaN sorts above every number, and NULL is
placed last in both directions, so a NULL value ties with the other NULLs in last place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairway.operators.joins import materialize


def rank_expr(value: str, within: Sequence[str] = (), descending: bool = True) -> Column:
    """``rank()`` of ``value`` inside each ``within`` group: 1 + rows strictly better.

    Ties share a rank and leave a gap (1, 1, 3). One task sorts each group, so this is for
    small groups, or for the first few ranks, which Spark cuts before the shuffle.
    """
    order = F.desc_nulls_last(value) if descending else F.asc_nulls_last(value)
    return F.rank().over(Window.partitionBy(*within).orderBy(order))


def add_ranks(df: DataFrame, values: Sequence[str], within: Sequence[str] = (),
              descending: bool = True, suffix: str = "_rank",
              null_value_gets_rank: bool = True) -> DataFrame:
    """Add ``<value><suffix>`` rank columns for several values of small groups at once.

    All ranks share one partitioning, so Spark shuffles once and sorts per value. With
    ``null_value_gets_rank=False`` a NULL value gets a NULL rank instead of last place.
    """
    cols = {}
    for v in values:
        r = rank_expr(v, within, descending)
        if not null_value_gets_rank:
            r = F.when(F.col(v).isNotNull(), r)
        cols[f"{v}{suffix}"] = r
    return df.withColumns(cols)


def add_large_group_ranks(df: DataFrame, keys: Sequence[str], within: Sequence[str],
                          measures: Mapping[str, Column]) -> DataFrame:
    """Add ``<value>_rank``, highest value first, for groups of any size.

    ``measures`` names each value column and says which rows take up places in its ranks;
    the others get NULL. ``keys`` identify a row and include ``within``.

    A rank is 1 + the rows with a better value. So the rows are counted per distinct value,
    the counts of all groups and measures are laid out in order over equal ranges, and each
    range adds up its own counts on top of the sum of the ranges before it. No task sorts a
    whole group, and many equal values are one count. ``df`` is read twice: pass a
    materialized table.
    """
    entries = F.array(*[
        F.struct(F.lit(value).alias("measure"), F.col(value).alias("value"), counted.alias("counted"))
        for value, counted in measures.items()])
    long = df.select(*keys, F.inline(entries)).where("counted")
    group = [*within, "measure"]
    best_first = F.desc_nulls_last("value")
    # Written, because a second computation could cut the ranges elsewhere.
    counts = materialize(
        long.groupBy(*group, "value").agg(F.count(F.lit(1)).alias("rows"))
        .repartitionByRange(*group, best_first).withColumn("range", F.spark_partition_id()))

    def rows_before(by: list[str], order: Column) -> Column:
        earlier = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("rows").over(earlier), F.lit(0))

    # Keys are compared as structs, in which NULL equals NULL.
    part = F.struct(*group, "range").alias("part")
    place = F.struct(*group, "value").alias("place")
    row = F.struct(*keys).alias("row")
    ranges = counts.groupBy(*group, "range").agg(F.sum("rows").alias("rows")).select(
        part, rows_before(group, F.col("range")).alias("earlier_ranges"))
    ranks = (
        counts.select(part, place, rows_before([*group, "range"], best_first).alias("earlier_values"))
        .join(ranges, "part")
        .select("place", (F.col("earlier_ranges") + F.col("earlier_values") + 1).cast("int").alias("rank"))
    )
    per_row = long.select(row, "measure", place).join(ranks, "place").groupBy("row").agg(*[
        F.max(F.when(F.col("measure") == value, F.col("rank"))).alias(f"{value}_rank") for value in measures])
    return df.withColumn("row", F.struct(*keys)).join(per_row, "row", "left").drop("row")


def previous_value(value: str, entity: Sequence[str], period: str) -> Column:
    """``value`` on the entity's previous observed period (NULL for its first period)."""
    return F.lag(value).over(Window.partitionBy(*entity).orderBy(period))


def top_n_per_group(df: DataFrame, within: Sequence[str], order: Sequence[Column], n: int,
                    place_col: str = "place") -> DataFrame:
    """First ``n`` rows of each group by ``order`` (which should break all ties).

    The filter sits on a bare ``row_number``, so Spark applies a per-group limit before
    the shuffle instead of sorting every row.
    """
    w = Window.partitionBy(*within).orderBy(*order)
    return df.withColumn(place_col, F.row_number().over(w)).where(F.col(place_col) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, place_col: str = "rank") -> DataFrame:
    """Table-wide first ``k`` rows by ``order``, numbered 1..k.

    ``orderBy().limit()`` becomes a per-task top-k followed by a merge of k rows each.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(place_col, F.row_number().over(w))
