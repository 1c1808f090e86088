"""Repeated-key detection and removal, and keep-first de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairway.operators.joins import DEFAULT_BROADCAST_ROWS, join_side_table


def _all_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def key_counts(df: DataFrame, keys: Sequence[str], count_col: str = "row_count") -> DataFrame:
    """Rows per fully present key; rows with a NULL key part are not counted.

    Aggregates map-side first, so a hot key costs one partial count per task.
    """
    return (df.where(_all_present(keys)).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(count_col)))


def repeated_keys(df: DataFrame, keys: Sequence[str], count_col: str = "row_count") -> DataFrame:
    """Fully present keys that occur on two or more rows, with their row counts."""
    return key_counts(df, keys, count_col).where(F.col(count_col) > 1)


def drop_repeated_keys(df: DataFrame, keys: Sequence[str],
                       max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                       repeated: DataFrame | None = None) -> DataFrame:
    """Remove every row of any key seen more than once, whatever its values.

    Identical copies go too: a repeated key means the source could not decide which
    row is right. Rows with a NULL key part never match a key and always stay. Only the
    key columns are shuffled to find the repeated keys; that key set is then anti-joined,
    by broadcast when its measured size allows. Pass ``repeated`` (from
    ``repeated_keys``) to reuse a key set already computed for ``df``.
    """
    dupes = (repeated if repeated is not None else repeated_keys(df, keys)).select(*keys)
    return join_side_table(df, dupes, list(keys), "left_anti", max_broadcast_rows)


def with_key_count(df: DataFrame, keys: Sequence[str], count_col: str = "key_rows") -> DataFrame:
    """Add the number of rows sharing each row's key (NULL when a key part is NULL).

    One shuffle of the rows by key; use when every row needs its own flag.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return df.withColumn(count_col, F.when(_all_present(keys), n))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order``, which must break all ties."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
