"""Joins against a side table whose size is only known at run time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from fairway.session import shared_dir

# Largest side table shipped to every executor instead of shuffling the large side:
# both bounds must hold. Side tables here are key sets or one row per file or course.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def _fixed_size(data_type) -> int:
    """Bytes of one value of a fixed-width type (8 for anything wider or nested)."""
    sizes = {"boolean": 1, "tinyint": 1, "smallint": 2, "int": 4, "date": 4, "float": 4}
    return sizes.get(data_type.simpleString(), 8)


def _measure(side: DataFrame) -> tuple[int, int]:
    """Rows and approximate bytes of ``side`` in one pass: fixed-width columns by their
    type's size, text and binary columns by their actual length."""
    variable, fixed = [], 0
    for field in side.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            variable.append(F.coalesce(F.sum(F.octet_length(F.col(field.name))), F.lit(0)))
        else:
            fixed += _fixed_size(field.dataType)
    stats = side.agg(F.count(F.lit(1)).alias("rows"),
                     (sum(variable[1:], variable[0]) if variable else F.lit(0)).alias("var"))
    rows, var = stats.first()
    return rows, var + rows * (fixed + 8)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of the executors that computed it.
    """
    shared_dir(df.sparkSession)  # names the checkpoint folder where the session has none yet
    return df.checkpoint(eager=True)


def join_side_table(big: DataFrame, side: DataFrame, on: Sequence[str] | str | Column,
                    how: str, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Join ``big`` to ``side``, broadcasting ``side`` only when its size is proven small.

    ``side`` is materialized and measured (rows and bytes) first. Within both bounds it
    is broadcast, so the large side is neither shuffled nor sorted; beyond them the join
    falls back to a shuffle join (with adaptive skew handling on the large side). ``on``
    is a key list, a condition, or a function building the condition from the
    materialized side table.
    """
    side = materialize(side)
    rows, size = _measure(side)
    if rows <= max_broadcast_rows and size <= max_broadcast_bytes:
        side = F.broadcast(side)
    if not isinstance(on, (str, Column)):
        on = on(side) if callable(on) else list(on)
    return big.join(side, on=on, how=how)


def null_safe_keys(big: DataFrame, keys: Sequence[str], prefix: str = "_side_"):
    """Join condition builder matching ``keys`` with NULL equal to NULL.

    Use with a side table whose key columns are renamed with ``prefix``; returns a
    function of the materialized side table, as ``join_side_table`` expects.
    """
    def condition(side: DataFrame) -> Column:
        cond = None
        for k in keys:
            c = big[k].eqNullSafe(side[f"{prefix}{k}"])
            cond = c if cond is None else cond & c
        return cond
    return condition
