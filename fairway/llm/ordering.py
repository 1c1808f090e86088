"""Places of rows in groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairway.llm.storage import stored


def numbered(frame: DataFrame, group: Sequence[str], order: Sequence[str], keep: Sequence[str], name: str) -> DataFrame:
    """The columns ``group`` and ``keep`` of ``frame`` with ``at``, each row's place (from 0) among
    the rows that share ``group``, by ``order`` (NULL first), and ``of``, how many those are. NULL
    is a group as well.

    Rows are sorted over equal ranges, so a large group is spread over many tasks; a range
    counts on from the rows of the group that lie in the ranges before it.
    """
    row = F.monotonically_increasing_id()
    # Written, because a second computation could cut the ranges elsewhere.
    placed = stored(frame.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
                    .select(*group, *keep, row.alias("_row")), name)
    part = F.struct(*group, F.shiftright("_row", 33).alias("_range")).alias("_part")
    parts = placed.groupBy(part).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    same = Window.partitionBy(*[F.col(f"_part.{c}") for c in group])
    before = same.orderBy("_part._range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                         F.sum("_rows").over(same).alias("of"))
    return placed.withColumn("_part", part).join(parts, "_part").select(
        *group, *keep, (F.col("_row") + F.col("_shift")).alias("at"), "of")
