"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, source: DataFrame | None = None,
           min_partitions: int | None = None) -> DataFrame:
    """Spread rows over the cluster's cores when the input has too few partitions.

    A single large file or row group is read by one task; CPU-heavy per-row work (such
    as parsing text) would then run on one core. Inputs that already have enough
    partitions, as any large input does, are returned unchanged, with no shuffle.
    ``source`` is the scan ``df`` derives from: its partitions are counted instead, which
    plans only the file listing and never runs any of ``df``'s joins or shuffles.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    probe = source if source is not None else df
    if probe.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
