"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from fairway.session import shared_dir

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, name: str, drop_shuffles: bool = False) -> DataFrame:
    """Write ``frame`` as Parquet under the shared folder and return the written table.

    Later reads start from the files, so a lost executor costs a read and not the work
    before it, and rows that depend on their order in a task stay as they were written.
    With ``drop_shuffles`` the write's shuffle files go as soon as it ends; otherwise they
    stay until the driver happens to collect its garbage.
    """
    spark = frame.sparkSession
    path = shared_dir(spark, "fairway", "llm", f"{name}-{uuid.uuid4().hex}")
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    if drop_shuffles:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        if drop_shuffles:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    return spark.read.schema(frame.schema).parquet(path)
