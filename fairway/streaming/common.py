"""Stream sources, an idempotent upsert sink, and running a stream to completion."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Files of a micro-batch, so that a stream works off a long backlog in steps.
FILES_PER_BATCH = 1000

log = logging.getLogger(__name__)


def stream_table(spark: SparkSession, folder: str, file_pattern: str,
                 max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names match ``file_pattern``.

    New matching files are picked up as they land; the schema is taken from the files
    present when the stream starts, since a stream cannot infer it later.
    """
    schema = spark.read.option("pathGlobFilter", file_pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)


def stream_named_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Stream the stored table ``<root>/<name>.parquet`` (a file or a folder of files)."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    if is_folder(spark, path):
        return stream_table(spark, path, "*.parquet")
    return stream_table(spark, root, f"{name}.parquet")


def _status(spark: SparkSession, path: str):
    """File status on whatever file system holds ``path``; None when it does not exist."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p) if fs.exists(p) else None


def is_folder(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and status.isDirectory()


def upsert_sink(table_path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for ``read_upserted`` tables: each row replaces the
    earlier one of its key.

    Every micro-batch gets a folder of its own. It costs what it changes, and no earlier
    row is touched: a stop while writing spoils only the batch's own folder, which the
    replayed batch writes again. A batch without rows still stores its columns. A table
    belongs to one stream checkpoint, whose batch numbers order it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")
    return write


def run_available(writer, checkpoint: str) -> dict:
    """Process everything available now, then stop; state lives under ``checkpoint``.

    Returns (and logs) what the run did: micro-batches, input rows, and rows that
    arrived after their window had closed and were dropped by the watermark.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    # A query remembers its latest batches only, so they are gathered while it runs.
    batches: dict[int, dict] = {}
    ended = False
    while not ended:
        ended = query.awaitTermination(1)
        batches.update((p["batchId"], p) for p in query.recentProgress if p)
    if query.exception():
        raise query.exception()
    progress = list(batches.values())
    summary = {
        "batches": len(progress),
        "input_rows": sum(int(p.get("numInputRows", 0) or 0) for p in progress),
        "dropped_late_rows": sum(int(op.get("numRowsDroppedByWatermark", 0) or 0)
                                 for p in progress for op in p.get("stateOperators", [])),
    }
    log.info("stream run: %(batches)d batches, %(input_rows)d rows in, "
             "%(dropped_late_rows)d late rows dropped", summary)
    return summary


def read_upserted(spark: SparkSession, table_path: str, keys: Sequence[str]) -> DataFrame:
    """The latest row of every key (NULL is a key) in a table written by ``upsert_sink``."""
    rows = spark.read.parquet(table_path)
    values = F.struct(*[c for c in rows.columns if c not in (*keys, "batch")])
    latest = rows.groupBy(*keys).agg(F.max_by(values, "batch").alias("latest"))
    return latest.select(*keys, "latest.*")
