"""Publishing tables as Parquet and as one flat, headed CSV file.

Parquet is the typed copy for downstream jobs; the CSV copy is for spreadsheet and BI
tools. The CSV is exported from the freshly written Parquet, so both copies hold the
same rows, and the single CSV part file is moved into place with the Hadoop FileSystem
API, so the same code works on local disks and on cluster file systems.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fairway.session import shared_dir

# CSV options for spreadsheet consumers: RFC 4180 quote doubling, text kept verbatim
# (Spark trims surrounding spaces on write unless told not to).
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The writer leaves NULL as an empty field and writes an empty string as "". Reading
# with a NULL marker that never occurs keeps the two apart: an unquoted empty field is
# NULL, a quoted one is the empty string.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0001",
}


@dataclass(frozen=True)
class Published:
    name: str
    parquet_path: str
    csv_path: str


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path`` with ``df``.

    Spark clears the folder when the write starts and commits the new files when it
    succeeds, so the replacement is not atomic: after a failed attempt the folder holds
    no complete table until the job is rerun, and the rerun replaces whatever was left.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _hadoop(spark: SparkSession):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jvm, conf


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """A new folder under the shared one for copies that only this run reads; it is removed
    when the run ends, also by an error."""
    path = shared_dir(spark, "fairway", "work", uuid.uuid4().hex)
    try:
        yield path
    finally:
        jvm, conf = _hadoop(spark)
        own = jvm.org.apache.hadoop.fs.Path(path)
        own.getFileSystem(conf).delete(own, True)


def write_single_csv(df: DataFrame, csv_path: str, staging_path: str) -> None:
    """Write ``df`` as exactly one headed CSV file at ``csv_path``.

    Spark writes a folder of part files, so the rows go through one task into
    ``staging_path`` (replacing whatever a stopped earlier attempt left there), the one
    part file is renamed over ``csv_path`` in a single step, and the staging folder this
    call wrote is removed. Meant for summary tables; large tables should stay in Parquet.
    """
    spark = df.sparkSession
    df.coalesce(1).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(staging_path)
    jvm, conf = _hadoop(spark)
    staging = jvm.org.apache.hadoop.fs.Path(staging_path)
    fs = staging.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(staging)
             if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part file in {staging_path}, found {len(parts)}")
    target = jvm.org.apache.hadoop.fs.Path(csv_path)
    fs.mkdirs(target.getParent())
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    rename_opts = spark.sparkContext._gateway.new_array(
        jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(parts[0], target, rename_opts)
    fs.delete(staging, True)


def publish(df: DataFrame, out_dir: str, name: str,
            csv_order: list[str] | None = None) -> Published:
    """Publish ``df`` as ``<out_dir>/<name>.parquet`` and ``<out_dir>/<name>.csv``.

    The table is computed once, into Parquet; the CSV is exported from that Parquet,
    sorted by ``csv_order`` inside its single task so that reruns give the same file.
    """
    out_dir = out_dir.rstrip("/")
    parquet_path = f"{out_dir}/{name}.parquet"
    csv_path = f"{out_dir}/{name}.csv"
    write_parquet(df, parquet_path)
    stored = df.sparkSession.read.parquet(parquet_path)
    if csv_order:
        stored = stored.coalesce(1).sortWithinPartitions(*csv_order)
    write_single_csv(stored, csv_path, f"{out_dir}/_staging_{name}_csv")
    return Published(name, parquet_path, csv_path)


def read_published_csv(spark: SparkSession, csv_path: str, schema=None,
                       infer: bool = True) -> DataFrame:
    """Read a published CSV back: with ``schema``, or inferring column types."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(csv_path)
