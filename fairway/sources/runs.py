"""Tables that grow by runs: each run stores the keys it changed, and nothing else.

``<path>/run=<n>`` holds all rows of every key that run ``n`` changed; they replace the key's
rows of earlier runs. A stopped run leaves a folder without Spark's success marker, which no
reader looks at. Now and then a run stores every key, and readers start from there; folders
before it are no longer needed and can be archived.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A run with this number, or a multiple of it, stores every key.
WHOLE_RUNS = 50


def _runs(spark: SparkSession, path: str) -> dict[int, bool]:
    """The runs that have a folder, and whether each was finished."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return {}
    found = [status.getPath() for status in fs.listStatus(folder) if status.getPath().getName().startswith("run=")]
    return {int(p.getName()[4:]): fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")) for p in found}


def read_runs(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame | None:
    """The current rows of every key, with the ``run`` that stored them; None before the first run."""
    finished = sorted(n for n, done in _runs(spark, path).items() if done)
    if not finished:
        return None
    first = max((n for n in finished if n % WHOLE_RUNS == 0), default=0)
    rows = spark.read.option("basePath", path).parquet(*[f"{path}/run={n}" for n in finished if n >= first])
    last = F.max("run").over(Window.partitionBy(*keys))
    return rows.withColumn("last_run", last).where("run = last_run").drop("last_run")


def write_run(changed: DataFrame, path: str, keys: Sequence[str]) -> int:
    """Store ``changed``, all rows of the keys in it, as the next run and return its number."""
    spark = changed.sparkSession
    number = max(_runs(spark, path), default=-1) + 1
    if number and number % WHOLE_RUNS == 0:
        # Compared as structs, in which NULL equals NULL.
        row_keys = F.struct(*keys).alias("row_keys")
        rest = read_runs(spark, path, keys).drop("run").withColumn("row_keys", row_keys).join(
            changed.select(row_keys).distinct(), "row_keys", "left_anti").drop("row_keys")
        changed = changed.unionByName(rest)
    changed.write.parquet(f"{path}/run={number}")
    return number
