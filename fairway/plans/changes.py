"""Jobs over the correction feed: exactly-once ingest, merge, audits and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.operators.changes import (
    apply_latest,
    distinct_changes,
    existing_keys,
    latest_per_key,
)
from fairway.session import source_dir
from fairway.schema import RESULT_KEY
from fairway.sources.publish import write_parquet
from fairway.sources.tables import player_results, result_changes

LATEST_ORDER = ["emitted_at", "change_id"]
MERGED_COLUMNS = ["tournament_id", "player_id", "season", "finish", "made_cut", "strokes",
                  "hole_par", "sg_putt", "sg_arg", "sg_app", "sg_ott", "sg_t2g", "sg_total"]
LATE_AFTER_MICROS = 24 * 3600 * 1_000_000


def latest_changes(feed: DataFrame) -> DataFrame:
    """Latest change per (tournament, player): greatest emit time, then change id."""
    return latest_per_key(distinct_changes(feed), RESULT_KEY, LATEST_ORDER)


def ingest_changes_once(feed: DataFrame, table_path: str) -> DataFrame:
    """Append to ``table_path`` the changes whose id it does not hold yet.

    Redelivered copies within a batch and changes already stored from earlier runs are
    both skipped, so each change is stored exactly once however often it arrives.
    Returns the stored table.
    """
    spark = feed.sparkSession
    fresh = distinct_changes(feed)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path):
        known = spark.read.parquet(table_path).select("change_id")
        fresh = fresh.join(known, "change_id", "left_anti")
    fresh.write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)


def build_change_orphan_keys(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Corrected keys with no row in the raw results: an upsert would insert them."""
    changes = distinct_changes(feed)
    per_key = changes.groupBy(*RESULT_KEY).agg(
        F.count_distinct("change_id").alias("changes"),
        F.max_by("op", F.struct(*LATEST_ORDER)).alias("latest_op"))
    present = existing_keys(raw, per_key, RESULT_KEY)
    return per_key.join(present, RESULT_KEY, "left_anti")


def build_change_merge_audit(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """What merging the feed does: keys updated, inserted, deleted, absent deletes,
    and how many delivered rows were redelivered copies."""
    latest = latest_changes(feed).select(*RESULT_KEY, "op")
    present = existing_keys(raw, latest, RESULT_KEY).withColumn("_exists", F.lit(True))
    flagged = latest.join(present, RESULT_KEY, "left")
    exists = F.coalesce(F.col("_exists"), F.lit(False))
    up = F.col("op") == "upsert"
    dl = F.col("op") == "delete"

    def as_int(c):
        return F.when(c, 1).otherwise(0)

    key_rows = flagged.select(
        as_int(up & exists).alias("updated"), as_int(up & ~exists).alias("inserted"),
        as_int(dl & exists).alias("deleted"), as_int(dl & ~exists).alias("absent_deletes"),
        F.lit(None).cast("bigint").alias("change_id"), F.lit(0).alias("delivered"))
    feed_rows = feed.select(*(F.lit(0).alias(c) for c in (
        "updated", "inserted", "deleted", "absent_deletes")), "change_id",
        F.lit(1).alias("delivered"))
    counts = ["updated", "inserted", "deleted", "absent_deletes"]
    both = key_rows.unionByName(feed_rows)
    return both.agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts),
                    (F.coalesce(F.sum("delivered"), F.lit(0))
                     - F.count_distinct("change_id")).cast("bigint").alias("redelivered"))


def build_merged_results(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Raw results with each corrected key replaced by its latest change."""
    return apply_latest(raw, latest_changes(feed), RESULT_KEY, MERGED_COLUMNS)


def build_late_change_report(feed: DataFrame) -> DataFrame:
    """Per arrival date: changes, changes more than a day late, and the longest delay."""
    delay = F.timestamp_diff("MICROSECOND", F.col("emitted_at"), F.col("received_at"))
    changes = distinct_changes(feed).select(
        F.to_date("received_at").alias("received_date"), "change_id", delay.alias("_delay"))
    return changes.groupBy("received_date").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("_delay") > LATE_AFTER_MICROS).alias("late_changes"),
        (F.max("_delay") / 1_000_000).cast("bigint").alias("max_delay_seconds"))


# ------------------------------------------------------------------------------- jobs


def change_feed_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Store the feed exactly once (appending only new change ids) and return it."""
    return ingest_changes_once(result_changes(spark, root),
                               source_dir(spark, root, "change_feed"))


def change_orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Corrections for keys the results do not have: an upsert would insert them."""
    return build_change_orphan_keys(player_results(spark, root), result_changes(spark, root))


def change_merge_audit(spark: SparkSession, root: str) -> DataFrame:
    """What merging the feed does: updated, inserted, deleted, absent deletes, redeliveries."""
    return build_change_merge_audit(player_results(spark, root), result_changes(spark, root))


def apply_result_changes(spark: SparkSession, root: str) -> DataFrame:
    """Write the merged results, replacing the previous version, and return them."""
    path = source_dir(spark, root, "merged_results")
    merged = build_merged_results(player_results(spark, root), result_changes(spark, root))
    write_parquet(merged, path)
    return spark.read.parquet(path)


def late_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: corrections, those over a day late, and the longest delay."""
    return build_late_change_report(result_changes(spark, root))


# ----------------------------------------------------- the same results in DuckDB SQL

_DISTINCT = "(SELECT DISTINCT * FROM result_changes)"
_LATEST = f"""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tournament_id, player_id
                 ORDER BY emitted_at DESC, change_id DESC) AS rn FROM {_DISTINCT}) WHERE rn = 1)"""
_PRESENT = """(SELECT DISTINCT tournament_id, player_id FROM player_results
               WHERE tournament_id IS NOT NULL AND player_id IS NOT NULL)"""

CHANGE_FEED_DEDUP_SQL = f"SELECT * FROM {_DISTINCT}"

CHANGE_ORPHAN_KEYS_SQL = f"""
SELECT c.tournament_id, c.player_id, count(DISTINCT change_id) AS changes,
       arg_max(op, (emitted_at, change_id)) AS latest_op
FROM {_DISTINCT} c ANTI JOIN {_PRESENT} p
  ON c.tournament_id = p.tournament_id AND c.player_id = p.player_id
GROUP BY c.tournament_id, c.player_id
"""

CHANGE_MERGE_AUDIT_SQL = f"""
WITH l AS (SELECT l.op, p.tournament_id IS NOT NULL AS ex FROM {_LATEST} l LEFT JOIN {_PRESENT} p
           ON l.tournament_id = p.tournament_id AND l.player_id = p.player_id)
SELECT count(*) FILTER (WHERE op = 'upsert' AND ex) AS updated,
       count(*) FILTER (WHERE op = 'upsert' AND NOT ex) AS inserted,
       count(*) FILTER (WHERE op = 'delete' AND ex) AS deleted,
       count(*) FILTER (WHERE op = 'delete' AND NOT ex) AS absent_deletes,
       (SELECT count(*) - count(DISTINCT change_id) FROM result_changes) AS redelivered
FROM l
"""

APPLY_RESULT_CHANGES_SQL = f"""
SELECT {", ".join(MERGED_COLUMNS)} FROM player_results r
WHERE NOT EXISTS (SELECT 1 FROM {_LATEST} l
                  WHERE l.tournament_id = r.tournament_id AND l.player_id = r.player_id)
UNION ALL
SELECT {", ".join(MERGED_COLUMNS)} FROM {_LATEST} l WHERE op = 'upsert'
"""

LATE_CHANGE_REPORT_SQL = f"""
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS changes,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(emitted_at) > 86400000000)
         AS late_changes,
       max((epoch_us(received_at) - epoch_us(emitted_at)) // 1000000) AS max_delay_seconds
FROM {_DISTINCT} GROUP BY 1
"""
