"""Streaming jobs: latest state per corrected key, running season totals, repeated-key
alerts and hourly correction counts.

Each job reads its table as a stream, keeps its aggregation state in the stream's
checkpoint, and writes through an exactly-once sink, so a stopped job restarted from
its checkpoint neither loses nor double-counts rows. The ``(spark, root)`` functions
run the stream over everything available and return the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.functions import finish_position
from fairway.schema import FIRST_SEASON_EXCLUDED, RESULT_KEY
from fairway.session import source_dir
from fairway.streaming.common import (
    read_upserted,
    run_available,
    stream_named_table,
    upsert_sink,
)

# Version of the state and table layout under each job's folder; a change to a job's
# aggregation gets a new version, so a restart never reads state of another layout.
STATE_LAYOUT = "v2"

LATEST_COLUMNS = ["season", "op", "finish", "made_cut", "strokes", "hole_par", "sg_putt",
                  "sg_arg", "sg_app", "sg_ott", "sg_t2g", "sg_total", "change_id", "emitted_at"]


def _work(spark: SparkSession, root: str, job: str) -> tuple[str, str]:
    base = source_dir(spark, root, "streams", STATE_LAYOUT, job)
    return f"{base}/table", f"{base}/checkpoint"


# ------------------------------------------------------------------ latest per key


def latest_change_state(changes: DataFrame) -> DataFrame:
    """Streaming aggregate: each key's latest change by (emitted_at, change_id).

    The maximum is order-independent and unchanged by redelivered copies, so any arrival
    order and any split into micro-batches give the batch answer. State holds one row per
    corrected key; on a cluster use the RocksDB state store provider for large states.
    """
    latest = F.max_by(F.struct(*LATEST_COLUMNS), F.struct("emitted_at", "change_id"))
    return changes.groupBy(*RESULT_KEY).agg(latest.alias("l")).select(*RESULT_KEY, "l.*")


def run_latest_results(changes: DataFrame, table_path: str, checkpoint: str) -> None:
    writer = (latest_change_state(changes).writeStream.outputMode("update")
              .foreachBatch(upsert_sink(table_path)))
    run_available(writer, checkpoint)


def stream_latest_results(spark: SparkSession, root: str) -> DataFrame:
    table, checkpoint = _work(spark, root, "latest_results")
    run_latest_results(stream_named_table(spark, root, "result_changes"), table, checkpoint)
    return read_upserted(spark, table, RESULT_KEY).select(*RESULT_KEY, *LATEST_COLUMNS)


# ------------------------------------------------------------------ season totals


def season_totals_state(results: DataFrame,
                        after_season: int = FIRST_SEASON_EXCLUDED) -> DataFrame:
    """Streaming running totals per (season, player_id) of kept-season raw rows."""
    return (results.where(F.col("season") > after_season)
            .groupBy("season", "player_id").agg(
                F.count(F.lit(1)).alias("rows"),
                F.sum("sg_total").alias("sum_sg_total"),
                F.count_if(finish_position("finish") == 1).alias("wins")))


def run_season_totals(results: DataFrame, table_path: str, checkpoint: str) -> None:
    writer = (season_totals_state(results).writeStream.outputMode("update")
              .foreachBatch(upsert_sink(table_path)))
    run_available(writer, checkpoint)


def stream_season_totals(spark: SparkSession, root: str) -> DataFrame:
    table, checkpoint = _work(spark, root, "season_totals")
    run_season_totals(stream_named_table(spark, root, "player_results"), table, checkpoint)
    return read_upserted(spark, table, ["season", "player_id"]).select(
        "season", "player_id", "rows", "sum_sg_total", "wins")


# ------------------------------------------------------------- repeated-key alerts


def key_count_state(results: DataFrame) -> DataFrame:
    """Streaming row count per fully present (tournament, player) key."""
    present = F.col("tournament_id").isNotNull() & F.col("player_id").isNotNull()
    return results.where(present).groupBy(*RESULT_KEY).agg(
        F.count(F.lit(1)).alias("row_count"))


def run_duplicate_key_alerts(results: DataFrame, table_path: str, checkpoint: str) -> None:
    """Flag a key in the alert table in the micro-batch where its second row arrives;
    later rows of the key update its count."""
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_sink(table_path)(batch.where(F.col("row_count") >= 2), batch_id)

    writer = key_count_state(results).writeStream.outputMode("update").foreachBatch(write)
    run_available(writer, checkpoint)


def stream_duplicate_key_alerts(spark: SparkSession, root: str) -> DataFrame:
    table, checkpoint = _work(spark, root, "duplicate_key_alerts")
    run_duplicate_key_alerts(stream_named_table(spark, root, "player_results"), table,
                             checkpoint)
    return read_upserted(spark, table, RESULT_KEY).select(*RESULT_KEY, "row_count")


# ------------------------------------------------------------- hourly change counts


EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def hourly_change_counts(changes: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Corrections per emission hour, each hour closed ``lateness`` after the latest
    emission seen; later arrivals for a closed hour are dropped, and redelivered copies
    within the lateness are counted once."""
    # The feed's times have no zone; counted from the epoch they are the same in any session.
    event = F.expr(f"timestamp_seconds(timestampdiff(SECOND, {EPOCH}, emitted_at))")
    counted = (changes.withColumn("event_time", event)
               .withWatermark("event_time", lateness)
               .dropDuplicatesWithinWatermark(["change_id"])
               .groupBy(F.window("event_time", "1 hour")).agg(
                   F.count(F.lit(1)).alias("changes")))
    start, end = [F.expr(f"timestampadd(SECOND, unix_seconds(window.{side}), {EPOCH})")
                  for side in ("start", "end")]
    return counted.select(start.alias("hour_start"), end.alias("hour_end"), "changes")


def run_hourly_change_counts(changes: DataFrame, out_path: str, checkpoint: str,
                             lateness: str = "2 hours") -> dict:
    """Append closed hours to ``out_path``; returns the run summary, including how many
    late corrections the watermark dropped."""
    writer = (hourly_change_counts(changes, lateness).writeStream.outputMode("append")
              .format("parquet").option("path", out_path))
    return run_available(writer, checkpoint)


def stream_hourly_change_counts(spark: SparkSession, root: str) -> DataFrame:
    table, checkpoint = _work(spark, root, "hourly_change_counts")
    run_hourly_change_counts(stream_named_table(spark, root, "result_changes"), table,
                             checkpoint)
    return spark.read.parquet(table)


# ----------------------------------------------------- the same results in DuckDB SQL

STREAM_LATEST_RESULTS_SQL = f"""
SELECT tournament_id, player_id, {", ".join(LATEST_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY tournament_id, player_id
                               ORDER BY emitted_at DESC, change_id DESC) AS rn
  FROM result_changes) WHERE rn = 1
"""

STREAM_SEASON_TOTALS_SQL = """
SELECT season, player_id, count(*) AS rows, sum(sg_total) AS sum_sg_total,
       count(*) FILTER (WHERE regexp_matches(finish, '^T?[0-9]+$')
                          AND TRY_CAST(regexp_extract(finish, '^T?([0-9]+)$', 1) AS INTEGER) = 1)
         AS wins
FROM player_results WHERE season > 2016 GROUP BY season, player_id
"""

STREAM_DUPLICATE_KEY_ALERTS_SQL = """
SELECT tournament_id, player_id, count(*) AS row_count FROM player_results
WHERE tournament_id IS NOT NULL AND player_id IS NOT NULL
GROUP BY tournament_id, player_id HAVING count(*) >= 2
"""
