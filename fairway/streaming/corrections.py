"""Streaming alerts on the correction feed: sources that contradict each other, and deleted
results that nobody restored.

Both give the same alerts for any order of arrival and any split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.schema import RESULT_KEY
from fairway.session import source_dir
from fairway.streaming.common import read_upserted, run_available, stream_named_table, upsert_sink
from fairway.streaming.jobs import EPOCH

CORRECTED = ["season", "finish", "made_cut", "strokes", "hole_par", "sg_putt", "sg_arg", "sg_app", "sg_ott", "sg_t2g",
             "sg_total"]
CONFLICT_WINDOW = "24 hours"
RESTORE_WITHIN = "7 days"


def _paths(spark: SparkSession, root: str, job: str) -> tuple[str, str]:
    base = source_dir(spark, root, "streams", job)
    return f"{base}/table", f"{base}/checkpoint"


# ------------------------------------------------------------------ conflicting corrections


def conflicting_corrections(first: DataFrame, second: DataFrame, lateness: str | None = None) -> DataFrame:
    """Pairs of corrections of one result, from different sources and within a day, that disagree.

    ``first`` and ``second`` are two readings of the feed. Every correction is kept in the
    stream's state, so that one may arrive however late. With ``lateness``, those that no
    correction can conflict with any more are dropped from it, and later arrivals are ignored.
    """
    def side(feed: DataFrame, name: str) -> DataFrame:
        # The feed's times have no zone; counted from the epoch they are the same in any session.
        moment = F.expr(f"timestamp_micros(timestampdiff(MICROSECOND, {EPOCH}, received_at))")
        feed = feed.withColumn("moment", moment)
        feed = (feed.dropDuplicates(["change_id"]) if lateness is None
                else feed.withWatermark("moment", lateness).dropDuplicatesWithinWatermark(["change_id"]))
        values = F.struct("op", F.when(F.col("op") == "upsert", F.struct(*CORRECTED)).alias("values"))
        return feed.select(*[F.col(c).alias(f"{name}_{c}") for c in ("change_id", *RESULT_KEY, "source", "received_at", "moment")],
                           values.alias(f"{name}_says"))

    pairs = side(first, "first").join(side(second, "second"), F.expr(f"""
        first_tournament_id = second_tournament_id and first_player_id = second_player_id
        and second_moment >= first_moment and second_moment <= first_moment + interval {CONFLICT_WINDOW}
        and (second_moment > first_moment or second_change_id > first_change_id)
        and not (first_source <=> second_source) and not (first_says <=> second_says)"""))
    return pairs.select("first_change_id", "second_change_id", *[F.col(f"first_{k}").alias(k) for k in RESULT_KEY],
                        "first_source", "second_source", F.col("second_received_at").alias("conflict_at"))


def run_conflicting_corrections(first: DataFrame, second: DataFrame, out_path: str, checkpoint: str,
                                lateness: str | None = None) -> dict:
    """Append new alerts to ``out_path``; the file sink stores each batch exactly once."""
    writer = (conflicting_corrections(first, second, lateness).writeStream.outputMode("append")
              .format("parquet").option("path", out_path))
    return run_available(writer, checkpoint)


def stream_conflicting_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for results that two sources corrected differently within a day."""
    table, checkpoint = _paths(spark, root, "conflicting_corrections")
    run_conflicting_corrections(*[stream_named_table(spark, root, "result_changes") for _ in range(2)], table, checkpoint)
    return spark.read.parquet(table)


# ------------------------------------------------------------------ deletes without a successor


def delete_state(feed: DataFrame) -> DataFrame:
    """Streaming state per corrected key: its deletes that no upsert made later has replaced in
    time, with the moment their alert is due, and the key's latest arrival."""
    correction = F.struct("change_id", "op", "source", "emitted_at", "received_at")
    keys = feed.groupBy(*RESULT_KEY).agg(F.collect_set(correction).alias("all"), F.max("received_at").alias("latest"))
    deletes = F.filter("all", lambda c: c["op"] == "delete")
    upserts = F.filter("all", lambda c: c["op"] == "upsert")
    due = F.expr(f"interval {RESTORE_WITHIN}")

    def replaced(d):
        return F.exists(upserts, lambda u: (F.struct(u["emitted_at"], u["change_id"]) > F.struct(d["emitted_at"], d["change_id"]))
                        & (u["received_at"] <= d["received_at"] + due))

    alerts = F.transform(F.filter(deletes, lambda d: ~replaced(d)), lambda d: F.struct(
        d["change_id"].alias("change_id"), d["source"].alias("source"), (d["received_at"] + due).alias("alert_at")))
    return keys.select(*RESULT_KEY, alerts.alias("alerts"), "latest")


def run_unreplaced_deletes(feed: DataFrame, table_path: str, checkpoint: str) -> dict:
    writer = delete_state(feed).writeStream.outputMode("update").foreachBatch(upsert_sink(table_path))
    return run_available(writer, checkpoint)


def due_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """The alerts that are due by the latest arrival; the others are still pending."""
    keys = read_upserted(spark, table_path, RESULT_KEY)
    now = keys.agg(F.max("latest").alias("now"))
    return keys.select(*RESULT_KEY, F.inline("alerts")).join(F.broadcast(now), F.col("alert_at") <= F.col("now")).select(
        "change_id", *RESULT_KEY, "source", "alert_at")


def stream_unreplaced_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for results that were deleted and not restored within a week."""
    table, checkpoint = _paths(spark, root, "unreplaced_deletes")
    run_unreplaced_deletes(stream_named_table(spark, root, "result_changes"), table, checkpoint)
    return due_alerts(spark, table)


# ----------------------------------------------------- the same results in DuckDB SQL

STREAM_CONFLICTING_CORRECTIONS_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM result_changes)
SELECT a.change_id AS first_change_id, b.change_id AS second_change_id, a.tournament_id, a.player_id,
       a.source AS first_source, b.source AS second_source, b.received_at AS conflict_at
FROM c a JOIN c b ON a.tournament_id = b.tournament_id AND a.player_id = b.player_id AND a.source <> b.source
 AND (b.received_at > a.received_at OR (b.received_at = a.received_at AND b.change_id > a.change_id))
 AND b.received_at <= a.received_at + INTERVAL {CONFLICT_WINDOW}
WHERE a.op <> b.op OR (a.op = 'upsert' AND ({" OR ".join(f"a.{v} IS DISTINCT FROM b.{v}" for v in CORRECTED)}))
"""

STREAM_UNREPLACED_DELETES_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM result_changes)
SELECT change_id, tournament_id, player_id, source, received_at + INTERVAL {RESTORE_WITHIN} AS alert_at
FROM c d WHERE op = 'delete'
 AND received_at + INTERVAL {RESTORE_WITHIN} <= (SELECT max(received_at) FROM c)
 AND NOT EXISTS (SELECT 1 FROM c u WHERE u.op = 'upsert' AND u.tournament_id = d.tournament_id AND u.player_id = d.player_id
   AND (u.emitted_at > d.emitted_at OR (u.emitted_at = d.emitted_at AND u.change_id > d.change_id))
   AND u.received_at <= d.received_at + INTERVAL {RESTORE_WITHIN})
"""
