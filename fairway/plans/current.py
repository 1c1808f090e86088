"""The nightly job: results from all three sources as they stand now, and both summaries of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.operators.joins import join_side_table, materialize
from fairway.plans.changes import MERGED_COLUMNS, latest_changes
from fairway.plans.golf import CLEANED_RESULTS_SQL
from fairway.plans.ingest import cleaned_once, publish_tables
from fairway.schema import RESULT_KEY
from fairway.session import source_dir
from fairway.sources import results_csv
from fairway.sources.publish import working_folder, write_parquet
from fairway.sources.tables import player_results, result_changes, result_lines

#: Where a current result comes from.
ORIGINS = {"raw": "raw_starts", "delivered": "delivered_starts", "corrected": "corrected_starts"}


def combine_results(raw: DataFrame, delivered: DataFrame, feed: DataFrame) -> DataFrame:
    """All current results with their ``origin``: ``raw``, ``delivered`` or ``corrected``.

    The latest correction of a key removes its rows from both tables; an upsert puts one row in
    their place. That row has the correction's values, the smallest name of its player and
    the smallest course of its tournament among all results, and nothing else.
    """
    raw = raw.select(*delivered.columns)
    results = raw.withColumn("origin", F.lit("raw")).unionByName(delivered.withColumn("origin", F.lit("delivered")))
    latest = materialize(latest_changes(feed).select(*MERGED_COLUMNS, "op"))
    kept = join_side_table(results, latest.select(*RESULT_KEY), RESULT_KEY, "left_anti")
    upserts = latest.where("op = 'upsert'").drop("op")
    for key, described in (("player_id", "player"), ("tournament_id", "course")):
        # Distinct spellings first: a minimum of texts would sort all rows.
        spellings = join_side_table(results.select(key, described), upserts.select(key).distinct(), key, "left_semi").distinct()
        upserts = upserts.join(spellings.groupBy(key).agg(F.min(described).alias(described)), key, "left")
    filled = [F.col(c) if c in upserts.columns else F.lit(None).cast(delivered.schema[c].dataType).alias(c)
              for c in delivered.columns]
    return kept.unionByName(upserts.select(*filled, F.lit("corrected").alias("origin")))


def publish_current(raw: DataFrame, lines: DataFrame, feed: DataFrame, out_dir: str) -> DataFrame:
    """Combine and clean the results once, publish both summary tables under ``out_dir``, and
    return a row per season: what it rests on, by origin."""
    spark = raw.sparkSession
    with working_folder(spark) as work:
        write_parquet(combine_results(raw, results_csv.ingest_lines(lines), feed), work)
        with cleaned_once(spark.read.parquet(work), extra=["origin"]) as cleaned:
            stats = publish_tables(cleaned, out_dir)[0]
            starts = cleaned.groupBy("season").agg(
                F.count(F.lit(1)).alias("starts"),
                *[F.count_if(F.col("origin") == origin).alias(name) for origin, name in ORIGINS.items()],
                F.sum("sg_total").alias("sum_sg_total"))
            players = spark.read.parquet(stats.parquet_path).groupBy("season").agg(F.count(F.lit(1)).alias("player_seasons"))
            report = players.join(starts, "season")
            # One row a season; the cleaned rows it was counted from are about to go.
            return spark.createDataFrame(report.collect(), report.schema)


def publish_current_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Current results of all sources, cleaned once, as both published summary tables; returns
    each season's player-seasons and starts by origin."""
    return publish_current(player_results(spark, root), result_lines(spark, root), result_changes(spark, root),
                           source_dir(spark, root, "current_summaries"))


def current_results_sql(delivered: str) -> str:
    """The season report in DuckDB SQL, with ``delivered`` naming the table of delivered results."""
    columns = [c for c in MERGED_COLUMNS if c not in ("tournament_id", "player_id")]
    cleaned = CLEANED_RESULTS_SQL.replace("SELECT player_initial_last", "SELECT origin, player_initial_last")
    return f"""
WITH everything AS (SELECT *, 'raw' AS origin FROM player_results
                    UNION ALL BY NAME SELECT *, 'delivered' AS origin FROM {delivered}),
latest AS (SELECT * FROM result_changes QUALIFY row_number() OVER (
             PARTITION BY tournament_id, player_id ORDER BY emitted_at DESC, change_id DESC) = 1),
upserts AS (SELECT tournament_id, player_id, {", ".join(columns)}, 'corrected' AS origin,
                   (SELECT min(player) FROM everything e WHERE e.player_id = l.player_id) AS player,
                   (SELECT min(course) FROM everything e WHERE e.tournament_id = l.tournament_id) AS course
            FROM latest l WHERE op = 'upsert'),
current_results AS (
  SELECT * FROM everything e WHERE NOT EXISTS (
    SELECT 1 FROM latest l WHERE l.tournament_id = e.tournament_id AND l.player_id = e.player_id)
  UNION ALL BY NAME SELECT * FROM upserts),
cleaned AS ({cleaned.replace("FROM player_results", "FROM current_results")})
SELECT season, count(DISTINCT coalesce(player_id, -1)) AS player_seasons, count(*) AS starts,
       count(*) FILTER (WHERE origin = 'raw') AS raw_starts,
       count(*) FILTER (WHERE origin = 'delivered') AS delivered_starts,
       count(*) FILTER (WHERE origin = 'corrected') AS corrected_starts, sum(sg_total) AS sum_sg_total
FROM cleaned GROUP BY season"""
