"""Cleaning and the two published summary tables: player-seasons and courses.

Cleaning removes every row of a repeated (tournament, player) key, drops the rival
``pos`` field, parses the finish token into ``finish_position`` and keeps seasons after
2016. The summaries aggregate the cleaned rows once and add window columns for ranks and
the change against the previous observed season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.functions import finish_position
from fairway.operators.joins import materialize
from fairway.operators.keys import drop_repeated_keys
from fairway.operators.ranking import add_large_group_ranks, add_ranks, previous_value
from fairway.schema import (
    COURSE_SG_CATEGORIES,
    FILLER_COLUMNS,
    FIRST_SEASON_EXCLUDED,
    MIN_TOURNAMENTS_FOR_RANKING,
    RESULT_KEY,
    SG_CATEGORIES,
)
from fairway.sources.tables import player_results

# --------------------------------------------------------------------------- cleaning


def without_filler(raw: DataFrame) -> DataFrame:
    """Drop the three always-empty filler columns of the export."""
    return raw.drop(*FILLER_COLUMNS)


def unique_keys(raw: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Raw rows minus every row of a repeated (tournament, player) key; filler dropped."""
    cols = [c for c in raw.columns if c not in FILLER_COLUMNS]
    return drop_repeated_keys(raw, RESULT_KEY, repeated=repeated).select(*cols)


def clean(raw: DataFrame, after_season: int = FIRST_SEASON_EXCLUDED,
          repeated: DataFrame | None = None) -> DataFrame:
    """Repeated keys out, ``pos`` out, ``finish_position`` in, seasons after ``after_season``.

    Repeated keys are found over all seasons, before the season filter, so a key that
    repeats across the cutoff loses its later row too. Catalyst pushes the season filter
    into the scan of the row side only; the key count still reads every season.
    ``repeated`` reuses a repeated-key table (``operators.keys.repeated_keys``).
    """
    deduped = unique_keys(raw, repeated).drop("pos")
    return (deduped.withColumn("finish_position", finish_position("finish"))
            .where(F.col("season") > after_season))


# ------------------------------------------------------------------ player-season table

PLAYER_SEASON_COLUMNS = (
    ["season", "player_id", "player", "tournaments_played"]
    + [f"avg_sg_{c}" for c in SG_CATEGORIES]
    + [f"sum_sg_{c}" for c in SG_CATEGORIES]
    + ["wins", "top_5_finishes", "top_10_finishes", "cuts_made"]
    + [f"avg_sg_{c}_rank" for c in SG_CATEGORIES]
    + [f"sum_sg_{c}_rank" for c in SG_CATEGORIES]
    + ["sg_total_prev_season", "sg_total_delta"]
)


def aggregate_player_seasons(cleaned: DataFrame) -> DataFrame:
    """Per (season, player_id) aggregates of cleaned rows, before any window column.

    Two levels: first per (season, player_id, name spelling) with only fixed-width
    buffers, so Spark hash-aggregates the raw rows; then the few spellings of a
    player-season are merged and the smallest name kept. A string minimum over the raw
    rows would force a sort of every row instead.
    """
    pos = F.col("finish_position")
    first = [F.count(F.lit(1)).alias("n")]
    for c in SG_CATEGORIES:
        first += [F.sum(f"sg_{c}").alias(f"s_{c}"), F.count(f"sg_{c}").alias(f"k_{c}")]
    first += [F.count_if(pos == 1).alias("w"), F.count_if(pos <= 5).alias("t5"),
              F.count_if(pos <= 10).alias("t10"), F.sum("made_cut").alias("cuts")]
    by_spelling = cleaned.groupBy("season", "player_id", "player").agg(*first)

    second = [F.min("player").alias("player"),
              F.sum("n").alias("tournaments_played")]
    second += [F.sum(f"s_{c}").alias(f"sum_sg_{c}") for c in SG_CATEGORIES]
    second += [F.sum(f"k_{c}").alias(f"k_{c}") for c in SG_CATEGORIES]
    second += [F.sum("w").alias("wins"), F.sum("t5").alias("top_5_finishes"),
               F.sum("t10").alias("top_10_finishes"), F.sum("cuts").alias("cuts_made")]
    merged = by_spelling.groupBy("season", "player_id").agg(*second)
    averages = {f"avg_sg_{c}": F.when(F.col(f"k_{c}") > 0,
                                      F.col(f"sum_sg_{c}") / F.col(f"k_{c}"))
                for c in SG_CATEGORIES}
    return merged.withColumns(averages).select(
        "season", "player_id", "player", "tournaments_played",
        *[f"avg_sg_{c}" for c in SG_CATEGORIES], *[f"sum_sg_{c}" for c in SG_CATEGORIES],
        "wins", "top_5_finishes", "top_10_finishes", "cuts_made")


def add_season_trend(per_season: DataFrame) -> DataFrame:
    """The previous observed season's average and the change against it."""
    prev = previous_value("avg_sg_total", ["player_id"], "season")
    return per_season.withColumn("sg_total_prev_season", prev).withColumn(
        "sg_total_delta", F.col("avg_sg_total") - F.col("sg_total_prev_season"))


def add_player_season_windows(per_season: DataFrame,
                              min_tournaments: int = MIN_TOURNAMENTS_FOR_RANKING) -> DataFrame:
    """Season ranks and the change against the previous observed season."""
    eligible = F.col("tournaments_played") >= min_tournaments
    measures = {f"avg_sg_{c}": eligible for c in SG_CATEGORIES}
    measures |= {f"sum_sg_{c}": F.lit(True) for c in SG_CATEGORIES}
    ranked = add_large_group_ranks(materialize(add_season_trend(per_season)),
                                   ["season", "player_id"], ["season"], measures)
    return ranked.withColumns({
        f"avg_sg_{c}_rank": F.when(F.col("player_id").isNotNull(), F.col(f"avg_sg_{c}_rank"))
        for c in SG_CATEGORIES
    }).select(*PLAYER_SEASON_COLUMNS)


def build_player_season_stats(cleaned: DataFrame,
                              min_tournaments: int = MIN_TOURNAMENTS_FOR_RANKING) -> DataFrame:
    """One row per (season, player_id) of cleaned results; a NULL id is one group.

    * ``player`` is the smallest name spelling of the id (deterministic).
    * Averages and sums skip NULLs; NaN propagates. Finish buckets count ties in full.
    * ``sum_sg_*_rank`` ranks every row of the season; NULL sums tie in last place.
    * ``avg_sg_*_rank`` ranks only rows with ``min_tournaments`` or more starts; the
      other rows, and rows without a player id, get NULL (an eligible NULL-id row still
      takes up its place).
    * ``sg_total_prev_season`` is the player's previous *observed* season's average.
    """
    return add_player_season_windows(aggregate_player_seasons(cleaned), min_tournaments)


# ------------------------------------------------------------------------ course table

COURSE_COLUMNS = (
    ["course", "tournaments_hosted", "avg_strokes_vs_par"]
    + [f"avg_sg_{c}" for c in COURSE_SG_CATEGORIES]
    + ["difficulty_rank", "avg_strokes_vs_par_rank"]
)


def course_aggregates(cleaned: DataFrame, by: list[str]) -> DataFrame:
    """Hosting count, mean strokes over par and strokes-gained means per ``by`` group.

    Every player-tournament row weighs the same; rounds played are not used.
    """
    aggs = [
        F.count_distinct("tournament_id").alias("tournaments_hosted"),
        F.avg(F.col("strokes") - F.col("hole_par")).alias("avg_strokes_vs_par"),
    ] + [F.avg(f"sg_{c}").alias(f"avg_sg_{c}") for c in COURSE_SG_CATEGORIES]
    return cleaned.groupBy(*by).agg(*aggs)


def build_course_difficulty(cleaned: DataFrame) -> DataFrame:
    """One row per course text (exact; NULL is a course), ranked table-wide, 1 = hardest.

    ``difficulty_rank`` ranks ``avg_sg_total`` ascending (players lose the most strokes
    to the field there); ``avg_strokes_vs_par_rank`` ranks strokes over par descending.
    A course without a value gets no rank. The ranking window has no partition key: it
    runs after aggregation over one row per course, and the number of courses is small
    and does not grow with the results.
    """
    per_course = course_aggregates(cleaned, ["course"])
    ranked = add_ranks(per_course, ["avg_sg_total"], descending=False,
                       suffix="_difficulty_rank", null_value_gets_rank=False)
    ranked = add_ranks(ranked, ["avg_strokes_vs_par"], descending=True,
                       null_value_gets_rank=False)
    return ranked.withColumnRenamed("avg_sg_total_difficulty_rank", "difficulty_rank").select(
        *COURSE_COLUMNS)


# ------------------------------------------------------------------------------- jobs


def cleaned_results(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned results of the raw table under ``root``."""
    return clean(player_results(spark, root))


def player_season_stats_frame(spark: SparkSession, root: str) -> DataFrame:
    """The player-season table of the results under ``root``."""
    return build_player_season_stats(cleaned_results(spark, root))


def player_season_trends_frame(spark: SparkSession, root: str) -> DataFrame:
    """The player-season table without its ranks.

    Nothing is stored on the way, so a query reads only the columns it uses.
    """
    return add_season_trend(aggregate_player_seasons(cleaned_results(spark, root)))


def course_difficulty_frame(spark: SparkSession, root: str) -> DataFrame:
    """The course table of the results under ``root`` (not published)."""
    return build_course_difficulty(cleaned_results(spark, root))


def drop_repeated_result_keys(spark: SparkSession, root: str) -> DataFrame:
    """Raw results without any row of a repeated key, across all seasons."""
    return unique_keys(player_results(spark, root))


def clean_results(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned results: the input of every summary."""
    return cleaned_results(spark, root)


def player_season_stats(spark: SparkSession, root: str) -> DataFrame:
    """Build the player-season table, publish it (Parquet + one CSV), return the Parquet."""
    from fairway.sources.publish import publish
    from fairway.session import source_dir

    table = player_season_stats_frame(spark, root)
    published = publish(table, source_dir(spark, root, "published"), "player_season_stats",
                        csv_order=["season", "player_id"])
    return spark.read.parquet(published.parquet_path)


def course_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Build the course table, publish it (Parquet + one CSV), return the Parquet."""
    from fairway.sources.publish import publish
    from fairway.session import source_dir

    table = course_difficulty_frame(spark, root)
    published = publish(table, source_dir(spark, root, "published"), "course_difficulty",
                        csv_order=["course"])
    return spark.read.parquet(published.parquet_path)


# ----------------------------------------------------- the same results in DuckDB SQL
# Independent statements of the same results over the raw tables (registered as views
# under their table names), used by the tests.

CLEANED_RESULTS_SQL = """
SELECT player_initial_last, tournament_id, player_id, hole_par, strokes, hole_dkp, hole_fdp,
       hole_sdp, streak_dkp, streak_fdp, streak_sdp, n_rounds, made_cut, finish_dkp,
       finish_fdp, finish_sdp, total_dkp, total_fdp, total_sdp, player, tournament_name,
       course, date, purse, season, no_cut, finish, sg_putt, sg_arg, sg_app, sg_ott, sg_t2g,
       sg_total,
       CASE WHEN regexp_matches(finish, '^T?[0-9]+$')
            THEN TRY_CAST(regexp_extract(finish, '^T?([0-9]+)$', 1) AS INTEGER) END
         AS finish_position
FROM (SELECT *, count(*) OVER (PARTITION BY tournament_id, player_id) AS key_rows
      FROM player_results) r
WHERE (tournament_id IS NULL OR player_id IS NULL OR key_rows = 1) AND season > 2016
"""

DROP_REPEATED_KEYS_SQL = """
SELECT * EXCLUDE (unnamed_2, unnamed_3, unnamed_4, key_rows)
FROM (SELECT *, count(*) OVER (PARTITION BY tournament_id, player_id) AS key_rows
      FROM player_results) r
WHERE tournament_id IS NULL OR player_id IS NULL OR key_rows = 1
"""

_CATS = ["putt", "arg", "app", "ott", "t2g", "total"]

PLAYER_SEASON_STATS_SQL = f"""
WITH cleaned AS ({CLEANED_RESULTS_SQL}),
g AS (
  SELECT season, player_id, min(player) AS player, count(*) AS tournaments_played,
         {", ".join(f"avg(sg_{c}) AS avg_sg_{c}" for c in _CATS)},
         {", ".join(f"sum(sg_{c}) AS sum_sg_{c}" for c in _CATS)},
         count(*) FILTER (WHERE finish_position = 1) AS wins,
         count(*) FILTER (WHERE finish_position <= 5) AS top_5_finishes,
         count(*) FILTER (WHERE finish_position <= 10) AS top_10_finishes,
         CAST(sum(made_cut) AS BIGINT) AS cuts_made
  FROM cleaned GROUP BY season, player_id)
SELECT season, player_id, player, tournaments_played,
       {", ".join(f"avg_sg_{c}" for c in _CATS)},
       {", ".join(f"sum_sg_{c}" for c in _CATS)},
       wins, top_5_finishes, top_10_finishes, cuts_made,
       {", ".join(
    f"CASE WHEN tournaments_played >= 10 AND player_id IS NOT NULL THEN CAST(rank() OVER "
    f"(PARTITION BY season ORDER BY (tournaments_played >= 10) DESC, avg_sg_{c} DESC NULLS LAST)"
    f" AS INTEGER) END AS avg_sg_{c}_rank" for c in _CATS)},
       {", ".join(
    f"CAST(rank() OVER (PARTITION BY season ORDER BY sum_sg_{c} DESC NULLS LAST) AS INTEGER)"
    f" AS sum_sg_{c}_rank" for c in _CATS)},
       lag(avg_sg_total) OVER (PARTITION BY player_id ORDER BY season) AS sg_total_prev_season,
       avg_sg_total - lag(avg_sg_total) OVER (PARTITION BY player_id ORDER BY season)
         AS sg_total_delta
FROM g
"""

COURSE_DIFFICULTY_SQL = f"""
WITH cleaned AS ({CLEANED_RESULTS_SQL}),
c AS (
  SELECT course, count(DISTINCT tournament_id) AS tournaments_hosted,
         avg(strokes - hole_par) AS avg_strokes_vs_par,
         avg(sg_total) AS avg_sg_total, avg(sg_putt) AS avg_sg_putt, avg(sg_arg) AS avg_sg_arg,
         avg(sg_app) AS avg_sg_app, avg(sg_ott) AS avg_sg_ott
  FROM cleaned GROUP BY course)
SELECT *,
  CASE WHEN avg_sg_total IS NOT NULL
       THEN CAST(rank() OVER (ORDER BY avg_sg_total ASC NULLS LAST) AS INTEGER) END
    AS difficulty_rank,
  CASE WHEN avg_strokes_vs_par IS NOT NULL
       THEN CAST(rank() OVER (ORDER BY avg_strokes_vs_par DESC NULLS LAST) AS INTEGER) END
    AS avg_strokes_vs_par_rank
FROM c
"""
