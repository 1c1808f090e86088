"""Breakdowns of the cleaned results by course, season, tournament and player.

Each builder takes cleaned results (see ``golf.clean``) or the player-season table and
aggregates with partial (map-side) aggregation, so a busy course or season costs one
partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.functions import is_number, try_divide
from fairway.operators.ranking import add_ranks
from fairway.plans.golf import (
    CLEANED_RESULTS_SQL,
    PLAYER_SEASON_STATS_SQL,
    cleaned_results,
    course_aggregates,
    player_season_trends_frame,
)
from fairway.schema import MIN_TOURNAMENTS_FOR_RANKING


def _tracked() -> F.Column:
    return is_number("sg_total")


def build_course_season_coverage(cleaned: DataFrame) -> DataFrame:
    """Per (course, season): rows, rows with total strokes gained, and their share."""
    g = cleaned.groupBy("course", "season").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(_tracked()).alias("tracked"))
    return g.withColumn("tracked_share", try_divide(F.col("tracked"), F.col("rows")))


def build_course_season_difficulty(cleaned: DataFrame) -> DataFrame:
    """Course difficulty within each season; rank 1 = lowest strokes gained (hardest)."""
    per = course_aggregates(cleaned, ["season", "course"]).select(
        "season", "course", "tournaments_hosted", "avg_strokes_vs_par", "avg_sg_total")
    ranked = add_ranks(per, ["avg_sg_total"], ["season"], descending=False,
                       suffix="_r", null_value_gets_rank=False)
    return ranked.withColumnRenamed("avg_sg_total_r", "season_difficulty_rank")


def build_player_course_history(cleaned: DataFrame) -> DataFrame:
    """Each player's record at each course over all kept seasons."""
    pos = F.col("finish_position")
    return cleaned.groupBy("player_id", "course").agg(
        F.count(F.lit(1)).alias("starts"),
        F.avg("sg_total").alias("avg_sg_total"),
        F.min(pos).alias("best_finish"),
        F.count_if(pos == 1).alias("wins"),
        F.sum("made_cut").alias("cuts_made"),
    )


def build_tournament_field_summary(cleaned: DataFrame) -> DataFrame:
    """Per tournament: field size, cuts made, winners, scoring against par, coverage.

    Rows are first added up per spelling of the names: a minimum of texts over all rows would
    sort them.
    """
    over_par = F.col("strokes") - F.col("hole_par")
    counts = {"field_size": F.count(F.lit(1)), "cuts_made": F.count_if(F.col("made_cut") == 1),
              "winners": F.count_if(F.col("finish_position") == 1), "tracked": F.count_if(_tracked()),
              "over_par": F.sum(over_par), "scored": F.count(over_par)}
    spellings = cleaned.where(F.col("tournament_id").isNotNull()).groupBy("tournament_id", "tournament_name", "course").agg(
        F.min("season").alias("season"), *[c.alias(name) for name, c in counts.items()])
    g = spellings.groupBy("tournament_id").agg(
        *[F.min(c).alias(c) for c in ("season", "tournament_name", "course")], *[F.sum(name).alias(name) for name in counts])
    return g.select(
        "tournament_id", "season", "tournament_name", "course", "field_size", "cuts_made", "winners",
        try_divide(F.col("over_par"), F.col("scored")).alias("avg_strokes_vs_par"),
        try_divide(F.col("tracked"), F.col("field_size")).alias("tracked_share"))


def build_season_overview(cleaned: DataFrame, stats: DataFrame,
                          min_tournaments: int = MIN_TOURNAMENTS_FOR_RANKING) -> DataFrame:
    """Per season: rows, tournaments, players, rank-eligible players and coverage.

    Both sides are aggregated to one row per season before they meet, so the join
    moves a handful of rows.
    """
    rows = cleaned.groupBy("season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("tournament_id").alias("tournaments"),
        F.count_distinct("player_id").alias("players"),
        try_divide(F.count_if(_tracked()), F.count(F.lit(1))).alias("tracked_share"),
    )
    eligible = stats.groupBy("season").agg(F.count_if(
        (F.col("tournaments_played") >= min_tournaments) & F.col("player_id").isNotNull()
    ).alias("eligible_players"))
    return rows.join(eligible, "season", "left").select(
        "season", "rows", "tournaments", "players",
        F.coalesce("eligible_players", F.lit(0)).alias("eligible_players"), "tracked_share")


def build_player_career_summary(stats: DataFrame,
                                min_tournaments: int = MIN_TOURNAMENTS_FOR_RANKING) -> DataFrame:
    """One line per player id over all kept seasons.

    ``best_season`` is the season with the highest average among rank-eligible seasons
    (NaN above numbers), the earliest on ties.
    """
    ok = (F.col("tournaments_played") >= min_tournaments) & F.col("avg_sg_total").isNotNull()
    best_key = F.when(ok, F.struct(F.col("avg_sg_total"), -F.col("season")))
    return stats.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.min("player").alias("player"),
        F.count(F.lit(1)).alias("seasons"),
        F.sum("tournaments_played").alias("starts"),
        F.sum("wins").alias("wins"),
        F.sum("sum_sg_total").alias("sum_sg_total"),
        F.max_by("season", best_key).alias("best_season"),
    )


# ------------------------------------------------------------------------------- jobs


def course_season_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows and strokes-gained coverage per course and season: finds untracked and
    partly tracked venues."""
    return build_course_season_coverage(cleaned_results(spark, root))


def course_season_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Course difficulty within each season, ranked (1 = hardest)."""
    return build_course_season_difficulty(cleaned_results(spark, root))


def player_course_history(spark: SparkSession, root: str) -> DataFrame:
    """Each player's starts, strokes gained, best finish, wins and cuts at each course."""
    return build_player_course_history(cleaned_results(spark, root))


def tournament_field_summary(spark: SparkSession, root: str) -> DataFrame:
    """Field size, cuts, winners, scoring against par and coverage per tournament."""
    return build_tournament_field_summary(cleaned_results(spark, root))


def season_overview(spark: SparkSession, root: str) -> DataFrame:
    """Rows, tournaments, players, rank-eligible players and coverage per season."""
    cleaned = cleaned_results(spark, root)
    return build_season_overview(cleaned, player_season_trends_frame(spark, root))


def player_career_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per player: seasons, starts, wins, career strokes gained, best season."""
    return build_player_career_summary(player_season_trends_frame(spark, root))


# ----------------------------------------------------- the same results in DuckDB SQL

_TRACKED = "(sg_total IS NOT NULL AND NOT isnan(sg_total))"

COURSE_SEASON_COVERAGE_SQL = f"""
WITH cleaned AS ({CLEANED_RESULTS_SQL})
SELECT course, season, count(*) AS rows, count(*) FILTER (WHERE {_TRACKED}) AS tracked,
       (count(*) FILTER (WHERE {_TRACKED}))::DOUBLE / count(*) AS tracked_share
FROM cleaned GROUP BY course, season
"""

COURSE_SEASON_DIFFICULTY_SQL = f"""
WITH cleaned AS ({CLEANED_RESULTS_SQL}),
c AS (SELECT season, course, count(DISTINCT tournament_id) AS tournaments_hosted,
             avg(strokes - hole_par) AS avg_strokes_vs_par, avg(sg_total) AS avg_sg_total
      FROM cleaned GROUP BY season, course)
SELECT *, CASE WHEN avg_sg_total IS NOT NULL THEN CAST(rank() OVER (
            PARTITION BY season ORDER BY avg_sg_total ASC NULLS LAST) AS INTEGER) END
          AS season_difficulty_rank
FROM c
"""

PLAYER_COURSE_HISTORY_SQL = f"""
WITH cleaned AS ({CLEANED_RESULTS_SQL})
SELECT player_id, course, count(*) AS starts, avg(sg_total) AS avg_sg_total,
       min(finish_position) AS best_finish,
       count(*) FILTER (WHERE finish_position = 1) AS wins,
       CAST(sum(made_cut) AS BIGINT) AS cuts_made
FROM cleaned GROUP BY player_id, course
"""

TOURNAMENT_FIELD_SUMMARY_SQL = f"""
WITH cleaned AS ({CLEANED_RESULTS_SQL})
SELECT tournament_id, min(season) AS season, min(tournament_name) AS tournament_name,
       min(course) AS course, count(*) AS field_size,
       count(*) FILTER (WHERE made_cut = 1) AS cuts_made,
       count(*) FILTER (WHERE finish_position = 1) AS winners,
       avg(strokes - hole_par) AS avg_strokes_vs_par,
       (count(*) FILTER (WHERE {_TRACKED}))::DOUBLE / count(*) AS tracked_share
FROM cleaned WHERE tournament_id IS NOT NULL GROUP BY tournament_id
"""

SEASON_OVERVIEW_SQL = f"""
WITH cleaned AS ({CLEANED_RESULTS_SQL}),
stats AS ({PLAYER_SEASON_STATS_SQL}),
e AS (SELECT season, count(*) FILTER (WHERE tournaments_played >= 10 AND player_id IS NOT NULL)
        AS eligible_players FROM stats GROUP BY season)
SELECT c.season, count(*) AS rows, count(DISTINCT tournament_id) AS tournaments,
       count(DISTINCT player_id) AS players, any_value(e.eligible_players) AS eligible_players,
       (count(*) FILTER (WHERE {_TRACKED}))::DOUBLE / count(*) AS tracked_share
FROM cleaned c JOIN e ON c.season = e.season GROUP BY c.season
"""

PLAYER_CAREER_SUMMARY_SQL = f"""
WITH stats AS ({PLAYER_SEASON_STATS_SQL}),
best AS (
  SELECT player_id, season AS best_season FROM (
    SELECT player_id, season, row_number() OVER (PARTITION BY player_id
             ORDER BY avg_sg_total DESC, season ASC) AS rn
    FROM stats WHERE tournaments_played >= 10 AND avg_sg_total IS NOT NULL
      AND player_id IS NOT NULL) WHERE rn = 1)
SELECT s.player_id, min(player) AS player, count(*) AS seasons,
       CAST(sum(tournaments_played) AS BIGINT) AS starts, CAST(sum(wins) AS BIGINT) AS wins,
       sum(sum_sg_total) AS sum_sg_total, any_value(b.best_season) AS best_season
FROM stats s LEFT JOIN best b ON s.player_id = b.player_id
WHERE s.player_id IS NOT NULL GROUP BY s.player_id
"""


def build_course_season_trend(cleaned: DataFrame) -> DataFrame:
    """Per course and season: scoring and strokes gained, and their change against the
    course's previous hosted season (NULL for its first season in the data)."""
    from pyspark.sql import Window

    per = course_aggregates(cleaned, ["course", "season"]).select(
        "course", "season", "tournaments_hosted", "avg_strokes_vs_par", "avg_sg_total")
    w = Window.partitionBy("course").orderBy("season")
    return per.select(
        "course", "season", "tournaments_hosted", "avg_strokes_vs_par", "avg_sg_total",
        F.lag("season").over(w).alias("previous_season"),
        (F.col("avg_strokes_vs_par") - F.lag("avg_strokes_vs_par").over(w)).alias(
            "strokes_vs_par_change"),
        (F.col("avg_sg_total") - F.lag("avg_sg_total").over(w)).alias("sg_total_change"))


def course_season_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per course and season, scoring and strokes gained against the previous hosted season."""
    return build_course_season_trend(cleaned_results(spark, root))


COURSE_SEASON_TREND_SQL = f"""
WITH cleaned AS ({CLEANED_RESULTS_SQL}),
c AS (SELECT course, season, count(DISTINCT tournament_id) AS tournaments_hosted,
             avg(strokes - hole_par) AS avg_strokes_vs_par, avg(sg_total) AS avg_sg_total
      FROM cleaned GROUP BY course, season)
SELECT course, season, tournaments_hosted, avg_strokes_vs_par, avg_sg_total,
       lag(season) OVER w AS previous_season,
       avg_strokes_vs_par - lag(avg_strokes_vs_par) OVER w AS strokes_vs_par_change,
       avg_sg_total - lag(avg_sg_total) OVER w AS sg_total_change
FROM c WINDOW w AS (PARTITION BY course ORDER BY season)
"""


def build_player_course_fit(cleaned: DataFrame, min_starts: int = 3) -> DataFrame:
    """Which venues suit a player: strokes over par per round at a course against the
    player's own average over all courses (negative = plays better there).

    Only rows with a player id, course, strokes, par and rounds played count; a course
    needs ``min_starts`` of the player's starts to be rated. Both averages come from one
    aggregation per (player, course), and the player average from summing those rows
    again, so the raw rows are read and shuffled once.
    """
    from pyspark.sql import Window

    ok = (F.col("player_id").isNotNull() & F.col("course").isNotNull()
          & F.col("strokes").isNotNull() & F.col("hole_par").isNotNull()
          & (F.col("n_rounds") > 0))
    rows = cleaned.where(ok)
    per = rows.groupBy("player_id", "course").agg(
        F.count(F.lit(1)).alias("starts"),
        F.sum(F.col("strokes") - F.col("hole_par")).alias("_over"),
        F.sum("n_rounds").alias("_rounds"))
    player = Window.partitionBy("player_id")
    out = per.withColumns({
        "course_vs_par_per_round": F.col("_over") / F.col("_rounds"),
        "player_vs_par_per_round": F.sum("_over").over(player) / F.sum("_rounds").over(player),
    }).withColumn("fit", F.col("course_vs_par_per_round") - F.col("player_vs_par_per_round"))
    return out.where(F.col("starts") >= min_starts).select(
        "player_id", "course", "starts", "course_vs_par_per_round", "player_vs_par_per_round",
        "fit")


def player_course_fit(spark: SparkSession, root: str) -> DataFrame:
    """Scoring per round at each course against the player's own average."""
    return build_player_course_fit(cleaned_results(spark, root))


PLAYER_COURSE_FIT_SQL = f"""
WITH cleaned AS ({CLEANED_RESULTS_SQL}),
per AS (SELECT player_id, course, count(*) AS starts, sum(strokes - hole_par) AS over,
               sum(n_rounds) AS rounds
        FROM cleaned
        WHERE player_id IS NOT NULL AND course IS NOT NULL AND strokes IS NOT NULL
          AND hole_par IS NOT NULL AND n_rounds > 0
        GROUP BY player_id, course),
p AS (SELECT *, over::DOUBLE / rounds AS course_vs_par_per_round,
             (sum(over) OVER (PARTITION BY player_id))::DOUBLE
               / sum(rounds) OVER (PARTITION BY player_id) AS player_vs_par_per_round
      FROM per)
SELECT player_id, course, starts, course_vs_par_per_round, player_vs_par_per_round,
       course_vs_par_per_round - player_vs_par_per_round AS fit
FROM p WHERE starts >= 3
"""
