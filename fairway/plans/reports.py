"""Leaderboards, dashboard pages and audits over the player-season and course tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairway.functions import is_number
from fairway.operators.ranking import rank_expr, top_n_per_group
from fairway.plans.golf import (
    CLEANED_RESULTS_SQL,
    COURSE_DIFFICULTY_SQL,
    PLAYER_SEASON_STATS_SQL,
    cleaned_results,
    course_difficulty_frame,
    player_season_stats_frame,
    player_season_trends_frame,
)
from fairway.schema import MIN_TOURNAMENTS_FOR_RANKING, SG_CATEGORIES


def by_category(stats: DataFrame, value_prefix: str, value_name: str) -> DataFrame:
    """Unpivot the six per-category value and rank columns into (category, value, rank)."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("category"),
                 F.col(f"{value_prefix}_{c}").alias(value_name),
                 F.col(f"{value_prefix}_{c}_rank").alias("rank"))
        for c in SG_CATEGORIES])
    return stats.select("season", "player_id", "player", "tournaments_played",
                        F.inline(pairs))


def build_player_trend(stats: DataFrame) -> DataFrame:
    """Season-by-season strokes gained split into short game and long game."""
    return stats.select(
        "player_id", "season", "player", "tournaments_played", "avg_sg_total",
        (F.col("avg_sg_putt") + F.col("avg_sg_arg")).alias("short_game"),
        (F.col("avg_sg_app") + F.col("avg_sg_ott")).alias("long_game"),
        "sg_total_delta")


def build_total_leaderboard(stats: DataFrame) -> DataFrame:
    """Cumulative strokes-gained leaderboards for all six categories, no minimum."""
    return by_category(stats, "sum_sg", "sum_sg").select(
        "season", "category", "player_id", "player", "sum_sg", "rank", "tournaments_played")


def build_average_leaderboard(stats: DataFrame) -> DataFrame:
    """Average strokes-gained leaderboards, rank-eligible (ten-start) rows only."""
    return by_category(stats, "avg_sg", "avg_sg").where(F.col("rank").isNotNull()).select(
        "season", "category", "player_id", "player", "avg_sg", "rank", "tournaments_played")


def build_course_report(courses: DataFrame) -> DataFrame:
    """Courses hardest first: strokes-gained rank, then strokes-over-par rank, then name.

    ``display_order`` needs one total order over the course table, which has one row
    per course and stays small.
    """
    order = [F.asc_nulls_last("difficulty_rank"), F.asc_nulls_last("avg_strokes_vs_par_rank"),
             F.asc_nulls_last("course")]
    return courses.select(
        F.row_number().over(Window.orderBy(*order)).alias("display_order"),
        "course", "difficulty_rank", "avg_strokes_vs_par_rank", "avg_sg_total",
        "avg_strokes_vs_par")


def build_season_top3(stats: DataFrame, n: int = 3) -> DataFrame:
    """Each season's first ``n`` player-seasons by average, ties cut by player id."""
    order = [F.desc_nulls_last("avg_sg_total"), F.asc_nulls_last("player_id")]
    return top_n_per_group(stats, ["season"], order, n).select(
        "season", "place", "player_id", "player", "avg_sg_total", "tournaments_played")


def build_group_leaders(stats: DataFrame) -> DataFrame:
    """Every player-season tied for its season's highest average, whatever its starts."""
    r = rank_expr("avg_sg_total", ["season"])
    return stats.withColumn("_r", r).where("_r = 1").select(
        "season", "player_id", "player", "avg_sg_total", "tournaments_played")


def build_top_ranks(stats: DataFrame, k: int = 3) -> DataFrame:
    """Rows ranked ``k`` or better per season, by gated average and by sum; ties kept."""
    def one(measure: str, value: str, rank: str) -> DataFrame:
        return stats.where(F.col(rank) <= k).select(
            F.lit(measure).alias("measure"), "season", "player_id", "player",
            F.col(value).alias("value"), F.col(rank).alias("rank"), "tournaments_played")
    return one("avg", "avg_sg_total", "avg_sg_total_rank").unionByName(
        one("sum", "sum_sg_total", "sum_sg_total_rank"))


def build_category_leaders(stats: DataFrame) -> DataFrame:
    """Leader or tied leaders of each season's ten-start average board, per category."""
    return by_category(stats, "avg_sg", "avg_sg").where(F.col("rank") == 1).select(
        "season", "category", "player_id", "player", "avg_sg", "tournaments_played")


def build_most_improved(stats: DataFrame, n: int = 10,
                        min_tournaments: int = MIN_TOURNAMENTS_FOR_RANKING) -> DataFrame:
    """Per season, the ``n`` eligible players whose average rose most on their last season."""
    cand = stats.where((F.col("tournaments_played") >= min_tournaments)
                       & F.col("player_id").isNotNull() & is_number("sg_total_delta"))
    order = [F.desc("sg_total_delta"), F.asc("player_id")]
    return top_n_per_group(cand, ["season"], order, n).select(
        "season", "place", "player_id", "player", "sg_total_delta", "avg_sg_total",
        "sg_total_prev_season")


def build_rank_eligibility_audit(stats: DataFrame,
                                 min_tournaments: int = MIN_TOURNAMENTS_FOR_RANKING) -> DataFrame:
    """Rows under the start minimum, showing they have a sum rank but no average rank."""
    return stats.where(F.col("tournaments_played") < min_tournaments).select(
        "season", "player_id", "player", "tournaments_played", "avg_sg_total_rank",
        "sum_sg_total_rank")


def build_skipped_season_trends(stats: DataFrame) -> DataFrame:
    """Rows whose season-over-season change bridges seasons the player did not play."""
    prev = F.lag("season").over(Window.partitionBy("player_id").orderBy("season"))
    return (stats.where(F.col("player_id").isNotNull())
            .withColumn("previous_season", prev)
            .where(F.col("previous_season") < F.col("season") - 1)
            .select("season", "player_id", "previous_season",
                    (F.col("season") - F.col("previous_season")).alias("gap"),
                    "sg_total_delta"))


def build_consistency_check(stats: DataFrame, cleaned: DataFrame,
                            min_tournaments: int = MIN_TOURNAMENTS_FOR_RANKING) -> DataFrame:
    """Count rows of the player-season table that break each law it must keep.

    The two inputs are stacked and reduced in one aggregation, so the check reads each
    input once and never joins them.
    """
    t, w, t5, t10 = (F.col(c) for c in ("tournaments_played", "wins", "top_5_finishes",
                                          "top_10_finishes"))
    ordered = (w <= t5) & (t5 <= t10) & (t10 <= t)

    def flag(cond: Column) -> Column:
        return F.when(cond, 1).otherwise(0)

    stat_rows = stats.select(
        flag(~F.coalesce(ordered, F.lit(False))).alias("finish_order"),
        flag(F.coalesce(F.col("cuts_made") > t, F.lit(False))).alias("cuts"),
        flag(F.col("avg_sg_total_rank").isNotNull() & (t < min_tournaments)).alias(
            "avg_rank_gate"),
        flag(F.col("sum_sg_total_rank").isNull()).alias("sum_rank_missing"),
        t.alias("played"), F.lit(0).cast("bigint").alias("cleaned_rows"))
    clean_rows = cleaned.select(*(F.lit(0).alias(c) for c in (
        "finish_order", "cuts", "avg_rank_gate", "sum_rank_missing")),
        F.lit(0).cast("bigint").alias("played"), F.lit(1).cast("bigint").alias("cleaned_rows"))
    totals = stat_rows.unionByName(clean_rows).agg(
        *(F.sum(c).cast("bigint").alias(c) for c in (
            "finish_order", "cuts", "avg_rank_gate", "sum_rank_missing")),
        F.when(F.coalesce(F.sum("played"), F.lit(0)) != F.sum("cleaned_rows"), 1)
        .otherwise(0).cast("bigint").alias("row_total"))
    checks = ["finish_order", "cuts", "avg_rank_gate", "sum_rank_missing", "row_total"]
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).alias("violations")) for c in checks])))


# ------------------------------------------------------------------------------- jobs


def report_player_trend(spark: SparkSession, root: str) -> DataFrame:
    """Season-by-season strokes gained split into short game and long game."""
    return build_player_trend(player_season_trends_frame(spark, root))


def report_total_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative strokes-gained leaderboards in six categories, no minimum."""
    return build_total_leaderboard(player_season_stats_frame(spark, root))


def report_average_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Average strokes-gained leaderboards, ten-start minimum."""
    return build_average_leaderboard(player_season_stats_frame(spark, root))


def report_course_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Courses from hardest to easiest, with a display order."""
    return build_course_report(course_difficulty_frame(spark, root))


def season_top3_by_average(spark: SparkSession, root: str) -> DataFrame:
    """Each season's best three averages with no minimum: exposes small-sample leaders."""
    return build_season_top3(player_season_trends_frame(spark, root))


def group_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Each season's leaders by average strokes gained, with their starts."""
    return build_group_leaders(player_season_trends_frame(spark, root))


def top_ranks_per_group(spark: SparkSession, root: str) -> DataFrame:
    """Player-seasons ranked three or better by gated average and by sum, ties kept."""
    return build_top_ranks(player_season_stats_frame(spark, root))


def season_category_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Leader or tied leaders of each season's ten-start board, per category."""
    return build_category_leaders(player_season_stats_frame(spark, root))


def most_improved_players(spark: SparkSession, root: str) -> DataFrame:
    """Per season, the ten eligible players who gained most on their previous season."""
    return build_most_improved(player_season_trends_frame(spark, root))


def rank_eligibility_audit(spark: SparkSession, root: str) -> DataFrame:
    """Player-seasons under the start minimum: no average rank, but a sum rank."""
    return build_rank_eligibility_audit(player_season_stats_frame(spark, root))


def skipped_season_trends(spark: SparkSession, root: str) -> DataFrame:
    """Season-over-season changes that bridge seasons the player missed."""
    return build_skipped_season_trends(player_season_trends_frame(spark, root))


def season_stats_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the player-season table's laws, per law (zero on correct data)."""
    cleaned = cleaned_results(spark, root)
    return build_consistency_check(player_season_stats_frame(spark, root), cleaned)


# ----------------------------------------------------- the same results in DuckDB SQL

_STATS = f"WITH stats AS ({PLAYER_SEASON_STATS_SQL})"
_UNPIVOT = " UNION ALL ".join(
    f"SELECT season, '{c}' AS category, player_id, player, {{p}}_{c} AS {{v}}, "
    f"{{p}}_{c}_rank AS rank, tournaments_played FROM stats" for c in SG_CATEGORIES)

REPORT_PLAYER_TREND_SQL = f"""{_STATS}
SELECT player_id, season, player, tournaments_played, avg_sg_total,
       avg_sg_putt + avg_sg_arg AS short_game, avg_sg_app + avg_sg_ott AS long_game,
       sg_total_delta FROM stats
"""

REPORT_TOTAL_LEADERBOARD_SQL = f"""{_STATS}
{_UNPIVOT.format(p="sum_sg", v="sum_sg")}
"""

REPORT_AVERAGE_LEADERBOARD_SQL = f"""{_STATS}
SELECT * FROM ({_UNPIVOT.format(p="avg_sg", v="avg_sg")}) WHERE rank IS NOT NULL
"""

REPORT_COURSE_DIFFICULTY_SQL = f"""WITH courses AS ({COURSE_DIFFICULTY_SQL})
SELECT CAST(row_number() OVER (ORDER BY difficulty_rank ASC NULLS LAST,
         avg_strokes_vs_par_rank ASC NULLS LAST, course ASC NULLS LAST) AS INTEGER)
         AS display_order,
       course, difficulty_rank, avg_strokes_vs_par_rank, avg_sg_total, avg_strokes_vs_par
FROM courses
"""

SEASON_TOP3_BY_AVERAGE_SQL = f"""{_STATS}
SELECT season, place, player_id, player, avg_sg_total, tournaments_played FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY season
           ORDER BY avg_sg_total DESC NULLS LAST, player_id ASC NULLS LAST) AS INTEGER) AS place
  FROM stats) WHERE place <= 3
"""

GROUP_LEADERS_SQL = f"""{_STATS}
SELECT season, player_id, player, avg_sg_total, tournaments_played FROM (
  SELECT *, rank() OVER (PARTITION BY season ORDER BY avg_sg_total DESC NULLS LAST) AS r
  FROM stats) WHERE r = 1
"""

TOP_RANKS_PER_GROUP_SQL = f"""{_STATS}
SELECT 'avg' AS measure, season, player_id, player, avg_sg_total AS value,
       avg_sg_total_rank AS rank, tournaments_played FROM stats WHERE avg_sg_total_rank <= 3
UNION ALL
SELECT 'sum', season, player_id, player, sum_sg_total, sum_sg_total_rank, tournaments_played
FROM stats WHERE sum_sg_total_rank <= 3
"""

SEASON_CATEGORY_LEADERS_SQL = f"""{_STATS}
SELECT season, category, player_id, player, avg_sg, tournaments_played
FROM ({_UNPIVOT.format(p="avg_sg", v="avg_sg")}) WHERE rank = 1
"""

MOST_IMPROVED_PLAYERS_SQL = f"""{_STATS}
SELECT season, place, player_id, player, sg_total_delta, avg_sg_total, sg_total_prev_season
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY season
               ORDER BY sg_total_delta DESC, player_id ASC) AS INTEGER) AS place
      FROM stats WHERE tournaments_played >= 10 AND player_id IS NOT NULL
        AND sg_total_delta IS NOT NULL AND NOT isnan(sg_total_delta))
WHERE place <= 10
"""

RANK_ELIGIBILITY_AUDIT_SQL = f"""{_STATS}
SELECT season, player_id, player, tournaments_played, avg_sg_total_rank, sum_sg_total_rank
FROM stats WHERE tournaments_played < 10
"""

SKIPPED_SEASON_TRENDS_SQL = f"""{_STATS}
SELECT season, player_id, previous_season, season - previous_season AS gap, sg_total_delta
FROM (SELECT *, lag(season) OVER (PARTITION BY player_id ORDER BY season) AS previous_season
      FROM stats WHERE player_id IS NOT NULL)
WHERE previous_season < season - 1
"""

SEASON_STATS_CONSISTENCY_CHECK_SQL = f"""{_STATS},
cleaned AS ({CLEANED_RESULTS_SQL})
SELECT * FROM (
  SELECT 'finish_order' AS "check", count(*) FILTER (WHERE NOT coalesce(
           wins <= top_5_finishes AND top_5_finishes <= top_10_finishes
           AND top_10_finishes <= tournaments_played, false)) AS violations FROM stats
  UNION ALL SELECT 'cuts', count(*) FILTER (WHERE cuts_made > tournaments_played) FROM stats
  UNION ALL SELECT 'avg_rank_gate', count(*) FILTER (
      WHERE avg_sg_total_rank IS NOT NULL AND tournaments_played < 10) FROM stats
  UNION ALL SELECT 'sum_rank_missing', count(*) FILTER (WHERE sum_sg_total_rank IS NULL)
      FROM stats
  UNION ALL SELECT 'row_total', CASE WHEN (SELECT coalesce(sum(tournaments_played), 0)
      FROM stats) <> (SELECT count(*) FROM cleaned) THEN 1 ELSE 0 END::BIGINT)
"""
