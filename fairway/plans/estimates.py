"""Models over the summaries: season-to-season carry-over of strokes gained, and course
difficulty adjusted for the strength of each course's field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.functions import is_number
from fairway.operators.estimation import ols_line, two_way_effects
from fairway.plans.golf import (
    CLEANED_RESULTS_SQL,
    PLAYER_SEASON_STATS_SQL,
    cleaned_results,
    player_season_trends_frame,
)
from fairway.schema import MIN_TOURNAMENTS_FOR_RANKING


def build_sg_trend_regression(stats: DataFrame,
                              min_tournaments: int = MIN_TOURNAMENTS_FOR_RANKING) -> DataFrame:
    """How much of last observed season's average strokes gained carries over:
    ``avg_sg_total ~ intercept + slope * sg_total_prev_season`` over eligible seasons."""
    rows = stats.where((F.col("tournaments_played") >= min_tournaments)
                       & F.col("player_id").isNotNull()
                       & is_number("avg_sg_total") & is_number("sg_total_prev_season"))
    return ols_line(rows, "avg_sg_total", "sg_total_prev_season")


def build_course_adjusted_scoring(cleaned: DataFrame) -> DataFrame:
    """Course effects on strokes over par per round, net of player strength.

    Fits ``y = a[player] + b[course]`` by least squares, where ``y`` is strokes over par
    divided by rounds played; ``course_effect`` is ``b`` with a row-weighted mean of zero
    within each connected group of players and courses. Higher means harder.
    """
    rows = cleaned.where(F.col("player_id").isNotNull() & F.col("course").isNotNull()
                         & F.col("strokes").isNotNull() & F.col("hole_par").isNotNull()
                         & (F.col("n_rounds") > 0))
    y = (F.col("strokes") - F.col("hole_par")) / F.col("n_rounds")
    effects = two_way_effects(rows.withColumn("y", y), "player_id", "course", "y")
    return effects.select("course", F.col("effect").alias("course_effect"), "rows")


def sg_trend_regression(spark: SparkSession, root: str) -> DataFrame:
    """How much of a season's average strokes gained carries into the next observed one."""
    return build_sg_trend_regression(player_season_trends_frame(spark, root))


def course_adjusted_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Course difficulty net of field strength, from additive player and course effects."""
    return build_course_adjusted_scoring(cleaned_results(spark, root))


# ----------------------------------------------------- the same results in DuckDB SQL

SG_TREND_REGRESSION_SQL = f"""
WITH stats AS ({PLAYER_SEASON_STATS_SQL}),
t AS (SELECT avg_sg_total AS y, sg_total_prev_season AS x FROM stats
      WHERE tournaments_played >= 10 AND player_id IS NOT NULL
        AND avg_sg_total IS NOT NULL AND NOT isnan(avg_sg_total)
        AND sg_total_prev_season IS NOT NULL AND NOT isnan(sg_total_prev_season))
SELECT CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM t
"""

COURSE_ADJUSTED_ROWS_SQL = f"""
WITH cleaned AS ({CLEANED_RESULTS_SQL})
SELECT player_id, course, (strokes - hole_par)::DOUBLE / n_rounds AS y FROM cleaned
WHERE player_id IS NOT NULL AND course IS NOT NULL AND strokes IS NOT NULL
  AND hole_par IS NOT NULL AND n_rounds > 0
"""


def build_sg_category_correlation(stats: DataFrame,
                                  min_tournaments: int = MIN_TOURNAMENTS_FOR_RANKING
                                  ) -> DataFrame:
    """Per season and category, the correlation of a player's average strokes gained in
    the category with the player's average total, over ten-start player-seasons: which skills
    separate the best players. One aggregation pass; NULL with fewer than two rows."""
    parts = ["putt", "arg", "app", "ott", "t2g"]
    rows = stats.where((F.col("tournaments_played") >= min_tournaments)
                       & F.col("player_id").isNotNull() & is_number("avg_sg_total"))
    aggs = []
    for c in parts:
        ok = is_number(f"avg_sg_{c}")
        x = F.when(ok, F.col(f"avg_sg_{c}"))
        y = F.when(ok, F.col("avg_sg_total"))
        aggs += [F.corr(x, y).alias(f"r_{c}"), F.count(x).alias(f"n_{c}")]
    wide = rows.groupBy("season").agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("category"), F.col(f"r_{c}").alias("correlation"),
                               F.col(f"n_{c}").alias("player_seasons")) for c in parts])
    return wide.select("season", F.inline(pairs))


def sg_category_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per season and category, how closely the category tracks total strokes gained."""
    return build_sg_category_correlation(player_season_trends_frame(spark, root))


SG_CATEGORY_CORRELATION_SQL = f"""
WITH stats AS ({PLAYER_SEASON_STATS_SQL}),
e AS (SELECT * FROM stats WHERE tournaments_played >= 10 AND player_id IS NOT NULL
        AND avg_sg_total IS NOT NULL AND NOT isnan(avg_sg_total))
""" + " UNION ALL ".join(
    f"""SELECT season, '{c}' AS category,
       corr(CASE WHEN NOT isnan(avg_sg_{c}) THEN avg_sg_{c} END,
            CASE WHEN avg_sg_{c} IS NOT NULL AND NOT isnan(avg_sg_{c}) THEN avg_sg_total END)
         AS correlation,
       count(CASE WHEN NOT isnan(avg_sg_{c}) THEN avg_sg_{c} END) AS player_seasons
FROM e GROUP BY season""" for c in ["putt", "arg", "app", "ott", "t2g"])
