"""Seasons as they went: who led after every event date, and players over any span of seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairway.functions import is_number
from fairway.plans.golf import CLEANED_RESULTS_SQL, cleaned_results
from fairway.session import source_dir
from fairway.sources.publish import write_parquet

#: Base-2 logarithm of a sketch's size; its counts are off by about 0.8 %.
SKETCH_BITS = 14


def build_season_lead_history(cleaned: DataFrame) -> DataFrame:
    """The leader, or tied leaders, of each season's cumulative strokes gained after each date.

    A player's total holds until the next date on which they play, so it is laid out over the
    season's dates in between; a season has a few dozen of them.
    """
    starts = cleaned.where("player_id is not null and date is not null").where(is_number("sg_total"))
    days = starts.groupBy("season", "player_id", "date").agg(F.sum("sg_total").alias("gain"))
    in_order = Window.partitionBy("season", "player_id").orderBy("date")
    totals = days.select("season", "player_id", F.sum("gain").over(in_order).alias("sum_sg_total"),
                         F.col("date").alias("since"), F.lead("date").over(in_order).alias("until"))
    dates = days.groupBy("season").agg(F.sort_array(F.collect_set("date")).alias("dates"))
    held = F.filter("dates", lambda d: (d >= F.col("since")) & (F.col("until").isNull() | (d < F.col("until"))))
    standing = totals.join(dates, "season").select("season", "player_id", "sum_sg_total", F.explode(held).alias("date"))
    best = standing.groupBy("season", "date").agg(F.max("sum_sg_total").alias("sum_sg_total"))
    return standing.join(best, ["season", "date", "sum_sg_total"]).select("season", "date", "player_id", "sum_sg_total")


def season_lead_history(spark: SparkSession, root: str) -> DataFrame:
    """Who led each season's cumulative strokes-gained board after every event date."""
    return build_season_lead_history(cleaned_results(spark, root))


def player_sketches(cleaned: DataFrame) -> DataFrame:
    """Per course and season, a sketch of its players that can be merged with others."""
    return cleaned.groupBy("course", "season").agg(F.hll_sketch_agg("player_id", SKETCH_BITS).alias("players"))


def players_between(sketches: DataFrame, first_season: int, last_season: int) -> DataFrame:
    """Different players per course over a span of seasons, from the sketches alone."""
    return sketches.where(F.col("season").between(first_season, last_season)).groupBy("course").agg(
        F.hll_sketch_estimate(F.hll_union_agg("players")).alias("players"))


def players_over_any_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Different players per course for every span of seasons, about 0.8 % off.

    The sketches are stored, so that a span is answered without reading a result again.
    """
    path = source_dir(spark, root, "player_sketches")
    write_parquet(player_sketches(cleaned_results(spark, root)), path)
    sketches = spark.read.parquet(path)
    seasons = sketches.agg(F.array_sort(F.collect_set("season")).alias("seasons"))
    spans = seasons.select(F.explode("seasons").alias("first_season"), "seasons").select(
        "first_season", F.explode("seasons").alias("last_season")).where("first_season <= last_season")
    return sketches.join(F.broadcast(spans), F.col("season").between(F.col("first_season"), F.col("last_season"))).groupBy(
        "course", "first_season", "last_season").agg(F.hll_sketch_estimate(F.hll_union_agg("players")).alias("players"))


SEASON_LEAD_HISTORY_SQL = f"""
WITH r AS (SELECT season, date, player_id, sg_total FROM ({CLEANED_RESULTS_SQL})
           WHERE player_id IS NOT NULL AND date IS NOT NULL AND sg_total IS NOT NULL AND NOT isnan(sg_total)),
d AS (SELECT DISTINCT season, date FROM r),
t AS (SELECT d.season, d.date, r.player_id, sum(r.sg_total) AS sum_sg_total
      FROM d JOIN r ON r.season = d.season AND r.date <= d.date GROUP BY ALL)
SELECT * FROM t QUALIFY rank() OVER (PARTITION BY season, date ORDER BY sum_sg_total DESC) = 1
"""

PLAYERS_PER_COURSE_SQL = f"""
SELECT course, count(DISTINCT player_id) AS players FROM ({CLEANED_RESULTS_SQL})
WHERE season BETWEEN $first AND $last GROUP BY course
"""
