"""Players' form before each event, and the strength of fields it implies.

Strokes gained compare a player with the rest of one field only. Form, the average over a
player's latest starts before an event, tells what a player brought to it, so the average
form of a field tells how strong the field was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairway.plans.golf import CLEANED_RESULTS_SQL, cleaned_results

FORM_STARTS = 10


def build_player_event_form(cleaned: DataFrame, starts: int = FORM_STARTS) -> DataFrame:
    """Per start with a date: the mean strokes gained of the player's ``starts`` latest starts
    with strokes gained on earlier dates, and how many there were.

    A player's starts of one day are one row while the form is computed, so they don't count
    for one another. Tracked days have the places 2, 4, ... and days without strokes gained the
    odd place behind the last tracked one; the days before any of them are then one range.
    """
    dated = cleaned.where("tournament_id is not null and player_id is not null and date is not null")
    days = dated.groupBy("player_id", "date").agg(
        F.sort_array(F.collect_list(F.struct("tournament_id", "season", "sg_total")), asc=False).alias("day"))
    tracked = F.filter("day", lambda x: x["sg_total"].isNotNull() & ~F.isnan(x["sg_total"]))
    values = F.slice(F.transform(tracked, lambda x: x["sg_total"]), 1, starts)
    days = days.withColumn("values", values)
    has_values = F.size("values") > 0
    in_order = Window.partitionBy("player_id").orderBy("date")
    days = days.withColumn(
        "place", 2 * F.count_if(has_values).over(in_order) + F.when(has_values, 0).otherwise(1))
    earlier = Window.partitionBy("player_id").orderBy("place").rangeBetween(-2 * starts, -1)
    latest_first = F.flatten(F.reverse(F.collect_list("values").over(earlier)))
    taken = F.slice(latest_first, 1, starts)
    total = F.aggregate("taken", F.lit(0.0), lambda a, x: a + x)
    return days.withColumn("taken", taken).select(
        "player_id", "date", F.inline("day"), F.size("taken").alias("form_starts"),
        F.when(F.size("taken") > 0, total / F.size("taken")).alias("form"),
    ).select("tournament_id", "player_id", "season", "date", "sg_total", "form_starts", "form")


def build_tournament_field_strength(form: DataFrame) -> DataFrame:
    """Per tournament, the mean form of its players; those without a form don't count."""
    return form.groupBy("tournament_id").agg(
        F.min("season").alias("season"), F.count(F.lit(1)).alias("field_size"),
        F.count("form").alias("rated_players"), F.avg("form").alias("field_strength"))


def player_event_form(spark: SparkSession, root: str) -> DataFrame:
    """Each player's form going into every event."""
    return build_player_event_form(cleaned_results(spark, root))


def tournament_field_strength(spark: SparkSession, root: str) -> DataFrame:
    """How strong each tournament's field was by the form of its players."""
    return build_tournament_field_strength(player_event_form(spark, root))


# ----------------------------------------------------- the same results in DuckDB SQL

PLAYER_EVENT_FORM_SQL = f"""
WITH r AS (SELECT tournament_id, player_id, season, date, sg_total FROM ({CLEANED_RESULTS_SQL})
           WHERE tournament_id IS NOT NULL AND player_id IS NOT NULL AND date IS NOT NULL),
earlier AS (
  SELECT r.tournament_id, r.player_id, p.sg_total,
         row_number() OVER (PARTITION BY r.tournament_id, r.player_id
                            ORDER BY p.date DESC, p.tournament_id DESC) AS place
  FROM r JOIN r p ON p.player_id = r.player_id AND p.date < r.date
  WHERE p.sg_total IS NOT NULL AND NOT isnan(p.sg_total)),
f AS (SELECT tournament_id, player_id, count(*) AS n, avg(sg_total) AS form FROM earlier
      WHERE place <= {FORM_STARTS} GROUP BY ALL)
SELECT r.*, CAST(coalesce(n, 0) AS INTEGER) AS form_starts, form
FROM r LEFT JOIN f USING (tournament_id, player_id)
"""

TOURNAMENT_FIELD_STRENGTH_SQL = f"""
SELECT tournament_id, min(season) AS season, count(*) AS field_size, count(form) AS rated_players,
       avg(form) AS field_strength
FROM ({PLAYER_EVENT_FORM_SQL}) GROUP BY tournament_id
"""
