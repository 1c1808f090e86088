"""Rating players by whom they finished ahead of, tracked events or not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.operators.ratings import strengths_from_orders
from fairway.plans.golf import cleaned_results


def build_player_strength(cleaned: DataFrame) -> DataFrame:
    """Each player's strength over all events, higher is better, and the starts it rests on.

    Players who missed the cut share the place behind everyone else; starts without a place and
    without ``CUT`` say nothing and are left out.
    """
    ranked = cleaned.where("tournament_id is not null and player_id is not null"
                           " and (finish_position is not null or finish = 'CUT')")
    return strengths_from_orders(ranked, "tournament_id", "player_id", "finish_position").select(
        "player_id", "strength", F.col("rows").alias("starts"))


def player_strength_from_finishes(spark: SparkSession, root: str) -> DataFrame:
    """All players rated by their finishes, also where no strokes gained exist."""
    return build_player_strength(cleaned_results(spark, root))
