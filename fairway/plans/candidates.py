"""Proposing players for results that lack a player id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.operators.joins import materialize
from fairway.operators.changes import existing_keys
from fairway.operators.similarity import similar_texts
from fairway.schema import RESULT_KEY
from fairway.sources.tables import player_results

LEAST_SIMILARITY = 0.5


def build_missing_player_candidates(results: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Per result without a player id, every player with a similar name who has no result in that
    tournament; ``similarity`` is that of the most similar name the player ever had.

    Names are compared without outer spaces and in lower case.
    """
    named = results.where("player is not null").select(
        "tournament_id", "player_id", "player", F.lower(F.trim("player")).alias("text"))
    wanted = materialize(named.where("player_id is null and tournament_id is not null").distinct())
    known = materialize(named.where("player_id is not null").select("player_id", "text").distinct())
    pairs = similar_texts(wanted.select("text"), known.select("text"), least)
    candidates = materialize(
        wanted.select("tournament_id", "player", F.col("text").alias("left_text")).join(pairs, "left_text")
        .join(known.select("player_id", F.col("text").alias("right_text")), "right_text")
        .groupBy("tournament_id", "player", "player_id").agg(F.max("similarity").alias("similarity")))
    return candidates.join(existing_keys(results, candidates, RESULT_KEY), RESULT_KEY, "left_anti").select(
        "tournament_id", "player", F.col("player_id").alias("candidate_id"), "similarity")


def missing_player_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Players proposed for the results that no key rule can clean."""
    return build_missing_player_candidates(player_results(spark, root))
