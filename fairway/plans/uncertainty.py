"""How far chance could move the season leaderboards.

A player's average over ten or more starts is redrawn many times: each redraw takes as many
values as the player has, with replacement, from those values. The spread of the redrawn
averages shows what the average is worth, and the places that they would have reached show
how safe a place among the ten best is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.functions import is_number
from fairway.operators.joins import materialize
from fairway.plans.golf import cleaned_results
from fairway.schema import MIN_TOURNAMENTS_FOR_RANKING

#: Redraws of each player-season; a chance is then off by less than 0.01 nearly always.
REDRAWS = 4000
#: Share of the redraws beyond either end of the interval.
TAIL = 0.025
TOP = 10


def redrawn_means(season: int, player: int, values: np.ndarray) -> np.ndarray:
    """The averages of all redraws, in ascending values; the same ones in every run and task."""
    draws = np.random.default_rng([season % 2**32, player % 2**64])
    taken = draws.integers(0, len(values), size=(REDRAWS, len(values)))
    return np.sort(values)[taken].sum(axis=1) / len(values)


def _best_of_each_redraw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The ten greatest averages of every redraw and season among this task's players."""
    best: dict[int, np.ndarray] = {}
    for batch in batches:
        for season, player, values in zip(batch["season"], batch["player_id"], batch["gains"]):
            held = best.setdefault(season, np.full((REDRAWS, TOP), -np.inf))
            means = redrawn_means(season, player, values)
            least = held.argmin(axis=1)
            rows = np.arange(REDRAWS)
            held[rows, least] = np.maximum(held[rows, least], means)
    for season, held in best.items():
        yield pd.DataFrame({"season": season, "redraw": np.arange(REDRAWS), "best": list(held)})


def build_leaderboard_uncertainty(cleaned: DataFrame, min_tournaments: int = MIN_TOURNAMENTS_FOR_RANKING) -> DataFrame:
    """Per eligible player-season with strokes gained: the average, the interval that about 95 % of
    its redraws fall into, and the chance that it is among the season's ten best.

    Only the tenth best average of every redraw and season passes through the driver.
    """
    boards = materialize(
        cleaned.where("player_id is not null and season is not null").groupBy("season", "player_id").agg(
            F.count(F.lit(1)).alias("starts"), F.collect_list(F.when(is_number("sg_total"), F.col("sg_total"))).alias("gains"))
        .where((F.col("starts") >= min_tournaments) & (F.size("gains") > 0)).select("season", "player_id", "gains"))
    best = boards.mapInPandas(_best_of_each_redraw, "season int, redraw int, best array<double>")
    tenth = best.groupBy("season", "redraw").agg(F.get(F.sort_array(F.flatten(F.collect_list("best")), asc=False), TOP - 1).alias("tenth"))
    needed = {season: group.sort_values("redraw")["tenth"].to_numpy() for season, group in tenth.toPandas().groupby("season")}

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for season, player, values in zip(batch["season"], batch["player_id"], batch["gains"]):
                means = redrawn_means(season, player, values)
                top_ten = float((means >= needed[season]).mean())
                means.sort()
                cut = int(TAIL * REDRAWS)
                rows.append((season, player, len(values), np.sort(values).sum() / len(values), means[cut], means[-1 - cut], top_ten))
            yield pd.DataFrame(rows, columns=columns)

    columns = ["season", "player_id", "tracked_starts", "avg_sg_total", "avg_low", "avg_high", "top_ten_chance"]
    return boards.mapInPandas(judged, "season int, player_id long, tracked_starts long, avg_sg_total double, avg_low double,"
                                      " avg_high double, top_ten_chance double")


def leaderboard_uncertainty(spark: SparkSession, root: str) -> DataFrame:
    """How far chance could move each ten-start average on the season leaderboards."""
    return build_leaderboard_uncertainty(cleaned_results(spark, root))
