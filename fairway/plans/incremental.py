"""Refreshing the player-season table after new corrections, without a full rebuild.

A correction changes the rows of one (tournament, player) key, so only the player-seasons
holding that key's rows before or after the change need new aggregates. Those groups are
re-aggregated from the corrected results; every other group keeps its stored aggregates.
Ranks and previous-season values depend on whole seasons and players, so the window
columns are recomputed, but over the aggregated table, which is far smaller than the
results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.functions import finish_position
from fairway.operators.changes import distinct_changes, latest_per_key
from fairway.operators.joins import join_side_table, null_safe_keys
from fairway.plans.changes import LATEST_ORDER
from fairway.plans.golf import (
    PLAYER_SEASON_COLUMNS,
    add_player_season_windows,
    aggregate_player_seasons,
    build_player_season_stats,
    clean,
    player_season_stats_frame,
)
from fairway.schema import (
    FIRST_SEASON_EXCLUDED,
    MIN_TOURNAMENTS_FOR_RANKING,
    RESULT_KEY,
)
from fairway.sources.tables import player_results, result_changes

# Values a correction carries; every other column of a result row is descriptive.
CORRECTED_COLUMNS = ["season", "finish", "made_cut", "strokes", "hole_par", "sg_putt",
                     "sg_arg", "sg_app", "sg_ott", "sg_t2g", "sg_total"]
GROUP = ["season", "player_id"]


def merge_corrections(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Full-width results with each corrected key replaced by its latest change.

    Keys without a change keep all their rows; a deleted key loses them; an upserted key
    has one row whose corrected values come from the change and whose descriptive
    columns (names, course, ...) come from the key's existing row (the smallest, when
    a key had several), or are NULL for a new key.
    """
    latest = latest_per_key(distinct_changes(feed), RESULT_KEY, LATEST_ORDER)
    changed = latest.select(*RESULT_KEY)
    kept = join_side_table(raw, changed, RESULT_KEY, "left_anti").select(*raw.columns)
    descriptive = [c for c in raw.columns if c not in RESULT_KEY + CORRECTED_COLUMNS]
    known = join_side_table(raw, changed, RESULT_KEY, "left_semi").groupBy(*RESULT_KEY).agg(
        F.min(F.struct(*descriptive)).alias("_d"))
    upserts = latest.where(F.col("op") == "upsert").join(known, RESULT_KEY, "left").select(
        *[F.col(f"_d.{c}").alias(c) if c in descriptive else F.col(c) for c in raw.columns])
    return kept.unionByName(upserts)


def touched_groups(merged_before: DataFrame, merged_after: DataFrame,
                   touched_keys: DataFrame) -> DataFrame:
    """Player-seasons holding a row of a touched key before or after the corrections."""
    keys = touched_keys.select(*RESULT_KEY).distinct()
    before = join_side_table(merged_before, keys, RESULT_KEY, "left_semi").select(*GROUP)
    after = join_side_table(merged_after, keys, RESULT_KEY, "left_semi").select(*GROUP)
    return before.unionByName(after).distinct()


def refresh_player_season_stats(stored: DataFrame, merged_after: DataFrame,
                                groups: DataFrame,
                                after_season: int = FIRST_SEASON_EXCLUDED,
                                min_tournaments: int = MIN_TOURNAMENTS_FOR_RANKING) -> DataFrame:
    """New player-season table: ``groups`` re-aggregated from ``merged_after``, all other
    groups taken from ``stored``, window columns recomputed over the result."""
    g = groups.select(*(F.col(c).alias(f"_side_{c}") for c in GROUP))
    rows = join_side_table(merged_after, g, null_safe_keys(merged_after, GROUP), "left_semi")
    # The repeated-key rule is global per key: count the keys of these rows over all of
    # the corrected results, not only inside the touched groups.
    keys = rows.where(F.col("tournament_id").isNotNull() & F.col("player_id").isNotNull()
                      ).select(*RESULT_KEY).distinct()
    key_rows = join_side_table(merged_after, keys, RESULT_KEY, "left_semi").groupBy(
        *RESULT_KEY).count().where("count > 1").select(*RESULT_KEY)
    unique = join_side_table(rows, key_rows, RESULT_KEY, "left_anti")
    cleaned = (unique.withColumn("finish_position", finish_position("finish"))
               .where(F.col("season") > after_season))
    fresh = aggregate_player_seasons(cleaned)
    old = stored.select(*fresh.columns)
    untouched = join_side_table(old, g, null_safe_keys(old, GROUP), "left_anti")
    return add_player_season_windows(untouched.unionByName(fresh), min_tournaments).select(
        *PLAYER_SEASON_COLUMNS)


def build_correction_rank_impact(before: DataFrame, after: DataFrame) -> DataFrame:
    """Player-seasons whose ten-start average rank differs between two player-season tables.

    A row missing on one side has no rank there. Overtaken players count too.
    """
    def side(stats: DataFrame, name: str) -> DataFrame:
        return stats.where(F.col("player_id").isNotNull()).select(*GROUP, F.struct(
            "player", "avg_sg_total_rank", "avg_sg_total", "tournaments_played").alias(name))

    both = side(before, "before").join(side(after, "after"), GROUP, "full")
    moved = ~F.col("before.avg_sg_total_rank").eqNullSafe(F.col("after.avg_sg_total_rank"))
    return both.where(moved).select(
        *GROUP, F.coalesce("before.player", "after.player").alias("player"),
        *[F.col(f"{s}.avg_sg_total_rank").alias(f"rank_{s}") for s in ("before", "after")],
        *[F.col(f"{s}.avg_sg_total").alias(f"avg_{s}") for s in ("before", "after")],
        *[F.coalesce(f"{s}.tournaments_played", F.lit(0)).alias(f"starts_{s}")
          for s in ("before", "after")])


def correction_rank_impact(spark: SparkSession, root: str) -> DataFrame:
    """Players whose place on a season's average board the corrections change."""
    return build_correction_rank_impact(player_season_stats_frame(spark, root),
                                        incremental_season_stats_refresh(spark, root))


def incremental_season_stats_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Corrections received on the last day of the feed are the new arrivals.

    The table as it stood before them is built from the results with the earlier
    corrections applied (in production it is the published table); the refresh then
    re-aggregates only the player-seasons the new corrections touch.
    """
    raw = player_results(spark, root)
    feed = result_changes(spark, root)
    last = feed.agg(F.max("received_at")).first()[0]
    if last is None:  # nothing has ever arrived
        return build_player_season_stats(clean(raw))
    cutoff = last - dt.timedelta(days=1)
    earlier = feed.where(F.col("received_at") <= F.lit(cutoff))
    arrived = feed.where(F.col("received_at") > F.lit(cutoff))
    merged_before = merge_corrections(raw, earlier)
    merged_after = merge_corrections(raw, feed)
    stored = aggregate_player_seasons(clean(merged_before))
    groups = touched_groups(merged_before, merged_after, arrived)
    return refresh_player_season_stats(stored, merged_after, groups)
