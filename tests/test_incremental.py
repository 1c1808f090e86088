"""An incremental refresh equals a full rebuild over the corrected results."""

import os

import pytest
from pyspark.sql import functions as F

from fairway.plans import incremental as inc
from fairway.plans.golf import build_player_season_stats, clean


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_refresh_equals_rebuild(spark, scale, request):
    root = request.getfixturevalue(scale)
    raw = spark.read.parquet(os.path.join(root, "player_results.parquet"))
    feed = spark.read.parquet(os.path.join(root, "result_changes.parquet"))
    cutoff = feed.approxQuantile("change_id", [0.7], 0.0)[0]
    earlier = feed.where(F.col("change_id") <= cutoff)
    arrived = feed.where(F.col("change_id") > cutoff)
    before = inc.merge_corrections(raw, earlier)
    after = inc.merge_corrections(raw, feed)
    stored = build_player_season_stats(clean(before))
    groups = inc.touched_groups(before, after, arrived)
    refreshed = inc.refresh_player_season_stats(stored, after, groups)
    assert _rows(refreshed) == _rows(build_player_season_stats(clean(after)))


def test_job_equals_rebuild(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "player_results.parquet"))
    feed = spark.read.parquet(os.path.join(sf001, "result_changes.parquet"))
    full = build_player_season_stats(clean(inc.merge_corrections(raw, feed)))
    assert _rows(inc.incremental_season_stats_refresh(spark, sf001)) == _rows(full)


def test_merge_keeps_names_for_upserted_keys(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "player_results.parquet"))
    feed = spark.read.parquet(os.path.join(sf001, "result_changes.parquet"))
    merged = inc.merge_corrections(raw, feed)
    assert merged.columns == raw.columns
    keys = ["tournament_id", "player_id"]
    latest = inc.latest_per_key(feed.dropDuplicates(["change_id"]), keys,
                                ["emitted_at", "change_id"])
    upserted = latest.where("op = 'upsert'").select(*keys)
    existing = raw.join(upserted, keys, "left_semi")
    rows = merged.join(upserted, keys, "left_semi")
    assert rows.count() == upserted.count()
    named = rows.join(existing.where("player IS NOT NULL").select(*keys).distinct(), keys,
                      "left_semi")
    assert named.where(F.col("player").isNull()).count() == 0
