"""Current results of all sources and the season report over them."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fairway.plans import current
from fairway.plans.ingest import results_csv_ingest
from fairway.schema import raw_result_schema
from fairway.sources.tables import player_results, result_changes, result_lines
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("scale", ["odd", "sf0001"])
def test_matches_sql_and_publishes_the_same_again(spark, scale, request):
    root = request.getfixturevalue(scale)
    folder = tempfile.mkdtemp(prefix="current-")
    results_csv_ingest(spark, root).write.parquet(f"{folder}/delivered")
    sql = current.current_results_sql(f"read_parquet('{folder}/delivered/*.parquet')")
    tables = player_results(spark, root), result_lines(spark, root), result_changes(spark, root)
    published = []
    for _ in range(2):
        report = current.publish_current(*tables, f"{folder}/out")
        assert_same_rows(report, sql, root)
        assert report.where("starts <> raw_starts + delivered_starts + corrected_starts").isEmpty()
        names = sorted(n for n in os.listdir(f"{folder}/out") if not n.endswith(".crc"))
        assert names == ["course_difficulty.csv", "course_difficulty.parquet", "player_season_stats.csv", "player_season_stats.parquet"]
        published.append([open(f"{folder}/out/{n}").read() for n in names if n.endswith(".csv")])
    assert published[0] == published[1] and published[0][0].count("\n") > 1


def test_upserted_row(spark):
    names = [f.name for f in raw_result_schema()]

    def rows(*given):
        return spark.createDataFrame([[r.get(n) for n in names] for r in given], raw_result_schema())

    # Made-up results: one corrected, one deleted, one only in the correction feed.
    raw = rows(dict(tournament_id=1, player_id=1, player="Bo", course="West", purse=5.0, strokes=280, season=2020),
               dict(tournament_id=1, player_id=2, player="Cy", course="East", season=2020))
    delivered = rows(dict(tournament_id=2, player_id=1, player="Al", season=2021), dict(tournament_id=None, player_id=1, season=2021))
    feed = spark.createDataFrame(
        [(1, 1, 1, "upsert"), (2, 1, 2, "delete"), (3, 9, 9, "upsert")], "change_id long, tournament_id long, player_id long, op string")
    feed = feed.withColumn("emitted_at", F.lit("2021-01-01").cast("timestamp_ntz")).select(
        "*", *[F.lit(None).cast(raw.schema[c].dataType).alias(c) for c in current.MERGED_COLUMNS if c not in feed.columns])
    got = current.combine_results(raw, delivered, feed).collect()
    assert sorted((r.origin, r.tournament_id or 0, r.player_id, r.player, r.course, r.strokes, r.purse) for r in got) == [
        ("corrected", 1, 1, "Al", "East", None, None), ("corrected", 9, 9, None, None, None, None),
        ("delivered", 0, 1, None, None, None, None), ("delivered", 2, 1, "Al", None, None, None)]
