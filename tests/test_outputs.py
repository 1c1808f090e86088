"""What jobs leave in their output folders, and streams and audits on small made-up tables."""

import os
import shutil

from fairway.plans import golf, quality
from fairway.plans.ingest import publish_from_lines
from fairway.sources.tables import result_lines
from fairway.streaming import jobs
from fairway.streaming.common import read_upserted, stream_table, upsert_sink
from tests.conftest import assert_same_rows


def test_only_published_tables_stay(spark, sf0001, tmp_path):
    publish_from_lines(result_lines(spark, sf0001), str(tmp_path))
    left = sorted(n for n in os.listdir(tmp_path) if not n.endswith(".crc"))
    assert left == ["course_difficulty.csv", "course_difficulty.parquet",
                    "player_season_stats.csv", "player_season_stats.parquet"]


def test_two_sources_keep_their_own_tables(spark, sf0001, sf001):
    first = golf.course_difficulty(spark, sf0001)
    rows = first.count()
    golf.course_difficulty(spark, sf001)
    assert len(first.collect()) == rows


def test_stopped_batch_spoils_no_earlier_rows(spark, tmp_path):
    table = str(tmp_path / "t")
    write = upsert_sink(table)

    def stored():
        return {tuple(r) for r in read_upserted(spark, table, ["k"]).collect()}

    write(spark.createDataFrame([], "k long, v long"), 0)
    assert stored() == set()
    write(spark.createDataFrame([(1, 1), (2, 2), (None, 3)], "k long, v long"), 1)
    update = spark.createDataFrame([(1, None), (4, 4)], "k long, v long")
    write(update, 2)
    # A batch that stopped between emptying its folder and filling it, then came again.
    shutil.rmtree(f"{table}/batch=2")
    assert stored() == {(1, 1), (2, 2), (None, 3)}
    for _ in range(2):
        write(update, 2)
        assert stored() == {(1, None), (2, 2), (None, 3), (4, 4)}


def test_repeated_key_alerts_without_repeated_keys(spark, tmp_path):
    keys = spark.range(6).selectExpr("id AS tournament_id", "id AS player_id")
    keys.repartition(3).write.parquet(str(tmp_path / "results"))
    table, checkpoint = str(tmp_path / "t"), str(tmp_path / "checkpoint")
    for _ in range(2):
        stream = stream_table(spark, str(tmp_path / "results"), "*.parquet", max_files_per_trigger=1)
        jobs.run_duplicate_key_alerts(stream, table, checkpoint)
        assert read_upserted(spark, table, ["tournament_id", "player_id"]).collect() == []
    keys.limit(1).write.mode("append").parquet(str(tmp_path / "results"))
    stream = stream_table(spark, str(tmp_path / "results"), "*.parquet", max_files_per_trigger=1)
    jobs.run_duplicate_key_alerts(stream, table, checkpoint)
    assert [r.row_count for r in read_upserted(spark, table, ["tournament_id", "player_id"]).collect()] == [2]


def test_first_event_at_uncovered_courses(spark, sf001):
    got = quality.uncovered_course_first_event(spark, sf001)
    assert got.count() == quality.uncovered_groups(spark, sf001).count()
    assert_same_rows(got, quality.UNCOVERED_COURSE_FIRST_EVENT_SQL, sf001)
