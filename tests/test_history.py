"""The result history: equal to SQL, right periods for late corrections, and cheap later runs."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from fairway.plans import history
from fairway.sources import runs
from fairway.sources.tables import player_results, result_changes
from tests.conftest import assert_same_rows

RESULTS = ("tournament_id long, player_id long, season int, finish string, made_cut int, strokes int, hole_par int,"
           "sg_putt double, sg_arg double, sg_app double, sg_ott double, sg_t2g double, sg_total double")
CHANGES = RESULTS + ", change_id long, op string, source string, emitted_at timestamp_ntz, received_at timestamp_ntz"


def result(event, player, strokes=280):
    return (event, player, 2020, "T5", 1, strokes, 288, *[0.5] * 6)


def change(event, player, number, day, op="upsert", strokes=281):
    when = dt.datetime(2020, 1, day)
    return (*result(event, player, strokes), number, op, "manual", when, when)


@pytest.fixture
def refresh(spark):
    path = tempfile.mkdtemp(prefix="history-")

    def run(results, changes):
        out = history.refresh_history(spark.createDataFrame(results, RESULTS), spark.createDataFrame(changes, CHANGES), path)
        return {(r.tournament_id, r.version): (r.op, r.strokes, r.valid_from and r.valid_from.day,
                                               r.valid_to and r.valid_to.day, r.is_current) for r in out.collect()}
    run.path = path
    return run


def stored(spark, path):
    """Keys that each run wrote."""
    rows = spark.read.parquet(path).select("run", "tournament_id").distinct().collect()
    return {n: {r.tournament_id for r in rows if r.run == n} for n in {r.run for r in rows}}


@pytest.mark.parametrize("scale", ["odd", "sf001"])
def test_matches_sql_in_one_run_and_in_three(spark, scale, request):
    root = request.getfixturevalue(scale)
    results, feed = player_results(spark, root), result_changes(spark, root)
    path = tempfile.mkdtemp(prefix="history-")
    history.refresh_history(results.where("tournament_id % 2 = 0"), feed.where("change_id % 3 = 0"), path)
    history.refresh_history(results, feed.where("change_id % 3 = 1"), path)
    assert_same_rows(history.refresh_history(results, feed, path), history.RESULT_VERSION_HISTORY_SQL, root)
    assert_same_rows(history.result_version_history(spark, root), history.RESULT_VERSION_HISTORY_SQL, root)


def test_late_correction_gets_its_place(spark, refresh):
    first = refresh([result(1, 1), result(2, 1)], [change(1, 1, 10, 5), change(3, 1, 11, 6, "delete")])
    assert first == {(1, 0): ("original", 280, None, 5, False), (1, 1): ("upsert", 281, 5, None, True),
                     (2, 0): ("original", 280, None, None, True), (3, 1): ("delete", 281, 6, None, True)}
    late = refresh([result(1, 1), result(2, 1)], [change(1, 1, 12, 3, strokes=290), change(1, 1, 10, 5)])
    assert late == first | {(1, 0): ("original", 280, None, 3, False), (1, 1): ("upsert", 290, 3, 5, False),
                            (1, 2): ("upsert", 281, 5, None, True)}
    assert stored(spark, refresh.path) == {0: {1, 2, 3}, 1: {1}}
    assert refresh([result(1, 1), result(2, 1)], [change(1, 1, 12, 3, strokes=290)]) == late
    assert set(stored(spark, refresh.path)) == {0, 1}


def test_changed_and_vanished_originals(refresh):
    refresh([result(1, 1), result(2, 1), result(3, 1)], [])
    got = refresh([result(1, 1, 270), result(2, 1), result(2, 1)], [])
    assert got == {(1, 0): ("original", 270, None, None, True)}


def test_whole_runs(spark, refresh, monkeypatch):
    monkeypatch.setattr(runs, "WHOLE_RUNS", 2)
    results = [result(1, 1), result(2, 1)]
    for day in range(1, 5):
        got = refresh(results, [change(1, 1, day, day)])
    assert stored(spark, refresh.path) == {0: {1, 2}, 1: {1}, 2: {1, 2}, 3: {1}}
    assert len(got) == 6 and got[1, 4] == ("upsert", 281, 4, None, True)


def test_results_as_of(spark):
    rows = [(1, 1, 0, "original", None, 3), (1, 1, 1, "upsert", 3, 5), (1, 1, 2, "delete", 5, None)]
    frame = spark.createDataFrame([(*r[:4], r[4] and dt.datetime(2020, 1, r[4]), r[5] and dt.datetime(2020, 1, r[5])) for r in rows],
                                  "tournament_id long, player_id long, version int, op string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    frame = frame.select("*", *[F.col("version").alias(v) for v in history.VALUES])
    got = {day: [r.strokes for r in history.results_as_of(frame, f"2020-01-{day}").collect()] for day in ("01", "03", "04", "05")}
    assert got == {"01": [0], "03": [1], "04": [1], "05": []}
