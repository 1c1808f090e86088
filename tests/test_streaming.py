"""Streaming jobs equal their batch answers, in any batch split and across restarts."""

import datetime as dt
import os
import random

import pandas as pd
import pytest

from fairway.schema import RESULT_KEY
from fairway.streaming import jobs
from fairway.streaming.common import read_upserted, stream_table
from tests.conftest import assert_same_rows, duck

CASES = [
    (jobs.stream_latest_results, jobs.STREAM_LATEST_RESULTS_SQL),
    (jobs.stream_season_totals, jobs.STREAM_SEASON_TOTALS_SQL),
    (jobs.stream_duplicate_key_alerts, jobs.STREAM_DUPLICATE_KEY_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_batch(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def _split_into_files(table: pd.DataFrame, folder: str, parts: int, seed: int) -> list[str]:
    rows = list(range(len(table)))
    random.Random(seed).shuffle(rows)
    paths = []
    for i in range(parts):
        chunk = table.iloc[rows[i::parts]]
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        chunk.to_parquet(path, index=False)
        paths.append(path)
    return paths


def test_latest_results_survive_restart_in_any_order(spark, sf001, tmp_path):
    feed = pd.read_parquet(os.path.join(sf001, "result_changes.parquet"))
    staging, inbox = tmp_path / "staging", tmp_path / "inbox"
    staging.mkdir()
    inbox.mkdir()
    paths = _split_into_files(feed, str(staging), 4, seed=7)
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    for batch in (paths[:2], paths[2:]):
        for p in batch:
            os.rename(p, inbox / os.path.basename(p))
        stream = stream_table(spark, str(inbox), "*.parquet", max_files_per_trigger=1)
        jobs.run_latest_results(stream, table, checkpoint)
    got = read_upserted(spark, table, RESULT_KEY).select("tournament_id", "player_id",
                                                         *jobs.LATEST_COLUMNS)
    assert_same_rows(got, jobs.STREAM_LATEST_RESULTS_SQL, sf001)


def test_season_totals_restart_does_not_double_count(spark, sf001, tmp_path):
    results = pd.read_parquet(os.path.join(sf001, "player_results.parquet"))
    staging, inbox = tmp_path / "staging", tmp_path / "inbox"
    staging.mkdir()
    inbox.mkdir()
    paths = _split_into_files(results, str(staging), 3, seed=3)
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    for batch in (paths[:1], paths[1:], []):
        for p in batch:
            os.rename(p, inbox / os.path.basename(p))
        stream = stream_table(spark, str(inbox), "*.parquet", max_files_per_trigger=1)
        jobs.run_season_totals(stream, table, checkpoint)
    got = read_upserted(spark, table, ["season", "player_id"]).select(
        "season", "player_id", "rows", "sum_sg_total", "wins")
    assert_same_rows(got, jobs.STREAM_SEASON_TOTALS_SQL, sf001)


def test_hourly_counts_close_hours_and_drop_late_rows(spark, tmp_path):
    # Made-up corrections for the test: two batches; the second holds a redelivered
    # copy, a row for an already closed hour and rows for new hours.
    t0 = dt.datetime(2021, 5, 1, 10, 0)
    cols = ["change_id", "emitted_at"]
    first = pd.DataFrame([(1, t0), (2, t0 + dt.timedelta(minutes=30)),
                          (3, t0 + dt.timedelta(hours=1, minutes=5)),
                          (4, t0 + dt.timedelta(hours=5))], columns=cols)
    second = pd.DataFrame([(4, t0 + dt.timedelta(hours=5)), (5, t0 + dt.timedelta(minutes=10)),
                           (6, t0 + dt.timedelta(hours=9))], columns=cols)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    dropped = 0
    for i, frame in enumerate((first, second)):
        frame.to_parquet(inbox / f"part-{i}.parquet", index=False, coerce_timestamps="us")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        stream = stream_table(spark, str(inbox), "*.parquet", max_files_per_trigger=1)
        stream = stream.withColumn("emitted_at", stream["emitted_at"].cast("timestamp_ntz"))
        summary = jobs.run_hourly_change_counts(stream, out, checkpoint, lateness="1 hour")
        dropped += summary["dropped_late_rows"]
    assert dropped == 1
    got = {(r.hour_start, r.changes) for r in spark.read.parquet(out).collect()}
    assert got == {(t0, 2), (t0 + dt.timedelta(hours=1), 1), (t0 + dt.timedelta(hours=5), 1)}


def test_hourly_counts_job_runs(spark, sf0001):
    rows = jobs.stream_hourly_change_counts(spark, sf0001).collect()
    total = duck(sf0001).sql("SELECT count(DISTINCT change_id) FROM result_changes").fetchall()
    assert 0 < sum(r.changes for r in rows) <= total[0][0]


def test_duplicate_key_alerts_survive_restart(spark, odd, tmp_path):
    results = pd.read_parquet(os.path.join(odd, "player_results.parquet"))
    staging, inbox = tmp_path / "staging", tmp_path / "inbox"
    staging.mkdir()
    inbox.mkdir()
    paths = _split_into_files(results, str(staging), 3, seed=5)
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    for batch in (paths[:1], paths[1:]):
        for p in batch:
            os.rename(p, inbox / os.path.basename(p))
        stream = stream_table(spark, str(inbox), "*.parquet", max_files_per_trigger=1)
        jobs.run_duplicate_key_alerts(stream, table, checkpoint)
    got = read_upserted(spark, table, RESULT_KEY).select("tournament_id", "player_id", "row_count")
    assert_same_rows(got, jobs.STREAM_DUPLICATE_KEY_ALERTS_SQL, odd)
