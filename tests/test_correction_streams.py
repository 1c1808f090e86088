"""Correction alerts: equal to SQL in any order and split of the feed, also after a restart."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from fairway.sources.tables import result_changes
from fairway.streaming import corrections
from fairway.streaming.common import stream_table
from tests.conftest import assert_same_rows

SCHEMA = ("change_id long, tournament_id long, player_id long, op string, source string, emitted_at timestamp_ntz,"
          " received_at timestamp_ntz, season int, finish string, made_cut int, strokes int, hole_par int, sg_putt double,"
          " sg_arg double, sg_app double, sg_ott double, sg_t2g double, sg_total double")


def deliver(rows, folder):
    rows.write.mode("append").parquet(folder)


def conflicts(spark, feed, work, **options):
    both = [stream_table(spark, feed, "*.parquet", 1) for _ in range(2)]
    corrections.run_conflicting_corrections(*both, f"{work}/conflicts", f"{work}/conflict-state", **options)
    return spark.read.parquet(f"{work}/conflicts")


def deletes(spark, feed, work):
    corrections.run_unreplaced_deletes(stream_table(spark, feed, "*.parquet", 1), f"{work}/deletes", f"{work}/delete-state")
    return corrections.due_alerts(spark, f"{work}/deletes")


@pytest.mark.parametrize("scale", ["odd", "sf0001"])
def test_any_order_and_a_restart(spark, scale, request):
    root = request.getfixturevalue(scale)
    feed, work = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="alerts-")
    changes = result_changes(spark, root)
    deliver(changes.where("change_id % 3 = 0").repartition(2), feed)
    conflicts(spark, feed, work), deletes(spark, feed, work)
    deliver(changes.where("change_id % 3 <> 0").orderBy(F.rand(1)).coalesce(1), feed)
    for _ in range(2):
        assert_same_rows(conflicts(spark, feed, work), corrections.STREAM_CONFLICTING_CORRECTIONS_SQL, root)
        assert_same_rows(deletes(spark, feed, work), corrections.STREAM_UNREPLACED_DELETES_SQL, root)


def made_up(spark, *rows):
    """Corrections of one result as (id, op, source, day made, day arrived, strokes)."""
    day = dt.datetime(2021, 1, 1)
    return spark.createDataFrame([(i, 1, 1, op, source, day + dt.timedelta(made), day + dt.timedelta(came), 2021, None, 1, strokes,
                                   *[None] * 7) for i, op, source, made, came, strokes in rows], SCHEMA)


def test_conflicts(spark):
    feed, work = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="alerts-")
    deliver(made_up(spark, (1, "upsert", "a", 0, 0, 70), (2, "upsert", "b", 0, 1, 71), (3, "upsert", "b", 0, 0.5, 70),
                    (4, "delete", "c", 0, 1.6, None), (5, "upsert", "a", 0, 1, 99), (6, "delete", "d", 0, 1.7, 5)), feed)
    got = {tuple(r)[:2] for r in conflicts(spark, feed, work).collect()}
    assert got == {(1, 2), (2, 5), (3, 5), (2, 4), (5, 4), (2, 6), (5, 6)}


def test_state_goes_with_a_stated_lateness(spark):
    feed, work = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="alerts-")
    for rows in ([(1, "upsert", "a", 0, 0, 70)], [(2, "upsert", "b", 0, 0.5, 71)], [(3, "upsert", "a", 0, 30, 1)],
                 [(4, "upsert", "a", 0, 30.1, 1)], [(5, "upsert", "b", 0, 0.6, 75)]):
        deliver(made_up(spark, *rows).coalesce(1), feed)
        got = {tuple(r)[:2] for r in conflicts(spark, feed, work, lateness="1 day").collect()}
    assert got == {(1, 2)}


def test_deletes_restored_in_time_too_late_and_pending(spark):
    feed, work = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="alerts-")
    deliver(made_up(spark, (1, "delete", "a", 0, 0, None), (2, "delete", "b", 3, 3, None)), feed)
    assert deletes(spark, feed, work).collect() == []
    deliver(made_up(spark, (3, "upsert", "a", 2, 8, 70)), feed)
    assert [(r.change_id, r.alert_at.day) for r in deletes(spark, feed, work).collect()] == [(1, 8)]
    # It arrives late, but was received in time; the second delete is newer than it.
    deliver(made_up(spark, (4, "upsert", "a", 1, 6, 70), (5, "upsert", "a", 0, 10, 70)), feed)
    assert [(r.change_id, r.alert_at.day) for r in deletes(spark, feed, work).collect()] == [(2, 11)]
