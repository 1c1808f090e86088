"""Strengths from finishing orders against a dense gradient ascent."""

import random

import numpy as np
import pytest

from fairway.operators.ratings import strengths_from_orders
from fairway.plans.strength import build_player_strength

SCHEMA = "tournament_id long, player_id long, finish_position int, finish string"


def dense_fit(rows):
    """Newton's method on the whole objective, straight from its definition."""
    players = sorted({r[1] for r in rows})
    at = {p: i for i, p in enumerate(players)}
    log = np.zeros(len(players))
    for _ in range(100):
        gradient, curvature = -log, -np.eye(len(players))
        for event, player, place, _ in rows:
            if place is None:
                continue
            rivals = [at[r[1]] for r in rows if r[0] == event and (r[2] is None or r[2] >= place)]
            share = np.zeros(len(players))
            share[rivals] = np.exp(log[rivals]) / np.exp(log[rivals]).sum()
            gradient = gradient - share
            gradient[at[player]] += 1
            curvature = curvature - np.diag(share) + np.outer(share, share)
        step = np.linalg.solve(curvature, gradient)
        log = log - step * min(1, 1 / np.abs(step).max()) if np.abs(step).max() else log
        if np.abs(step).max() < 1e-10:
            return dict(zip(players, np.exp(log)))
    raise AssertionError("no dense solution")


def made_up_rows():
    rng = random.Random(2)
    rows = []
    for event in range(12):
        # Players from 20 on meet only each other.
        field = rng.sample(range(20) if event % 4 else range(20, 28), 7)
        for place, player in enumerate(sorted(field, key=lambda p: p + rng.gauss(0, 6))):
            rows.append((event, player, place // 2 * 2 + 1, "x") if place < 4 else (event, player, None, "CUT"))
    return rows + [(50, 1, None, "CUT"), (50, 99, None, "CUT")]


def test_equals_dense_fit(spark):
    rows = made_up_rows()
    frame = spark.createDataFrame(rows + [(1, 77, None, "WD"), (None, 3, 1, "1"), (3, None, 1, "1")], SCHEMA)
    got = {r.player_id: (r.strength, r.starts) for r in build_player_strength(frame).collect()}
    want = dense_fit(rows)
    assert {p: s for p, (s, _) in got.items()} == pytest.approx(want, rel=0.01)
    assert {p: n for p, (_, n) in got.items()} == {p: sum(r[1] == p for r in rows) for p in want}


def test_packs_of_contests_change_nothing(spark):
    frame = spark.createDataFrame(made_up_rows(), SCHEMA)
    got = strengths_from_orders(frame, "tournament_id", "player_id", "finish_position", pack_rows=20).collect()
    assert {r.player_id: r.strength for r in got} == pytest.approx(dense_fit(made_up_rows()), rel=0.01)


def test_more_contests_take_no_more_rounds(spark):
    """Copies of the contests among other players have the same strengths after as many rounds."""
    frame = spark.createDataFrame(made_up_rows(), SCHEMA)
    many = frame.crossJoin(spark.range(900)).selectExpr(
        "tournament_id + 1000 * id as tournament_id", "player_id + 1000 * id as player_id", "finish_position", "finish")
    for rows in (frame, many):
        got = strengths_from_orders(rows, "tournament_id", "player_id", "finish_position", max_rounds=7)
        assert got.count() == rows.select("player_id").distinct().count()


def test_says_when_it_has_not_converged(spark):
    with pytest.raises(RuntimeError, match="off by"):
        strengths_from_orders(spark.createDataFrame(made_up_rows(), SCHEMA), "tournament_id", "player_id", "finish_position", max_rounds=1)


def test_no_rows(spark):
    assert build_player_strength(spark.createDataFrame([], SCHEMA)).collect() == []
