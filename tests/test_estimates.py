"""Model fits against brute-force least squares and SQL."""

import numpy as np
import pandas as pd
import pytest

from fairway.operators.estimation import ols_line, two_way_effects
from fairway.plans import estimates as est
from tests.conftest import assert_same_rows, duck


def brute_force_effects(frame: pd.DataFrame) -> dict:
    """Dense least squares on the full design matrix, centred per connected group."""
    players = sorted(frame["player_id"].unique())
    courses = sorted(frame["course"].unique())
    pi = {p: i for i, p in enumerate(players)}
    ci = {c: i for i, c in enumerate(courses)}
    a = np.zeros((len(frame), len(players) + len(courses)))
    for k, (p, c) in enumerate(zip(frame["player_id"], frame["course"])):
        a[k, pi[p]] = 1
        a[k, len(players) + ci[c]] = 1
    coef = np.linalg.lstsq(a, frame["y"].to_numpy(), rcond=None)[0]
    b = coef[len(players):]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for p, c in zip(frame["player_id"], frame["course"]):
        parent[find(("p", p))] = find(("c", c))
    rows = frame.groupby("course").size()
    groups = {}
    for c in courses:
        groups.setdefault(find(("c", c)), []).append(c)
    out = {}
    for members in groups.values():
        w = np.array([rows[c] for c in members], dtype=float)
        vals = np.array([b[ci[c]] for c in members])
        centred = vals - (w * vals).sum() / w.sum()
        out.update(dict(zip(members, centred)))
    return out


def test_two_way_effects_made_up_groups(spark):
    # Made-up rows for the test: two disconnected groups of players and courses, an
    # unbalanced design, and a course visited by a single player.
    rows = [(1, "A", 1.0), (1, "B", 3.0), (2, "A", 0.5), (2, "B", 2.0), (2, "B", 2.5),
            (3, "C", -1.0), (3, "C", 0.0), (4, "C", 1.0), (4, "D", 4.0), (5, "E", 2.0),
            (1, "A", 1.5), (6, "B", 1.0)]
    frame = pd.DataFrame(rows, columns=["player_id", "course", "y"])
    df = spark.createDataFrame(frame)
    got = {c: e for c, e, _ in two_way_effects(df, "player_id", "course", "y").collect()}
    want = brute_force_effects(frame)
    assert got.keys() == want.keys()
    for c in want:
        assert abs(got[c] - want[c]) < 1e-9


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_course_adjusted_scoring_matches_dense_fit(spark, scale, request):
    root = request.getfixturevalue(scale)
    frame = duck(root).sql(est.COURSE_ADJUSTED_ROWS_SQL).df()
    want = brute_force_effects(frame)
    got = {r.course: (r.course_effect, r.rows) for r in
           est.course_adjusted_scoring(spark, root).collect()}
    assert got.keys() == want.keys()
    counts = frame.groupby("course").size()
    for c, (effect, n) in got.items():
        assert abs(effect - want[c]) < 1e-4
        assert n == counts[c]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_sg_trend_regression(spark, scale, request):
    root = request.getfixturevalue(scale)
    assert_same_rows(est.sg_trend_regression(spark, root), est.SG_TREND_REGRESSION_SQL, root)


def test_regression_degenerate_inputs(spark):
    one = spark.createDataFrame([(1.0, 2.0)], "y double, x double")
    row = ols_line(one, "y", "x").first()
    assert (row.intercept, row.slope, row.n, row.r2) == (None, None, 1, None)
    flat = spark.createDataFrame([(1.0, 2.0), (3.0, 2.0)], "y double, x double")
    row = ols_line(flat, "y", "x").first()
    assert (row.intercept, row.slope, row.n) == (None, None, 2)


def test_iterative_fit_matches_dense_fit(spark):
    # Made-up rows for the test (same groups as above), solved both ways.
    rows = [(1, "A", 1.0), (1, "B", 3.0), (2, "A", 0.5), (2, "B", 2.0), (2, "B", 2.5),
            (3, "C", -1.0), (3, "C", 0.0), (4, "C", 1.0), (4, "D", 4.0), (5, "E", 2.0),
            (1, "A", 1.5), (6, "B", 1.0), (6, "D", 0.0)]
    frame = pd.DataFrame(rows, columns=["player_id", "course", "y"])
    df = spark.createDataFrame(frame)
    want = brute_force_effects(frame)
    got = {c: e for c, e, _ in two_way_effects(df, "player_id", "course", "y",
                                               max_levels=1).collect()}
    assert got.keys() == want.keys()
    for c in want:
        assert abs(got[c] - want[c]) < 1e-4


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_sg_category_correlation(spark, scale, request):
    root = request.getfixturevalue(scale)
    assert_same_rows(est.sg_category_correlation(spark, root),
                     est.SG_CATEGORY_CORRELATION_SQL, root)
