"""Name candidates, leaderboard uncertainty and level changes against brute force."""

import itertools
import math
import random

import numpy as np
import pytest

from fairway.operators.similarity import similar_texts, texts_to_compare
from fairway.plans import candidates, levels, uncertainty
from fairway.sources.tables import player_results

CLEANED = "season int, tournament_id long, player_id long, date string, sg_total double"


def pieces(text):
    return {text[i:i + 3] for i in range(max(1, len(text) - 2))}


def similarity(a, b):
    a, b = pieces(a), pieces(b)
    return len(a & b) / len(a | b)


def test_similar_texts_equal_all_pairs(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("abé ", k=rng.randint(1, 9))) for _ in range(150)]
    left, right = texts[:60], texts[50:] + ["", None]
    for least in (0.5, 0.8, 1.0):
        want = {(a, b) for a, b in itertools.product(left, right) if b and similarity(a, b) >= least}
        got = similar_texts(*[spark.createDataFrame([(t,) for t in side], "text string") for side in (left, right)], least).collect()
        assert {tuple(r[:2]) for r in got} == want and len(got) == len(want)
        assert all(r.similarity == similarity(r.left_text, r.right_text) for r in got)


def test_names_that_share_one_part_are_not_compared(spark):
    # Made-up names: all share the first name, and a few differ in one letter only.
    rng = random.Random(3)
    names = ["maria " + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(120)]
    names += [n + "x" for n in names[:5]]
    frame = spark.createDataFrame([(n,) for n in names], "text string")
    got = {tuple(r) for r in texts_to_compare(frame, frame, 0.5).collect()}
    assert {(a, b) for a in names for b in names if similarity(a, b) >= 0.5} <= got
    assert len(got) < 3 * len(names)


@pytest.mark.parametrize("scale", ["odd", "sf001"])
def test_candidates_equal_all_names(spark, scale, request):
    results = player_results(spark, request.getfixturevalue(scale)).select("tournament_id", "player_id", "player")
    rows = results.union(spark.createDataFrame([(1, None, " X ÅBERG"), (1, 900001, "x åberg"), (2, 900002, "X Åberger"), (1, None, " ")], results.schema)).cache()
    held = [tuple(r) for r in rows.collect()]
    plain = {p: p.strip(" ").lower() for _, _, p in held if p is not None}
    names = {}
    for _, i, p in held:
        if i is not None and p is not None and plain[p]:
            names.setdefault(i, set()).add(plain[p])
    present = {(t, i) for t, i, _ in held}
    compare = {(a, b): similarity(a, b) for a in {plain[p] for _, i, p in held if i is None and p is not None and plain[p]}
               for b in set().union(*names.values())}
    want = {}
    for t, p in {(t, p) for t, i, p in held if i is None and t is not None and p is not None and plain[p]}:
        for i, own in names.items():
            best = max(compare[plain[p], name] for name in own)
            if best >= 0.5 and (t, i) not in present:
                want[t, p, i] = best
    got = candidates.build_missing_player_candidates(rows).collect()
    assert {tuple(r[:3]): r.similarity for r in got} == want and len(got) == len(want) > 0


def test_uncertainty(spark):
    rng = np.random.default_rng(3)
    # Made-up season: 30 players with 12 starts each, one always equal, one with too few starts.
    gains = {p: rng.normal(p / 20, 2, 12) for p in range(30)} | {50: np.full(12, 0.7), 60: np.full(9, 9.0)}
    rows = [(2020, t, p, None, float(v)) for p, own in gains.items() for t, v in enumerate(own)] + [(2020, 99, 1, None, None), (2021, 1, 1, None, 1.0)]
    frame = spark.createDataFrame(rows, CLEANED)
    got = {r.player_id: r for r in uncertainty.build_leaderboard_uncertainty(frame).collect()}
    assert got.keys() == gains.keys() - {60} and got[50].avg_low == got[50].avg_high
    again = {r.player_id: r for r in uncertainty.build_leaderboard_uncertainty(frame.repartition(5)).collect()}
    assert again == got
    means = {p: rng.choice(own, (20_000, 12)).mean(axis=1) for p, own in gains.items() if p != 60}
    tenth = np.sort(np.stack(list(means.values())), axis=0)[-10]
    for p, own in means.items():
        r = got[p]
        assert r.tracked_starts == 12 and r.avg_sg_total == pytest.approx(gains[p].mean())
        assert r.top_ten_chance == pytest.approx((own >= tenth).mean(), abs=0.05)
        if p != 50:
            half = 1.96 * gains[p].std() / math.sqrt(12)
            assert (own < r.avg_low).mean() <= 0.04 and (own <= r.avg_low).mean() >= 0.01
            assert (r.avg_low, r.avg_high) == pytest.approx((gains[p].mean() - half, gains[p].mean() + half), abs=half * 0.3)


def plain_cuts(values, price):
    """Every way to cut the series."""
    def cost(cuts):
        parts = [values[a:b] for a, b in zip((0, *cuts), (*cuts, len(values)))]
        return round(sum(((np.array(p) - np.mean(p)) ** 2).sum() + price for p in parts), 7), len(parts), cuts
    ways = itertools.chain.from_iterable(itertools.combinations(range(1, len(values)), k) for k in range(len(values)))
    return [0, *min(map(cost, ways))[2]]


def test_cuts_equal_exhaustive_search():
    rng = random.Random(6)
    for _ in range(150):
        values = np.array([rng.choice([0, 0, 1, 4]) / rng.choice([1, 2]) for _ in range(rng.randint(1, 9))])
        price = rng.choice([0.0, 0.5, 1.0, 3.0])
        assert levels.best_cuts(values, price) == plain_cuts(values, price)


def test_many_series_are_cut_together():
    rng = random.Random(7)
    series = [np.array([rng.choice([0.0, 1.0, 4.0]) for _ in range(rng.randint(1, 9))]) for _ in range(60)]
    prices = [rng.choice([0.0, 0.5, 1.0, 3.0]) for _ in series]
    assert levels.best_cuts_of_all(series, np.array(prices)) == [plain_cuts(v, p) for v, p in zip(series, prices)]


def test_long_series():
    values = np.random.default_rng(1).normal(0, 1, 20_000)
    values[7000:] += 1
    cuts = levels.best_cuts(values, 2 * np.log(len(values)))
    assert len(cuts) == 2 and abs(cuts[1] - 7000) < 30


def test_levels_by_player(spark):
    rows = [(2020 + (i > 9), i, 1, f"20{20 + i}-01-01", 0.0 if i < 10 else 5.0) for i in range(20)]
    rows += [(2020, 3, 2, "2020-01-01", 1.0), (2020, 4, 2, None, 9.0), (2020, 5, 3, "2020-01-01", None)]
    got = levels.build_player_level_changes(spark.createDataFrame(rows, CLEANED)).collect()
    assert sorted(map(tuple, got)) == [
        (1, 1, "2020-01-01", "2029-01-01", 10, 0.0), (1, 2, "2030-01-01", "2039-01-01", 10, 5.0), (2, 1, "2020-01-01", "2020-01-01", 1, 1.0)]
    assert levels.build_player_level_changes(spark.createDataFrame([], CLEANED)).collect() == []
