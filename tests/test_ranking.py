"""Ranks of large groups equal a plain window, with ties, NULL, NaN and gating."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fairway.operators.ranking import add_large_group_ranks


@pytest.fixture(scope="module")
def frame(spark):
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        season = rng.choice([2017, 2018, 2019, None])
        kind = rng.random()
        # Made-up values for the test: many ties, NULLs, NaNs, signed zeros, one far value
        # that most others lie close together from, and a single-value group.
        if kind < 0.15:
            v = None
        elif kind < 0.2:
            v = float("nan")
        elif kind < 0.5:
            v = rng.choice([-1.0, -0.0, 0.0, 1.0])
        else:
            v = rng.uniform(-1e-6, 1e-6)
        rows.append((i, season, v, rng.uniform(-5, 5), rng.randint(1, 20)))
    rows += [(10_000, 2017, 1e9, 0.0, 12)]
    rows += [(10_001 + i, 2030, 1.5, 0.5, 12) for i in range(5)]
    return spark.createDataFrame(rows, "id long, season int, v double, w double, starts int")


def test_large_group_ranks_equal_window_ranks(frame):
    eligible = F.col("starts") >= 10

    def window(value, first):
        return F.rank().over(Window.partitionBy("season").orderBy(*first, F.desc_nulls_last(value)))

    want = frame.select("id", F.when(eligible, window("v", [eligible.desc()])), window("w", []))
    got = add_large_group_ranks(frame, ["season", "id"], ["season"], {"v": eligible, "w": F.lit(True)})
    assert sorted(got.select("id", "v_rank", "w_rank").collect()) == sorted(want.collect())


def test_ranks_of_an_empty_table(frame):
    got = add_large_group_ranks(frame.where("false"), ["season", "id"], ["season"], {"v": F.lit(True)})
    assert got.collect() == []
