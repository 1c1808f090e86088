"""The cut forecast: better than a constant, and blind to what comes later."""

import pytest
from pyspark.sql import functions as F

from fairway.plans.forecast import build_cut_forecast, with_record
from fairway.plans.golf import cleaned_results


def test_better_than_the_share_of_earlier_seasons(spark, sf001):
    cleaned = cleaned_results(spark, sf001)
    latest = cleaned.agg(F.max("season")).first()[0]
    usable = cleaned.where("no_cut = 0 and tournament_id is not null and player_id is not null and date is not null")
    constant = usable.where(F.col("season") < latest).agg(F.avg("made_cut")).first()[0]
    rows = build_cut_forecast(cleaned).collect()
    assert len(rows) == usable.where(F.col("season") == latest).count()
    assert all(r.season == latest and 0 <= r.cut_probability <= 1 for r in rows)
    known = [(r.cut_probability, r.made_cut) for r in rows if r.made_cut is not None]
    assert len(known) > 1000
    assert sum((p - m) ** 2 for p, m in known) < 0.98 * sum((constant - m) ** 2 for _, m in known)


def test_later_results_change_no_forecast(spark, sf0001):
    cleaned = cleaned_results(spark, sf0001).cache()
    days = sorted(r.date for r in cleaned.where("season = 2022 and date is not null").select("date").collect())
    day = days[len(days) // 2]
    later = (F.col("season") == 2022) & (F.col("date") >= day)
    other = cleaned.withColumn("made_cut", F.when(later, 1 - F.col("made_cut")).otherwise(F.col("made_cut"))).withColumn(
        "sg_total", F.when(later, F.lit(50.0)).otherwise(F.col("sg_total")))
    dates = {(r.tournament_id, r.player_id): r.date for r in cleaned.select("tournament_id", "player_id", "date").collect()}

    def until(frame):
        return {k: r.cut_probability for r in build_cut_forecast(frame).collect()
                if dates[k := (r.tournament_id, r.player_id)] <= day}

    before = until(cleaned)
    assert len(before) > 10 and until(other) == pytest.approx(before, abs=1e-12)


def test_starts_are_dealt_out_once(spark, sf0001):
    starts = cleaned_results(spark, sf0001).where("player_id is not null and date is not null").select(
        "season", "tournament_id", "player_id", "date", "no_cut", "made_cut", "sg_total").localCheckpoint()
    records = with_record(starts, 0.5)
    assert records.count() == starts.count()
    plan = records._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan


def test_little_data(spark, sf0001):
    cleaned = cleaned_results(spark, sf0001)
    assert build_cut_forecast(cleaned.where("season = 2022")).collect() == []
    assert build_cut_forecast(cleaned.limit(0)).collect() == []
    unknown = cleaned.withColumn("made_cut", F.lit(None).cast("int"))
    assert {r.cut_probability for r in build_cut_forecast(unknown).collect()} == {0.5}
