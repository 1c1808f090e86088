"""Hand-checked fixture and edge cases of the cleaning, summary and ranking rules."""

import math

import pytest
from pyspark.sql import functions as F

from fairway.functions import finish_position
from fairway.operators import profiling
from fairway.operators.keys import drop_repeated_keys
from fairway.operators.ranking import rank_expr
from fairway.plans import golf
from fairway.schema import RAW_RESULT_DDL, raw_column_names

# Made-up results for the test: twelve rows covering a season before the cutoff, a win,
# tie and status tokens, a repeated key, an ineligible leader, an untracked course and
# a skipped season.
FIXTURE = [
    (1, 1, "Ann", "North", 2016, "1", 1, 280, 288, 3.0),
    (2, 1, "Ann", "North", 2017, "1", 1, 278, 288, 2.0),
    (2, 2, "Bo", "North", 2017, "T5", 1, 284, 288, 1.0),
    (2, 3, "Cy", "North", 2017, "CUT", 0, 150, 144, -1.5),
    (3, 1, "Ann", "South", 2017, "T10", 1, 286, 288, 0.0),
    (3, 2, "Bo", "South", 2017, "11", 1, 287, 288, 1.0),
    (3, 3, "Cy", "South", 2017, "2", 1, 279, 288, 2.5),
    (3, 3, "Cy", "South", 2017, "T40", 1, 292, 288, -0.5),
    (3, 4, "Di", "South", 2017, "T2", 1, 280, 288, 4.0),
    (4, 5, "Ed", "Links", 2017, "WD", 0, 80, 72, None),
    (5, 5, "Ed", "Links", 2017, None, 0, 148, 144, None),
    (6, 1, "Ann", "North", 2019, "T6", 1, 283, 288, 0.5),
]


def raw_frame(spark, rows):
    """Full-width raw rows from (tid, pid, player, course, season, finish, made_cut,
    strokes, hole_par, sg) tuples; sg is copied into all six categories."""
    names = raw_column_names()
    out = []
    for tid, pid, player, course, season, finish, cut, strokes, par, sg in rows:
        values = dict.fromkeys(names)
        values.update(tournament_id=tid, player_id=pid, player=player, course=course,
                      season=season, finish=finish, made_cut=cut, strokes=strokes,
                      hole_par=par, **{f"sg_{c}": sg for c in
                                       ("putt", "arg", "app", "ott", "t2g", "total")})
        out.append(tuple(values[n] for n in names))
    return spark.createDataFrame(out, RAW_RESULT_DDL)


def test_fixture_cleaning_counts(spark):
    raw = raw_frame(spark, FIXTURE)
    assert golf.unique_keys(raw).count() == 10
    assert golf.clean(raw).count() == 9


def test_fixture_player_seasons(spark):
    stats = golf.build_player_season_stats(golf.clean(raw_frame(spark, FIXTURE)),
                                           min_tournaments=2)
    got = {(r.season, r.player): (r.tournaments_played, r.avg_sg_total, r.sum_sg_total,
                                  r.wins, r.top_5_finishes, r.top_10_finishes, r.cuts_made,
                                  r.avg_sg_total_rank, r.sum_sg_total_rank,
                                  r.sg_total_prev_season, r.sg_total_delta)
           for r in stats.collect()}
    assert got == {
        (2017, "Ann"): (2, 1.0, 2.0, 1, 1, 2, 2, 1, 2, None, None),
        (2017, "Bo"): (2, 1.0, 2.0, 0, 1, 1, 2, 1, 2, None, None),
        (2017, "Cy"): (1, -1.5, -1.5, 0, 0, 0, 0, None, 4, None, None),
        (2017, "Di"): (1, 4.0, 4.0, 0, 1, 1, 1, None, 1, None, None),
        (2017, "Ed"): (2, None, None, 0, 0, 0, 0, 3, 5, None, None),
        (2019, "Ann"): (1, 0.5, 0.5, 0, 0, 1, 1, None, 1, 1.0, -0.5),
    }


def test_fixture_courses(spark):
    courses = golf.build_course_difficulty(golf.clean(raw_frame(spark, FIXTURE)))
    got = {r.course: (r.tournaments_hosted, r.avg_strokes_vs_par, r.avg_sg_total,
                      r.difficulty_rank, r.avg_strokes_vs_par_rank) for r in courses.collect()}
    assert got["Links"] == (2, 6.0, None, None, 1)
    assert got["North"] == (2, -3.25, 0.5, 1, 2)
    hosted, svp, sg, rank, svp_rank = got["South"]
    assert (hosted, rank, svp_rank) == (1, 2, 3)
    assert math.isclose(svp, -11 / 3) and math.isclose(sg, 5 / 3)


@pytest.mark.parametrize("token,want", [
    ("1", 1), ("T32", 32), ("007", 7), ("0", 0), ("CUT", None), ("MDF", None),
    ("W/D", None), ("t5", None), (" 5", None), ("TT5", None), ("T", None), ("5.0", None),
    ("-3", None), ("", None), (None, None), ("99999999999", None), ("5\n", None)])
def test_finish_tokens(spark, token, want):
    df = spark.createDataFrame([(token,)], "finish string")
    assert df.select(finish_position("finish")).first()[0] == want


def test_repeated_keys_rules(spark):
    df = spark.createDataFrame([(1, 1, 2016), (1, 1, 2017), (2, 1, 2017), (None, 1, 2017),
                                (None, 1, 2017), (3, 3, 2017), (3, 3, 2017)],
                               "tournament_id bigint, player_id bigint, season int")
    kept = drop_repeated_keys(df, ["tournament_id", "player_id"])
    assert sorted(kept.collect(), key=repr) == sorted(
        [(2, 1, 2017), (None, 1, 2017), (None, 1, 2017)], key=repr)
    again = drop_repeated_keys(kept, ["tournament_id", "player_id"])
    assert again.count() == kept.count()


def test_rank_nan_ties_and_nulls(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 2.0), (3, 2.0), (4, 1.0), (5, None),
                                (6, None)], "id int, v double")
    got = dict(df.select("id", rank_expr("v")).collect())
    assert got == {1: 1, 2: 2, 3: 2, 4: 4, 5: 5, 6: 5}


def test_interpolated_quantiles(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (10,)], "n bigint")
    got = dict(profiling.exact_quantiles(df, "n", [0.1, 0.25, 0.5, 0.75, 0.9]).collect())
    for p, want in zip([0.1, 0.25, 0.5, 0.75, 0.9], [1.3, 1.75, 3.0, 5.5, 8.2]):
        assert math.isclose(got[p], want)


def test_null_id_group_keeps_place_but_gets_no_average_rank(spark):
    rows = [(t, None, "X", "C", 2018, "3", 1, 280, 288, 1.0) for t in (10, 11)]
    rows += [(t, 7, "Y", "C", 2018, "4", 1, 280, 288, 0.5) for t in (10, 11)]
    stats = golf.build_player_season_stats(golf.clean(raw_frame(spark, rows)),
                                           min_tournaments=2)
    got = {r.player_id: (r.avg_sg_total_rank, r.sum_sg_total_rank) for r in stats.collect()}
    assert got == {None: (None, 1), 7: (2, 2)}


def test_laws_and_repartitioning(spark, sf001):
    cleaned = golf.cleaned_results(spark, sf001)
    stats = golf.build_player_season_stats(cleaned)
    bad = stats.where(~((F.col("wins") <= F.col("top_5_finishes"))
                        & (F.col("top_5_finishes") <= F.col("top_10_finishes"))
                        & (F.col("top_10_finishes") <= F.col("tournaments_played"))))
    assert bad.count() == 0
    assert stats.agg(F.sum("tournaments_played")).first()[0] == cleaned.count()
    shuffled = golf.build_player_season_stats(cleaned.repartition(13))
    assert sorted(map(repr, stats.collect())) == sorted(map(repr, shuffled.collect()))


def test_gated_rank_equals_filter_rank_and_join_back(spark, sf001):
    from pyspark.sql import Window

    stats = golf.player_season_stats_frame(spark, sf001)
    eligible = stats.where("tournaments_played >= 10")
    ranked = eligible.withColumn("r", F.rank().over(
        Window.partitionBy("season").orderBy(F.desc_nulls_last("avg_sg_total"))))
    joined = stats.join(ranked.select("season", "player_id", "r"), ["season", "player_id"],
                        "left")
    mismatch = joined.where(~F.col("r").eqNullSafe(F.col("avg_sg_total_rank"))
                            & F.col("player_id").isNotNull())
    assert mismatch.count() == 0


def test_unranked_summary_starts_no_job_and_has_no_python_and_no_join(spark, sf001):
    cleaned = spark.read.parquet(f"{sf001}/player_results.parquet").withColumn(
        "finish_position", finish_position("finish"))
    tracker = spark.sparkContext.statusTracker()
    jobs_before = len(tracker.getJobIdsForGroup())
    stats = golf.add_season_trend(golf.aggregate_player_seasons(cleaned))
    assert len(tracker.getJobIdsForGroup()) == jobs_before
    plan = stats._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_side_table_broadcast_only_within_bounds(spark):
    from fairway.operators.joins import join_side_table

    big = spark.range(1000).withColumnRenamed("id", "k")
    side = spark.range(0, 1000, 7).withColumnRenamed("id", "k")
    small = join_side_table(big, side, ["k"], "left_semi")
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    capped = join_side_table(big, side, ["k"], "left_semi", max_broadcast_bytes=100)
    assert "BroadcastExchange" not in capped._jdf.queryExecution().sparkPlan().toString()
    assert small.count() == capped.count() == 143


def test_keep_first_and_key_counts(spark):
    from fairway.operators.keys import keep_first, with_key_count

    # Made-up rows for the test: a course repeated with different events and seasons.
    df = spark.createDataFrame(
        [("Links", "Open", 2018), ("Links", "Open", 2017), ("Links", "Cup", 2019),
         ("North", "Cup", 2019), (None, "Cup", 2019), (None, "Cup", 2018)],
        "course string, event string, season int")
    first = keep_first(df, ["course"], [F.asc("season"), F.asc("event")])
    assert sorted(first.collect(), key=repr) == sorted(
        [("Links", "Open", 2017), ("North", "Cup", 2019), (None, "Cup", 2018)], key=repr)
    counted = {(r.course, r.season): r.key_rows
               for r in with_key_count(df, ["course"]).collect()}
    assert counted[("Links", 2018)] == 3 and counted[("North", 2019)] == 1
    assert counted[(None, 2019)] is None
