"""Profiling and investigation queries against SQL statements and brute-force checks."""

import pytest
from pyspark.sql import functions as F

from fairway.plans import golf
from fairway.plans import quality as q
from tests.conftest import assert_same_rows, duck

CASES = [
    (q.profile_shape, q.PROFILE_SHAPE_SQL),
    (q.profile_null_counts, q.PROFILE_NULL_COUNTS_SQL),
    (q.column_crosswalk, q.COLUMN_CROSSWALK_SQL),
    (q.key_frequencies, q.KEY_FREQUENCIES_SQL),
    (q.duplicate_key_summary, q.DUPLICATE_KEY_SUMMARY_SQL),
    (q.duplicate_key_rows, q.DUPLICATE_KEY_ROWS_SQL),
    (q.duplicate_key_conflict_fields, q.DUPLICATE_KEY_CONFLICT_FIELDS_SQL),
    (q.player_name_conflicts, q.PLAYER_NAME_CONFLICTS_SQL),
    (q.finish_token_profile, q.FINISH_TOKEN_PROFILE_SQL),
    (q.null_key_rows, q.NULL_KEY_ROWS_SQL),
    (q.nan_value_rows, q.NAN_VALUE_ROWS_SQL),
    (q.sg_component_check, q.SG_COMPONENT_CHECK_SQL),
    (q.cleaning_row_audit, q.CLEANING_ROW_AUDIT_SQL),
    (q.cleaning_quarantine, q.CLEANING_QUARANTINE_SQL),
    (q.describe_tournaments_played, q.DESCRIBE_TOURNAMENTS_PLAYED_SQL),
    (q.exact_quantiles, q.EXACT_QUANTILES_SQL),
    (q.uncovered_groups, q.UNCOVERED_GROUPS_SQL),
    (q.uncovered_group_events, q.UNCOVERED_GROUP_EVENTS_SQL),
    (q.uncovered_course_scoring, q.UNCOVERED_COURSE_SCORING_SQL),
    (q.null_rate_by_group, q.NULL_RATE_BY_GROUP_SQL),
    (q.null_rate_in_slice, q.NULL_RATE_IN_SLICE_SQL),
    (q.trace_null_summaries, q.TRACE_NULL_SUMMARIES_SQL),
    (q.entity_search, q.ENTITY_SEARCH_SQL),
    (q.entity_drilldown, q.ENTITY_DRILLDOWN_SQL),
    (q.isolated_player_gaps, q.ISOLATED_PLAYER_GAPS_SQL),
    (q.approx_frequent_courses, q.APPROX_FREQUENT_COURSES_SQL),
]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql, request):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), sql, root)


def test_quarantine_and_clean_rows_add_up(spark, odd):
    raw = spark.read.parquet(f"{odd}/player_results.parquet")
    removed = q.build_cleaning_quarantine(raw).count()
    kept = golf.clean(raw).count()
    assert removed + kept == raw.count()


def test_explicit_slice_parameters(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/player_results.parquet")
    name, season = raw.where("season > 2016 AND tournament_name IS NOT NULL").select(
        "tournament_name", "season").first()
    row = q.build_null_rate_in_slice(raw, name, season).first()
    want = duck(sf001).sql(
        "SELECT count(*), count(*) FILTER (WHERE sg_total IS NULL OR isnan(sg_total)) "
        "FROM player_results WHERE tournament_name = ? AND season = ?",
        params=[name, season]).fetchall()[0]
    assert (row["rows"], row["missing"]) == tuple(want)
    empty = q.build_null_rate_in_slice(raw, "no such event", 2020).first()
    assert (empty["rows"], empty["missing"], empty["share"]) == (0, 0, None)


def test_entity_search_ignores_case(spark, sf001):
    stats = golf.player_season_stats_frame(spark, sf001)
    upper = {tuple(r) for r in q.build_entity_search(stats, "MAR").collect()}
    lower = {tuple(r) for r in q.build_entity_search(stats, "mar").collect()}
    assert upper == lower and upper


def test_approx_quantiles_within_rank_error(spark, sf001):
    stats = golf.player_season_stats_frame(spark, sf001)
    values = sorted(r[0] for r in stats.select("tournaments_played").collect())
    n = len(values)
    for p, v in q.build_approx_quantiles(stats).collect():
        below = sum(1 for x in values if x < v)
        upto = sum(1 for x in values if x <= v)
        assert v in values
        assert below <= p * n + 0.01 * n and upto >= p * n - 0.01 * n


def test_approx_distinct_players_within_five_percent(spark, sf001):
    cleaned = golf.cleaned_results(spark, sf001)
    exact = dict(cleaned.groupBy("course").agg(F.count_distinct("player_id")).collect())
    approx = dict(q.build_approx_distinct_players_per_course(cleaned).collect())
    assert exact.keys() == approx.keys()
    for course, n in exact.items():
        assert abs(approx[course] - n) <= 0.05 * n


def test_frequent_courses_thresholds(spark, odd):
    raw = spark.read.parquet(f"{odd}/player_results.parquet")
    n = raw.count()
    counts = dict(raw.groupBy("course").count().collect())
    got = dict(q.build_frequent_courses(raw).collect())
    for course, c in counts.items():
        if c >= 0.05 * n:
            assert course in got
        if c < 0.04 * n:
            assert course not in got
    for course, est in got.items():
        assert abs(est - counts[course]) <= 0.01 * n
