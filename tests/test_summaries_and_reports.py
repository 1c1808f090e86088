"""Breakdowns and reports equal independent SQL statements, on regular and odd data."""

import pytest

from fairway.plans import breakdowns as b
from fairway.plans import reports as r
from tests.conftest import assert_same_rows

CASES = [
    (b.course_season_coverage, b.COURSE_SEASON_COVERAGE_SQL),
    (b.course_season_difficulty, b.COURSE_SEASON_DIFFICULTY_SQL),
    (b.course_season_trend, b.COURSE_SEASON_TREND_SQL),
    (b.player_course_history, b.PLAYER_COURSE_HISTORY_SQL),
    (b.player_course_fit, b.PLAYER_COURSE_FIT_SQL),
    (b.tournament_field_summary, b.TOURNAMENT_FIELD_SUMMARY_SQL),
    (b.season_overview, b.SEASON_OVERVIEW_SQL),
    (b.player_career_summary, b.PLAYER_CAREER_SUMMARY_SQL),
    (r.report_player_trend, r.REPORT_PLAYER_TREND_SQL),
    (r.report_total_leaderboard, r.REPORT_TOTAL_LEADERBOARD_SQL),
    (r.report_average_leaderboard, r.REPORT_AVERAGE_LEADERBOARD_SQL),
    (r.report_course_difficulty, r.REPORT_COURSE_DIFFICULTY_SQL),
    (r.season_top3_by_average, r.SEASON_TOP3_BY_AVERAGE_SQL),
    (r.group_leaders, r.GROUP_LEADERS_SQL),
    (r.top_ranks_per_group, r.TOP_RANKS_PER_GROUP_SQL),
    (r.season_category_leaders, r.SEASON_CATEGORY_LEADERS_SQL),
    (r.most_improved_players, r.MOST_IMPROVED_PLAYERS_SQL),
    (r.rank_eligibility_audit, r.RANK_ELIGIBILITY_AUDIT_SQL),
    (r.skipped_season_trends, r.SKIPPED_SEASON_TRENDS_SQL),
    (r.season_stats_consistency_check, r.SEASON_STATS_CONSISTENCY_CHECK_SQL),
]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql, request):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), sql, root)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_consistency_check_is_clean(spark, scale, request):
    root = request.getfixturevalue(scale)
    rows = {c: v for c, v in r.season_stats_consistency_check(spark, root).collect()}
    assert rows == {"finish_order": 0, "cuts": 0, "avg_rank_gate": 0, "sum_rank_missing": 0,
                    "row_total": 0}


def test_consistency_check_counts_broken_rows(spark):
    # Made-up rows for the test: one breaks the finish order, one the cut count.
    stats = spark.createDataFrame(
        [(2020, 1, 5, 3, 2, 4, 6, 1, 1), (2020, 2, 12, 0, 1, 2, 3, 2, 2)],
        "season int, player_id bigint, tournaments_played bigint, wins bigint, "
        "top_5_finishes bigint, top_10_finishes bigint, cuts_made bigint, "
        "avg_sg_total_rank int, sum_sg_total_rank int")
    cleaned = spark.range(17).select("id")
    rows = dict(r.build_consistency_check(stats, cleaned).collect())
    assert rows == {"finish_order": 1, "cuts": 1, "avg_rank_gate": 1, "sum_rank_missing": 0,
                    "row_total": 0}
