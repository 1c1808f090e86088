"""The cleaned results and both summary tables equal independent SQL statements."""

import pytest

from fairway.plans import golf
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_clean_results(spark, scale, request):
    root = request.getfixturevalue(scale)
    assert_same_rows(golf.clean_results(spark, root), golf.CLEANED_RESULTS_SQL, root)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_drop_repeated_keys(spark, scale, request):
    root = request.getfixturevalue(scale)
    assert_same_rows(golf.drop_repeated_result_keys(spark, root), golf.DROP_REPEATED_KEYS_SQL,
                     root)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_player_season_stats(spark, scale, request):
    root = request.getfixturevalue(scale)
    assert_same_rows(golf.player_season_stats(spark, root), golf.PLAYER_SEASON_STATS_SQL, root)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_course_difficulty(spark, scale, request):
    root = request.getfixturevalue(scale)
    assert_same_rows(golf.course_difficulty(spark, root), golf.COURSE_DIFFICULTY_SQL, root)
