"""Form before events, field strength, course spellings and ranks moved by corrections."""

import pytest

from fairway.plans import form, incremental, quality
from tests.conftest import assert_same_rows

CASES = [
    (form.player_event_form, form.PLAYER_EVENT_FORM_SQL),
    (form.tournament_field_strength, form.TOURNAMENT_FIELD_STRENGTH_SQL),
    (quality.course_spelling_map, quality.COURSE_SPELLING_MAP_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql, request):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), sql, root)


def test_form_leaves_out_the_same_day_and_untracked_starts(spark):
    # Made-up starts of one player: two on one day, one without strokes gained.
    rows = [(1, 7, 2018, "2018-01-01", 1.0), (2, 7, 2018, "2018-01-08", 2.0), (3, 7, 2018, "2018-01-08", 4.0),
            (4, 7, 2018, "2018-01-15", None), (5, 7, 2019, "2019-01-01", 0.0), (6, 7, 2019, None, 9.0)]
    cleaned = spark.createDataFrame(
        rows, "tournament_id long, player_id long, season int, date string, sg_total double")
    got = {r.tournament_id: (r.form_starts, r.form) for r in form.build_player_event_form(cleaned, 2).collect()}
    assert got == {1: (0, None), 2: (1, 1.0), 3: (1, 1.0), 4: (2, 3.0), 5: (2, 3.0)}


def test_rank_impact(spark):
    schema = ("season int, player_id long, player string, avg_sg_total_rank int, avg_sg_total double, "
              "tournaments_played long")
    # Made-up boards: one player drops out, one is new, one is overtaken, one stays unranked.
    before = spark.createDataFrame([(2018, 1, "Ann", 1, 2.0, 12), (2018, 2, "Bo", 2, 1.0, 11),
                                    (2018, 3, "Cy", None, 5.0, 3), (2018, None, "X", 3, 0.5, 10)], schema)
    after = spark.createDataFrame([(2018, 2, "Bo", 3, 1.0, 11), (2018, 3, "Cy", None, 4.0, 4),
                                   (2018, 4, "Di", 1, 3.0, 10)], schema)
    got = {tuple(r) for r in incremental.build_correction_rank_impact(before, after).collect()}
    assert got == {(2018, 1, "Ann", 1, None, 2.0, None, 12, 0), (2018, 2, "Bo", 2, 3, 1.0, 1.0, 11, 11),
                   (2018, 4, "Di", None, 1, None, 3.0, 0, 10)}
    assert incremental.build_correction_rank_impact(before, before).collect() == []
