"""Season leaders by date, and sketched player counts against exact ones."""

import pytest

from fairway.plans import seasons
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("scale", ["odd", "sf001"])
def test_leaders_match_sql(spark, scale, request):
    root = request.getfixturevalue(scale)
    assert_same_rows(seasons.season_lead_history(spark, root), seasons.SEASON_LEAD_HISTORY_SQL, root)


def test_players_over_spans(spark, sf001):
    rows = seasons.players_over_any_seasons(spark, sf001).collect()
    assert len({(r.first_season, r.last_season) for r in rows}) == 21
    for first, last in ((2017, 2022), (2019, 2020), (2021, 2021)):
        sql = seasons.PLAYERS_PER_COURSE_SQL.replace("$first", str(first)).replace("$last", str(last))
        exact = dict(duck(sf001).sql(sql).fetchall())
        got = {r.course: r.players for r in rows if (r.first_season, r.last_season) == (first, last)}
        assert got == {c: pytest.approx(n, rel=0.04, abs=1) for c, n in exact.items()}
    sketches = seasons.player_sketches(seasons.cleaned_results(spark, sf001))
    assert {r.course: r.players for r in seasons.players_between(sketches, 2021, 2021).collect()} == got
