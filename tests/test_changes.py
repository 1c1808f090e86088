"""Correction-feed jobs against SQL statements, plus their laws."""

import os

import pytest

from fairway.plans import changes as ch
from tests.conftest import assert_same_rows

CASES = [
    (ch.change_feed_dedup, ch.CHANGE_FEED_DEDUP_SQL),
    (ch.change_orphan_keys, ch.CHANGE_ORPHAN_KEYS_SQL),
    (ch.change_merge_audit, ch.CHANGE_MERGE_AUDIT_SQL),
    (ch.apply_result_changes, ch.APPLY_RESULT_CHANGES_SQL),
    (ch.late_change_report, ch.LATE_CHANGE_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql, request):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), sql, root)


def test_merge_is_idempotent(spark, odd):
    raw = spark.read.parquet(os.path.join(odd, "player_results.parquet"))
    feed = spark.read.parquet(os.path.join(odd, "result_changes.parquet"))
    once = ch.build_merged_results(raw, feed)
    twice = ch.build_merged_results(once, feed)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_feed_ingest_appends_only_new_changes(spark, sf001, tmp_path):
    feed = spark.read.parquet(os.path.join(sf001, "result_changes.parquet"))
    path = str(tmp_path / "feed")
    first = feed.where("change_id % 2 = 0")
    n_first = ch.ingest_changes_once(first, path).count()
    assert n_first == first.select("change_id").distinct().count()
    stored = ch.ingest_changes_once(feed, path)
    assert stored.count() == feed.select("change_id").distinct().count()
    again = ch.ingest_changes_once(feed, path)
    assert again.count() == stored.count()
