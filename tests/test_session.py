"""The shared working folder: stable, under the checkpoint folder, one per source."""

from fairway.session import shared_dir, source_dir


def test_shared_dir_is_stable_and_not_nested(spark):
    first = shared_dir(spark, "fairway", "x")
    second = shared_dir(spark, "fairway", "x")
    assert first == second
    assert first.endswith("/fairway/x")
    assert first.count("/fairway/") == 1


def test_source_dir_separates_sources(spark):
    a = source_dir(spark, "/data/a", "feed")
    b = source_dir(spark, "/data/b", "feed")
    assert a != b
    assert a == source_dir(spark, "/data/a/", "feed")
    assert a.startswith(shared_dir(spark, "fairway", "feed"))
