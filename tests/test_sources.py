"""Publishing and reading files: single-CSV export, round trips, positional files."""

import os

from fairway.sources.publish import publish, read_published_csv, write_single_csv
from fairway.sources.results_csv import read_csv_inferred, read_results_csv
from fairway.schema import RAW_RESULT_FIELDS


def test_empty_table_gives_header_only_csv(spark, tmp_path):
    df = spark.createDataFrame([], "course string, rank int")
    write_single_csv(df, str(tmp_path / "empty.csv"), str(tmp_path / "_staging"))
    with open(tmp_path / "empty.csv", encoding="utf-8") as fh:
        assert fh.read().strip() == "course,rank"
    assert not os.path.exists(tmp_path / "_staging")


def test_publish_round_trip_keeps_text_exactly(spark, tmp_path):
    # Made-up rows for the test: quotes, commas, surrounding spaces, NULL and empty text.
    rows = [('The "Nordlys" Open, North', " Course ", 1.5, None),
            ("Plain", "", float("nan"), 3), (None, "x", None, 4)]
    df = spark.createDataFrame(rows, "name string, course string, v double, n int")
    published = publish(df, str(tmp_path), "t", csv_order=["n"])
    back = read_published_csv(spark, published.csv_path, schema=df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    inferred = read_csv_inferred(spark, published.csv_path)
    assert dict(inferred.dtypes)["n"] == "int"


def test_overwrite_replaces_previous_publication(spark, tmp_path):
    first = spark.createDataFrame([(1,), (2,)], "n int")
    second = spark.createDataFrame([(3,)], "n int")
    publish(first, str(tmp_path), "t")
    published = publish(second, str(tmp_path), "t")
    assert [r.n for r in spark.read.parquet(published.parquet_path).collect()] == [3]
    with open(published.csv_path, encoding="utf-8") as fh:
        assert fh.read().split() == ["n", "3"]


def test_positional_reader_skips_header_and_binds_by_position(spark, tmp_path):
    # A made-up delivered file: the header names do not matter, positions do.
    header = ",".join(f"h{i}" for i in range(len(RAW_RESULT_FIELDS)))
    values = ["A. B", "7", "9", "288", "3.0"] + [""] * (len(RAW_RESULT_FIELDS) - 5)
    (tmp_path / "d").mkdir()
    (tmp_path / "d" / "f.csv").write_text(header + "\n" + ",".join(values) + "\n")
    rows = read_results_csv(spark, str(tmp_path / "d")).collect()
    assert len(rows) == 1
    row = rows[0]
    assert (row.player_initial_last, row.tournament_id, row.player_id, row.hole_par) == (
        "A. B", 7, 9, 288)
    assert row.strokes is None
