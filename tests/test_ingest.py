"""Delivered CSV lines: permissive ingest and strict validation against a brute-force
reading with Python's csv module, plus the files the publishing job leaves."""

import csv
import glob
import math
import os
import re
import tempfile

import pandas as pd
import pytest

from fairway.plans import ingest
from fairway.schema import FILLER_COLUMNS, RAW_RESULT_FIELDS
from fairway.sources import results_csv
from fairway.sources.publish import read_published_csv

INT = re.compile(r"-?[0-9]+")
NUM = re.compile(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?")
LIMITS = {"int": 2**31, "bigint": 2**63}


def parse_value(text, type_name):
    if text == "":
        return None
    if type_name in LIMITS:
        if INT.fullmatch(text) and -LIMITS[type_name] <= int(text) < LIMITS[type_name]:
            return int(text)
        return None
    if type_name == "double":
        if text == "NaN":
            return float("nan")
        return float(text) if NUM.fullmatch(text) else None
    return text


def problem(fields):
    if len(fields) != len(RAW_RESULT_FIELDS):
        return "field_count"
    for kinds, reason in ((("int", "bigint"), "integer"), (("double",), "number")):
        for text, (_, t) in zip(fields, RAW_RESULT_FIELDS):
            if t in kinds and text != "" and parse_value(text, t) is None:
                return reason
    return None


def brute_force(lines: pd.DataFrame):
    rows, bad = [], []
    for name, part in lines.sort_values(["file_name", "line_no"]).groupby("file_name"):
        header = part.iloc[0]["line"]
        for line_no, line in zip(part["line_no"], part["line"]):
            if line.strip() == "" or line == header:
                continue
            fields = next(csv.reader([line]))
            padded = (fields + [""] * len(RAW_RESULT_FIELDS))[:len(RAW_RESULT_FIELDS)]
            rows.append(tuple(parse_value(v, t) for v, (n, t) in zip(padded, RAW_RESULT_FIELDS)
                              if n not in FILLER_COLUMNS))
            reason = problem(fields)
            if reason:
                bad.append((name, int(line_no), reason))
    return rows, bad


def key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else
                 ("~" if v is None else v) for v in row)


def canon(rows):
    return sorted((key(r) for r in rows), key=lambda r: tuple(map(str, r)))


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_ingest_and_validation_match_brute_force(spark, scale, request):
    root = request.getfixturevalue(scale)
    lines = pd.read_parquet(os.path.join(root, "result_lines.parquet"))
    want_rows, want_bad = brute_force(lines)
    got = ingest.results_csv_ingest(spark, root)
    assert got.columns == [n for n, _ in RAW_RESULT_FIELDS if n not in FILLER_COLUMNS]
    assert canon(tuple(r) for r in got.collect()) == canon(want_rows)
    bad = ingest.results_csv_validation(spark, root).collect()
    assert sorted(tuple(r) for r in bad) == sorted(want_bad)


def test_tricky_lines(spark):
    # Made-up delivery for the test: a header, a repeated header, quoting, short, long,
    # blank and junk lines.
    header = ",".join(n for n, _ in RAW_RESULT_FIELDS)
    good = ['A. B', '7', '9', '288', '289', *[''] * 15, '"Smith, ""Al"""', '', '', '',
            'Open', ' Course ', '2020-01-01', '1.5e3', '2020', '0', 'T5', 'NaN', '-0.5', '',
            '', '', '']
    lines = [header, ",".join(good), header, "", ",,,,", "#export truncated",
             ",".join(good[:10]), ",".join(good + ["extra"]),
             ",".join(good[:4] + ["289.0"] + good[5:]),
             ",".join(good[:31] + ["nan"] + good[32:])]
    df = spark.createDataFrame(
        [("f.csv", i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no bigint, "
        "line string")
    rows = results_csv.ingest_lines(df).orderBy("strokes").collect()
    assert len(rows) == 7
    first = [r for r in rows if r["player"] == 'Smith, "Al"']
    assert first and first[0]["course"] == " Course " and first[0]["purse"] == 1500.0
    assert math.isnan(first[0]["sg_putt"]) and first[0]["sg_arg"] == -0.5
    reasons = {r["line_no"]: r["reason"] for r in results_csv.validate_lines(df).collect()}
    assert reasons == {2: None, 5: "field_count", 6: "field_count", 7: "field_count",
                      8: "field_count", 9: "integer", 10: "number"}


def test_publish_job_files(spark, sf0001):
    out = tempfile.mkdtemp(prefix="publish-")
    raw = spark.read.parquet(os.path.join(sf0001, "player_results.parquet"))
    manifest = {(t, f): n for t, f, n in ingest.publish_summaries(raw, out).collect()}
    for name in ingest.SUMMARY_TABLES:
        assert manifest[(name, "parquet")] == manifest[(name, "csv")] > 0
        assert os.path.isfile(f"{out}/{name}.csv")
        with open(f"{out}/{name}.csv", encoding="utf-8") as fh:
            head = fh.readline().strip()
        assert head == ",".join(spark.read.parquet(f"{out}/{name}.parquet").columns)
    assert not glob.glob(f"{out}/_staging*")
    first = open(f"{out}/player_season_stats.csv", encoding="utf-8").read()
    ingest.publish_summaries(raw, out)
    assert open(f"{out}/player_season_stats.csv", encoding="utf-8").read() == first
    stored = spark.read.parquet(f"{out}/course_difficulty.parquet")
    back = read_published_csv(spark, f"{out}/course_difficulty.csv", schema=stored.schema)
    assert sorted(map(str, back.collect())) == sorted(map(str, stored.collect()))


def test_validated_results_hold_the_good_lines(spark, odd):
    good = ingest.validated_results_job(spark, odd)
    assert good.columns == [n for n, _ in RAW_RESULT_FIELDS if n not in FILLER_COLUMNS]
    n_good = good.count()
    lines = pd.read_parquet(os.path.join(odd, "result_lines.parquet"))
    rows, bad_lines = brute_force(lines)
    assert n_good + len(bad_lines) == len(rows)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_cleaned_export_rows_per_season(spark, scale, request):
    from tests.conftest import assert_same_rows

    root = request.getfixturevalue(scale)
    assert_same_rows(ingest.cleaned_results_export(spark, root),
                     ingest.CLEANED_RESULTS_EXPORT_SQL, root)


def test_published_csv_readback_describes_both_tables(spark, sf0001):
    got = ingest.published_csv_readback(spark, sf0001).collect()
    by_table = {}
    for r in got:
        by_table.setdefault(r.table_name, []).append(r)
    assert set(by_table) == set(ingest.SUMMARY_TABLES)
    for name, rows in by_table.items():
        rows.sort(key=lambda r: r.position)
        assert [r.column_name for r in rows] == [r.column_name for r in rows if r.published_type]
        assert len({r.rows for r in rows}) == 1 and rows[0].rows > 0
        types = {r.column_name: (r.inferred_type, r.published_type) for r in rows}
        if name == "player_season_stats":
            assert types["tournaments_played"][0] in ("int", "bigint")
            assert types["avg_sg_total"][0] == "double"
        else:
            assert types["difficulty_rank"][0] in ("int", "bigint")


def test_delivered_text_is_never_sorted(spark, sf0001, capsys):
    ingest.results_csv_ingest(spark, sf0001).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Sort" not in plan
