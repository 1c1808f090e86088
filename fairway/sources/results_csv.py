"""Delivered results CSV: parsing lines held in a table, and reading CSV files.

Delivered files arrive as rows of ``(file_name, line_no, line)``. Fields are bound to
the 37 export columns by position, never by header name. Spark's own CSV parser
(``from_csv``) splits each line on the executors, so no line leaves the JVM; typed
values are then checked with regular expressions so that the permissive reader and the
strict validator agree on what a valid integer or number is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.operators.joins import join_side_table
from fairway.operators.partitioning import spread
from fairway.schema import FILLER_COLUMNS, RAW_RESULT_FIELDS, raw_result_schema

FIELD_COUNT = len(RAW_RESULT_FIELDS)

# RFC 4180 style: comma separated, double-quote quoting, a doubled quote inside quotes
# is one quote; text is kept exactly, and an empty field is NULL.
CSV_PARSE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

INTEGER_TEXT = r"^-?[0-9]+$"
NUMBER_TEXT = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$"
NAN_TEXT = "NaN"
# A quoted field (with doubled quotes inside); removing these leaves only the
# separators that split fields.
QUOTED_FIELD = r'"[^"]*(?:""[^"]*)*"'

_TEXT_SCHEMA = ", ".join(f"f{i} string" for i in range(FIELD_COUNT))


def _typed(text: Column, type_name: str) -> Column:
    """Value of one field text in its column type; NULL when the text is not valid."""
    if type_name in ("int", "bigint"):
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))
    if type_name == "double":
        return (F.when(text == NAN_TEXT, F.lit(float("nan")))
                .when(text.rlike(NUMBER_TEXT), text.try_cast("double")))
    return text


def content_lines(lines: DataFrame) -> DataFrame:
    """Data lines of delivered files: blank lines and header lines removed.

    A header is any line equal to its file's line 1, so headers repeated part-way through
    concatenated exports go too. The header table has one row per file; it is
    broadcast when its counted size allows.
    """
    headers = lines.where("line_no = 1").select("file_name", "line")
    body = lines.where(~F.col("line").rlike(r"^\s*$"))
    return join_side_table(body, headers, ["file_name", "line"], "left_anti")


def split_fields(lines: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Add ``fields`` (the 37 field texts, by position) and ``field_count``.

    Parsing is the CPU-heavy step, so an input read by fewer tasks than there are cores
    is first spread over all of them; ``source`` is the scan of the lines, whose
    partitions decide that.
    """
    unquoted = F.regexp_replace("line", QUOTED_FIELD, "")
    return spread(lines, source).withColumns({
        "fields": F.from_csv(F.col("line"), _TEXT_SCHEMA, CSV_PARSE_OPTIONS),
        "field_count": F.size(F.split(unquoted, ",", -1)),
    })


def typed_results(split: DataFrame, keep: list[str] | None = None,
                  drop_filler: bool = True) -> DataFrame:
    """Typed raw-result rows from split lines; invalid field texts become NULL."""
    cols = [_typed(F.col("fields")[f"f{i}"], t).alias(n)
            for i, (n, t) in enumerate(RAW_RESULT_FIELDS)
            if not (drop_filler and n in FILLER_COLUMNS)]
    return split.select(*(keep or []), *cols)


def line_problem(typed: DataFrame) -> Column:
    """First reason a line is malformed: 'field_count', 'integer', 'number', or NULL.

    A non-empty field whose typed value is NULL is invalid for its column type; the
    typed columns are reused, so each field is checked once.
    """
    def any_invalid(kinds):
        out = F.lit(False)
        for i, (n, t) in enumerate(RAW_RESULT_FIELDS):
            if t in kinds:
                out = out | (F.col("fields")[f"f{i}"].isNotNull() & F.col(n).isNull())
        return out

    return (F.when(F.col("field_count") != FIELD_COUNT, "field_count")
            .when(any_invalid(("int", "bigint")), "integer")
            .when(any_invalid(("double",)), "number"))


def ingest_lines(lines: DataFrame) -> DataFrame:
    """Permissive read of delivered lines into the 34 kept raw-result columns."""
    return typed_results(split_fields(content_lines(lines), source=lines))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Every data line with ``reason`` (NULL for a good line) and its typed values.

    Filter on ``reason`` only after materializing this table: a filter placed directly
    on it is pushed below the parse and would re-parse the line for every field.
    """
    split = split_fields(content_lines(lines), source=lines)
    typed = typed_results(split, keep=["file_name", "line_no", "line", "fields",
                                       "field_count"], drop_filler=False)
    return typed.withColumn("reason", line_problem(typed)).select(
        "file_name", "line_no", "line", "reason", *[n for n, _ in RAW_RESULT_FIELDS])


def read_results_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered CSV files with the fixed positional schema, permissively.

    The header line is skipped, not matched; the filler columns are dropped after the
    read. Spark's CSV reader converts values itself, so use ``ingest_lines`` when the
    integer and number rules above must hold exactly.
    """
    reader = (spark.read.schema(raw_result_schema()).options(**CSV_PARSE_OPTIONS)
              .option("header", "true").option("recursiveFileLookup", "true"))
    return reader.csv(path).drop(*FILLER_COLUMNS)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV files inferring column types (an extra pass over the data)."""
    return (spark.read.options(**CSV_PARSE_OPTIONS).option("header", "true")
            .option("inferSchema", "true").csv(path))
