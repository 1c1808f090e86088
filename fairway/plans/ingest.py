"""Ingest, validation and the end-to-end publishing job over delivered result files."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.plans.golf import (
    CLEANED_RESULTS_SQL,
    build_course_difficulty,
    build_player_season_stats,
    clean,
)
from fairway.operators.joins import materialize
from fairway.operators.keys import repeated_keys
from fairway.plans.quality import build_cleaning_row_audit
from fairway.schema import RESULT_KEY, raw_column_names
from fairway.session import source_dir
from fairway.sources import results_csv
from fairway.sources.publish import Published, publish, read_published_csv, working_folder, write_parquet
from fairway.sources.tables import player_results, result_lines

log = logging.getLogger(__name__)

SUMMARY_TABLES = ["player_season_stats", "course_difficulty"]
# Columns of the cleaned results that the two summary tables read.
SUMMARY_INPUT_COLUMNS = ["tournament_id", "player_id", "player", "course", "season",
                         "strokes", "hole_par", "made_cut", "finish_position", "sg_putt",
                         "sg_arg", "sg_app", "sg_ott", "sg_t2g", "sg_total"]


def results_csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines parsed permissively into typed raw-result rows."""
    return results_csv.ingest_lines(result_lines(spark, root))


def validate_delivery(lines: DataFrame, out_dir: str) -> DataFrame:
    """Check every data line and write good and bad lines in one pass.

    The lines are parsed once and written to ``<out_dir>/validated.parquet``,
    partitioned by ``status``: ``status=good`` is the typed results table and
    ``status=bad`` the quarantine (file, line number, reason and raw text, plus whatever
    fields could be read). The good and bad line counts are logged. Returns the
    quarantine.
    """
    spark = lines.sparkSession
    checked = results_csv.validate_lines(lines)
    status = F.when(F.col("reason").isNull(), "good").otherwise("bad")
    path = f"{out_dir}/validated.parquet"
    write_parquet(checked.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
                  .withColumn("status", status), path, partition_by=["status"])
    stored = spark.read.parquet(path)
    counts = dict(stored.groupBy("status").count().collect())
    log.info("delivery validated: %d good lines, %d bad lines", counts.get("good", 0),
             counts.get("bad", 0))
    return stored.where(F.col("status") == "bad").select("file_name", "line_no", "reason",
                                                          "line")


def validated_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed results table of good lines written by ``validate_delivery``."""
    stored = spark.read.parquet(f"{out_dir}/validated.parquet")
    return stored.where(F.col("status") == "good").select(
        *raw_column_names(include_filler=False))


def results_csv_validation(spark: SparkSession, root: str) -> DataFrame:
    """Bad delivered lines with the reason; good lines are stored as a typed table."""
    bad = validate_delivery(result_lines(spark, root), source_dir(spark, root, "validated"))
    return bad.select("file_name", "line_no", "reason")


def validated_results_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate the delivered lines and return the typed table of the good ones."""
    out_dir = source_dir(spark, root, "validated_results")
    validate_delivery(result_lines(spark, root), out_dir)
    return validated_results(spark, out_dir)


def log_cleaning_counts(raw: DataFrame) -> dict:
    """Log rows before and after repeated-key removal and the season filter."""
    counts = build_cleaning_row_audit(raw).first().asDict()
    _log_counts(counts)
    return counts


def _log_counts(counts: dict) -> None:
    log.info("cleaning: %(rows_in)d rows in, %(repeated_key_rows)d rows of %(repeated_keys)d "
             "repeated keys removed, %(rows_after_dedup)d left, %(season_dropped)d outside the "
             "kept seasons, %(rows_out)d rows out", counts)


@contextmanager
def cleaned_once(raw: DataFrame, extra: Sequence[str] = ()) -> Iterator[DataFrame]:
    """The cleaned rows, with the columns that the summaries read and ``extra`` ones.

    They are written once to a working folder, which goes when the block ends: every reader
    shares that copy, and a lost executor costs a re-read, not a re-clean. The logged cleaning
    counts come from the repeated-key table that the cleaning uses and from the row counts of
    the stored tables, so they cost no extra pass over the rows.
    """
    spark = raw.sparkSession
    repeated = materialize(repeated_keys(raw, RESULT_KEY))
    with working_folder(spark) as work:
        write_parquet(clean(raw, repeated=repeated).select(*SUMMARY_INPUT_COLUMNS, *extra), work)
        cleaned = spark.read.parquet(work)
        dupes = repeated.agg(F.count(F.lit(1)), F.coalesce(F.sum("row_count"), F.lit(0))).first()
        rows_in = raw.count()
        rows_out = cleaned.count()
        _log_counts({"rows_in": rows_in, "repeated_keys": dupes[0], "repeated_key_rows": dupes[1],
                     "rows_after_dedup": rows_in - dupes[1],
                     "season_dropped": rows_in - dupes[1] - rows_out, "rows_out": rows_out})
        yield cleaned


def publish_tables(cleaned: DataFrame, out_dir: str) -> list[Published]:
    """Build both summary tables from cleaned rows and publish each as Parquet and one CSV file."""
    builds = {"player_season_stats": (build_player_season_stats, ["season", "player_id"]),
              "course_difficulty": (build_course_difficulty, ["course"])}
    return [publish(build(cleaned), out_dir, name, csv_order=order) for name, (build, order) in builds.items()]


def publish_summaries(raw: DataFrame, out_dir: str) -> DataFrame:
    """Clean once, build both summary tables, publish each as Parquet and one CSV file.

    ``out_dir`` holds the published tables only. Returns the manifest: rows of each table in
    each published format.
    """
    spark = raw.sparkSession
    manifest = []
    with cleaned_once(raw) as cleaned:
        for published in publish_tables(cleaned, out_dir):
            n_parquet = spark.read.parquet(published.parquet_path).count()
            n_csv = read_published_csv(spark, published.csv_path, infer=False).count()
            manifest += [(published.name, "parquet", n_parquet), (published.name, "csv", n_csv)]
    return spark.createDataFrame(manifest, "table_name string, format string, row_count bigint")


def publish_from_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse delivered lines once into a working folder, then publish the summaries.

    The audit, the repeated-key count and the cleaned rows all read the parsed Parquet
    copy, so no line is parsed twice and only the needed columns are read.
    """
    spark = lines.sparkSession
    with working_folder(spark) as work:
        write_parquet(results_csv.ingest_lines(lines), work)
        return publish_summaries(spark.read.parquet(work), out_dir)


def publish_season_summaries(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end job: delivered CSV lines to both published summary tables."""
    return publish_from_lines(result_lines(spark, root),
                              source_dir(spark, root, "season_summaries"))


def published_csv_readback(spark: SparkSession, root: str) -> DataFrame:
    """Publish from the delivered lines, then read both CSV copies back inferring types.

    Returns, per table and column, the type that inference gives and the rows read, so a
    consumer can see where inferred types differ from the published Parquet schema.
    """
    out_dir = source_dir(spark, root, "readback")
    publish_from_lines(result_lines(spark, root), out_dir)
    described = []
    for name in SUMMARY_TABLES:
        back = read_published_csv(spark, f"{out_dir}/{name}.csv", infer=True)
        stored = spark.read.parquet(f"{out_dir}/{name}.parquet").schema
        fields = F.array(*[
            F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("inferred_type"),
                     F.lit(stored[f.name].dataType.simpleString() if f.name in stored.names
                           else None).alias("published_type"))
            for i, f in enumerate(back.schema.fields)])
        described.append(back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.inline(fields), "rows"))
    out = described[0]
    for d in described[1:]:
        out = out.unionByName(d)
    return out


def cleaned_results_export(spark: SparkSession, root: str) -> DataFrame:
    """Write cleaned results partitioned by season; report rows per season read back.

    Rows are brought together by season first, a large season in several tasks, so that a season
    has few files; readers that filter on season list only that season's folder.
    """
    path = source_dir(spark, root, "export") + "/cleaned_results.parquet"
    write_parquet(clean(player_results(spark, root)).hint("rebalance", "season"), path, partition_by=["season"])
    return spark.read.parquet(path).groupBy("season").agg(F.count(F.lit(1)).alias("rows"))


# ----------------------------------------------------- the same results in DuckDB SQL

CLEANED_RESULTS_EXPORT_SQL = f"""
WITH cleaned AS ({CLEANED_RESULTS_SQL})
SELECT season, count(*) AS rows FROM cleaned GROUP BY season
"""
