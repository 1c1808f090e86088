"""Every version of each result with the time it was valid.

The history is a table that each run brings up to date. A run looks for corrections it has not
seen and for original results that are new, gone or different, and writes the versions of those
keys anew; a late correction so gets its place between older ones and their periods change.
All other keys stay as they are stored.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairway.operators.changes import distinct_changes
from fairway.operators.joins import join_side_table, materialize
from fairway.operators.keys import drop_repeated_keys
from fairway.schema import RESULT_KEY
from fairway.session import source_dir
from fairway.sources.runs import read_runs, write_run
from fairway.sources.tables import player_results, result_changes

log = logging.getLogger(__name__)

VALUES = ["season", "finish", "made_cut", "strokes", "hole_par", "sg_putt", "sg_arg", "sg_app", "sg_ott", "sg_t2g",
          "sg_total"]
HISTORY_COLUMNS = [*RESULT_KEY, "version", "op", *VALUES, "source", "valid_from", "valid_to", "is_current"]
#: What is known of a version before it is put in order.
EVENT = [*RESULT_KEY, "change_id", "op", *VALUES, "source", "valid_from"]


def original_versions(results: DataFrame) -> DataFrame:
    """The results whose key is complete and stands on one row only; they are versions 0."""
    present = results.where("tournament_id is not null and player_id is not null").select(*RESULT_KEY, *VALUES)
    return drop_repeated_keys(present, RESULT_KEY).select(
        *RESULT_KEY, F.lit(None).cast("long").alias("change_id"), F.lit("original").alias("op"), *VALUES,
        F.lit(None).cast("string").alias("source"), F.lit(None).cast("timestamp_ntz").alias("valid_from"))


def number_versions(events: DataFrame) -> DataFrame:
    """Versions and periods of validity of whole keys: the original first, then the corrections
    by the time they were made, then by id."""
    in_order = Window.partitionBy(*RESULT_KEY).orderBy(F.col("change_id").isNotNull(), "valid_from", "change_id")
    corrections_only = F.min(F.col("change_id").isNotNull()).over(Window.partitionBy(*RESULT_KEY)).cast("int")
    return events.withColumns({
        "version": (F.row_number().over(in_order) - 1 + corrections_only).cast("int"),
        "valid_to": F.lead("valid_from").over(in_order),
        "is_current": F.lead("op").over(in_order).isNull(),
    })


def refresh_history(results: DataFrame, feed: DataFrame, path: str) -> DataFrame:
    """Bring the history stored at ``path`` up to date and return it.

    ``feed`` may hold the latest deliveries only or all of them; a correction that is stored is
    not taken in again. A key without any version left keeps no row.
    """
    spark = results.sparkSession
    stored = read_runs(spark, path, RESULT_KEY)
    originals = original_versions(results)
    fresh = distinct_changes(feed).where("tournament_id is not null and player_id is not null").select(
        *[F.col("emitted_at").alias(c) if c == "valid_from" else c for c in EVENT])
    if stored is None:
        changed = originals.unionByName(fresh)
    else:
        known = stored.where("change_id is not null").select("change_id")
        fresh = materialize(fresh.join(known, "change_id", "left_anti").select(*EVENT))
        values = F.struct(*VALUES)
        before = stored.where("op = 'original'").select(*RESULT_KEY, values.alias("before"))
        moved = originals.select(*RESULT_KEY, values.alias("now")).join(before, RESULT_KEY, "full").where(
            "not (before <=> now)")
        touched = materialize(moved.select(*RESULT_KEY).union(fresh.select(*RESULT_KEY)).distinct())
        if touched.isEmpty():
            log.info("result history: nothing new")
            return current_history(spark, path)
        corrections = join_side_table(stored.where("change_id is not null").select(*EVENT), touched, RESULT_KEY, "left_semi")
        events = join_side_table(originals, touched, RESULT_KEY, "left_semi").unionByName(corrections).unionByName(fresh)
        # A key that lost its only version is stored without one, which hides its earlier rows.
        changed = touched.join(events, RESULT_KEY, "left").select(*EVENT)
    run = write_run(number_versions(changed), path, RESULT_KEY)
    log.info("result history: run %d stored", run)
    return current_history(spark, path)


def current_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history: one row per version of each result."""
    return read_runs(spark, path, RESULT_KEY).where("op is not null").select(*HISTORY_COLUMNS)


def results_as_of(history: DataFrame, moment: str) -> DataFrame:
    """The results as they stood at ``moment`` (a timestamp without zone); deleted ones have no row."""
    at = F.lit(moment).cast("timestamp_ntz")
    valid = (F.coalesce(F.col("valid_from") <= at, F.lit(True)) & F.coalesce(F.col("valid_to") > at, F.lit(True)))
    return history.where(valid & (F.col("op") != "delete")).select(*RESULT_KEY, *VALUES)


def result_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each result with its period of validity."""
    return refresh_history(player_results(spark, root), result_changes(spark, root), source_dir(spark, root, "history"))


RESULT_VERSION_HISTORY_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM result_changes WHERE tournament_id IS NOT NULL AND player_id IS NOT NULL),
o AS (SELECT * FROM player_results WHERE tournament_id IS NOT NULL AND player_id IS NOT NULL
      QUALIFY count(*) OVER (PARTITION BY tournament_id, player_id) = 1),
v AS (SELECT tournament_id, player_id, 0 AS version, 'original' AS op, {", ".join(VALUES)},
             CAST(NULL AS VARCHAR) AS source, CAST(NULL AS TIMESTAMP) AS valid_from FROM o
      UNION ALL
      SELECT tournament_id, player_id,
             CAST(row_number() OVER (PARTITION BY tournament_id, player_id ORDER BY emitted_at, change_id) AS INTEGER),
             op, {", ".join(VALUES)}, source, emitted_at FROM c)
SELECT *, lead(valid_from) OVER w AS valid_to, lead(version) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY tournament_id, player_id ORDER BY version)
"""
