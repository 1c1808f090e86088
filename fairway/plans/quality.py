"""Data-quality profiling and investigation of the raw and cleaned results.

These queries answer the questions that shaped the cleaning rules: which keys repeat
and how their rows disagree, which tokens the finish field holds, where strokes-gained
values are missing and why, and what the cleaning removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairway.functions import finish_position, is_missing, is_number
from fairway.operators import profiling
from fairway.operators.joins import join_side_table, null_safe_keys
from fairway.operators.keys import keep_first, key_counts, repeated_keys
from fairway.operators.ranking import top_k
from fairway.plans.golf import (
    CLEANED_RESULTS_SQL,
    COURSE_DIFFICULTY_SQL,
    PLAYER_SEASON_STATS_SQL,
    build_course_difficulty,
    clean,
    cleaned_results,
    player_season_trends_frame,
)
from fairway.schema import FIRST_SEASON_EXCLUDED, RAW_RESULT_FIELDS, RESULT_KEY
from fairway.sources.tables import player_results

QUANTILE_PROBABILITIES = [0.1, 0.25, 0.5, 0.75, 0.9]


def recent_raw(raw: DataFrame, after_season: int = FIRST_SEASON_EXCLUDED) -> DataFrame:
    """Raw rows of the kept seasons, *not* de-duplicated: what investigations look at."""
    return raw.where(F.col("season") > after_season)


# ------------------------------------------------------------------- repeated keys


def build_key_frequencies(raw: DataFrame, n: int = 10) -> DataFrame:
    order = [F.desc("row_count"), F.asc("tournament_id"), F.asc("player_id")]
    return top_k(key_counts(raw, RESULT_KEY), order, n).select(
        F.col("rank").cast("int"), "tournament_id", "player_id", "row_count")


def build_duplicate_key_summary(raw: DataFrame) -> DataFrame:
    n = F.col("row_count")
    return key_counts(raw, RESULT_KEY).agg(
        F.count_if(n > 1).alias("repeated_keys"),
        F.count(F.lit(1)).alias("total_keys"),
        F.coalesce(F.sum(F.when(n > 1, n)), F.lit(0)).cast("bigint").alias("repeated_rows"))


def rows_of_repeated_keys(raw: DataFrame) -> DataFrame:
    """Every raw row of a repeated key, once per input row."""
    keys = repeated_keys(raw, RESULT_KEY).select(*RESULT_KEY)
    return join_side_table(raw, keys, RESULT_KEY, "left_semi")


def build_duplicate_key_rows(raw: DataFrame) -> DataFrame:
    return rows_of_repeated_keys(raw).select(
        "tournament_id", "player_id", "season", "player", "made_cut", "no_cut", "finish",
        "strokes", "sg_total")


def build_duplicate_key_conflict_fields(raw: DataFrame) -> DataFrame:
    """Per repeated key, the columns whose values differ between its rows.

    Numbers are compared as numbers (NaN equals NaN, 0.0 equals -0.0), and NULL counts as one
    more value. Only the rows of repeated keys are unpivoted.
    """
    def text(column: str) -> Column:
        value = F.col(column)
        return (value + 0.0 if raw.schema[column].dataType.typeName() == "double" else value).cast("string")

    rows = rows_of_repeated_keys(raw)
    others = [c for c in raw.columns if c not in RESULT_KEY]
    long = rows.select(*RESULT_KEY, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), text(c).alias("value"))
        for c in others])))
    g = long.groupBy(*RESULT_KEY, "column_name").agg(
        (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int")))
        .cast("bigint").alias("distinct_values"))
    return g.where(F.col("distinct_values") > 1)


def build_null_key_rows(raw: DataFrame) -> DataFrame:
    t, p = F.col("tournament_id").isNull(), F.col("player_id").isNull()
    part = (F.when(t & p, "both").when(t, "tournament_id").otherwise("player_id"))
    return raw.where(t | p).select("tournament_id", "player_id", "player", "tournament_name",
                                   "season", "finish", part.alias("missing_part"))


# ------------------------------------------------------------------ field profiles


def build_column_crosswalk(raw: DataFrame, n: int = 30) -> DataFrame:
    order = [F.asc_nulls_last("pos"), F.asc_nulls_last("finish")]
    pairs = raw.select("pos", "finish").distinct()
    return top_k(pairs, order, n).select(F.col("rank").cast("int"), "pos", "finish")


def build_finish_token_profile(raw: DataFrame) -> DataFrame:
    return raw.groupBy("finish").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "finish_position", finish_position("finish"))


def build_player_name_conflicts(raw: DataFrame) -> DataFrame:
    """Player ids written with two or more different names, and the name shown."""
    spellings = (raw.where(F.col("player_id").isNotNull() & F.col("player").isNotNull())
                 .groupBy("player_id", "player").agg(F.count(F.lit(1)).alias("n")))
    g = spellings.groupBy("player_id").agg(
        F.sort_array(F.collect_list("player")).alias("names"),
        F.sum("n").alias("rows"), F.min("player").alias("shown_name"))
    return g.where(F.size("names") >= 2)


def build_sg_component_check(raw: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Rows whose stated tee-to-green or total differs from the sum of its parts."""
    t2g_sum = F.col("sg_arg") + F.col("sg_app") + F.col("sg_ott")
    total_sum = F.col("sg_putt") + F.col("sg_t2g")
    t2g_ok = is_number("sg_arg") & is_number("sg_app") & is_number("sg_ott") & is_number(
        "sg_t2g")
    total_ok = is_number("sg_putt") & is_number("sg_t2g") & is_number("sg_total")
    d_t2g = F.col("sg_t2g") - t2g_sum
    d_total = F.col("sg_total") - total_sum
    found = F.array_compact(F.array(
        F.when(t2g_ok & (F.abs(d_t2g) > tolerance),
               F.struct(F.lit("t2g").alias("check"), d_t2g.alias("difference"))),
        F.when(total_ok & (F.abs(d_total) > tolerance),
               F.struct(F.lit("total").alias("check"), d_total.alias("difference")))))
    return raw.select("tournament_id", "player_id", "season", F.inline(found))


# -------------------------------------------------------------------- cleaning audit


def build_cleaning_row_audit(raw: DataFrame,
                             after_season: int = FIRST_SEASON_EXCLUDED) -> DataFrame:
    """Rows in, rows lost to repeated keys, rows lost to the season filter, rows out.

    Two aggregations (per key, then overall) and no join: each key group knows its
    row count and how many of its rows pass the season filter.
    """
    kept = F.col("season") > after_season
    per_key = raw.groupBy(*RESULT_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(kept).alias("in_season"))
    full_key = F.col("tournament_id").isNotNull() & F.col("player_id").isNotNull()
    repeated = full_key & (F.col("n") > 1)
    survives = ~repeated
    z = F.lit(0)
    out = per_key.agg(
        F.coalesce(F.sum("n"), z).alias("rows_in"),
        F.count_if(repeated).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(repeated, F.col("n"))), z).alias("repeated_key_rows"),
        F.coalesce(F.sum(F.when(survives, F.col("n"))), z).alias("rows_after_dedup"),
        F.coalesce(F.sum(F.when(survives, F.col("n") - F.col("in_season"))), z).alias(
            "season_dropped"),
        F.coalesce(F.sum(F.when(survives, F.col("in_season"))), z).alias("rows_out"))
    return out.select(*(F.col(c).cast("bigint") for c in out.columns))


def flag_cleaning(raw: DataFrame, after_season: int = FIRST_SEASON_EXCLUDED) -> DataFrame:
    """Raw rows with ``reason``: 'repeated_key', 'season', or NULL for kept rows."""
    keys = repeated_keys(raw, RESULT_KEY).select(*RESULT_KEY, F.lit(True).alias("_repeated"))
    flagged = join_side_table(raw, keys, RESULT_KEY, "left")
    season_ok = F.coalesce(F.col("season") > after_season, F.lit(False))
    reason = (F.when(F.col("_repeated"), "repeated_key")
              .when(~season_ok, "season"))
    return flagged.withColumn("reason", reason).drop("_repeated").select(
        *raw.columns, "reason")


def build_cleaning_quarantine(raw: DataFrame) -> DataFrame:
    return flag_cleaning(raw).where(F.col("reason").isNotNull()).select(
        "tournament_id", "player_id", "season", "player", "finish", "sg_total", "reason")


# --------------------------------------------------------------- sample-size checks


def build_describe_tournaments_played(stats: DataFrame) -> DataFrame:
    return profiling.describe(stats, ["tournaments_played"], label=None)


def build_exact_quantiles(stats: DataFrame) -> DataFrame:
    return profiling.exact_quantiles(stats, "tournaments_played", QUANTILE_PROBABILITIES)


def build_approx_quantiles(stats: DataFrame) -> DataFrame:
    return profiling.approx_quantiles(stats, "tournaments_played", QUANTILE_PROBABILITIES)


# ------------------------------------------------------------ coverage investigation


def uncovered_courses(courses: DataFrame) -> DataFrame:
    return courses.where(F.col("avg_sg_total").isNull()).select("course")


def rows_at_uncovered_courses(raw: DataFrame) -> DataFrame:
    """Raw kept-season rows (not de-duplicated) at courses with no strokes gained."""
    courses = uncovered_courses(build_course_difficulty(clean(raw))).select(
        F.col("course").alias("_side_course"))
    recent = recent_raw(raw)
    return join_side_table(recent, courses, null_safe_keys(recent, ["course"]), "left_semi")


def build_uncovered_group_events(raw: DataFrame) -> DataFrame:
    return rows_at_uncovered_courses(raw).groupBy("course", "tournament_name", "season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_missing("sg_total")).alias("missing_sg_total"))


def build_uncovered_course_first_event(raw: DataFrame) -> DataFrame:
    order = ["date", "tournament_id", "season", "tournament_name"]
    return keep_first(rows_at_uncovered_courses(raw).select("course", *order), ["course"],
                      [F.asc_nulls_last(c) for c in order])


def build_uncovered_course_scoring(raw: DataFrame) -> DataFrame:
    return profiling.describe(rows_at_uncovered_courses(raw), ["strokes", "hole_par"])


def build_null_rate_by_group(raw: DataFrame, fragment: str) -> DataFrame:
    rows = recent_raw(raw).where(F.col("course").contains(F.lit(fragment)))
    return profiling.missing_rate(rows, "sg_total", ["season"])


def busiest(df: DataFrame, keys: list[str]) -> DataFrame:
    """The key combination with the most rows (ties: smallest keys), as a one-row table."""
    counts = df.where(F.col(keys[0]).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.desc("_n"), *(F.asc(k) for k in keys)).limit(1).drop("_n")


def build_null_rate_in_slice(raw: DataFrame, name: str | None = None,
                             season: int | None = None) -> DataFrame:
    """Missing strokes gained in one event of one season (default: the busiest one)."""
    recent = recent_raw(raw)
    if name is None or season is None:
        target = busiest(recent, ["tournament_name", "season"])
        sliced = recent.join(target, ["tournament_name", "season"], "left_semi")
        agg = sliced.groupBy("tournament_name", "season").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(is_missing("sg_total")).alias("missing"))
        out = target.join(agg, ["tournament_name", "season"], "left")
        name_col, season_col = F.col("tournament_name"), F.col("season")
    else:
        sliced = recent.where((F.col("tournament_name") == name) & (F.col("season") == season))
        out = sliced.agg(F.count(F.lit(1)).alias("rows"),
                         F.count_if(is_missing("sg_total")).alias("missing"))
        name_col, season_col = F.lit(name), F.lit(season).cast("int")
    rows = F.coalesce(F.col("rows"), F.lit(0))
    return out.select(name_col.alias("name"), season_col.alias("season"), rows.alias("rows"),
                      F.coalesce(F.col("missing"), F.lit(0)).alias("missing"),
                      F.try_divide(F.col("missing").cast("double"), rows).alias("share"))


def build_trace_null_summaries(raw: DataFrame, stats: DataFrame) -> DataFrame:
    """Raw rows behind one-start player-seasons whose average total is NULL."""
    picked = stats.where((F.col("tournaments_played") == 1) & F.col("avg_sg_total").isNull())
    picked = picked.select(F.col("season").alias("_side_season"),
                           F.col("player_id").alias("_side_player_id"))
    recent = recent_raw(raw)
    rows = join_side_table(recent, picked, null_safe_keys(recent, ["season", "player_id"]),
                           "left_semi")
    return rows.select("season", "player_id", "player", "course", "tournament_name", "sg_total")


def build_entity_search(stats: DataFrame, fragment: str) -> DataFrame:
    """Distinct (season, player) whose name contains ``fragment``, ignoring letter case."""
    hit = F.lower(F.col("player")).contains(F.lower(F.lit(fragment)))
    return stats.where(hit).select("season", "player").distinct()


def build_entity_drilldown(raw: DataFrame, name: str | None = None,
                           season: int | None = None) -> DataFrame:
    """One player-season's raw rows (default: the player-season with the most rows)."""
    recent = recent_raw(raw)
    if name is None or season is None:
        rows = recent.join(busiest(recent, ["player", "season"]), ["player", "season"],
                           "left_semi")
    else:
        rows = recent.where((F.col("player") == name) & (F.col("season") == season))
    return rows.select("tournament_name", "course", "strokes", "made_cut", "finish", "sg_total",
                       "sg_putt", "sg_arg", "sg_app", "sg_ott")


def build_isolated_player_gaps(cleaned: DataFrame) -> DataFrame:
    """Player-seasons with no strokes gained at all in tournaments others were tracked in."""
    tracked = (cleaned.where(is_number("sg_total")).select("tournament_id").distinct()
               .withColumn("_tracked", F.lit(True)))
    rows = join_side_table(cleaned.where(F.col("player_id").isNotNull()), tracked,
                           ["tournament_id"], "left")
    # By spelling first: a minimum of names over all rows would sort them. A cleaned result is the
    # only one of its player and tournament, so rows are tournaments.
    spellings = rows.groupBy("season", "player_id", "player").agg(
        F.count(F.lit(1)).alias("played"), F.count_if("_tracked").alias("in_tracked"),
        F.count_if(F.col("sg_total").isNotNull()).alias("with_sg"))
    g = spellings.groupBy("season", "player_id").agg(
        F.min("player").alias("player"), F.sum("played").alias("tournaments_played"),
        F.sum("in_tracked").alias("tracked_tournaments"), F.sum("with_sg").alias("_with_sg"))
    return g.where((F.col("_with_sg") == 0) & (F.col("tracked_tournaments") > 0)).drop("_with_sg")


# ---------------------------------------------------------------- approximate answers


def build_approx_distinct_players_per_course(cleaned: DataFrame,
                                             rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct players per course: fixed-size sketches merge map-side."""
    return cleaned.groupBy("course").agg(
        F.approx_count_distinct("player_id", rsd).alias("players"))


def build_frequent_courses(raw: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Courses holding at least ``min_share`` of all rows, with their row counts.

    The number of courses is small and does not grow with the results, so per-course
    counts are exact and cheap: one partial count per task and course, then one merge.
    """
    per = raw.groupBy("course").agg(F.count(F.lit(1)).alias("est_rows"))
    total = F.sum("est_rows").over(Window.partitionBy())
    return per.withColumn("_n", total).where(
        F.col("est_rows") >= F.lit(min_share) * F.col("_n")).drop("_n")


def build_course_spelling_map(raw: DataFrame) -> DataFrame:
    """Each course spelling with the commonest one (ties: the smallest) that differs from it
    in letter case and outer spaces only."""
    spellings = raw.where(F.col("course").isNotNull()).groupBy("course").agg(
        F.count(F.lit(1)).alias("rows"))
    venue = Window.partitionBy(F.lower(F.trim("course")))
    commonest = F.min(F.struct(-F.col("rows"), F.col("course").alias("name"))).over(venue)
    return spellings.select("course", commonest["name"].alias("standard_course"), "rows")


# ------------------------------------------------------------------------------- jobs


def course_spelling_map(spark: SparkSession, root: str) -> DataFrame:
    """One name for all spellings of a venue, so that it isn't ranked as several."""
    return build_course_spelling_map(player_results(spark, root))


def profile_shape(spark: SparkSession, root: str) -> DataFrame:
    """Shape of the raw results: row count and each column's position, name and type."""
    return profiling.shape(player_results(spark, root))


def profile_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values (NULL, or NaN in doubles) per column of the raw results."""
    return profiling.null_counts(player_results(spark, root))


def column_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """First 30 distinct (pos, finish) pairs: do the two position fields agree?"""
    return build_column_crosswalk(player_results(spark, root))


def key_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """The ten most repeated (tournament, player) keys with their row counts."""
    return build_key_frequencies(player_results(spark, root))


def duplicate_key_summary(spark: SparkSession, root: str) -> DataFrame:
    """How many (tournament, player) keys repeat, out of all keys."""
    return build_duplicate_key_summary(player_results(spark, root))


def duplicate_key_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row of a repeated key, with the fields needed to compare them."""
    return build_duplicate_key_rows(player_results(spark, root))


def duplicate_key_conflict_fields(spark: SparkSession, root: str) -> DataFrame:
    """Per repeated key, the columns on which its rows disagree."""
    return build_duplicate_key_conflict_fields(player_results(spark, root))


def player_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Player ids written with several names, and the name the summaries show."""
    return build_player_name_conflicts(player_results(spark, root))


def finish_token_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every finish token, how often it occurs and the place it parses to."""
    return build_finish_token_profile(player_results(spark, root))


def null_key_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with a missing tournament or player id, which key rules cannot remove."""
    return build_null_key_rows(player_results(spark, root))


def nan_value_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw cells holding NaN, by row and column."""
    return profiling.nan_cells(player_results(spark, root), ["tournament_id", "player_id",
                                                             "season"])


def sg_component_check(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose strokes-gained parts do not add up to the stated totals."""
    return build_sg_component_check(player_results(spark, root))


def cleaning_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows in, rows lost to repeated keys and to the season filter, rows out."""
    return build_cleaning_row_audit(player_results(spark, root))


def cleaning_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned table and, beside it, the quarantine of removed rows."""
    from fairway.session import source_dir
    from fairway.sources.publish import write_parquet

    out = source_dir(spark, root, "cleaning")
    flagged = flag_cleaning(player_results(spark, root))
    kept = flagged.where(F.col("reason").isNull()).drop("reason", "unnamed_2", "unnamed_3",
                                                       "unnamed_4", "pos")
    write_parquet(kept.withColumn("finish_position", finish_position("finish")),
                  f"{out}/cleaned_results.parquet")
    write_parquet(flagged.where(F.col("reason").isNotNull()), f"{out}/quarantine.parquet")
    return spark.read.parquet(f"{out}/quarantine.parquet").select(
        "tournament_id", "player_id", "season", "player", "finish", "sg_total", "reason")


def describe_tournaments_played(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, minimum, quartiles and maximum of starts per player-season."""
    return build_describe_tournaments_played(player_season_trends_frame(spark, root))


def exact_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Interpolated quantiles of starts per player-season, to choose the start minimum."""
    return build_exact_quantiles(player_season_trends_frame(spark, root))


def approx_tournaments_played_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based quantiles of starts per player-season, for very large tables."""
    return build_approx_quantiles(player_season_trends_frame(spark, root))


def uncovered_groups(spark: SparkSession, root: str) -> DataFrame:
    """Courses with no strokes-gained data at all in the cleaned results."""
    return uncovered_courses(build_course_difficulty(cleaned_results(spark, root)))


def uncovered_group_events(spark: SparkSession, root: str) -> DataFrame:
    """Events at courses without strokes-gained data, from raw kept-season rows."""
    return build_uncovered_group_events(player_results(spark, root))


def uncovered_course_first_event(spark: SparkSession, root: str) -> DataFrame:
    """The first event held at each course without strokes-gained data."""
    return build_uncovered_course_first_event(player_results(spark, root))


def uncovered_course_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of strokes and par at courses without strokes-gained data."""
    return build_uncovered_course_scoring(player_results(spark, root))


# Default fragments for the search queries: the busiest venue's name and a common
# name fragment, given in the other letter case to show that case is ignored.
DEFAULT_COURSE_FRAGMENT = "Saltmarsh"
DEFAULT_NAME_FRAGMENT = "MAR"


def null_rate_by_group(spark: SparkSession, root: str,
                       fragment: str = DEFAULT_COURSE_FRAGMENT) -> DataFrame:
    return build_null_rate_by_group(player_results(spark, root), fragment)


def null_rate_in_slice(spark: SparkSession, root: str, name: str | None = None,
                       season: int | None = None) -> DataFrame:
    return build_null_rate_in_slice(player_results(spark, root), name, season)


def trace_null_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows behind one-start player-seasons whose average total is NULL."""
    raw = player_results(spark, root)
    return build_trace_null_summaries(raw, player_season_trends_frame(spark, root))


def entity_search(spark: SparkSession, root: str,
                  fragment: str = DEFAULT_NAME_FRAGMENT) -> DataFrame:
    return build_entity_search(player_season_trends_frame(spark, root), fragment)


def entity_drilldown(spark: SparkSession, root: str, name: str | None = None,
                     season: int | None = None) -> DataFrame:
    return build_entity_drilldown(player_results(spark, root), name, season)


def isolated_player_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Player-seasons without strokes gained in tournaments tracked for others."""
    return build_isolated_player_gaps(cleaned_results(spark, root))


def approx_distinct_players_per_course(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based number of different players per course."""
    return build_approx_distinct_players_per_course(cleaned_results(spark, root))


def approx_frequent_courses(spark: SparkSession, root: str) -> DataFrame:
    """Courses holding at least 5% of all raw rows, with their row counts."""
    return build_frequent_courses(player_results(spark, root))


# ----------------------------------------------------- the same results in DuckDB SQL

_STATS = f"WITH stats AS ({PLAYER_SEASON_STATS_SQL})"
_RAW_COLUMNS_SQL = "SELECT * FROM player_results"
_POSITION = ("CASE WHEN regexp_matches(finish, '^T?[0-9]+$') THEN "
             "TRY_CAST(regexp_extract(finish, '^T?([0-9]+)$', 1) AS INTEGER) END")
_MISSING_SG = "(sg_total IS NULL OR isnan(sg_total))"
_KEYS = """(SELECT tournament_id, player_id, count(*) AS row_count FROM player_results
            WHERE tournament_id IS NOT NULL AND player_id IS NOT NULL GROUP BY ALL)"""

KEY_FREQUENCIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, tournament_id, player_id) AS INTEGER)
         AS rank, tournament_id, player_id, row_count
FROM {_KEYS} k ORDER BY row_count DESC, tournament_id, player_id LIMIT 10
"""

DUPLICATE_KEY_SUMMARY_SQL = f"""
SELECT count(*) FILTER (WHERE row_count > 1) AS repeated_keys, count(*) AS total_keys,
       CAST(coalesce(sum(row_count) FILTER (WHERE row_count > 1), 0) AS BIGINT) AS repeated_rows
FROM {_KEYS} k
"""

DUPLICATE_KEY_ROWS_SQL = f"""
SELECT p.tournament_id, p.player_id, season, player, made_cut, no_cut, finish, strokes, sg_total
FROM player_results p JOIN {_KEYS} k
  ON p.tournament_id = k.tournament_id AND p.player_id = k.player_id
WHERE k.row_count > 1
"""

NULL_KEY_ROWS_SQL = """
SELECT tournament_id, player_id, player, tournament_name, season, finish,
       CASE WHEN tournament_id IS NULL AND player_id IS NULL THEN 'both'
            WHEN tournament_id IS NULL THEN 'tournament_id' ELSE 'player_id' END AS missing_part
FROM player_results WHERE tournament_id IS NULL OR player_id IS NULL
"""

COLUMN_CROSSWALK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pos ASC NULLS LAST, finish ASC NULLS LAST) AS INTEGER)
         AS rank, pos, finish
FROM (SELECT DISTINCT pos, finish FROM player_results)
ORDER BY pos ASC NULLS LAST, finish ASC NULLS LAST LIMIT 30
"""

FINISH_TOKEN_PROFILE_SQL = f"""
SELECT finish, count(*) AS rows, {_POSITION} AS finish_position
FROM player_results GROUP BY finish
"""

PLAYER_NAME_CONFLICTS_SQL = """
SELECT player_id, list_sort(list(DISTINCT player)) AS names, count(*) AS rows,
       min(player) AS shown_name
FROM player_results WHERE player_id IS NOT NULL AND player IS NOT NULL
GROUP BY player_id HAVING count(DISTINCT player) >= 2
"""

SG_COMPONENT_CHECK_SQL = """
SELECT tournament_id, player_id, season, 't2g' AS "check",
       sg_t2g - (sg_arg + sg_app + sg_ott) AS difference
FROM player_results
WHERE sg_arg IS NOT NULL AND sg_app IS NOT NULL AND sg_ott IS NOT NULL AND sg_t2g IS NOT NULL
  AND NOT (isnan(sg_arg) OR isnan(sg_app) OR isnan(sg_ott) OR isnan(sg_t2g))
  AND abs(sg_t2g - (sg_arg + sg_app + sg_ott)) > 0.001
UNION ALL
SELECT tournament_id, player_id, season, 'total', sg_total - (sg_putt + sg_t2g)
FROM player_results
WHERE sg_putt IS NOT NULL AND sg_t2g IS NOT NULL AND sg_total IS NOT NULL
  AND NOT (isnan(sg_putt) OR isnan(sg_t2g) OR isnan(sg_total))
  AND abs(sg_total - (sg_putt + sg_t2g)) > 0.001
"""

_FLAGGED = """
SELECT *, CASE WHEN tournament_id IS NOT NULL AND player_id IS NOT NULL AND key_rows > 1
               THEN 'repeated_key'
               WHEN season IS NULL OR season <= 2016 THEN 'season' END AS reason
FROM (SELECT *, count(*) OVER (PARTITION BY tournament_id, player_id) AS key_rows
      FROM player_results)
"""

CLEANING_ROW_AUDIT_SQL = f"""
WITH f AS ({_FLAGGED})
SELECT count(*) AS rows_in,
       count(DISTINCT (tournament_id, player_id)) FILTER (WHERE reason = 'repeated_key')
         AS repeated_keys,
       count(*) FILTER (WHERE reason = 'repeated_key') AS repeated_key_rows,
       count(*) FILTER (WHERE reason IS DISTINCT FROM 'repeated_key') AS rows_after_dedup,
       count(*) FILTER (WHERE reason = 'season') AS season_dropped,
       count(*) FILTER (WHERE reason IS NULL) AS rows_out
FROM f
"""

CLEANING_QUARANTINE_SQL = f"""
SELECT tournament_id, player_id, season, player, finish, sg_total, reason
FROM ({_FLAGGED}) WHERE reason IS NOT NULL
"""

DESCRIBE_TOURNAMENTS_PLAYED_SQL = f"""{_STATS}
SELECT * FROM (
  SELECT 'count' AS statistic, count(tournaments_played)::DOUBLE AS value FROM stats
  UNION ALL SELECT 'mean', avg(tournaments_played) FROM stats
  UNION ALL SELECT 'std', stddev_samp(tournaments_played) FROM stats
  UNION ALL SELECT 'min', min(tournaments_played)::DOUBLE FROM stats
  UNION ALL SELECT '25%', quantile_cont(tournaments_played, 0.25) FROM stats
  UNION ALL SELECT '50%', quantile_cont(tournaments_played, 0.5) FROM stats
  UNION ALL SELECT '75%', quantile_cont(tournaments_played, 0.75) FROM stats
  UNION ALL SELECT 'max', max(tournaments_played)::DOUBLE FROM stats)
"""

EXACT_QUANTILES_SQL = f"""{_STATS}
SELECT unnest([0.1, 0.25, 0.5, 0.75, 0.9]::DOUBLE[]) AS probability,
       unnest(quantile_cont(tournaments_played, [0.1, 0.25, 0.5, 0.75, 0.9]))::DOUBLE AS quantile
FROM stats
"""

_UNCOVERED_ROWS = f"""
WITH courses AS ({COURSE_DIFFICULTY_SQL}),
u AS (SELECT course FROM courses WHERE avg_sg_total IS NULL),
r AS (SELECT * FROM player_results p
      WHERE season > 2016 AND EXISTS (SELECT 1 FROM u WHERE u.course IS NOT DISTINCT FROM p.course))
"""

UNCOVERED_GROUPS_SQL = f"""WITH courses AS ({COURSE_DIFFICULTY_SQL})
SELECT course FROM courses WHERE avg_sg_total IS NULL
"""

UNCOVERED_GROUP_EVENTS_SQL = f"""{_UNCOVERED_ROWS}
SELECT course, tournament_name, season, count(*) AS rows,
       count(*) FILTER (WHERE {_MISSING_SG}) AS missing_sg_total
FROM r GROUP BY course, tournament_name, season
"""

UNCOVERED_COURSE_FIRST_EVENT_SQL = f"""{_UNCOVERED_ROWS}
SELECT course, date, tournament_id, season, tournament_name FROM (
  SELECT *, row_number() OVER (PARTITION BY course ORDER BY date NULLS LAST, tournament_id NULLS LAST,
                               season NULLS LAST, tournament_name NULLS LAST) AS place FROM r) WHERE place = 1
"""

UNCOVERED_COURSE_SCORING_SQL = f"""{_UNCOVERED_ROWS}
SELECT * FROM (""" + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, s.statistic, s.value FROM (SELECT unnest([
        {{'statistic': 'count', 'value': count({c})::DOUBLE}},
        {{'statistic': 'mean', 'value': avg({c})}},
        {{'statistic': 'std', 'value': stddev_samp({c})}},
        {{'statistic': 'min', 'value': min({c})::DOUBLE}},
        {{'statistic': '25%', 'value': quantile_cont({c}, 0.25)::DOUBLE}},
        {{'statistic': '50%', 'value': quantile_cont({c}, 0.5)::DOUBLE}},
        {{'statistic': '75%', 'value': quantile_cont({c}, 0.75)::DOUBLE}},
        {{'statistic': 'max', 'value': max({c})::DOUBLE}}]) AS s FROM r) t"""
    for c in ("strokes", "hole_par")) + ")"

NULL_RATE_BY_GROUP_SQL = f"""
SELECT season, count(*) AS rows, count(*) FILTER (WHERE {_MISSING_SG}) AS missing,
       (count(*) FILTER (WHERE {_MISSING_SG}))::DOUBLE / count(*) AS missing_share
FROM player_results WHERE season > 2016 AND contains(course, '{DEFAULT_COURSE_FRAGMENT}')
GROUP BY season
"""

NULL_RATE_IN_SLICE_SQL = f"""
WITH recent AS (SELECT * FROM player_results WHERE season > 2016),
t AS (SELECT tournament_name, season FROM recent WHERE tournament_name IS NOT NULL
      GROUP BY ALL ORDER BY count(*) DESC, tournament_name, season LIMIT 1)
SELECT t.tournament_name AS name, t.season, count(*) AS rows,
       count(*) FILTER (WHERE {_MISSING_SG}) AS missing,
       (count(*) FILTER (WHERE {_MISSING_SG}))::DOUBLE / count(*) AS share
FROM recent r JOIN t ON r.tournament_name = t.tournament_name AND r.season = t.season
GROUP BY t.tournament_name, t.season
"""

TRACE_NULL_SUMMARIES_SQL = f"""{_STATS},
picked AS (SELECT season, player_id FROM stats
           WHERE tournaments_played = 1 AND avg_sg_total IS NULL)
SELECT r.season, r.player_id, player, course, tournament_name, sg_total
FROM player_results r JOIN picked k
  ON r.season = k.season AND r.player_id IS NOT DISTINCT FROM k.player_id
WHERE r.season > 2016
"""

ENTITY_SEARCH_SQL = f"""{_STATS}
SELECT DISTINCT season, player FROM stats
WHERE contains(lower(player), lower('{DEFAULT_NAME_FRAGMENT}'))
"""

ENTITY_DRILLDOWN_SQL = """
WITH recent AS (SELECT * FROM player_results WHERE season > 2016),
t AS (SELECT player, season FROM recent WHERE player IS NOT NULL
      GROUP BY ALL ORDER BY count(*) DESC, player, season LIMIT 1)
SELECT tournament_name, course, strokes, made_cut, finish, sg_total, sg_putt, sg_arg, sg_app,
       sg_ott
FROM recent r JOIN t ON r.player = t.player AND r.season = t.season
"""

ISOLATED_PLAYER_GAPS_SQL = f"""
WITH cleaned AS ({CLEANED_RESULTS_SQL}),
tracked AS (SELECT DISTINCT tournament_id FROM cleaned
            WHERE sg_total IS NOT NULL AND NOT isnan(sg_total))
SELECT season, player_id, min(player) AS player, count(*) AS tournaments_played,
       count(DISTINCT c.tournament_id) FILTER (WHERE t.tournament_id IS NOT NULL)
         AS tracked_tournaments
FROM cleaned c LEFT JOIN tracked t ON c.tournament_id = t.tournament_id
WHERE player_id IS NOT NULL
GROUP BY season, player_id
HAVING count(sg_total) = 0 AND tracked_tournaments > 0
"""

PROFILE_SHAPE_SQL = """
SELECT CAST(column_index AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                      WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                      ELSE lower(data_type) END AS data_type,
       (SELECT count(*) FROM player_results) AS row_count
FROM duckdb_columns() WHERE table_name = 'player_results'
"""


PROFILE_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, count(*) FILTER (WHERE {n} IS NULL"
    + (f" OR isnan({n})" if t == "double" else "") + ") AS missing FROM player_results"
    for n, t in RAW_RESULT_FIELDS)

NAN_VALUE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT tournament_id, player_id, season, '{n}' AS column_name FROM player_results "
    f"WHERE isnan({n})" for n, t in RAW_RESULT_FIELDS if t == "double")

DUPLICATE_KEY_CONFLICT_FIELDS_SQL = f"""
WITH d AS ({DUPLICATE_KEY_ROWS_SQL.replace(
    "SELECT p.tournament_id, p.player_id, season, player, made_cut, no_cut, finish, strokes, "
    "sg_total", "SELECT p.*")})
SELECT * FROM (""" + " UNION ALL ".join(
    f"SELECT tournament_id, player_id, '{n}' AS column_name, "
    f"count(DISTINCT CAST({n} AS VARCHAR)) + max(CASE WHEN {n} IS NULL THEN 1 ELSE 0 END) "
    f"AS distinct_values FROM d GROUP BY tournament_id, player_id"
    for n, _ in RAW_RESULT_FIELDS if n not in RESULT_KEY) + ") WHERE distinct_values > 1"

APPROX_FREQUENT_COURSES_SQL = """
SELECT course, est_rows FROM (
  SELECT course, count(*) AS est_rows, sum(count(*)) OVER () AS n
  FROM player_results GROUP BY course)
WHERE est_rows >= 0.05 * n
"""

COURSE_SPELLING_MAP_SQL = """
SELECT course, first_value(course) OVER (PARTITION BY lower(trim(course, ' '))
                                         ORDER BY rows DESC, course) AS standard_course, rows
FROM (SELECT course, count(*) AS rows FROM player_results WHERE course IS NOT NULL GROUP BY course)
"""
