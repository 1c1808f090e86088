"""Column layout of the raw results export and of the derived tables."""

from __future__ import annotations

from pyspark.sql.types import StructType

# The 37 fields of one results export line, in file order, as (name, Spark SQL type).
# Names are the export's header names in snake_case; the three unnamed filler columns
# are empty in every export but must be declared to keep later fields aligned.
RAW_RESULT_FIELDS: list[tuple[str, str]] = [
    ("player_initial_last", "string"),
    ("tournament_id", "bigint"),
    ("player_id", "bigint"),
    ("hole_par", "int"),
    ("strokes", "int"),
    ("hole_dkp", "double"),
    ("hole_fdp", "double"),
    ("hole_sdp", "int"),
    ("streak_dkp", "int"),
    ("streak_fdp", "double"),
    ("streak_sdp", "int"),
    ("n_rounds", "int"),
    ("made_cut", "int"),
    ("pos", "double"),
    ("finish_dkp", "int"),
    ("finish_fdp", "int"),
    ("finish_sdp", "int"),
    ("total_dkp", "double"),
    ("total_fdp", "double"),
    ("total_sdp", "int"),
    ("player", "string"),
    ("unnamed_2", "string"),
    ("unnamed_3", "string"),
    ("unnamed_4", "string"),
    ("tournament_name", "string"),
    ("course", "string"),
    ("date", "string"),
    ("purse", "double"),
    ("season", "int"),
    ("no_cut", "int"),
    ("finish", "string"),
    ("sg_putt", "double"),
    ("sg_arg", "double"),
    ("sg_app", "double"),
    ("sg_ott", "double"),
    ("sg_t2g", "double"),
    ("sg_total", "double"),
]

FILLER_COLUMNS = ["unnamed_2", "unnamed_3", "unnamed_4"]
RESULT_KEY = ["tournament_id", "player_id"]

# Strokes-gained categories, in display order.
SG_CATEGORIES = ["putt", "arg", "app", "ott", "t2g", "total"]
COURSE_SG_CATEGORIES = ["total", "putt", "arg", "app", "ott"]

# Seasons after this one are kept: strokes-gained tracking is patchy before it.
FIRST_SEASON_EXCLUDED = 2016
# A player-season needs this many starts to get an average-based rank.
MIN_TOURNAMENTS_FOR_RANKING = 10

RAW_RESULT_DDL = ", ".join(f"`{n}` {t}" for n, t in RAW_RESULT_FIELDS)


def raw_result_schema() -> StructType:
    return StructType.fromDDL(RAW_RESULT_DDL)


def raw_column_names(include_filler: bool = True) -> list[str]:
    return [n for n, _ in RAW_RESULT_FIELDS if include_filler or n not in FILLER_COLUMNS]


def columns_of_type(type_name: str) -> list[str]:
    return [n for n, t in RAW_RESULT_FIELDS if t == type_name]
