"""Table profiling: shape, missing values, summary statistics and quantiles.

Every profile is one aggregation pass whose single result row is unpivoted with
``inline``; nothing is collected to the driver, and column names and types come from
the schema, which Spark already holds on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from fairway.functions import is_missing

QUARTILES = [0.25, 0.5, 0.75]
DESCRIBE_STATISTICS = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def shape(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, Spark SQL type and the table's rows."""
    cols = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"))
        for i, f in enumerate(df.schema.fields)])
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.inline(cols), "row_count")


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column: NULL, or NaN in floating-point columns."""
    aggs = [F.count_if(is_missing(c, _is_float(df, c))).alias(f"m{i}")
            for i, c in enumerate(df.columns)]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing"))
                      for i, c in enumerate(df.columns)])
    return df.agg(*aggs).select(F.inline(pairs))


def describe(df: DataFrame, columns: Sequence[str], label: str | None = "column_name") -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column.

    Quartiles are exact, interpolated at position p * (n - 1) of the sorted values, the
    pandas convention. Spark's exact percentile keeps a count per distinct value, which
    is cheap for counts and scores; use ``approx_quantiles`` for continuous columns at
    very large scale. Statistics of an empty column are NULL, except count = 0.
    """
    aggs: list[Column] = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.count(v).cast("double").alias(f"n{i}"), F.avg(v).alias(f"a{i}"),
                 F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"),
                 F.percentile(v, F.array(*[F.lit(p) for p in QUARTILES])).alias(f"q{i}"),
                 F.max(v).alias(f"hi{i}")]
    rows = []
    for i, c in enumerate(columns):
        values = [F.col(f"n{i}"), F.col(f"a{i}"), F.col(f"s{i}"), F.col(f"lo{i}"),
                  F.col(f"q{i}")[0], F.col(f"q{i}")[1], F.col(f"q{i}")[2], F.col(f"hi{i}")]
        for stat, value in zip(DESCRIBE_STATISTICS, values):
            fields = [F.lit(stat).alias("statistic"), value.alias("value")]
            if label:
                fields.insert(0, F.lit(c).alias(label))
            rows.append(F.struct(*fields))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def exact_quantiles(df: DataFrame, column: str, probabilities: Sequence[float]) -> DataFrame:
    """Interpolated quantiles (pandas' default), one row per probability."""
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    q = df.agg(F.percentile(F.col(column).cast("double"), probs).alias("q"))
    return q.select(F.inline(F.arrays_zip(probs.alias("probability"), F.col("q").alias(
        "quantile"))))


def approx_quantiles(df: DataFrame, column: str, probabilities: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Quantiles from a mergeable sketch: each is a value of the column whose rank is
    within ``1/accuracy`` of ``p * n``. One pass, bounded memory per task."""
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    q = df.agg(F.percentile_approx(column, probs, accuracy).alias("q"))
    return q.select(F.inline(F.arrays_zip(probs.alias("probability"), F.col("q").alias(
        "quantile"))))


def nan_cells(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """One row per (row, floating-point column) holding NaN; NULL is not NaN."""
    floats = [c for c in df.columns if _is_float(df, c)]
    names = F.array_compact(F.array(*[F.when(F.isnan(c), F.lit(c)) for c in floats]))
    return df.select(*id_columns, F.explode(names).alias("column_name"))


def missing_rate(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows, missing values (NULL or NaN) and their share, per ``by`` group."""
    miss = is_missing(column, _is_float(df, column))
    g = df.groupBy(*by) if by else df
    return g.agg(F.count(F.lit(1)).alias("rows"), F.count_if(miss).alias("missing")).withColumn(
        "missing_share", F.try_divide(F.col("missing").cast("double"), F.col("rows")))
