"""Least-squares estimators built from Spark aggregates.

``ols_line`` is one aggregation pass with Spark's ``regr_*`` functions. ``two_way_effects``
fits additive row and column effects (player and course) exactly: row effects are
eliminated per row group inside the tasks, so only the column-by-column normal matrix,
whose size depends on the number of columns and not on the data, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairway.operators.joins import join_side_table, materialize

# The normal matrix has one row and column per level of the column factor; beyond this
# many levels it no longer fits comfortably in the driver's memory, and the iterative
# fit is used instead.
MAX_EFFECT_LEVELS = 5_000


def ols_line(df: DataFrame, y: str, x: str) -> DataFrame:
    """Fit ``y = intercept + slope * x``: one row with intercept, slope, n and r2.

    Everything but ``n`` is NULL when fewer than two rows remain or ``x`` is constant;
    ``r2`` is also NULL when ``y`` is constant.
    """
    fit_ok = (F.regr_count(y, x) >= 2) & (F.var_pop(x) > 0)
    return df.agg(
        F.when(fit_ok, F.regr_intercept(y, x)).alias("intercept"),
        F.when(fit_ok, F.regr_slope(y, x)).alias("slope"),
        F.regr_count(y, x).alias("n"),
        F.when(fit_ok & (F.var_pop(y) > 0), F.regr_r2(y, x)).alias("r2"))


def _normal_blocks(levels: int):
    """Per-partition contributions of row groups to the reduced normal equations."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = np.zeros((levels, levels))
        r = np.zeros(levels)
        for batch in batches:
            for idx, cnt, sums in zip(batch["idx"], batch["cnt"], batch["sums"]):
                idx = np.asarray(idx, dtype=np.int64)
                cnt = np.asarray(cnt, dtype=np.float64)
                sums = np.asarray(sums, dtype=np.float64)
                n, t = cnt.sum(), sums.sum()
                m[np.ix_(idx, idx)] -= np.outer(cnt, cnt) / n
                m[idx, idx] += cnt
                r[idx] += sums - cnt * t / n
        i, j = np.nonzero(m)
        yield pd.DataFrame({"i": np.concatenate([i, np.nonzero(r)[0]]),
                            "j": np.concatenate([j, np.full(np.count_nonzero(r), -1)]),
                            "v": np.concatenate([m[i, j], r[r != 0]])})
    return build


def _components(m: np.ndarray) -> list[np.ndarray]:
    """Connected groups of levels: two levels are linked when a row group has both."""
    n = len(m)
    parent = list(range(n))

    def find(a: int) -> int:
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in zip(*np.nonzero(m)):
        ra, rb = find(int(a)), find(int(b))
        if ra != rb:
            parent[ra] = rb
    groups: dict[int, list[int]] = {}
    for a in range(n):
        groups.setdefault(find(a), []).append(a)
    return [np.array(g) for g in groups.values()]


def two_way_effects(df: DataFrame, row: str, col: str, y: str,
                    max_levels: int = MAX_EFFECT_LEVELS) -> DataFrame:
    """Least-squares additive effects ``y ~ a[row] + b[col]``; returns ``col``, ``effect``
    and ``rows`` per column level.

    Within each connected group of levels the free constant is fixed by making the
    row-weighted mean of the column effects zero. Row effects are solved out per row
    group (a player's courses are at most the number of levels), so no pairs of rows are
    formed; each task adds its groups into one dense partial matrix. Beyond
    ``max_levels`` levels the dense matrix would not fit on the driver, and the fit runs
    as distributed alternating least squares instead (``two_way_effects_iterative``).
    """
    spark = df.sparkSession
    cells = df.groupBy(row, col).agg(F.count(F.lit(1)).alias("cnt"), F.sum(y).alias("s"))
    levels = cells.groupBy(col).agg(F.sum("cnt").alias("rows"))
    index = materialize(levels.withColumn(
        "idx", (F.row_number().over(Window.orderBy(col)) - 1).cast("long")))
    n_levels = index.count()
    if n_levels > max_levels:
        return two_way_effects_iterative(df, row, col, y)
    level_rows = dict(index.select("idx", "rows").collect())
    indexed = join_side_table(cells, index.select(col, "idx"), [col], "inner")
    groups = indexed.groupBy(row).agg(
        F.collect_list("idx").alias("idx"), F.collect_list("cnt").alias("cnt"),
        F.collect_list("s").alias("sums"))
    blocks = groups.mapInPandas(_normal_blocks(n_levels), "i long, j long, v double")
    entries = blocks.groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    m = np.zeros((n_levels, n_levels))
    r = np.zeros(n_levels)
    for i, j, v in entries:
        if j < 0:
            r[i] = v
        else:
            m[i, j] = v
    w = np.array([level_rows[a] for a in range(n_levels)], dtype=np.float64)
    effect = np.zeros(n_levels)
    for comp in _components(m):
        sub = m[np.ix_(comp, comp)]
        lhs = np.vstack([sub, w[comp][None, :]])
        rhs = np.concatenate([r[comp], [0.0]])
        effect[comp] = np.linalg.lstsq(lhs, rhs, rcond=None)[0]
    solved = spark.createDataFrame(
        [(int(a), float(effect[a]), int(w[a])) for a in range(n_levels)],
        "idx long, effect double, rows long")
    return index.join(solved.drop("rows"), "idx").select(col, "effect", "rows")


def connected_labels(pairs: DataFrame, row: str, col: str, max_rounds: int = 1000) -> DataFrame:
    """Label every column level with the smallest level index of its connected group.

    Groups link column levels through shared row groups; labels spread by alternating
    minimums over the (row, column) pairs until no label changes.
    """
    labels = materialize(pairs.select(col, "idx").distinct().withColumnRenamed("idx", "label"))
    for _ in range(max_rounds):
        per_row = pairs.join(labels, col).groupBy(row).agg(F.min("label").alias("label"))
        fresh = pairs.join(per_row, row).groupBy(col).agg(F.min("label").alias("new"))
        joined = materialize(fresh.join(labels, col))
        changed = joined.where(F.col("new") < F.col("label")).count()
        labels = joined.select(col, F.col("new").alias("label"))
        if changed == 0:
            return labels
    raise RuntimeError(f"connected groups not settled after {max_rounds} rounds")


def two_way_effects_iterative(df: DataFrame, row: str, col: str, y: str,
                              tolerance: float = 1e-9, max_rounds: int = 2000) -> DataFrame:
    """The same fit as ``two_way_effects`` for any number of column levels.

    Alternating least squares: row effects are the mean residual of each row group given
    the column effects, then column effects the mean residual given the row effects; each
    half-step is one aggregation over the (row, column) cells, so nothing grows on the
    driver. It stops when no column effect moves by more than ``tolerance``; each
    connected group is then centred to a row-weighted mean of zero.
    """
    cells = df.groupBy(row, col).agg(F.count(F.lit(1)).alias("cnt"), F.sum(y).alias("s"))
    levels = cells.groupBy(col).agg(F.sum("cnt").alias("rows"))
    index = levels.withColumn("idx", F.dense_rank().over(Window.orderBy(col)) - 1)
    cells = materialize(cells.join(index.select(col, "idx"), col))
    effects = materialize(levels.select(col, F.lit(0.0).alias("b")))
    for _ in range(max_rounds):
        a = cells.join(effects, col).groupBy(row).agg(
            ((F.sum("s") - F.sum(F.col("cnt") * F.col("b"))) / F.sum("cnt")).alias("a"))
        b = cells.join(a, row).groupBy(col).agg(
            ((F.sum("s") - F.sum(F.col("cnt") * F.col("a"))) / F.sum("cnt")).alias("b_new"))
        step = materialize(b.join(effects, col))
        moved = step.agg(F.max(F.abs(F.col("b_new") - F.col("b")))).first()[0] or 0.0
        effects = step.select(col, F.col("b_new").alias("b"))
        if moved <= tolerance:
            break
    else:
        raise RuntimeError(f"effects still move by {moved} after {max_rounds} rounds")
    labels = connected_labels(cells.select(row, col, "idx"), row, col)
    fitted = effects.join(levels, col).join(labels, col)
    group = Window.partitionBy("label")
    centre = F.sum(F.col("b") * F.col("rows")).over(group) / F.sum("rows").over(group)
    return fitted.select(col, (F.col("b") - centre).alias("effect"), "rows")
