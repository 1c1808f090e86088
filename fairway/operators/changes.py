"""Change-feed operators: exactly-once ingest, latest change per key, and merging.

A feed is delivered at least once, so a change may arrive twice with the same id. The
latest change of a key is chosen by an explicit ordering (not arrival order), which
makes replays and out-of-order delivery give the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairway.operators.joins import DEFAULT_BROADCAST_ROWS, join_side_table


def distinct_changes(feed: DataFrame, id_col: str = "change_id") -> DataFrame:
    """One row per change id; redelivered copies are identical, so any copy will do."""
    return feed.dropDuplicates([id_col])


def latest_per_key(changes: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The latest change of each key: greatest ``order`` values, compared left to right.

    ``max_by`` aggregates map-side, so a key with many changes costs one partial row per
    task. Spark sorts each task's changes by key for it.
    """
    payload = [c for c in changes.columns if c not in keys]
    latest = F.max_by(F.struct(*payload), F.struct(*order)).alias("_latest")
    return changes.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def existing_keys(base: DataFrame, candidate_keys: DataFrame, keys: Sequence[str],
                  max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The candidate keys that occur in ``base``, each once.

    The candidate set (keys of a change feed) is the side table: the large base table is
    only filtered against it, never shuffled whole.
    """
    hits = join_side_table(base.select(*keys), candidate_keys.select(*keys).distinct(),
                           list(keys), "left_semi", max_broadcast_rows)
    return hits.distinct()


def apply_latest(base: DataFrame, latest: DataFrame, keys: Sequence[str], columns: Sequence[str],
                 op_col: str = "op", delete_op: str = "delete",
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Merge the latest change per key into ``base``, projected to ``columns``.

    Keys without a change keep all their base rows (repeated and NULL-key rows too); a
    deleted key has no row; an upserted key has exactly one row, taken from the change.
    Applying the same changes again gives the same table.
    """
    changed = latest.select(*keys)
    kept = join_side_table(base.select(*columns), changed, list(keys), "left_anti",
                           max_broadcast_rows)
    upserts = latest.where(F.col(op_col) != delete_op).select(*columns)
    return kept.unionByName(upserts)


def is_op(op: str, op_col: str = "op") -> Column:
    return F.col(op_col) == op
