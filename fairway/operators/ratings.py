"""Strengths of entrants from the orders in which they finished (a Plackett-Luce model)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairway.operators.joins import materialize

#: Newton steps that solve an entrant's own equation; it converges from one side.
NEWTON_STEPS = 25
#: Rows in a pack of whole contests, and about as many for a shard of entrants.
PACK_ROWS = 1 << 18
#: What a row starts or is, in the order of a pack.
NEW_CONTEST, NEW_PLACE, PLACED = 1, 2, 4

PACKS = "pack long, shard int, who array<int>, marks array<tinyint>, entrants array<long>"
FIT = "entrant long, shard int, placed long, rows long, log double, share double, label long, relabelled int"


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def _flat(table: pa.Table, column: str) -> np.ndarray:
    """All values of a column of lists."""
    return table.column(column).combine_chunks().flatten().to_numpy()


def _offsets(table: pa.Table, column: str) -> np.ndarray:
    return np.append(0, np.cumsum(table.column(column).combine_chunks().value_lengths().to_numpy()))


def _pack(number: int, rows: pa.Table) -> pa.RecordBatch:
    """Whole contests as one row, and a row per shard with the entrants it has in them."""
    contest, entrant, shard, place = [rows.column(c).to_numpy() for c in ("contest", "entrant", "shard", "place")]
    new_contest = np.append(True, contest[1:] != contest[:-1])
    new_place = new_contest | np.append(True, place[1:] != place[:-1])
    marks = (NEW_CONTEST * new_contest + NEW_PLACE * new_place + PLACED * np.isfinite(place)).astype(np.int8)
    order = np.lexsort((entrant, shard))
    first = np.append(True, entrant[order][1:] != entrant[order][:-1])
    who = np.empty(len(order), np.int32)
    who[order] = np.cumsum(first) - 1
    entrants = entrant[order][first]
    shards, starts = np.unique(shard[order][first], return_index=True)
    none = len(shards)
    return pa.RecordBatch.from_pydict({
        "pack": np.full(none + 1, number), "shard": pa.array([None, *shards.tolist()], pa.int32()),
        "who": pa.array([who] + [None] * none, pa.list_(pa.int32())),
        "marks": pa.array([marks] + [None] * none, pa.list_(pa.int8())),
        "entrants": _lists(entrants, np.concatenate([[0], starts, [len(entrants)]]))})


def _packed(pack_rows: int):
    """Packs of rows that come in the order of their contests; a contest is never divided."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= pack_rows:
                rows = pa.Table.from_batches(held)
                contest = rows.column("contest").to_numpy()
                whole = int(np.searchsorted(contest, contest[-1]))
                if whole:
                    yield _pack(number, rows.slice(0, whole))
                    number += 1
                held, size = rows.slice(whole).to_batches(), rows.num_rows - whole
        if size:
            yield _pack(number, pa.Table.from_batches(held))

    return pack


def _routes(packs: pa.Table) -> pa.Table:
    """Each pack's entrants by their positions among all entrants of the shard."""
    _, at = np.unique(_flat(packs, "entrants"), return_inverse=True)
    return pa.table({"shard": packs.column("shard"), "pack": packs.column("pack"),
                     "at": _lists(at.astype(np.int32), _offsets(packs, "entrants"))})


def _told(fit: pa.Table, routes: pa.Table) -> pa.Table:
    """What a shard tells every pack about the entrants there."""
    fit, at, offsets = fit.sort_by("entrant"), _flat(routes, "at"), _offsets(routes, "at")
    return pa.table({"pack": routes.column("pack"), "shard": routes.column("shard"),
                     "strength": _lists(np.exp(fit.column("log").to_numpy())[at], offsets),
                     "label": _lists(fit.column("label").to_numpy()[at], offsets)})


def _shares(pack: pa.Table, told: pa.Table) -> pa.Table:
    """Each entrant's sum, over the pack's placed rows that it did not beat, of one over the
    strength of all who did not beat that row, and the smallest label that it met."""
    told = told.sort_by("shard")
    who, marks = _flat(pack, "who"), _flat(pack, "marks")
    strength, label, offsets = _flat(told, "strength"), _flat(told, "label"), _offsets(told, "strength")
    contests, places = np.flatnonzero(marks & NEW_CONTEST), np.flatnonzero(marks & NEW_PLACE)
    contest, place = np.cumsum(marks & NEW_CONTEST > 0) - 1, np.cumsum(marks & NEW_PLACE > 0) - 1
    # Rows run from the last place to the first in each contest.
    worse = np.append(0, np.cumsum(strength[who]))
    rivals = worse[np.append(places[1:], len(who))][place] - worse[contests][contest]
    passed = np.append(0, np.cumsum((marks & PLACED > 0) / rivals))
    share = passed[np.append(contests[1:], len(who))][contest] - passed[places][place]
    least = label.copy()
    np.minimum.at(least, who, np.minimum.reduceat(label[who], contests)[contest])
    return pa.table({"shard": told.column("shard"), "pack": told.column("pack"),
                     "share": _lists(np.bincount(who, share, len(strength)), offsets), "label": _lists(least, offsets)})


def _added(fit: pa.Table, parts: pa.Table) -> pa.Table:
    """The shard's entrants with what all packs answered."""
    fit, parts = fit.sort_by("entrant"), parts.sort_by("pack")
    at = _flat(parts, "at")
    label = fit.column("label").to_numpy()
    least = label.copy()
    np.minimum.at(least, at, _flat(parts, "label"))
    columns = {c: fit.column(c) for c in ("entrant", "shard", "placed", "rows", "log")}
    return pa.table(columns | {"share": np.bincount(at, _flat(parts, "share"), len(label)), "label": least,
                               "relabelled": (least < label).astype(np.int32)})


def strengths_from_orders(rows: DataFrame, contest: str, entrant: str, place: str, tolerance: float = 0.005,
                          max_rounds: int = 500, pack_rows: int = PACK_ROWS) -> DataFrame:
    """``entrant, strength, rows``: how likely each entrant is to finish ahead of others.

    ``rows`` holds an entrant's ``place`` in a ``contest`` (smaller is better, equal is a tie); a
    NULL place is behind all others. The strengths ``w`` maximise the sum, over rows with a place,
    of ``ln(w / sum of w over the contest's rows placed equal or worse)``, less half the sum of
    squares of all ``ln(w)``, which keeps strengths finite. Contests and entrants are whole numbers.

    Each round solves every entrant's equation while the others stand still, which always
    comes nearer to the one solution. What entrants take from each other in the gradient adds up
    to nothing and the last term has curvature 1, so no ``ln(w)`` is off by more than the largest
    part of the gradient; the fit ends within ``tolerance`` or fails.

    Contests lie in packs of about ``pack_rows`` rows, each whole in one task. A round sends only
    one number and one label for each entrant to a pack, and as many back.
    """
    rows = materialize(rows.select(
        F.col(contest).cast("long").alias("contest"), F.col(entrant).cast("long").alias("entrant"),
        F.coalesce(F.col(place).cast("double"), F.lit(float("inf"))).alias("place")).dropna())
    shards = rows.count() // pack_rows + 1
    shard = F.pmod(F.xxhash64("entrant"), F.lit(shards)).cast("int").alias("shard")
    packed = materialize(rows.select("*", shard).repartitionByRange(shards, "contest")
                         .sortWithinPartitions("contest", F.desc("place")).mapInArrow(_packed(pack_rows), PACKS))
    packs = packed.where("shard is null").select("pack", "who", "marks").groupBy("pack")
    routes = materialize(packed.where("shard is not null").select("shard", "pack", "entrants").groupBy("shard")
                         .applyInArrow(_routes, "shard int, pack long, at array<int>"))
    # In a group of entrants that met nobody outside it, the solution's ln(w) add up to zero.
    # Such a group has its smallest entrant as label, which spreads from round to round.
    fit = materialize(rows.groupBy("entrant").agg(F.count_if(F.col("place") < float("inf")).alias("placed"), F.count(F.lit(1)).alias("rows"))
                      .select("entrant", shard, "placed", "rows", F.lit(0.0).alias("log"), F.col("entrant").alias("label")))
    for _ in range(max_rounds):
        told = fit.select("shard", "entrant", "log", "label").groupBy("shard").cogroup(routes.groupBy("shard")).applyInArrow(
            _told, "pack long, shard int, strength array<double>, label array<long>")
        shares = packs.cogroup(told.groupBy("pack")).applyInArrow(
            _shares, "shard int, pack long, share array<double>, label array<long>")
        parts = routes.unionByName(shares, allowMissingColumns=True)
        fit = materialize(fit.groupBy("shard").cogroup(parts.groupBy("shard")).applyInArrow(_added, FIT))
        slope = F.col("placed") - F.col("share") * F.exp("log") - F.col("log")
        off, relabelled = fit.agg(F.max(F.abs(slope)), F.sum("relabelled")).first()
        if (off or 0.0) <= tolerance:
            return fit.select(F.col("entrant").alias(entrant), F.exp("log").alias("strength"), "rows")
        start = F.when(F.col("placed") > 0, F.ln(F.col("placed") / F.col("share"))).otherwise(0.0)
        pull = F.col("share")
        solved = F.aggregate(
            F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start,
            lambda x, _: x + (F.col("placed") - pull * F.exp(x) - x) / (pull * F.exp(x) + 1))
        fit = fit.withColumn("log", solved).drop("share", "relabelled")
        if not relabelled:
            centres = fit.groupBy("label").agg(F.avg("log").alias("centre"))
            fit = fit.join(centres, "label").withColumn("log", F.col("log") - F.col("centre")).drop("centre")
    raise RuntimeError(f"strengths may still be off by {off} after {max_rounds} rounds")
