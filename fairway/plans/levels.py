"""When a player's level changed for good."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.functions import is_number
from fairway.plans.golf import cleaned_results

SCHEMA = "player_id long, stretch int, first_date string, last_date string, starts long, level double"

#: Starts whose series are cut together; the working arrays grow with them.
STARTS_AT_ONCE = 100_000


def best_cuts_of_all(series: list[np.ndarray], prices: np.ndarray) -> list[list[int]]:
    """Where to begin each stretch of every series so that the squared distances from the
    stretches' means plus the series' price for every stretch are least; of equal totals the one
    with fewer stretches, then with the earlier first cut that differs.

    Works from the end: the best way to cut the rest of a series after each place is known.
    A place that even without its price does no better than the present one never will. All
    series take each step together, the longest first, so those still at work lead the arrays.
    """
    order = sorted(range(len(series)), key=lambda i: -len(series[i]))
    lengths = np.array([len(series[i]) for i in order])
    prices = np.asarray(prices, dtype=np.float64)[order]
    last = np.cumsum(lengths + 1) - 1
    sums = np.concatenate([np.concatenate([[0], np.cumsum(series[i])]) for i in order])
    squares = np.concatenate([np.concatenate([[0], np.cumsum(series[i] * series[i])]) for i in order])
    size = len(sums)
    total, stretches, following = np.zeros(size), np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
    ends, counts = last.copy(), np.ones(len(order), dtype=np.int64)
    for step in range(1, lengths[0] + 1):
        live = int(np.searchsorted(-lengths, -step, side="right"))
        counts = counts[:live]
        ends = ends[:counts.sum()]
        first, start = np.cumsum(counts) - counts, last[:live] - step
        begin = np.repeat(start, counts)
        spread = squares[ends] - squares[begin] - (sums[ends] - sums[begin]) ** 2 / (ends - begin)
        costs = total[ends] + np.maximum(spread, 0)
        least = np.minimum.reduceat(costs, first)
        slack = 1e-9 * (1 + np.abs(least))
        equal = costs <= np.repeat(least + slack, counts)
        fewest = np.minimum.reduceat(np.where(equal, stretches[ends] * size + ends, np.iinfo(np.int64).max), first)
        total[start] = least + prices[:live]
        stretches[start], following[start] = fewest // size + 1, fewest % size
        kept = costs <= np.repeat(total[start] + slack, counts)
        counts = np.add.reduceat(kept, first, dtype=np.int64)
        ends = np.insert(ends[kept], np.cumsum(counts), start)
        counts += 1
    found: list[list[int]] = [[] for _ in series]
    for i, n, end in zip(order, lengths, last):
        place = end - n
        while place < end:
            found[i].append(int(place - end + n))
            place = following[place]
    return found


def best_cuts(values: np.ndarray, price: float) -> list[int]:
    """``best_cuts_of_all`` for one series."""
    return best_cuts_of_all([values], np.array([price]))[0]


def build_player_level_changes(cleaned: DataFrame) -> DataFrame:
    """Each player's starts in order, cut into stretches of one level of strokes gained.

    A stretch costs twice the variance of all results times the logarithm of the player's starts,
    so a level must last or differ much to count. A player's series is one task's work.
    """
    starts = cleaned.where("player_id is not null and tournament_id is not null and date is not null").where(
        is_number("sg_total")).select("player_id", "date", "tournament_id", "sg_total")
    variance = starts.agg(F.var_pop("sg_total")).first()[0]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.list_value_length(batch.column("values")).to_numpy())
            at = 0
            while at < len(ends):
                to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + STARTS_AT_ONCE, side="right")))
                yield stretches(batch.slice(at, to - at))
                at = to

    def stretches(players: pa.RecordBatch) -> pa.RecordBatch:
        lengths = pc.list_value_length(players.column("values")).to_numpy()
        values, dates = players.column("values").flatten().to_numpy(), players.column("dates").flatten()
        offsets = np.cumsum(lengths) - lengths
        found = best_cuts_of_all(np.split(values, offsets[1:]), 2 * variance * np.log(lengths))
        firsts = np.concatenate([np.array(cuts) + offset for cuts, offset in zip(found, offsets)])
        ends = np.append(firsts[1:], len(values))
        owner = np.repeat(np.arange(len(found)), [len(cuts) for cuts in found])
        return pa.RecordBatch.from_arrays([
            players.column("player_id").take(pa.array(owner)),
            pa.array(np.concatenate([np.arange(1, len(cuts) + 1) for cuts in found]), pa.int32()),
            dates.take(pa.array(firsts)), dates.take(pa.array(ends - 1)), pa.array(ends - firsts, pa.int64()),
            pa.array([values[a:b].mean() for a, b in zip(firsts, ends)], pa.float64())],
            ["player_id", "stretch", "first_date", "last_date", "starts", "level"])

    series = starts.groupBy(F.col("player_id").cast("long").alias("player_id")).agg(
        F.sort_array(F.collect_list(F.struct("date", "tournament_id", F.col("sg_total").cast("double").alias("sg_total")))).alias("series"))
    return series.select("player_id", F.col("series.date").alias("dates"), F.col("series.sg_total").alias("values")).mapInArrow(cut, SCHEMA)


def player_level_changes(spark: SparkSession, root: str) -> DataFrame:
    """When each player's level changed for good, within or between seasons."""
    return build_player_level_changes(cleaned_results(spark, root))
