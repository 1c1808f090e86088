"""Forecasting who makes the cut, from what was known before each event.

A start is described by the player's earlier starts only: cuts made and strokes gained, over the
whole career and lately. A logistic regression learns from all earlier seasons what these say
about the cut, and is applied to the latest season.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairway.functions import is_number
from fairway.operators.joins import materialize
from fairway.plans.golf import cleaned_results

log = logging.getLogger(__name__)

#: Starts that count as lately.
RECENT_DAYS = 15
#: A player's own record weighs as much as the general one after so many starts.
PRIOR_STARTS = 6
FEATURES = ["career_cuts", "recent_cuts", "career_gain", "recent_gain", "experience"]


def with_record(starts: DataFrame, cut_rate: float) -> DataFrame:
    """``starts`` with what the player had shown on earlier dates (``FEATURES``).

    Shares of cuts made are drawn towards ``cut_rate`` and strokes gained towards 0, the more so
    the fewer starts they rest on; a player without any earlier start has exactly those.
    """
    decided = (F.col("no_cut") == 0) & F.col("made_cut").isNotNull()
    tracked = is_number("sg_total")
    days = starts.groupBy("player_id", "date").agg(
        F.sum(F.when(decided, F.col("made_cut"))).alias("cuts"), F.count_if(decided).alias("decided"),
        F.sum(F.when(tracked, F.col("sg_total"))).alias("gain"), F.count_if(tracked).alias("tracked"),
        F.collect_list(F.struct(*[c for c in starts.columns if c not in ("player_id", "date")])).alias("starts"))
    before = Window.partitionBy("player_id").orderBy("date")

    def so_far(column: str, first: int) -> Column:
        return F.coalesce(F.sum(column).over(before.rowsBetween(first, -1)), F.lit(0))

    features = {"experience": F.log1p(so_far("decided", Window.unboundedPreceding))}
    for span, first in (("career", Window.unboundedPreceding), ("recent", -RECENT_DAYS)):
        rate = (so_far("cuts", first) + PRIOR_STARTS * cut_rate) / (so_far("decided", first) + PRIOR_STARTS)
        features[f"{span}_cuts"] = F.ln((rate + 0.01) / (1.01 - rate))
        features[f"{span}_gain"] = so_far("gain", first) / (so_far("tracked", first) + PRIOR_STARTS)
    # A day's starts travel with it, so the rows are dealt out by player once and not joined again.
    return days.select("player_id", "date", "starts", *[c.alias(n) for n, c in features.items()]).select(
        "player_id", "date", *features, F.inline("starts"))


def build_cut_forecast(cleaned: DataFrame) -> DataFrame:
    """The chance that each player makes the cut, for the starts of the latest season.

    Starts in events without a cut are not forecast, but their strokes gained count for later
    events. What the model learns comes from earlier seasons alone, and a start's features from
    earlier dates, so no result changes a forecast for its own day or before. Without an earlier
    season there are no rows; without a known cut in them every chance is 0.5.
    """
    starts = materialize(cleaned.where("tournament_id is not null and player_id is not null and date is not null").select(
        "season", "tournament_id", "player_id", "date", "no_cut", "made_cut", "sg_total"))
    forecast = ["season", "tournament_id", "player_id", "made_cut"]
    with_cut = starts.where("no_cut = 0")
    latest = with_cut.agg(F.max("season")).first()[0]
    earlier = starts.where(F.col("season") < F.lit(latest))
    known = earlier.where("no_cut = 0").agg(F.count(F.lit(1)), F.avg("made_cut")).first()
    if not known[0]:
        return with_cut.limit(0).select(*forecast, F.lit(0.5).alias("cut_probability"))
    rate = 0.5 if known[1] is None else known[1]
    asked = with_record(starts, rate).where("no_cut = 0").where(F.col("season") == latest)
    if rate in (0.0, 1.0) or known[1] is None:
        return asked.select(*forecast, F.lit(float(rate)).alias("cut_probability"))
    # Stored, because the regression reads it more than once.
    records = materialize(with_record(earlier, rate).where("no_cut = 0 and made_cut is not null").select("made_cut", *FEATURES))
    learnt = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(records)
    model = LogisticRegression(labelCol="made_cut", regParam=1e-4, maxIter=50).fit(learnt)
    score = sum((float(w) * F.col(name) for w, name in zip(model.coefficients, FEATURES)), F.lit(float(model.intercept)))
    chances = materialize(asked.select(*forecast, (1 / (1 + F.exp(-score))).alias("cut_probability")))
    error, constant, rows = chances.where("made_cut is not null").agg(
        F.avg(F.pow(F.col("cut_probability") - F.col("made_cut"), 2)), F.avg(F.pow(rate - F.col("made_cut"), 2)),
        F.count(F.lit(1))).first()
    if rows:
        log.info("cut forecast for %d: squared error %.4f over %d starts, %.4f with the earlier seasons' share alone",
                 latest, error, rows, constant)
    return chances


def cut_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each player of the latest season makes the cut of each event."""
    return build_cut_forecast(cleaned_results(spark, root))
