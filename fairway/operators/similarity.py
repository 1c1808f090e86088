"""Joining texts that are alike, by the pieces of three letters that they share."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairway.operators.joins import join_side_table, materialize


def letter_pieces(text: Column) -> Column:
    """The distinct runs of three characters; a shorter text is its own only piece."""
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1))), lambda i: F.substr(text, i, F.lit(3)))
    return F.array_distinct(runs)


def texts_to_compare(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """``left_text, right_text`` of all pairs that can have a similarity of at least ``least``.

    If two texts are that similar, then some piece among the rarest of one is also among the
    rarest of the other, so only texts that share such a piece meet. Each text has its pieces
    marked in 64 bits as well. Every bit that differs stands for a piece that only one of the two
    has, so most pairs with too many of these go before their texts are looked at.
    """
    sides = materialize(left.select("text", F.lit("left").alias("side")).union(right.select("text", F.lit("right").alias("side")))
                        .where("text <> ''").distinct())
    pieces = sides.select("text", "side", F.explode(letter_pieces(F.col("text"))).alias("piece"))
    common = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("texts"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64("piece"), F.lit(64)).cast("int"))
    ranked = join_side_table(pieces, common, "piece", "inner").groupBy("text", "side").agg(
        F.sort_array(F.collect_list(F.struct("texts", "piece"))).alias("pieces"), F.bit_or(bit).alias("bits"))
    size = F.size("pieces")
    # Of n pieces at least n * least are shared, so one of the first n - n * least + 1 is.
    rare = F.slice("pieces", 1, size - F.ceil(size * F.lit(math.nextafter(least, 0))).cast("int") + 1)
    keyed = materialize(ranked.select("text", "side", "bits", size.alias("size"), F.explode(rare).alias("rare"))
                        .select("text", "side", "bits", "size", "rare.piece"))
    one, other = [keyed.where(F.col("side") == side).select("piece", *[F.col(c).alias(f"{side}_{c}") for c in ("text", "bits", "size")])
                  for side in ("left", "right")]
    # With n pieces in both texts together, at most n * (1 - least) / (1 + least) are in one only.
    differing = F.bit_count(F.col("left_bits").bitwiseXOR(F.col("right_bits")))
    most = (F.col("left_size") + F.col("right_size")) * ((1 - least) / (1 + least)) + 1e-6
    return join_side_table(other, one, "piece", "inner").where(differing <= most).select("left_text", "right_text").distinct()


def similar_texts(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """``left_text, right_text, similarity`` of all pairs with a similarity of at least ``least``:
    the pieces in both over the pieces in either.

    ``left`` and ``right`` have one column ``text``; NULL and empty texts have no partner. ``left``
    is best the smaller side. No pair is missed.
    """
    one, other = letter_pieces(F.col("left_text")), letter_pieces(F.col("right_text"))
    similarity = F.size(F.array_intersect(one, other)) / F.size(F.array_union(one, other))
    # Stored first: else Spark would work out the similarity before the cheaper tests.
    pairs = materialize(texts_to_compare(left, right, least))
    return pairs.withColumn("similarity", similarity).where(F.col("similarity") >= least)
