"""Rendering dialogues once from each speaker's side.

For every participant of a conversation the whole dialogue is written out with that speaker
as the assistant and everybody else as a named user. Spans mark the text that the assistant
says, which is what a model should learn from that rendering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.operators.joins import join_side_table

#: Turn numbers that one rendering covers; longer dialogues come in several parts.
PART_TURNS = 512
#: Longer dialogues whose speakers and system turns are sent to every task at most.
SENT_DIALOGUES = 1000
SYSTEM = "system"
END = "<|end|>\n"


def _header(turn: Column, assistant: Column) -> Column:
    return (F.when(turn["speaker"] == assistant, "<|assistant|>\n")
            .when(turn["speaker"] == SYSTEM, "<|system|>\n")
            .otherwise(F.concat(F.lit("<|user "), turn["speaker"], F.lit("|>\n"))))


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Render ``conv_id, turn, role, text`` once for each speaker of each conversation.

    Returns ``conv_id, part, assistant`` (whose side it is), ``text``, ``trained`` (an array of
    ``start, end`` character spans of what the assistant says, with its end mark) and
    ``n_turns``. System turns are shown to everybody and are nobody's side. A part covers
    ``part_turns`` turn numbers and is rendered for all who speak in the dialogue, with the
    system turns of earlier parts in front. Turns with one number follow each other by role, then text; repeated rows count once. A NULL role is the
    speaker ``unknown``, a NULL text is empty, a NULL turn number comes first; rows without a
    ``conv_id`` belong to no dialogue and are left out. ``<|`` in a text or name is written
    ``< |``, so no turn can pass for another speaker's.
    """
    def plain(column: str) -> Column:
        return F.replace(F.col(column).cast("string"), F.lit("<|"), F.lit("< |"))

    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).cast("long").alias("part")
    turn = F.struct("turn", "speaker", "said")
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce(plain("role"), F.lit("unknown")).alias("speaker"),
        F.coalesce(plain("text"), F.lit("")).alias("said"))
    parts = (rows.distinct().groupBy("conv_id", part)
             .agg(F.sort_array(F.collect_list(turn)).alias("turns")))
    # A dialogue of one part has everything in it; only longer ones need to be looked at as a whole.
    longer = (rows.select("conv_id", part).groupBy("conv_id").agg(F.min("part").alias("first"), F.max("part").alias("last"))
              .where("first < last").select("conv_id"))
    whole = join_side_table(rows, longer, "conv_id", "left_semi").groupBy("conv_id").agg(
        F.collect_set("speaker").alias("speakers"),
        F.sort_array(F.collect_set(F.when(F.col("speaker") == SYSTEM, turn))).alias("system"))
    parts = join_side_table(parts, whole, "conv_id", "left", max_broadcast_rows=SENT_DIALOGUES)
    speakers = F.coalesce("speakers", F.array_distinct(F.transform("turns", lambda t: t["speaker"])))
    earlier = F.filter("system", lambda t: F.coalesce(F.floor(t["turn"] / part_turns), F.lit(0)) < F.col("part"))
    sides = (
        parts.withColumn("turns", F.coalesce(F.concat(earlier, "turns"), "turns"))
        .withColumn("assistant", F.explode(F.filter(speakers, lambda s: s != SYSTEM)))
    )
    assistant = F.col("assistant")
    text = F.array_join(F.transform("turns", lambda t: F.concat(_header(t, assistant), t["said"], F.lit(END))), "")

    def measured(so_far: Column, turn: Column) -> Column:
        start = so_far["at"] + F.length(_header(turn, assistant))
        end = start + F.length(turn["said"]) + len(END)
        own = F.when(turn["speaker"] == assistant, F.array(F.struct(start.alias("start"), end.alias("end"))))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.coalesce(own, none)).alias("spans"))

    none = F.array().cast("array<struct<start:int,end:int>>")
    spans = F.aggregate("turns", F.struct(F.lit(0).alias("at"), none.alias("spans")), measured)
    return sides.select("conv_id", "part", "assistant", text.alias("text"), spans["spans"].alias("trained"),
                        F.size("turns").alias("n_turns"))


def conversation_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation rendered from the side of each of its speakers."""
    return rotate_perspectives(spark.read.parquet(f"{root}/conversations.parquet"))
