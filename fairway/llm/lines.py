"""Removing passages that repeat, line by line, across and within documents.

Overlapping windows of consecutive lines are hashed, windows found more than once are
traced to their first place, and every later place is covered; a document keeps the lines
that no covered window touches. A window holds three lines, or fewer once they hold fifty
words, and windows are taken both from their first and up to their last line. So a repeated
run of lines goes as a whole when it has three lines or fifty words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_LINES = 3
LONG_WORDS = 50


def _windows(lines: Column, window_lines: int, long_words: int) -> Column:
    """Windows ``(start, end, key, check)`` over an array of ``(at, key, check, words)``."""
    def span(first: Column, others: list[Column]) -> Column:
        """How many lines a window takes that begins at ``first`` and goes on with ``others``."""
        size, words = F.lit(window_lines), F.lit(0)
        steps = []
        for k, line in enumerate([first, *others][:-1], 1):
            words = words + line["words"]
            steps.append((words >= long_words, k))
        for reached, k in reversed(steps):
            size = F.when(reached, k).otherwise(size)
        return size

    def window(start: Column, size: Column) -> Column:
        held = [F.when(size > k, F.get(lines, start + k)) for k in range(window_lines)]
        return F.struct(
            F.get(lines, start)["at"].alias("start"),
            F.get(lines, start + size - 1)["at"].alias("end"),
            F.xxhash64(*[x["key"] for x in held]).alias("key"),
            F.hash(*[x["check"] for x in held]).alias("check"),
        )

    def forward(line: Column, i: Column) -> Column:
        size = span(line, [F.get(lines, i + k) for k in range(1, window_lines)])
        return F.when(i + size <= F.size(lines), window(i, size))

    def backward(line: Column, i: Column) -> Column:
        size = span(line, [F.get(lines, i - k) for k in range(1, window_lines)])
        return F.when(i + 1 >= size, window(i - size + 1, size))

    both = F.array_union(F.transform(lines, forward), F.transform(lines, backward))
    return F.filter(both, lambda w: w.isNotNull())


def drop_repeated_passages(docs: DataFrame, window_lines: int = WINDOW_LINES,
                           long_words: int = LONG_WORDS) -> DataFrame:
    """``docs`` with the later places of every repeated passage cut from ``text``.

    The first place is the one in the smallest ``doc_id`` (NULL before all) and nearest the
    document's start. Lines are compared without the spaces around them; blank lines belong
    to no window and stay. All columns return, with ``lines_removed`` (0 where nothing
    repeats). A NULL text stays NULL, a text that repeats as a whole becomes empty, and rows
    that share ``doc_id`` and ``text`` count as one document and are cut alike.
    """
    def identity(frame: DataFrame) -> tuple[Column, Column]:
        return (F.coalesce(frame["doc_id"].cast("long"), F.lit(-(1 << 63))),
                F.xxhash64(frame["text"]))

    doc, body = identity(docs)
    lines = F.filter(
        F.transform(F.split("text", "\n"), lambda line, i: F.struct(
            i.alias("at"), F.xxhash64(F.trim(line)).alias("key"), F.hash(F.trim(line)).alias("check"),
            (F.length(F.trim(line)) - F.length(F.replace(F.trim(line), F.lit(" "))) + 1).alias("words"),
            (F.trim(line) == "").alias("blank"))),
        lambda line: ~line["blank"])
    places = (
        docs.where("text is not null").select(doc.alias("_doc"), body.alias("_body"), lines.alias("_lines"))
        .select("_doc", "_body", F.inline(_windows(F.col("_lines"), window_lines, long_words)))
    )
    place = F.struct("_doc", "_body", "start")
    repeated = (
        places.groupBy("key", "check").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first <> last").select("key", "check", "first")
    )
    covered = (
        places.join(repeated, ["key", "check"]).where(place != F.col("first"))
        .groupBy("_doc", "_body")
        .agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("start", "end")))).alias("_covered"))
    )
    joined = (docs.select(doc.alias("_doc"), body.alias("_body"), F.struct("*").alias("_row"))
              .join(covered, ["_doc", "_body"], "left"))
    text = F.col("_row.text")

    def without_covered(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_covered"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    # As a lambda's argument the split text is computed once and not for every line.
    cut = F.get(F.transform(F.array(F.split(text, "\n")), without_covered), 0)
    return joined.select(
        *[F.when(F.col("_covered").isNull(), text).otherwise(cut).alias("text")
          if name == "text" else F.col("_row")[name].alias(name) for name in docs.columns],
        F.coalesce(F.size("_covered"), F.lit(0)).alias("lines_removed"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its text after repeated passages are cut, and the lines removed."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return drop_repeated_passages(docs).select("doc_id", "text", "lines_removed")
