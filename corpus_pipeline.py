"""From raw documents to packed training sequences, one written table a stage.

``STAGES`` lists the stages in order. Each takes (spark, documents so far, data folder) and
returns the documents it keeps with all their columns; the last returns packed sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.llm.decontamination import find_benchmark_copies
from fairway.llm.lines import drop_repeated_passages
from fairway.llm.near_duplicates import find_near_duplicates
from fairway.llm.packing import pack_documents
from fairway.llm.storage import stored
from fairway.llm.toxicity import fit_toxicity, with_toxicity
from fairway.operators.joins import join_side_table


def as_rows(docs: DataFrame) -> DataFrame:
    """``docs`` as one column ``row`` next to ``doc_id`` and ``text``, whatever columns it has."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def without_found(docs: DataFrame, find: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    """``docs`` without the rows that ``find`` names.

    It gets each row under a number of its own as ``doc_id``, because rows may share an id or
    have none, and one of them may have to go while another stays.
    """
    rows = stored(as_rows(docs).select(F.monotonically_increasing_id().alias("number"), "row"), name)
    found = find(rows.select(F.col("number").alias("doc_id"), "row.text"))
    return join_side_table(rows, found.select(F.col("doc_id").alias("number")).distinct(), "number", "left_anti").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents more likely ordinary than toxic, by a model fitted on the labelled ones."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_toxicity(as_rows(docs), model).where("toxicity < 0.5").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the later places of repeated passages; those that were nothing else go."""
    cut = drop_repeated_passages(as_rows(docs))
    emptied = (F.col("lines_removed") > 0) & (F.trim(F.translate("text", "\n\t\r", "   ")) == "")
    return cut.where(F.coalesce(~emptied, F.lit(True))).select(
        *["text" if name == "text" else F.col("row")[name].alias(name) for name in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates, and all that have none."""
    return without_found(docs, lambda rows: find_near_duplicates(rows).where("not kept"), "near-duplicate-rows")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return without_found(docs, lambda rows: find_benchmark_copies(rows, items), "benchmark-rows")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All remaining documents as token ids in sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
