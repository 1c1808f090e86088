"""Finding license names and license notices in documents by voting along diagonals.

Every run of a few words of a document is looked up among the runs of known license texts.
A run that begins at word ``p`` of the document and word ``q`` of a license text votes for the
diagonal ``p - q``: the place where the whole text would begin. A copy gathers its votes on one
diagonal, an edited copy on a few neighbouring ones, which are merged and then verified by
the share of the license text that their runs cover.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words of a looked-up run; a license text of fewer words is looked up as a whole.
RUN_WORDS = 4
#: Share of a license text that a place must cover.
LEAST_SHARE = 0.7
#: A copy may have one word in so many inserted or left out; shorter texts must stand word by word.
EDITED_WORDS = 10

#: Names of licenses that are reported wherever they stand, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Further names, and the opening sentences of license notices, with their labels.
NOTICES = {
    "apache license version 2 0": "apache-2.0",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "all rights reserved": "all-rights-reserved",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files the software to deal in the software without restriction including without limitation"
    " the rights to use copy modify merge publish distribute sublicense and or sell copies of the software": "mit",
    "unless required by applicable law or agreed to in writing software distributed under the license is"
    " distributed on an as is basis without warranties or conditions of any kind either express or implied": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
    " public license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that"
    " the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
    " granted": "isc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

#: Anything in ASCII but digits and lower-case letters parts words.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lowered, BREAKS), "")


def _hashed(words: list[Column]) -> Column:
    return F.when(words[-1].isNotNull(), F.xxhash64(*words))


def _license_runs(spark: SparkSession, texts: Mapping[str, str], run_words: int) -> tuple[DataFrame, list[int]]:
    """``license, label, size, place, run, key``: the runs of every license text, each an array
    of words that begins at word ``place``; and the lengths that runs have."""
    rows, lengths = [], set()
    for text, label in texts.items():
        words = [w for w in re.split(BREAKS, text.translate(str.maketrans(_UPPER, _UPPER.lower()))) if w]
        length = min(run_words, len(words))
        if length:
            lengths.add(length)
            rows += [(text, label, len(words), place, words[place:place + length])
                     for place in range(len(words) - length + 1)]
    names = ["license", "label", "size", "place", "run"]
    table = F.from_json(F.lit(json.dumps([dict(zip(names, row)) for row in rows])),
                        "array<struct<license:string,label:string,size:int,place:int,run:array<string>>>")
    key = F.coalesce(*[F.when(F.size("run") == k, _hashed([F.col("run")[i] for i in range(k)])) for k in lengths])
    return spark.range(1).select(F.inline(table)).withColumn("key", key), sorted(lengths)


def find_licenses(docs: DataFrame, texts: Mapping[str, str] | None = None, run_words: int = RUN_WORDS,
                  least_share: float = LEAST_SHARE) -> DataFrame:
    """``doc_id, n_words, places`` for every row of ``doc_id, text``.

    ``places`` lists where a license text stands: ``license, label``, its ``first`` and ``last``
    word in the document (counted from 0), and the ``share`` of the license text found there. A
    text of fewer than ``EDITED_WORDS`` words is found only word by word; a longer one also with
    some words changed, inserted or left out. ``texts`` maps license texts to their labels
    (``PHRASES`` and ``NOTICES`` if not given) and is sent to every task.

    Words are runs of digits, letters and characters beyond ASCII; A-Z is read as a-z. A NULL
    or empty text has no words and no places. Rows that share ``doc_id`` and ``text`` get the
    same places each; a NULL ``doc_id`` is kept. Other columns are not looked at.
    """
    known, lengths = _license_runs(docs.sparkSession, {**NOTICES, **PHRASES} if texts is None else texts, run_words)
    # Compared as a struct, in which NULL equals NULL.
    docs = docs.select(F.struct("doc_id", F.xxhash64("text").alias("body")).alias("doc"),
                       _words(F.col("text")).alias("words"))

    later = [F.slice("words", k + 1, F.size("words")).alias(f"w{k}") for k in range(1, run_words)]
    placed = docs.select("doc", F.posexplode(F.arrays_zip(F.col("words").alias("w0"), *later)).alias("at", "w"))
    words = [F.col(f"w.w{k}") for k in range(run_words)]
    runs = placed.select("doc", "at", "w", F.explode(F.array(*[_hashed(words[:k]) for k in lengths])).alias("key"))
    votes = (
        runs.join(F.broadcast(known), "key").where(F.slice(F.array(*words), 1, F.size("run")) == F.col("run"))
        .groupBy("doc", "license", "label", "size", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.collect_set(F.struct("place", F.size("run").alias("length"))).alias("runs"))
    )

    # Neighbouring diagonals are one place: each goes to the group of the one before it.
    in_order = Window.partitionBy("doc", "license").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order) > F.floor(F.col("size") / EDITED_WORDS)
    found = F.transform("runs", lambda r: F.struct(
        (F.col("diagonal") + r["place"]).alias("first"), (F.col("diagonal") + r["place"] + r["length"] - 1).alias("last"),
        F.sequence(r["place"], r["place"] + r["length"] - 1).alias("covered")))
    grouped = (
        votes.withColumn("start", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("group", F.sum("start").over(in_order))
        .groupBy("doc", "license", "label", "size", "group").agg(F.flatten(F.collect_list(found)).alias("found"))
    )
    share = F.size(F.array_distinct(F.flatten("found.covered"))) / F.col("size")
    places = (
        grouped.withColumn("share", share)
        .where(F.col("share") >= F.when(F.col("size") < EDITED_WORDS, 1.0).otherwise(least_share))
        .groupBy("doc").agg(F.sort_array(F.collect_list(F.struct(
            F.array_min("found.first").alias("first"), F.array_max("found.last").alias("last"),
            "license", "label", "share"))).alias("places"))
    )
    none = F.array().cast(places.schema["places"].dataType)
    return docs.select("doc", F.size("words").cast("long").alias("n_words")).join(places, "doc", "left").select(
        "doc.doc_id", "n_words", F.coalesce("places", none).alias("places"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Which licenses every document names or quotes, and where the well-known names stand."""
    found = find_licenses(spark.read.parquet(f"{root}/documents.parquet"))
    named = F.filter("places", lambda p: p["license"].isin(*PHRASES))
    starts = F.transform("named", lambda p: p["first"].cast("long"))

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{places}.label"))), ",")

    return found.withColumn("named", named).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("named").alias("base_labels"), labels("places").alias("labels"),
        F.coalesce(F.array_max("places.share"), F.lit(0.0)).alias("score"), "places")
