"""The stages in turn on the stored documents."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_only_remove(spark, sf0001):
    source = docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.stored(stage(spark, docs, sf0001), "test")
        assert out.dtypes == source.dtypes, name
        assert 0.5 * docs.count() < out.count() <= docs.count(), name
        assert out.join(docs, "doc_id", "left_anti").isEmpty()
        docs = out
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_a_document_delivered_again_is_kept_once(spark):
    """Made-up documents; one comes three times, and one id has two texts."""
    texts = [" ".join(f"w{i}x{k}" for k in range(50)) for i in range(4)]
    rows = [(1, texts[0])] * 3 + [(2, texts[1]), (3, texts[2]), (3, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, got)) == sorted(set(rows))


def test_an_id_with_a_copied_and_an_own_text(spark):
    """Made-up documents: id 3 has a copy of document 1 and a text of its own, two rows have no id."""
    texts = [" ".join(f"w{i}x{k}" for k in range(50)) for i in range(4)]
    rows = [(1, texts[0]), (3, texts[0]), (3, texts[1]), (None, texts[2]), (None, texts[3]), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(map(str, got)) == sorted(map(str, [rows[0], *rows[2:]]))


def test_columns_named_like_those_of_the_stages(spark, sf0001):
    named = "doc_id", "text", "toxicity", "lines_removed", "row", "number", "kept", "place"
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").withColumns(
        {name: F.lit("mine") for name in named[2:]})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf0001), "test")
        assert tuple(docs.columns) == named, name
        assert [tuple(r) for r in docs.select(*named[2:]).distinct().collect()] == [("mine",) * 6], name
