"""Packing keeps every token once, fills sequences, and gives the tokenizer's own ids."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fairway.llm.packing import WINDOW, PieceTokenizer, pack_documents, packed_sequences

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, length string"

#: Made-up texts with unusual white space and characters.
TEXTS = ["", None, "a b  c\n\nd \n e", " lead", "trail ", "x\n", "\n\n\n", "don't  stop\tnow",
         "a　b c\u0085 d", "é è à la", "😀 😀b", "a \x1c b", "x' s 's", "<|endoftext|> hi",
         "one two three " * 3000, "one two three " * 3000, "word " * 2047, "word " * 2048]


def expected_ids(texts):
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts],
                                                  add_special_tokens=False)]


def test_ids_equal_whole_text_encoding():
    got = PieceTokenizer(PATH).encode(pa.array(TEXTS))
    assert [list(map(int, x)) for x in got] == expected_ids(TEXTS)


def check_layout(rows, ids_by_doc):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    assert pieces.keys() == ids_by_doc.keys()
    for doc, want in ids_by_doc.items():
        got = []
        for r in sorted(pieces[doc], key=lambda r: r["start"]):
            assert r["start"] == len(got) and r["doc_tokens"] == len(want)
            got += list(np.frombuffer(r["token_ids"], "<u4"))
        assert got == want
    for held in sequences.values():
        at = 0
        for r in sorted(held, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at == WINDOW or at & (at - 1) == 0, at


@pytest.mark.parametrize("parts", [1, 5])
def test_every_id_lies_in_one_piece(spark, parts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], SCHEMA)
    rows = pack_documents(docs.repartition(parts), PATH).collect()
    check_layout(rows, {i: ids + [1] for i, ids in enumerate(expected_ids(TEXTS))})


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), PATH).count() == 0


def test_packed_sequences_of_the_documents_table(spark, sf0001):
    rows = packed_sequences(spark, sf0001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    ids = dict(zip(texts, expected_ids(texts.values())))
    assert sum(r.length for r in rows) == sum(map(len, ids.values())) + len(ids)
    for r in rows:
        piece = np.array((ids[r.doc_id] + [1])[r.start:r.start + r.length], "<u4").tobytes()
        assert r.ids_crc32 == zlib.crc32(piece)
