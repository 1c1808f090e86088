"""License search against a plain scan of the words."""

import random
import re

from fairway.llm.licenses import NOTICES, PHRASES, document_licenses, find_licenses
from tests.conftest import data_root

SCHEMA = "doc_id long, text string, label string, words string"
WORD = "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_places(text, phrases):
    words = plain_words(text)
    return sorted((at, phrase) for phrase in phrases for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split())


def run(spark, bodies, **options):
    frame = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(bodies)], SCHEMA)
    return {r.doc_id: r for r in find_licenses(frame, **options).collect()}


def test_names_equal_a_plain_scan(spark):
    rng = random.Random(3)
    pieces = ["GNU General Public License", "gnu general", "public", "MIT-License", "mit", "license", "CC BY", "cc",
              "by", "Apache\nLicense", "apache", "ÉTÉ", "x1", ", ", "K"]
    texts = [" ".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(80)]
    texts += [None, "", " .,", "cc by " * 3000, "apache licensé", "apache_license", "mit licensee"]
    got = run(spark, texts, texts=PHRASES)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i].n_words == len(plain_words(text))
        assert [(p.first, p.license) for p in got[i].places] == plain_places(text, PHRASES)
        assert all(p.share == 1 and p.last == p.first + len(p.license.split()) - 1 for p in got[i].places)


def test_edited_notice(spark):
    notice = next(t for t, label in NOTICES.items() if label == "mit")
    words = notice.split()
    edited = words[:10] + ["really"] + words[10:30] + words[31:40] + ["other"] + words[41:]
    half = words[:len(words) // 2]
    texts = [" ".join(["start"] * 5 + edited + ["end"] + words), " ".join(half), " ".join(reversed(words))]
    got = run(spark, texts)
    assert [(p.first, p.last, p.label) for p in got[0].places] == [
        (5, 4 + len(edited), "mit"), (6 + len(edited), 5 + len(edited) + len(words), "mit")]
    assert 0.7 <= got[0].places[0].share < 1 == got[0].places[1].share
    assert got[1].places == got[2].places == []


def test_other_version_is_not_taken_for_this_one(spark):
    got = run(spark, ["Apache License, Version 2.1", "GNU General Public License, version 3."])
    assert [p.label for p in got[0].places] == ["apache"]
    assert sorted(p.label for p in got[1].places) == ["gpl", "gpl-3.0"]


def test_repeated_rows_null_ids_and_empty_table(spark):
    frame = spark.createDataFrame([(None, "MIT License", "x", "y"), (1, "MIT License", "x", "y"),
                                   (1, "MIT License", "x", "y"), (1, None, "x", "y")], SCHEMA)
    got = sorted((r.doc_id or 0, r.n_words, len(r.places)) for r in find_licenses(frame).collect())
    assert got == [(0, 2, 1), (1, 0, 0), (1, 2, 1), (1, 2, 1)]
    assert find_licenses(frame.limit(0)).count() == 0


def test_documents(spark):
    root = data_root("sf0.01")
    texts = dict(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect())
    got = {r.doc_id: r for r in document_licenses(spark, root).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        places, row = plain_places(text, PHRASES), got[i]
        assert (row.n_words, row.n_base) == (len(plain_words(text)), len(places))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({PHRASES[p] for _, p in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1
