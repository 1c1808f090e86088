"""Repeated-passage removal against a plain reading of the same rule."""

import random

from fairway.llm.lines import drop_repeated_passages

SCHEMA = "doc_id long, text string, _doc string, start int"


def runs(lines):
    """(first, last, lines) of every run of three lines, or of fewer that just reach 50 words."""
    solid = [(i, x.strip(" ")) for i, x in enumerate(lines) if x.strip(" ")]
    found = set()
    for a in range(len(solid)):
        for size in (1, 2, 3):
            held = solid[a:a + size]
            words = [len(x.split(" ")) for _, x in held]
            tight = sum(words) >= 50 and (sum(words[:-1]) < 50 or sum(words[1:]) < 50)
            small = size == 3 and (sum(words[:-1]) < 50 or sum(words[1:]) < 50)
            if len(held) == size and (tight or small):
                found.add((held[0][0], held[-1][0], tuple(x for _, x in held)))
    return found


def plain(docs):
    places = {}
    for doc, text in docs:
        for a, b, held in runs((text or "").split("\n")):
            places.setdefault(held, set()).add((doc, a, b))
    covered = {doc: set() for doc, _ in docs}
    for found in places.values():
        for doc, a, b in sorted(found)[1:]:
            covered[doc].update(range(a, b + 1))
    return {doc: None if text is None else
            "\n".join(x for i, x in enumerate(text.split("\n")) if i not in covered[doc])
            for doc, text in docs}


def run(spark, docs):
    frame = spark.createDataFrame([(d, t, "x", 7) for d, t in docs], SCHEMA)
    out = drop_repeated_passages(frame)
    assert out.columns == [*frame.columns, "lines_removed"]
    rows = out.collect()
    assert {(r["_doc"], r["start"]) for r in rows} == {("x", 7)}
    return {r.doc_id: r.text for r in rows}


def test_equals_plain_reading(spark):
    rng = random.Random(5)
    pool = [" ".join(rng.choices("abcdefgh", k=rng.choice([1, 4, 20, 30, 49, 50, 80]))) for _ in range(14)]
    docs = [(i, "\n".join(rng.choices([*pool, "", " "], k=rng.randint(1, 12)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "\n\n\n\n"), (103, docs[0][1]), (104, "x\n" * 500)]
    got, want = run(spark, docs), plain(docs)
    assert got == want
    assert got[103] == "" or got[103] != docs[0][1]


def test_long_passage_between_other_lines(spark):
    passage = " ".join(f"w{i}" for i in range(51))
    got = run(spark, [(2, f"own a\n{passage}\nown b"), (1, f"first\n{passage}\nlast"), (3, "own a\nshort")])
    assert got == {1: f"first\n{passage}\nlast", 2: "own a\nown b", 3: "own a\nshort"}


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "a\nb\nc"
    frame = spark.createDataFrame([(None, text, "x", 1), (5, text, "x", 1), (5, text, "y", 2)], SCHEMA)
    assert sorted((r.text, r.doc_id or 0) for r in drop_repeated_passages(frame).collect()) == [
        ("", 5), ("", 5), (text, 0)]
    assert drop_repeated_passages(frame.limit(0)).count() == 0
