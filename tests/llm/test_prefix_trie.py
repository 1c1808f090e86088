"""The tree of common beginnings, and sums over subtrees, against plain Python."""

import hashlib
import random

from fairway.llm.contraction import subtree_totals
from fairway.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, id string"


def plain_trie(turns, others=()):
    dialogues = {c: [] for c in others}
    for conv, turn, role, text in turns:
        if conv is not None:
            dialogues.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    dialogues = {c: tuple(t[2:] for t in sorted(said)) for c, said in dialogues.items()}
    members = {}
    for conv, said in dialogues.items():
        for depth in range(len(said) + 1):
            members.setdefault(said[:depth], []).append(conv)
    out = set()
    for start, convs in members.items():
        below = [s for s in members if s[:len(start)] == start]
        childless = [s for s in below if not any(len(o) == len(s) + 1 and o[:-1] == s for o in below)]
        ends = ",".join(str(c) for c in sorted(convs) if len(dialogues[c]) == len(start))
        out.add((min(convs), len(start), min(members[start[:-1]]) if start else None, len(convs),
                 sum(len(s) == len(start) + 1 for s in below), len(childless),
                 sum((len(members[s]) - 1) * len(s[-1][1]) for s in below if s), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def run(spark, turns, others=None):
    frame = spark.createDataFrame([(*t, "x", "y") for t in turns], SCHEMA)
    rows = prefix_trie(frame, others and spark.createDataFrame([(c,) for c in others], "conv_id long")).collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def test_equals_plain_tree(spark):
    rng = random.Random(8)
    # Made-up dialogues over few words, so that many begin alike.
    turns = [(rng.choice([c, c * 70_000]), turn, rng.choice(["user", "assistant"][:1 + turn % 2]), rng.choice(["a", "bé", "", None]))
             for c in range(60) for turn in range(rng.randint(1, 6))]
    turns += [(-3, None, None, "a"), (-3, None, None, "a"), (-3, 5, "user", "x"), (None, 1, "user", "lost"), turns[0]]
    others = [7, 1000, 1001]
    assert run(spark, turns, others) == plain_trie(turns, others)


def test_long_dialogues_and_no_dialogue(spark):
    turns = [(c, t, "user", "w" if t < 1300 else f"{c}") for c in (1, 2) for t in range(1500)]
    got = {(r[0], r[1]): r for r in run(spark, turns)}
    assert len(got) == 1 + 1300 + 2 * 200
    assert got[1, 0][3:7] == (2, 1, 2, 1300) and got[1, 1300][4] == 2 and got[2, 1301][2] == 1 and got[1, 1000][6] == 301
    assert run(spark, []) == set()


def test_subtree_totals(spark):
    rng = random.Random(4)
    parent = {0: None, 1: None} | {i: rng.choice([i - 1, i - 1, i - 1, rng.randrange(i)]) for i in range(2, 700)}
    value = {i: rng.randint(-5, 9) for i in parent}
    want, children = dict(value), dict.fromkeys(parent, 0)
    for i in sorted(parent, reverse=True):
        if parent[i] is not None:
            want[parent[i]] += want[i]
            children[parent[i]] += 1
    frame = spark.createDataFrame([(i, p, children[i], value[i]) for i, p in parent.items()],
                                  "id long, parent long, n_children long, v long")
    assert {r.id: r.v for r in subtree_totals(frame, ["v"]).collect()} == want
