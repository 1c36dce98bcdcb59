"""Removal of repeated strings against a dictionary of all strings of made-up documents."""

import random
from collections import Counter

from starmart.llm.suffix_index import LENGTH, without_repeated_strings

SCHEMA = "doc_id long, text string, kept long, block int"


def plain(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = [True] * LENGTH
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def test_removed_bytes_equal_brute_force(spark):
    rng = random.Random(9)
    prose = lambda n: "".join(rng.choices("abcdefg é𝄞\n", k=n))
    shared = [prose(n) for n in (150, 199, 230, 420, 900)]
    texts = []
    for _ in range(120):
        t = prose(rng.randint(0, 700))
        for _ in range(rng.choice([0, 1, 2])):
            s = rng.choice(shared)
            a, cut = rng.randrange(len(s)), rng.randrange(len(t) + 1)
            t = t[:cut] + s[a // 3 : len(s) - a // 4] + t[cut:]
        texts.append(t)
    for _ in range(15):  # near copies
        t = list(texts[3] + shared[4])
        t[rng.randrange(len(t))] = "#"
        texts.append("".join(t))
    texts += [texts[5], None, "", "x" * 200, "y" * 201, "ab" * 400, "z" * 199, "abc " * 2000, shared[2], shared[2][:-20]]
    rows = [(i, t, 1, 2) for i, t in enumerate(texts)]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeated_strings(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = plain(texts)
    wrong = [i for i in range(len(texts)) if got[i] != expected[i]]
    assert not wrong, [(i, got[wrong[0]][:3], expected[wrong[0]][:3]) for i in wrong[:5]]


def test_odd_tables(spark):
    assert without_repeated_strings(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "k" * 50 + "l" * 200, 0, 0)] * 2
    assert {r.n_removed for r in without_repeated_strings(spark.createDataFrame(rows, SCHEMA)).collect()} == {250}
