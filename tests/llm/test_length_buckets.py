"""Bucket boundaries against all choices, and batches against their budget."""

import itertools

import numpy as np
from starmart.llm.length_buckets import best_boundaries, pack

SCHEMA = "doc_id long, text string, batch string"


def padding(counts, ends):
    return sum(c * (min(e for e in ends if e >= n) - n) for n, c in enumerate(counts) if c)


def test_boundaries_are_optimal():
    rng = np.random.default_rng(1)
    for _ in range(20):
        counts = rng.integers(0, 9, 12) * (rng.random(12) < 0.7)
        if not counts.any():
            continue
        top = int(np.flatnonzero(counts)[-1])
        for k in (1, 2, 3):
            least = min(padding(counts, [*ends, top]) for ends in itertools.combinations_with_replacement(range(top + 1), k - 1))
            ends = best_boundaries(counts, k)
            assert len(ends) <= k and padding(counts, ends) == least
    assert best_boundaries(np.zeros(4, int), 3) == []


def test_every_word_is_packed_once_within_the_budget(spark):
    sizes = [0, 1, 5, 5, 5, 9, 10, 11, 25, 100] * 12
    rows = [(i, " ".join(["w"] * n), "clash") for i, n in enumerate(sizes)] + [(None, None, None), (3, "a b", ""), (3, "a b", "")]
    got = pack(spark.createDataFrame(rows, SCHEMA), longest=10, buckets=3, budget=25).collect()
    by_doc = {}
    for r in got:
        assert r.n_words <= r.padded
        by_doc.setdefault(r.doc_id, []).append((r.first_word, r.n_words))
    assert len(by_doc[3]) == 3
    for i, n in enumerate(sizes):
        if i != 3:
            assert sorted(by_doc[i]) == [(k, min(10, n - k)) for k in range(0, max(n, 1), 10)]
    batches = {}
    for r in got:
        batches.setdefault((r.padded, r.batch), []).append(r)
    assert all(len(b) * padded <= 25 for (padded, _), b in batches.items())
    for padded in {p for p, _ in batches}:
        sizes_of = [len(batches[padded, k]) for k in sorted(k for p, k in batches if p == padded)]
        assert set(sizes_of[:-1]) <= {25 // padded} and sizes_of[-1] <= 25 // padded


def test_sequences_carry_their_text(spark):
    texts = [" one  two\nthree four five ", "", None, "one"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    got = {(r.doc_id, r.piece): (r.first_word, r.n_words, r.text) for r in pack(docs, longest=2, buckets=2, budget=4, with_text=True).collect()}
    assert got == {
        (0, 0): (0, 2, "one  two"), (0, 1): (2, 2, "three four"), (0, 2): (4, 1, "five"),
        (1, 0): (0, 0, ""), (2, 0): (0, 0, ""), (3, 0): (0, 1, "one"),
    }


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], SCHEMA)).count() == 0
