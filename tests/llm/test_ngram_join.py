"""The similarity join against a plain comparison of all pairs."""

import random

from starmart.llm.graph import connected_components
from starmart.llm.ngram_join import one_of_each_group, prefix_length, similar_documents

SCHEMA = "doc_id long, text string, same string, node int"


def make_documents():
    """Made-up texts: copies, near copies, short, empty and null ones, clashing extra columns."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(60, 160))) for _ in range(30)]
    rows = []
    for text in texts:
        for _ in range(rng.choice([1, 1, 6])):
            w = text.split()
            for _ in range(rng.choice([0, 1, 2, 3, 5])):
                w[rng.randrange(len(w))] = rng.choice(words)
            rows.append(" ".join(w))
    base = texts[0].split()
    for i in range(300):  # one group of more sets than fit into one block
        w = list(base)
        w[i % len(w)] = f"x{i}"
        rows.append(" ".join(w))
    rows += ["", None, " ", "one two", "one two", "word " * 5000]
    return [(i, t, "z", 1) for i, t in enumerate(rows)]


def shingles(text):
    w = (text or "").split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_links_and_groups_equal_brute_force(spark):
    rows = make_documents()
    sets = [shingles(r[1]) for r in rows]
    n = len(rows)
    links = {i: set() for i in range(n)}
    for i in range(n):
        for j in range(i):
            equal = (rows[i][1] or "") == (rows[j][1] or "")
            shared = len(sets[i] & sets[j])
            if equal or (shared and shared / len(sets[i] | sets[j]) >= 0.8):
                links[i].add(j)
                links[j].add(i)
    group = list(range(n))
    for i in range(n):
        stack, seen = [i], {i}
        while stack:
            for k in links[stack.pop()] - seen:
                seen.add(k)
                stack.append(k)
        group[i] = min(seen)
    got = {r.doc_id: (r.n_links, r.group_id) for r in similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: (len(links[i]), group[i]) for i in range(n)}
    kept = one_of_each_group(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "same", "node"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_odd_rows(spark):
    rows = [(None, "a b c d e f", "", 0), (1, "a b c d e f", "", 0), (1, "a b c d e f", "", 0), (1, "other", "", 0)]
    got = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.class_id, r.n_links) for r in got) == [(0, 1, 2), (1, 1, 0), (1, 1, 2), (1, 1, 2)]
    assert one_of_each_group(spark.createDataFrame(rows, SCHEMA)).count() == 2
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_prefixes_are_shortened_until_recall_is_reached():
    assert prefix_length(0.8, 24, 8, 0.999) == 6
    assert prefix_length(0.8, 24, 8, 0.5) == 8


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}
