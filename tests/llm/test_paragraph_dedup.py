"""Repeated passages in made-up documents."""

import random

from starmart.llm.paragraph_dedup import bands, documents_without_repeats, without_repeats

SCHEMA = "doc_id long, text string, row string, n_chars long"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


def test_repeated_passages_go_but_for_the_first(spark):
    rng = random.Random(3)
    passage = [prose(rng, 80), prose(rng, 12)]
    near = passage[0].split()
    near[20] = "changed"
    stock = prose(rng, 10)
    own = [prose(rng, 35) for _ in range(8)]
    texts = [
        "\n".join([own[0], *passage, stock]),
        "\n".join([own[1], "", *passage, own[2]]),
        "\n".join([stock, own[3]]),
        "\n".join([" ".join(near), own[4]]),
        None, "", "\n\n", own[5] + "\n" + own[5] + "\n", "w " * 100_000, own[6],
    ]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(9, own[6], "x", 1), (None, own[7], "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r.text for r in documents_without_repeats(docs).collect()}
    expected = dict(enumerate(texts)) | {None: own[7]}
    expected[1] = "\n".join([own[1], "", own[2]])
    expected[3] = own[4]
    expected[7] = own[5] + "\n"
    assert got == expected
    out = documents_without_repeats(docs)
    assert out.columns == docs.columns and out.count() == len(rows)
    assert {r.n_chars for r in out.filter("doc_id = 3").collect()} == {len(own[4])}


def test_empty_table_and_bands(spark):
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    n, rows = bands(0.8, 0.99)
    assert 1 - (1 - 0.8**rows) ** n >= 0.99 > 1 - (1 - 0.8**rows) ** (n - 1)


def test_passages_inside_lines_go(spark):
    """Passages put in the middle of longer lines, against looking for every run of 50 words."""
    rng = random.Random(8)
    sentence = lambda: prose(rng, rng.randint(4, 14)).capitalize() + "."
    passages = [" ".join(sentence() for _ in range(9)) for _ in range(5)] + [prose(rng, 120)]
    texts = []
    for i in range(60):
        around = [" ".join(sentence() for _ in range(6)) + " " + prose(rng, 5) for _ in range(2)]
        inner = passages[i % 6] if i < 36 else sentence()
        texts.append(f"{around[0]} {inner if i % 2 else inner.replace(' ', chr(10), 3)} {around[1]}")
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: r.text for r in documents_without_repeats(docs).collect()}
    seen = {}
    for i, text in enumerate(texts):
        words = text.split()
        left = got[i].split()
        runs = {tuple(words[k : k + 50]) for k in range(len(words) - 49)}
        repeated = {r for r in runs if r in seen}
        assert not repeated & {tuple(left[k : k + 50]) for k in range(len(left) - 49)}
        assert bool(repeated) == (len(left) < len(words)) == (6 <= i < 36)
        # Nothing goes but words of the passage.
        assert len(words) - len(left) <= len(passages[i % 6].split())
        assert [w for w in words if w not in set(passages[i % 6].split())] == [w for w in left if w not in set(passages[i % 6].split())]
        seen |= dict.fromkeys(runs, i)


def test_colliding_long_words_hash_apart():
    """Two made-up words that any polynomial modulo 2**64 confuses."""
    import numpy as np
    from starmart.llm.textarrays import range_hashes

    bits = np.array([bin(i).count("1") % 2 for i in range(2048)], np.uint8)
    data = np.concatenate([97 + bits, 98 - bits]).astype(np.uint8)
    a, b = range_hashes(data, np.array([0, 2048]), np.array([2048, 4096]))
    assert a != b
