"""Phrases of made-up texts against counting every phrase of every piece."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from starmart.llm.blocks import squeezed
from starmart.llm.phrases import _longer, _relation, collocations

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(rows, min_count, longest, covered_pct, top):
    counts, sizes = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, longest + 1):
                counts.update((lang, tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    found = []
    often = {key: n for key, n in counts.items() if n >= min_count and len(key[1]) > 1}
    for (lang, p), a in often.items():
        inside = lambda q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
        if any(other == lang and inside(q) and 100 * b >= covered_pct * a for (other, q), b in often.items()):
            continue
        cuts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
        score, _, left, right = min((1000 * a * sizes[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        found.append((lang, " ".join(p), a, left, right, sizes[lang], score))
    out = []
    for lang in sizes:
        best = sorted((f for f in found if f[0] == lang), key=lambda f: (-f[6], -f[2], f[1].encode()))[:top]
        out += [(lang, i, *f[1:]) for i, f in enumerate(best, 1)]
    return sorted(out)


def test_phrases_equal_a_plain_count(spark):
    rng = random.Random(5)
    vocabulary = ["a", "B", "c", "New", "york", "żółć", "É", "é", "🙂"]
    text = lambda: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\r", " "]) for _ in range(rng.randint(0, 60)))
    rows = [(text(), rng.choice(["en", "fr", None])) for _ in range(150)]
    rows += [("one two three four five six. ONE two", "en")] * 12 + [("no-one \x0b ties ties ties ties", "fr")] * 12
    rows += [(None, "en"), ("", None), ("...", "xx"), ("end", "en"), ("start", "en"), ("word " * 30_000, "de")]
    docs = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, a int, words string").repartition(3)
    for options in ((10, 5, 100, 2000), (6, 4, 60, 7)):
        got = collocations(docs, *options, block_bytes=3000)
        assert sorted(tuple(r) for r in got.collect()) == expected(rows, *options)
    assert collocations(docs.limit(0)).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    """The score's factors, as the query multiplies them."""
    a, n, left, right = 3 * 10**11, 7 * 10**14, 10**12 - 1, 10**12 - 3
    wide = "DECIMAL(19,0)"
    got = spark.sql(f"SELECT (CAST({a * 1000} AS {wide}) * CAST({n} AS {wide})) DIV (CAST({left} AS {wide}) * CAST({right} AS {wide}))")
    assert got.first()[0] == 1000 * a * n // (left * right)


def test_a_block_lists_its_phrases_in_few_bytes():
    """Most pairs of words in a block are distinct, so their lists decide how much a corpus has to move."""
    slots = np.random.default_rng(3).integers(0, 1000, 100_000)
    ids = np.arange(1000)
    words = _relation(0, "en", np.arange(len(slots)), slots, np.bincount(slots, minlength=1000), np.array([0, 1000]), lambda a, b: b"")
    known = pa.table({"n": [1000], "slots": [squeezed(ids)], "ids": [squeezed(ids)]})
    pairs = _longer(4, 10)(words, known).to_pylist()[0]
    distinct = len(set(zip(slots[:-1].tolist(), slots[1:].tolist(), strict=True)))
    assert sum(x["n"] for x in pairs["listed"]) == pairs["n_groups"] == distinct
    assert sum(len(x["keys"]) + len(x["counts"]) for x in pairs["listed"]) < 3 * distinct
