"""The language model against plain counting, and on held-out made-up texts."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from starmart.llm.language_model import CLASSES, score_documents, train


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x20\x09-\x0d]+", lowered)


def test_base_scores_and_gain_on_held_out_texts(spark):
    rng = random.Random(1)
    follow = {f"W{i}": [f"W{(i * 7 + k) % 60}" for k in range(4)] for i in range(60)}
    texts = []
    for _ in range(300):
        w = ["W0"]
        while rng.random() < 0.97:
            w.append(rng.choice(follow[w[-1]]))
        texts.append(rng.choice([" ", "\n", "\t "]).join(w))
    texts += ["", None, "É é x", " ".join(f"only{i}" for i in range(3000))]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)] + [(None, "x", 0.1)], "doc_id long, text string, score double")
    got = score_documents(docs).collect()
    assert len(got) == len(texts) + 1
    apart = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))} | {None: False}
    said = dict(enumerate(texts)) | {None: "x"}
    counts = Counter(w for i, t in said.items() if not apart[i] for w in [*words(t), None])
    n, v = sum(counts.values()), len(counts)
    for r in got:
        tokens = [*words(said[r.doc_id]), None]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (apart[r.doc_id], len(tokens), n)
        assert r.n_known == sum(counts[t] > 0 for t in tokens)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens), rel_tol=1e-9)
    held = [r for r in got if r.held_out and r.doc_id < 300]
    assert sum(r.score for r in held) > 0.75 * sum(r.base_score for r in held)
    assert score_documents(docs.limit(0)).count() == 0


def test_probabilities_add_up_to_one():
    counts = np.random.default_rng(0).poisson(0.2, (CLASSES**2, CLASSES))
    chances = 10.0 ** train(counts, steps=5).log10_probabilities()
    assert np.allclose(chances.sum(axis=1), 1, atol=1e-4)
