"""Nearest neighbours against all pairs of made-up vectors."""

import numpy as np
from starmart.llm.hnsw import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_neighbours_and_ties(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(900, 16)).astype(np.float32)
    x[100:300] = x[7]  # equal vectors, nearest to each other
    x[300] = x[7] * 2
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    rows += [(1000 + 50 * i, v, "") for i, v in enumerate(odd)] + [(None, [1.0] * 16, ""), (2000, [1.0, 2.0], ""), (2001, [2.0, 1.0], "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in nearest(frame, frame.filter("vec_id % 50 = 0")).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(got) == {*range(0, 900, 50), 2000} and len(got[2000]) == 1
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 900, 50):
        s = np.round(u @ u[q], 12)
        true = [int(i) for i in np.lexsort((np.arange(900), -s)) if i != q][:5]
        answer = sorted(got[q])
        assert [r for r, _, _ in answer] == [1, 2, 3, 4, 5]
        assert all(abs(score - u[i] @ u[q]) < 1e-12 for _, i, score in answer)
        hits += len(set(true) & {i for _, i, _ in answer})
    assert hits >= 0.97 * 5 * 18
    assert [i for _, i, _ in sorted(got[150])] == [7, 100, 101, 102, 103]
    assert nearest(frame.limit(0), frame).count() == 0


def found_by_query(vectors, spark, condition):
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {}
    for r in nearest(frame, frame.filter(condition)).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    return got


def test_vectors_closer_than_single_precision_tells(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=64) + rng.normal(size=(1500, 64)) * 0.001
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    for q, found in found_by_query(x, spark, "vec_id % 50 = 0").items():
        assert found == set(np.argsort(-(u @ u[q]))[:6].tolist()) - {q}


def test_scaled_copies_go_by_vec_id(spark):
    rng = np.random.default_rng(2)
    copies = rng.normal(size=16) * 2.0 ** rng.permutation(40)[:, None]
    got = found_by_query([*rng.normal(size=(500, 16)), *copies], spark, "vec_id = 539")
    assert got == {539: {500, 501, 502, 503, 504}}
