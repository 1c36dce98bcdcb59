"""Near-duplicate vectors against all pairs of made-up ones."""

import numpy as np
from starmart.llm.vector_dedup import linked_vectors

SCHEMA = "vec_id long, embedding array<float>, node int"


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(700, 24))
    for i in range(100, 400):  # one group with far more members than a list holds
        x[i] = x[3] + rng.normal(size=24) * 0.12
    for i in range(400, 460):  # pairs, and chains in which only neighbours are linked
        x[i] = x[i - 1] + rng.normal(size=24) * 0.2
    x[500:520] = x[4]
    x = x.astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24]
    frame = spark.createDataFrame(rows + [(900 + i, v, 1) for i, v in enumerate(odd)] + [(None, [1.0], 1)], SCHEMA)
    got = {r.vec_id: r for r in linked_vectors(frame).collect()}
    assert len(got) == 706
    u = x.astype(float)
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    linked = u @ u.T >= 0.95
    np.fill_diagonal(linked, False)
    least = np.arange(700)
    while True:
        new = np.minimum(least, np.where(linked, least[None], 9999).min(axis=1))
        if (new == least).all():
            break
        least = new
    assert [got[i].n_links for i in range(700)] == linked.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(700)] == least.tolist()
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert all((got[900 + i].n_links, got[900 + i].kept) == (0, True) for i in range(5))


def test_groups_whose_lists_are_full_are_joined(spark):
    # Made-up groups of 12 and 400: each member has more than ten neighbours nearer than the other group.
    rng = np.random.default_rng(5)
    x = []
    for size in (12, 400):
        a, b = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        for centre in (a, 0.97 * a + np.sqrt(1 - 0.97**2) * b):
            x += [centre + rng.normal(size=64) * 1e-4 for _ in range(size)]
    x += list(rng.normal(size=(500, 64)))
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], SCHEMA)
    got = {r.vec_id: (r.n_links, r.component_id) for r in linked_vectors(frame).collect()}
    assert {got[i] for i in range(24)} == {(23, 0)}
    assert {got[i] for i in range(24, 824)} == {(799, 24)}


def test_rare_pairs_at_the_threshold_are_found(spark):
    # Made-up pairs at a cosine just above the threshold, among vectors without links.
    rng = np.random.default_rng(7)
    x = np.linalg.qr(rng.normal(size=(4000, 128, 2)))[0].transpose(2, 0, 1)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x[0])]
    rows += [(5000 + i, (0.66 * x[0, i] + np.sqrt(1 - 0.66**2) * x[1, i]).tolist(), 1) for i in range(100)]
    found = linked_vectors(spark.createDataFrame(rows, SCHEMA), threshold=0.65).filter("vec_id >= 5000 AND component_id = vec_id - 5000")
    assert found.count() >= 97


def test_empty_table(spark):
    assert linked_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
