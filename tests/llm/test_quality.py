"""The quality model on made-up clean and noisy texts."""

import random

import numpy as np
from pyspark.sql import functions as F
from starmart.llm.quality import fit, good_documents, held_out, train, with_quality


def text(rng, good):
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 90))]
    return " ".join(words).capitalize() + "." if good else " ".join(w.upper() + rng.choice(["!!", "###"]) for w in words)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, i % 4 > 0), i % 4 > 0) for i in range(600)]
    docs = spark.createDataFrame([(i, t, 7) for i, t, _ in rows] + [(None, None, 1), (900, "", 1)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(g)) for i, _, g in rows] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = train(docs, labels.filter(~held_out()))
    got = with_quality(docs, model).select("doc.doc_id", held_out("doc.doc_id").alias("kept_apart"), F.col("score").alias("s")).collect()
    assert len(got) == 602 and all(0 <= r.s <= 1 for r in got)
    apart = [r for r in got if r.kept_apart and r.doc_id is not None and r.doc_id < 600]
    assert len(apart) > 60 and np.mean([(r.s >= 0.3) == rows[r.doc_id][2] for r in apart]) > 0.97
    good = good_documents(docs, labels)
    assert good.columns == docs.columns and 400 < good.count() < 480
    assert good_documents(docs.limit(0), labels).count() == 0


def test_pairs_learn_what_single_features_cannot():
    x = np.random.default_rng(0).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit(x, y)
    assert (0, 1) in model.pairs and ((model.score(x) > 0.5) == y).mean() > 0.95


def test_one_label_gives_one_score():
    model = fit(np.random.default_rng(0).random((9, 3)), np.ones(9))
    assert len(set(model.score(np.zeros((4, 3))))) == 1
