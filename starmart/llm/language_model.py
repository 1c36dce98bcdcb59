"""Log probabilities of texts from a log-bilinear model.

Words are put into classes: each of the most frequent words is a class of its
own, the rest are classed by their last letters. From the vectors of the two
classes before it, the model predicts the vector of the next class; its
agreement with each class's own vector gives that class's score. The vectors are
trained by noise-contrastive estimation on the class counts of the whole
training corpus, with the noise taken in expectation instead of by drawing.
Inside a class a word has its smoothed share of the class's tokens. All
probabilities add up to one over the known words and one unknown word a class.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import textarrays as ta
from starmart.llm.graph import cut
from starmart.llm.word_lookup import ASKED, Block, ask, dealt, distinct_words, documents, in_order, read_block, slim

CLASSES = 128
ENDINGS = 36
#: Class 0 is the end of a text, then come the frequent words, then the endings.
FREQUENT = CLASSES - ENDINGS - 1
VECTOR = 24
NOISE = 8.0
BLOCK_BYTES = 16 << 20


def ending(words: list[bytes]) -> np.ndarray:
    """A number below `ENDINGS` from the last two bytes of each word."""
    last = np.frombuffer(b"".join(w[-2:].rjust(2) for w in words), np.uint16).astype(np.uint64)
    return (ta.mix(last) % np.uint64(ENDINGS)).astype(np.int64)


def is_held_out(doc_ids: list[int | None]) -> np.ndarray:
    """Whether each document is kept apart from training."""
    return np.array([zlib.crc32(str("" if i is None else i).encode()) % 7 == 2 for i in doc_ids], dtype=bool)


def _training_counts(table: pa.Table, block: Block) -> np.ndarray:
    """How often each distinct word of a block stands in its training texts."""
    used = np.repeat(~is_held_out(table["doc_id"].to_pylist()), np.diff(block.bounds))
    return np.bincount(block.place[used], minlength=len(block.distinct)).astype(np.int64)


def _add_up(asked: pa.Table) -> pa.Table:
    """Corpus counts of a bucket's words for each block that asked, and what the model needs of the bucket.

    Rows with a block hold its answers. Others hold tokens `n` and distinct words
    `v` of an ending, or the tokens `n` of one of the bucket's most frequent words.
    """
    bucket = asked["bucket"][0].as_py()
    number, questions = distinct_words(asked)
    total, kept = np.zeros(len(number), np.int64), []
    for block, at, counts in questions:
        np.add.at(total, at, counts)
        kept.append((block, at))
    rows = [(block, bucket, total[at].tobytes(), None, None, None, None) for block, at in kept]
    words = list(number)
    kind = ending(words)
    n, v = np.bincount(kind, total, ENDINGS), np.bincount(kind, total > 0, ENDINGS)
    rows += [(None, bucket, None, k, None, int(n[k]), int(v[k])) for k in range(ENDINGS) if v[k]]
    rows += [(None, bucket, None, int(kind[i]), words[i], int(total[i]), 1) for i in np.argsort(-total, kind="stable")[:FREQUENT] if total[i]]
    kinds = [pa.int32(), pa.int32(), pa.binary(), pa.int32(), pa.binary(), pa.int64(), pa.int64()]
    names = ["block", "bucket", "counts", "ending", "word", "n", "v"]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


@dataclass
class Vocabulary:
    """What is known of the training corpus: its size, its frequent words and the rest by ending."""

    tokens: int
    distinct: int
    texts: int
    frequent: dict[bytes, int]  # class of each
    ending_tokens: np.ndarray  # without the frequent words
    ending_distinct: np.ndarray

    def classes(self, words: list[bytes]) -> np.ndarray:
        own = np.array([self.frequent.get(w, 0) for w in words], dtype=np.int64)
        return np.where(own > 0, own, ending(words) + FREQUENT + 1)


def _vocabulary(counted: DataFrame, texts: int) -> Vocabulary:
    endings = counted.filter("block IS NULL AND word IS NULL").groupBy("ending").agg(F.sum("n").alias("n"), F.sum("v").alias("v")).collect()
    top = counted.filter("word IS NOT NULL").orderBy(F.desc("n"), "word").select("word", "ending", "n").limit(FREQUENT).collect()
    n, v = np.zeros(ENDINGS, np.int64), np.zeros(ENDINGS, np.int64)
    for row in endings:
        n[row.ending], v[row.ending] = row.n, row.v
    tokens, distinct = int(n.sum()) + texts, int(v.sum()) + (texts > 0)
    for row in top:
        n[row.ending] -= row.n
        v[row.ending] -= 1
    return Vocabulary(tokens, distinct, texts, {bytes(row.word): i + 1 for i, row in enumerate(top)}, n, v)


def _contexts(classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The class of each token, ends included, the number of its two classes before, and where texts begin."""
    size = np.diff(bounds) + 1
    begin = np.concatenate([[0], np.cumsum(size)])
    token = np.zeros(begin[-1], dtype=np.int64)
    token[np.arange(len(classes)) + np.repeat(np.arange(len(size)), np.diff(bounds))] = classes
    one, two = np.zeros_like(token), np.zeros_like(token)
    one[1:], two[2:] = token[:-1], token[:-2]
    two[begin[:-1]] = 0
    return token, two * CLASSES + one, begin


def _class_counts(vocabulary: Vocabulary):
    """Counts of three classes in a row over the training texts of a partition, in rows by the first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            batch = batch.filter(pa.array(~is_held_out(batch.column("doc_id").to_pylist())))
            for texts in ta.text_slices(batch.column("text")):
                column = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(texts.bounds.astype(np.int64)), pa.py_buffer(texts.data.tobytes()))
                block = read_block(column, ta.words, lower=True)
                token, before, _ = _contexts(vocabulary.classes(block.spell())[block.place], block.bounds)
                total += np.bincount(before * CLASSES + token, minlength=len(total))
        rows = [(i, r.tobytes()) for i, r in enumerate(total.reshape(CLASSES, -1)) if r.any()]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows], pa.int32()), pa.array([r for _, r in rows], pa.binary())], names=["first", "counts"])

    return count


def _sum_counts(rows: pa.Table) -> pa.Table:
    total = np.zeros(CLASSES**2, np.int64)
    for counts in rows["counts"]:
        total += np.frombuffer(counts.as_py(), np.int64)
    return pa.table({"first": rows["first"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


@dataclass
class LogBilinear:
    vectors: np.ndarray  # of classes as context
    places: np.ndarray  # a matrix for each of the two places before
    targets: np.ndarray
    bias: np.ndarray

    def scores(self) -> np.ndarray:
        """Unnormalised scores of each class after each pair of classes."""
        two, one = self.vectors @ self.places[0], self.vectors @ self.places[1]
        return (two[:, None] + one[None]).reshape(-1, VECTOR) @ self.targets.T + self.bias

    def log10_probabilities(self) -> np.ndarray:
        s = self.scores()
        s -= s.max(axis=1, keepdims=True)
        return (s - np.log(np.exp(s).sum(axis=1, keepdims=True))) / np.log(10)


def train(counts: np.ndarray, steps: int = 200, rate: float = 0.03, seed: int = 1) -> LogBilinear:
    """Fit the model to counts of each class (columns) after each pair of classes (rows).

    Every step takes the whole table: the gain from telling the corpus from noise
    drawn by the classes' overall shares, `NOISE` times as often as the corpus.
    """
    rng = np.random.default_rng(seed)
    shape = [(CLASSES, VECTOR), (2, VECTOR, VECTOR), (CLASSES, VECTOR)]
    model = LogBilinear(*(rng.normal(0, 0.1, s).astype(np.float32) for s in shape), np.zeros(CLASSES, np.float32))
    model.places += np.eye(VECTOR, dtype=np.float32)
    if not counts.any():
        return model
    share = (counts.sum(axis=0) + 1) / (counts.sum() + CLASSES)
    model.bias[:] = np.log(share)
    weight = (counts / counts.sum()).astype(np.float32)
    noise = (weight.sum(axis=1, keepdims=True) * NOISE * share).astype(np.float32)
    offset = np.log(NOISE * share).astype(np.float32)
    parts = [model.vectors, model.places, model.targets, model.bias]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        sure = 1 / (1 + np.exp(offset - model.scores()))
        slope = weight * (1 - sure) - noise * sure
        two, one = model.vectors @ model.places[0], model.vectors @ model.places[1]
        context = (two[:, None] + one[None]).reshape(-1, VECTOR)
        back = (slope @ model.targets).reshape(CLASSES, CLASSES, VECTOR)
        by_place = [back.sum(axis=1), back.sum(axis=0)]
        slopes = [
            sum(b @ m.T for b, m in zip(by_place, model.places, strict=True)),
            np.stack([model.vectors.T @ b for b in by_place]),
            slope.T @ context,
            slope.sum(axis=0),
        ]
        for p, g, a, b in zip(parts, slopes, first, second, strict=True):
            a += 0.1 * (g - a)
            b += 0.01 * (g * g - b)
            p += rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)
    return model


def _score(vocabulary: Vocabulary, model: LogBilinear) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score(bundles: pa.Table, answers: pa.Table) -> pa.Table:
        docs = documents(bundles)
        block = read_block(docs["text"], ta.words, lower=True)
        count = np.frombuffer(b"".join(in_order(answers, "counts")), np.int64)
        classes = vocabulary.classes(block.spell())
        kind = classes - FREQUENT - 1
        rest = vocabulary.ending_tokens + vocabulary.ending_distinct + 1
        inside = np.where(kind >= 0, np.log10((count + 1) / rest[np.maximum(kind, 0)]), 0.0)
        token, before, begin = _contexts(classes[block.place], block.bounds)
        chances = model.log10_probabilities()

        def total(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return np.array([values[i:j].sum() for i, j in zip(bounds[:-1], bounds[1:], strict=True)], dtype=np.float64)

        n_tokens, texts = np.diff(begin), vocabulary.texts
        base = total(np.log10(count + 1)[block.place], block.bounds) + np.log10(texts + 1)
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "held_out": is_held_out(docs["doc_id"].to_pylist()),
                "n_tokens": n_tokens,
                "n_known": total((count > 0)[block.place], block.bounds).astype(np.int64) + (texts > 0),
                "train_tokens": np.full(len(docs), vocabulary.tokens),
                "base_score": base - n_tokens * np.log10(vocabulary.tokens + vocabulary.distinct + 1),
                "score": total(chances[before, token], begin) + total(inside[block.place], block.bounds),
            }
        )

    return score


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of every whole text, learned from the documents that are not held out.

    Returns `doc_id`, `held_out`, `n_tokens` (words and one end), `n_known` (those
    seen in training), `train_tokens`, `base_score` (from smoothed word counts
    alone) and `score` (the model's). A null text is an empty one: an end only. A
    null doc_id counts as training text. Repeated rows are learned from and scored
    as often as they occur. Without training texts all words are unknown.
    """
    keyed, blocks = dealt(docs, BLOCK_BYTES)
    counted = cut(
        keyed.groupBy("block").applyInArrow(ask(ta.words, blocks, lower=True, count=_training_counts), ASKED)
        .groupBy("bucket").applyInArrow(_add_up, "block int, bucket int, counts binary, ending int, word binary, n long, v long")
    )
    rows = slim(docs)
    texts = rows.filter(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 != 2).count()
    vocabulary = _vocabulary(counted, texts)
    by_first = (
        rows.mapInArrow(_class_counts(vocabulary), "first int, counts binary")
        .groupBy("first").applyInArrow(_sum_counts, "first int, counts binary").collect()
    )
    counts = np.zeros((CLASSES, CLASSES**2), np.int64)
    for row in by_first:
        counts[row["first"]] = np.frombuffer(row["counts"], np.int64)
    model = train(counts.reshape(CLASSES**2, CLASSES))
    answers = counted.filter("block IS NOT NULL").select("block", "bucket", "counts")
    return keyed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(vocabulary, model),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its log probability under the model and under plain word counts."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"))
