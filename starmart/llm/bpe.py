"""Byte-pair encoding of a corpus, each distinct word once.

A word here is a run of white space with the run of other characters after it.
The tokenizer never merges across the end of such a word, so the ids of a text
are those of its words in a row. The distinct words of the whole corpus are
encoded once and their ids joined back by position. Decoding joins ids to the
bytes of their pieces.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from starmart.llm import textarrays as ta
from starmart.llm.word_lookup import ASKED, ask, dealt, distinct_words, documents, in_order, read_block

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def spaced_words(texts: ta.Texts) -> ta.Words:
    """Words that begin with their white space; together they are the whole text.

    White space that follows a character which may itself be white space outside
    ASCII starts no word, as the tokenizer looks at such runs as a whole.
    """
    data = texts.data
    space = _SPACE[data]
    begins = space.copy()
    if len(data):
        begins[1:] &= ~(space[:-1] | (data[:-1] < 0x20))
        begins[2:] &= data[:-2] != 0xC2
        begins[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
        begins[texts.bounds[:-1][texts.bounds[:-1] < len(data)]] = True
    start = np.flatnonzero(begins)
    return ta.Words(start, np.append(start[1:], len(data)) if len(start) else start, np.searchsorted(start, texts.bounds))


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def piece_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes each id stands for. Byte-level vocabularies write a byte without a visible form as another character."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {i: t.content for i, t in tokenizer.get_added_tokens_decoder().items()}
    pieces = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        pieces[i] = special[i].encode() if i in special else bytes(byte[c] for c in token)
    return pieces


def _encode_words(definition: str):
    """Answers of a bucket: ids of each distinct word, worked out once."""

    def encode(asked: pa.Table) -> pa.Table:
        number, questions = distinct_words(asked)
        tokenizer = load_tokenizer(definition)
        wide = np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        words, ids = list(number), []
        for i in range(0, len(words), 10_000):
            batch = tokenizer.encode_batch([w.decode() for w in words[i : i + 10_000]], add_special_tokens=False)
            ids.extend(np.array(e.ids, wide).tobytes() for e in batch)
        size = wide().itemsize
        rows = [
            (block, asked["bucket"][0].as_py(), np.array([len(ids[k]) // size for k in at], np.uint32).tobytes(), b"".join(ids[k] for k in at))
            for block, at, _ in questions
        ]
        kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        return pa.table(
            [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["block", "bucket", "n_ids", "ids"]
        )

    return encode


def _join_back(definition: str, finish: Callable[[pa.Array, Iterator[bytes]], pa.Table]):
    """Ids of a block's documents from the answers to its words, handed to `finish` with the doc_ids."""

    def join(bundles: pa.Table, answers: pa.Table) -> pa.Table:
        docs = documents(bundles)
        tokenizer = load_tokenizer(definition)
        wide = np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        block = read_block(docs["text"], spaced_words)
        n_ids = np.frombuffer(b"".join(in_order(answers, "n_ids")), np.uint32).astype(np.int64)
        ids = np.frombuffer(b"".join(in_order(answers, "ids")), wide)
        begin = np.cumsum(n_ids) - n_ids

        def ids_of_documents() -> Iterator[bytes]:
            for i, j in zip(block.bounds[:-1], block.bounds[1:], strict=True):
                place = block.place[i:j]
                size = n_ids[place]
                at = np.arange(size.sum()) + np.repeat(begin[place] - (np.cumsum(size) - size), size)
                yield ids[at].astype("<u4").tobytes()

        return finish(docs["doc_id"], ids_of_documents())

    return join


def _encoded(docs: DataFrame, definition: str, finish: Callable, columns: str) -> DataFrame:
    keyed, blocks = dealt(docs)
    asked = keyed.groupBy("block").applyInArrow(ask(spaced_words, blocks), ASKED)
    answers = asked.groupBy("bucket").applyInArrow(_encode_words(definition), "block int, bucket int, n_ids binary, ids binary")
    return keyed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_join_back(definition, finish), columns)


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """`doc_id` and `ids` (little-endian unsigned 32-bit integers) of each document's whole text.

    `definition` is the content of a tokenizers file with a byte-level vocabulary.
    A null text is an empty one and has no ids. Repeated rows are encoded as
    often as they occur, and a null doc_id stays null.
    """

    def as_table(doc_ids: pa.Array, ids: Iterator[bytes]) -> pa.Table:
        return pa.table({"doc_id": doc_ids, "ids": pa.array(list(ids), pa.binary())})

    return _encoded(docs, definition, as_table, "doc_id long, ids binary")


def decoded(ids: np.ndarray, pieces: list[bytes]) -> str:
    """The text of some ids; bytes that make no character are replaced."""
    return b"".join(map(pieces.__getitem__, ids.tolist())).decode("utf-8", errors="replace")


def round_trip_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Per document the number of ids, and digests of the ids and of the text they decode to."""

    def digest(doc_ids: pa.Array, ids: Iterator[bytes]) -> pa.Table:
        # One entry per id of the vocabulary, so every task holds the table it joins with.
        pieces = piece_bytes(load_tokenizer(definition))
        n, of_ids, of_text = [], [], []
        for raw in ids:
            own = np.frombuffer(raw, "<u4")
            n.append(len(own))
            of_ids.append(hashlib.sha256(raw).hexdigest())
            of_text.append(hashlib.sha256(decoded(own, pieces).encode()).hexdigest())
        return pa.table(
            {"doc_id": doc_ids, "n_tokens": pa.array(n, pa.int64()), "ids_sha256": pa.array(of_ids, pa.string()), "decoded_sha256": pa.array(of_text, pa.string())}
        )

    return _encoded(docs, definition, digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with the 50k byte-level vocabulary of `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    return round_trip_digests(spark.read.parquet(f"{folder}/documents.parquet"), definition)
