"""Alignment of the tokens of two vocabularies over the same texts.

Both vocabularies cut a text into tokens that cover its bytes without gaps. All
tokens are sorted by where they start, and the furthest end so far is carried
along: where a token starts at or past it, no token reaches over, and a new group
begins. Within a group every pair of tokens that overlap is a link.

Neither vocabulary has tokens that run from the end of one word over the space
before the next, so a text's alignment is that of its words in a row, and a block
of documents aligns each of its distinct words once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starmart.llm import textarrays as ta
from starmart.llm.blocks import expanded, gathered, group_sums, numbers, squeezed
from starmart.llm.bpe import piece_bytes, spaced_words
from starmart.sources.warehouse import kept

ALIGNED = "block long, docs binary, n_words array<int>, words binary, n_links array<int>, links binary, pairs array<long>, counts array<long>"
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
BLOCK_BYTES = 4 << 20
WORDS_AT_ONCE = 10_000
_MARK = "▁"


@dataclass
class Vocabularies:
    """Encoders of both vocabularies and the bytes of each of their ids."""

    a: Tokenizer
    b: SentencePieceProcessor
    a_bytes: pa.LargeBinaryArray
    b_bytes: pa.LargeBinaryArray

    def encode(self, words: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of all words in a row and their number by word, for each vocabulary.

        Words begin with a space; the second vocabulary puts that space there itself.
        """
        texts = [w.decode() for w in words]
        space = [self.b.piece_to_id(_MARK)]
        a = [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        b = [ids or space for ids in self.b.encode([t[1:] for t in texts], num_threads=1)]
        return [
            (np.fromiter(chain.from_iterable(ids), np.int64), np.fromiter(map(len, ids), np.int64, len(ids))) for ids in (a, b)
        ]


@lru_cache(maxsize=2)
def vocabularies(a_definition: str, b_model: bytes) -> Vocabularies:
    """Both vocabularies from the contents of a tokenizers file and a sentencepiece model."""
    a = Tokenizer.from_str(a_definition)
    a.encode_special_tokens = True
    a.no_truncation()
    a.no_padding()
    b = SentencePieceProcessor(model_proto=b_model)
    pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
    if any(_MARK in p.lstrip(_MARK) for p in pieces):
        raise ValueError("the second vocabulary has pieces that reach over the end of a word")
    b_bytes = [
        bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace(_MARK, " ").encode() for i, p in enumerate(pieces)
    ]
    return Vocabularies(a, b, pa.array(piece_bytes(a), pa.large_binary()), pa.array(b_bytes, pa.large_binary()))


def _given_back(words: pa.LargeBinaryArray, token: np.ndarray, count: np.ndarray, pieces: pa.LargeBinaryArray) -> np.ndarray:
    """Which words are, byte for byte, the pieces of their tokens in a row."""
    size = pc.binary_length(pieces).to_numpy()[token]
    token_end = np.concatenate([[0], np.cumsum(count)])
    fits = group_sums(size, token_end) == pc.binary_length(words).to_numpy()
    own, made = (
        np.frombuffer(x.buffers()[2] or b"", np.uint8)[: pc.sum(pc.binary_length(x)).as_py() or 0]
        for x in (words.take(pa.array(np.flatnonzero(fits))), pieces.take(pa.array(token[np.repeat(fits, count)])))
    )
    word_end = np.concatenate([[0], np.cumsum(pc.binary_length(words).to_numpy()[fits])])
    fits[fits] = group_sums(own != made, word_end) == 0
    return fits


@dataclass
class Alignment:
    """Aligned words: their groups written out, sizes by word, and the linked tokens of all words in a row."""

    groups: list[str]
    valid: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def align(words: pa.LargeBinaryArray, vocab: Vocabularies) -> Alignment:
    """Align the tokens of each word. A word that one vocabulary does not give back byte for byte has no tokens."""
    encoded = vocab.encode(words.to_pylist())
    tables = (vocab.a_bytes, vocab.b_bytes)
    valid = np.logical_and(*(_given_back(words, *side, table) for side, table in zip(encoded, tables, strict=True)))
    token = [ids[np.repeat(valid, n)] for ids, n in encoded]
    count = [np.where(valid, n, 0) for _, n in encoded]
    size = [pc.binary_length(table).to_numpy()[ids] for ids, table in zip(token, tables, strict=True)]
    end = [np.cumsum(s) for s in size]
    start = [e - s for e, s in zip(end, size, strict=True)]

    side = np.repeat([0, 1], [len(t) for t in token])
    order = np.lexsort((side, np.concatenate(start)))
    reached = np.maximum.accumulate(np.concatenate(end)[order])
    opens = np.ones(len(order), dtype=bool)
    opens[1:] = np.concatenate(start)[order][1:] >= reached[:-1]
    group = np.empty(len(order), dtype=np.int64)
    group[order] = np.cumsum(opens) - 1

    # Tokens of one side do not overlap each other, so those a token overlaps on the other side are a range.
    low = np.searchsorted(end[1], start[0], side="right")
    n = np.searchsorted(start[1], end[0], side="left") - low
    link_a = np.repeat(np.arange(len(token[0])), n)
    link_b = np.arange(n.sum()) + np.repeat(low - (np.cumsum(n) - n), n)

    written = np.lexsort((side, group))
    text = np.concatenate(token)[written].tolist()
    s, g = side[written], group[written]
    mark = np.where(g[1:] != g[:-1], 2, s[1:] != s[:-1]).tolist()
    shown = [f"{i}{',|;'[m]}" for i, m in zip(text, [*mark, 2], strict=True)]
    stop = np.cumsum(count[0] + count[1]).tolist()
    bounds = [np.concatenate([[0], np.cumsum(c)]) for c in count]
    return Alignment(
        ["".join(shown[i:j])[:-1] for i, j in zip([0, *stop], stop, strict=False)],
        valid, count[0], count[1],
        group_sums(opens, np.concatenate([[0], stop]).astype(np.int64)),
        group_sums(n, bounds[0]), token[0][link_a], token[1][link_b],
    )


def align_all(words: pa.LargeBinaryArray, vocab: Vocabularies) -> Alignment:
    """`align` some thousand words at a time, which bounds its memory."""
    parts = [align(words.slice(i, WORDS_AT_ONCE), vocab) for i in range(0, max(len(words), 1), WORDS_AT_ONCE)]
    arrays = {f.name: np.concatenate([getattr(p, f.name) for p in parts]) for f in fields(Alignment)[1:]}
    return Alignment([g for p in parts for g in p.groups], **arrays)


def _aligned_blocks(a_definition: str, b_model: bytes):
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs a task for each core, so the tokenizer needs no threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        vocab = vocabularies(a_definition, b_model)
        for block, docs in zip(numbers(), gathered(batches, BLOCK_BYTES), strict=False):
            text = pc.fill_null(docs["text"], "")
            spaced = pc.binary_join_element_wise(pa.scalar(" "), text, "")
            (texts,) = ta.text_slices(spaced, limit=1 << 62)
            begins = spaced_words(texts).start
            begins = begins[texts.data[begins] == 0x20]
            offsets = pa.py_buffer(np.append(begins, len(texts.data)))
            words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begins), [None, offsets, pa.py_buffer(texts.data)])
            coded = words.dictionary_encode()
            place = coded.indices.to_numpy()
            found = align_all(coded.dictionary, vocab)
            bounds = np.searchsorted(begins, texts.bounds)

            whole = (group_sums(~found.valid[place], bounds) == 0) & (np.diff(texts.bounds) > 1)
            place = place[np.repeat(whole, np.diff(bounds))]
            n_words = np.where(whole, np.diff(bounds), 0)
            bounds = np.concatenate([[0], np.cumsum(n_words)])
            listed = [found.groups[i] for i in place.tolist()]
            digests = [
                hashlib.sha256(";".join(listed[i:j]).encode()).hexdigest() if j > i else ""
                for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)
            ]
            sums = [group_sums(x[place], bounds) for x in (found.n_a, found.n_b, found.n_groups, found.n_links)]
            rows = pa.table([docs["doc_id"], *sums, digests], names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema) as writer:
                writer.write_table(rows)

            # A word's links count as often as the word occurs in documents with tokens.
            pair, slot = np.unique(found.link_a * len(vocab.b_bytes) + found.link_b, return_inverse=True)
            times = np.repeat(np.bincount(place, minlength=len(found.groups)), found.n_links)
            counts = np.zeros(len(pair), dtype=np.int64)
            np.add.at(counts, slot, times)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([block], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary()),
                    pa.array([n_words.astype(np.int32)], pa.list_(pa.int32())), pa.array([squeezed(place)], pa.binary()),
                    pa.array([found.n_links.astype(np.int32)], pa.list_(pa.int32())), pa.array([squeezed(slot)], pa.binary()),
                    pa.array([pair], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int64())),
                ],
                names=["block", "docs", "n_words", "words", "n_links", "links", "pairs", "counts"],
            )

    return aligned


def _with_totals(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """The documents of a block with the corpus-wide counts of their links added up."""
    block = blocks.to_pylist()[0]
    docs = pa.ipc.open_stream(block["docs"]).read_all()
    total = np.zeros(len(block["pairs"]), dtype=np.int64)
    best = np.zeros(len(block["pairs"]), dtype=np.int64)
    slot = answers["slot"].to_numpy()
    total[slot], best[slot] = answers["total"].to_numpy(), answers["best"].to_numpy(zero_copy_only=False)
    n_words, n_links = np.array(block["n_words"], np.int64), np.array(block["n_links"], np.int64)
    place, links = expanded(block["words"], n_words.sum()), expanded(block["links"], n_links.sum())
    of_words = [group_sums(x[links], np.concatenate([[0], np.cumsum(n_links)])) for x in (best, total)]
    n_best, count_sum = (group_sums(x[place], np.concatenate([[0], np.cumsum(n_words)])) for x in of_words)
    return pa.table({
        **{c: docs[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")},
        "n_best": n_best, "count_sum": count_sum, "groups_sha256": docs["groups_sha256"],
    })


def aligned_tokens(docs: DataFrame, a_definition: str, b_model: bytes) -> DataFrame:
    """Per document its tokens in both vocabularies, their groups and links, and how common those links are.

    `a_definition` is the content of a tokenizers file with a byte-level
    vocabulary, `b_model` that of a sentencepiece model. `count_sum` adds up the
    corpus-wide counts of the document's linked id pairs, and `n_best` counts
    links whose pair is the most frequent one of its second id, ties included.
    `groups_sha256` digests the groups written as `a1,a2|b1;a3|b2,b3`.

    Null and empty texts, and texts that one vocabulary does not give back byte
    for byte, have no tokens: their numbers are 0 and their digest is ''.
    Repeated rows are aligned and counted as often as they occur; a null doc_id
    stays null.
    """
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = kept(slim.mapInArrow(_aligned_blocks(a_definition, b_model), ALIGNED), "aligned-tokens")
    asked = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("slot", "of"))
    n_b = SentencePieceProcessor(model_proto=b_model).get_piece_size()
    totals = kept(
        asked.selectExpr(
            "block", "slot", f"CAST(of.pairs % {n_b} AS INT) AS b", "sum(of.counts) OVER (PARTITION BY of.pairs) AS total"
        ),
        "pair-totals",
    )
    # One row for each id of the second vocabulary.
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    answers = totals.join(highest, "b").select("block", "slot", "total", (F.col("total") == F.col("highest")).cast("long").alias("best"))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_with_totals, RESULT)


def aligned_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the 50k byte-level and the 32k piece vocabulary of `tokenizer_dir` (default: $TOKENIZER_DIR) on all documents."""
    tokenizers = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    return aligned_tokens(spark.read.parquet(f"{folder}/documents.parquet"), definition, model)
