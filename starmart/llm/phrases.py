"""Phrases whose words stand together more often than their parts suggest.

Occurrences are mined as sorted relations, one phrase length after the other. An
occurrence is a position and the group (word or phrase) that begins there;
positions skip a number between pieces of text, so that only words of one piece
follow each other. Joining the relation with itself at the next position gives
the phrases that are one word longer, and only occurrences of frequent groups go
on to the next length. Each relation is stored in blocks of documents, sorted by
position, so the join is a merge of neighbouring entries.

Groups are counted over the whole corpus by key ranges. A block lists each of its
groups once, in order of their keys and as differences between them, which takes
about two bytes for a phrase. Every range of keys gathers its part of these lists,
adds them up, and tells the blocks which of their groups are frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm import textarrays as ta
from starmart.llm.blocks import expanded, gathered, numbers, squeezed
from starmart.sources.warehouse import kept

MIN_COUNT = 100
LONGEST = 5
COVERED_PCT = 100
TOP = 2000
BLOCK_BYTES = 8 << 20

# Groups of a block, by key range: the first has slot `first`, `keys` and `counts` hold one entry for each.
LISTED = pa.struct([
    ("bucket", pa.int32()), ("first", pa.int32()), ("n", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()),
])
RELATION = pa.schema([
    ("block", pa.int64()), ("lang", pa.string()), ("size", pa.int32()), ("steps", pa.binary()), ("slots", pa.binary()),
    ("n_groups", pa.int32()), ("listed", pa.list_(LISTED)),
])
RELATION_COLUMNS = (
    "block long, lang string, size int, steps binary, slots binary, n_groups int, "
    "listed array<struct<bucket: int, first: int, n: int, keys: binary, counts: binary>>"
)
# Which groups of a block are frequent, and (once in each key range) what these are: words, or pairs of shorter groups.
ANSWERS = pa.schema([
    ("block", pa.int64()), ("n", pa.int32()), ("slots", pa.binary()), ("ids", pa.binary()),
    ("found", pa.list_(pa.struct([
        ("id", pa.int64()), ("a", pa.int64()), ("lang", pa.string()), ("word", pa.string()), ("left", pa.int64()), ("right", pa.int64()),
    ]))),
])
ANSWER_COLUMNS = (
    "block long, n int, slots binary, ids binary, "
    "found array<struct<id: bigint, a: bigint, lang: string, word: string, left: bigint, right: bigint>>"
)
# An odd factor spreads neighbouring keys over all ranges, and its inverse brings them back.
SPREAD = 0x9E3779B97F4A7C15
GATHER = pow(SPREAD, -1, 1 << 64)

# What each byte is: 0 part of a word, 1 between words, 2 between pieces.
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?\n\x0b\x0c\r"]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_positions(texts: ta.Texts) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Lower-cased words in reading order, and positions that are consecutive only within a piece of one text."""
    kind = _KIND[texts.data]
    inside = kind == 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edge = texts.bounds[:-1][texts.bounds[:-1] < len(kind)]
    begins[edge] = inside[edge]
    start = np.flatnonzero(begins)
    breaks = kind == 2
    breaks[edge] |= edge > 0
    piece = np.searchsorted(np.flatnonzero(breaks), start, side="right")
    # The letters of all words in a row, and where each word begins in them.
    letters = _LOWER[texts.data[inside]]
    offsets = np.append(np.cumsum(inside, dtype=np.uint32)[start].astype(np.int64) - 1, len(letters))
    words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(letters))
    return words, np.arange(len(start)) + piece


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte: those of equal weight lie together, and the upper ones are mostly zero."""
    return pa.compress(np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, n * 8, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.uint64).ravel()


def _relation(block: int, lang: str, positions: np.ndarray, slots: np.ndarray, counts: np.ndarray, cuts: np.ndarray, keys) -> pa.Table:
    """One block. Its groups are numbered by key range; range i has those from cuts[i] on, and `keys` writes down a run of them."""
    listed = [
        {"bucket": i, "first": a, "n": b - a, "keys": keys(a, b), "counts": squeezed(counts[a:b])}
        for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)) if b > a
    ]
    return pa.Table.from_pylist([{
        "block": block, "lang": lang, "size": len(slots), "steps": squeezed(np.diff(positions, prepend=0)), "slots": squeezed(slots),
        "n_groups": len(counts), "listed": listed,
    }], RELATION)


def _occurrences(block_bytes: int, buckets: int):
    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = numbers()
        for docs in gathered(batches, block_bytes):
            for lang in pc.unique(docs["lang"]).to_pylist():
                (texts,) = ta.text_slices(docs.filter(pc.equal(docs["lang"], lang))["text"], limit=1 << 62)
                words, positions = word_positions(texts)
                coded = words.dictionary_encode()
                bucket = np.array([crc32(w) % buckets for w in coded.dictionary.cast(pa.large_binary()).to_pylist()], dtype=np.int64)
                order = pc.sort_indices(
                    pa.table({"bucket": bucket, "word": coded.dictionary}), sort_keys=[("bucket", "ascending"), ("word", "ascending")]
                ).to_numpy()
                slot = np.empty(len(order), np.int64)
                slot[order] = np.arange(len(order))
                slots = slot[coded.indices.to_numpy()]
                spelt = coded.dictionary.take(pa.array(order)).to_pylist()
                # No word holds a space.
                yield from _relation(
                    next(number), lang, positions, slots, np.bincount(slots, minlength=len(order)),
                    np.searchsorted(bucket[order], np.arange(buckets + 1)), lambda a, b: " ".join(spelt[a:b]).encode(),
                ).to_batches()

    return occurrences


def _longer(buckets: int, bits: int):
    """Makes the relation of groups one word longer from that of a block and the ids, below 2 ** bits, of its frequent groups."""
    mask = np.uint64((1 << 2 * bits) - 1)
    edges = np.array([i * (1 << 2 * bits) // buckets for i in range(buckets)], dtype=np.uint64)

    def longer(relation: pa.Table, answers: pa.Table) -> pa.Table:
        row = relation.to_pylist()[0]
        group = np.full(row["n_groups"], -1, dtype=np.int64)
        for n, slots, ids in zip(*(answers[c].to_pylist() for c in ("n", "slots", "ids")), strict=True):
            group[expanded(slots, n)] = expanded(ids, n)
        groups = group[expanded(row["slots"], row["size"])]
        positions = np.cumsum(expanded(row["steps"], row["size"]), dtype=np.int64)
        stays = groups >= 0
        groups, positions = groups[stays].astype(np.uint64), positions[stays]
        first = np.flatnonzero(np.diff(positions) == 1)
        pairs = (groups[first] << np.uint64(bits) | groups[first + 1]) * np.uint64(SPREAD) & mask
        keys, slots, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        cuts = np.append(np.searchsorted(keys, edges), len(keys))
        return _relation(
            row["block"], row["lang"], positions[first], slots, counts, cuts, lambda a, b: _packed(np.diff(keys[a:b], prepend=np.uint64(0)))
        )

    return longer


def _answers(buckets: int, min_count: int, bits: int | None):
    """Adds up the groups of one key range over all blocks: words without `bits`, else pairs of ids below 2 ** bits."""

    def answers(listed: pa.Table) -> pa.Table:
        sizes, lists = listed["n"].to_pylist(), listed["keys"].to_pylist()
        if bits is None:
            words = pa.array([w for keys in lists for w in keys.decode().split(" ")], pa.large_string()).dictionary_encode()
            langs = listed["lang"].combine_chunks().dictionary_encode()
            lang = np.repeat(langs.indices.to_numpy(), sizes).astype(np.int64)
            keys = lang * len(words.dictionary) + words.indices.to_numpy()
        else:
            keys = np.concatenate([np.cumsum(_unpacked(x, n), dtype=np.uint64) for x, n in zip(lists, sizes, strict=True)])
        distinct, place = np.unique(keys, return_inverse=True)
        counts = np.concatenate([expanded(x, n) for x, n in zip(listed["counts"].to_pylist(), sizes, strict=True)])
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, place, counts)
        often = np.flatnonzero(total >= min_count)
        ids = np.full(len(distinct), -1, dtype=np.int64)
        ids[often] = listed["bucket"][0].as_py() + buckets * np.arange(len(often))
        if bits is None:
            lang, word = np.divmod(distinct[often], len(words.dictionary))
            parts = {"lang": langs.dictionary.take(pa.array(lang)).to_pylist(), "word": words.dictionary.take(pa.array(word)).to_pylist()}
        else:
            pairs = distinct[often] * np.uint64(GATHER) & np.uint64((1 << 2 * bits) - 1)
            parts = {"left": (pairs >> np.uint64(bits)).tolist(), "right": (pairs & np.uint64((1 << bits) - 1)).tolist()}
        parts |= {"id": ids[often].tolist(), "a": total[often].tolist()}
        rows = [{"found": [dict(zip(parts, x, strict=True)) for x in zip(*parts.values(), strict=True)]}]
        for block, first, own in zip(
            listed["block"].to_pylist(), listed["first"].to_pylist(), np.split(ids[place], np.cumsum(sizes)[:-1]), strict=True
        ):
            known = np.flatnonzero(own >= 0)
            if len(known):
                rows.append({"block": block, "n": len(known), "slots": squeezed(known + first), "ids": squeezed(own[known])})
        return pa.Table.from_pylist(rows, ANSWERS)

    return answers


def _frequent(relation: DataFrame, buckets: int, min_count: int, bits: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Which groups of each block are frequent over all blocks, and these groups with their `id` and total `a`."""
    listed = relation.select("block", "lang", F.inline("listed")).groupBy("bucket")
    answers = kept(listed.applyInArrow(_answers(buckets, min_count, bits), ANSWER_COLUMNS), "frequent-groups")
    return answers.where("block IS NOT NULL").drop("found"), answers.where("block IS NULL").select(F.inline("found"))


def _id_bits(found: DataFrame) -> int:
    bits = max(int(found.agg(F.max("id")).first()[0] or 0).bit_length(), 1)
    if bits > 31:
        raise ValueError("more frequent phrases than 31 bits can number")
    return bits


def frequent_phrases(docs: DataFrame, min_count: int, longest: int, block_bytes: int) -> tuple[DataFrame, list[DataFrame]]:
    """Number of words by `lang`, and for each length the frequent phrases.

    A phrase has its `id`, those of the phrases without its last word (`left`)
    and without its first (`right`), and how often its first and its last 1, 2,
    ... words occur.
    """
    slim = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    buckets = (slim.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    relation = kept(slim.mapInArrow(_occurrences(block_bytes, buckets), RELATION_COLUMNS), "occurrences")
    sizes = relation.groupBy("lang").agg(F.sum(F.col("size").cast("long")).alias("n"))
    answers, found = _frequent(relation, buckets, min_count)
    phrases = [
        found.select(
            "id", "lang", "a", F.col("word").alias("phrase"), F.col("word").alias("last"), F.array("a").alias("firsts"), F.array("a").alias("lasts")
        )
    ]
    for _ in range(1, longest):
        bits = _id_bits(found)
        blocks = relation.drop("listed").groupBy("block")
        relation = kept(blocks.cogroup(answers.groupBy("block")).applyInArrow(_longer(buckets, bits), RELATION_COLUMNS), "occurrences")
        answers, found = _frequent(relation, buckets, min_count, bits)
        shorter = phrases[-1]
        heads = shorter.select(F.col("id").alias("left"), "lang", F.col("phrase").alias("head"), "firsts")
        tails = shorter.select(F.col("id").alias("right"), "last", "lasts")
        phrases.append(kept(
            found.select("id", "a", "left", "right").join(heads, "left").join(tails, "right").select(
                "id", "left", "right", "lang", "a", F.concat_ws(" ", "head", "last").alias("phrase"), "last",
                F.concat("firsts", F.array("a")).alias("firsts"), F.concat("lasts", F.array("a")).alias("lasts"),
            ),
            "phrases",
        ))
    return sizes, phrases


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, covered_pct: int = COVERED_PCT, top: int = TOP,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The `top` phrases of each `lang` by `score`, of 2 to `longest` words that occur `min_count` times or more.

    Words are lower-cased in A-Z and stand together only within a piece, which
    ends at punctuation or a line break. A phrase occurs `a` times and is cut
    into a first part that occurs `l` times and a rest that occurs `r` times,
    where `floor(1000 * a * n / (l * r))` is least (at equal scores, after the
    fewest words). A phrase inside a longer one that occurs at least
    `covered_pct` percent as often is left out.

    Null texts are empty and a null `lang` is `und`. Repeated rows count as often
    as they occur. Ties go to the larger `a`, then to the phrase first in byte order.
    """
    sizes, phrases = frequent_phrases(docs, min_count, longest, block_bytes)
    candidates = reduce(lambda x, y: x.unionByName(y), phrases[1:]).withColumn("length", F.size("firsts"))
    # No phrase occurs more often than one inside it, so those one word longer decide. Ids differ within a length.
    longer = candidates.select((F.col("length") - 1).alias("length"), F.explode(F.array("left", "right")).alias("id"), F.col("a").alias("around"))
    covered = longer.groupBy("length", "id").agg(F.max("around").alias("around"))
    alone = candidates.join(covered, ["length", "id"], "left").where(
        F.col("around").isNull() | (F.col("around") * 100 < F.col("a") * covered_pct)
    )
    wide = "DECIMAL(19,0)"
    cuts = f"""
        array_min(transform(sequence(1, size(firsts) - 1), k -> named_struct(
            'score', (CAST(a * 1000 AS {wide}) * CAST(n AS {wide}))
                     DIV (CAST(firsts[k - 1] AS {wide}) * CAST(lasts[size(lasts) - k - 1] AS {wide})),
            'k', k, 'l', firsts[k - 1], 'r', lasts[size(lasts) - k - 1])))"""
    scored = alone.join(sizes, "lang").select("lang", "phrase", "a", "n", F.expr(cuts).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").alias("score"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
