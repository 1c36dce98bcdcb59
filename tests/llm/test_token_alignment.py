"""Token alignment against a plain reading of whole made-up texts."""

import hashlib
import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from starmart.llm.bpe import piece_bytes
from starmart.llm.token_alignment import aligned_tokens, vocabularies

ODD = [
    "", None, " ", "a", "a ", "  two  spaces  ", "it's I'LL we'll", "tab\t\tand\n\n\nlines \n x", "crlf;\r\n{\r\n}", "   x 　    y\u0085 z",
    "<|endoftext|> in <|endoftext|><|end", "<s> </s> <unk> <0x0A>", "日本語 テキスト 漢字", "é𝄞 🙂🙂 \x00 \x1c \x1f x", "mark ▁ in text",
    "▁", "ﬁ ligature ½ Å", "w" * 20_000, "é accent", "word " * 3_000,
]


def expected(texts, definition, model):
    vocab = vocabularies(definition, model)
    b = SentencePieceProcessor(model_proto=model)
    a_bytes, all_links, rows = piece_bytes(vocab.a), Counter(), []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a_ids = vocab.a.encode(whole.decode(), add_special_tokens=False).ids
        b_ids = b.encode(text or "")
        cut_a, cut_b = [a_bytes[i] for i in a_ids], [vocab.b_bytes[i].as_py() for i in b_ids]
        if not text or b"".join(cut_a) != whole or b"".join(cut_b) != whole:
            rows.append((0, 0, 0, [], ""))
            continue
        owner = [[k for k, x in enumerate(cut) for _ in x] for cut in (cut_a, cut_b)]
        links = sorted(set(zip(*owner, strict=True)))
        groups, used = [], (-1, -1)
        for i in range(len(whole)):
            last = i + 1 == len(whole)
            if last or all(o[i] != o[i + 1] for o in owner):
                now = (owner[0][i], owner[1][i])
                groups.append("|".join(",".join(map(str, ids[u + 1 : n + 1])) for ids, u, n in zip((a_ids, b_ids), used, now, strict=True)))
                used = now
        pairs = [(a_ids[i], b_ids[j]) for i, j in links]
        all_links.update(pairs)
        rows.append((len(a_ids), len(b_ids), len(groups), pairs, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    top = {}
    for (_, j), n in all_links.items():
        top[j] = max(n, top.get(j, 0))
    return [
        (a, b, g, len(p), sum(all_links[x] == top[x[1]] for x in p), sum(all_links[x] for x in p), d) for a, b, g, p, d in rows
    ]


def test_alignment_equals_that_of_whole_texts(spark):
    folder = os.environ["TOKENIZER_DIR"]
    definition = open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8").read()
    model = open(os.path.join(folder, "piece_bpe_32k.model"), "rb").read()
    rng = random.Random(4)
    alphabet = " \t\n\r\x0b\x85      　ab1.'é日🙂s;"
    texts = ODD + ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(300)] + ["again and again"] * 3
    docs = spark.createDataFrame([(i, t, b"x", 1) for i, t in enumerate(texts)], "doc_id long, text string, pairs binary, block int")
    got = {r.doc_id: tuple(r)[1:] for r in aligned_tokens(docs.repartition(3), definition, model).collect()}
    want = expected(texts, definition, model)
    for i, row in enumerate(want):
        assert got[i] == row, repr(texts[i])[:80]
    assert len(got) == len(texts)
    assert aligned_tokens(docs.limit(0), definition, model).count() == 0
    twice = docs.filter("doc_id = 3").selectExpr("CAST(NULL AS LONG) AS doc_id", "text")
    assert [r.count_sum for r in aligned_tokens(twice.union(twice), definition, model).collect()] == [2, 2]
