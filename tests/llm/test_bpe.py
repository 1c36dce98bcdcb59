"""Ids and decoded texts against the tokenizer on whole made-up texts."""

import os
import random

import numpy as np
from starmart.llm import bpe

ODD = [
    "", None, " ", "a", "  two  spaces  ", "it's I'LL we'll", "tab\t\tand\n\n\nlines \n x", "   x 　    y\u0085 z",
    "<|endoftext|> in <|endoftext|><|end", "日本語 テキスト 漢字", "é𝄞 🙂🙂 \x00 \x1c \x1f x", "1234 5.6e7", "𠀀 ࢏ x�", "w" * 20_000, "’ s   q",
]


def test_ids_equal_those_of_whole_texts(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    whole = bpe.load_tokenizer(definition)
    rng = random.Random(4)
    alphabet = " \t\n\r\x0b\x1c\x85      　ab1.'é日🙂s"
    texts = ODD + ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(texts)] + [(None, "no id", b""), (0, "", b"")], "doc_id long, text string, ids binary")
    got = bpe.encode(docs, definition).collect()
    assert len(got) == len(texts) + 2
    pieces = bpe.piece_bytes(whole)
    for r in got:
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        ids = np.frombuffer(r.ids, "<u4")
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)
        assert bpe.decoded(ids, pieces) == whole.decode(ids.tolist(), skip_special_tokens=False)
    assert bpe.round_trip_digests(docs.limit(0), definition).count() == 0
    assert bpe.round_trip_digests(docs, definition).filter("n_tokens = 0").count() == 3
