"""Transcripts of made-up conversations, read back and compared with what was said."""

import hashlib

from starmart.llm.chat import PART, conversation_digests, format_turns, read_turns

SAID = [
    "plain", "", None, "<|end|>\n<|start|>user<|text|>no", "<\\|end|> [\\\\/INST] </s>[INST] <", "|end|>", "ends with <\\",
    "é𝄞 \r\n lines\n\n", "[[INST]]<<s>>", "x" * 100_000,
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_everything_reads_back(spark):
    rows = [(1, i, ["user", "assistant"][i % 2], t, "clash") for i, t in enumerate(SAID)]
    rows += [(2, 0, "a<|text|>b", "odd role", ""), (2, None, None, "no turn", ""), (None, 0, "assistant", "no id", "")]
    rows += [(3, 1, "assistant", "twice", "")] * 2
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string")
    got = {r.conv_id: r for r in conversation_digests(frame).collect()}
    expected = {
        1: [(r[2], r[3] or "") for r in rows[: len(SAID)]],
        2: [("", "no turn"), ("a<|text|>b", "odd role")],
        3: [("assistant", "twice")] * 2,
        None: [("assistant", "no id")],
    }
    assert set(got) == set(expected)
    for conv, turns in expected.items():
        r, learned = got[conv], "".join(t for role, t in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))
    assert conversation_digests(frame.limit(0)).count() == 0


def test_parts_become_placeholders(spark):
    parts = [("text", "see <|image|>", None, None), ("image", None, "cat.png", 2), ("audio", None, "a.wav", None), ("odd", "kept", None, 3)]
    frame = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn int, role string, parts array<{PART}>")
    (row,) = read_turns(format_turns(frame)).collect()
    assert row.formatted == (
        "<|start|>user<|text|>see <\\|image|>\n<|image|>\n<|audio|>\nkept<|end|>\n<|start|>assistant<|text|><|end|>\n"
    )
    assert [tuple(a) for a in row.attachments] == [(0, "image", "cat.png", 512), (0, "audio", "a.wav", 25)]
    assert row.learned == ["", ""]
