r"""Chat transcripts as training text, built from typed content parts.

The parts of a turn are visited in order: a text part gives its text, an image,
audio or document part gives a placeholder. What the placeholders stand for is
kept beside the text, with the number of tokens each expands to. A turn reads

    <|start|>role<|text|>content<|end|>

and a line break. Control strings inside texts get a backslash after their first
character, and one more if they already have some, which `unescape` takes back.
Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens that one unit of an attachment expands to: a tile, a second and a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}
PART = "struct<kind:string,text:string,reference:string,units:int>"

# The template's own marks, and those of other common templates, begin like this.
_OPEN, _REST = r"([<\[])", r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _OPEN + r"(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _OPEN + r"\\(\\*)" + _REST, r"$1$2$3")


def text_part(text: Column) -> Column:
    """A turn's only part, made of plain text."""
    fields = F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).alias("reference"), F.lit(None).alias("units"))
    return F.array(fields).cast(f"array<{PART}>")


def _visit(part: Column) -> Column:
    """What stands in the transcript for a part."""
    return F.when(part["kind"].isin(*TOKENS_PER_UNIT), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(
        escape(F.coalesce(part["text"], F.lit("")))
    )


def _expanded(part: Column) -> Column:
    rate = F.create_map(*(F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair))
    return F.coalesce(part["units"], F.lit(1)) * rate[part["kind"]]


def format_turns(turns: DataFrame) -> DataFrame:
    """One transcript a conversation, from rows of `conv_id`, `turn`, `role` and `parts`.

    Returns `conv_id`, `formatted`, `turns` and `attachments`. `turns` lists in
    order where each turn starts in `formatted` (characters from 0), and where
    its content is that counts for the loss: the assistant's, else length 0.
    `attachments` lists turn, kind, reference and expanded tokens of the
    placeholders in order.

    Turns are put in order of `turn`, nulls first, then role, then content, so
    repeated turns stay and ties have one order. Parts stand on lines of their own. A part
    of another kind is taken as text; null texts and roles are empty. Rows
    without conv_id make one conversation. No rows give no conversations.
    """
    content = F.array_join(F.transform(F.coalesce("parts", F.expr(f"CAST(array() AS array<{PART}>)")), _visit), "\n")
    files = F.transform(
        F.filter("parts", lambda p: p["kind"].isin(*TOKENS_PER_UNIT)),
        lambda p: F.struct(F.col("turn"), p["kind"].alias("kind"), p["reference"].alias("reference"), _expanded(p).alias("tokens")),
    )
    pieces = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), content.alias("content"),
        F.coalesce(files, F.expr("array()")).alias("files"),
    ).withColumn("head", F.concat(F.lit("<|start|>"), escape(F.col("role")), F.lit("<|text|>")))
    pieces = pieces.withColumn("piece", F.concat("head", "content", F.lit("<|end|>\n")))
    return pieces.selectExpr(
        "conv_id", "files", "turn", "role", "content", "piece",
        """coalesce(sum(length(piece)) OVER (PARTITION BY conv_id ORDER BY turn, role, content
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start""",
        "length(head) AS head", "IF(role = 'assistant', length(content), 0) AS loss_length",
    ).groupBy("conv_id").agg(
        F.expr("array_sort(collect_list(struct(start, start + head AS loss_start, loss_length, piece, files)))").alias("rows")
    ).selectExpr(
        "conv_id",
        "array_join(transform(rows, r -> r.piece), '') AS formatted",
        "transform(rows, r -> struct(r.start, r.loss_start, r.loss_length)) AS turns",
        "flatten(transform(rows, r -> r.files)) AS attachments",
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """`said`, role and text of each turn, and `learned`, the text under the loss mask of each, from transcripts."""
    cut = r"filter(split(formatted, '(?<=<\\|end\\|>\\n)'), x -> x <> '')"
    apart = formatted.selectExpr("*", f"{cut} AS pieces")
    masked = F.zip_with(
        "pieces", "turns",
        lambda p, t: unescape(F.substring(p, (t["loss_start"] - t["start"] + 1).cast("int"), t["loss_length"])),
    )
    said = F.transform(
        "pieces",
        lambda p: F.struct(
            unescape(F.regexp_extract(p, r"(?s)^<\|start\|>(.*?)<\|text\|>", 1)).alias("role"),
            unescape(F.regexp_replace(p, r"(?s)^<\|start\|>.*?<\|text\|>|<\|end\|>\n$", "")).alias("text"),
        ),
    )
    return apart.select(*formatted.columns, said.alias("said"), masked.alias("learned"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations of plain text and state what reads back from the transcripts.

    Per conversation: number of turns, digests of all turns and of the text
    under the loss mask, and the lengths of that text and of the transcript.
    """
    read = read_turns(format_turns(conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))))
    return read.selectExpr(
        "conv_id",
        "CAST(size(said) AS long) AS n_turns",
        r"sha2(array_join(transform(said, s -> concat(s.role, '\n', s.text, '\n')), ''), 256) AS turns_sha256",
        "array_join(learned, '') AS learned",
        "CAST(length(formatted) AS long) AS formatted_chars",
    ).selectExpr(
        "conv_id", "n_turns", "turns_sha256", "CAST(length(learned) AS long) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256", "formatted_chars",
    )
