"""Chat formatting with round-trip validation.

Each turn is rendered as `<|im_start|>ROLE\\nTEXT<|im_end|>\\n`. The rendered conversation is parsed
again, and turns that fail to round-trip are escaped until all succeed. Text that already
round-trips is never changed.

A control token is anything of the form `<|name|>`. Escaping inserts a backslash after its `<`, and
one more wherever the text already looks escaped. Roles are percent-encoded.
"""

import re
from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm.columns import or_empty, apply_arrow_udf, with_struct_fields
from footfall.operators.ordered import with_running_sums

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"

_CONTROL_TOKEN = re.compile(r"<\|\w+\|>")
_NEEDS_ESCAPE = re.compile(r"<(?=\\*\|\w+\|>)")
_ESCAPED = re.compile(r"<\\(?=\\*\|\w+\|>)")

_RENDERED_SCHEMA = (
    "text string, loss_spans array<struct<start: int, end: int>>, n_escaped int"
)
_PARSED_SCHEMA = "turns array<struct<role: string, text: string>>, loss_text string"
_DIGEST_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string,
    loss_chars long, loss_sha256 string, formatted_chars long, n_escaped long
"""
_DIGESTS_PER_BATCH = 10_000


class Turn(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    return _NEEDS_ESCAPE.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("<", text)


def parse(rendered: str) -> list[Turn] | None:
    """Parse a rendered conversation into turns. Return None if any part is malformed."""
    turns, offset = [], 0
    control_tokens = _CONTROL_TOKEN.finditer(rendered)
    for opening in control_tokens:
        closing = next(control_tokens, None)
        if (opening.start(), opening[0]) != (offset, TURN_START) or closing is None:
            return None
        role, line_break, text = rendered[opening.end() : closing.start()].partition(
            "\n"
        )
        if not line_break or not rendered.startswith(TURN_END, closing.start()):
            return None
        turns.append(Turn(unquote(role), unescape(text)))
        offset = closing.start() + len(TURN_END)
    return turns if offset == len(rendered) else None


def render(turns: Sequence[Turn]) -> dict:
    """Render `turns` as `text` that round-trips, with `loss_spans` and the escaped turn count."""
    candidates_by_turn = [_escape_candidates(turn) for turn in turns]
    encoded_turns = [next(candidates) for candidates in candidates_by_turn]
    while parse(text := "".join(map(_format_turn, encoded_turns))) != list(turns):
        encoded_turns = [
            encoded if parse(_format_turn(encoded)) == [turn] else next(candidates)
            for turn, encoded, candidates in zip(
                turns, encoded_turns, candidates_by_turn
            )
        ]

    spans, offset = [], 0
    for encoded in encoded_turns:
        offset += len(_format_turn(encoded))
        if encoded.role == TRAINED_ROLE:
            end = offset - len(TURN_END)
            spans.append({"start": end - len(encoded.text), "end": end})
    n_escaped = sum(encoded != turn for encoded, turn in zip(encoded_turns, turns))
    return {"text": text, "loss_spans": spans, "n_escaped": n_escaped}


def _format_turn(turn: Turn) -> str:
    return f"{TURN_START}{turn.role}\n{turn.text}{TURN_END}"


def _escape_candidates(turn: Turn) -> Iterator[Turn]:
    """Yield a turn with increasing levels of escaping. The last one always round-trips."""
    yield turn
    yield Turn(turn.role, escape(turn.text))
    yield Turn(quote(turn.role), escape(turn.text))


def format_chats(turns: DataFrame, part_turns: int = 1000) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as one training text per conversation.

    Returns `conv_id`, `part`, `text`, `n_escaped` and `loss_spans`, the code point ranges of the
    assistant's texts. A conversation with more than `part_turns` turns is split across tasks into
    parts, numbered from 0, whose texts concatenate to the full conversation. Only a part with
    `is_full` set can be followed by another.

    Rows are ordered by turn with nulls last, then by role and text; duplicate rows are kept. A null
    role or text is treated as empty, and rows with a null `conv_id` form one conversation.
    """
    normalized = turns.select(
        F.col("conv_id").cast("long"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        *(F.make_valid_utf8(or_empty(name)).alias(name) for name in Turn._fields),
        F.lit(1).alias("one"),
    )
    order_cols = ["unnumbered", "turn", *Turn._fields]
    parts = (
        with_running_sums(normalized, ["conv_id"], order_cols, place="one")
        .groupBy("conv_id", F.expr(f"(place - 1) div {part_turns} AS part"))
        .agg(
            F.sort_array(F.collect_list(F.struct("place", *Turn._fields))).alias(
                "turns"
            )
        )
        .withColumn("is_full", F.size("turns") == part_turns)
    )

    def render_rows(rows: list[dict]) -> dict:
        return render([Turn(row["role"], row["text"]) for row in rows])

    return with_struct_fields(
        parts, apply_arrow_udf(render_rows, F.col("turns"), _RENDERED_SCHEMA)
    ).drop("turns")


def parse_chats(chats: DataFrame) -> DataFrame:
    """Parse each formatted `text`, adding its `turns` and the unescaped `loss_text`.

    Both are null if the text is null or malformed.
    """

    def parse_chat(chat: dict) -> dict:
        text = chat["text"]
        if text is None or (turns := parse(text)) is None:
            return {}
        loss_texts = (
            unescape(text[span["start"] : span["end"]])
            for span in chat["loss_spans"] or ()
        )
        return {"turns": turns, "loss_text": "".join(loss_texts)}

    return with_struct_fields(
        chats,
        apply_arrow_udf(parse_chat, F.struct("text", "loss_spans"), _PARSED_SCHEMA),
    )


def chat_digests(chats: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests of each formatted conversation's parsed content.

    Use them to validate a copy of a training set against its source. Parts are parsed and hashed
    before the shuffle. Text is shuffled only for multi-part conversations, since a single hash
    must consume their parts in order, one batch at a time.
    """
    schema = StructType.fromDDL(_DIGEST_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        digests = (
            _digest_parts(*chat) for chat in groupby(parts, itemgetter("conv_id"))
        )
        for digest_batch in batched(digests, _DIGESTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(digest_batch), arrow_schema)

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    serialized_turns = F.array_join(F.transform("turns", serialize_turn), "")
    parsed = parse_chats(chats).withColumn("listing", serialized_turns)
    parts = parsed.selectExpr(
        "conv_id",
        "part",
        "size(turns) AS n_turns",
        "sha2(listing, 256) AS turns_sha256",
        "length(loss_text) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "length(text) AS formatted_chars",
        "n_escaped",
        "if(part > 0 OR is_full, struct(listing, loss_text), NULL) AS texts",
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(digest_partition, schema)


def _digest_parts(conv_id: int | None, parts: Iterator[dict]) -> dict:
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_escaped"), 0)
    turns_hash, loss_hash = sha256(), sha256()
    for part in parts:
        if part["texts"] is None:
            return part
        turns_hash.update(part["texts"]["listing"].encode())
        loss_hash.update(part["texts"]["loss_text"].encode())
        for name in totals:
            totals[name] += part[name]
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id} | totals | digests
