"""Chat template: format canonical turns as training text with a loss mask, and parse them back.

    <s>user
    [INST]How do I end a sequence?[/INST]</s><s>assistant
    With &#60;/s>.</s>

Every turn includes its role, so arbitrary roles can appear in any order. Within a role or text, the
first character of a control string is escaped as a numeric character reference, as is any ampersand
that could be mistaken for one. This prevents text from injecting a turn and keeps formatting
lossless.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from gatebook.llm.arrays import Batches, slice_batches

CONTROL_STRINGS = BEGIN, END, OPEN_PROMPT, CLOSE_PROMPT = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
)
TRAINED_ROLE = "assistant"

_ESCAPE_PATTERN = re.compile("|".join(map(re.escape, [*CONTROL_STRINGS, "&#"])))
_CHAR_REFERENCE_PATTERN = re.compile("&#([0-9]+);")
_TURN_PATTERN = re.compile(
    f"{re.escape(BEGIN)}([^\n]*)\n(.*?){re.escape(END)}", re.DOTALL
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_AUDIT_BATCH_ROWS = 10_000


def format_turns(conversations_df: DataFrame) -> DataFrame:
    """Format each ``(conv_id, part, turns)`` row as ``(conv_id, part, formatted, loss_spans)``.

    A conversation's full text is its parts concatenated in order. ``loss_spans`` holds one half-open
    range of code points in ``formatted`` per assistant turn, excluding control strings. Null
    ``turns`` produce an empty string, and a null role or text is treated as empty. Other columns
    are ignored.
    """
    df = conversations_df.selectExpr("bigint(conv_id)", "bigint(part)", "turns")
    spans_ddl = "loss_spans array<struct<start: long, end: long>>"
    return df.mapInArrow(
        _format_batches, f"conv_id long, part long, formatted string, {spans_ddl}"
    )


def audit_formatted(formatted_df: DataFrame, whole: bool = False) -> DataFrame:
    """Parse the output of ``format_turns`` and return counts and digests per conversation.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans. Digests are
    order-dependent, so a conversation's parts are streamed through a single task, one batch at a
    time. Set ``whole`` to skip the shuffle when each row is known to be a complete conversation.
    """
    df = formatted_df.select("conv_id", "part", "formatted", "loss_spans")
    if not whole:
        df = df.repartition("conv_id").sortWithinPartitions(
            "conv_id", "part", "formatted"
        )
    return df.mapInArrow(_audit_batches, from_arrow_schema(_AUDIT_SCHEMA))


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(
        lambda match: f"&#{ord(match[0][0])};{match[0][1:]}", text
    )


def unescape(text: str) -> str:
    return _CHAR_REFERENCE_PATTERN.sub(lambda match: chr(int(match[1])), text)


def render(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Render ``(role, text)`` pairs and return the formatted text and its loss spans."""
    rendered_turns, spans, offset = [], [], 0
    for role, text in turns:
        header, body = BEGIN + escape(role).replace("\n", "&#10;") + "\n", escape(text)
        if role == TRAINED_ROLE:
            spans.append((offset + len(header), offset + len(header) + len(body)))
        else:
            body = OPEN_PROMPT + body + CLOSE_PROMPT
        rendered_turns.append(header + body + END)
        offset += len(rendered_turns[-1])
    return "".join(rendered_turns), spans


def parse_formatted(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse formatted text back into its original ``(role, text)`` pairs."""
    for role, body in _TURN_PATTERN.findall(formatted):
        yield unescape(role), unescape(
            body.removeprefix(OPEN_PROMPT).removesuffix(CLOSE_PROMPT)
        )


def _format_batches(batches: Batches) -> Batches:
    for batch in batches:
        chunk_size = max(1, len(batch) * 2**21 // max(1, batch.nbytes))
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            texts, spans = zip(
                *(
                    render(_to_role_text_pairs(turns))
                    for turns in chunk["turns"].to_pylist()
                )
            )
            chunk = chunk.drop_columns("turns").append_column(
                "formatted", pa.array(texts)
            )
            yield chunk.append_column("loss_spans", pa.array(spans, _SPANS_TYPE))


def _to_role_text_pairs(turns: list[dict | None] | None) -> list[tuple[str, str]]:
    return [(turn["role"] or "", turn["text"] or "") for turn in turns or () if turn]


def _audit_batches(batches: Batches) -> Batches:
    parts = (
        part
        for batch in slice_batches(batches, "formatted")
        for part in batch.to_pylist()
    )
    audits = (
        _audit_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(audits, _AUDIT_BATCH_ROWS)):
        yield pa.record_batch(list(zip(*rows)), schema=_AUDIT_SCHEMA)


def _audit_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted = part["formatted"]
        formatted_chars += len(formatted)
        for role, text in parse_formatted(formatted):
            n_turns += 1
            turns_digest.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = unescape(formatted[span["start"] : span["end"]])
            loss_chars += len(text)
            loss_digest.update(text.encode())
    digests = turns_digest.hexdigest(), loss_digest.hexdigest()
    return conv_id, n_turns, digests[0], loss_chars, digests[1], formatted_chars
