"""Conversations as training text: turns marked by a template, learned parts kept apart."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from gridlens.llm.template import compile_template

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: No text of a conversation may contain these as they are.
CONTROLS = (START, SEPARATOR, END, "<s>", "</s>", "[INST]", "[/INST]")

TEMPLATE = (
    "{% for m in messages %}" + START + "{{ m.role | escape }}" + SEPARATOR
    + "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    + "{% else %}{{ m.text | escape }}{% endif %}" + END + "{% endfor %}"
)

_ESCAPED = re.compile("|".join([r"\\", *(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROLS)]))
_MARKS = re.compile("(" + "|".join(map(re.escape, (START, SEPARATOR, END))) + ")")
SEGMENT_CHARS = 1 << 16


def escape(text: str) -> str:
    """Break control strings after their first character, reversibly: a backslash doubles."""
    return _ESCAPED.sub(lambda m: "\\\\" if m[0] == "\\" else m[0] + "\\-", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\|-)", lambda m: "\\" if m[1] == "\\" else "", text)


def _segments(pieces: Iterator[tuple[str, bool]]) -> Iterator[tuple[str, bool]]:
    """Join pieces that are learned, or not, into segments; a piece is never cut."""
    held, size, learned = [], 0, False
    for text, mark in pieces:
        if held and (mark != learned or size > SEGMENT_CHARS):
            yield "".join(held), learned
            held, size = [], 0
        held.append(text)
        size, learned = size + len(text), mark
    if held:
        yield "".join(held), learned


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render conversations (conv_id, turn, role, text) to segments: conv_id, position, text, learned.

    A conversation's segments, joined by position, are its training text; ``learned`` is the loss
    mask. Rows come in the order of turn (null first), then role and text; each row counts, also
    repeated ones. Null roles and texts are empty. Rows without conv_id are one conversation.
    Conversations are streamed: only the segment at hand is in memory.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template, {"escape": escape})
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True))
        made, size = [], 0
        for key, messages in groupby(rows, lambda row: row[0]):
            for position, (text, learned) in enumerate(_segments(write({"role": r or "", "text": t or ""} for _, r, t in messages))):
                made.append((key, position, text, learned))
                size += len(text) + 64
                if size > 1 << 22:
                    yield _batch(made, SEGMENTS)
                    made, size = [], 0
        yield _batch(made, SEGMENTS)

    columns = ["conv_id", "turn", "role", "text"]
    placed = turns.select(*columns).repartition("conv_id").sortWithinPartitions(*columns)
    return placed.mapInArrow(render, "conv_id long, position long, text string, learned boolean")


SEGMENTS = {"conv_id": pa.int64(), "position": pa.int64(), "text": pa.string(), "learned": pa.bool_()}
DIGESTS = {
    "conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(),
    "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64(),
}


def _batch(rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    values = zip(*rows, strict=True) if rows else [[]] * len(columns)
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, columns.values(), strict=True)], [*columns])


def read_conversations(segments: DataFrame) -> DataFrame:
    """Read formatted conversations back, one row each.

    Takes segments as ``format_conversations`` returns them and gives the number of turns, the
    SHA-256 of all roles and texts (each followed by a line break), the characters and SHA-256
    of the learned text, and the characters of the whole formatted text.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "learned")), strict=True))
        found = []
        for key, own in groupby(rows, lambda row: row[0]):
            turns, loss, count, learned_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, text, learned in own:
                chars += len(text)
                for part in _MARKS.split(text):
                    if part == START:
                        count += 1
                    elif part in (SEPARATOR, END):
                        turns.update(b"\n")
                    elif part:
                        plain = unescape(part)
                        turns.update(plain.encode())
                        if learned:
                            loss.update(plain.encode())
                            learned_chars += len(plain)
            found.append((key, count, turns.hexdigest(), learned_chars, loss.hexdigest(), chars))
            if len(found) >= 10_000:
                yield _batch(found, DIGESTS)
                found = []
        yield _batch(found, DIGESTS)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return segments.mapInArrow(read, schema)
