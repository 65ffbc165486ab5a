"""Chat turns rendered as training text that parses back to the same turns.

A turn is written as::

    ### role: text
    </turn>

The parser is deterministic: a turn ends at the first line that is exactly
``</turn>``, and one backslash is taken off in front of ``###`` or ``</turn>``
inside a text.  Every turn is rendered, parsed again and compared with its
source.  Only if it comes back different are its control strings escaped by
a further backslash, so ordinary texts stay as they are.

Defined results: a null role or text counts as empty; turns are ordered by
``turn`` (nulls first), then role and text, so repeated rows and ties come
out the same on every run; a null conversation id is a conversation of its
own; other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

CONTROL = re.compile(r"(\\*)(###|</turn>)")
ESCAPED = re.compile(r"\\(\\*(?:###|</turn>))")
HEADER = re.compile(r"### ((?:[^\\:]|\\.)*): ", re.DOTALL)
END = "\n</turn>\n"

# A formatted row is closed once it holds this many characters, so that a
# conversation of any length is written as several rows of bounded size.
ROW_CHARS = 1_000_000

FORMATTED = "conv_id bigint, part bigint, formatted string, loss_spans array<struct<start:bigint,end:bigint>>"
DIGESTS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def escape(text: str) -> str:
    return CONTROL.sub(r"\\\1\2", text)


def parse_turns(formatted: str) -> list[tuple[str, str, int, int]]:
    """``(role, text, start, end)`` per turn; start and end bound the text as written."""
    turns, at = [], 0
    while at < len(formatted):
        header = HEADER.match(formatted, at)
        end = formatted.find(END, header.end()) if header else -1
        if end < 0:
            raise ValueError(f"no turn at character {at}")
        role = re.sub(r"\\(.)", r"\1", header[1], flags=re.DOTALL)
        turns.append((role, unescape(formatted[header.end() : end]), header.end(), end))
        at = end + len(END)
    return turns


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """The turn as written, and where its text starts and ends in it."""
    header = "### " + re.sub(r"([\\:])", r"\\\1", role) + ": "
    for body in (text, escape(text)):
        written = header + body + END
        try:
            if [t[:2] for t in parse_turns(written)] == [(role, text)]:
                return written, len(header), len(header) + len(body)
        except ValueError:
            continue
    raise ValueError("a turn does not survive the round trip")


def format_conversations(turns: DataFrame, loss_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Formatted training text per conversation, with the spans the loss is taken on.

    ``turns`` has ``conv_id, turn, role, text``.  Output rows hold whole turns
    in order; a conversation above :data:`ROW_CHARS` characters continues in
    its next ``part``.  ``loss_spans`` are character ranges of ``formatted`` that
    hold the texts of ``loss_roles``.  Rows of one conversation are adjacent
    and ascending within their partition.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, part, pieces, spans, size, begun = None, 0, [], [], 0, False
        rows: list[tuple] = []

        def close() -> None:
            rows.append((conv, part, "".join(pieces), list(spans)))

        for batch in batches:
            for cid, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if begun and (cid != conv or size >= ROW_CHARS):
                    close()
                    part = part + 1 if cid == conv else 0
                    pieces, spans, size = [], [], 0
                conv, begun = cid, True
                written, start, end = render_turn(role or "", text or "")
                if (role or "") in loss_roles:
                    spans.append({"start": size + start, "end": size + end})
                pieces.append(written)
                size += len(written)
            yield from _batches(rows, FORMATTED_ARROW)
            rows = []
        if begun:
            close()
            yield from _batches(rows, FORMATTED_ARROW)

    ordered = (
        turns.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.mapInArrow(write, FORMATTED)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from :func:`format_conversations`' output, one row per conversation.

    Parses the formatted text and hashes the recovered turns (role, newline,
    text, newline) and the unescaped text of the loss spans.  Takes the
    operator's output as it comes, with a conversation's rows adjacent; the
    digests are built up row by row, so a long conversation needs no more
    memory than a short one.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = None, None
        rows: list[tuple] = []

        def close() -> None:
            turns, loss, n, loss_chars, chars = state
            rows.append((conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))

        for batch in batches:
            for cid, part, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                if part == 0:
                    if state:
                        close()
                    conv, state = cid, [hashlib.sha256(), hashlib.sha256(), 0, 0, 0]
                for role, said, _, _ in parse_turns(text):
                    state[0].update(f"{role}\n{said}\n".encode())
                    state[2] += 1
                for span in spans:
                    said = unescape(text[span["start"] : span["end"]])
                    state[1].update(said.encode())
                    state[3] += len(said)
                state[4] += len(text)
            yield from _batches(rows, DIGESTS_ARROW)
            rows = []
        if state:
            close()
            yield from _batches(rows, DIGESTS_ARROW)

    return formatted.select("conv_id", "part", "formatted", "loss_spans").mapInArrow(read, DIGESTS)


FORMATTED_ARROW = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("part", pa.int64()),
        ("formatted", pa.string()),
        ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ]
)
DIGESTS_ARROW = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)


def _batches(rows: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
