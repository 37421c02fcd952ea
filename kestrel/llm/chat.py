"""Rebuilding chats from their event logs and formatting them for training.

A log says what happened to each message: it began with a role, text was
streamed onto it, it was edited, or it was generated anew. Events are dealt to
tasks by conversation, sorted, and folded one after the other, so a task holds
one message at a time, however long the conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

EVENTS = "conv_id long, message long, seq long, kind string, role string, text string"
TURNS = "conv_id long, message long, formatted string, loss_start long, loss_end long"

# A control string such as <|im_end|> starts with "<|". In texts and roles, "<", any number of "~" and "|"
# get one more "~", so no text can hold a control string, and taking one "~" away restores it.
ESCAPE = re.compile(r"<(~*)\|")
UNESCAPE = re.compile(r"<~(~*)\|")
TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>\n", re.DOTALL)
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    return ESCAPE.sub(r"<~\1|", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"<\1|", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The marked-up turn, and where in it the text to learn starts and ends (equal if there is none)."""
    head = f"<|im_start|>{escape(role)}<|im_sep|>"
    body = escape(text)
    return f"{head}{body}<|im_end|>\n", len(head), len(head) + (len(body) if role == LEARNED_ROLE else 0)


def fold(events: Iterable[tuple]) -> Iterator[tuple[int | None, int | None, str, str]]:
    """Final messages ``(conv_id, message, role, text)`` of events sorted by conversation, message and sequence.

    ``start`` begins a message with its role, ``delta`` appends, ``edit``
    replaces all text so far, and ``regenerate`` drops it to make room for new
    deltas. Other kinds are ignored. A message without ``start`` has an empty role.
    """
    key, role, parts = None, "", []
    for conv_id, message, _, kind, new_role, text in events:
        if key != (conv_id, message):
            if key is not None:
                yield *key, role, "".join(parts)
            key, role, parts = (conv_id, message), "", []
        if kind == "start":
            role = new_role or ""
        elif kind == "delta":
            parts.append(text or "")
        elif kind in ("edit", "regenerate"):
            parts = [text or ""]
    if key is not None:
        yield *key, role, "".join(parts)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per final message, in order within each partition: its marked-up text and loss mask.

    A conversation's formatted text is the concatenation of its rows by
    ``message``. All rows of one conversation are in one partition. Null ids form
    a conversation of their own, null texts are empty, and repeated deltas repeat
    their text. An empty log gives an empty table; other columns are ignored.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for conv_id, message, role, text in fold(_rows(batches)):
            formatted = format_turn(role, text)
            rows.append((conv_id, message, *formatted))
            size += len(formatted[0])
            if size > 1_000_000:
                yield _batch(rows, TURNS)
                rows, size = [], 0
        yield _batch(rows, TURNS)

    names = [field.split()[0] for field in EVENTS.split(", ")]
    return events.select(*names).repartition("conv_id").sortWithinPartitions("conv_id", "message", "seq") \
        .mapInArrow(write, TURNS)


def read_back(turns: DataFrame) -> DataFrame:
    """Counts and digests of each conversation, read from the formatted text alone.

    Takes the rows as ``format_conversations`` leaves them. Digests are SHA-256:
    one over all roles and texts, one over the text under the loss mask.
    """
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
              " formatted_chars long")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, current = [], None
        for conv_id, _, formatted, low, high in _rows(batches):
            if current is None or current[0] != conv_id:
                if current:
                    rows.append(_summary(current))
                current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in TURN.findall(formatted):
                current[1] += 1
                current[2].update(f"{unescape(role)}\n{unescape(text)}\n".encode("utf-8", "surrogatepass"))
            learned = unescape(formatted[low:high])
            current[3] += len(learned)
            current[4].update(learned.encode("utf-8", "surrogatepass"))
            current[5] += len(formatted)
        if current:
            rows.append(_summary(current))
        yield _batch(rows, schema)

    return turns.mapInArrow(digest, schema)


def _summary(current: list) -> tuple:
    return tuple(x.hexdigest() if hasattr(x, "hexdigest") else x for x in current)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)],
                                      names=[name for name, _ in fields])
