"""Chat turns as training text that reads back exactly.

The template marks turns with control strings:

    <<SYS>>text<</SYS>>         system
    <s>[INST]text[/INST]        user
    text</s>                    assistant
    <|role|>text<|end|>         any other role, its name percent-encoded

A deterministic parser reads rendered text back. Where what it reads differs
from the source, the text holds strings of the template's own grammar; these
get a backslash after their first character (one more where they have some) until the parser
returns the source exactly. Texts without such strings stay as they are.

Cases: a null text or role counts as empty; rows of equal turn are ordered by
role and text; repeated rows are turns of their own; rows without a turn
number come first in their conversation; a conversation is read row by row,
so its length is not bounded by memory.
"""

from __future__ import annotations

import hashlib
import re
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("<s>[INST]", "[/INST]"), "assistant": ("", "</s>")}
_CONTROL = re.compile(r"<s>|</s>|\[/?INST\]|<</?SYS>>|<\|[\w.~%-]*\|>", re.ASCII)
_NAMED = re.compile(r"<\|([\w.~%-]*)\|>", re.ASCII)
#: A control string, or one that was escaped: its first character, backslashes, the rest.
_ESCAPED = re.compile(r"([<\[])(\\*)(?=/?s>|/?INST\]|</?SYS>>|\|[\w.~%-]*\|>)", re.ASCII)


def marks(role: str) -> tuple[str, str]:
    """The control strings before and after a turn of this role."""
    return _MARKS.get(role) or (f"<|{quote(role, safe='')}|>", "<|end|>")


def parse(segment: str) -> list[tuple[str, str]]:
    """The (role, text) turns of rendered text; text outside the grammar is a
    turn of the role 'invalid'."""
    turns, at = [], 0
    while at < len(segment):
        role = "assistant"
        for name in ("system", "user"):
            if segment.startswith(_MARKS[name][0], at):
                role = name
        if named := _NAMED.match(segment, at):
            role = unquote(named[1])
        start, stop = marks(role)
        begin = at + (len(named[0]) if named else len(start))
        end = _CONTROL.search(segment, begin)
        if end is None or end[0] != stop or (named and role in _MARKS):
            turns.append(("invalid", segment[at:]))
            break
        turns.append((role, _ESCAPED.sub(lambda m: m[1] + m[2][1:], segment[begin : end.start()])))
        at = end.end()
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn as training text, and where its content starts and ends there."""
    start, stop = marks(role)
    content = text
    while parse(start + content + stop) != [(role, text)]:
        if content != text:
            raise ValueError("a turn does not read back")
        content = _ESCAPED.sub(lambda m: m[1] + m[2] + "\\", content)
    return start + content + stop, len(start), len(start) + len(content)


def format_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, role, segment, loss_start, loss_end) for every row of
    (conv_id, turn, role, text). A conversation's training text is its
    segments in the order of turn, role and segment; the loss covers the characters from
    loss_start to loss_end of a segment, none if they are equal."""
    rows = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}

    def formatted(batches):
        names = ["conv_id", "turn", "role", "segment", "loss_start", "loss_end"]
        for batch in batches:
            roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
            done = [render(role, text) for role, text in zip(roles, texts)]
            spans = [(a, b) if role == "assistant" else (0, 0) for role, (_, a, b) in zip(roles, done)]
            yield pa.record_batch(
                [
                    *(batch.column(c) for c in names[:3]),
                    pa.array([segment for segment, _, _ in done], pa.string()),
                    *(pa.array([span[i] for span in spans], pa.int64()) for i in (0, 1)),
                ],
                names=names,
            )

    return rows.mapInArrow(
        formatted,
        f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, segment string, "
        "loss_start long, loss_end long",
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation as its formatted text reads back:
    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars).

    Segments arrive sorted and are hashed one by one.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = formatted.schema["conv_id"].dataType.simpleString()

    def digests(batches):
        conv, state = None, None
        for batch in batches:
            rows = []
            for conv_id, segment, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv_id != conv:
                    if state:
                        rows.append(_closed(conv, state))
                    conv, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in parse(segment):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                learned = _ESCAPED.sub(lambda m: m[1] + m[2][1:], segment[start:end])
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(segment)
            yield _rows(rows, batch.schema.field(0).type, names)
        if state:
            yield _rows([_closed(conv, state)], batch.schema.field(0).type, names)

    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "segment")
        .select("conv_id", "segment", "loss_start", "loss_end")
        .mapInArrow(
            digests,
            f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
            "loss_sha256 string, formatted_chars long",
        )
    )


def _closed(conv, state: list) -> tuple:
    return (conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])


def _rows(rows: list[tuple], kind: pa.DataType, names: list[str]) -> pa.RecordBatch:
    types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)
