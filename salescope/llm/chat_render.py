"""Chat formatting through any template, with the span of every turn found by comparing renderings.

A template is a function from a list of messages to a string, and nothing else is known about it.
The conversation is rendered turn by turn. What a rendering adds to the one before is the span of
the new turn. A template that changes what it wrote for earlier turns is reported. Within a span,
the place of the text is found by rendering two probe texts that differ in their first and last
character.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Message = dict[str, str]
Template = Callable[[list[Message]], str]

#: A control string of the instruction template, with any number of escapes after its first character.
_CONTROL = re.compile(r"([<\[])(\\*)(?=/?s>|/?INST\]|/?ROLE[ \]])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=/?s>|/?INST\]|/?ROLE[ \]])")
_TURN = re.compile(r"<s>\[INST\] (.*?) \[/INST\]|<s>\[ROLE ([^\]]*)\] (.*?) \[/ROLE\]|(.*?)</s>", re.DOTALL)


@lru_cache(maxsize=2_000)
def escape(text: str) -> str:
    """The text with every control string broken by a backslash; other texts stay as they are."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def instruction_template(messages: list[Message]) -> str:
    """User turns between instruction marks, assistant turns up to an end mark, other roles named."""
    parts = []
    for message in messages:
        text = escape(message["content"])
        if message["role"] == "user":
            parts.append(f"<s>[INST] {text} [/INST]")
        elif message["role"] == "assistant":
            parts.append(f"{text}</s>")
        else:
            parts.append(f"<s>[ROLE {quote(message['role'], safe='')}] {text} [/ROLE]")
    return "".join(parts)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a string made by ``instruction_template``."""
    turns = []
    for found in _TURN.finditer(formatted):
        user, role, other, assistant = found.groups()
        if user is not None:
            turns.append(("user", unescape(user)))
        elif role is not None:
            turns.append((unquote(role), unescape(other)))
        else:
            turns.append(("assistant", unescape(assistant)))
    return turns


@dataclass(frozen=True)
class Rendered:
    formatted: str
    #: (start, end) of what each turn added, marks included.
    turn_spans: list[tuple[int, int]]
    #: (start, end) of the text of each turn; None where the template leaves the text out.
    text_spans: list[tuple[int, int] | None]
    rewrites_history: bool


def _common(a: str, b: str, *, from_end: bool = False) -> int:
    """Length of the longest common beginning, or end, of two strings."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        same = a[-middle:] == b[-middle:] if from_end else a[:middle] == b[:middle]
        low, high = (middle, high) if same else (low, middle - 1)
    return low


def render(messages: list[Message], template: Template = instruction_template) -> Rendered:
    """Render a conversation turn by turn and locate its turns.

    If a later turn changes earlier output, only the common beginning of the two renderings is
    taken as unchanged, spans are those of the last rendering in which the turn was new, and
    ``rewrites_history`` is set. Work grows with the square of the number of turns.
    """
    before, turn_spans, text_spans, rewrites = "", [], [], False
    for k, message in enumerate(messages):
        after = template(messages[: k + 1])
        if after.startswith(before):
            start = len(before)
        else:
            rewrites, start = True, _common(before, after)
        one, two = (template([*messages[:k], {**message, "content": c}]) for c in ("aa", "bb"))
        head = _common(one, two)
        tail = _common(one[head:], two[head:], from_end=True)
        shown = len(one) - tail - head == 2
        turn_spans.append((start, len(after)))
        text_spans.append((head, len(after) - tail) if shown else None)
        before = after
    return Rendered(before, turn_spans, text_spans, rewrites)


def _digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode("utf-8", "surrogatepass")).hexdigest()


def format_conversations(
    turns: DataFrame,
    template: Template = instruction_template,
    *,
    trained_roles: tuple[str, ...] = ("assistant",),
    id_column: str = "conv_id",
) -> DataFrame:
    """(id, formatted, turn_spans, loss_spans, rewrites_history) of every conversation.

    ``turns`` has a row per turn with columns turn, role and text. Turns are taken in the order of
    turn, then role and text, so repeated turn numbers have a defined order; a NULL number comes
    first. NULL texts and roles are empty strings. Rows with a NULL identifier form one
    conversation. ``loss_spans`` are the places of the texts of ``trained_roles``. Spans count
    code points.
    """
    id_type = turns.schema[id_column].dataType.simpleString()
    spans = "array<struct<start: long, end: long>>"

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        as_spans = lambda pairs: [{"start": a, "end": b} for a, b in pairs]
        for batch in batches:
            rows = []
            for key, conversation in zip(batch["id"], batch["turns"]):
                messages = [{"role": t["role"], "content": t["text"]} for t in conversation]
                done = render(messages, template)
                loss = [s for s, m in zip(done.text_spans, messages) if s and m["role"] in trained_roles]
                rows.append((key, done.formatted, as_spans(done.turn_spans), as_spans(loss), done.rewrites_history))
            yield pd.DataFrame(rows, columns=["id", "formatted", "turn_spans", "loss_spans", "rewrites_history"])

    grouped = (
        turns.select(
            F.col(id_column).alias("id"),
            F.struct(
                F.col("turn").alias("turn"),
                F.coalesce("role", F.lit("")).alias("role"),
                F.coalesce("text", F.lit("")).alias("text"),
            ).alias("row"),
        )
        .groupBy("id").agg(F.sort_array(F.collect_list("row")).alias("turns"))
    )
    formatted = grouped.mapInPandas(
        convert, f"id {id_type}, formatted string, turn_spans {spans}, loss_spans {spans}, rewrites_history boolean"
    )
    return formatted.withColumnRenamed("id", id_column)


def read_back(formatted: DataFrame, *, id_column: str = "conv_id") -> DataFrame:
    """Digests of the turns and of the trained text, read from the formatted strings alone.

    Returns the identifier, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars and
    rewrites_history, for conversations made by ``instruction_template``.
    """
    id_type = formatted.schema[id_column].dataType.simpleString()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, loss_spans, rewrites in zip(*(batch[c] for c in ("id", "formatted", "loss_spans", "rewrites_history"))):
                turns = read_turns(text)
                loss = [unescape(text[s["start"] : s["end"]]) for s in loss_spans]
                turns_digest = _digest([part for role, said in turns for part in (role, "\n", said, "\n")])
                rows.append((key, len(turns), turns_digest, sum(map(len, loss)), _digest(loss), len(text), rewrites))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in columns.split(", ")])

    columns = (
        f"id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, rewrites_history boolean"
    )
    return (
        formatted.select(F.col(id_column).alias("id"), "formatted", "loss_spans", "rewrites_history")
        .mapInPandas(read, columns)
        .withColumnRenamed("id", id_column)
    )
