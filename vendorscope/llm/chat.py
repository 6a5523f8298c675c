"""Rebuilds conversations from their event logs and renders them as training text.

A log has one row per event: conv_id, turn (place of the message), seq (order of
its events), kind, role and text.  Kinds are

* ``open``: a new message with the start of its text,
* ``delta``: more text of the message, as it was streamed,
* ``edit``: the message's text, written anew,
* ``regenerate``: the text is discarded; later deltas write the new one.

Each conversation's log lies sorted in one partition and is folded as it streams
by, so memory holds one message whatever a conversation's length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame

EVENTS = ["conv_id", "turn", "seq", "kind", "role", "text"]

TURN_END = "</turn>\n"
#: A backslash after "<" keeps control strings of a text apart from the template's own.
_CONTROL = re.compile(r"<(\\*/?turn)")
_ESCAPED = re.compile(r"<\\(\\*/?turn)")
_TURN = re.compile(r"<turn ([^>]*)>\n(.*?)</turn>\n", re.DOTALL)


class Message(NamedTuple):
    conv_id: int
    role: str
    text: str


class RenderedTurn(NamedTuple):
    """A turn as training text; the loss counts on ``loss_length`` characters from ``loss_start``."""

    conv_id: int
    formatted: str
    loss_start: int
    loss_length: int


def escape(text: str) -> str:
    return _CONTROL.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1", text)


def fold_events(events: Iterable[tuple]) -> Iterator[Message]:
    """Final messages of sorted ``(conv_id, turn, kind, role, text)`` events.

    An event that changes no open message of its turn opens one, so a log that
    lost its first event still gives the text that it has.
    """
    at, role, text = None, "", []
    for conv_id, turn, kind, event_role, event_text in events:
        if kind == "open" or at != (conv_id, turn):
            if at is not None:
                yield Message(at[0], role, "".join(text))
            at, role, text = (conv_id, turn), event_role, []
        elif kind in ("edit", "regenerate"):
            text = []
        text.append(event_text)
    if at is not None:
        yield Message(at[0], role, "".join(text))


def render(message: Message) -> RenderedTurn:
    """Mark the turn, escape its text and put the loss on it if the assistant wrote it."""
    start = f"<turn {quote(message.role, safe=' ')}>\n"
    body = escape(message.text)
    learned = message.role == "assistant"
    return RenderedTurn(message.conv_id, start + body + TURN_END, len(start) if learned else 0, len(body) if learned else 0)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    return [(unquote(role), unescape(body)) for role, body in _TURN.findall(formatted)]


def format_conversations(events: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_start, loss_length`` of every turn, in order within a conversation.

    The formatted conversation is its turns joined; they stay separate rows of
    one partition because a conversation may be too long for one value.  Null
    texts and roles count as empty, null turns come first, and events alike in
    turn and seq are taken in order of kind, role and text.  Other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(*(batch[c] for c in ("conv_id", "place", "kind", "role", "text"))))
        turns: list[RenderedTurn] = []
        chars = 0
        for message in fold_events(rows):
            turns.append(render(message))
            chars += len(turns[-1].formatted)
            if chars > 4_000_000 or len(turns) >= 10_000:
                yield pd.DataFrame(turns)
                turns, chars = [], 0
        if turns:
            yield pd.DataFrame(turns)

    log = events.selectExpr(
        "conv_id", "coalesce(cast(turn as string), '') as place", "turn", "seq", "coalesce(kind, 'delta') as kind",
        "coalesce(role, '') as role", "coalesce(text, '') as text",
    )
    ordered = log.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "seq", "kind", "role", "text")
    return ordered.select("conv_id", "place", "kind", "role", "text").mapInPandas(
        run, "conv_id long, formatted string, loss_start long, loss_length long"
    )


DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold when they are read back, one row each.

    Counts and digests the turns (role, line end, text, line end) and, apart, the text that the loss
    counts on.  ``formatted`` comes straight from :func:`format_conversations`: a conversation's turns
    are neighbours in one partition and are read one at a time.
    """

    def read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for conv_id, own in groupby(rows, key=lambda row: row.conv_id):
            turns, chars, loss_chars = 0, 0, 0
            all_text, loss_text = hashlib.sha256(), hashlib.sha256()
            for row in own:
                chars += len(row.formatted)
                for role, text in parse(row.formatted):
                    turns += 1
                    all_text.update(f"{role}\n{text}\n".encode())
                learned = unescape(row.formatted[row.loss_start : row.loss_start + row.loss_length])
                loss_chars += len(learned)
                loss_text.update(learned.encode())
            found = (conv_id, turns, all_text.hexdigest(), loss_chars, loss_text.hexdigest(), chars)
            yield pd.DataFrame([found], columns=[column.split()[0] for column in DIGESTS.split(", ")])

    return formatted.mapInPandas(read_back, DIGESTS)
