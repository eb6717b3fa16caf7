"""Training text for chat models, rebuilt from a log of conversation events.

A chat client logs what happens, not what results: a message begins, text
arrives in deltas, the user edits a message, an answer is generated again.
Events are partitioned by conversation, sorted by sequence number and folded
into the final messages, which a template then renders.  Control strings
inside messages are escaped, so no text can pose as a turn of its own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyfeed.session import ship_package

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that this template or common tokenizers give a special meaning.
CONTROL = (
    TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>",
    "<|startoftext|>", "<|endoftext|>",
)
# An escaped control string has one backslash more after its first character than the text had.
_REST = "|".join(sorted({re.escape(c[1:]) for c in CONTROL}, key=len, reverse=True))
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_REST})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_REST})")
_TURNS = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)

EVENTS = "conv_id long, seq long, message long, kind string, role string, text string"


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def fold(events: Iterator[tuple[int, str, str | None, str | None]]) -> list[tuple[str, str]]:
    """Final ``(role, text)`` messages of one conversation's events, which come in order.

    An event is ``(message, kind, role, text)``:

    * ``start`` opens a message with a role, after all earlier ones;
    * ``delta`` adds text to it;
    * ``edit`` replaces its text and drops every later message, which answered the old one;
    * ``regenerate`` empties it and drops every later message; deltas follow.

    Null texts and roles count as empty.  Events of a message that has not
    been started, or has been dropped, change nothing.
    """
    messages: dict[int, tuple[str, list[str]]] = {}
    for message, kind, role, text in events:
        if kind == "start":
            messages.pop(message, None)
            messages[message] = (role or "", [text or ""])
        elif message in messages:
            if kind == "delta":
                messages[message][1].append(text or "")
            elif kind in ("edit", "regenerate"):
                for later in list(messages)[list(messages).index(message) + 1 :]:
                    del messages[later]
                messages[message][1][:] = [text or ""] if kind == "edit" else []
    return [(role, "".join(parts)) for role, parts in messages.values()]


def render(messages: list[tuple[str, str]], learn_role: str = "assistant") -> tuple[str, list[int]]:
    """The formatted conversation and the bounds of the texts to learn, start and end in turn."""
    parts, at, spans = [], 0, []
    for role, text in messages:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == learn_role:
            spans += [at + len(head), at + len(head) + len(body)]
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` messages of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


def format_conversations(events: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss_spans)``, one row per conversation of ``events``.

    ``events`` has the columns ``conv_id, seq, message, kind, role, text`` of
    :func:`fold`; ties of ``seq`` are ordered by the other columns.
    ``loss_spans`` holds the bounds of the assistant's texts in ``formatted``,
    in code points.  Events without a conversation form one of their own.
    Sorted partitions are read as a stream, so a task holds one conversation
    at a time.
    """
    ship_package(events.sparkSession)
    names = ["conv_id", "seq", "message", "kind", "role", "text"]

    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(*(batch[c] for c in names)))
        row = next(rows, None)
        done: list[tuple] = []
        size = 0
        while row is not None:
            conversation = row[0]

            def own() -> Iterator[tuple]:
                nonlocal row
                while row is not None and row[0] == conversation:
                    yield row[2:]
                    row = next(rows, None)

            text, spans = render(fold(own()))
            done.append((conversation or None, text, spans))
            size += len(text)
            if size > 1 << 22:
                yield pd.DataFrame(done, columns=["conv_id", "formatted", "loss_spans"])
                done, size = [], 0
        yield pd.DataFrame(done, columns=["conv_id", "formatted", "loss_spans"])

    # Conversation ids travel as text, because pandas would turn numbers beside nulls into floats.
    log = events.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv_id"), *names[1:])
    log = log.repartition("conv_id").sortWithinPartitions(*names)
    found = log.mapInPandas(formatted, "conv_id string, formatted string, loss_spans array<long>")
    return found.withColumn("conv_id", F.col("conv_id").cast("long"))


def read_back(conversations: DataFrame) -> DataFrame:
    """What the formatted text of each conversation says: number and digest of its turns and of what is learned.

    ``turns_sha256`` covers role, newline, text and newline of every turn;
    ``loss_sha256`` the texts within ``loss_spans``, one after another.
    """

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(formatted: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, bounds in zip(formatted, spans):
            turns = parse(text)
            learned = "".join(unescape(text[a:b]) for a, b in zip(bounds[::2], bounds[1::2]))
            told = "".join(f"{role}\n{body}\n" for role, body in turns)
            rows.append((len(turns), _sha256(told), len(learned), _sha256(learned), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    found = conversations.select("conv_id", digest("formatted", "loss_spans").alias("d"))
    return found.select("conv_id", "d.*")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
