"""Chat formatting in windows of a token budget.

A conversation's turns are cut at turn boundaries into windows.  Each later
window repeats the system turn and as much recent history as its share of the
budget allows; only assistant texts that no earlier window held are targets.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.textwords import text_slices
from shoplake.llm.tokens import tokenizer

# Control strings all begin with "<|", which an escaped text never holds.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
WINDOWS = ("conv_id long, window long, text string, repeated_turns int, n_tokens long, "
           "loss array<struct<start: int, end: int>>")
_TURN = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class Turn(NamedTuple):
    role: str
    text: str
    tokens: int  # of the formatted turn


def _head(role: str) -> str:
    return f"{TURN}{escape(role)}{TEXT}"


class Windows:
    """Collects the turns of one conversation and gives out full windows."""

    def __init__(self, conv_id: int | None, budget: int, history: int):
        self.conv_id, self.budget, self.history = conv_id, budget, history
        self.system: Turn | None = None
        self.turns: list[Turn] = []
        self.repeated = self.number = self.total = 0

    def add(self, turn: Turn) -> Iterator[tuple]:
        if self.total + turn.tokens > self.budget and len(self.turns) > self.repeated:
            yield self.formatted()
            self._carry(min(self.history, self.budget - turn.tokens))
        if self.system is None and not self.turns and turn.role == "system":
            self.system = turn
        self.turns.append(turn)
        self.total += turn.tokens

    def _carry(self, room: int) -> None:
        """Start a window with the system turn and the latest turns that fit in ``room``."""
        kept = [self.system] if self.system else []
        recent = self.turns[1:] if self.system else self.turns
        sums = list(accumulate((t.tokens for t in recent), initial=0))
        room -= sum(t.tokens for t in kept)
        first = bisect_left(sums, sums[-1] - max(room, 0))
        self.turns = kept + recent[first:]
        self.repeated, self.total = len(self.turns), sum(t.tokens for t in self.turns)
        self.number += 1

    def formatted(self) -> tuple:
        parts, loss, at = [], [], 0
        for i, turn in enumerate(self.turns):
            head, text = _head(turn.role), escape(turn.text)
            if turn.role == "assistant" and i >= self.repeated:
                loss.append({"start": at + len(head), "end": at + len(head) + len(text)})
            parts.append(f"{head}{text}{END}")
            at += len(parts[-1])
        return self.conv_id, self.number, "".join(parts), self.repeated, self.total, loss


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)


_WINDOW_SCHEMA = pa.schema([
    ("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("repeated_turns", pa.int32()),
    ("n_tokens", pa.int64()), ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def format_windows(conversations: DataFrame, ranks_path: str, budget: int = 2048, history: int = 512) -> DataFrame:
    """One row per window: its text, the number of leading turns that repeat
    earlier windows, and the character spans of its targets.

    Turns are taken by ``turn``, then role and text; null roles and texts are
    empty; repeated rows are turns of their own; rows without ``conv_id`` form one
    conversation.  The budget holds for the formatted text.  No turn is cut: one over the budget fills a window alone, but
    for the system turn.  A conversation is read as a stream, so its length
    does not matter to memory.  An empty table gives no rows.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = zip(part.column("role").to_pylist(), part.column("text").to_pylist())
            formatted = pa.array([f"{_head(role)}{escape(text)}{END}" for role, text in texts], pa.string())
            sizes = pa.array(tokenizer(ranks_path).encode(formatted)[1], pa.int64())
            yield pa.RecordBatch.from_arrays([*part.columns, sizes], [*part.schema.names, "tokens"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows, size = None, [], 0
        for part in text_slices(batches):
            for conv_id, role, text, tokens in zip(*(part.column(c).to_pylist() for c in ("conv_id", "role", "text", "tokens"))):
                if current is None or conv_id != current.conv_id:
                    if current is not None:
                        rows.append(current.formatted())
                    current = Windows(conv_id, budget, history)
                rows += current.add(Turn(role, text, tokens))
                size += len(text)
                if size > 4_000_000 and rows:
                    yield _batch(rows, _WINDOW_SCHEMA)
                    rows, size = [], 0
        if current is not None:
            yield _batch(rows + [current.formatted()], _WINDOW_SCHEMA)

    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                                 F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.mapInArrow(measure, "conv_id long, turn long, role string, text string, tokens long")
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(build, WINDOWS)


_DIGEST_SCHEMA = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows hold, read back from their text: one row per conversation.

    Turns and their digest (role, line break, text, line break) leave out repeated
    turns; the loss columns cover the unescaped text under the loss spans.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> tuple:
            return conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        rows, begun = [], False
        for batch in batches:
            for window in batch.to_pylist():
                if not begun or window["conv_id"] != conv_id:
                    if begun:
                        rows.append(row())
                    conv_id, begun = window["conv_id"], True
                    n_turns = loss_chars = chars = 0
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                text = window["text"]
                chars += len(text)
                for i, found in enumerate(_TURN.finditer(text)):
                    if i >= window["repeated_turns"]:
                        n_turns += 1
                        turns.update(f"{unescape(found[1])}\n{unescape(found[2])}\n".encode())
                for span in window["loss"]:
                    target = unescape(text[span["start"]:span["end"]])
                    loss_chars += len(target)
                    loss.update(target.encode())
            if len(rows) > 10_000:
                yield _batch(rows, _DIGEST_SCHEMA)
                rows = []
        if begun:
            yield _batch(rows + [row()], _DIGEST_SCHEMA)

    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")
    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(read, schema)
