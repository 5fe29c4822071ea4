"""Chat formatting at token level, and reading formatted conversations back.

Role and text are encoded as separate segments, and the ids that mark turns
are spliced in between, so no text can produce a mark.  Control strings that
occur in a role or text are escaped as well, which keeps the rendered text
unambiguous: ``<|`` becomes ``<\\|``, and one more backslash is added where some
already stand there, so unescaping restores every text.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.llm.bpe import SPLIT_PATTERN
from cabflow.llm.common import column

START, END = "<|im_start|>", "<|im_end|>"

_OPEN = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    return _OPEN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


class ChatCodec:
    """Turns to token ids with a loss mask, and back."""

    def __init__(self, ranks: dict[bytes, int], trained_roles: tuple[str, ...] = ("assistant",)):
        self.codec = tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.start = max(ranks.values()) + 1
        self.end = self.start + 1
        self.line = self.codec.encode_ordinary("\n")
        self.trained_roles = trained_roles

    def format_turn(self, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
        """(token ids, loss mask): the mask covers the text's own tokens if the role is trained on."""
        encode = self.codec.encode_ordinary
        segments = [[self.start], encode(escape(role)), self.line, encode(escape(text)), [self.end], self.line]
        bounds = np.cumsum([0, *map(len, segments)])
        ids = np.fromiter((i for s in segments for i in s), np.int32, bounds[-1])
        steps = np.zeros(len(ids) + 1, np.int8)
        if role in self.trained_roles:
            steps[bounds[3]] += 1
            steps[bounds[4]] -= 1
        return ids, np.cumsum(steps[:-1]).astype(bool)

    def render(self, ids: np.ndarray) -> str:
        """The formatted text, marks included."""
        parts, last = [], 0
        for at in np.flatnonzero(ids >= self.start).tolist():
            parts += [self.codec.decode(ids[last:at].tolist()), START if ids[at] == self.start else END]
            last = at + 1
        return "".join([*parts, self.codec.decode(ids[last:].tolist())])

    def read_turn(self, ids: np.ndarray, mask: np.ndarray) -> tuple[str, str]:
        """("role\\ntext" between the marks, text under the loss mask), both unescaped."""
        first, last = np.flatnonzero(ids == self.start)[0], np.flatnonzero(ids == self.end)[-1]
        return (unescape(self.codec.decode(ids[first + 1:last].tolist())),
                unescape(self.codec.decode(ids[mask].tolist())))


def format_conversations(turns: DataFrame, ranks: dict[bytes, int], conv_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                         trained_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """(conv_id, turn, role, token_ids, loss_mask): one formatted row per turn.

    A conversation's tokens are its rows' tokens in turn order.  A NULL role or
    text counts as empty, repeated turns all stay, and extra columns are left
    out.
    """
    shared = turns.sparkSession.sparkContext.broadcast(ranks)
    source = turns.select(column(conv_col).alias("conv_id"), column(turn_col).alias("turn"),
                          F.coalesce(column(role_col), F.lit("")).alias("role"),
                          F.coalesce(column(text_col), F.lit("")).alias("text"))
    schema = (T.StructType(source.schema.fields[:3]).add("token_ids", T.ArrayType(T.IntegerType()))
              .add("loss_mask", T.ArrayType(T.BooleanType())))

    def run(batches):
        chat = ChatCodec(shared.value, trained_roles)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [chat.format_turn(r.as_py(), t.as_py()) for r, t in zip(part.column(2), part.column(3))]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                     pa.array([r[1] for r in rows], pa.list_(pa.bool_()))], schema.names)

    return source.mapInArrow(run, schema)


class _Readback:
    """Running digests of one conversation."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.turn_digest, self.loss_digest = hashlib.sha256(), hashlib.sha256()

    def add(self, chat: ChatCodec, ids: np.ndarray, mask: np.ndarray) -> None:
        said, learned = chat.read_turn(ids, mask)
        self.turns += 1
        self.turn_digest.update(said.encode() + b"\n")
        self.loss_digest.update(learned.encode())
        self.loss_chars += len(learned)
        self.chars += len(chat.render(ids))

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.turn_digest.hexdigest(), self.loss_chars,
                self.loss_digest.hexdigest(), self.chars)


def conversation_digests(formatted: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Read formatted conversations back from their tokens, one row each.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text and newline of
    each turn), loss_chars and loss_sha256 (text under the loss mask) and
    formatted_chars.  Turns go by turn number, then role, then tokens.  A
    digest needs its conversation in order, so one task streams each
    conversation through; it holds one turn at a time, however many there are.
    """
    shared = formatted.sparkSession.sparkContext.broadcast(ranks)
    ordered = (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "token_ids")
               .select("conv_id", "token_ids", "loss_mask"))
    schema = ("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")
    kind = formatted.schema["conv_id"].dataType.simpleString()

    def run(batches):
        chat, current = ChatCodec(shared.value), None
        for batch in batches:
            done = []
            for conv, ids, mask in zip(*batch.columns):
                conv = conv.as_py()
                if current is None or current.conv_id != conv:
                    if current is not None:
                        done.append(current.row())
                    current = _Readback(conv)
                current.add(chat, ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False))
            if done:
                yield _rows(done, batch.schema.types[0])
        if current is not None:
            yield _rows([current.row()], pa.array([current.conv_id]).type)

    def _rows(rows, key):
        kinds = [key, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return ordered.mapInArrow(run, f"conv_id {kind}, {schema}")
