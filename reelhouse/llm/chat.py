"""Chat formatting at the level of tokens: turns, reserved ids and loss masks."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.bpe import BytePairEncoder, encoder_of
from reelhouse.llm.vocabulary import TokenizerFile

TURN_ROWS = 512


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings of a turn: ``turn`` role ``says`` text ``end``.

    Each has a reserved token id after those of the vocabulary. In contents
    they are escaped, as are the ``foreign`` ones, which other templates use.
    A control string starts with its only ``<`` or ``[``.
    """

    turn: str = "<|turn|>"
    says: str = "<|says|>"
    end: str = "</s>"
    foreign: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
    learned_role: str = "assistant"

    @property
    def reserved(self) -> tuple[str, str, str]:
        return (self.turn, self.says, self.end)

    def _inside(self, slashes: str) -> str:
        """A pattern for the place behind the first character of a control string, and the backslashes there."""
        rest: dict[str, list[str]] = {}
        for control in (*self.reserved, *self.foreign):
            rest.setdefault(control[0], []).append(re.escape(control[1:]))
        return "|".join(rf"(?<={re.escape(first)}){slashes}(?=\\*(?:{'|'.join(ends)}))" for first, ends in rest.items())

    def escape(self, text: Column) -> Column:
        """Put a backslash behind the first character of each control string; ones already escaped get one more."""
        return F.regexp_replace(text, self._inside(""), r"\\")

    def unescape(self, text: str) -> str:
        """Undo ``escape``."""
        return re.sub(self._inside(r"\\"), "", text)


def format_turns(conversations: DataFrame, vocabulary: TokenizerFile, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """The tokens and loss mask of every turn.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are not read. Returns one row per input row with ``conv_id``,
    ``turn``, ``ids`` (``array<int>``) and ``mask`` (``array<tinyint>``: 1 for the
    tokens of a learned role's text). A conversation's sequence is its rows'
    arrays one after another, by turn; rows are not gathered, so a conversation
    may have any length. Null roles and texts count as empty. Repeated rows and
    turns stay.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    learned = role == template.learned_role

    @F.arrow_udf("struct<ids: array<int>, mask: array<tinyint>>")
    def assemble(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = encoder_of(vocabulary)
        for roles, texts, learn in batches:
            parts = [
                _assemble(encoder, roles[i : i + TURN_ROWS], texts[i : i + TURN_ROWS], learn[i : i + TURN_ROWS])
                for i in range(0, len(roles), TURN_ROWS)
            ]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct({"ids": pa.list_(pa.int32()), "mask": pa.list_(pa.int8())}))

    made = assemble(template.escape(role), template.escape(text), learned)
    return conversations.select("conv_id", "turn", made.alias("made")).select("conv_id", "turn", "made.ids", "made.mask")


def _assemble(encoder: BytePairEncoder, roles: pa.Array, texts: pa.Array, learn: pa.Array) -> pa.Array:
    """Encode roles and texts apart, splice in reserved ids, and mask the learned texts."""
    role_ids, role_counts = encoder.encode(roles.to_pylist())
    text_ids, text_counts = encoder.encode(texts.to_pylist())
    ends = np.cumsum(role_counts + text_counts + 3)
    starts = np.concatenate([[0], ends])[:-1]
    says = starts + 1 + role_counts
    ids = np.empty(ends[-1] if len(ends) else 0, dtype=np.int32)
    reserved = np.zeros(len(ids), dtype=bool)
    for k, places in enumerate((starts, says, ends - 1)):
        ids[places] = encoder.size + k
        reserved[places] = True
    # What is not reserved is roles and texts in turn: 1 behind ``says``, and 0 again from ``end`` on.
    marks = np.zeros(len(ids) + 1, dtype=np.int8)
    marks[says + 1] += 1
    marks[ends - 1] -= 1
    in_text = np.cumsum(marks[:-1], dtype=np.int8).astype(bool)
    ids[~reserved & ~in_text] = role_ids
    ids[in_text] = text_ids
    mask = (in_text & np.repeat(np.asarray(learn), ends - starts)).astype(np.int8)
    offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(a)) for a in (ids, mask)], ["ids", "mask"])


def conversation_digests(formatted: DataFrame, vocabulary: TokenizerFile, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted conversations back from their tokens and masks, and digest them.

    Returns for each ``conv_id``: ``n_turns``; ``turns_sha256`` of role,
    newline, text, newline for each turn; ``loss_chars`` and ``loss_sha256`` of
    the text under the mask, escapes undone; and ``formatted_chars``, the
    length of the formatted text. Turns are read in their order (null first,
    equal ones by their tokens) as a stream, so long conversations need no more memory.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "ids")
    kind = formatted.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(vocabulary)
        current = None
        for batch in batches:
            finished = []
            for conv_id, ids, mask in zip(*(batch.column(c) for c in ("conv_id", "ids", "mask")), strict=True):
                if current is None or current.conv_id != conv_id.as_py():
                    finished += [current.row()] if current else []
                    current = _Reader(conv_id.as_py(), encoder, template)
                current.read(np.asarray(ids.values), np.asarray(mask.values, dtype=bool))
            if finished:
                yield _rows(finished, batch.schema.field("conv_id").type)
        if current:
            yield _rows([current.row()], batch.schema.field("conv_id").type)

    return ordered.mapInArrow(digests, schema)


def _rows(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


class _Reader:
    """What is known of one conversation after some of its turns."""

    def __init__(self, conv_id: object, encoder: BytePairEncoder, template: ChatTemplate):
        self.conv_id, self.encoder, self.template = conv_id, encoder, template
        self.turns = self.loss_chars = self.chars = 0
        self.said, self.loss = hashlib.sha256(), hashlib.sha256()

    def _text(self, ids: np.ndarray) -> str:
        return self.encoder.decode(ids, np.array([len(ids)]))[0].tobytes().decode()

    def read(self, ids: np.ndarray, mask: np.ndarray) -> None:
        says, end = (int(np.flatnonzero(ids == self.encoder.size + k)[0]) for k in (1, 2))
        role, text, learned = self._text(ids[1:says]), self._text(ids[says + 1 : end]), self.template.unescape(self._text(ids[mask]))
        self.turns += 1
        self.chars += len(role) + len(text) + sum(map(len, self.template.reserved))
        self.said.update(f"{self.template.unescape(role)}\n{self.template.unescape(text)}\n".encode())
        self.loss_chars += len(learned)
        self.loss.update(learned.encode())

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.said.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars)
