"""Byte-level BPE encoding and decoding with numpy, many pieces of text at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.llm.vocabulary import SPLIT_PATTERN, TokenizerFile, rank_table

NO_TOKEN = -1
NO_RANK = np.iinfo(np.int32).max
# Pieces up to this many bytes are merged together in padded matrices, longer ones one by one.
MATRIX_BYTES = 512
MATRIX_CELLS = 1 << 20
# Texts are encoded in slices of about this many characters, which bounds a task's memory.
SLICE_CHARS = 1 << 21
# Encoded pieces are remembered until there are this many.
KEPT_PIECES = 400_000


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each run, one run after another."""
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]) if len(starts) else starts, lengths)
    return shift + np.arange(len(shift))


class PairTable:
    """Ranks of token pairs in an open-addressing hash table, looked up for whole arrays."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray):
        self.bits = max(4, int(len(rank) * 2).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.ranks = np.full(1 << self.bits, NO_RANK, dtype=np.int32)
        keys = self._key(left, right)
        slots = self._slot(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] < 0)
            taken, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self.keys[taken], self.ranks[taken] = keys[placed], rank[placed]
            rest = np.ones(len(keys), dtype=bool)
            rest[placed] = False
            keys, rank, slots = keys[rest], rank[rest], (slots[rest] + 1) & (len(self.keys) - 1)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) | right.astype(np.int64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or NO_RANK; pairs with NO_TOKEN have none."""
        keys = self._key(left, right)
        found = np.full(len(keys), NO_RANK, dtype=np.int32)
        open_ = np.flatnonzero((left >= 0) & (right >= 0))
        keys = keys[open_]
        slots = self._slot(keys)
        while len(open_):
            there = self.keys[slots]
            hit = there == keys
            found[open_[hit]] = self.ranks[slots[hit]]
            on = ~hit & (there >= 0)
            open_, keys, slots = open_[on], keys[on], (slots[on] + 1) & (len(self.keys) - 1)
        return found


class TokenBytes:
    """Decodes by the tokens of a vocabulary; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values()) + 1
        tokens = [b""] * self.size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.token_lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All rows' bytes in one array, and how many are each row's; ``counts`` is the ids of each row."""
        lengths = self.token_lengths[ids]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        return self.token_bytes[runs(self.token_starts[ids], lengths)], np.diff(upto[np.cumsum(counts)], prepend=0)


class BytePairEncoder(TokenBytes):
    """Encodes by the ranks of a vocabulary, and decodes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__(ranks)
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        cuts = [
            (left, right, rank)
            for token, rank in ranks.items()
            for at in range(1, len(token))
            if (left := ranks.get(token[:at])) is not None and (right := ranks.get(token[at:])) is not None
        ]
        self.pair_rank = PairTable(*np.array(cuts or np.empty((0, 3)), dtype=np.int32).T)
        self._forget()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and how many are each text's."""
        if len(self.slots) > KEPT_PIECES:
            self._forget()
        seen = [np.fromiter(map(self.slots.__getitem__, self.split(text)), dtype=np.int64) for text in texts]
        self._learn()
        slots = np.concatenate(seen) if seen else np.empty(0, dtype=np.int64)
        lengths = self.piece_lengths[slots]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        ends = upto[np.cumsum([len(s) for s in seen], dtype=np.int64)] if seen else np.empty(0, dtype=np.int64)
        return self.piece_ids[runs(self.piece_starts[slots], lengths)], np.diff(ends, prepend=0)

    def _forget(self) -> None:
        self.slots = _Slots()
        self.piece_ids = np.empty(0, dtype=np.int32)
        self.piece_starts = self.piece_lengths = np.empty(0, dtype=np.int64)

    def _learn(self) -> None:
        """Encode the pieces that were met for the first time."""
        pieces = [piece.encode() for piece in self.slots.fresh]
        self.slots.fresh = []
        if not pieces:
            return
        starts, lengths = np.zeros(len(pieces), dtype=np.int64), np.zeros(len(pieces), dtype=np.int64)
        parts, end = [self.piece_ids], len(self.piece_ids)

        def keep(members: list[int], ids: np.ndarray, counts: np.ndarray | int) -> None:
            nonlocal end
            lengths[members] = counts
            starts[members] = end + np.cumsum(lengths[members]) - lengths[members]
            parts.append(ids)
            end += len(ids)

        whole = [self.ranks.get(piece, NO_TOKEN) for piece in pieces]
        known = [i for i, rank in enumerate(whole) if rank != NO_TOKEN]
        keep(known, np.array([whole[i] for i in known], dtype=np.int32), 1)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if whole[i] == NO_TOKEN and len(piece) > MATRIX_BYTES:
                ids = self._merge_long(self.byte_ids[np.frombuffer(piece, dtype=np.uint8)])
                keep([i], ids, len(ids))
            elif whole[i] == NO_TOKEN:
                by_width.setdefault(_width(len(piece)), []).append(i)
        for width, members in by_width.items():
            for start in range(0, len(members), MATRIX_CELLS // width):
                some = members[start : start + MATRIX_CELLS // width]
                keep(some, *self._merge_rows([pieces[i] for i in some], width))
        self.piece_ids = np.concatenate(parts)
        self.piece_starts = np.concatenate([self.piece_starts, starts])
        self.piece_lengths = np.concatenate([self.piece_lengths, lengths])

    def _merge_rows(self, pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge pieces of similar length, each a row padded on the right.

        Each round every row merges its leftmost pair of least rank and closes
        the gap; rows without a pair left are set aside. Returns all rows' ids in
        one array, and how many are each row's.
        """
        lengths = np.array([len(p) for p in pieces])
        filled = np.arange(width) < lengths[:, None]
        ids = np.full((len(pieces), width + 1), NO_TOKEN, dtype=np.int32)
        ids[:, :-1][filled] = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        ranks = self.pair_rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(pieces), width)
        done, rows = np.full_like(ids, NO_TOKEN), np.arange(len(pieces))
        columns = np.arange(width)
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            over = best == NO_RANK
            done[rows[over]] = ids[over]
            rows, ids, ranks, at, best = rows[~over], ids[~over], ranks[~over], at[~over], best[~over]
            if not len(rows):
                break
            each = np.arange(len(rows))
            behind = columns > at[:, None]
            ids[:, :-1] = np.where(behind, ids[:, 1:], ids[:, :-1])
            ids[each, at] = best
            ranks[:, :-1] = np.where(behind[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = NO_RANK
            ranks[each, at] = self.pair_rank(best, ids[each, at + 1])
            inner = at > 0
            ranks[each[inner], at[inner] - 1] = self.pair_rank(ids[each[inner], at[inner] - 1], best[inner])
        merged = done != NO_TOKEN
        return done[merged], merged.sum(axis=1)

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Merge one long piece, many equal pairs a round, in time that follows its length.

        From the left, pairs of the least rank are merged together up to the
        first whose result forms a pair of no higher rank with a neighbour:
        that pair is due next.
        """
        while len(ids) > 1:
            ranks = self.pair_rank(ids[:-1], ids[1:])
            least = ranks.min()
            if least == NO_RANK:
                break
            at = np.flatnonzero(ranks == least)
            # In a run of overlapping pairs every other one is merged.
            run_start = np.concatenate([[True], np.diff(at) != 1])
            place = np.arange(len(at)) - np.maximum.accumulate(np.where(run_start, np.arange(len(at)), 0))
            at = at[place % 2 == 0]
            padded = np.concatenate([[NO_TOKEN], ids, [NO_TOKEN]])
            before = np.where(np.diff(at, prepend=-9) == 2, least, padded[at])
            merged = np.full(len(at), least, dtype=np.int32)
            due = np.minimum(self.pair_rank(before, merged), self.pair_rank(merged, padded[at + 3])) <= least
            if due.any():
                at = at[: due.argmax() + 1]
            ids = ids.copy()
            ids[at] = least
            ids = np.delete(ids, at + 1)
        return ids


def _width(length: int) -> int:
    """The matrix width for a piece: up to a quarter more than its length."""
    step = max(2, 1 << length.bit_length() >> 3)
    return -(-length // step) * step


class _Slots(dict):
    """Numbers pieces in the order they are first met, and lists the new ones."""

    def __init__(self):
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, piece: str) -> int:
        self.fresh.append(piece)
        self[piece] = slot = len(self)
        return slot


@cache
def encoder_of(vocabulary: TokenizerFile) -> BytePairEncoder:
    """One encoder per worker process."""
    return BytePairEncoder(rank_table(vocabulary.content))


@cache
def decoder_of(vocabulary: TokenizerFile) -> TokenBytes:
    """One decoder per worker process; it has no tables for merging."""
    return TokenBytes(rank_table(vocabulary.content))


def _slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose sizes add up to about ``most``, at least one row each."""
    group = np.cumsum(sizes) // most
    edges = np.concatenate([np.flatnonzero(np.diff(group, prepend=-1)), [len(sizes)]])
    yield from zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)


def _as_lists(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(_offsets(counts)), pa.array(ids))


def _as_binaries(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(_offsets(sizes)), pa.py_buffer(data)])


def _encoded(encoder: BytePairEncoder, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ids and their number per text, for one slice of texts after the other."""
    sizes = np.asarray(pc.binary_length(texts).fill_null(0))
    for start, end in _slices(sizes, SLICE_CHARS):
        yield encoder.encode([t or "" for t in texts[start:end].to_pylist()])


def encode(vocabulary: TokenizerFile) -> Callable[[Column], Column]:
    """A column function from texts to token ids (``array<int>``), without special tokens.

    Null and empty texts give an empty array. Texts of any length are encoded whole.
    """

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_of(vocabulary)
        for texts in batches:
            parts = [_as_lists(*coded) for coded in _encoded(encoder, texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return ids_of


def decode(vocabulary: TokenizerFile) -> Callable[[Column], Column]:
    """A column function from token ids to the bytes they stand for; null rows give no bytes."""

    @F.arrow_udf("binary")
    def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = decoder_of(vocabulary)
        for rows in batches:
            parts = []
            counts = np.asarray(pc.list_value_length(rows).fill_null(0)).astype(np.int64)
            for start, end in _slices(counts, SLICE_CHARS // 4):
                parts.append(_as_binaries(*decoder.decode(np.asarray(rows[start:end].flatten()), counts[start:end])))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return bytes_of


def encode_and_decode(vocabulary: TokenizerFile) -> Callable[[Column], Column]:
    """A column function from texts to ``ids`` and ``decoded``, the bytes that the ids stand for.

    Both steps run in one Python process with one copy of the vocabulary,
    where ``decode`` after ``encode`` would need two. Nulls are handled as by ``encode``.
    """

    @F.arrow_udf("ids array<int>, decoded binary")
    def both_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_of(vocabulary)
        for texts in batches:
            lists, binaries = [pa.array([], pa.list_(pa.int32()))], [pa.array([], pa.binary())]
            for ids, counts in _encoded(encoder, texts):
                lists.append(_as_lists(ids, counts))
                binaries.append(_as_binaries(*encoder.decode(ids, counts)))
            yield pa.StructArray.from_arrays([pa.concat_arrays(lists), pa.concat_arrays(binaries)], ["ids", "decoded"])

    return both_of
