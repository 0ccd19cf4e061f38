"""Word shingles of many texts at once, as sets of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Texts are hashed in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 20
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
# What a byte adds to its word's hash: white space nothing, A-Z the same as a-z.
LETTERS = np.arange(1, 257, dtype=np.uint64)
LETTERS[ord("A") + np.arange(26)] = LETTERS[ord("a") + np.arange(26)]
LETTERS[SPACES] = 0
BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; each seed scrambles differently."""
    values = values + np.uint64((seed * 0xD1B54A32D192ED03 + 0x632BE59BD9B4E019) % 2**64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words.

    Words are what ASCII white space separates, A-Z in lower case. A text with
    fewer words is one shingle; null texts and texts without words have none.
    """
    part: list[bytes] = []
    size = 0
    for text in texts:
        part.append((text or "").encode())
        size += len(part[-1])
        if size >= SLICE_BYTES:
            yield from _sets(part, words)
            part, size = [], 0
    if part:
        yield from _sets(part, words)


def _sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    space = SPACES[data]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    if not len(starts):
        yield from (np.empty(0, dtype=np.uint64) for _ in texts)
        return
    # A word's hash is a polynomial in its bytes; the white space behind it adds nothing.
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(lengths.max(), BASE))
    hashes = mixed(np.add.reduceat(LETTERS[data[starts[0] :]] * powers[place], starts - starts[0]))

    text_ends = np.cumsum([len(t) + 1 for t in texts])
    first = np.searchsorted(starts, np.concatenate([[0], text_ends[:-1]]))
    last = np.searchsorted(starts, text_ends)
    end_of_text = np.repeat(last, last - first)
    runs = np.zeros(len(hashes), dtype=np.uint64)
    at = np.arange(len(hashes))
    for k in range(words):
        there = at + k < end_of_text
        runs[there] += mixed(hashes[at[there] + k], seed=k + 1)
    runs = mixed(runs)
    for a, b in zip(first.tolist(), last.tolist(), strict=True):
        yield np.unique(runs[a : max(min(a + 1, b), b - words + 1)])
