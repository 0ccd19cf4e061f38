"""How many members every two items share, without a row per member and pair.

Each member's set of items is one row. Tasks count the pairs of many sets with
numpy and pass on one number per pair, so what is shuffled follows the number of
items, not of members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pairs that a task counts at once, and how many counted ones it keeps before it passes them on.
COUNTED = 1 << 22
KEPT = 1 << 24


def shared_members(sets: DataFrame, items: str) -> DataFrame:
    """(a, b, members) for items a <= b that some set holds both; for a = b it is the number of sets with a.

    The column ``items`` holds each set as an array of distinct whole numbers
    (``array<int>``, not NULL). Pairs without a common member have no row.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, members = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        for batch in batches:
            for some in _pairs(batch.column(0)):
                pairs, place = np.unique(np.concatenate([pairs, some]), return_inverse=True)
                members = np.bincount(place, np.concatenate([members, np.ones(len(some), dtype=np.int64)]), len(pairs)).astype(np.int64)
                if len(pairs) > KEPT:
                    yield _counted(pairs, members)
                    pairs, members = pairs[:0], members[:0]
        yield _counted(pairs, members)

    parts = sets.select(items).mapInArrow(count, "a int, b int, members long")
    return parts.groupBy("a", "b").agg(F.sum("members").alias("members"))


def _pairs(sets: pa.Array) -> Iterator[np.ndarray]:
    """All pairs a <= b within the sets, as one number each, in portions."""
    values, offsets = np.asarray(sets.flatten()).astype(np.int64), np.asarray(sets.offsets).astype(np.int64)
    sizes = np.diff(offsets)
    first, size = np.repeat(offsets[:-1] - offsets[0], sizes), np.repeat(sizes, sizes)
    upto = np.cumsum(size)
    for portion in np.split(np.arange(len(values)), np.flatnonzero(np.diff(upto // COUNTED)) + 1):
        partners = size[portion]
        start = np.repeat(first[portion] - np.cumsum(partners) + partners, partners)
        left, right = np.repeat(values[portion], partners), values[start + np.arange(len(start))]
        yield ((left << 32) | right)[left <= right]


def _counted(pairs: np.ndarray, members: np.ndarray) -> pa.RecordBatch:
    a, b = (pairs >> 32).astype(np.int32), (pairs & 0xFFFFFFFF).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(members)], ["a", "b", "members"])
