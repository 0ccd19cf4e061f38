"""Exact distinct counts over groups that overlap, without a row per pair of member and group.

When a viewer counts for every book that a watched movie is linked to, the
pairs of viewer and book outnumber the sessions by far. The groups of an item
are kept as a bitmap instead. Members are dealt into blocks; for each member the
bitmaps of its items are merged, and a block passes on one number per group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.session import written_once

# (item, member) pairs in a block on average. Blocks are what tasks work on, each with the items' bitmaps.
BLOCK_PAIRS = 1 << 19
# Bytes of bitmaps that are merged at once.
MERGED_BYTES = 1 << 26


def distinct_members(pairs: DataFrame, item: str, member: str, links: DataFrame, group: str) -> DataFrame:
    """(group, members): distinct non-NULL members of all items linked to each group.

    ``pairs`` holds (item, member) rows and ``links`` (item, group) rows. Groups are
    numbered once and stored, so every later step sees the same numbers.
    """
    linked = links.select(item, group).where(F.col(item).isNotNull() & F.col(group).isNotNull()).distinct()
    groups, items = _numbered(linked, group, "_number"), _numbered(linked, item, "_item")
    bits = linked.join(groups, group).join(items, item).groupBy("_item", F.bitmap_bucket_number("_number").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_number")).alias("_bits")
    )
    bits = written_once(bits, "group-bits")
    known = pairs.where(F.col(member).isNotNull()).join(items, item).select("_item", F.xxhash64(member).alias("_hash"), F.col(member).alias("_member"))
    known = written_once(known, "members")
    blocks = 1 + known.count() // BLOCK_PAIRS
    known = known.withColumn("_block", F.pmod("_hash", F.lit(blocks))).drop("_hash")
    parts = bits.select(F.col("_part").alias("_part")).distinct()
    dealt = known.join(F.broadcast(parts), how="cross").groupBy("_part", "_block")
    held = bits.join(F.broadcast(bits.sparkSession.range(blocks).withColumnRenamed("id", "_block")), how="cross").groupBy("_part", "_block")
    counts = dealt.cogroup(held).applyInArrow(_members_by_group, "_number long, members long")
    return counts.groupBy("_number").agg(F.sum("members").alias("members")).join(groups, "_number").select(group, "members")


def _numbered(df: DataFrame, column: str, number: str) -> DataFrame:
    """The distinct values of a column, numbered from 1 without gaps."""
    schema = T.StructType([df.schema[column], T.StructField(number, T.LongType())])
    values = df.select(column).distinct().rdd.zipWithIndex().map(lambda found: (found[0][0], found[1] + 1))
    return written_once(df.sparkSession.createDataFrame(values, schema), "numbers")


def _members_by_group(watched: pa.Table, held: pa.Table) -> pa.Table:
    """How many members of a block have an item of each group in one part of the groups."""
    if not len(watched) or not len(held):
        return pa.table({"_number": pa.array([], pa.int64()), "members": pa.array([], pa.int64())})
    rows = np.frombuffer(b"".join(held["_bits"].to_pylist()), dtype=np.uint8).reshape(len(held), -1)
    rows = rows[:, : np.flatnonzero(rows.any(axis=0))[-1] + 1]
    items = np.asarray(held["_item"])
    order = np.argsort(items)
    item = np.asarray(watched["_item"])
    place = np.minimum(np.searchsorted(items[order], item), len(items) - 1)
    there = items[order][place] == item
    member = np.asarray(watched["_member"].combine_chunks().dictionary_encode().indices)[there]
    by_member = np.argsort(member, kind="stable")
    totals = np.zeros(rows.shape[1] * 8, dtype=np.int64)
    for merged in _merged(rows, order[place[there]][by_member], member[by_member]):
        totals += np.unpackbits(merged, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    found = np.flatnonzero(totals)
    # Bit 0 of part 1 stands for number 1.
    first = (held["_part"][0].as_py() - 1) * 8 * len(held["_bits"][0].as_py()) + 1
    return pa.table({"_number": pa.array(found + first, pa.int64()), "members": pa.array(totals[found], pa.int64())})


def _merged(rows: np.ndarray, wanted: np.ndarray, member: np.ndarray) -> Iterator[np.ndarray]:
    """One merged bitmap per member, in portions that end between members."""
    starts = np.flatnonzero(np.r_[True, member[1:] != member[:-1]][: len(member)])
    step, at = max(1, MERGED_BYTES // (8 * rows.shape[1])), 0
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(starts, starts[at] + step)))
        end = starts[upto] if upto < len(starts) else len(wanted)
        yield np.bitwise_or.reduceat(rows[wanted[starts[at] : end]], starts[at:upto] - starts[at], axis=0)
        at = upto
