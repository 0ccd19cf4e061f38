"""Sharding a corpus so that the largest shard is as small as it can be, with equal texts together.

Texts are dealt by hash into classes, which are never split. Ordered by size,
the classes are cut into contiguous runs, one per shard: a binary search finds
the least capacity for which a greedy pass needs no more shards than there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Only the sizes of this many classes reach the driver, whatever the corpus. A class is at most about
# a thousandth of a shard as long as there are fewer than 64 shards.
CLASSES = 1 << 16
# Rows of a shard are numbered in parts of about this many.
PART_ROWS = 4096


def needs_at_most(upto: np.ndarray, shards: int, capacity: int) -> bool:
    """Whether filling one shard after the other up to ``capacity`` takes all groups; ``upto`` are running sums from 0."""
    place = 0
    for _ in range(shards):
        place = int(np.searchsorted(upto, upto[place] + capacity, side="right")) - 1
        if place == len(upto) - 1:
            return True
    return False


def least_capacity(sizes: np.ndarray, shards: int) -> int:
    """The smallest capacity with which contiguous runs of groups fit into the shards."""
    upto = np.concatenate([[0], np.cumsum(sizes)])
    low, high = max(int(sizes.max()), -(-int(upto[-1]) // shards)), int(upto[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if needs_at_most(upto, shards, middle) else (middle + 1, high)
    return low


def cut(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each group, in order, with the least possible largest shard.

    After each cut the capacity is searched anew for what is left, so a group
    larger than a fair share does not let the other shards differ.
    """
    found, start = np.zeros(len(sizes), dtype=np.int64), 0
    for shard in range(shards):
        rest = sizes[start:]
        if not len(rest):
            break
        taken = int(np.searchsorted(np.cumsum(rest), least_capacity(rest, shards - shard), side="right"))
        found[start : start + taken] = shard
        start += taken
    return found


def text_class(text: Column) -> Column:
    """The class of a text, the same for equal texts; null counts as empty."""
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(CLASSES)).cast("int")


def in_shards(docs: DataFrame, shards: int, text_col: str = "text", overhead: int = 16) -> DataFrame:
    """``docs`` with ``shard_size`` (UTF-8 bytes of the text plus ``overhead``) and ``shard``, from 0.

    Sizes of shards are as equal as classes of texts allow; texts that are equal
    share a shard, so a text that fills more than a fair share of the corpus
    makes its shard larger. Null texts count as empty. Repeated rows stay, and
    columns of ``docs`` with the names of the new ones are replaced. An empty
    table gives an empty result.
    """
    size = (F.coalesce(F.octet_length(text_col), F.lit(0)) + overhead).cast("long")
    classes = docs.groupBy(text_class(F.col(text_col)).alias("class")).agg(F.sum(size).alias("size"))
    sizes = sorted(((row["size"], row["class"]) for row in classes.collect()), reverse=True)
    places = cut(np.array([s for s, _ in sizes], dtype=np.int64), shards).tolist()
    plan = docs.sparkSession.createDataFrame(
        [(number, shard) for (_, number), shard in zip(sizes, places, strict=True)], "_class int, shard int"
    )
    rows = docs.drop("shard", "shard_size").withColumns({"shard_size": size, "_class": text_class(F.col(text_col))})
    # At most CLASSES rows of two numbers.
    return rows.join(F.broadcast(plan), "_class").drop("_class")


def numbered(rows: DataFrame, group: str, name: str) -> DataFrame:
    """``rows`` with the column ``name``: numbers from 0 without gaps within each ``group``.

    A group is numbered in parts, dealt by a hash of the whole row, so no task
    sorts a large group. Rows that are equal in all columns may swap numbers.
    """
    largest = rows.groupBy(group).count().agg(F.max("count")).first()[0] or 0
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(1 + largest // PART_ROWS))
    dealt = rows.withColumn("_part", part)
    cells = dealt.groupBy(group, "_part").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(W.partitionBy(group).orderBy("_part").rowsBetween(W.unboundedPreceding, -1))
    starts = cells.select(group, "_part", F.coalesce(before, F.lit(0)).alias("_start"))
    place = F.row_number().over(W.partitionBy(group, "_part").orderBy(*rows.columns)) - 1
    return dealt.withColumn("_place", place).join(starts, [group, "_part"]).select(*rows.columns, (F.col("_start") + F.col("_place")).alias(name))


def write_shards(docs: DataFrame, path: str, shards: int, text_col: str = "text") -> None:
    """Write whole documents as Parquet, one folder ``shard=<number>`` each; large shards get several files."""
    placed = in_shards(docs, shards, text_col).drop("shard_size")
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
