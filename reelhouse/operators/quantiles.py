"""Exact order statistics without gathering every value in one place.

Spark's exact ``median`` keeps all distinct values of a group in one
aggregation buffer, so a global median over a huge table lands in a single
task. Here values are first counted, so that repeated ones weigh one row, and
the value at a rank is found by narrowing: each round splits the remaining
interval into bins of equal width and goes on with the bin that holds the
rank. The driver sees one row per bin, never the values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 1024


def exact_median(values: DataFrame, col: str, bins: int = BINS, times: str | None = None) -> DataFrame:
    """One row, ``median``: the middle value, or the mean of the two middle values.

    ``values`` must hold only finite, non-NULL values of ``col``. NULL when empty.
    ``times`` names a column that says how often a row's value occurs, if not once.
    """
    number = F.sum(times) if times else F.count("*")
    counts = values.groupBy(F.col(col).cast("double").alias("v")).agg(number.alias("n")).persist()
    n = counts.agg(F.sum("n")).first()[0] or 0
    middle = None
    if n:
        low, high = (_value_at(counts, rank, bins) for rank in ((n - 1) // 2, n // 2))
        middle = low if low == high else (low + high) / 2
    counts.unpersist()
    return values.sparkSession.range(1).select(F.lit(middle).cast("double").alias("median"))


def _value_at(counts: DataFrame, rank: int, bins: int) -> float:
    """The value at a zero-based rank of the counted values."""
    low, high = counts.agg(F.min("v"), F.max("v")).first()
    while low < high:
        inside = counts.where(F.col("v").between(low, high))
        place = F.least(F.floor((F.col("v") - low) / (high - low) * bins), F.lit(bins - 1))
        found = inside.groupBy(place.alias("bin")).agg(F.sum("n").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
        for part in found.orderBy("bin").collect():
            if rank < part["n"]:
                low, high = part["low"], part["high"]
                break
            rank -= part["n"]
    return low
