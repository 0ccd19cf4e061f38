"""Joins to what held at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(asked: DataFrame, key: str, at: str, history: DataFrame, since: str) -> DataFrame:
    """Each distinct (key, at) with the row of ``history`` that began last at or before it, as the struct ``held``.

    One sorted pass over both sides instead of a join on a range: the work follows
    the number of rows, not how many rows of the history precede a question.
    Questions without such a row are left out. Rows of one key must
    begin at different times.
    """
    known = history.where(F.col(since).isNotNull()).select(key, F.col(since).alias(at), F.struct(*history.columns).alias("held"))
    rows = known.unionByName(asked.select(key, at).distinct(), allowMissingColumns=True).withColumn("asks", F.col("held").isNull())
    # At equal times what begins comes first, so that it answers the question.
    so_far = Window.partitionBy(key).orderBy(at, "asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answered = rows.withColumn("held", F.last("held", ignorenulls=True).over(so_far))
    return answered.where(F.col("asks") & F.col("held").isNotNull()).drop("asks")
