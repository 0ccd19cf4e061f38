"""Sweeps over time intervals: concurrency, overlaps, sittings and time covered.

Sweep-line counts need a running sum in time order per key. A window
partitioned by the key alone would put a hot key (one title or account
holding a large share of all sessions) into a single task, so the running
sum is segmented: each (key, hour) chunk is summed locally, and a small
window over the per-chunk totals gives every chunk its starting offset.
Events at the same instant are combined before any window, which also keeps
the windows' ordering unique.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import hour_start


def segmented_running_sum(
    df: DataFrame, keys: Sequence[str], chunk: str, order, value: str, out: str = "running"
) -> DataFrame:
    """Inclusive running sum of ``value`` per ``keys`` in ``order``, computed per chunk.

    ``order`` (a column name or a list of sort columns) must be
    non-decreasing with ``chunk``; rows that tie on it must carry equal
    ``value`` for the result not to depend on their order.
    """
    keys = list(keys)
    order = [order] if isinstance(order, (str, Column)) else list(order)
    totals = df.groupBy(*keys, chunk).agg(F.sum(value).alias("_chunk_total"))
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, chunk, F.coalesce(F.sum("_chunk_total").over(before), F.lit(0)).alias("_offset")
    )
    local = Window.partitionBy(*keys, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        df.join(offsets, [*keys, chunk])
        .withColumn(out, F.col("_offset") + F.sum(value).over(local))
        .drop("_offset")
    )


def _one_second(ts: Column) -> Column:
    return ts - F.expr("INTERVAL 1 SECOND")


def hourly_in_progress(sessions: DataFrame, start: str = "start_ts", end: str = "end_ts") -> DataFrame:
    """(hour_start, sessions): sessions in progress at some point of each clock hour.

    A session counts in hour H when start < H + 1h and end > H; a zero-length
    session counts in its own hour. Sessions sharing a first and last hour
    are counted together before their hours are expanded.
    """
    first = hour_start(F.col(start))
    last = F.greatest(first, hour_start(_one_second(F.col(end))))
    spans = sessions.groupBy(first.alias("first"), last.alias("last")).agg(F.count(F.lit(1)).alias("n"))
    hours = spans.select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"), "n"
    )
    return hours.groupBy("hour_start").agg(F.sum("n").alias("sessions"))


def _net_events(sessions: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """(key, t, starts, ends) with every session contributing a start and an end event."""
    events = sessions.select(key, F.col(start).alias("t"), F.lit(1).alias("s"), F.lit(0).alias("e")).unionByName(
        sessions.select(key, F.col(end).alias("t"), F.lit(0).alias("s"), F.lit(1).alias("e"))
    )
    return (
        events.groupBy(key, "t")
        .agg(F.sum("s").cast("bigint").alias("starts"), F.sum("e").cast("bigint").alias("ends"))
        .withColumn("net", F.col("starts") - F.col("ends"))
        .withColumn("chunk", hour_start(F.col("t")))
    )


def peak_concurrency(sessions: DataFrame, key: str, start: str = "start_ts", end: str = "end_ts") -> DataFrame:
    """(key, peak, peak_at): most sessions running at once over half-open [start, end)."""
    running = segmented_running_sum(_net_events(sessions, key, start, end), [key], "chunk", "t", "net")
    return running.groupBy(key).agg(
        F.max("running").alias("peak"),
        F.min_by("t", F.struct(F.negative("running"), F.col("t"))).alias("peak_at"),
    )


def overlapping_pairs(sessions: DataFrame, key: str, start: str = "start_ts", end: str = "end_ts") -> DataFrame:
    """(key, overlapping_pairs): unordered pairs of sessions whose half-open intervals overlap.

    Counted by a sweep: at each instant the ends leave first, then each of
    the ``s`` starts pairs with every session still running and with the
    other starts of that instant. No pair is ever materialised. Each (key,
    day) chunk is swept by itself and leaves one row; what was running when the chunk
    began pairs with all of its starts, and is added from the chunks before.
    """
    events = sessions.select(key, F.explode(F.array(
        F.struct(F.col(start).alias("t"), F.lit(1).alias("s")), F.struct(F.col(end).alias("t"), F.lit(-1).alias("s"))
    )).alias("event")).select(key, "event.*")
    events = events.withColumn("chunk", F.to_date("t")).repartition(key, "chunk")
    # Ends sort before the starts of their instant, so each start sees exactly the sessions still running.
    local = Window.partitionBy(key, "chunk").orderBy("t", "s").rowsBetween(Window.unboundedPreceding, -1)
    running = events.withColumn("active", F.coalesce(F.sum("s").over(local), F.lit(0)))
    begins = F.col("s") == 1
    chunks = running.groupBy(key, "chunk").agg(
        F.sum("s").alias("net"), F.count(F.when(begins, 1)).alias("starts"), F.coalesce(F.sum(F.when(begins, F.col("active"))), F.lit(0)).alias("pairs")
    )
    before = Window.partitionBy(key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("net").over(before), F.lit(0))
    return (
        chunks.select(key, (F.col("pairs") + F.col("starts") * carried).alias("pairs"))
        .groupBy(key)
        .agg(F.sum("pairs").cast("bigint").alias("overlapping_pairs"))
        .where(F.col("overlapping_pairs") > 0)
    )


def sittings(sessions: DataFrame, key: str, gap_seconds: int, start: str = "start_ts", end: str = "end_ts") -> DataFrame:
    """Tag each session with a sitting number per ``key``.

    Sessions are taken in (start, end) order; one opens a new sitting when it
    starts more than ``gap_seconds`` after the greatest end seen so far for
    the key. The greatest end so far and the sitting counter are both
    carried across (key, hour) chunks by small per-key windows over chunk
    summaries, so no task holds more than one hour of one key.
    """
    rows = sessions.withColumn("_chunk", hour_start(F.col(start)))
    chunk_ends = rows.groupBy(key, "_chunk").agg(F.max(end).alias("_chunk_end"))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_ends.select(key, "_chunk", F.max("_chunk_end").over(earlier).alias("_carried_end"))
    local = Window.partitionBy(key, "_chunk").orderBy(start, end)
    prev_end = F.greatest(F.col("_carried_end"), F.max(end).over(local.rowsBetween(Window.unboundedPreceding, -1)))
    gap = F.make_interval(secs=F.lit(gap_seconds))
    flagged = rows.join(carried, [key, "_chunk"]).withColumn(
        "_opens", F.when(prev_end.isNull() | (F.col(start) > prev_end + gap), 1).otherwise(0)
    )
    # Within equal (start, end) at most one session opens; ordering it first
    # makes the running count independent of how ties are ordered.
    numbered = segmented_running_sum(
        flagged.drop("_carried_end"), [key], "_chunk", [F.col(start), F.col(end), F.col("_opens").desc()], "_opens", "sitting"
    )
    return numbered.drop("_opens", "_chunk")


def covered_stretches(sessions: DataFrame, keys: Sequence[str], start: str = "start_ts", end: str = "end_ts") -> DataFrame:
    """(keys, start, end): disjoint stretches that together cover the same time as the sessions of each key.

    Of sessions that start at the same second only the longest matters, so a
    key brings at most one row per second of the calendar to its window,
    however often its sessions repeat.
    """
    longest = sessions.groupBy(*keys, start).agg(F.max(end).alias(end))
    earlier = Window.partitionBy(*keys).orderBy(start).rowsBetween(Window.unboundedPreceding, -1)
    uncovered = longest.withColumn("_from", F.greatest(F.col(start), F.max(end).over(earlier)))
    return uncovered.where(F.col("_from") < F.col(end)).select(*keys, F.col("_from").alias(start), end)
