"""The date-partitioned session table: stamping, partitioning, appending."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelhouse.sources import sinks


def _sessions(spark):
    # Made-up sessions for the test, including a malformed start.
    rows = [
        ("A", "a@x.test", 1.0, "2021-12-25T07:00:00+01:00", "2021-12-25T08:00:00", "inbox/streams/20211225/f1.csv"),
        ("A", "a@x.test", 1.0, "2021-12-25T07:00:00+01:00", "2021-12-25T08:00:00", "inbox/streams/20211225/f1.csv"),
        ("B", None, None, "25/12/2021 07:10", None, "inbox/streams/20211225/f1.csv"),
        ("C", "c@x.test", 2.0, "2021-12-26T23:59:59", "2021-12-27T00:30:00", "inbox/streams/20211227/f2.csv"),
    ]
    return spark.createDataFrame(rows, "movie_title string, user_email string, size_mb double, start_at string, end_at string, drop_file string")


def test_append_twice_keeps_both_runs_and_partitions_by_start_date(spark, scratch):
    path = f"{scratch}/by_date"
    first, second = dt.datetime(2022, 1, 1, 2, 0), dt.datetime(2022, 1, 2, 2, 0)
    sinks.append_partitioned_sessions(_sessions(spark), path, first)
    sinks.append_partitioned_sessions(_sessions(spark), path, second)
    table = sinks.read_partitioned_sessions(spark, path)
    assert table.count() == 8
    per = {(r.start_date, r.loaded_at): r.n for r in table.groupBy("start_date", "loaded_at").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per[(dt.date(2021, 12, 25), first)] == 2
    assert per[(None, second)] == 1
    assert per[(dt.date(2021, 12, 26), second)] == 1
    pruned = table.where(F.col("start_date") == dt.date(2021, 12, 26))
    assert "PartitionFilters: [isnotnull(start_date" in pruned._jdf.queryExecution().executedPlan().toString()
