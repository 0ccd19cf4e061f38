"""Writers for published tables: a date-partitioned session table and JDBC.

The partitioned table is the shape a production load appends to every run:
rows stamped with the load time, written under ``start_date=...`` folders so
date filters prune whole folders. Appends never rewrite earlier runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import text_date

SESSION_COLUMNS = ["movie_title", "user_email", "size_mb", "start_at", "end_at", "drop_file"]


def stamp_load_time(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Add ``loaded_at``: ``at``, or this run's start time, the same for every row."""
    when = at or dt.datetime.now().replace(microsecond=0)
    # As text, because a datetime literal would pass through the time zones of machine and session.
    return df.withColumn("loaded_at", F.lit(when.isoformat(sep=" ")).cast("timestamp_ntz"))


def append_partitioned_sessions(sessions: DataFrame, path: str, at: dt.datetime | None = None) -> None:
    """Append sessions to the table at ``path``, partitioned by wall-clock start date.

    ``start_date`` is characters 1-10 of ``start_at`` read as a date; rows
    without a valid date go to the NULL partition. Rows are shuffled by date
    first, so each task writes few partition folders and files stay large; a
    busy day is split over several tasks.
    """
    rows = stamp_load_time(sessions.select(*SESSION_COLUMNS), at).withColumn("start_date", text_date("start_at"))
    rows.hint("rebalance", "start_date").write.mode("append").partitionBy("start_date").parquet(path)


def read_partitioned_sessions(spark: SparkSession, path: str) -> DataFrame:
    """The partitioned session table, columns in their published order."""
    return spark.read.parquet(path).select(*SESSION_COLUMNS, "start_date", "loaded_at")


def publish_jdbc(
    tables: Mapping[str, DataFrame],
    url: str,
    schema: str | None = None,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
    connections: int = 8,
) -> None:
    """Replace each named table in a relational database with the DataFrame's rows.

    ``truncate`` keeps the existing table definition where the database
    allows it, and ``numPartitions`` bounds the number of concurrent
    connections, whatever the DataFrame's partitioning.
    """
    props = dict(properties or {})
    for name, df in tables.items():
        target = f"{schema}.{name}" if schema else name
        (
            df.write.format("jdbc")
            .option("url", url)
            .option("dbtable", target)
            .option("batchsize", batch_size)
            .option("numPartitions", connections)
            .option("truncate", "true")
            .options(**props)
            .mode("overwrite")
            .save()
        )


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a published table back."""
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**dict(properties or {})).load()
