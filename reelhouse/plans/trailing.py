"""Audience and delivery figures over the last days, from stored daily results.

Each delivery of session files adds partial results of the days it holds:
counts, sums and a mergeable sketch of the viewers. Figures over any number of days are
merged from these, so the sessions themselves are read only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.plans.approximate import HLL_LG_K
from reelhouse.plans.sessions import start_time
from reelhouse.sources.store import TableStore

TABLES = {
    # One row per day and delivery that holds the day.
    "daily_results": T.StructType(
        [
            T.StructField("day", T.DateType()),
            T.StructField("sessions", T.LongType()),
            T.StructField("size_mb", T.DoubleType()),
            T.StructField("viewers", T.BinaryType()),
        ]
    ),
    "counted_files": T.StructType([T.StructField("drop_file", T.StringType())]),
}


def open_results(spark: SparkSession, path: str) -> TableStore:
    """The daily results stored at ``path``."""
    return TableStore(spark, path, TABLES)


def count_files(streams: DataFrame, store: TableStore) -> None:
    """Add whole session files to the results of the days on which their sessions start.

    Files that were counted before are skipped, so a delivery may be repeated.
    No session is too late. Sessions without a valid start belong to no day.
    """
    since = store.state()
    fresh = streams.join(store.read("counted_files"), "drop_file", "left_anti")
    days = fresh.withColumn("day", start_time(fresh).cast("date")).where("day is not null").groupBy("day").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("size_mb").alias("size_mb"), F.hll_sketch_agg("user_email", HLL_LG_K).alias("viewers")
    )
    files = fresh.select("drop_file").distinct()
    store.commit(append={"daily_results": days, "counted_files": files}, since=since, relies_on=["counted_files"])


def trailing_figures(store: TableStore, spans: Sequence[int] = (7, 28)) -> DataFrame:
    """For every day with a session and every span: sessions, mean size and estimated viewers of the days up to it."""
    merged = [F.sum("sessions").alias("sessions"), F.sum("size_mb").alias("size_mb"), F.hll_union_agg("viewers").alias("viewers")]
    daily = store.read("daily_results").groupBy("day").agg(*merged)
    span = F.explode(F.array(*[F.lit(n) for n in spans])).alias("days")
    later = daily.select("*", span).withColumn("day", F.explode(F.sequence("day", F.date_add("day", F.col("days") - 1))))
    figures = later.join(store.read("daily_results").select("day").distinct(), "day", "left_semi").groupBy("day", "days").agg(*merged)
    users = F.coalesce(F.hll_sketch_estimate("viewers"), F.lit(0)).cast("double")
    return figures.select("day", "days", "sessions", (F.col("size_mb") / F.col("sessions") / 1024).alias("mean_size_gb"), users.alias("users_estimate"))


# --- Reference SQL (DuckDB, over the raw feed tables), with exact numbers of viewers ---

EXACT_TRAILING_FIGURES_SQL = """WITH rows AS (
  SELECT try_strptime(substr(start_at, 1, 10) || ' ' || substr(start_at, 12, 8), '%Y-%m-%d %H:%M:%S')::DATE AS day, size_mb, user_email FROM streams),
asked AS (SELECT day, unnest([7, 28]) AS days FROM (SELECT DISTINCT day FROM rows WHERE day IS NOT NULL))
SELECT a.day, a.days, count(*) AS sessions, sum(size_mb) / count(*) / 1024 AS mean_size_gb, count(DISTINCT user_email) AS users
FROM asked a JOIN rows r ON r.day <= a.day AND r.day > a.day - a.days GROUP BY 1, 2"""
