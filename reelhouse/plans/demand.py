"""How often each title will be watched in the coming days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.plans.sessions import start_time
from reelhouse.session import written_once


def title_demand_forecast(streams: DataFrame, movies: DataFrame, cut: str, days: int = 7, weeks: int = 8) -> DataFrame:
    """Expected sessions of every catalogue title on each of the ``days`` from ``cut`` on.

    Learned from the ``weeks`` before ``cut``: the median number of all sessions on
    that weekday, times the title's share of all sessions. Single titles are
    too rarely watched to have weekdays of their own, and the median keeps
    holidays from passing for the usual. A title without sessions gets 0, and so does
    a weekday that the weeks before do not hold.
    """
    first = F.lit(cut).cast("date")
    rows = streams.select(F.col("movie_title").alias("title"), start_time(streams).cast("date").alias("day"))
    rows = rows.where((F.col("day") < first) & (F.col("day") >= F.date_sub(first, 7 * weeks)))
    catalogue = movies.select("title").distinct()
    counts = written_once(rows.join(catalogue, "title", "left_semi").groupBy("title", "day").agg(F.count(F.lit(1)).alias("n")), "title-days")

    weekday = F.weekday("day").alias("weekday")
    by_day = counts.groupBy("day").agg(F.sum("n").alias("n"))
    usual = by_day.groupBy(weekday).agg(F.median("n").alias("usual"), F.sum("n").alias("seen"))
    # At most seven rows.
    usual = usual.withColumn("seen", F.sum("seen").over(Window.partitionBy()))
    titles = catalogue.join(counts.groupBy("title").agg(F.sum("n").alias("watched")), "title", "left")
    asked = titles.withColumn("day", F.explode(F.sequence(first, F.date_add(first, days - 1)))).withColumn("weekday", F.weekday("day"))
    forecast = F.coalesce(F.col("usual") * F.col("watched") / F.col("seen"), F.lit(0.0))
    return asked.join(usual, "weekday", "left").select("title", "day", forecast.alias("sessions_forecast"))
