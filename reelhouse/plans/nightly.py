"""A stored report that gains one row a night.

Each night's delivery is added to the feeds stored so far, and the recurring
business questions are answered from all of them. What the answers need of a
delivery is worked out once, when it arrives, and stored beside the feeds: times of
sessions, how often each size occurs, and which titles reviews mention. Later nights
add up these results instead of reading all earlier rows again.

Feeds, results and the report's new row are published in one commit: a night that
failed midway has left nothing behind, and one that is run again changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions import text_date
from reelhouse.operators.quantiles import exact_median
from reelhouse.plans import adaptations, catalog, reviews, sessions
from reelhouse.session import written_once
from reelhouse.sources.store import TableStore

REPORT = T.StructType(
    [
        T.StructField("night", T.DateType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("book_based_percentage", T.DoubleType()),
        T.StructField("nationality_movies", T.LongType()),
        T.StructField("average_duration", T.DoubleType()),
        T.StructField("median_size_gb", T.DoubleType()),
        T.StructField("half_watchers", T.LongType()),
    ]
)


def arrival_days() -> dict[str, Column]:
    """For each feed that is delivered nightly, the day on which a row arrived; NULL for rows that never count."""
    return {
        "streams": sessions.drop_date(),
        "books": F.col("drop_date"),
        "authors": F.col("drop_date"),
        "reviews": text_date(F.coalesce("updated", "created")),
    }


def by_night(rows: DataFrame, day: Column, nights: list[dt.date], wanted: list[dt.date], purpose: str) -> DataFrame:
    """One feed's rows with the ``night``, of those ``wanted``, whose delivery they belong to: the first from ``day`` on.

    They are stored by night, so that reading one night's delivery does not read the others.
    """
    # The day is the argument of a function, so that it is read from a row once, not once per night.
    first = F.transform(F.array(day), lambda came: F.array_min(F.filter(F.array(*map(F.lit, nights)), lambda night: night >= came)))[0]
    return written_once(rows.withColumn("night", first).where(F.col("night").isin(wanted)), purpose, by="night")


def session_sizes(streams: DataFrame) -> DataFrame:
    """For each size of a session: how many ``sessions`` have it, and their known ``seconds``."""
    return sessions.with_times(streams).groupBy("size_mb").agg(F.count("*").alias("sessions"), F.sum("seconds").alias("seconds"))


def open_report(spark: SparkSession, path: str) -> TableStore:
    """The report and the feeds behind it, stored at ``path``."""
    return TableStore(spark, path, {"nightly_report": REPORT})


def add_night(
    night: dt.date, delivery: Mapping[str, DataFrame], movies: DataFrame, store: TableStore, label: str, month: tuple[str, str], week: tuple[str, str]
) -> None:
    """Add one night's rows of the four feeds, and answer the questions from everything delivered by then.

    ``label`` and ``month`` say which nationality and time the number of adapted
    movies is about, ``week`` the time in which viewers watched at least half.
    """
    since = store.state()
    if not store.read("nightly_report").where(F.col("night") == F.lit(night)).isEmpty():
        return
    # Each delivery is written once, and read back both for the answers and for the store.
    timed = {**delivery, "streams": sessions.with_times(delivery["streams"]).drop("seconds")}
    new = {name: written_once(rows, f"night-{name}") for name, rows in timed.items()}
    results = {
        "session_sizes": session_sizes(new["streams"]),
        "mentions": reviews.mentions(new["reviews"]),
        "titles_with_books": adaptations.titles_with_books(new["reviews"]),
    }
    new |= {name: written_once(rows, f"night-{name}") for name, rows in results.items()}
    known = {name: store.read(name).unionByName(rows) if store.exists(name) else rows for name, rows in new.items()}

    streams, books, authors = known["streams"], catalog.current_books(known["books"]), catalog.current_authors(known["authors"])
    nationalities = catalog.current_nationalities(known["authors"])
    sizes = known["session_sizes"]
    count, seconds = sizes.agg(F.coalesce(F.sum("sessions"), F.lit(0)), F.sum("seconds")).first()
    adapted = adaptations.mentioned_adaptations(streams, known["mentions"], books, authors, nationalities, label, *month)
    row = (
        night,
        count,
        adaptations.share_of_titles(streams, known["titles_with_books"]).first()[0],
        adapted.agg(F.count_distinct("movie_title")).first()[0],
        None if seconds is None else seconds / count,
        exact_median(sizes.where(F.col("size_mb").isNotNull()), "size_mb", times="sessions").select(F.col("median") / 1024).first()[0],
        sessions.users_at_least_half(streams, movies, *week).first()[0],
    )
    store.commit(append={**new, "nightly_report": store.spark.createDataFrame([row], REPORT)}, since=since, relies_on=[*new, "nightly_report"])
