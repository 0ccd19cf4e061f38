"""The history of the vendor's book catalogue, one row per version.

The vendor sends its whole catalogue every night. A version is a run of
consecutive nights that list a book with the same values; it holds from its
first night until the first that no longer lists it so. New nights are added to
the stored versions without reading old snapshots again: what a version says
about the night before is all that a new one is compared with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions import review_title, text_date
from reelhouse.operators.asof import latest_before
from reelhouse.operators.keys import refused_batches
from reelhouse.operators.snapshots import accepted_rows
from reelhouse.plans.catalog import BOOK_NIGHTS_SQL, BOOK_VALUES, book_rows
from reelhouse.plans.reviews import with_review_id
from reelhouse.session import written_once
from reelhouse.sources.store import TableStore

VERSION = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("pages", T.IntegerType()),
        T.StructField("author", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
        T.StructField("ended_by", T.StringType()),
    ]
)
TABLES = {
    # Versions that have ended are only ever added to, unless a night arrives late.
    "ended_versions": VERSION,
    "open_versions": VERSION,
    "book_snapshots": T.StructType([T.StructField("night", T.DateType()), T.StructField("refused", T.BooleanType())]),
}


def open_history(spark: SparkSession, path: str) -> TableStore:
    """The stored history at ``path``."""
    return TableStore(spark, path, TABLES)


def add_nights(books: DataFrame, store: TableStore) -> None:
    """Add snapshots that were not applied yet, of any number of nights in any order.

    A night with a missing or repeated name is refused whole and recorded in
    ``book_snapshots``; a corrected delivery of it may follow. A night that
    was applied before changes nothing. One that arrives after newer nights takes
    its place among them.
    """
    since = store.state()
    known = store.read("book_snapshots")
    applied = sorted(row.night for row in known.where("not refused").select("night").distinct().collect())
    rows = book_rows(books).where(F.col("drop_date").isNotNull() & ~F.col("drop_date").isin(applied))
    refused = refused_batches(rows, "name", ["drop_date"]).select(F.col("drop_date").alias("night"), F.lit(True).alias("refused"))
    accepted = written_once(accepted_rows(rows, "name", "drop_date"), "book-nights")
    fresh = sorted(row.drop_date for row in accepted.select("drop_date").distinct().collect())
    nights = refused.join(known, ["night", "refused"], "left_anti").unionByName(
        store.spark.createDataFrame([(night, False) for night in fresh], TABLES["book_snapshots"])
    )
    if not fresh:
        store.commit(append={"book_snapshots": nights}, since=since)
        return

    ended, current = store.read("ended_versions"), store.read("open_versions")
    touched = F.col("valid_to") > F.lit(fresh[0])
    versions = _extended(current.unionByName(ended.where(touched)), accepted, applied, fresh)
    versions = written_once(versions, "book-versions")
    done, still = versions.where("valid_to is not null"), versions.where("valid_to is null")
    late = bool(applied) and fresh[0] < applied[-1]
    if late:
        store.commit(replace={"ended_versions": ended.where(~touched).unionByName(done), "open_versions": still}, append={"book_snapshots": nights}, since=since)
    else:
        store.commit(replace={"open_versions": still}, append={"ended_versions": done, "book_snapshots": nights}, since=since)


def _extended(versions: DataFrame, accepted: DataFrame, applied: list[dt.date], fresh: list[dt.date]) -> DataFrame:
    """Versions after adding ``fresh`` nights to those that hold on the night before the first of them, or later."""
    before = [night for night in applied if night < fresh[0]][-1:]
    later = [night for night in applied if night > fresh[0]]
    nights = F.array(*[F.lit(night) for night in sorted({*before, *later, *fresh})])
    old = F.array(*[F.lit(night) for night in before + later]).cast("array<date>")
    # What stored versions say about those nights, one row each; the first keeps the date the version began.
    holds = F.filter(old, lambda n: (n >= F.col("valid_from")) & (F.col("valid_to").isNull() | (n < F.col("valid_to"))))
    listed = versions.select("name", *BOOK_VALUES, "valid_from", F.posexplode(holds).alias("k", "night"))
    began = F.when(F.col("k") == 0, F.col("valid_from")).otherwise(F.col("night")).alias("began")
    rows = listed.select("name", *BOOK_VALUES, "night", began).unionByName(
        accepted.select("name", *BOOK_VALUES, F.col("drop_date").alias("night"), F.col("drop_date").alias("began"))
    )

    # Runs of consecutive nights with equal values; a name has at most one row per night.
    rows = rows.select("name", F.struct(*BOOK_VALUES).alias("values"), "began", F.array_position(nights, F.col("night")).alias("place"))
    by_name = Window.partitionBy("name").orderBy("place")
    goes_on = (F.lag("place").over(by_name) == F.col("place") - 1) & F.lag("values").over(by_name).eqNullSafe(F.col("values"))
    numbered = rows.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("starts").over(by_name))
    runs = numbered.groupBy("name", "run").agg(
        F.any_value("values").alias("values"), F.min("began").alias("valid_from"), F.min("place").alias("first"), F.max("place").alias("last")
    )
    valid_to = F.get(nights, F.col("last").cast("int"))
    listed_then = F.lead("first").over(Window.partitionBy("name").orderBy("run")) == F.col("last") + 1
    ended_by = F.when(valid_to.isNull(), None).when(listed_then, "changed").otherwise("deleted")
    return runs.select("name", "values.*", "valid_from", valid_to.alias("valid_to"), ended_by.alias("ended_by"))


def book_history(store: TableStore) -> DataFrame:
    """All versions, ended and current."""
    return store.read("ended_versions").unionByName(store.read("open_versions"))


def refused_snapshots(store: TableStore) -> DataFrame:
    """Nights of which no delivery could be applied."""
    nights = store.read("book_snapshots")
    return nights.where("refused").select("night").distinct().join(nights.where("not refused").select("night"), "night", "left_anti")


def reviewed_versions(reviews: DataFrame, versions: DataFrame) -> DataFrame:
    """Each book that a review mentions, with the vendor's data that held on the day the review was last written.

    Reviews spell names in upper case, so one mention may mean several
    books. Books that the vendor did not list on that day have no row. Each
    name and day is looked up once, however many reviews ask for it.
    """
    day = text_date(F.coalesce("updated", "created")).alias("review_day")
    docs = with_review_id(reviews).select("review_id", day, "books").where("review_day is not null").dropDuplicates(["review_id"])
    mentioned = docs.select("review_id", "review_day", F.explode("books.metadata").alias("book"))
    mentioned = mentioned.select("review_id", "review_day", F.col("book.title").alias("spelled"), F.col("book.pages").alias("review_pages"))
    mentioned = written_once(mentioned.where("spelled is not null"), "reviewed-books")

    names = versions.select("name").distinct().withColumn("spelled", review_title("name"))
    asked = mentioned.select("spelled", "review_day").distinct().join(names, "spelled")
    held = latest_before(asked, "name", "review_day", versions, "valid_from").select("review_day", "held.*")
    held = held.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("review_day"))).withColumn("spelled", review_title("name"))
    return mentioned.join(held, ["spelled", "review_day"]).select("review_id", "review_day", "review_pages", "name", *BOOK_VALUES, "valid_from")


# --- Reference SQL (DuckDB, over the raw feed tables) ---------------------------

VENDOR_BOOK_HISTORY_SQL = f"""WITH {BOOK_NIGHTS_SQL},
nights AS (SELECT drop_date, row_number() OVER (ORDER BY drop_date) AS place FROM (SELECT DISTINCT drop_date FROM acc)),
placed AS (SELECT acc.*, place FROM acc JOIN nights USING (drop_date)),
marked AS (SELECT *, CASE WHEN lag(place) OVER w = place - 1 AND pages IS NOT DISTINCT FROM lag(pages) OVER w
                           AND author IS NOT DISTINCT FROM lag(author) OVER w AND publisher IS NOT DISTINCT FROM lag(publisher) OVER w
                          THEN 0 ELSE 1 END AS starts FROM placed WINDOW w AS (PARTITION BY name ORDER BY place)),
runs AS (SELECT name, any_value(pages) AS pages, any_value(author) AS author, any_value(publisher) AS publisher,
                min(drop_date) AS valid_from, max(place) AS last
         FROM (SELECT *, sum(starts) OVER (PARTITION BY name ORDER BY place) AS run FROM marked) GROUP BY name, run)
SELECT r.name, r.pages, r.author, r.publisher, r.valid_from, n.drop_date AS valid_to,
       CASE WHEN n.drop_date IS NULL THEN NULL WHEN p.name IS NULL THEN 'deleted' ELSE 'changed' END AS ended_by
FROM runs r LEFT JOIN nights n ON n.place = r.last + 1 LEFT JOIN placed p ON p.name = r.name AND p.place = r.last + 1"""


# The review's own id is left out: it only tells reviews apart.
REVIEWED_VERSIONS_SQL = f"""WITH versions AS ({VENDOR_BOOK_HISTORY_SQL}),
docs AS (SELECT DISTINCT content, rating, books, movies, updated, created FROM reviews),
said AS (SELECT try_strptime(substr(coalesce(updated, created), 1, 10), '%Y-%m-%d')::DATE AS review_day, unnest(books).metadata AS book FROM docs)
SELECT review_day, book.pages AS review_pages, name, pages, author, publisher, valid_from
FROM said JOIN versions ON upper(replace(name, 'ß', 'SS')) = book.title AND valid_from <= review_day AND (valid_to > review_day OR valid_to IS NULL)"""
