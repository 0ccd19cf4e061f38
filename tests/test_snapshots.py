"""Applying vendor nights one at a time agrees with the all-nights closed form."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelhouse.operators.keys import refused_batches
from reelhouse.operators.merge import changed_rows, replace_children, upsert_by_key
from reelhouse.plans import catalog, loads
from reelhouse.sources.tables import FeedTables

from .compare import assert_same_bag

BOOK_COLS = ["name", "pages", "author", "publisher"]


def test_night_by_night_upserts_match_closed_form(spark, sf0001):
    books = FeedTables(spark, sf0001).books().select("drop_date", *BOOK_COLS).withColumn("pages", F.col("pages").cast("int"))
    refused = {r.drop_date for r in refused_batches(books, "name", ["drop_date"]).collect()}
    increments = catalog.book_snapshot_increment(books)
    nights = sorted(r.drop_date for r in books.select("drop_date").distinct().collect())
    state = spark.createDataFrame([], "name string, pages int, author string, publisher string")
    for night in nights:
        snapshot = books.where(F.col("drop_date") == night).select(*BOOK_COLS)
        if night in refused:
            continue
        delta = changed_rows(state, snapshot, "name")
        expected = increments.where(F.col("drop_date") == night).select(*BOOK_COLS)
        assert_same_bag(delta.collect(), expected.collect(), f"increment {night}")
        # Small test tables: materialise each night's state to keep the plan short.
        state = spark.createDataFrame(upsert_by_key(state, delta, "name").collect(), state.schema)
    assert_same_bag(state.collect(), catalog.current_books(books).select(*BOOK_COLS).collect(), "final table")


def test_replace_children_swaps_whole_sets(spark):
    # Made-up parent and child rows.
    old = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "parent string, v int")
    new = spark.createDataFrame([("a", 9)], "parent string, v int")
    reloaded = spark.createDataFrame([("a",), ("c",)], "parent string")
    got = sorted(map(tuple, replace_children(old, new, reloaded, "parent").collect()))
    assert got == [("a", 9), ("b", 3)]


def test_applied_increments_leave_the_current_catalogue(spark, sf0001, scratch):
    """Nights applied in two runs give the same tables as all nights at once."""
    feeds, store = FeedTables(spark, sf0001), loads.open_store(spark, f"{scratch}/store")
    early = F.col("drop_date") <= F.lit("2021-12-28").cast("date")
    counted = {"books": 0, "authors": 0}
    for part in (early, ~early):
        counted["books"] += catalog.apply_book_snapshots(feeds.books().where(part), store).count()
        counted["authors"] += catalog.apply_author_snapshots(feeds.authors().where(part), store).count()
    assert counted["books"] == catalog.book_snapshot_increment(feeds.books()).count()
    assert counted["authors"] == catalog.author_snapshot_increment(feeds.authors()).count()
    expected = {
        "books": catalog.current_books(feeds.books()),
        "authors": catalog.current_authors(feeds.authors()),
        "nationalities": catalog.current_nationalities(feeds.authors()),
    }
    for name, rows in expected.items():
        assert sorted(map(str, store.read(name).collect())) == sorted(map(str, rows.select(store.read(name).columns).collect()))
