"""Steps that must stay small on large tables: distinct viewers of linked titles, overlaps, popular titles. All rows are made up here."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators import distinct_counts
from reelhouse.operators.intervals import overlapping_pairs
from reelhouse.plans import adaptations


def test_distinct_members_over_several_blocks_and_bitmaps(spark, monkeypatch):
    monkeypatch.setattr(distinct_counts, "BLOCK_PAIRS", 50)
    monkeypatch.setattr(distinct_counts, "MERGED_BYTES", 1 << 16)
    watched = {(item, f"m{member}") for member in range(60) for item in range(member % 4)}
    linked = {(item, group) for group in range(33_000) for item in (group % 3, group % 2)}
    pairs = spark.createDataFrame([*watched, (1, None)], "item int, member string")
    links = spark.createDataFrame([*linked, (9, -1)], "item int, groups int")
    got = {row.groups: row.members for row in distinct_counts.distinct_members(pairs, "item", "member", links, "groups").collect()}
    members = {item: {m for i, m in watched if i == item} for item in range(3)}
    assert got == {group: len(members[group % 3] | members[group % 2]) for group in range(33_000)}


def test_overlaps_across_midnight_take_three_shuffles(spark):
    times = [("a", "2021-12-24 22:00:00", "2021-12-26 01:00:00"), ("a", "2021-12-25 10:00:00", "2021-12-25 11:00:00"),
             ("a", "2021-12-25 11:00:00", "2021-12-25 12:00:00"), ("a", "2021-12-26 00:30:00", "2021-12-26 02:00:00"),
             ("a", "2021-12-26 00:30:00", "2021-12-26 00:40:00"), ("b", "2021-12-24 22:00:00", "2021-12-24 23:00:00")]
    sessions = spark.createDataFrame(times, "u string, s string, e string").select("u", F.col("s").cast("timestamp_ntz").alias("start_ts"), F.col("e").cast("timestamp_ntz").alias("end_ts"))
    pairs = overlapping_pairs(sessions, "u")
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        pairs.explain()
    assert [tuple(row) for row in pairs.collect()] == [("a", 5)]
    assert shown.getvalue().count("Exchange hashpartitioning") <= 3


def test_sessions_of_linked_movies_are_summed_without_a_row_per_viewer(spark):
    times = ("2021-12-25T08:00:00Z", "2021-12-25T09:00:00Z")
    rows = [("Dune", "a@x", *times), ("Dune", "a@x", *times), ("dune", "b@x", *times), ("dune", "a@x", *times), ("Dune", None, *times), ("Solo", "c@x", *times)]
    streams = spark.createDataFrame(rows, "movie_title string, user_email string, start_at string, end_at string")
    reviews = spark.createDataFrame([{"books": [{"metadata": {"title": "SANDS"}}], "movies": [{"title": "DUNE"}]}], schemas.REVIEW_DOC)
    books = spark.createDataFrame([("Sands", "Ann")], "name string, author string")
    reach = adaptations.author_viewing_reach(streams, reviews, books)
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        reach.explain()
    assert [tuple(row) for row in reach.collect()] == [("Ann", 5, 2)]
    assert not [line for line in shown.getvalue().splitlines() if "Exchange hashpartitioning" in line and "user_email" in line]
