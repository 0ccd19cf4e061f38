"""Session facts, newest reviews and audiences on small tables made up here."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.operators import overlaps
from reelhouse.plans import audience, reviews
from reelhouse.schemas import REVIEW_DOC
from reelhouse.sources.tables import FeedTables

STREAMS = "movie_title string, user_email string, size_mb double, start_at string, end_at string, drop_file string"
NOON, ONE, TWO = "2021-12-25T12:00:00.000+01:00", "2021-12-25T13:00:00.000+01:00", "2021-12-26T14:00:00Z"


@pytest.fixture()
def feeds(spark):
    users = spark.createDataFrame([("a@x",), ("b@x",), ("b@x",)], "email string")
    movies = spark.createDataFrame(
        [("Straße", 60, "de"), ("Dune", 100, "en"), ("Solo", None, "en"), ("SOLO", 90, "fr")], "title string, duration_mins long, original_language string"
    )
    docs = spark.createDataFrame(
        [(("x",), None, [("1", ("B", "9"))], [(1, "STRASSE")], None, "2021-01-01"), (("y",), None, [], [(2, "DUNE")], None, "2021-01-01")], REVIEW_DOC
    )
    return users, movies, docs


def test_the_newest_version_of_a_review_stays(spark):
    def doc(text, rating, updated, movies=((1, "DUNE"),)):
        return ((text,), rating, [], list(movies), updated, "2021-01-01")

    docs = [
        doc("a", (3, "THREE"), None), doc("a", (1, "ONE"), "2021-02-01"), doc("a", (1, "ONE"), "2021-02-01"), doc("a", (5, None), "2021-01-31"),
        doc("b", None, "2021-02-01"), doc("b", (None, "x"), "2021-02-01"), doc("b", (2, None), "2021-02-01"), doc("b", (2, "TWO"), "2021-02-01"),
        doc(None, None, None), doc("a", (4, "FOUR"), None, movies=()), doc(None, None, None),
    ]
    for order in (docs, docs[::-1]):
        found = reviews.latest_reviews(spark.createDataFrame(order, REVIEW_DOC)).collect()
        assert {(r.text, len(r.movies)): (r.rate, r.label, r.updated, r.versions) for r in found} == {
            ("a", 1): (1, "ONE", "2021-02-01", 3), ("b", 1): (2, "TWO", "2021-02-01", 4), (None, 1): (None, None, None, 1), ("a", 0): (4, "FOUR", None, 1),
        }
        assert len(found) == 4


def test_shared_members_match_counting_each_pair(spark, monkeypatch):
    monkeypatch.setattr(overlaps, "COUNTED", 50)
    monkeypatch.setattr(overlaps, "KEPT", 100)
    dice = random.Random(1)
    sets = [sorted(dice.sample(range(40), dice.randint(0, 30))) for _ in range(60)]
    rows = overlaps.shared_members(spark.createDataFrame([(s,) for s in sets], "items array<int>").repartition(3), "items").collect()
    wanted = Counter((a, b) for s in sets for a in s for b in s if a <= b)
    assert {(r.a, r.b): r.members for r in rows} == wanted


def test_recommendations_are_new_to_the_viewer_and_hit_what_they_watch_next(spark, sf001):
    cut = "2022-01-03 00:00:00"
    feeds = FeedTables(spark, sf001)
    titles = {r.title for r in feeds.movies().collect()}
    timed = jobs.session_times(spark, sf001).where("user_email is not null and start_ts is not null").collect()
    seen: dict = {}
    for row in timed:
        if row.movie_title in titles:
            key = (row.user_email, row.movie_title)
            seen[key] = min(seen.get(key, row.start_ts), row.start_ts)
    past = {key for key, start in seen.items() if str(start) < cut}
    future, viewers = seen.keys() - past, {user for user, _ in past}
    rows = jobs.movie_recommendations(spark, sf001).collect()
    assert Counter(r.user_email for r in rows) == dict.fromkeys(viewers, 10)
    assert {(r.user_email, r["rank"]) for r in rows} == {(user, rank) for user in viewers for rank in range(1, 11)}
    picked = {(r.user_email, r.title) for r in rows}
    assert len(picked) == len(rows) and not picked & past and {title for _, title in picked} <= titles
    popular = [title for title, _ in Counter(title for _, title in sorted(past)).most_common()]
    plain = {(user, title) for user in viewers for title in [t for t in popular if (user, t) not in past][:10]}
    assert len(picked & future) >= len(plain & future) / 2


def test_few_titles_are_recommended_as_far_as_they_go(spark):
    movies = spark.createDataFrame([("A",), ("B",), ("C",)], "title string")
    streams = spark.createDataFrame([("A", "x", 1.0, NOON, ONE, "f"), ("B", "y", 1.0, NOON, ONE, "f"), ("A", "y", 1.0, NOON, ONE, "f"), ("C", "z", 1.0, "?", ONE, "f")], STREAMS)
    rows = audience.movie_recommendations(streams, movies, "2022-01-01 00:00:00").orderBy("user_email", "rank").collect()
    assert [tuple(r) for r in rows] == [("x", 1, "B"), ("x", 2, "C"), ("y", 1, "C")]
    assert audience.movie_recommendations(streams.where(F.lit(False)), movies, "2022-01-01 00:00:00").count() == 0
