"""A hand-worked set of feed files: loads, answers to every question, and second batches.

All people, titles and books below are made up for the test.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.plans import adaptations, catalog, loads, sessions
from reelhouse.sources.files import read_json_feed

USERS_CSV = """first_name,last_name,email
Ada,Ames,a@example.com
Bo,O'Neil,b@example.com
Cy,Cole,c@example.com
"""

MOVIES_CSV = """title,duration_mins,original_language,size_mb
Alpha,120,English,1000
"Beta, Again",60,French,500
Gam·ma,90,Thai,700
Delta,100,Zulu,900
Omega,80,Dutch,600
"""

STREAMS_CSV = """movie_title,user_email,size_mb,start_at,end_at
Alpha,a@example.com,1024,2021-12-25T07:00:00.000+01:00,2021-12-25T08:00:00.000+01:00
Alpha,a@example.com,512,2021-12-25T09:00:00.000+01:00,2021-12-25T10:30:00.000+01:00
Alpha,b@example.com,2048,2021-12-25T06:00:00.000+01:00,2021-12-25T07:30:00.000+01:00
Alpha,c@example.com,256,2021-12-25T12:00:00.000+01:00,2021-12-25T12:10:00.000+01:00
"Beta, Again",c@example.com,256,2021-12-31T23:59:30.000+01:00,2022-01-01T00:49:30.000+01:00
Gam·ma,c@example.com,8192,2021-11-30T23:00:00.900-05:00,2021-12-01T00:00:00.100-05:00
Delta,a@example.com,1024,2021-12-10T10:00:00.000+01:00,2021-12-10T10:40:00.000+01:00
"""

BOOKS_JSON = """[{"name": "One", "pages": 100, "author": "Ann", "publisher": "P"},
 {"name": "Two", "pages": 200, "author": "Ann", "publisher": "P"},
 {"name": "Three", "pages": 300, "author": "Ben", "publisher": "Q"}]"""

AUTHORS_JSON = """[{"metadata": {"name": "Ann", "birth_date": "1950-01-01", "died_at": null},
  "nationalities": [{"id": "1", "label": "Singaporeans", "slug": "sg"}, {"id": "2", "label": "Danes", "slug": "dk"},
                    {"id": null, "label": "", "slug": ""}, {"id": null, "label": "None", "slug": ""}]},
 {"metadata": {"name": "Ben", "birth_date": "1900-01-01", "died_at": "1980-01-01"},
  "nationalities": [{"id": "2", "label": "Danes", "slug": "dk"}, {"id": "3", "label": null, "slug": null}]},
 {"metadata": {"name": "Cat", "birth_date": null, "died_at": null}, "nationalities": []},
 {"metadata": {"name": null, "birth_date": null, "died_at": null},
  "nationalities": [{"id": "1", "label": "Singaporeans", "slug": "sg"}]}]"""

REVIEWS_JSON = """[{"content": {"text": "r1"}, "rating": {"rate": 5, "label": "FIVE"}, "created": "2021-01-01", "updated": "2021-01-02",
  "books": [{"id": "1", "metadata": {"title": "ONE", "pages": "100"}}, {"id": "2", "metadata": {"title": "TWO", "pages": 200}},
            {"id": "3", "metadata": {"title": "THREE", "pages": "300"}}],
  "movies": [{"id": 1, "title": "ALPHA"}]},
 {"content": {"text": "r2"}, "rating": {"rate": 3, "label": "THREE"}, "created": "2021-02-01", "updated": "2021-02-01",
  "books": [{"id": "1", "metadata": {"title": "ONE", "pages": "100"}}],
  "movies": [{"id": 2, "title": "BETA, AGAIN"}, {"id": 3, "title": "GAM·MA"}]},
 {"content": {"text": "r3"}, "rating": {"rate": 1, "label": "ONE"}, "created": "2021-03-01", "updated": "2021-03-01",
  "books": [], "movies": [{"id": 4, "title": "DELTA"}]}]"""


def _put(root: str, rel: str, text: str) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def _first_batch(root: str) -> None:
    _put(root, "inbox/users/users_1.csv", USERS_CSV)
    _put(root, "inbox/movies/movies_1.csv", MOVIES_CSV)
    _put(root, "inbox/streams/20211225/streams_1.csv", STREAMS_CSV)
    _put(root, "inbox/books/books_2021-12-27.json", BOOKS_JSON)
    _put(root, "inbox/authors/authors_2021-12-27.json", AUTHORS_JSON)
    _put(root, "inbox/reviews/reviews_1.json", REVIEWS_JSON)


def _counts(store) -> dict:
    return {r.table_name: r.row_count for r in loads.table_counts(store).collect()}


FIRST_COUNTS = {
    "users": 3,
    "movies": 5,
    "streams": 7,
    "books": 3,
    "authors": 3,
    "nationalities": 4,
    "reviews": 3,
    "reviews_books": 4,
    "reviews_movies": 4,
}


@pytest.fixture()
def loaded(spark, scratch):
    root = scratch.split(":", 1)[-1]
    _first_batch(root)
    store = loads.open_store(spark, f"{root}/store")
    counts, reports = loads.load_all(spark, root, store)
    return root, store, counts, reports


def test_first_load_counts(loaded):
    root, store, counts, reports = loaded
    assert {r.table_name: r.row_count for r in counts.collect()} == FIRST_COUNTS
    assert [r.status for r in reports] == ["loaded"] * 6
    nat = store.read("nationalities").where(F.col("label").isNull()).count()
    assert nat == 1


def test_rerun_with_no_new_files_changes_nothing(spark, loaded):
    root, store, _, _ = loaded
    _, reports = loads.load_all(spark, root, store)
    assert _counts(store) == FIRST_COUNTS
    assert all(r.status == "nothing new" for r in reports)


def test_absent_feeds_are_skipped(spark, scratch):
    root = scratch.split(":", 1)[-1]
    _put(root, "inbox/movies/movies_1.csv", MOVIES_CSV)
    store = loads.open_store(spark, f"{root}/store")
    counts, reports = loads.load_all(spark, root, store)
    got = {r.table_name: r.row_count for r in counts.collect()}
    assert got == {**{k: 0 for k in FIRST_COUNTS}, "movies": 5}
    assert [r.status for r in reports] == ["absent", "loaded", "absent", "absent", "absent", "absent"]


def _answers(spark, root, store):
    streams, users, movies = store.read("streams"), store.read("users"), store.read("movies")
    docs = read_json_feed(spark, f"{root}/archive/reviews", schemas.REVIEW_DOC, root).drop("source_file")
    books, authors, nats = store.read("books"), store.read("authors"), store.read("nationalities")
    lo, hi = "2021-12-25 07:00:00", "2021-12-25 12:00:00"
    return {
        "share": adaptations.book_based_share(streams, docs).first()[0],
        "q2": [tuple(r) for r in sessions.sessions_started_in_window(streams, users, "Alpha", lo, hi).collect()],
        "q2b": sessions.users_affected_by_outage(streams, users, "Alpha", lo, hi).first()[0],
        "q3": [
            tuple(r)
            for r in adaptations.adaptations_by_nationality(
                streams, docs, books, authors, nats, "Singaporeans", "2021-12-01 00:00:00", "2021-12-31 23:59:00"
            ).collect()
        ],
        "q3b": adaptations.movie_count_by_nationality(
            streams, docs, books, authors, nats, "Singaporeans", "2021-12-01 00:00:00", "2022-01-01 00:00:00"
        ).first()[0],
        "q4": sessions.average_duration(streams).first()[0],
        "q5": sessions.mean_size_gb(streams).first()[0],
        "q5b": sessions.median_size_gb(streams).first()[0],
        "q6": sessions.sessions_over_half(streams, movies, "2021-12-25 00:00:00", "2021-12-31 23:59:00").first()[0],
        "q6b": sessions.users_at_least_half(streams, movies, "2021-12-25 00:00:00", "2022-01-01 00:00:00").first()[0],
    }


def test_answers_as_computed_and_as_asked(spark, loaded):
    root, store, _, _ = loaded
    a = _answers(spark, root, store)
    assert a["share"] == pytest.approx(75.0)
    assert sorted(a["q2"]) == [("Ada", "Ames", "a@example.com")] * 2
    assert a["q2b"] == 2
    assert a["q3"] == [("Alpha", "ALPHA", "ONE"), ("Alpha", "ALPHA", "TWO")] or sorted(a["q3"]) == [
        ("Alpha", "ALPHA", "ONE"),
        ("Alpha", "ALPHA", "TWO"),
    ]
    assert a["q3b"] == 2
    assert a["q4"] == pytest.approx(3428.571429)
    assert a["q5"] == pytest.approx(1.857143, abs=1e-6)
    assert a["q5b"] == pytest.approx(1.0)
    assert a["q6"] == 2
    assert a["q6b"] == 3


def test_books_second_night_upserts_and_keeps_others(spark, loaded):
    root, store, _, _ = loaded
    _put(root, "inbox/books/books_2021-12-28.json",
         '[{"name": "One", "pages": 111, "author": "Ann", "publisher": "P"},'
         ' {"name": "Four", "pages": 400, "author": "Cat", "publisher": "R"}]')
    assert loads.load_books(spark, root, store).status == "loaded"
    books = {r.name: r.pages for r in store.read("books").collect()}
    assert books == {"One": 111, "Two": 200, "Three": 300, "Four": 400}


def test_books_night_with_repeated_name_is_refused(spark, loaded):
    root, store, _, _ = loaded
    _put(root, "inbox/books/books_2021-12-28.json",
         '[{"name": "One", "pages": 1, "author": "Ann", "publisher": "P"},'
         ' {"name": "One", "pages": 2, "author": "Ann", "publisher": "P"}]')
    report = loads.load_books(spark, root, store)
    assert report.refused == ["books_2021-12-28.json"]
    assert {r.name: r.pages for r in store.read("books").collect()} == {"One": 100, "Two": 200, "Three": 300}


def test_author_reloaded_with_only_placeholders_loses_nationalities(spark, loaded):
    root, store, _, _ = loaded
    _put(root, "inbox/authors/authors_2021-12-28.json",
         '[{"metadata": {"name": "Ann", "birth_date": "1950-01-01", "died_at": null},'
         '  "nationalities": [{"id": null, "label": "", "slug": ""}]}]')
    loads.load_authors(spark, root, store)
    nats = store.read("nationalities").collect()
    assert sorted(r.author for r in nats) == ["Ben", "Ben"]
    assert store.read("authors").count() == 3


def test_reviews_redelivered_under_new_path_add_nothing(spark, loaded):
    root, store, _, _ = loaded
    _put(root, "inbox/reviews/reviews_2.json", REVIEWS_JSON)
    loads.load_reviews(spark, root, store)
    c = _counts(store)
    assert (c["reviews"], c["reviews_books"], c["reviews_movies"]) == (3, 4, 4)


def test_session_file_resent_under_new_path_is_appended(spark, loaded):
    root, store, _, _ = loaded
    _put(root, "inbox/streams/20211226/streams_1_resent.csv", STREAMS_CSV)
    loads.load_streams(spark, root, store)
    assert _counts(store)["streams"] == 14


def test_session_file_with_unknown_email_is_refused_whole(spark, loaded):
    root, store, _, _ = loaded
    _put(root, "inbox/streams/20211226/streams_2.csv",
         "movie_title,user_email,size_mb,start_at,end_at\n"
         "Alpha,a@example.com,1,2021-12-26T07:00:00,2021-12-26T08:00:00\n"
         "Alpha,zed@example.com,1,2021-12-26T07:00:00,2021-12-26T08:00:00\n")
    report = loads.load_streams(spark, root, store)
    assert report.refused == ["inbox/streams/20211226/streams_2.csv"]
    assert _counts(store)["streams"] == 7


def test_session_with_empty_email_is_accepted(spark, loaded):
    root, store, _, _ = loaded
    _put(root, "inbox/streams/20211226/streams_3.csv",
         "movie_title,user_email,size_mb,start_at,end_at\nAlpha,,1,2021-12-26T07:00:00,2021-12-26T08:00:00\n")
    loads.load_streams(spark, root, store)
    assert _counts(store)["streams"] == 8


def test_users_refresh_that_drops_a_viewer_is_refused(spark, loaded):
    root, store, _, _ = loaded
    _put(root, "inbox/users/users_2.csv", "first_name,last_name,email\nAda,Ames,a@example.com\nBo,O'Neil,b@example.com\n")
    report = loads.load_users(spark, root, store)
    assert report.status == "refused" and report.refused == ["inbox/users/users_2.csv"]
    assert [(r.key, r.reason) for r in store.read("refused_keys").collect()] == [("c@example.com", "sessions lose their user")]
    assert _counts(store)["users"] == 3


def test_csv_keeps_quotes_padding_and_na(spark, scratch):
    root = scratch.split(":", 1)[-1]
    _put(root, "inbox/users/u.csv", 'first_name,last_name,email\n" Ann ","O""Hara",x@example.com\nNA,,y@example.com\n')
    store = loads.open_store(spark, f"{root}/store")
    loads.load_users(spark, root, store)
    rows = sorted(tuple(r) for r in store.read("users").collect())
    assert rows == [(" Ann ", 'O"Hara', "x@example.com"), ("NA", None, "y@example.com")]


def test_movies_with_text_in_a_number_are_refused(spark, scratch):
    root = scratch.split(":", 1)[-1]
    _put(root, "inbox/movies/m.csv", "title,duration_mins,original_language,size_mb\nA,90,English,x1\n")
    store = loads.open_store(spark, f"{root}/store")
    assert loads.load_movies(spark, root, store).status == "refused"
    assert store.read("movies").count() == 0


def test_current_catalogue_matches_loaded_tables(spark, loaded):
    root, store, _, _ = loaded
    books = read_json_feed(spark, f"{root}/archive/books", schemas.BOOK_DOC, root).withColumn(
        "drop_date", F.lit("2021-12-27").cast("date")
    )
    assert sorted(map(tuple, catalog.current_books(books).collect())) == sorted(
        map(tuple, store.read("books").collect())
    )


def test_rerun_opens_no_file_and_finds_them_archived(spark, loaded):
    root, _, _, _ = loaded
    assert [len(files) for _, _, files in os.walk(f"{root}/inbox") if files] == []
    assert os.path.exists(f"{root}/archive/streams/20211225/streams_1.csv")


def test_clean_refresh_loads_after_a_refused_one(spark, loaded):
    root, store, _, _ = loaded
    _put(root, "inbox/users/users_2.csv", USERS_CSV + "Ada,Again,a@example.com\n")
    os.utime(f"{root}/inbox/users/users_2.csv", (1, 1))
    _put(root, "inbox/users/users_3.csv", USERS_CSV + "Di,Dunn,d@example.com\n")
    report = loads.load_users(spark, root, store)
    assert (report.status, report.refused) == ("loaded", ["inbox/users/users_2.csv"])
    assert _counts(store)["users"] == 4
    assert os.path.exists(f"{root}/refused/users/users_2.csv")


def test_older_nights_arriving_late_replace_nothing_newer(spark, loaded):
    root, store, _, _ = loaded
    _put(root, "inbox/books/books_2021-12-26.json",
         '[{"name": "One", "pages": 1, "author": "Old", "publisher": "P"}, {"name": "Zero", "pages": 9, "author": "Old", "publisher": "P"}]')
    _put(root, "inbox/authors/authors_2021-12-26.json",
         '[{"metadata": {"name": "Ann", "birth_date": "1", "died_at": null}, "nationalities": []}]')
    loads.load_books(spark, root, store)
    loads.load_authors(spark, root, store)
    assert {r.name: r.pages for r in store.read("books").collect()} == {"One": 100, "Two": 200, "Three": 300, "Zero": 9}
    assert store.read("authors").where("name = 'Ann'").first().birth_date == "1950-01-01"
    assert store.read("nationalities").where("author = 'Ann'").count() == 2


def test_corrupt_file_fails_its_own_feed_only(spark, scratch):
    root = scratch.split(":", 1)[-1]
    _first_batch(root)
    # Deliberately cut off in the middle of a document.
    _put(root, "inbox/books/books_2021-12-28.json", '[{"name": "One", "pa')
    store = loads.open_store(spark, f"{root}/store")
    counts, reports = loads.load_all(spark, root, store)
    assert {r.feed: r.status for r in reports} == {f: "failed" if f == "books" else "loaded" for f in loads.LOADERS}
    assert {r.table_name: r.row_count for r in counts.collect()} == {**FIRST_COUNTS, "books": 0}


def test_sessions_wait_for_users_that_failed(spark, scratch):
    root = scratch.split(":", 1)[-1]
    _first_batch(root)
    # Deliberately a header that does not fit.
    _put(root, "inbox/users/users_1.csv", "a,b\n1,2\n")
    sessions = loads.waiting_files(spark, root, "streams", ".csv")
    store = loads.open_store(spark, f"{root}/store")
    _, reports = loads.load_all(spark, root, store)
    assert {r.feed: r.status for r in reports} == {f: {"users": "failed", "streams": "waiting"}.get(f, "loaded") for f in loads.LOADERS}
    assert loads.waiting_files(spark, root, "streams", ".csv") == sessions

    _put(root, "inbox/users/users_1.csv", USERS_CSV)
    loads.load_all(spark, root, store)
    assert _counts(store) == FIRST_COUNTS


def test_session_files_are_named_below_any_root(spark, scratch):
    root = scratch.split(":", 1)[-1] + "/landing + [a] zone%20"
    _put(root, "inbox/users/u.csv", USERS_CSV)
    _put(root, "inbox/streams/2021 12/s+1 {a}.csv", STREAMS_CSV)
    store = loads.open_store(spark, scratch + "/store")
    loads.load_users(spark, root, store)
    assert loads.load_streams(spark, root, store).detail == {"unparseable_start": 0, "unparseable_end": 0}
    assert [r.drop_file for r in store.read("streams").select("drop_file").distinct().collect()] == ["inbox/streams/2021 12/s+1 {a}.csv"]
