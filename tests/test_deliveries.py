"""Results that grow with each delivery: daily results, the nightly report, late rows; and what held on a day."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.operators.asof import latest_before
from reelhouse.plans import adaptations, concurrency, demand, history, nightly, sessions, trailing
from reelhouse.streaming import jobs as streaming

from .compare import assert_same_bag, duck

SESSION = "movie_title string, user_email string, size_mb double, start_at string, end_at string, drop_file string"


def _day(number: int) -> dt.date:
    return dt.date(2021, 12, number)


def _sessions(spark, *rows):
    """Sessions of one title from (viewer, size, day and time of start, file)."""
    return spark.createDataFrame([("Dune", who, size, f"2021-12-{start}", None, file) for who, size, start, file in rows], SESSION)


def test_a_late_file_changes_only_its_own_days(spark, scratch):
    store = trailing.open_results(spark, scratch)
    first = _sessions(spark, ("a", 1024.0, "01T10:00:00Z", "f1"), ("b", None, "09T10:00:00Z", "f1"), ("b", 1.0, "9 Dec", "f1"))
    trailing.count_files(first, store)
    stored = {row.day: row for row in store.read("daily_results").collect()}
    assert set(stored) == {_day(1), _day(9)}
    trailing.count_files(_sessions(spark, ("c", 2048.0, "03T23:59:59Z", "f2"), (None, None, "03T10:00:00Z", "f2")), store)
    # Counted files may come again, with or without new ones.
    trailing.count_files(first, store)
    after = {row.day: row for row in store.read("daily_results").collect()}
    assert {day: after[day] for day in stored} == stored and set(after) - set(stored) == {_day(3)}
    assert store.read("daily_results").count() == 3

    got = {(row.day, row.days): tuple(row)[2:] for row in trailing.trailing_figures(store).collect()}
    assert got == {
        (_day(1), 7): (1, 1.0, 1.0),
        (_day(1), 28): (1, 1.0, 1.0),
        (_day(3), 7): (3, 1.0, 2.0),
        (_day(3), 28): (3, 1.0, 2.0),
        (_day(9), 7): (3, 2 / 3, 2.0),
        (_day(9), 28): (4, 0.75, 3.0),
    }


def test_trailing_audience_is_near_the_exact_one(spark, sf001):
    got = {(row.day, row.days): row for row in jobs.trailing_audience(spark, sf001).collect()}
    exact = duck(sf001).execute(trailing.EXACT_TRAILING_FIGURES_SQL).fetchall()
    assert_same_bag([tuple(row)[:4] for row in got.values()], [row[:4] for row in exact], "trailing_audience")
    assert all(abs(got[day, days].users_estimate - users) <= 0.05 * users for day, days, _, _, users in exact)


def test_nightly_report_answers_each_night_from_what_was_known(spark, sf0001, scratch):
    report = jobs.nightly_report(spark, sf0001, store_dir=scratch)
    got = report.collect()
    arrived = {
        "streams": "try_strptime(regexp_extract(drop_file, 'inbox/streams/([0-9]{8})', 1), '%Y%m%d')::DATE",
        "books": "drop_date",
        "authors": "drop_date",
        "reviews": "try_strptime(substr(coalesce(updated, created), 1, 10), '%Y-%m-%d')::DATE",
    }
    questions = [
        adaptations.BOOK_BASED_SHARE_SQL,
        adaptations.MOVIE_COUNT_BY_NATIONALITY_SQL,
        sessions.AVERAGE_DURATION_SQL,
        sessions.MEDIAN_SIZE_GB_SQL,
        sessions.USERS_AT_LEAST_HALF_SQL,
    ]
    want = []
    for (night,) in duck(sf0001).execute("SELECT DISTINCT drop_date FROM books").fetchall():
        con = duck(sf0001)
        for feed, day in arrived.items():
            con.execute(f"CREATE OR REPLACE VIEW {feed} AS SELECT * FROM read_parquet('{sf0001}/{feed}.parquet') WHERE {day} <= DATE '{night}'")
        known = con.execute("SELECT count(*) FROM streams").fetchone()[0]
        want.append((night, known, *[con.execute(question).fetchone()[0] for question in questions]))
    assert_same_bag(got, want, "nightly_report")
    # All nights again: nothing is added or changed.
    assert_same_bag(jobs.nightly_report(spark, sf0001, store_dir=scratch).collect(), got, "nightly_report again")


def test_a_later_night_adds_to_stored_results_of_earlier_ones(spark, sf0001, scratch):
    """Sessions made up here: sizes are counted once per night, and the median is that of all nights."""
    store = nightly.open_report(spark, scratch)
    feeds = {name: spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0) for name in ("books", "authors", "reviews")}
    movies, december = spark.read.parquet(f"{sf0001}/movies.parquet"), ("2021-12-01", "2022-01-01")
    for number, sizes in ((1, [1024.0, 1024.0, 2048.0, None]), (2, [1024.0, 3072.0, 3072.0, 4096.0])):
        rows = _sessions(spark, *[("a", size, "01T10:00:00Z", "f") for size in sizes])
        nightly.add_night(_day(number), {"streams": rows, **feeds}, movies, store, "Danes", december, december)
    counted = sorted((row.size_mb or 0, row.sessions) for row in store.read("session_sizes").collect())
    assert counted == [(0, 1), (1024, 1), (1024, 2), (2048, 1), (3072, 2), (4096, 1)]
    report = {row.night: (row.sessions, row.median_size_gb, row.average_duration) for row in store.read("nightly_report").collect()}
    assert report == {_day(1): (4, 1.0, None), _day(2): (8, 2.0, None)}


def test_late_rows_add_up_over_files_and_restarts(spark, scratch):
    def land(day: int, name: str, *ends: str) -> None:
        file = Path(scratch) / f"inbox/streams/202112{day:02}/{name}.csv"
        file.parent.mkdir(parents=True, exist_ok=True)
        rows = [f"Dune,a@x,1.5,2021-12-01T08:00:00Z,{end}\n" for end in ends]
        file.write_text("movie_title,user_email,size_mb,start_at,end_at\n" + "".join(rows))

    def run():
        streaming.run_until_idle(streaming.late_rows_by_delay(spark, scratch, f"{scratch}/delays", f"{scratch}/checkpoint"))
        return {tuple(row) for row in streaming.delays_so_far(spark, f"{scratch}/delays").collect()}

    land(2, "one", "2021-12-02T09:00:00Z", "2021-12-01T09:00:00Z", "2021-12-01T09:00:00Z", "", "2021-12-01T25:00:00Z")
    land(2, "two", "2021-12-01T10:00:00Z")
    assert run() == {(_day(2), 0, 1, 1), (_day(2), 1, 3, 2)}
    land(3, "three", "2021-12-01T10:00:00Z", "2021-12-04T10:00:00Z")
    land(2, "late", "2021-12-02T09:00:00Z")
    assert run() == {(_day(2), 0, 2, 2), (_day(2), 1, 3, 2), (_day(3), 2, 1, 1), (_day(3), -1, 1, 1)}


def test_latest_before_takes_a_change_of_the_same_day(spark):
    held = spark.createDataFrame([("x", _day(3), "old"), ("x", _day(5), "new"), ("y", _day(4), "other"), ("x", None, "never")], "name string, since date, value string")
    asked = spark.createDataFrame([("x", _day(d)) for d in (2, 3, 4, 5, 5, 9)] + [("y", _day(3)), ("z", _day(9))], "name string, day date")
    answers = latest_before(asked, "name", "day", held, "since").select("name", F.dayofmonth("day"), "held.value")
    got = sorted(map(tuple, answers.collect()))
    assert got == [("x", 3, "old"), ("x", 4, "old"), ("x", 5, "new"), ("x", 9, "new")]


def test_reviews_get_the_version_of_their_day(spark, sf001):
    got = [tuple(row)[1:] for row in jobs.reviewed_book_versions(spark, sf001).collect()]
    assert got
    assert_same_bag(got, duck(sf001).execute(history.REVIEWED_VERSIONS_SQL).fetchall(), "reviewed_book_versions")


def test_time_covered_twice_counts_once(spark):
    movies = spark.createDataFrame([("Dune", 2), ("Solo", None), ("Short", 0)], "title string, duration_mins bigint")

    def session(title, start, end, who="a"):
        return title, who, None, f"2021-12-01T10:{start}Z", f"2021-12-01T10:{end}Z", "f"

    rows = [session("Dune", "00:00", "00:40"), session("Dune", "00:10", "00:20"), session("Dune", "00:30", "00:50")]
    # Half of two minutes is reached ten seconds into the second stretch.
    rows += [session("Dune", "05:00", "05:30"), session("Dune", "05:00", "05:10"), session("Dune", "05:00", "05:30")]
    rows += [session("Solo", "59:00", "59:30"), session("Short", "00:00", "00:01"), session("Dune", "00:10", "00:10"), session("Dune", "09:00", "08:00")]
    rows += [session("Dune", "00:00", "00:59", "b"), session("Dune", "00:00", "09:00", None), session("dune", "00:00", "09:00")]
    got = {tuple(row) for row in concurrency.viewer_title_coverage(spark.createDataFrame(rows, SESSION), movies).collect()}
    half = dt.datetime(2021, 12, 1, 10, 5, 10)
    assert got == {("a", "Dune", 80, 80 / 120, half), ("b", "Dune", 59, 59 / 120, None), ("a", "Solo", 30, None, None), ("a", "Short", 1, None, None)}


def test_forecast_beats_last_week_and_learns_nothing_from_later_days(spark, sf001):
    forecast = {(row.title, row.day): row.sessions_forecast for row in jobs.title_demand_forecast(spark, sf001).collect()}
    counted = f"WITH {sessions.TIMED_SQL} SELECT movie_title, start_ts::DATE, count(*) FROM timed GROUP BY 1, 2"
    real = {(title, day): n for title, day, n in duck(sf001).execute(counted).fetchall()}
    week = dt.timedelta(days=7)
    error = sum((value - real.get(key, 0)) ** 2 for key, value in forecast.items())
    plain = sum((real.get((title, day - week), 0) - real.get((title, day), 0)) ** 2 for title, day in forecast)
    assert error <= 0.75 * plain and min(forecast.values()) >= 0

    movies = spark.createDataFrame([("Dune",), ("Solo",)], "title string")
    rows = [("a", None, f"{day:02}T10:00:00Z", "f") for day in range(1, 15)]
    past, later = _sessions(spark, *rows), _sessions(spark, *[("a", None, "15T10:00:00Z", "f")] * 9)
    got = [sorted(map(tuple, demand.title_demand_forecast(s, movies, "2021-12-15").collect())) for s in (past, past.union(later))]
    assert got[0] == got[1] == sorted((title, _day(15 + k), value) for title, value in (("Dune", 1.0), ("Solo", 0.0)) for k in range(7))
