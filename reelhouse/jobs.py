"""Named jobs over a folder of feed tables: ``job(spark, data_dir) -> DataFrame``.

Each job reads the raw feed tables it needs from ``data_dir`` (see
:class:`reelhouse.sources.FeedTables`), derives the current catalogue where
it needs one, and returns a lazy DataFrame. Parameters that the business
questions fix (titles, labels, windows) are keyword arguments with the
values the questions use.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import month_start
from reelhouse.operators import keys
from reelhouse.plans import adaptations, approximate, audience, catalog, concurrency, demand, facts, history, loads, nightly, quality, reviews, sessions, trailing
from reelhouse.session import new_work_dir
from reelhouse.sources.tables import FeedTables

# The outage on Christmas morning, and the Singaporean-author month question.
OUTAGE_TITLE = "Unforgiven"
OUTAGE_LO, OUTAGE_HI = "2021-12-25 07:00:00", "2021-12-25 12:00:00"
NATIONALITY_LABEL = "Singaporeans"
MONTH_LO, MONTH_HI_AS_WRITTEN, MONTH_HI = "2021-12-01 00:00:00", "2021-12-31 23:59:00", "2022-01-01 00:00:00"
LAST_WEEK_LO, LAST_WEEK_HI_AS_WRITTEN, LAST_WEEK_HI = (
    "2021-12-25 00:00:00",
    "2021-12-31 23:59:00",
    "2022-01-01 00:00:00",
)
# Viewings before this moment are learned from, by recommendations and the forecast.
RECOMMENDED_FROM = "2022-01-03 00:00:00"


def _t(spark: SparkSession, data_dir: str) -> FeedTables:
    return FeedTables(spark, data_dir)


def _catalogue(t: FeedTables):
    books = catalog.current_books(t.books())
    authors = catalog.current_authors(t.authors())
    nats = catalog.current_nationalities(t.authors())
    return books, authors, nats


# --- sessions ---------------------------------------------------------------


def session_times(spark, data_dir):
    return sessions.session_times(_t(spark, data_dir).streams())


def average_duration(spark, data_dir):
    return sessions.average_duration(_t(spark, data_dir).streams())


def mean_size_gb(spark, data_dir):
    return sessions.mean_size_gb(_t(spark, data_dir).streams())


def median_size_gb(spark, data_dir):
    return sessions.median_size_gb(_t(spark, data_dir).streams())


def sessions_started_in_window(spark, data_dir, title=OUTAGE_TITLE, lo=OUTAGE_LO, hi=OUTAGE_HI):
    t = _t(spark, data_dir)
    return sessions.sessions_started_in_window(t.streams(), t.users(), title, lo, hi)


def users_affected_by_outage(spark, data_dir, title=OUTAGE_TITLE, lo=OUTAGE_LO, hi=OUTAGE_HI):
    t = _t(spark, data_dir)
    return sessions.users_affected_by_outage(t.streams(), t.users(), title, lo, hi)


def outage_impact_by_title(spark, data_dir, lo=OUTAGE_LO, hi=OUTAGE_HI):
    t = _t(spark, data_dir)
    return sessions.outage_impact_by_title(t.streams(), t.users(), lo, hi)


def sessions_over_half(spark, data_dir, lo=LAST_WEEK_LO, hi=LAST_WEEK_HI_AS_WRITTEN):
    t = _t(spark, data_dir)
    return sessions.sessions_over_half(t.streams(), t.movies(), lo, hi)


def users_at_least_half(spark, data_dir, lo=LAST_WEEK_LO, hi=LAST_WEEK_HI):
    t = _t(spark, data_dir)
    return sessions.users_at_least_half(t.streams(), t.movies(), lo, hi)


def viewer_movie_totals(spark, data_dir):
    return sessions.viewer_movie_totals(_t(spark, data_dir).streams())


def daily_viewing_summary(spark, data_dir):
    return sessions.daily_viewing_summary(_t(spark, data_dir).streams())


def movie_popularity(spark, data_dir):
    return sessions.movie_popularity(_t(spark, data_dir).streams())


def user_viewing_profile(spark, data_dir):
    return sessions.user_viewing_profile(_t(spark, data_dir).streams())


def completion_rate_by_movie(spark, data_dir):
    t = _t(spark, data_dir)
    return sessions.completion_rate_by_movie(t.streams(), t.movies())


def language_viewing_share(spark, data_dir):
    t = _t(spark, data_dir)
    return sessions.language_viewing_share(t.streams(), t.movies())


def top_movies_by_watch_time(spark, data_dir, k=20):
    return sessions.top_movies_by_watch_time(_t(spark, data_dir).streams(), k)


def bandwidth_by_hour(spark, data_dir):
    return sessions.bandwidth_by_hour(_t(spark, data_dir).streams())


def weekly_active_users(spark, data_dir):
    return sessions.weekly_active_users(_t(spark, data_dir).streams())


def cohort_retention(spark, data_dir):
    return sessions.cohort_retention(_t(spark, data_dir).streams())


def session_length_histogram(spark, data_dir):
    return sessions.session_length_histogram(_t(spark, data_dir).streams())


def viewer_title_coverage(spark, data_dir):
    t = _t(spark, data_dir)
    return concurrency.viewer_title_coverage(t.streams(), t.movies())


def redelivered_session_files(spark, data_dir):
    return quality.redelivered_session_files(_t(spark, data_dir).streams())


def title_demand_forecast(spark, data_dir, cut=RECOMMENDED_FROM):
    t = _t(spark, data_dir)
    return demand.title_demand_forecast(t.streams(), t.movies(), cut)


def trailing_audience(spark, data_dir, store_dir=None):
    """Count session files into the daily results under ``store_dir``, one month's files after another; return figures over 7 and 28 days."""
    streams, store = _t(spark, data_dir).streams(), trailing.open_results(spark, store_dir or new_work_dir(spark, "daily-results"))
    month = month_start(sessions.drop_date())
    for arrived in streams.select(month.alias("month")).distinct().sort("month").collect():
        trailing.count_files(streams.where(month.eqNullSafe(F.lit(arrived.month))), store)
    return trailing.trailing_figures(store)


def nightly_report(spark, data_dir, label=NATIONALITY_LABEL, month=(MONTH_LO, MONTH_HI), week=(LAST_WEEK_LO, LAST_WEEK_HI), store_dir=None):
    """Apply every night's delivery to the report under ``store_dir``; a night is a date on which the vendor sent books."""
    t, store = _t(spark, data_dir), nightly.open_report(spark, store_dir or new_work_dir(spark, "nightly-report"))
    feeds = {"streams": t.streams(), "books": t.books(), "authors": t.authors(), "reviews": t.reviews()}
    nights = sorted(row.drop_date for row in feeds["books"].select("drop_date").distinct().collect() if row.drop_date)
    reported = {row.night for row in store.read("nightly_report").collect()}
    ahead = [night for night in nights if night not in reported]
    if ahead:
        came = nightly.arrival_days()
        feeds = {name: nightly.by_night(rows, came[name], nights, ahead, f"nights-{name}") for name, rows in feeds.items()}
    for night in ahead:
        delivery = {name: rows.where(F.col("night") == F.lit(night)).drop("night") for name, rows in feeds.items()}
        nightly.add_night(night, delivery, t.movies(), store, label, month, week)
    return store.read("nightly_report")


def late_arriving_sessions(spark, data_dir):
    return sessions.late_arriving_sessions(_t(spark, data_dir).streams())


def repeat_viewers(spark, data_dir):
    return sessions.repeat_viewers(_t(spark, data_dir).streams())


def movies_never_streamed(spark, data_dir):
    t = _t(spark, data_dir)
    return sessions.movies_never_streamed(t.movies(), t.streams())


def users_never_streamed(spark, data_dir):
    t = _t(spark, data_dir)
    return sessions.users_never_streamed(t.users(), t.streams())


def hourly_concurrent_sessions(spark, data_dir):
    return concurrency.hourly_concurrent_sessions(_t(spark, data_dir).streams())


def movie_peak_concurrency(spark, data_dir):
    return concurrency.movie_peak_concurrency(_t(spark, data_dir).streams())


def overlapping_sessions_per_user(spark, data_dir):
    return concurrency.overlapping_sessions_per_user(_t(spark, data_dir).streams())


def binge_sittings(spark, data_dir, gap_minutes=30):
    return concurrency.binge_sittings(_t(spark, data_dir).streams(), gap_minutes)


def session_fact_table(spark, data_dir, out_dir=None):
    """Add every session to the facts under ``out_dir``, rejected ones apart with a reason; return the facts."""
    t, path = _t(spark, data_dir), out_dir or new_work_dir(spark, "session-facts")
    facts.add_session_facts(t.streams(), t.users(), t.movies(), t.reviews(), path)
    return facts.session_facts(spark, path)


def also_watched_titles(spark, data_dir, k=10):
    t = _t(spark, data_dir)
    return audience.also_watched_titles(t.streams(), t.movies(), k)


def movie_recommendations(spark, data_dir, cut=RECOMMENDED_FROM, k=10):
    t = _t(spark, data_dir)
    return audience.movie_recommendations(t.streams(), t.movies(), cut, k)


# --- data quality -----------------------------------------------------------


def session_quarantine(spark, data_dir, out_dir=None):
    """Write clean and quarantined sessions apart under ``out_dir``; return the quarantined rows."""
    t = _t(spark, data_dir)
    path = out_dir or new_work_dir(spark, "quarantine")
    quality.write_quarantine(quality.tag_quarantine(t.streams(), t.users(), t.movies()), path)
    return quality.quarantined_rows(spark, path)


def session_deduplication(spark, data_dir):
    return quality.session_deduplication(_t(spark, data_dir).streams())


def primary_key_violations(spark, data_dir):
    t = _t(spark, data_dir)
    return keys.primary_key_violations(t.users(), t.movies(), t.books(), t.authors())


def orphan_session_emails(spark, data_dir):
    t = _t(spark, data_dir)
    return quality.orphan_session_emails(t.streams(), t.users())


def fill_missing_defaults(spark, data_dir, defaults=None):
    return quality.fill_missing_defaults(_t(spark, data_dir).streams(), defaults)


def drop_incomplete_rows(spark, data_dir, required=None):
    return quality.drop_incomplete_rows(_t(spark, data_dir).streams(), required)


def session_file_report(spark, data_dir):
    t = _t(spark, data_dir)
    return quality.session_file_report(t.streams(), t.users())


def title_case_mismatches(spark, data_dir):
    t = _t(spark, data_dir)
    return quality.title_case_mismatches(t.streams(), t.movies())


def unknown_streamed_titles(spark, data_dir):
    t = _t(spark, data_dir)
    return quality.unknown_streamed_titles(t.streams(), t.movies())


# --- catalogue ----------------------------------------------------------------


def _catalogue_store(spark, store_dir):
    return loads.open_store(spark, store_dir or new_work_dir(spark, "catalogue"))


def book_snapshot_increment(spark, data_dir, store_dir=None):
    """Apply the book snapshots to the tables under ``store_dir``; return the rows that changed them."""
    return catalog.apply_book_snapshots(_t(spark, data_dir).books(), _catalogue_store(spark, store_dir))


def author_snapshot_increment(spark, data_dir, store_dir=None):
    """Apply the author snapshots to the tables under ``store_dir``; return the authors that changed them."""
    return catalog.apply_author_snapshots(_t(spark, data_dir).authors(), _catalogue_store(spark, store_dir))


def vendor_book_history(spark, data_dir, store_dir=None):
    """Add the book snapshots to the history under ``store_dir``, night by night; return all versions of all books."""
    books, store = _t(spark, data_dir).books(), history.open_history(spark, store_dir or new_work_dir(spark, "book-history"))
    for night in sorted(row.drop_date for row in books.select("drop_date").distinct().collect() if row.drop_date):
        history.add_nights(books.where(F.col("drop_date") == night), store)
    return history.book_history(store)


def reviewed_book_versions(spark, data_dir, store_dir=None):
    """Books as the vendor described them when reviews of them were written, from the history under ``store_dir``."""
    return history.reviewed_versions(_t(spark, data_dir).reviews(), vendor_book_history(spark, data_dir, store_dir))


def vendor_snapshot_summary(spark, data_dir):
    return catalog.vendor_snapshot_summary(_t(spark, data_dir).books())


def books_by_nationality(spark, data_dir):
    books, authors, nats = _catalogue(_t(spark, data_dir))
    return catalog.books_by_nationality(books, authors, nats)


def nationality_author_counts(spark, data_dir):
    books, authors, nats = _catalogue(_t(spark, data_dir))
    return catalog.nationality_author_counts(books, authors, nats)


def author_book_counts(spark, data_dir):
    books, authors, _ = _catalogue(_t(spark, data_dir))
    return catalog.author_book_counts(books, authors)


def books_unknown_author(spark, data_dir):
    books, authors, _ = _catalogue(_t(spark, data_dir))
    return catalog.books_unknown_author(books, authors)


def publisher_catalogue_counts(spark, data_dir):
    return catalog.publisher_catalogue_counts(catalog.current_books(_t(spark, data_dir).books()))


# --- reviews and adaptations -----------------------------------------------


def rating_label_mismatches(spark, data_dir):
    return reviews.rating_label_mismatches(_t(spark, data_dir).reviews())


def latest_reviews(spark, data_dir):
    return reviews.latest_reviews(_t(spark, data_dir).reviews())


def review_copy_counts(spark, data_dir):
    return reviews.review_copy_counts(_t(spark, data_dir).reviews())


def review_volume_by_month(spark, data_dir):
    return reviews.review_volume_by_month(_t(spark, data_dir).reviews())


def movie_book_links(spark, data_dir):
    return reviews.movie_book_links(_t(spark, data_dir).reviews())


def review_rating_by_movie(spark, data_dir):
    t = _t(spark, data_dir)
    return reviews.review_rating_by_movie(t.reviews(), t.movies())


def review_rating_by_book(spark, data_dir):
    t = _t(spark, data_dir)
    return reviews.review_rating_by_book(t.reviews(), catalog.current_books(t.books()))


def top_rated_movies(spark, data_dir, k=10, min_rated=20):
    t = _t(spark, data_dir)
    return reviews.top_rated_movies(t.reviews(), t.movies(), k, min_rated)


def unmatched_review_titles(spark, data_dir):
    t = _t(spark, data_dir)
    return reviews.unmatched_review_titles(t.reviews(), t.movies(), catalog.current_books(t.books()))


def book_pages_disagreement(spark, data_dir):
    t = _t(spark, data_dir)
    return reviews.book_pages_disagreement(t.reviews(), catalog.current_books(t.books()))


def book_based_share(spark, data_dir):
    t = _t(spark, data_dir)
    return adaptations.book_based_share(t.streams(), t.reviews())


def adaptations_by_nationality(
    spark, data_dir, label=NATIONALITY_LABEL, lo=MONTH_LO, hi=MONTH_HI_AS_WRITTEN
):
    t = _t(spark, data_dir)
    books, authors, nats = _catalogue(t)
    return adaptations.adaptations_by_nationality(t.streams(), t.reviews(), books, authors, nats, label, lo, hi)


def movie_count_by_nationality(spark, data_dir, label=NATIONALITY_LABEL, lo=MONTH_LO, hi=MONTH_HI):
    t = _t(spark, data_dir)
    books, authors, nats = _catalogue(t)
    return adaptations.movie_count_by_nationality(t.streams(), t.reviews(), books, authors, nats, label, lo, hi)


def nationality_adaptation_counts(spark, data_dir):
    t = _t(spark, data_dir)
    books, authors, nats = _catalogue(t)
    return adaptations.nationality_adaptation_counts(t.streams(), t.reviews(), books, authors, nats)


def author_viewing_reach(spark, data_dir):
    t = _t(spark, data_dir)
    return adaptations.author_viewing_reach(t.streams(), t.reviews(), catalog.current_books(t.books()))


def book_adaptation_viewing(spark, data_dir):
    t = _t(spark, data_dir)
    return adaptations.book_adaptation_viewing(t.streams(), t.reviews(), catalog.current_books(t.books()))


def adaptation_catalogue(spark, data_dir):
    t = _t(spark, data_dir)
    return adaptations.adaptation_catalogue(t.movies(), catalog.current_books(t.books()), t.reviews())


def adaptation_clusters(spark, data_dir):
    return adaptations.adaptation_clusters(_t(spark, data_dir).reviews())


# --- approximate ------------------------------------------------------------


def approx_median_size_gb(spark, data_dir):
    return approximate.approx_median_size_gb(_t(spark, data_dir).streams())


def approx_session_length_quantiles(spark, data_dir):
    return approximate.approx_session_length_quantiles(_t(spark, data_dir).streams())


def approx_daily_distinct_viewers(spark, data_dir):
    return approximate.approx_daily_distinct_viewers(_t(spark, data_dir).streams())


def approx_title_reach(spark, data_dir):
    return approximate.approx_title_reach(_t(spark, data_dir).streams())


def approx_top_titles(spark, data_dir):
    return approximate.approx_top_titles(_t(spark, data_dir).streams())


# --- publishing -------------------------------------------------------------


def partitioned_session_append(spark, data_dir, out_dir=None, at=None):
    """Append every session, stamped with ``at``, to a table partitioned by start date; read it back."""
    from reelhouse.sources import sinks

    path = out_dir or new_work_dir(spark, "sessions_by_date")
    sinks.append_partitioned_sessions(_t(spark, data_dir).streams(), path, at)
    return sinks.read_partitioned_sessions(spark, path)
