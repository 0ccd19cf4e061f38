"""Viewing sessions: time parsing and the questions asked of session data.

A session is one ``streams`` row. Sessions have no key: repeated rows and
re-sent files are counted each time unless a job says otherwise. Every job
here is a declarative plan; the Parquet scan sees the pruned columns and any
title filter, and aggregations combine partially before they shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import compact_date, hour_start, text_date, wall_clock, week_start, whole_seconds
from reelhouse.operators.keys import distinct_keys


def start_time(streams: DataFrame) -> F.Column:
    """Wall-clock start: the stored ``start_ts`` of a loaded table, else parsed from ``start_at``.

    A stored column lets time-window filters reach the Parquet scan.
    """
    return F.col("start_ts") if "start_ts" in streams.columns else wall_clock("start_at")


def end_time(streams: DataFrame) -> F.Column:
    """Wall-clock end: the stored ``end_ts`` of a loaded table, else parsed from ``end_at``."""
    return F.col("end_ts") if "end_ts" in streams.columns else wall_clock("end_at")


def drop_date() -> F.Column:
    """The date in the name of a session's inbox file; NULL when there is none."""
    return compact_date(F.regexp_extract("drop_file", r"inbox/streams/([0-9]{8})", 1))


def with_times(streams: DataFrame) -> DataFrame:
    """Add (or keep) wall-clock ``start_ts``, ``end_ts`` and whole ``seconds``."""
    return (
        streams.withColumn("start_ts", start_time(streams))
        .withColumn("end_ts", end_time(streams))
        .withColumn("seconds", whole_seconds("start_ts", "end_ts"))
    )


def _ts(value: str | dt.datetime):
    return F.lit(value).cast("timestamp_ntz") if isinstance(value, str) else F.lit(value)


def session_times(streams: DataFrame) -> DataFrame:
    """Every session with parsed wall-clock start, end and length."""
    return with_times(streams).select("movie_title", "user_email", "start_ts", "end_ts", "seconds")


def average_duration(streams: DataFrame) -> DataFrame:
    """Sum of known session lengths divided by the number of all sessions."""
    return with_times(streams).agg(
        F.try_divide(F.sum("seconds").cast("double"), F.count(F.lit(1))).alias("average_duration")
    )


def mean_size_gb(streams: DataFrame) -> DataFrame:
    """Sum of known sizes over the number of all sessions, in gigabytes."""
    return streams.agg(
        (F.try_divide(F.sum("size_mb"), F.count(F.lit(1))) / 1024).cast("double").alias("mean_size_gb")
    )


def median_size_gb(streams: DataFrame) -> DataFrame:
    """Exact median of known session sizes, in gigabytes."""
    from reelhouse.operators.quantiles import exact_median

    median = exact_median(streams.select(F.col("size_mb").alias("v")).where(F.col("v").isNotNull()), "v")
    return median.select((F.col("median") / 1024).cast("double").alias("median_size_gb"))


def sessions_started_in_window(
    streams: DataFrame, users: DataFrame, title: str, lo, hi
) -> DataFrame:
    """Sessions of ``title`` starting in [lo, hi), one row each, with the viewer's name."""
    start = start_time(streams)
    picked = streams.where((F.col("movie_title") == title) & (start >= _ts(lo)) & (start < _ts(hi)))
    viewers = users.dropDuplicates(["email"]).select("first_name", "last_name", "email")
    return picked.join(viewers, picked.user_email == viewers.email, "inner").select(
        "first_name", "last_name", "user_email"
    )


def _in_progress(streams: DataFrame, lo, hi) -> F.Column:
    return (start_time(streams) < _ts(hi)) & (end_time(streams) > _ts(lo))


def users_affected_by_outage(streams: DataFrame, users: DataFrame, title: str, lo, hi) -> DataFrame:
    """Distinct known users with a session of ``title`` running during [lo, hi)."""
    hit = streams.where((F.col("movie_title") == title) & _in_progress(streams, lo, hi)).select("user_email")
    known = hit.join(distinct_keys(users, "email", "user_email"), "user_email", "left_semi")
    return known.agg(F.count_distinct("user_email").alias("users"))


def outage_impact_by_title(streams: DataFrame, users: DataFrame, lo, hi) -> DataFrame:
    """Per title: sessions running during [lo, hi) and the distinct known users among them."""
    hit = streams.where(F.col("movie_title").isNotNull() & _in_progress(streams, lo, hi)).select(
        "movie_title", "user_email"
    )
    flagged = hit.join(
        distinct_keys(users, "email", "user_email").withColumn("known", F.lit(True)), "user_email", "left"
    )
    return flagged.groupBy("movie_title").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct(F.when(F.col("known"), F.col("user_email"))).alias("users"),
    )


def _catalogue_durations(movies: DataFrame) -> DataFrame:
    return movies.where(F.col("duration_mins").isNotNull()).select(
        F.col("title").alias("movie_title"), "duration_mins"
    )


def sessions_over_half(streams: DataFrame, movies: DataFrame, lo, hi) -> DataFrame:
    """Sessions starting in [lo, hi) that ran strictly longer than half their movie."""
    timed = with_times(streams).where(
        (F.col("start_ts") >= _ts(lo)) & (F.col("start_ts") < _ts(hi)) & F.col("user_email").isNotNull()
    )
    joined = timed.join(_catalogue_durations(movies), "movie_title")
    return joined.where(F.col("seconds") > F.col("duration_mins") * 30).agg(
        F.count(F.lit(1)).alias("sessions")
    )


def users_at_least_half(streams: DataFrame, movies: DataFrame, lo, hi) -> DataFrame:
    """Distinct users who watched at least half a movie in one session starting in [lo, hi)."""
    timed = with_times(streams).where((F.col("start_ts") >= _ts(lo)) & (F.col("start_ts") < _ts(hi)))
    joined = timed.join(_catalogue_durations(movies), "movie_title")
    return joined.where(F.col("seconds") >= F.col("duration_mins") * 30).agg(
        F.count_distinct("user_email").alias("users")
    )


def viewer_movie_totals(streams: DataFrame) -> DataFrame:
    """Sessions, watch seconds and megabytes per (title, user), NULLs grouped together."""
    return (
        with_times(streams)
        .groupBy("movie_title", "user_email")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("seconds").alias("total_seconds"),
            F.sum("size_mb").alias("total_mb"),
        )
    )


def daily_viewing_summary(streams: DataFrame) -> DataFrame:
    """Sessions, viewers, watch hours and gigabytes per day of wall-clock start."""
    timed = with_times(streams).where(F.col("start_ts").isNotNull())
    return timed.groupBy(F.col("start_ts").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_email").alias("users"),
        (F.coalesce(F.sum("seconds"), F.lit(0)) / 3600).cast("double").alias("watch_hours"),
        (F.coalesce(F.sum("size_mb"), F.lit(0.0)) / 1024).cast("double").alias("gb"),
    )


def movie_popularity(streams: DataFrame) -> DataFrame:
    """Sessions, viewers, watch time and volume per streamed title."""
    timed = with_times(streams).where(F.col("movie_title").isNotNull())
    return timed.groupBy("movie_title").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_email").alias("users"),
        F.sum("seconds").alias("watch_seconds"),
        F.avg("seconds").alias("mean_seconds"),
        F.sum("size_mb").alias("mb"),
    )


def user_viewing_profile(streams: DataFrame) -> DataFrame:
    """Per user: sessions, distinct movies, watch time, volume, first and last start."""
    timed = with_times(streams).where(F.col("user_email").isNotNull())
    return timed.groupBy("user_email").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("movie_title").alias("movies"),
        F.sum("seconds").alias("watch_seconds"),
        F.sum("size_mb").alias("total_mb"),
        F.min("start_ts").alias("first_start"),
        F.max("start_ts").alias("last_start"),
    )


def completion_rate_by_movie(streams: DataFrame, movies: DataFrame) -> DataFrame:
    """Share of timed sessions per catalogue movie that reached half and all of it."""
    timed = with_times(streams).where(F.col("seconds").isNotNull()).select("movie_title", "seconds")
    joined = timed.join(_catalogue_durations(movies), "movie_title")
    half = F.col("seconds") >= F.col("duration_mins") * 30
    full = F.col("seconds") >= F.col("duration_mins") * 60
    counts = joined.groupBy(F.col("movie_title").alias("title")).agg(
        F.count(F.lit(1)).alias("timed"),
        F.count(F.when(half, 1)).alias("half"),
        F.count(F.when(full, 1)).alias("full"),
    )
    return counts.withColumn("half_share", F.col("half") / F.col("timed")).withColumn(
        "full_share", F.col("full") / F.col("timed")
    )


def language_viewing_share(streams: DataFrame, movies: DataFrame) -> DataFrame:
    """Sessions and watch time per original language, with each language's share."""
    timed = with_times(streams).select("movie_title", "seconds")
    languages = movies.select(F.col("title").alias("movie_title"), "original_language")
    per_language = (
        timed.join(languages, "movie_title")
        .groupBy("original_language")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("seconds").alias("watch_seconds"))
    )
    # The aggregate has one row per language, so a global window over it is tiny.
    total = F.sum("sessions").over(Window.partitionBy())
    return per_language.withColumn("share", F.col("sessions") / total)


def top_movies_by_watch_time(streams: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` titles with the most total watch time."""
    totals = (
        with_times(streams)
        .where(F.col("movie_title").isNotNull() & F.col("seconds").isNotNull())
        .groupBy("movie_title")
        .agg(F.sum("seconds").alias("watch_seconds"))
    )
    order = [F.col("watch_seconds").desc(), F.col("movie_title").asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "movie_title", "watch_seconds"
    )


def bandwidth_by_hour(streams: DataFrame) -> DataFrame:
    """Sessions started and gigabytes delivered per clock hour of start."""
    start = start_time(streams)
    return (
        streams.where(start.isNotNull())
        .groupBy(hour_start(start).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            (F.coalesce(F.sum("size_mb"), F.lit(0.0)) / 1024).cast("double").alias("gb"),
        )
    )


def weekly_active_users(streams: DataFrame) -> DataFrame:
    """Distinct viewers and sessions per Monday-started week of start."""
    start = start_time(streams)
    return (
        streams.where(start.isNotNull())
        .groupBy(week_start(start).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_email").alias("users"))
    )


def cohort_retention(streams: DataFrame) -> DataFrame:
    """Users of each first-session week still active N weeks later."""
    start = start_time(streams)
    active = (
        streams.where(F.col("user_email").isNotNull() & start.isNotNull())
        .select("user_email", week_start(start).alias("week"))
        .distinct()
    )
    cohorts = active.groupBy("user_email").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    retained = (
        active.join(cohorts, "user_email")
        .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    return retained.join(sizes, "cohort_week").select("cohort_week", "week_offset", "users", "cohort_size")


# Length buckets of the session histogram: label and [low, high) in seconds.
LENGTH_BUCKETS = [
    ("0-10m", 0, 600),
    ("10-30m", 600, 1800),
    ("30-60m", 1800, 3600),
    ("1-2h", 3600, 7200),
    ("2-4h", 7200, 14400),
    ("4h+", 14400, None),
]


def session_length_histogram(streams: DataFrame) -> DataFrame:
    """Sessions per length bucket, including unknown and negative lengths, empty buckets as 0."""
    s = F.col("seconds")
    buckets = [("unknown", s.isNull()), ("negative", s < 0)] + [
        (label, (s >= low) & (s < high)) if high is not None else (label, s >= low)
        for label, low, high in LENGTH_BUCKETS
    ]
    counts = with_times(streams).agg(*[F.count(F.when(cond, 1)).alias(f"b{i}") for i, (_, cond) in enumerate(buckets)])
    pairs = ", ".join(f"'{label}', b{i}" for i, (label, _) in enumerate(buckets))
    return counts.select(F.expr(f"stack({len(buckets)}, {pairs}) AS (bucket, sessions)"))


def arrivals(streams: DataFrame) -> DataFrame:
    """(drop_file, drop_date, delay_days): the day each session reached the inbox, and how many days after its end; both known."""
    end_day = end_time(streams).cast("date")
    rows = streams.select("drop_file", drop_date().alias("drop_date"), F.datediff(drop_date(), end_day).cast("int").alias("delay_days"))
    return rows.where(F.col("delay_days").isNotNull())


def late_arriving_sessions(streams: DataFrame) -> DataFrame:
    """Days between a session's end and the inbox file it arrived in."""
    return arrivals(streams).groupBy("delay_days").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("drop_file").alias("files")
    )


def repeat_viewers(streams: DataFrame) -> DataFrame:
    """Users who started the same title at two or more distinct times."""
    start = start_time(streams)
    starts = (
        streams.where(F.col("user_email").isNotNull() & F.col("movie_title").isNotNull() & start.isNotNull())
        .select("user_email", "movie_title", start.alias("start_ts"))
        .distinct()
    )
    return (
        starts.groupBy("user_email", "movie_title")
        .agg(
            F.count(F.lit(1)).alias("viewings"),
            F.min("start_ts").alias("first_start"),
            F.max("start_ts").alias("last_start"),
        )
        .where(F.col("viewings") >= 2)
    )


def movies_never_streamed(movies: DataFrame, streams: DataFrame) -> DataFrame:
    """Catalogue titles that no session names exactly."""
    streamed = distinct_keys(streams, "movie_title", "title")
    return movies.join(streamed, "title", "left_anti").select("title", "original_language")


def users_never_streamed(users: DataFrame, streams: DataFrame) -> DataFrame:
    """Registered users with no session at all."""
    viewers = distinct_keys(streams, "user_email", "email")
    return users.join(viewers, "email", "left_anti").select("email", "first_name", "last_name")


def day_of(text_col: str) -> F.Column:
    """Calendar day of a session time when its full wall-clock reading is valid."""
    return wall_clock(text_col).cast("date")


__all__ = [
    "average_duration",
    "bandwidth_by_hour",
    "cohort_retention",
    "completion_rate_by_movie",
    "daily_viewing_summary",
    "day_of",
    "language_viewing_share",
    "late_arriving_sessions",
    "mean_size_gb",
    "median_size_gb",
    "movie_popularity",
    "movies_never_streamed",
    "outage_impact_by_title",
    "repeat_viewers",
    "session_length_histogram",
    "session_times",
    "sessions_over_half",
    "sessions_started_in_window",
    "text_date",
    "top_movies_by_watch_time",
    "user_viewing_profile",
    "users_affected_by_outage",
    "users_at_least_half",
    "users_never_streamed",
    "viewer_movie_totals",
    "weekly_active_users",
    "with_times",
]


# --- Reference SQL ------------------------------------------------------------
# DuckDB statements over the raw feed tables (views named users, movies,
# streams, books, authors, reviews) that state what each job returns. Tests
# run them beside the jobs and compare the results as bags of rows.


def wall_clock_sql(col: str) -> str:
    """DuckDB form of :func:`reelhouse.functions.wall_clock`."""
    joined = f"(substr({col}, 1, 10) || ' ' || substr({col}, 12, 8))"
    pattern = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"
    return f"(CASE WHEN regexp_full_match({joined}, {pattern}) THEN try_strptime({joined}, '%Y-%m-%d %H:%M:%S') END)"


TIMED_SQL = f"""timed AS (
  SELECT *, date_diff('second', start_ts, end_ts) AS seconds
  FROM (SELECT *, {wall_clock_sql('start_at')} AS start_ts, {wall_clock_sql('end_at')} AS end_ts FROM streams))"""

SESSION_TIMES_SQL = f"""WITH {TIMED_SQL}
SELECT movie_title, user_email, start_ts, end_ts, seconds FROM timed"""

AVERAGE_DURATION_SQL = f"""WITH {TIMED_SQL}
SELECT sum(seconds)::DOUBLE / nullif(count(*), 0) AS average_duration FROM timed"""

MEAN_SIZE_GB_SQL = """SELECT sum(size_mb) / nullif(count(*), 0) / 1024 AS mean_size_gb FROM streams"""

MEDIAN_SIZE_GB_SQL = """SELECT median(size_mb) / 1024 AS median_size_gb FROM streams"""

SESSIONS_STARTED_IN_WINDOW_SQL = f"""WITH {TIMED_SQL}
SELECT u.first_name, u.last_name, s.user_email
FROM timed s JOIN (SELECT DISTINCT ON (email) * FROM users) u ON s.user_email = u.email
WHERE s.movie_title = 'Unforgiven'
  AND s.start_ts >= TIMESTAMP '2021-12-25 07:00:00' AND s.start_ts < TIMESTAMP '2021-12-25 12:00:00'"""

USERS_AFFECTED_BY_OUTAGE_SQL = f"""WITH {TIMED_SQL}
SELECT count(DISTINCT user_email) AS users FROM timed
WHERE movie_title = 'Unforgiven' AND user_email IN (SELECT email FROM users)
  AND start_ts < TIMESTAMP '2021-12-25 12:00:00' AND end_ts > TIMESTAMP '2021-12-25 07:00:00'"""

OUTAGE_IMPACT_BY_TITLE_SQL = f"""WITH {TIMED_SQL}
SELECT movie_title, count(*) AS sessions,
       count(DISTINCT CASE WHEN user_email IN (SELECT email FROM users) THEN user_email END) AS users
FROM timed
WHERE movie_title IS NOT NULL
  AND start_ts < TIMESTAMP '2021-12-25 12:00:00' AND end_ts > TIMESTAMP '2021-12-25 07:00:00'
GROUP BY movie_title"""

SESSIONS_OVER_HALF_SQL = f"""WITH {TIMED_SQL}
SELECT count(*) AS sessions FROM timed s JOIN movies m ON s.movie_title = m.title
WHERE s.start_ts >= TIMESTAMP '2021-12-25 00:00:00' AND s.start_ts < TIMESTAMP '2021-12-31 23:59:00'
  AND s.user_email IS NOT NULL AND s.seconds > 30 * m.duration_mins"""

USERS_AT_LEAST_HALF_SQL = f"""WITH {TIMED_SQL}
SELECT count(DISTINCT s.user_email) AS users FROM timed s JOIN movies m ON s.movie_title = m.title
WHERE s.start_ts >= TIMESTAMP '2021-12-25 00:00:00' AND s.start_ts < TIMESTAMP '2022-01-01 00:00:00'
  AND s.seconds >= 30 * m.duration_mins"""

VIEWER_MOVIE_TOTALS_SQL = f"""WITH {TIMED_SQL}
SELECT movie_title, user_email, count(*) AS sessions, sum(seconds) AS total_seconds, sum(size_mb) AS total_mb
FROM timed GROUP BY movie_title, user_email"""

DAILY_VIEWING_SUMMARY_SQL = f"""WITH {TIMED_SQL}
SELECT start_ts::DATE AS day, count(*) AS sessions, count(DISTINCT user_email) AS users,
       coalesce(sum(seconds), 0) / 3600.0 AS watch_hours, coalesce(sum(size_mb), 0) / 1024 AS gb
FROM timed WHERE start_ts IS NOT NULL GROUP BY 1"""

MOVIE_POPULARITY_SQL = f"""WITH {TIMED_SQL}
SELECT movie_title, count(*) AS sessions, count(DISTINCT user_email) AS users,
       sum(seconds) AS watch_seconds, avg(seconds) AS mean_seconds, sum(size_mb) AS mb
FROM timed WHERE movie_title IS NOT NULL GROUP BY movie_title"""

USER_VIEWING_PROFILE_SQL = f"""WITH {TIMED_SQL}
SELECT user_email, count(*) AS sessions, count(DISTINCT movie_title) AS movies, sum(seconds) AS watch_seconds,
       sum(size_mb) AS total_mb, min(start_ts) AS first_start, max(start_ts) AS last_start
FROM timed WHERE user_email IS NOT NULL GROUP BY user_email"""

COMPLETION_RATE_BY_MOVIE_SQL = f"""WITH {TIMED_SQL}
SELECT m.title, count(*) AS timed,
       count(*) FILTER (WHERE s.seconds >= 30 * m.duration_mins) AS half,
       count(*) FILTER (WHERE s.seconds >= 60 * m.duration_mins) AS "full",
       count(*) FILTER (WHERE s.seconds >= 30 * m.duration_mins) / count(*) AS half_share,
       count(*) FILTER (WHERE s.seconds >= 60 * m.duration_mins) / count(*) AS full_share
FROM timed s JOIN movies m ON s.movie_title = m.title
WHERE s.seconds IS NOT NULL AND m.duration_mins IS NOT NULL GROUP BY m.title"""

LANGUAGE_VIEWING_SHARE_SQL = f"""WITH {TIMED_SQL},
per AS (SELECT m.original_language, count(*) AS sessions, sum(s.seconds) AS watch_seconds
        FROM timed s JOIN movies m ON s.movie_title = m.title GROUP BY 1)
SELECT original_language, sessions, watch_seconds, sessions / sum(sessions) OVER () AS share FROM per"""

TOP_MOVIES_BY_WATCH_TIME_SQL = f"""WITH {TIMED_SQL},
per AS (SELECT movie_title, sum(seconds) AS watch_seconds FROM timed
        WHERE movie_title IS NOT NULL AND seconds IS NOT NULL GROUP BY 1)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY watch_seconds DESC, movie_title ASC)::INT AS rank, movie_title, watch_seconds
  FROM per) WHERE rank <= 20"""

BANDWIDTH_BY_HOUR_SQL = f"""WITH {TIMED_SQL}
SELECT date_trunc('hour', start_ts) AS hour_start, count(*) AS sessions, coalesce(sum(size_mb), 0) / 1024 AS gb
FROM timed WHERE start_ts IS NOT NULL GROUP BY 1"""

WEEKLY_ACTIVE_USERS_SQL = f"""WITH {TIMED_SQL}
SELECT date_trunc('week', start_ts)::DATE AS week_start, count(*) AS sessions, count(DISTINCT user_email) AS users
FROM timed WHERE start_ts IS NOT NULL GROUP BY 1"""

COHORT_RETENTION_SQL = f"""WITH {TIMED_SQL},
act AS (SELECT DISTINCT user_email, date_trunc('week', start_ts)::DATE AS week FROM timed
        WHERE user_email IS NOT NULL AND start_ts IS NOT NULL),
coh AS (SELECT user_email, min(week) AS cohort_week FROM act GROUP BY 1),
size AS (SELECT cohort_week, count(*) AS cohort_size FROM coh GROUP BY 1)
SELECT c.cohort_week, ((a.week - c.cohort_week) // 7)::INT AS week_offset, count(*) AS users, any_value(z.cohort_size) AS cohort_size
FROM act a JOIN coh c USING (user_email) JOIN size z USING (cohort_week) GROUP BY 1, 2"""

SESSION_LENGTH_HISTOGRAM_SQL = f"""WITH {TIMED_SQL},
b AS (SELECT CASE WHEN seconds IS NULL THEN 'unknown' WHEN seconds < 0 THEN 'negative'
                  WHEN seconds < 600 THEN '0-10m' WHEN seconds < 1800 THEN '10-30m'
                  WHEN seconds < 3600 THEN '30-60m' WHEN seconds < 7200 THEN '1-2h'
                  WHEN seconds < 14400 THEN '2-4h' ELSE '4h+' END AS bucket FROM timed),
labels(bucket) AS (VALUES ('unknown'), ('negative'), ('0-10m'), ('10-30m'), ('30-60m'), ('1-2h'), ('2-4h'), ('4h+'))
SELECT l.bucket, count(b.bucket) AS sessions FROM labels l LEFT JOIN b USING (bucket) GROUP BY 1"""

LATE_ARRIVING_SESSIONS_SQL = f"""WITH {TIMED_SQL},
d AS (SELECT drop_file, end_ts::DATE AS end_day,
             try_strptime(regexp_extract(drop_file, 'inbox/streams/([0-9]{{8}})', 1), '%Y%m%d')::DATE AS drop_day
      FROM timed)
SELECT (drop_day - end_day)::INT AS delay_days, count(*) AS sessions, count(DISTINCT drop_file) AS files
FROM d WHERE drop_day IS NOT NULL AND end_day IS NOT NULL GROUP BY 1"""

REPEAT_VIEWERS_SQL = f"""WITH {TIMED_SQL}
SELECT user_email, movie_title, count(DISTINCT start_ts) AS viewings, min(start_ts) AS first_start, max(start_ts) AS last_start
FROM timed WHERE user_email IS NOT NULL AND movie_title IS NOT NULL AND start_ts IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT start_ts) >= 2"""

MOVIES_NEVER_STREAMED_SQL = """SELECT title, original_language FROM movies
WHERE title NOT IN (SELECT movie_title FROM streams WHERE movie_title IS NOT NULL)"""

USERS_NEVER_STREAMED_SQL = """SELECT email, first_name, last_name FROM users
WHERE email NOT IN (SELECT user_email FROM streams WHERE user_email IS NOT NULL)"""
