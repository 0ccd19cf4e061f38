"""How sessions overlap in time: capacity, peaks, shared accounts, binges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.intervals import covered_stretches, hourly_in_progress, overlapping_pairs, peak_concurrency, sittings
from reelhouse.functions import whole_seconds
from reelhouse.plans.facts import session_id
from reelhouse.plans.sessions import with_times
from reelhouse.plans.sessions import TIMED_SQL

SESSION_KEY = ["movie_title", "user_email", "size_mb", "start_at", "end_at"]


def _timed(streams: DataFrame) -> DataFrame:
    return with_times(streams).where(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())


def hourly_concurrent_sessions(streams: DataFrame) -> DataFrame:
    """Sessions in progress at some point of each clock hour."""
    valid = _timed(streams).where(F.col("end_ts") >= F.col("start_ts"))
    return hourly_in_progress(valid)


def movie_peak_concurrency(streams: DataFrame) -> DataFrame:
    """Per title: the most sessions running at one instant and when that first happened."""
    valid = _timed(streams).where(F.col("movie_title").isNotNull() & (F.col("end_ts") > F.col("start_ts")))
    return peak_concurrency(valid, "movie_title")


def overlapping_sessions_per_user(streams: DataFrame) -> DataFrame:
    """Per user: unordered pairs of distinct sessions that overlap in time."""
    valid = _timed(streams).where(F.col("user_email").isNotNull() & (F.col("end_ts") > F.col("start_ts")))
    # Sessions are told apart by a digest of all their fields, which is shorter than the fields.
    valid = valid.select("user_email", "start_ts", "end_ts", F.unhex(session_id()).alias("id")).distinct()
    return overlapping_pairs(valid, "user_email")


def binge_sittings(streams: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's sessions grouped into sittings split by gaps longer than ``gap_minutes``."""
    valid = _timed(streams).where(F.col("user_email").isNotNull() & (F.col("end_ts") >= F.col("start_ts")))
    tagged = sittings(valid.select("user_email", "movie_title", "start_ts", "end_ts"), "user_email", gap_minutes * 60)
    return tagged.groupBy("user_email", "sitting").agg(
        F.min("start_ts").alias("sitting_start"),
        F.max("end_ts").alias("sitting_end"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("movie_title").alias("movies"),
    ).drop("sitting")


def viewer_title_coverage(streams: DataFrame, movies: DataFrame) -> DataFrame:
    """Per viewer and catalogue title: the time really spent on it, its share of the running time, and when half was watched.

    Time that several sessions cover counts once. The running time may be
    unknown or 0; then there is neither a share nor a half.
    """
    valid = _timed(streams).where(F.col("user_email").isNotNull() & (F.col("end_ts") > F.col("start_ts")))
    lengths = movies.select("title", F.when(F.col("duration_mins") > 0, F.col("duration_mins")).alias("minutes"))
    keys = ["user_email", "title", "minutes"]
    rows = valid.withColumnRenamed("movie_title", "title").join(lengths, "title")
    stretches = covered_stretches(rows, keys).withColumn("seconds", whole_seconds("start_ts", "end_ts"))

    so_far = Window.partitionBy(*keys).orderBy("start_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.col("minutes") * 30 - (F.col("covered") - F.col("seconds"))
    reached = F.when((left > 0) & (left <= F.col("seconds")), F.timestamp_add("SECOND", left, F.col("start_ts")))
    totals = stretches.withColumn("covered", F.sum("seconds").over(so_far)).groupBy(*keys).agg(
        F.sum("seconds").alias("covered_seconds"), F.min(reached).alias("half_at")
    )
    share = F.col("covered_seconds") / (F.col("minutes") * 60)
    return totals.select("user_email", "title", "covered_seconds", share.alias("share"), "half_at")


# --- Reference SQL (DuckDB, over the raw feed tables) ---------------------------

VIEWER_TITLE_COVERAGE_SQL = f"""WITH {TIMED_SQL},
s AS (SELECT DISTINCT user_email, title, duration_mins, start_ts, end_ts FROM timed JOIN movies ON title = movie_title
      WHERE user_email IS NOT NULL AND end_ts > start_ts),
-- Between two neighbouring moments at which a session starts or ends, the pair is watching all the time or not at all.
moments AS (SELECT user_email, title, start_ts AS t FROM s UNION SELECT user_email, title, end_ts FROM s),
slices AS (SELECT *, lead(t) OVER (PARTITION BY user_email, title ORDER BY t) AS u FROM moments),
watched AS (SELECT DISTINCT user_email, title, duration_mins, t, date_diff('second', t, u) AS seconds
            FROM slices JOIN s USING (user_email, title) WHERE start_ts <= t AND end_ts >= u),
summed AS (SELECT *, sum(seconds) OVER (PARTITION BY user_email, title ORDER BY t) AS covered FROM watched)
SELECT user_email, title, sum(seconds)::BIGINT AS covered_seconds,
       CASE WHEN any_value(duration_mins) > 0 THEN sum(seconds) / (60 * any_value(duration_mins)) END AS share,
       min(CASE WHEN duration_mins > 0 AND covered >= 30 * duration_mins
                THEN t + to_seconds((30 * duration_mins - covered + seconds)::BIGINT) END) AS half_at
FROM summed GROUP BY 1, 2"""

HOURLY_CONCURRENT_SESSIONS_SQL = f"""WITH {TIMED_SQL},
v AS (SELECT date_trunc('hour', start_ts) AS first,
             greatest(date_trunc('hour', start_ts), date_trunc('hour', end_ts - INTERVAL 1 SECOND)) AS last
      FROM timed WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND end_ts >= start_ts)
SELECT h AS hour_start, count(*) AS sessions
FROM (SELECT unnest(generate_series(first, last, INTERVAL 1 HOUR)) AS h FROM v) GROUP BY 1"""

MOVIE_PEAK_CONCURRENCY_SQL = f"""WITH {TIMED_SQL},
v AS (SELECT movie_title, start_ts, end_ts FROM timed
      WHERE movie_title IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL AND end_ts > start_ts),
ev AS (SELECT movie_title, t, sum(d) AS net FROM (
         SELECT movie_title, start_ts AS t, 1 AS d FROM v UNION ALL SELECT movie_title, end_ts, -1 FROM v)
       GROUP BY 1, 2),
run AS (SELECT movie_title, t, sum(net) OVER (PARTITION BY movie_title ORDER BY t) AS running FROM ev)
SELECT movie_title, max(running) AS peak, arg_min(t, (-running, t)) AS peak_at FROM run GROUP BY 1"""

OVERLAPPING_SESSIONS_PER_USER_SQL = f"""WITH {TIMED_SQL},
v AS (SELECT DISTINCT movie_title, user_email, size_mb, start_at, end_at, start_ts, end_ts FROM timed
      WHERE user_email IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL AND end_ts > start_ts),
n AS (SELECT row_number() OVER () AS id, * FROM v)
SELECT a.user_email, count(*) AS overlapping_pairs
FROM n a JOIN n b ON a.user_email = b.user_email AND a.id < b.id
 AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts
GROUP BY 1"""

BINGE_SITTINGS_SQL = f"""WITH {TIMED_SQL},
v AS (SELECT user_email, movie_title, start_ts, end_ts FROM timed
      WHERE user_email IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL AND end_ts >= start_ts),
o AS (SELECT *, row_number() OVER (PARTITION BY user_email ORDER BY start_ts, end_ts) AS rn FROM v),
p AS (SELECT *, max(end_ts) OVER (PARTITION BY user_email ORDER BY rn
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM o),
s AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR start_ts > prev_end + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                 OVER (PARTITION BY user_email ORDER BY rn ROWS UNBOUNDED PRECEDING) AS sitting FROM p)
SELECT user_email, min(start_ts) AS sitting_start, max(end_ts) AS sitting_end, count(*) AS sessions,
       count(DISTINCT movie_title) AS movies
FROM s GROUP BY user_email, sitting"""
