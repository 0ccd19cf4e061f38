"""Approximate answers stay within their stated error bounds; exact operators match brute force."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.operators.quantiles import exact_median
from reelhouse.plans.sessions import with_times
from reelhouse.sources.tables import FeedTables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _within_rank(value, ordered, q, slack=0.01):
    n = len(ordered)
    a = max(1, math.floor((q - slack) * n))
    b = min(n, math.ceil((q + slack) * n))
    return ordered[a - 1] <= value <= ordered[b - 1]


def test_approx_median_size_within_one_percent_rank(spark, data_dir):
    sizes = sorted(r[0] for r in FeedTables(spark, data_dir).streams().where("size_mb IS NOT NULL").select("size_mb").collect())
    got = jobs.approx_median_size_gb(spark, data_dir).first()[0] * 1024
    assert _within_rank(got, sizes, 0.5)


def test_approx_session_length_quantiles_within_one_percent_rank(spark, data_dir):
    secs = sorted(
        r[0] for r in with_times(FeedTables(spark, data_dir).streams()).where("seconds IS NOT NULL").select("seconds").collect()
    )
    row = jobs.approx_session_length_quantiles(spark, data_dir).first()
    for q, v in zip((0.5, 0.9, 0.99), (row.p50, row.p90, row.p99)):
        assert _within_rank(v, secs, q)


def test_approx_distinct_viewers_within_five_percent(spark, data_dir):
    exact = {r.day: (r.sessions, r.users) for r in jobs.daily_viewing_summary(spark, data_dir).collect()}
    for r in jobs.approx_daily_distinct_viewers(spark, data_dir).collect():
        sessions, users = exact[r.day]
        assert r.sessions == sessions
        assert abs(r.users_estimate - users) <= 0.05 * users


def test_approx_title_reach_within_five_percent(spark, data_dir):
    exact = {r.movie_title: (r.sessions, r.users) for r in jobs.movie_popularity(spark, data_dir).collect()}
    got = jobs.approx_title_reach(spark, data_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        sessions, users = exact[r.movie_title]
        assert r.sessions == sessions
        assert abs(r.users_estimate - users) <= 0.05 * users


def test_approx_top_titles_bounds(spark, data_dir):
    streams = FeedTables(spark, data_dir).streams()
    n = streams.count()
    counts = {
        r.movie_title: r.c
        for r in streams.where("movie_title IS NOT NULL").groupBy("movie_title").agg(F.count(F.lit(1)).alias("c")).collect()
    }
    got = {r.movie_title: r.sessions_estimate for r in jobs.approx_top_titles(spark, data_dir).collect()}
    for title, c in counts.items():
        if c >= 0.01 * n:
            assert title in got
    for title, est in got.items():
        assert counts[title] >= 0.009 * n
        assert abs(est - counts[title]) <= 0.001 * n


@pytest.mark.parametrize(
    "values",
    [
        [5.0],
        [1.0, 2.0],
        [3.0, 1.0, 2.0, 2.0],
        [0.0] * 50 + [1.0] * 50,
        [1e-9] * 3 + [1e12] * 3 + [5.0],
        [7.0] * 500 + [1.0] * 10 + [9.0] * 300,
        [float(x) for x in range(1001)],
    ],
)
def test_exact_median_matches_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = exact_median(df, "v", bins=4).first()[0]
    assert got == pytest.approx(float(np.median(values)))


def test_exact_median_of_nothing_is_null(spark):
    df = spark.createDataFrame([], "v double")
    assert exact_median(df, "v").first()[0] is None
