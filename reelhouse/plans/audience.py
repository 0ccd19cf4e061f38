"""What titles have in common through their viewers: similar audiences and recommendations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.overlaps import shared_members
from reelhouse.plans.sessions import start_time
from reelhouse.session import written_once

# Titles that a watched one may recommend; the catalogue's size times this bounds the model.
NEIGHBOURS = 100
# So many viewers more are assumed for each title, so that a few viewers of a rare one say little.
DOUBT = 20


def _numbered_titles(movies: DataFrame) -> DataFrame:
    """Catalogue titles numbered from 0 in binary order; the catalogue is small, so one task may sort it."""
    return movies.select("title").distinct().withColumn("number", (F.row_number().over(Window.orderBy("title")) - 1).cast("int"))


def _title_sets(streams: DataFrame, titles: DataFrame) -> DataFrame:
    """Each known viewer with the numbers of the catalogue titles in their sessions."""
    watched = streams.where(F.col("user_email").isNotNull()).select("user_email", F.col("movie_title").alias("title"))
    return watched.join(titles, "title").groupBy("user_email").agg(F.collect_set("number").alias("titles"))


def _both_ways(shared: DataFrame) -> DataFrame:
    """(title, other, members, own, others): every pair of different titles from either side, with both audiences."""
    audiences = shared.where("a = b").select(F.col("a").alias("title"), F.col("members").alias("own"))
    ways = F.explode(F.array(F.struct(F.col("a").alias("title"), F.col("b").alias("other")), F.struct(F.col("b").alias("title"), F.col("a").alias("other"))))
    pairs = shared.where("a < b").select(ways.alias("way"), "members").select("way.*", "members")
    return pairs.join(audiences, "title").join(audiences.select(F.col("title").alias("other"), F.col("own").alias("others")), "other")


def also_watched_titles(streams: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """For each catalogue title the ``k`` others whose audience is most alike: shared viewers over viewers of either."""
    titles = _numbered_titles(movies)
    shared = written_once(shared_members(_title_sets(streams, titles), "titles"), "shared-viewers")
    similarity = F.col("members") / (F.col("own") + F.col("others") - F.col("members"))
    pairs = _both_ways(shared).withColumn("similarity", similarity)
    order = Window.partitionBy("title").orderBy(F.desc("similarity"), F.desc("members"), "other")
    best = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = titles.select(F.col("title").alias("name"), F.col("number"))
    best = best.join(names.select(F.col("name").alias("of"), F.col("number").alias("title")), "title")
    best = best.join(names.select(F.col("name").alias("similar_title"), F.col("number").alias("other")), "other")
    return best.select(F.col("of").alias("title"), "rank", "similar_title", F.col("members").alias("shared_viewers"), "similarity")


def movie_recommendations(streams: DataFrame, movies: DataFrame, cut: str, k: int = 10) -> DataFrame:
    """``k`` catalogue titles for every viewer with a session before ``cut``, none of them watched by then.

    A title scores by how many of its viewers' fellow viewers watched it: for
    each title that the viewer knows, the share of its audience that also
    watched the other one. The title's share of all viewers is added, so popular
    titles fill up what the viewer's own say nothing about. Learned from
    sessions before ``cut`` alone.
    """
    titles = _numbered_titles(movies)
    past = streams.where(start_time(streams) < F.lit(cut).cast("timestamp_ntz"))
    sets = written_once(_title_sets(past, titles), "title-sets")
    shared = written_once(shared_members(sets, "titles"), "shared-viewers")
    strength = F.col("members") / (F.col("own") + DOUBT)
    order = Window.partitionBy("title").orderBy(F.desc("strength"), "other")
    near = _both_ways(shared).withColumn("strength", strength).withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < NEIGHBOURS)

    # The model has at most NEIGHBOURS rows for each title of the catalogue, however many viewers there are.
    names = titles.orderBy("number").select("title").toArrow()["title"].to_pylist()
    model = near.select("title", "place", "other", "strength").toArrow()
    others, strengths = np.zeros((len(names), NEIGHBOURS), dtype=np.int64), np.zeros((len(names), NEIGHBOURS))
    at = np.asarray(model["title"]), np.asarray(model["place"])
    others[at], strengths[at] = np.asarray(model["other"]), np.asarray(model["strength"])
    audiences = shared.where("a = b").select("a", "members").toArrow()
    popular = np.zeros(len(names))
    popular[np.asarray(audiences["a"])] = np.asarray(audiences["members"]) / max(1, sets.count())

    def recommend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            picked = []
            for known in batch.column("titles"):
                known = np.sort(np.asarray(known.values))
                score = popular + np.bincount(others[known].ravel(), strengths[known].ravel(), len(names)) / len(known)
                score[known] = -1.0
                picked.append(np.argsort(-score, kind="stable")[: min(k, len(names) - len(known))])
            sizes = [len(p) for p in picked]
            viewers = batch.column("user_email").take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
            ranks = pa.array([rank for n in sizes for rank in range(1, n + 1)], pa.int32())
            yield pa.RecordBatch.from_arrays([viewers, ranks, pa.array([names[i] for p in picked for i in p], pa.string())], ["user_email", "rank", "title"])

    return sets.mapInArrow(recommend, "user_email string, rank int, title string")


# --- Reference SQL (DuckDB, over the raw feed tables) ---------------------------

ALSO_WATCHED_TITLES_SQL = """WITH seen AS (
  SELECT DISTINCT movie_title AS title, user_email FROM streams WHERE user_email IS NOT NULL AND movie_title IN (SELECT title FROM movies)),
viewers AS (SELECT title, count(*) AS n FROM seen GROUP BY 1),
pairs AS (SELECT a.title, b.title AS similar_title, count(*) AS shared FROM seen a JOIN seen b ON a.user_email = b.user_email AND a.title <> b.title GROUP BY 1, 2),
rated AS (SELECT p.*, shared / (x.n + y.n - shared) AS similarity FROM pairs p JOIN viewers x ON x.title = p.title JOIN viewers y ON y.title = p.similar_title)
SELECT title, row_number() OVER w AS rank, similar_title, shared AS shared_viewers, similarity FROM rated
WINDOW w AS (PARTITION BY title ORDER BY similarity DESC, shared DESC, similar_title) QUALIFY rank <= 10"""
