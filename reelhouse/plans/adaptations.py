"""Which streamed movies are based on books, as reviews reveal it.

The catalogue stores no adaptation link. A movie is based on a book when
one review document lists both: a movies element equal to the upper-cased
movie title and a books element equal to the upper-cased book name. Every
job below reduces each side to distinct keys (titles, mentions, links)
before it joins, so a hot title or a much-copied review costs one row per
task rather than one row per session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import review_title
from reelhouse.operators.components import connected_components
from reelhouse.operators.distinct_counts import distinct_members
from reelhouse.plans.reviews import book_mentions, mentions, movie_mentions, with_review_id
from reelhouse.plans.sessions import _ts, start_time, with_times


def book_based_share(streams: DataFrame, reviews: DataFrame) -> DataFrame:
    """Percentage of distinct streamed titles that some review links to a book."""
    return share_of_titles(streams, titles_with_books(reviews))


def titles_with_books(reviews: DataFrame) -> DataFrame:
    """Distinct ``spelled``: movie titles, as reviews spell them, of documents that list a book too."""
    spelled = reviews.where(F.size("books") > 0).select(F.explode("movies.title").alias("spelled"))
    return spelled.where(F.col("spelled").isNotNull()).distinct()


def share_of_titles(streams: DataFrame, spelled: DataFrame) -> DataFrame:
    """Percentage of distinct streamed titles that are among the ``spelled`` ones."""
    linked = spelled.distinct().withColumn("linked", F.lit(True))
    titles = (
        streams.where(F.col("movie_title").isNotNull())
        .select("movie_title")
        .distinct()
        .withColumn("spelled", review_title("movie_title"))
    )
    flagged = titles.join(linked, "spelled", "left")
    return flagged.agg(
        F.try_divide(F.count("linked").cast("double") * 100, F.count(F.lit(1))).cast("double").alias("percentage")
    )


def _book_links(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Distinct (movie element title, review_id, book name, author) for current books."""
    spelled = books.select("name", "author", review_title("name").alias("title"))
    mentioned = book_mentions(reviews).join(spelled, "title").select("review_id", "name", "author")
    return movie_mentions(reviews).withColumnRenamed("title", "movie").join(mentioned, "review_id")


def _labelled_authors(authors: DataFrame, nationalities: DataFrame) -> DataFrame:
    return (
        nationalities.where(F.col("label").isNotNull())
        .select("label", "author")
        .join(authors.select(F.col("name").alias("author")), "author", "left_semi")
        .distinct()
    )


def adaptations_by_nationality(
    streams: DataFrame,
    reviews: DataFrame,
    books: DataFrame,
    authors: DataFrame,
    nationalities: DataFrame,
    label: str,
    lo,
    hi,
) -> DataFrame:
    """Distinct (movie_title, movie, book) for titles streamed in [lo, hi) based on books by ``label`` authors."""
    return mentioned_adaptations(streams, mentions(reviews), books, authors, nationalities, label, lo, hi).orderBy("movie_title")


def mentioned_adaptations(
    streams: DataFrame,
    mentioned: DataFrame,
    books: DataFrame,
    authors: DataFrame,
    nationalities: DataFrame,
    label: str,
    lo,
    hi,
) -> DataFrame:
    """The rows of ``adaptations_by_nationality``, from what reviews mention instead of the reviews."""
    writers = _labelled_authors(authors, nationalities).where(F.col("label") == label).select("author")
    their_books = books.join(writers, "author", "left_semi").select(review_title("name").alias("title"))
    book_docs = mentioned.where(F.col("kind") == "book").join(their_books.distinct(), "title").select(
        "review_id", F.col("title").alias("book")
    )
    start = start_time(streams)
    watched = (
        streams.where(F.col("movie_title").isNotNull() & (start >= _ts(lo)) & (start < _ts(hi)))
        .select("movie_title")
        .distinct()
        .withColumn("title", review_title("movie_title"))
    )
    movie_docs = mentioned.where(F.col("kind") == "movie").join(watched, "title").select(
        "review_id", "movie_title", F.col("title").alias("movie")
    )
    return movie_docs.join(book_docs, "review_id").select("movie_title", "movie", "book").distinct()


def movie_count_by_nationality(
    streams: DataFrame,
    reviews: DataFrame,
    books: DataFrame,
    authors: DataFrame,
    nationalities: DataFrame,
    label: str,
    lo,
    hi,
) -> DataFrame:
    """Distinct streamed titles in [lo, hi) based on books by ``label`` authors."""
    pairs = adaptations_by_nationality(streams, reviews, books, authors, nationalities, label, lo, hi)
    return pairs.agg(F.count_distinct("movie_title").alias("movies"))


def nationality_adaptation_counts(
    streams: DataFrame, reviews: DataFrame, books: DataFrame, authors: DataFrame, nationalities: DataFrame
) -> DataFrame:
    """Per nationality label and month of start: distinct streamed titles based on their books."""
    labelled_books = books.select("name", "author").join(_labelled_authors(authors, nationalities), "author")
    links = (
        _book_links(reviews, books.select("name", "author"))
        .join(labelled_books.select("name", "label"), "name")
        .select("movie", "label")
        .distinct()
    )
    start = start_time(streams)
    watched = (
        streams.where(F.col("movie_title").isNotNull() & start.isNotNull())
        .select("movie_title", F.trunc(start.cast("date"), "month").alias("month"))
        .distinct()
        .withColumn("movie", review_title("movie_title"))
    )
    return (
        watched.join(links, "movie")
        .groupBy("label", "month")
        .agg(F.count_distinct("movie_title").alias("movies"))
    )


def _reach(streams: DataFrame, links: DataFrame, group: str) -> DataFrame:
    """Sessions, distinct viewers and watch seconds of the movies linked to each ``group``."""
    watched = with_times(streams).where(F.col("movie_title").isNotNull()).withColumn("movie", review_title("movie_title"))
    # Sums need no viewers, so tasks pass on one row per movie; only the viewers are shuffled, once.
    totals = watched.groupBy("movie").agg(F.count(F.lit(1)).alias("n"), F.sum("seconds").alias("secs"))
    sums = totals.join(links, "movie").groupBy(group).agg(F.sum("n").alias("sessions"), F.sum("secs").alias("secs"))
    viewers = distinct_members(watched.select("movie", "user_email").distinct(), "movie", "user_email", links, group)
    return sums.join(viewers, group, "left").select(
        group, "sessions", F.coalesce("members", F.lit(0)).alias("users"), F.coalesce("secs", F.lit(0)).cast("bigint").alias("watch_seconds")
    )


def author_viewing_reach(streams: DataFrame, reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Sessions and distinct viewers of movies linked to each author's books."""
    links = _book_links(reviews, books.where(F.col("author").isNotNull())).select("movie", "author").distinct()
    return _reach(streams, links, "author").drop("watch_seconds")


def book_adaptation_viewing(streams: DataFrame, reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Sessions, distinct viewers and watch seconds of each book's film adaptations."""
    return _reach(streams, _book_links(reviews, books).select("movie", "name").distinct(), "name")


def adaptation_catalogue(movies: DataFrame, books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Catalogue movies linked to current books, with author and linking documents."""
    films = movies.select("title", review_title("title").alias("movie"))
    links = _book_links(reviews, books).join(films, "movie")
    return links.groupBy("title", F.col("name").alias("book_name"), "author").agg(
        F.count_distinct("review_id").alias("reviews")
    )


def adaptation_clusters(reviews: DataFrame) -> DataFrame:
    """Movie and book titles grouped into clusters connected through shared reviews."""
    docs = with_review_id(reviews)
    nodes = docs.select("review_id", F.explode("movies.title").alias("title")).withColumn(
        "kind", F.lit("movie")
    ).unionByName(
        docs.select("review_id", F.explode("books.metadata.title").alias("title")).withColumn("kind", F.lit("book"))
    )
    membership = nodes.where(F.col("title").isNotNull()).select(
        "review_id", F.concat_ws(":", "kind", "title").alias("node"), "kind", "title"
    )
    labels = connected_components(membership, "review_id", "node")
    named = membership.select("node", "kind", "title").distinct().join(labels, "node")
    sizes = named.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return named.join(sizes, "label").select("kind", "title", F.col("label").alias("cluster"), "size")


# --- Reference SQL (DuckDB, over the raw feed tables) ---------------------------
BOOK_BASED_SHARE_SQL = """WITH st AS (SELECT DISTINCT movie_title FROM streams WHERE movie_title IS NOT NULL),
linked AS (SELECT DISTINCT m.title AS t FROM (SELECT unnest(movies) AS m FROM reviews WHERE len(books) > 0)
           WHERE m.title IS NOT NULL)
SELECT (100.0 * count(*) FILTER (WHERE upper(movie_title) IN (SELECT t FROM linked)) / nullif(count(*), 0))::DOUBLE
       AS percentage FROM st"""


def _adaptation_sql(body: str) -> str:
    from reelhouse.plans.catalog import CATALOGUE_SQL
    from reelhouse.plans.reviews import DOCUMENTS_SQL
    from reelhouse.plans.sessions import TIMED_SQL

    return f"WITH {TIMED_SQL},\n{CATALOGUE_SQL},\n{DOCUMENTS_SQL},\n{body}"


def _nationality_pairs_sql(hi: str) -> str:
    return f"""writers AS (SELECT DISTINCT author FROM cur_nats
                WHERE label = 'Singaporeans' AND author IN (SELECT name FROM cur_authors)),
qb AS (SELECT DISTINCT upper(name) AS book FROM cur_books WHERE author IN (SELECT author FROM writers)),
w AS (SELECT DISTINCT movie_title FROM timed WHERE movie_title IS NOT NULL
      AND start_ts >= TIMESTAMP '2021-12-01 00:00:00' AND start_ts < TIMESTAMP '{hi}'),
pairs AS (SELECT DISTINCT w.movie_title, mm.title AS movie, bm.title AS book
          FROM w JOIN mm ON mm.title = upper(w.movie_title) JOIN bm ON bm.doc = mm.doc JOIN qb ON qb.book = bm.title)"""


ADAPTATIONS_BY_NATIONALITY_SQL = _adaptation_sql(
    _nationality_pairs_sql("2021-12-31 23:59:00") + "\nSELECT * FROM pairs"
)

MOVIE_COUNT_BY_NATIONALITY_SQL = _adaptation_sql(
    _nationality_pairs_sql("2022-01-01 00:00:00") + "\nSELECT count(DISTINCT movie_title) AS movies FROM pairs"
)

NATIONALITY_ADAPTATION_COUNTS_SQL = _adaptation_sql("""la AS (SELECT DISTINCT label, author FROM cur_nats
       WHERE label IS NOT NULL AND author IN (SELECT name FROM cur_authors)),
lb AS (SELECT DISTINCT la.label, upper(b.name) AS book FROM cur_books b JOIN la ON b.author = la.author),
links AS (SELECT DISTINCT mm.title AS movie, lb.label FROM mm JOIN bm USING (doc) JOIN lb ON lb.book = bm.title),
w AS (SELECT DISTINCT movie_title, date_trunc('month', start_ts)::DATE AS month FROM timed
      WHERE movie_title IS NOT NULL AND start_ts IS NOT NULL)
SELECT label, month, count(DISTINCT movie_title) AS movies
FROM w JOIN links ON links.movie = upper(w.movie_title) GROUP BY 1, 2""")

AUTHOR_VIEWING_REACH_SQL = _adaptation_sql("""links AS (SELECT DISTINCT mm.title AS movie, b.author
       FROM mm JOIN bm USING (doc) JOIN cur_books b ON upper(b.name) = bm.title WHERE b.author IS NOT NULL)
SELECT author, count(*) AS sessions, count(DISTINCT user_email) AS users
FROM timed s JOIN links ON links.movie = upper(s.movie_title) GROUP BY 1""")

BOOK_ADAPTATION_VIEWING_SQL = _adaptation_sql("""links AS (SELECT DISTINCT mm.title AS movie, b.name
       FROM mm JOIN bm USING (doc) JOIN cur_books b ON upper(b.name) = bm.title)
SELECT name, count(*) AS sessions, count(DISTINCT user_email) AS users, coalesce(sum(seconds), 0) AS watch_seconds
FROM timed s JOIN links ON links.movie = upper(s.movie_title) GROUP BY 1""")

ADAPTATION_CATALOGUE_SQL = _adaptation_sql("""x AS (SELECT 1)
SELECT m.title, b.name AS book_name, any_value(b.author) AS author, count(DISTINCT mm.doc) AS reviews
FROM movies m JOIN mm ON mm.title = upper(m.title) JOIN bm ON bm.doc = mm.doc
JOIN cur_books b ON upper(b.name) = bm.title GROUP BY m.title, b.name""")
