"""Review documents: content ids, flattening, and what reviews say.

Reviews carry no key. A document's id is the SHA-256 of its whole content
serialised as JSON (arrays in their order, NULLs written out), so equal
documents share an id wherever and however often they arrive, and an
edited copy gets a new one. The id is computed per row before any explode,
so it does not depend on file split, order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import rate_word, review_title, text_date

DOC_FIELDS = ["content", "rating", "books", "movies", "updated", "created"]


def review_id() -> F.Column:
    """Content id of a review document row."""
    doc = F.struct(*[F.col(c) for c in DOC_FIELDS])
    return F.sha2(F.to_json(doc, {"ignoreNullFields": "false"}), 256)


def with_review_id(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("review_id", review_id())


def distinct_documents(reviews: DataFrame) -> DataFrame:
    """One row per distinct document, with its ``review_id``.

    The de-duplication is an aggregation on the id, so copies collapse in
    each task before the shuffle however many there are.
    """
    return with_review_id(reviews).dropDuplicates(["review_id"])


def flat_reviews(docs: DataFrame) -> DataFrame:
    """The reviews table: id, text, rate, label, updated, created."""
    return docs.select(
        F.col("review_id").alias("id"),
        F.col("content.text").alias("text"),
        F.col("rating.rate").alias("rate"),
        F.col("rating.label").alias("label"),
        "updated",
        "created",
    )


def review_books(docs: DataFrame) -> DataFrame:
    """One row per books element: id, title, pages (text as given), review_id."""
    return docs.select("review_id", F.explode("books").alias("b")).select(
        F.col("b.id").alias("id"),
        F.col("b.metadata.title").alias("title"),
        F.col("b.metadata.pages").alias("pages"),
        "review_id",
    )


def review_movies(docs: DataFrame) -> DataFrame:
    """One row per movies element: id, title, review_id."""
    return docs.select("review_id", F.explode("movies").alias("m")).select(
        F.col("m.id").alias("id"), F.col("m.title").alias("title"), "review_id"
    )


def mentions(reviews: DataFrame) -> DataFrame:
    """Distinct (review_id, kind, title) of every titled element, kind 'movie' or 'book'.

    One scan hashes each document once; the movie and book sides below are
    filters over this one de-duplicated result, so Spark reuses its shuffle.
    """
    elements = F.concat(
        F.transform(F.coalesce("movies.title", F.array()), lambda t: F.struct(F.lit("movie").alias("kind"), t.alias("title"))),
        F.transform(
            F.coalesce("books.metadata.title", F.array()), lambda t: F.struct(F.lit("book").alias("kind"), t.alias("title"))
        ),
    )
    return (
        with_review_id(reviews)
        .select("review_id", F.explode(elements).alias("e"))
        .select("review_id", "e.kind", "e.title")
        .where(F.col("title").isNotNull())
        .distinct()
    )


def movie_mentions(reviews: DataFrame) -> DataFrame:
    """Distinct (review_id, title) of movie elements with a title."""
    return mentions(reviews).where(F.col("kind") == "movie").select("review_id", "title")


def book_mentions(reviews: DataFrame) -> DataFrame:
    """Distinct (review_id, title) of book elements with a title."""
    return mentions(reviews).where(F.col("kind") == "book").select("review_id", "title")


def document_rates(reviews: DataFrame) -> DataFrame:
    """(review_id, rate) for every distinct document."""
    return with_review_id(reviews).select("review_id", F.col("rating.rate").alias("rate")).distinct()


def rating_label_mismatches(reviews: DataFrame) -> DataFrame:
    """Distinct documents whose rating is missing, out of range, or mislabelled."""
    docs = distinct_documents(reviews).select(
        F.col("rating").isNull().alias("no_rating"),
        F.col("rating.rate").alias("rate"),
        F.col("rating.label").alias("label"),
    )
    word = rate_word("rate")
    bad = F.col("no_rating") | word.isNull() | ~F.col("label").eqNullSafe(word)
    return docs.where(bad).groupBy("rate", "label").agg(F.count(F.lit(1)).alias("documents"))


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Each review in its newest version, with the number of its versions.

    Documents are versions of one review if only their rating and time of
    update differ. The latest update is the newest; of equally late ones the
    one with the highest rate, then the greatest label. A missing value comes
    before all others.
    """
    kept = F.struct(F.col("content.text").alias("text"), "created", "books", "movies")
    version = F.struct("updated", F.col("rating.rate").alias("rate"), F.col("rating.label").alias("label"))
    # Reviews are told apart by a digest, so long texts are no sorting keys; copies collapse before the shuffle.
    rows = reviews.select(F.sha2(F.to_json(kept, {"ignoreNullFields": "false"}), 256).alias("review"), kept.alias("kept"), version.alias("version"))
    once = rows.groupBy("review", "version").agg(F.any_value("kept").alias("kept"))
    newest = once.groupBy("review").agg(F.any_value("kept").alias("kept"), F.max("version").alias("newest"), F.count("*").alias("versions"))
    return newest.select("kept.text", "newest.rate", "newest.label", "newest.updated", "kept.created", "kept.books", "kept.movies", "versions")


def review_copy_counts(reviews: DataFrame) -> DataFrame:
    """Histogram of deliveries per distinct document."""
    copies = with_review_id(reviews).groupBy("review_id").agg(F.count(F.lit(1)).alias("copies"))
    return copies.groupBy("copies").agg(F.count(F.lit(1)).alias("documents"))


def review_volume_by_month(reviews: DataFrame) -> DataFrame:
    """Distinct documents, rated documents and mean rate per month of creation."""
    docs = distinct_documents(reviews).select(
        F.trunc(text_date("created"), "month").alias("month"), F.col("rating.rate").alias("rate")
    )
    return (
        docs.where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.count("rate").alias("rated"),
            F.avg("rate").alias("mean_rate"),
        )
    )


def movie_book_links(reviews: DataFrame) -> DataFrame:
    """Every (movie, book) title pair listed together, with the number of documents."""
    movies = movie_mentions(reviews).withColumnRenamed("title", "movie")
    books = book_mentions(reviews).withColumnRenamed("title", "book")
    return (
        movies.join(books, "review_id")
        .groupBy("movie", "book")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )


def _rating_by_title(mentions: DataFrame, rates: DataFrame, title_col: str) -> DataFrame:
    per_doc = mentions.select(title_col, "review_id").distinct().join(rates, "review_id")
    return per_doc.groupBy(title_col).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("rate").alias("rated"),
        F.avg("rate").alias("mean_rate"),
    )


def _catalogue_mentions(mentions: DataFrame, catalogue: DataFrame, name_col: str, out_col: str) -> DataFrame:
    """Mentions matched to catalogue entries whose upper-cased name equals the mention."""
    spelled = catalogue.select(F.col(name_col).alias(out_col), review_title(name_col).alias("title"))
    return mentions.join(spelled, "title")


def review_rating_by_movie(reviews: DataFrame, movies: DataFrame) -> DataFrame:
    """Mentioning documents, rated documents and mean rate per catalogue movie."""
    matched = _catalogue_mentions(movie_mentions(reviews), movies, "title", "catalogue_title")
    out = _rating_by_title(matched, document_rates(reviews), "catalogue_title")
    return out.withColumnRenamed("catalogue_title", "title")


def review_rating_by_book(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Mentioning documents, rated documents and mean rate per current book."""
    matched = _catalogue_mentions(book_mentions(reviews), books, "name", "name")
    return _rating_by_title(matched, document_rates(reviews), "name")


def top_rated_movies(reviews: DataFrame, movies: DataFrame, k: int = 10, min_rated: int = 20) -> DataFrame:
    """The ``k`` best-rated catalogue movies among those with ``min_rated`` rated reviews."""
    rated = review_rating_by_movie(reviews, movies).where(F.col("rated") >= min_rated)
    order = [F.col("mean_rate").desc(), F.col("rated").desc(), F.col("title").asc()]
    top = rated.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "title", "rated", "mean_rate"
    )


def unmatched_review_titles(reviews: DataFrame, movies: DataFrame, books: DataFrame) -> DataFrame:
    """Review titles that match no catalogue movie or current book."""
    movie_spellings = movies.select(review_title("title").alias("title")).distinct()
    book_spellings = books.select(review_title("name").alias("title")).distinct()
    lost_movies = movie_mentions(reviews).join(movie_spellings, "title", "left_anti").withColumn("kind", F.lit("movie"))
    lost_books = book_mentions(reviews).join(book_spellings, "title", "left_anti").withColumn("kind", F.lit("book"))
    return (
        lost_movies.unionByName(lost_books)
        .groupBy("kind", "title")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )


def book_pages_disagreement(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Book mentions whose numeric page count differs from the catalogue."""
    elements = (
        with_review_id(reviews)
        .select("review_id", F.explode("books").alias("b"))
        .select("review_id", F.col("b.metadata.title").alias("title"), F.col("b.metadata.pages").alias("pages"))
        .where(F.col("pages").rlike("^[0-9]+$"))
        .withColumn("review_pages", F.col("pages").try_cast("decimal(38,0)"))
    )
    catalogue = books.where(F.col("pages").isNotNull()).select(
        F.col("name").alias("book_name"), review_title("name").alias("title"), F.col("pages").alias("catalogue_pages")
    )
    differing = elements.join(catalogue, "title").where(
        ~F.col("review_pages").eqNullSafe(F.col("catalogue_pages").cast("decimal(38,0)"))
    )
    return differing.groupBy(
        "book_name", F.col("review_pages").try_cast("bigint").alias("review_pages"), "title", "catalogue_pages"
    ).agg(F.count_distinct("review_id").alias("reviews"))


# --- Reference SQL (DuckDB, over the raw feed tables) ---------------------------
# DOCUMENTS_SQL numbers the distinct documents (docs) and lists their distinct
# movie (mm) and book (bm) mentions as CTEs for statements that need them.

DOCUMENTS_SQL = """docs AS (SELECT row_number() OVER () AS doc, *, rating.rate AS rate
         FROM (SELECT DISTINCT content, rating, books, movies, updated, created FROM reviews)),
mm AS (SELECT DISTINCT doc, m.title AS title FROM (SELECT doc, unnest(movies) AS m FROM docs) WHERE m.title IS NOT NULL),
bm AS (SELECT DISTINCT doc, b.metadata.title AS title FROM (SELECT doc, unnest(books) AS b FROM docs)
       WHERE b.metadata.title IS NOT NULL)"""

RATING_LABEL_MISMATCHES_SQL = f"""WITH {DOCUMENTS_SQL}
SELECT rate, rating.label AS label, count(*) AS documents FROM docs
WHERE rating IS NULL OR rate IS NULL OR rate NOT BETWEEN 1 AND 5
   OR rating.label IS DISTINCT FROM (['ONE', 'TWO', 'THREE', 'FOUR', 'FIVE'])[rate]
GROUP BY 1, 2"""

LATEST_REVIEWS_SQL = """SELECT text, version.rate AS rate, version.label AS label, version.updated AS updated, created, books, movies, versions FROM (
  SELECT content.text AS text, created, books, movies,
         count(DISTINCT row(updated, rating.rate, rating.label)) AS versions,
         first({'updated': updated, 'rate': rating.rate, 'label': rating.label}
               ORDER BY updated DESC NULLS LAST, rating.rate DESC NULLS LAST, rating.label DESC NULLS LAST) AS version
  FROM reviews GROUP BY ALL)"""

REVIEW_COPY_COUNTS_SQL = """SELECT copies, count(*) AS documents FROM (
  SELECT count(*) AS copies FROM reviews GROUP BY content, rating, books, movies, updated, created) GROUP BY 1"""

REVIEW_VOLUME_BY_MONTH_SQL = f"""WITH {DOCUMENTS_SQL},
d AS (SELECT *, CASE WHEN regexp_full_match(substr(created, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     THEN try_strptime(substr(created, 1, 10), '%Y-%m-%d') END AS day FROM docs)
SELECT date_trunc('month', day)::DATE AS month, count(*) AS documents, count(rate) AS rated, avg(rate) AS mean_rate
FROM d WHERE day IS NOT NULL GROUP BY 1"""

MOVIE_BOOK_LINKS_SQL = f"""WITH {DOCUMENTS_SQL}
SELECT mm.title AS movie, bm.title AS book, count(*) AS reviews FROM mm JOIN bm USING (doc) GROUP BY 1, 2"""

REVIEW_RATING_BY_MOVIE_SQL = f"""WITH {DOCUMENTS_SQL}
SELECT m.title, count(*) AS reviews, count(d.rate) AS rated, avg(d.rate) AS mean_rate
FROM movies m JOIN mm ON mm.title = upper(m.title) JOIN docs d ON d.doc = mm.doc GROUP BY m.title"""

TOP_RATED_MOVIES_SQL = f"""WITH {DOCUMENTS_SQL},
r AS (SELECT m.title, count(d.rate) AS rated, avg(d.rate) AS mean_rate
      FROM movies m JOIN mm ON mm.title = upper(m.title) JOIN docs d ON d.doc = mm.doc GROUP BY m.title)
SELECT * FROM (SELECT row_number() OVER (ORDER BY mean_rate DESC, rated DESC, title ASC)::INT AS rank,
                      title, rated, mean_rate FROM r WHERE rated >= 20) WHERE rank <= 10"""


def _with_catalogue(sql: str) -> str:
    from reelhouse.plans.catalog import CATALOGUE_SQL

    return sql.replace("WITH ", f"WITH {CATALOGUE_SQL},\n", 1)


REVIEW_RATING_BY_BOOK_SQL = _with_catalogue(f"""WITH {DOCUMENTS_SQL}
SELECT b.name, count(*) AS reviews, count(d.rate) AS rated, avg(d.rate) AS mean_rate
FROM cur_books b JOIN bm ON bm.title = upper(b.name) JOIN docs d ON d.doc = bm.doc GROUP BY b.name""")

UNMATCHED_REVIEW_TITLES_SQL = _with_catalogue(f"""WITH {DOCUMENTS_SQL}
SELECT 'movie' AS kind, title, count(*) AS reviews FROM mm WHERE title NOT IN (SELECT upper(title) FROM movies) GROUP BY 2
UNION ALL
SELECT 'book', title, count(*) FROM bm WHERE title NOT IN (SELECT upper(name) FROM cur_books) GROUP BY 2""")

BOOK_PAGES_DISAGREEMENT_SQL = _with_catalogue(f"""WITH {DOCUMENTS_SQL},
be AS (SELECT doc, b.metadata.title AS title, TRY_CAST(b.metadata.pages AS DECIMAL(38, 0)) AS review_pages
       FROM (SELECT doc, unnest(books) AS b FROM docs) WHERE regexp_full_match(b.metadata.pages, '[0-9]+'))
SELECT c.name AS book_name, be.review_pages::BIGINT AS review_pages, be.title, c.pages AS catalogue_pages,
       count(DISTINCT be.doc) AS reviews
FROM be JOIN cur_books c ON upper(c.name) = be.title
WHERE c.pages IS NOT NULL AND be.review_pages IS DISTINCT FROM c.pages
GROUP BY 1, 2, 3, 4""")
