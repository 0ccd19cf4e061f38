"""Declared schemas of the six feeds and the nine loaded tables.

Every reader passes one of these, so no job pays for schema inference and a
feed whose header or types drift is caught at the reader.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# --- Flat feeds as they arrive in the inbox (CSV text, read by header) -----
USERS_CSV = T.StructType([T.StructField(n, S) for n in ("first_name", "last_name", "email")])
MOVIES_CSV = T.StructType(
    [T.StructField(n, S) for n in ("title", "duration_mins", "original_language", "size_mb")]
)
STREAMS_CSV = T.StructType(
    [T.StructField(n, S) for n in ("movie_title", "user_email", "size_mb", "start_at", "end_at")]
)

# --- Nested feeds (JSON documents) ------------------------------------------
BOOK_DOC = T.StructType(
    [
        T.StructField("name", S),
        T.StructField("pages", T.LongType()),
        T.StructField("author", S),
        T.StructField("publisher", S),
    ]
)
NATIONALITY = T.StructType(
    [T.StructField("id", S), T.StructField("label", S), T.StructField("slug", S)]
)
AUTHOR_DOC = T.StructType(
    [
        T.StructField(
            "metadata",
            T.StructType(
                [T.StructField("name", S), T.StructField("birth_date", S), T.StructField("died_at", S)]
            ),
        ),
        T.StructField("nationalities", T.ArrayType(NATIONALITY)),
    ]
)
REVIEW_BOOK = T.StructType(
    [
        T.StructField("id", S),
        T.StructField(
            "metadata", T.StructType([T.StructField("title", S), T.StructField("pages", S)])
        ),
    ]
)
REVIEW_MOVIE = T.StructType([T.StructField("id", T.LongType()), T.StructField("title", S)])
REVIEW_DOC = T.StructType(
    [
        T.StructField("content", T.StructType([T.StructField("text", S)])),
        T.StructField(
            "rating", T.StructType([T.StructField("rate", T.LongType()), T.StructField("label", S)])
        ),
        T.StructField("books", T.ArrayType(REVIEW_BOOK)),
        T.StructField("movies", T.ArrayType(REVIEW_MOVIE)),
        T.StructField("updated", S),
        T.StructField("created", S),
    ]
)

# --- Loaded tables ----------------------------------------------------------
USERS = USERS_CSV
MOVIES = T.StructType(
    [
        T.StructField("title", S),
        T.StructField("duration_mins", T.LongType()),
        T.StructField("original_language", S),
        T.StructField("size_mb", T.LongType()),
    ]
)
SESSIONS = T.StructType(
    [
        T.StructField("movie_title", S),
        T.StructField("user_email", S),
        T.StructField("size_mb", T.DoubleType()),
        T.StructField("start_at", S),
        T.StructField("end_at", S),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("end_ts", T.TimestampNTZType()),
        T.StructField("drop_file", S),
    ]
)
BOOKS = T.StructType(
    [
        T.StructField("name", S),
        T.StructField("pages", T.IntegerType()),
        T.StructField("author", S),
        T.StructField("publisher", S),
    ]
)
AUTHORS = T.StructType(
    [T.StructField("name", S), T.StructField("birth_date", S), T.StructField("died_at", S)]
)
NATIONALITIES = T.StructType(
    [T.StructField(n, S) for n in ("id", "label", "slug", "author")]
)
REVIEWS = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("text", S),
        T.StructField("rate", T.LongType()),
        T.StructField("label", S),
        T.StructField("updated", S),
        T.StructField("created", S),
    ]
)
REVIEWS_BOOKS = T.StructType([T.StructField(n, S) for n in ("id", "title", "pages", "review_id")])
REVIEWS_MOVIES = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("title", S), T.StructField("review_id", S)]
)

TABLES = {
    "users": USERS,
    "movies": MOVIES,
    "streams": SESSIONS,
    "authors": AUTHORS,
    "nationalities": NATIONALITIES,
    "books": BOOKS,
    "reviews": REVIEWS,
    "reviews_books": REVIEWS_BOOKS,
    "reviews_movies": REVIEWS_MOVIES,
}

# Order in which a full load applies the feeds: parents before children.
LOAD_ORDER = [
    "users",
    "movies",
    "streams",
    "authors",
    "nationalities",
    "books",
    "reviews",
    "reviews_books",
    "reviews_movies",
]


def conform(df, schema: T.StructType):
    """Select a table's declared columns, in order, cast to declared types."""
    from pyspark.sql import functions as F

    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
