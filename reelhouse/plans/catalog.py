"""The vendor catalogues: books, authors and nationalities.

Books and author documents arrive as full nightly snapshots tagged with
``drop_date``. The current tables are what applying every snapshot in date
order leaves behind: bad nights are refused whole, listed keys are replaced,
and keys a night omits are kept (the vendor may delete what we retain).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.keys import refused_batches
from reelhouse.operators.merge import replace_children, upsert_by_key
from reelhouse.operators.snapshots import BASE_NIGHT, accepted_rows, changes, latest_rows, with_base
from reelhouse.session import written_once
from reelhouse.sources.store import TableStore

BOOK_VALUES = ["pages", "author", "publisher"]
AUTHOR_VALUES = ["birth_date", "died_at"]


def book_rows(books: DataFrame) -> DataFrame:
    """Snapshot rows with typed page counts."""
    return books.select("drop_date", "name", F.col("pages").cast("int").alias("pages"), "author", "publisher")


def current_books(books: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """The books table after applying every nightly snapshot (optionally onto ``loaded``)."""
    accepted = with_base(accepted_rows(book_rows(books), "name", "drop_date"), loaded, "drop_date")
    return latest_rows(accepted, "name", "drop_date", BOOK_VALUES)


def _increment(accepted: DataFrame, loaded: DataFrame | None, compare: list[str]) -> DataFrame:
    """New and changed rows of each accepted night, against the table just before it."""
    tagged = changes(with_base(accepted, loaded, "drop_date"), "name", "drop_date", compare)
    return tagged.where((F.col("change") != "unchanged") & (F.col("drop_date") > F.lit(BASE_NIGHT).cast("date")))


def book_snapshot_increment(books: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """New and changed books of each accepted night, against the table just before it (at first ``loaded``)."""
    return _increment(accepted_rows(book_rows(books), "name", "drop_date"), loaded, BOOK_VALUES).select(
        "drop_date", "name", "pages", "author", "publisher", "change"
    )


def night_of(name: Column) -> Column:
    """The date in a snapshot's name, or the whole name if it has none; either orders the nights."""
    date = F.regexp_extract(name.cast("string"), r"[0-9]{4}-[0-9]{2}-[0-9]{2}", 0)
    return F.when(date != "", date).otherwise(name.cast("string"))


def not_outdated(rows: DataFrame, night: str, applied: DataFrame) -> DataFrame:
    """Snapshot rows without those of names for which a later night has been applied already."""
    known = applied.select("name", F.col("night").alias("applied"))
    return rows.join(known, "name", "left").where(F.col("applied").isNull() | (night_of(F.col(night)) >= F.col("applied"))).drop("applied")


def latest_nights(rows: DataFrame) -> DataFrame:
    """The latest night that lists each name."""
    return rows.groupBy("name").agg(F.max(night_of(F.col("drop_date"))).alias("night"))


def apply_book_snapshots(books: DataFrame, store: TableStore) -> DataFrame:
    """Bring the store's books table up to date with new nightly snapshots; returns the rows that changed it.

    Only new and changed rows are applied, by name; books that the vendor
    deleted stay. ``book_nights`` keeps the latest night that listed each book:
    a night that arrives late changes no newer row, and one that comes again changes nothing.
    """
    since = store.state()
    accepted = accepted_rows(book_rows(books), "name", "drop_date")
    accepted = written_once(not_outdated(accepted, "drop_date", store.read("book_nights")), "book-rows")
    increment = written_once(_increment(accepted, store.read("books"), BOOK_VALUES), "book-increment")
    latest = latest_rows(increment, "name", "drop_date", BOOK_VALUES)
    store.commit(
        replace={
            "books": upsert_by_key(store.read("books"), latest, "name"),
            "book_nights": upsert_by_key(store.read("book_nights"), latest_nights(accepted), "name"),
        },
        since=since,
    )
    return increment.select("drop_date", "name", *BOOK_VALUES, "change")


def vendor_snapshot_summary(books: DataFrame) -> DataFrame:
    """Per night: rows listed, refused or not, and added/changed/unchanged/missing names."""
    rows = book_rows(books)
    listed = rows.groupBy("drop_date").agg(F.count(F.lit(1)).alias("listed"))
    refused = refused_batches(rows, "name", ["drop_date"]).withColumn("refused", F.lit(True))
    tagged = changes(accepted_rows(rows, "name", "drop_date"), "name", "drop_date", BOOK_VALUES)
    counts = tagged.groupBy("drop_date").agg(
        F.count(F.when(F.col("change") == "new", 1)).alias("added"),
        F.count(F.when(F.col("change") == "changed", 1)).alias("changed"),
        F.count(F.when(F.col("change") == "unchanged", 1)).alias("unchanged"),
    )
    # The table before a night holds every name added by earlier accepted nights.
    from pyspark.sql import Window

    before = F.coalesce(
        F.sum("added").over(Window.orderBy("drop_date").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    counts = counts.withColumn("missing", before - F.col("changed") - F.col("unchanged"))
    # One row per night: a window without partitions is fine over this aggregate.
    out = listed.join(refused, "drop_date", "left").join(counts, "drop_date", "left")
    return out.select(
        "drop_date",
        "listed",
        F.coalesce("refused", F.lit(False)).alias("refused"),
        "added",
        "changed",
        "unchanged",
        "missing",
    )


def author_documents(authors: DataFrame, night: str = "drop_date") -> DataFrame:
    """Documents as flat rows of a night, their nationality list cleaned of placeholder labels."""
    kept = F.filter(
        F.coalesce(F.col("nationalities"), F.array().cast("array<struct<id:string,label:string,slug:string>>")),
        lambda n: n["label"].isNull() | ~n["label"].isin("", "None"),
    )
    return authors.select(
        night,
        F.col("metadata.name").alias("name"),
        F.col("metadata.birth_date").alias("birth_date"),
        F.col("metadata.died_at").alias("died_at"),
        kept.alias("nationalities"),
    )


def _accepted_authors(authors: DataFrame) -> DataFrame:
    # Documents without a name are skipped by the load, so they never refuse a night.
    return accepted_rows(author_documents(authors), "name", "drop_date", null_is_violation=False)


def current_author_docs(authors: DataFrame) -> DataFrame:
    """Each author's latest accepted document: name, dates and cleaned nationalities."""
    return latest_rows(_accepted_authors(authors), "name", "drop_date", AUTHOR_VALUES + ["nationalities"])


def current_authors(authors: DataFrame) -> DataFrame:
    """The authors table: one row per name."""
    return current_author_docs(authors).select("name", "birth_date", "died_at")


def nationality_rows(docs: DataFrame) -> DataFrame:
    """One row per kept nationality element of each document, tagged with its author."""
    return docs.select(F.col("name").alias("author"), F.explode("nationalities").alias("n")).select(
        F.col("n.id").alias("id"), F.col("n.label").alias("label"), F.col("n.slug").alias("slug"), "author"
    )


def current_nationalities(authors: DataFrame) -> DataFrame:
    """The nationalities table: each author's elements from their latest document."""
    return nationality_rows(current_author_docs(authors))


def _with_bag(docs: DataFrame) -> DataFrame:
    """Nationalities as one text in which their order does not matter."""
    return docs.withColumn("bag", F.to_json(F.array_sort("nationalities"), {"ignoreNullFields": "false"}))


def changed_author_documents(accepted: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """Whole documents of authors new or changed (dates or nationality bag) in each accepted night."""
    base = None if loaded is None else _with_bag(loaded)
    return _increment(_with_bag(accepted), base, AUTHOR_VALUES + ["bag"]).drop("bag")


def author_snapshot_increment(authors: DataFrame) -> DataFrame:
    """Night, name and kind of change of every author in ``changed_author_documents``."""
    return changed_author_documents(_accepted_authors(authors)).select("drop_date", "name", "change")


def loaded_author_documents(authors: DataFrame, nationalities: DataFrame) -> DataFrame:
    """The authors table with each author's nationalities as a list again."""
    lists = nationalities.groupBy(F.col("author").alias("name")).agg(F.collect_list(F.struct("id", "label", "slug")).alias("nationalities"))
    empty = F.array().cast("array<struct<id:string,label:string,slug:string>>")
    return authors.join(lists, "name", "left").withColumn("nationalities", F.coalesce("nationalities", empty))


def apply_author_snapshots(authors: DataFrame, store: TableStore) -> DataFrame:
    """Bring the store's authors and nationalities up to date with new nightly snapshots; returns what changed.

    Both tables change in one commit; authors that the vendor deleted stay.
    ``author_nights`` guards newer rows as ``book_nights`` does for books.
    """
    since = store.state()
    accepted = written_once(not_outdated(_accepted_authors(authors), "drop_date", store.read("author_nights")), "author-rows")
    loaded = loaded_author_documents(store.read("authors"), store.read("nationalities"))
    increment = written_once(changed_author_documents(accepted, loaded), "author-increment")
    latest = latest_rows(increment, "name", "drop_date", AUTHOR_VALUES + ["nationalities"])
    reloaded = latest.select(F.col("name").alias("author"))
    store.commit(
        replace={
            "authors": upsert_by_key(store.read("authors"), latest, "name"),
            "author_nights": upsert_by_key(store.read("author_nights"), latest_nights(accepted), "name"),
            "nationalities": replace_children(store.read("nationalities"), nationality_rows(latest), reloaded, "author"),
        },
        since=since,
    )
    return increment.select("drop_date", "name", "change")


def books_by_nationality(books: DataFrame, authors: DataFrame, nationalities: DataFrame) -> DataFrame:
    """(label, book name, author) for books whose author has that nationality."""
    labelled = (
        nationalities.where(F.col("label").isNotNull())
        .select("label", "author")
        .join(authors.select(F.col("name").alias("author")), "author", "left_semi")
        .distinct()
    )
    return (
        books.where(F.col("author").isNotNull())
        .select("name", "author")
        .join(labelled, "author")
        .select("label", "name", "author")
        .distinct()
    )


def nationality_author_counts(books: DataFrame, authors: DataFrame, nationalities: DataFrame) -> DataFrame:
    """Distinct authors and current books per nationality label."""
    labelled = (
        nationalities.where(F.col("label").isNotNull())
        .select("label", "author")
        .join(authors.select(F.col("name").alias("author")), "author", "left_semi")
        .distinct()
    )
    author_counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("authors"))
    book_counts = (
        labelled.join(books.select("name", "author"), "author")
        .groupBy("label")
        .agg(F.count_distinct("name").alias("books"))
    )
    return author_counts.join(book_counts, "label", "left").select(
        "label", "authors", F.coalesce("books", F.lit(0)).alias("books")
    )


def author_book_counts(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Books and total pages per current author, authors without books included."""
    per_author = books.where(F.col("author").isNotNull()).groupBy(F.col("author").alias("name")).agg(
        F.count(F.lit(1)).alias("books"), F.sum("pages").alias("total_pages")
    )
    return authors.select("name").join(per_author, "name", "left").select(
        "name", F.coalesce("books", F.lit(0)).alias("books"), "total_pages"
    )


def books_unknown_author(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Current books whose author is NULL or names no author."""
    names = authors.select(F.col("name").alias("author"))
    return books.join(names, "author", "left_anti").select("name", "author")


def publisher_catalogue_counts(books: DataFrame) -> DataFrame:
    """Books, distinct authors and mean pages per publisher."""
    return books.groupBy("publisher").agg(
        F.count(F.lit(1)).alias("books"),
        F.count_distinct("author").alias("authors"),
        F.avg("pages").alias("mean_pages"),
    )


# --- Reference SQL (DuckDB, over the raw feed tables) ---------------------------
# CATALOGUE_SQL defines the current books, authors and nationalities as CTEs
# (cur_books, cur_authors, cur_nats) for statements that need them.

BOOK_NIGHTS_SQL = """bk AS (SELECT drop_date, name, pages::INT AS pages, author, publisher FROM books),
bad AS (SELECT DISTINCT drop_date FROM bk GROUP BY drop_date, name HAVING count(*) > 1 OR name IS NULL),
acc AS (SELECT * FROM bk WHERE name IS NOT NULL AND drop_date NOT IN (SELECT drop_date FROM bad)),
tagged AS (SELECT *, CASE WHEN lag(name) OVER w IS NULL THEN 'new'
                          WHEN pages IS DISTINCT FROM lag(pages) OVER w OR author IS DISTINCT FROM lag(author) OVER w
                            OR publisher IS DISTINCT FROM lag(publisher) OVER w THEN 'changed'
                          ELSE 'unchanged' END AS change
           FROM acc WINDOW w AS (PARTITION BY name ORDER BY drop_date))"""

CATALOGUE_SQL = f"""{BOOK_NIGHTS_SQL},
cur_books AS (SELECT name, pages, author, publisher FROM acc
              QUALIFY row_number() OVER (PARTITION BY name ORDER BY drop_date DESC) = 1),
ad AS (SELECT drop_date, metadata.name AS name, metadata.birth_date AS birth_date, metadata.died_at AS died_at,
              list_filter(nationalities, lambda x: x.label IS NULL OR x.label NOT IN ('', 'None')) AS nats FROM authors),
abad AS (SELECT DISTINCT drop_date FROM ad WHERE name IS NOT NULL GROUP BY drop_date, name HAVING count(*) > 1),
aacc AS (SELECT * FROM ad WHERE name IS NOT NULL AND drop_date NOT IN (SELECT drop_date FROM abad)),
cur_docs AS (SELECT * FROM aacc QUALIFY row_number() OVER (PARTITION BY name ORDER BY drop_date DESC) = 1),
cur_authors AS (SELECT name, birth_date, died_at FROM cur_docs),
cur_nats AS (SELECT n.id AS id, n.label AS label, n.slug AS slug, name AS author
             FROM (SELECT name, unnest(nats) AS n FROM cur_docs))"""

BOOK_SNAPSHOT_INCREMENT_SQL = f"""WITH {BOOK_NIGHTS_SQL}
SELECT drop_date, name, pages, author, publisher, change FROM tagged WHERE change <> 'unchanged'"""

VENDOR_SNAPSHOT_SUMMARY_SQL = f"""WITH {BOOK_NIGHTS_SQL},
listed AS (SELECT drop_date, count(*) AS listed FROM bk GROUP BY 1),
cnt AS (SELECT drop_date, count(*) FILTER (WHERE change = 'new') AS added,
               count(*) FILTER (WHERE change = 'changed') AS changed,
               count(*) FILTER (WHERE change = 'unchanged') AS unchanged FROM tagged GROUP BY 1),
cum AS (SELECT *, coalesce(sum(added) OVER (ORDER BY drop_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                  AS before FROM cnt)
SELECT l.drop_date, l.listed, l.drop_date IN (SELECT drop_date FROM bad) AS refused, c.added, c.changed,
       c.unchanged, c.before - c.changed - c.unchanged AS missing
FROM listed l LEFT JOIN cum c USING (drop_date)"""

AUTHOR_SNAPSHOT_INCREMENT_SQL = f"""WITH {CATALOGUE_SQL},
bags AS (SELECT *, coalesce(to_json(list_sort(nats)), '[]') AS bag FROM aacc)
SELECT drop_date, name, change FROM (
  SELECT drop_date, name, CASE WHEN lag(name) OVER w IS NULL THEN 'new'
           WHEN birth_date IS DISTINCT FROM lag(birth_date) OVER w OR died_at IS DISTINCT FROM lag(died_at) OVER w
             OR bag IS DISTINCT FROM lag(bag) OVER w THEN 'changed' END AS change
  FROM bags WINDOW w AS (PARTITION BY name ORDER BY drop_date)) WHERE change IS NOT NULL"""

BOOKS_BY_NATIONALITY_SQL = f"""WITH {CATALOGUE_SQL}
SELECT DISTINCT n.label, b.name, b.author FROM cur_books b JOIN cur_nats n ON b.author = n.author
WHERE n.label IS NOT NULL AND n.author IN (SELECT name FROM cur_authors)"""

NATIONALITY_AUTHOR_COUNTS_SQL = f"""WITH {CATALOGUE_SQL},
la AS (SELECT DISTINCT label, author FROM cur_nats WHERE label IS NOT NULL AND author IN (SELECT name FROM cur_authors))
SELECT la.label, count(DISTINCT la.author) AS authors, count(DISTINCT b.name) AS books
FROM la LEFT JOIN cur_books b ON b.author = la.author GROUP BY 1"""

AUTHOR_BOOK_COUNTS_SQL = f"""WITH {CATALOGUE_SQL}
SELECT a.name, count(b.name) AS books, sum(b.pages) AS total_pages
FROM cur_authors a LEFT JOIN cur_books b ON b.author = a.name GROUP BY 1"""

BOOKS_UNKNOWN_AUTHOR_SQL = f"""WITH {CATALOGUE_SQL}
SELECT name, author FROM cur_books WHERE author IS NULL OR author NOT IN (SELECT name FROM cur_authors)"""

PUBLISHER_CATALOGUE_COUNTS_SQL = f"""WITH {CATALOGUE_SQL}
SELECT publisher, count(*) AS books, count(DISTINCT author) AS authors, avg(pages) AS mean_pages
FROM cur_books GROUP BY 1"""
