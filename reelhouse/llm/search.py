"""Ranked lexical search for many queries at once, with shared parts of queries scored once per document."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reelhouse.llm.common import shared_table

# Queries ranked in one pass over the documents' terms; their terms and sums travel with the code.
BLOCK_QUERIES = 1000
BATCH_DOCS = 512
# Stands for a missing id, which sorts first.
NO_ID = np.iinfo(np.int64).min

# ASCII letters and digits and all other characters belong to terms; the rest of ASCII separates them.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
AS_SPACES = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, A-Z in lower case."""
    return text.translate(AS_SPACES).lower().split()


@dataclass(frozen=True)
class SumPlan:
    """How to add up the scores of terms for all queries, so that shared parts are added once.

    ``sets`` are disjoint sets of terms that always occur together. Sums are
    numbered: first ``parts``, each a set taken a number of times, then
    ``additions`` of two earlier sums. ``totals`` names each query's sum, or -1.
    """

    sets: list[list[bytes]]
    parts: list[tuple[int, int]]
    additions: list[tuple[int, int]]
    totals: list[int]


def plan_sums(queries: list[Counter]) -> SumPlan:
    """Find the sets of terms that queries share.

    Terms that occur in the same queries, equally often in each, form one set.
    Then the pair of sums that most queries need becomes a sum of its own,
    until no pair is needed twice. Sums are built on sums, so queries share
    larger and larger parts.
    """
    uses: defaultdict[bytes, list] = defaultdict(list)
    for number, query in enumerate(queries):
        for term, times in query.items():
            uses[term].append((number, times))
    alike: defaultdict[tuple, list[bytes]] = defaultdict(list)
    for term in sorted(uses):
        alike[tuple(uses[term])].append(term)

    parts: dict[tuple[int, int], int] = {}
    needed: list[set[int]] = [set() for _ in queries]
    for place, users in enumerate(alike):
        for number, times in users:
            needed[number].add(parts.setdefault((place, times), len(parts)))

    additions: list[tuple[int, int]] = []
    holders: defaultdict[int, set[int]] = defaultdict(set)
    for number, sums in enumerate(needed):
        for s in sums:
            holders[s].add(number)

    def add(pair: tuple[int, int], users: Iterable[int]) -> int:
        total = len(parts) + len(additions)
        additions.append(pair)
        for number in users:
            needed[number] -= {*pair}
            needed[number].add(total)
            holders[total].add(number)
        for s in pair:
            holders[s] -= holders[total]
        return total

    while True:
        pairs = Counter(pair for sums in needed for pair in combinations(sorted(sums), 2))
        shared = sorted((pair for pair, users in pairs.items() if users > 1), key=lambda pair: (-pairs[pair], pair))
        if not shared:
            break
        for pair in shared:
            users = holders[pair[0]] & holders[pair[1]]
            if len(users) > 1:
                add(pair, users)
    for number, sums in enumerate(needed):
        while len(sums) > 1:
            add(tuple(sorted(sums)[:2]), [number])
    return SumPlan(list(alike.values()), list(parts), additions, [next(iter(sums), -1) for sums in needed])


def ranked_search(
    queries: DataFrame, docs: DataFrame, best: int = 20, query_id: str = "item_id", query_text: str = "text", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each query's ``best`` documents by the words they have in common: ``query_id``, ``rank``, ``id_col``, ``score``.

    A term counts by how rare it is and how often the document holds it, in
    proportion to the document's length; terms repeated in a query count
    repeatedly. Scores are whole numbers (see ``_scores``). Only scores above 0
    are listed, equal ones by ascending id.

    Ids of documents are whole numbers; rows without one come first among equal
    scores, and repeated rows are ranked each. Null texts have no terms. Queries
    repeated in full count once. An empty table on either side gives no rows.
    Columns besides ids and texts are not read.

    Queries are a stated set beside the corpus; each ``BLOCK_QUERIES`` of them
    take one pass over it. A task passes on no more than its own best
    documents per query.
    """
    spark = docs.sparkSession
    id_type = queries.schema[query_id].dataType.simpleString()
    stated = queries.select(F.col(query_id).alias("query"), F.col(query_text).alias("text")).distinct().filter("text is not null")
    found = spark.createDataFrame([], f"number long, query {id_type}, doc long, score long")
    for block, rows in enumerate(batched(stated.orderBy("query", "text").toLocalIterator(), BLOCK_QUERIES)):
        plan = plan_sums([Counter(terms_of(row.text.encode())) for row in rows])
        names = [(block * BLOCK_QUERIES + i, i, row["query"]) for i, row in enumerate(rows)]
        scores = _best_of_tasks(docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")), plan, best)
        found = found.unionByName(scores.join(spark.createDataFrame(names, f"number long, place int, query {id_type}"), "place").drop("place"))
    order = W.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_first("doc"))
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return ranked.select(F.col("query").alias(query_id), "rank", F.col("doc").alias(id_col), "score")


def _best_of_tasks(docs: DataFrame, plan: SumPlan, best: int) -> DataFrame:
    """(place, doc, score): for each query of the plan, each task's best documents."""
    terms = [term for together in plan.sets for term in together]
    texts = docs.filter("text is not null").select("doc", F.col("text").cast("binary").alias("text"))
    counted = shared_table(texts.mapInArrow(_counting(terms), "doc long, length long, terms array<int>, times array<long>"), "search-terms")
    n_docs, length = counted.agg(F.count("*"), F.sum("length")).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count()
    held = {row["term"]: row["count"] for row in holding.collect()}
    # How rare each term is, in thousandths.
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(terms))], dtype=np.int64)
    return counted.filter(F.size("terms") > 0).mapInArrow(_ranking(plan, weights, n_docs, length or 0, best), "place int, doc long, score long")


def _counting(terms: list[bytes]):
    """Each text with terms: how many it has, and how often it holds the ``terms`` of the queries."""
    number = {term: i for i, term in enumerate(terms)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text"), strict=True):
                found = terms_of(text.as_py())
                if found:
                    times = Counter(found)
                    held = number.keys() & times.keys()
                    rows.append((doc, len(found), [number[t] for t in held], [times[t] for t in held]))
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()))
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "length", "terms", "times"])

    return count


def _scores(tf: np.ndarray, length: np.ndarray, weight: np.ndarray, n_docs: int, all_terms: int) -> np.ndarray:
    """BM25 in whole numbers, rounded down, with k1 = 1.2 and b = 0.25: a term's score in a document of ``length`` terms."""
    longer = 75 + 25 * length * n_docs // all_terms
    return weight * (1_000_000_000 * tf // (1000 * tf + 12 * longer))


def _ranking(plan: SumPlan, weights: np.ndarray, n_docs: int, all_terms: int, best: int):
    set_starts = np.cumsum([0, *map(len, plan.sets)])[:-1]
    part_sets, part_times = np.array(plan.parts, dtype=np.int64).reshape(-1, 2).T
    places = np.array([i for i, total in enumerate(plan.totals) if total >= 0], dtype=np.int64)
    totals = np.array(plan.totals, dtype=np.int64)[places]

    def query_scores(batch: pa.RecordBatch) -> np.ndarray:
        """The score of every query (rows) in every document (columns)."""
        lengths = np.asarray(batch.column("length"))
        at = np.repeat(np.arange(len(lengths)), np.diff(np.asarray(batch.column("terms").offsets)))
        term, tf = (np.asarray(batch.column(name).flatten()) for name in ("terms", "times"))
        of_terms = np.zeros((len(weights), len(lengths)), dtype=np.int64)
        of_terms[term, at] = _scores(tf, lengths[at], weights[term], n_docs, all_terms)
        sums = np.empty((len(plan.parts) + len(plan.additions), len(lengths)), dtype=np.int64)
        sums[: len(plan.parts)] = np.add.reduceat(of_terms, set_starts, axis=0)[part_sets] * part_times[:, None]
        for k, (a, b) in enumerate(plan.additions, len(plan.parts)):
            np.add(sums[a], sums[b], out=sums[k])
        return sums[totals]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, scores = (np.empty((len(totals), 0), dtype=np.int64) for _ in range(2))
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_DOCS):
                batch = whole.slice(start, BATCH_DOCS)
                ids = np.asarray(batch.column("doc").fill_null(NO_ID))
                docs = np.hstack([docs, np.broadcast_to(ids, (len(totals), len(ids)))])
                scores = np.hstack([scores, query_scores(batch)])
                order = np.lexsort((docs, -scores), axis=1)[:, :best]
                docs, scores = np.take_along_axis(docs, order, 1), np.take_along_axis(scores, order, 1)
        query, place = np.nonzero(scores > 0)
        ids = docs[query, place]
        columns = [pa.array(places[query], pa.int32()), pa.array(ids, mask=ids == NO_ID), pa.array(scores[query, place])]
        yield pa.RecordBatch.from_arrays(columns, ["place", "doc", "score"])

    return rank
