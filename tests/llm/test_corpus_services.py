"""Search, sharding and whitening against brute force, on small tables made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import search, sharding, whitening


def _ranked_by_hand(queries, docs, best):
    """Every query against every document, term by term."""
    split = [Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for _, t in docs]
    holding = [c for c in split if c]
    n_docs, total = len(holding), sum(c.total() for c in holding)
    rows = []
    for name, text in queries:
        scored = []
        for (doc, _), terms in zip(docs, split, strict=True):
            score = 0
            for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
                if tf := terms[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in c for c in holding) + 1)))
                    longer = 75 + 25 * terms.total() * n_docs // total
                    score += weight * (10**9 * tf // (1000 * tf + 12 * longer))
            if score:
                scored.append((-score, doc))
        rows += [(name, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:best], 1)]
    return sorted(rows)


def test_search_matches_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_QUERIES", 7)
    monkeypatch.setattr(search, "BATCH_DOCS", 16)
    dice = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["Été", "été", "A1", "漢字", "a-b"]

    def text(most):
        return dice.choice([" ", ", ", "\n"]).join(dice.choices(words, [1 / (i + 1) for i in range(len(words))], k=dice.randint(1, most)))

    docs = [*enumerate([text(80) for _ in range(120)] + [None, "", "...", "w0"] + ["w1 w2 A1"] * 40)]
    queries = [*enumerate([text(12) for _ in range(20)] + [None, "", "unheard of", "w5 w5 w5 W5"])]
    found = search.ranked_search(
        spark.createDataFrame([*queries, queries[3]], "item_id int, text string"),
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3), best=5,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == _ranked_by_hand(queries, docs, 5)
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert search.ranked_search(spark.createDataFrame(queries, "item_id int, text string"), nothing).count() == 0
    assert search.ranked_search(nothing.withColumnRenamed("doc_id", "item_id"), spark.createDataFrame(docs, "doc_id long, text string")).count() == 0


def test_shared_parts_of_queries_are_added_once():
    common = Counter({b"a": 1, b"b": 1, b"c": 2})
    plan = search.plan_sums([common + Counter({b"x": 1}), common + Counter({b"y": 1}), common, Counter()])
    assert [b"a", b"b"] in plan.sets and plan.totals[3] == -1
    # a and b together, then c twice, then x or y: three additions instead of eight.
    assert len(plan.additions) == 3


def _least_largest(sizes, shards):
    """The least possible largest run when a list is cut into so many, by trying all cuts."""
    upto = np.concatenate([[0], np.cumsum(sizes)])
    best = upto.astype(float)
    for _ in range(shards - 1):
        best = np.array([min(max(best[j], upto[i] - upto[j]) for j in range(i + 1)) for i in range(len(upto))])
    return int(best[-1])


@pytest.mark.parametrize("seed", range(8))
def test_cuts_have_the_least_possible_largest_shard(seed):
    dice = random.Random(seed)
    sizes = np.array([dice.choice([1, 2, 5, 40]) * dice.randint(1, 9) for _ in range(dice.randint(1, 25))])
    shards = dice.randint(1, 8)
    placed = sharding.cut(sizes, shards)
    assert placed[0] == 0 and set(np.diff(placed)) <= {0, 1} and placed[-1] < shards
    assert max(Counter(np.repeat(placed, sizes).tolist()).values()) == _least_largest(sizes, shards)


def test_shards_keep_equal_texts_together_and_number_their_rows(spark, monkeypatch, scratch):
    monkeypatch.setattr(sharding, "PART_ROWS", 10)
    dice = random.Random(9)
    texts = [None, "", "hot text"] + ["hot text"] * 80 + ["é" * dice.randint(1, 60) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    rows = sharding.numbered(sharding.in_shards(docs, 5), "shard", "slot").collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    shards, sizes = defaultdict(list), Counter()
    for row in rows:
        assert row.shard_size == len((row.text or "").encode()) + 16
        shards[row.shard].append(row.slot)
        sizes[row.shard] += row.shard_size
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert len({(r.text or "", r.shard) for r in rows}) == len(set(texts)) - 1
    others = sorted(sizes.values())[:-1]
    assert len(others) == 4 and max(others) - min(others) <= 2 * (120 + 16) * 3
    assert sharding.numbered(sharding.in_shards(docs.limit(0), 5), "shard", "slot").count() == 0
    sharding.write_shards(docs, f"{scratch}/shards", 5)
    written = spark.read.parquet(f"{scratch}/shards")
    assert {(r.doc_id, r.text, r.shard) for r in written.collect()} == {(r.doc_id, r.text, r.shard) for r in rows}


def test_whitening_matches_exact_arithmetic(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MOST", 1 << 20)
    dice = np.random.default_rng(3)
    vectors = (dice.normal(size=(300, 5)) @ dice.normal(size=(5, 5)) * 50).astype(int) + 10**6
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, []), (902, [1, 2])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(4)
    fitted = whitening.fit_whitening(table, "vector", 3)
    n, sums = len(vectors), [int(s) for s in vectors.sum(axis=0)]
    centred = [[Fraction(int(x)) - Fraction(s, n) for x, s in zip(v, sums, strict=True)] for v in vectors]
    exact = np.array([[float(sum(c[i] * c[j] for c in centred) / n) for j in range(5)] for i in range(5)])
    assert fitted.n == n and fitted.total_variance == pytest.approx(np.trace(exact), rel=1e-12)
    assert fitted.variances == pytest.approx(np.sort(np.linalg.eigvalsh(exact))[::-1][:3], rel=1e-10)
    found = table.select("vec_id", fitted.apply(F.col("vector")).alias("w")).select("vec_id", "w.*")
    by_id = {r.vec_id: r for r in found.collect()}
    assert [by_id[i]["values"] for i in (900, 901, 902)] == [None] * 3
    for i, c in enumerate(centred):
        assert by_id[i].deviation == sum((n * x) ** 2 for x in c)
        assert by_id[i]["values"] == pytest.approx([float(x) for x in np.array(c, dtype=float) @ fitted.components / np.sqrt(fitted.variances)], abs=1e-9)
    assert whitening.identity_error(found, "values", 3) < 1e-9


@pytest.mark.parametrize("vectors", [[], [[1, 2]], [[3, 4]] * 5, [[2**40, 0], [-(2**40), 0], [0, 0]]])
def test_whitening_of_few_equal_or_huge_vectors(spark, vectors):
    rows = spark.createDataFrame([(v,) for v in vectors], "vector array<long>")
    fitted = whitening.fit_whitening(rows, "vector", 2)
    assert fitted.n == len(vectors) and len(fitted.variances) == (len(vectors) == 3)
    found = rows.select(fitted.apply(F.col("vector")).alias("w")).select("w.*")
    assert len(found.collect()) == len(vectors) and whitening.identity_error(found, "values", len(fitted.variances)) < 1e-9


def test_vectors_with_missing_or_unbounded_entries_are_incomplete(spark):
    rows = [[1.0, 2.0], None, [1.0, None], [float("nan")], [float("-inf"), 1.0], [-0.0001, 1.5]]
    table = spark.createDataFrame([(r,) for r in rows], "v array<float>").filter(whitening.is_complete(F.col("v")))
    assert [r[0] for r in table.select(whitening.whole_numbers(F.col("v"), 1024, 10)).collect()] == [[1034, 2058], [9, 1546]]
