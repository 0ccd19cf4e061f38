"""Titles found by their nearest spelling, against a comparison of every two texts."""

from __future__ import annotations

import random

from reelhouse.operators.edits import nearest_words
from reelhouse.plans import quality


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_words_equal_a_comparison_of_all(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abé🎬", k=rng.randrange(0, 9))) for _ in range(120)}
    texts = {"".join(rng.choices("abé🎬", k=rng.randrange(0, 12))) for _ in range(150)} | {"", "zzzzzz"}
    want = set()
    for text in texts:
        distances = {word: _distance(text, word) for word in words}
        least = min(distances.values())
        want |= {(text, word, d) for word, d in distances.items() if d == least <= 2}
    rows = lambda values, name: spark.createDataFrame([(v,) for v in [*values, None]], f"{name} string")
    got = nearest_words(rows(texts, "text"), "text", rows(words, "word"), "word").collect()
    assert len(got) == len(want) and {tuple(row) for row in got} == want


def test_spellings_keep_their_sessions_and_all_equally_near_titles(spark):
    movies = spark.createDataFrame([("Dune",), ("June",), ("DUNE ",), ("Solaris",)], "title string")
    streams = spark.createDataFrame([("tune",), ("tune",), (" SOLARS",), ("Stalker",), (None,)], "movie_title string")
    got = {tuple(row) for row in quality.misspelt_titles(streams, movies).collect()}
    assert got == {("tune", "Dune", 1, 2), ("tune", "June", 1, 2), ("tune", "DUNE ", 1, 2), (" SOLARS", "Solaris", 1, 1)}
