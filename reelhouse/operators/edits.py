"""Texts that are a few edits apart, found without comparing every two.

A text that is at most ``edits`` insertions, deletions and replacements away from
a word still holds at least one of the word's ``edits + 1`` pieces unchanged, at most
``edits`` places from where the word has it. So an equality join on pieces finds
every candidate, and only candidates are compared whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _piece_start(length: Column, piece: Column, pieces: int) -> Column:
    return F.floor(length * piece / pieces).cast("int")


def nearest_words(texts: DataFrame, text: str, words: DataFrame, word: str, edits: int = 2) -> DataFrame:
    """(text, word, distance): for each distinct text all words at the least distance, if that is at most ``edits``.

    Single characters count as they are, accents and case included. NULLs match nothing.
    """
    pieces = edits + 1
    start, end = (_piece_start(F.col("length"), F.col("piece") + k, pieces) for k in (0, 1))
    places = F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("piece")

    cut = words.where(F.col(word).isNotNull()).select(word).distinct().select(word, F.length(word).alias("length"), places)
    cut = cut.select(word, "length", "piece", F.substring(F.col(word), start + 1, end - start).alias("part"))

    own = F.length(text)
    looked = texts.where(F.col(text).isNotNull()).select(text).distinct()
    looked = looked.select(text, F.explode(F.sequence(F.greatest(own - edits, F.lit(0)), own + edits)).alias("length"))
    looked = looked.select(text, "length", places).select("*", F.explode(F.sequence(F.lit(-edits), F.lit(edits))).alias("moved"))
    at = start + F.col("moved")
    looked = looked.where((at >= 0) & (at + end - start <= own))
    looked = looked.select(text, "length", "piece", F.substring(F.col(text), at + 1, end - start).alias("part")).distinct()

    candidates = looked.join(cut, ["length", "piece", "part"]).select(text, word).distinct()
    near = candidates.withColumn("distance", F.levenshtein(text, word, edits)).where(F.col("distance") >= 0)
    best = F.min("distance").over(Window.partitionBy(text))
    return near.withColumn("_best", best).where(F.col("distance") == F.col("_best")).drop("_best")
