"""Language identification by compression: the language whose sample shortens a text most."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

UNDETERMINED = "und"
# A language's dictionary is made of this many of its documents at most, this many letters of each.
SAMPLE_DOCUMENTS = 128
SAMPLE_LETTERS = 512
HASH_STEPS = 1 << 30
# A compressor looks back this far, and longer texts are compressed in pieces, so that all of a piece has the dictionary in reach.
WINDOW_LOG = 18
PIECE_BYTES = 1 << (WINDOW_LOG - 1)


def letters(text: Column) -> Column:
    """The lower-cased letters of a text, with one blank for whatever stands between them."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}]+", " "))


def language_samples(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """A sample text for each language in ``labelled``; rows without a language or text are passed over.

    The sample is bounded (see ``SAMPLE_DOCUMENTS``) and chosen by a hash of
    id and text, so it is the same in every run, and rows without an id are
    drawn like others. Its size follows the number of languages, not of
    documents.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    place = F.pmod(F.xxhash64("id", "text"), F.lit(HASH_STEPS)).alias("place")
    # Twice the wanted number is drawn by hash, which leaves too few only by a rare chance, and then fewer serve.
    # The first place is always drawn, so that a language of few texts, repeated often, has a sample.
    share = F.greatest(F.lit(2.0 * SAMPLE_DOCUMENTS * HASH_STEPS) / F.count("*"), F.min("place")).alias("share")
    placed = rows.withColumn("place", place)
    # One row per language: sent to all tasks, it leaves the texts where they are.
    drawn = placed.join(F.broadcast(placed.groupBy("lang").agg(share)), "lang").filter("place <= share")
    sample = F.substring(letters(F.col("text")), 1, SAMPLE_LETTERS).alias("sample")
    # Repeated rows share a hash, so the number is limited before the rows are collected.
    rank = F.row_number().over(W.partitionBy("lang").orderBy("place", "sample")).alias("rank")
    first = drawn.select("lang", "place", sample).filter("sample != ''").select("lang", "sample", rank).filter(F.col("rank") <= SAMPLE_DOCUMENTS)
    found: dict[str, list[str]] = {}
    for row in first.orderBy("lang", "rank").toLocalIterator():
        found.setdefault(row["lang"], []).append(row["sample"])
    return {lang: " ".join(texts).encode() for lang, texts in found.items()}


@cache
def _compressors(samples: tuple[bytes, ...]) -> list[zstandard.ZstdCompressor]:
    """One compressor per language in each worker process.

    Short matches (4 bytes) matter: words share stems and endings more often than they repeat whole.
    """
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, min_match=4, window_log=WINDOW_LOG, hash_log=15, chain_log=15, search_log=3
    )
    dictionaries = [zstandard.ZstdCompressionDict(s, dict_type=zstandard.DICT_TYPE_RAWCONTENT) for s in samples]
    return [zstandard.ZstdCompressor(compression_params=settings, dict_data=d) for d in dictionaries]


def _compressed_size(data: bytes, compressor: zstandard.ZstdCompressor) -> int:
    return sum(len(compressor.compress(data[start : start + PIECE_BYTES])) for start in range(0, len(data), PIECE_BYTES))


def identify(text: Column, samples: dict[str, bytes]) -> Column:
    """The language of a text, as a struct of ``lang``, ``score`` and ``margin``.

    The whole text's letters are compressed once for each language, with that
    language's sample as dictionary; the smallest result wins, and of equal
    ones the first by name. ``margin`` is by how many bytes it beats the next.
    A byte saved makes a language 256 times likelier, which gives the
    ``score`` (0 to 1). Null texts and texts without a letter are ``und``,
    with score and margin 0, as is everything when there are no samples.
    """
    langs = sorted(samples)
    ordered = tuple(samples[lang] for lang in langs)

    @F.arrow_udf("struct<lang string, score double, margin long>")
    def smallest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = _compressors(ordered)
        for batch in batches:
            sizes = np.full((len(batch), len(langs) + 1), np.iinfo(np.int32).max, dtype=np.int64)
            empty = np.ones(len(batch), dtype=bool)
            for i, value in enumerate(batch):
                data = value.as_py().encode()
                if data and langs:
                    empty[i] = False
                    sizes[i, :-1] = [_compressed_size(data, c) for c in compressors]
            best = sizes.argmin(axis=1)
            ranked = np.sort(sizes, axis=1)
            behind = (sizes - ranked[:, :1]).astype(float)
            score = np.where(empty, 0.0, 1 / np.exp2(-8 * np.minimum(behind, 100)).sum(axis=1))
            margin = np.where(empty, 0, ranked[:, min(1, len(langs))] - ranked[:, 0])
            names = [UNDETERMINED if none else langs[k] for none, k in zip(empty, best, strict=True)]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score), pa.array(margin)], ["lang", "score", "margin"])

    return smallest(letters(text))


def in_known_language(docs: DataFrame, samples: dict[str, bytes], min_margin: int = 1, text_col: str = "text") -> DataFrame:
    """The documents whose language is clear: rows and columns as they are, without those rejected.

    Rejected are null texts, texts without a letter, and texts that no language
    shortens by ``min_margin`` bytes more than all others do.
    """
    found = identify(F.col(text_col), samples)
    known = docs.withColumn("identified_language", found).filter(
        (F.col("identified_language.lang") != UNDETERMINED) & (F.col("identified_language.margin") >= min_margin)
    )
    return known.select(*docs.columns)
