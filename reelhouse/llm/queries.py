"""The corpus operators over a folder of Parquet tables, each as ``query(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import bpe, exact, html_text, language, mixing, near, quality, search, sharding, token_counts, whitening
from reelhouse.llm.common import shared_table, table
from reelhouse.llm.vocabulary import TokenizerFile
from reelhouse.session import new_work_dir

CONTEXT_TOKENS = 1024
GOOD_SCORE = 0.3
SHARDS = 40
COMPONENTS = 8


def tokenizer_file(name: str) -> TokenizerFile:
    """A tokenizer of the folder that the environment variable TOKENIZER_DIR names."""
    return TokenizerFile.read(os.path.join(os.environ["TOKENIZER_DIR"], name))


def fold(parts: int) -> Column:
    """The part, from 0 to ``parts - 1``, into which a document falls by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays of its text, white space aside."""
    digest = F.sha2(exact.without_spaces(F.col("text")), 256)
    return exact.exact_duplicates(table(spark, data_dir, "documents"), extra={"text_sha256": digest})


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document when sources weigh 1, 2, 3 in turn."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mixed = mixing.source_mix(docs, mixing.repeating_weights(docs))
    return mixed.select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.col("mix_copies")).cast("long").alias("taken"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 1,024 tokens."""
    docs = table(spark, data_dir, "documents")
    counts = token_counts.token_counts(docs, tokenizer_file("byte_bpe_50k.json"), new_work_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    vocabulary = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = table(spark, data_dir, "documents").select("doc_id", bpe.encode_and_decode(vocabulary)("text").alias("coded"))
    return coded.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("coded.ids", ","), 256).alias("ids_sha256"), F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    held_out = fold(4) == 2
    samples = language.language_samples(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), samples).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.margin")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from four fifths of the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    scores = quality.quality_scores(docs, labels, learn_from=fold(5) != 0)
    good = F.when(F.col("score") >= GOOD_SCORE, 1).otherwise(0)
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", good.alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", html_text.main_text(F.col("html"), html_text.learn_weights(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates: four fifths of their word pairs in common."""
    return near.near_duplicates(table(spark, data_dir, "documents"), near.NearDuplicates(words=2))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, word by word."""
    return search.ranked_search(table(spark, data_dir, "benchmark"), table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal size, equal texts together."""
    docs = table(spark, data_dir, "documents")
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    placed = sharding.in_shards(docs.select("doc_id", "text", checksum), SHARDS).select("doc_id", "text_crc32", "shard_size", "shard")
    # Ids and numbers alone are numbered, without the texts.
    rows = sharding.numbered(shared_table(placed, "document-shards"), "shard", "slot")
    return rows.select(
        "doc_id", F.col("shard_size").alias("size"), "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete embedding's coordinates along the 8 strongest components, each with variance 1."""
    rows = table(spark, data_dir, "embeddings").filter(whitening.is_complete(F.col("embedding")))
    rows = rows.select("vec_id", whitening.whole_numbers(F.col("embedding"), steps=1024, shift=100_000).alias("vector"))
    fitted = whitening.fit_whitening(rows, "vector", COMPONENTS)
    whitened = rows.select("vec_id", fitted.apply(F.col("vector")).alias("white")).select("vec_id", "white.*")
    error = whitening.identity_error(whitened, "values", len(fitted.variances))
    explained = F.array(*map(F.lit, fitted.explained)).cast("array<double>")
    coordinates = whitened.select("vec_id", "deviation", F.posexplode("values").alias("place", "whitened"))
    return coordinates.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "place").alias("explained"), F.lit(error).alias("identity_error"),
    )
