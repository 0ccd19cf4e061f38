"""From raw documents to training tokens: filter, deduplicate, mix and encode a corpus.

Each stage takes the documents that the stage before kept, and its result is
written before the next one starts, so a failed run loses one stage at most.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/tokens")   # reads /data/corpus/documents.parquet
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import bpe, exact, language, mixing, near
from reelhouse.llm.common import shared_table, table
from reelhouse.llm.vocabulary import TokenizerFile


def _kept_only(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Documents whose id is kept, each once; rows without an id are not decided on, and stay."""
    kept = decisions.filter("kept and doc_id is not null").select("doc_id").distinct()
    known = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return known.unionByName(docs.filter("doc_id is null"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or letters, and those whose language stays unclear."""
    return language.in_known_language(docs, language.language_samples(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those whose texts differ in white space at most."""
    return _kept_only(docs, exact.exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by sharing four fifths of their five-word runs."""
    return _kept_only(docs, near.near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources weigh 1, 2 and 3 in turn; copies are rows of their own."""
    mixed = mixing.source_mix(docs, mixing.repeating_weights(docs))
    copies = F.explode(F.array_repeat(F.lit(True), F.col("mix_copies").cast("int"))).alias("mix_copy")
    return mixed.select(*docs.columns, copies).drop("mix_copy")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add every text's ``token_ids``, ``n_tokens``, and whether the ids decode to the text (``round_trip``)."""
    vocabulary = TokenizerFile.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coded = docs.select("*", bpe.encode_and_decode(vocabulary)("text").alias("coded"))
    same = F.col("coded.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select(*docs.columns, F.col("coded.ids").alias("token_ids"), F.size("coded.ids").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the encoded corpus."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = shared_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
