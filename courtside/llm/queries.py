"""Jobs over a folder of corpus tables: `documents`, `labels`, `benchmark` and `embeddings`.

Each takes (spark, folder) and returns a DataFrame over the whole table. Tokenizer files are looked
for in the folder that the environment variable TOKENIZER_DIR names, unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import (credentials, decontamination, fill_in_middle, language_id, language_model, lexical_search, packing,
                           quality, sharding, simhash, token_counts, vector_search)

SHARDS = tuple(f"shard-{n:03d}" for n in range(256))
TOKENIZER_NAME = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file(tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which of 256 shards each document is written to: doc_id, slot, shard."""
    return sharding.assign_shards(read_table(spark, folder, "documents"), SHARDS)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found inside documents, one row per document and item."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def secret_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many credentials of each known pattern it holds, and where all of them stand.

    Spans are written kind:start:end and joined by commas; `base_sha256` is the SHA-256 of those of
    the known patterns alone.
    """
    docs = read_table(spark, folder, "documents")
    found = credentials.scan_documents(docs, credentials.learn_formats(docs))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"] != "format")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best other vectors for every vector whose id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_search.top_products(vectors, F.col("vec_id") % 100 == 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its fingerprint and the group of near duplicates that it belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, a quality score learned from `labels`, and whether it was kept from learning."""
    docs = read_table(spark, folder, "documents")
    return quality.score_documents(docs, quality.train(docs, read_table(spark, folder, "labels")))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where the tokens of every document stand in training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), _tokenizer_file(tokenizers))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, its bytes and tokens, and whether it exceeds 1,024 tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), _tokenizer_file(tokenizers))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its log10 probability under a language model learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    held_out: Column = language_model.held_out(F.col("doc_id"))
    scored = language_model.score_documents(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by the words they share."""
    return lexical_search.top_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how its text was rearranged, with digests of the result and of the text restored from it."""
    texts = fill_in_middle.rearrange(read_table(spark, folder, "documents"))
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored, 256).alias("restored_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its language by models learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = language_id.held_out(F.col("doc_id"))
    found = language_id.predict_languages(docs, language_id.train(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
