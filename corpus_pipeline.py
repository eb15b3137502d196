"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder), where `docs` are the documents that the stage before it left
and `folder` holds the tables `labels` and `benchmark`, and returns a DataFrame. All stages but the
last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from courtside.llm import credentials, decontamination, packing, quality, simhash
from courtside.llm.queries import TOKENIZER_NAME, read_table
from courtside.session import work_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones, rejects."""
    return quality.keep_good(docs, quality.train(docs, read_table(spark, folder, "labels")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep every document, with credentials masked in its text."""
    return credentials.mask_secrets(docs, credentials.learn_formats(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is stored and read again."""
    docs, store = read_table(spark, folder, "documents"), work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{store}/{name}")
        docs = spark.read.parquet(f"{store}/{name}")
    return docs
