"""Prepares the documents of a data folder for language-model training.

Five stages, each working on all that the stage before it kept: quality rules
reject documents, repeated lines are taken out, one document of each group of
near-duplicates stays, documents that hold benchmark items go, and what is
left is encoded, and decoded to see that nothing was lost. The result of each
stage is written as Parquet and read again, so a lost executor costs one stage
at most.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.llm import decontamination, line_dedup, piece_tokens, repetition, simhash
from landledger.session import work_path
from landledger.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents that are very short or repeat themselves."""
    return repetition.keep_varied(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out lines that stand earlier in the corpus; n_chars follows the text."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return decontamination.remove_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of each document, and whether they restore its text.

    The model lies in the folder that TOKENIZER_DIR names.
    """
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    encoded = docs.select("doc_id", "lang", "source", piece_tokens.checked_ids(F.col("text"), model).alias("encoded"))
    return encoded.select("doc_id", "lang", "source", "encoded.ids", F.size("encoded.ids").alias("n_tokens"), "encoded.restored")


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the encoded corpus."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES, 1):
        path = work_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
