"""The corpus operators bound to the tables of a data folder.

Each function takes (spark, data_dir) and returns the operator's result over
the whole table, with the digest columns that callers compare.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.llm import (decontamination, filter_audit, hyperminhash, line_dedup, personal_data, repetition,
                            simhash, site_quality, token_shards, url_filter, whitening)
from landledger.session import work_path
from landledger.sources.tables import table_path

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(name: str, folder: str | None = None) -> Path:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, symbol and repetition measures per document and whether it is kept."""
    return repetition.judge_repetition(_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and its group of near-duplicates."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def token_shard_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' token ids to searchable shards and list what the files hold."""
    path = work_path(spark, "token-shards")
    definition = _tokenizer("byte_bpe_50k.json").read_text(encoding="utf-8")
    token_shards.write_shards(_table(spark, data_dir, "documents"), definition, 2, path)
    return token_shards.shard_contents(spark, path)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in each document, by format and by context."""
    return personal_data.find_personal_data(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the words in it."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other names and numbers."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document is good and not toxic, by its words and its site."""
    labels = _table(spark, data_dir, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("good"))
    return site_quality.judge_quality(_table(spark, data_dir, "documents"), labels)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without the lines that an earlier document, or line, already has."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading 32 whitened coordinates of each embedding."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of documents with at least 80% of their word pairs in common."""
    return hyperminhash.near_duplicates(_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove in every order, per language."""
    return filter_audit.audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
