"""Corpus jobs over whole tables: each takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.session import scratch_path

from . import (chat, cross_entropy, decontamination, divergence, hard_negatives, licenses, packing, prefix_forest, repair,
               secret_scan, simhash, spelling)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def grammar_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to a grammar-compressed archive and read it back."""
    path = scratch_path(spark, "token-archive")
    repair.write_archive(_table(spark, folder, "documents"), path, tokenizer_file(), end_id=2)
    return repair.read_archive(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 ids."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file(), size=1024, end_id=0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose fingerprints differ in three bits or fewer."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), words_each=3, max_bits=3)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measure all documents and compare their make-up with their language's."""
    return divergence.judge_quality(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Search every passage of all documents for items of the benchmark."""
    return decontamination.find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


#: Phrases that name a license wherever their words stand in a text.
LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Scan all documents for license notices, exact and misspelt, with their places and edits."""
    return licenses.scan_licenses(_table(spark, folder, "documents"), LICENSE_PHRASES)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Render conversations, write them, and digest what is read back."""
    path = scratch_path(conversations.sparkSession, "conversations")
    chat.write_conversations(conversations, path)
    return chat.read_conversations(conversations.sparkSession, path)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find secrets in all documents by rules and by a network that learned from them."""
    docs = _table(spark, folder, "documents")
    return secret_scan.scan_secrets(docs, secret_scan.train_secrets(docs))


def cross_entropy_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compare all documents with those that are labelled as of good quality."""
    good = _table(spark, folder, "labels").where("quality = 1")
    return cross_entropy.score_by_cross_entropy(_table(spark, folder, "documents"), good)


def hard_negatives_of(vectors: DataFrame) -> DataFrame:
    """Mine hard negatives for every hundredth row of the given vectors."""
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the nearest of every fiftieth."""
    return prefix_forest.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The usual form of every word of five letters or more that the documents hold three times."""
    return spelling.group_variants(docs, min_length=5, min_count=3, ratio=2)
