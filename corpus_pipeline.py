"""Turn the raw documents into packed training sequences.

``STAGES`` lists the steps in order.  Each takes a session, the documents that the
step before it kept, and the folder of the other tables.  All but the last return
documents with the columns they came with; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm import decontamination, divergence, packing, secret_scan, simhash
from marketbars.llm.queries import tokenizer_file
from marketbars.session import scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat themselves, are too short, or are unlike their language."""
    return divergence.judge_quality(docs, keep_columns=True)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, words_each=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts, and bring the number of characters up to date."""
    clean = secret_scan.redact_secrets(docs, secret_scan.train_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut and pack the documents' ids into sequences of 1024."""
    return packing.pack_documents(docs, tokenizer_file(), size=1024, end_id=0)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, each to what the one before wrote."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
