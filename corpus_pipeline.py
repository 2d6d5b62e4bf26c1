"""Cleaning and packing of a document corpus for language-model training.

STAGES lists the steps in order. Each takes the documents that the step before
it kept; all but the last return documents with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from equiscan.llm import decontamination, near_duplicates, packing, secrets, toxicity
from equiscan.llm.tables import read_table
from equiscan.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is under the threshold."""
    return toxicity.drop_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with placeholders for their secrets."""
    return secrets.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of 2048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each stage's result is written and read again by the next."""
    docs, work = read_table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{work}/{number}.parquet"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
