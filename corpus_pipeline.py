"""Preparation of a training corpus: abuse, repeated lines and near duplicates go, the rest is packed.

Each stage takes the documents that the one before kept. All but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.line_dedup import without_repeated_lines
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.simhash import drop_near_duplicates
from ledgerline.llm.toxicity import drop_toxic
from ledgerline.sources.scratch import scratch_folder


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier, fitted on the labelled ones, takes for toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines that at least five documents share from all of them but one."""
    kept = without_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("toxicity", toxicity),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is written and read again.

    Only the last result is kept, as a checkpoint. Null texts count as empty and are packed as such. Repeated rows
    are near duplicates of each other, so one stays. No documents give no sequences.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with scratch_folder(spark, "corpus") as folder:
        for number, (_, stage) in enumerate(STAGES):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
        return docs.checkpoint()
