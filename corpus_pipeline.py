"""A corpus made ready for training: filtered, deduplicated, decontaminated and packed.

Each stage reads what the stage before it kept, as stored Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sifter.llm.decontamination import drop_contaminated
from sifter.llm.exact_dedup import drop_exact_copies
from sifter.llm.packing import pack_documents
from sifter.llm.simhash import drop_near_copies
from sifter.llm.toxicity import drop_toxic
from sifter.session import store


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Toxic documents go, as learnt from the folder's labels."""
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, the document with the smallest doc_id stays."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near copies, the document with the smallest doc_id stays."""
    return drop_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold an item of the folder's benchmark go."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """What is left, as pieces of training sequences."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", toxicity),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
