"""From raw documents to packed training sequences.

Each stage takes a session, the documents so far and the folder of tables, and returns a
DataFrame: documents with the same columns, or packed pieces for the last. Run it with
``run(spark, folder)``, where the folder holds ``documents.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from termlens.llm.mixing import mixed_documents
from termlens.llm.near_duplicates import unique_documents
from termlens.llm.packing import packed_documents
from termlens.llm.quality import good_documents
from termlens.llm.storage import stored
from termlens.llm.toxicity import civil_documents


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a model learned from the labelled ones calls toxic."""
    return civil_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def without_bad(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose measures are far from what is usual for their language and source."""
    return good_documents(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in 2 bits at most."""
    return unique_documents(docs, shingle_words=3, max_bits=2)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source as many words as the mix gives it."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2048)


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", without_bad),
    ("near duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored before the next one starts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
