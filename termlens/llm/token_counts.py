"""How many tokens each text has under a given tokenizer."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.llm.tokenizing import load_tokenizer


def token_count(text: Column | str, tokenizer_file: str) -> Column:
    """Tokens in a text column, without begin, end or padding tokens; a null text has none.

    Only the lengths leave the Python workers. Spark bounds the bytes of each Arrow batch
    (``spark.sql.execution.arrow.maxBytesPerBatch``), so many long texts in a row make
    smaller batches rather than larger ones, and long texts are encoded in parts that end
    where no token can reach across.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        tokenizer = load_tokenizer(tokenizer_file)
        return pd.Series([tokenizer.count(text) for text in texts], dtype="int64")

    return count(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def document_token_counts(docs: DataFrame, tokenizer_file: str, limit: int) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs``.

    Null and empty texts have 0 bytes and 0 tokens; repeated rows are counted each on its
    own; other columns are ignored.
    """
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", tokenizer_file).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def corpus_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, marking those longer than 4096 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return document_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 4096)
