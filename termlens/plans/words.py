"""Word-count jobs over text lines, and the estimating jobs over the review corpus.

``tables_dir`` holds ``text_lines.parquet`` (``line_id``, ``file_name``, ``line_no``,
``line``: text files one row per line) and the review tables read by
``termlens.plans.reviews``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.operators.sketches import count_min_frequencies, distinct_count, frequent_words
from termlens.operators.counts import word_count
from termlens.operators.terms import document_terms, split_words
from termlens.plans.common import spread, table
from termlens.plans.reviews import corpus, stopwords_table


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(table(spark, tables_dir, "text_lines"))


def line_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw word count of text files: case-sensitive, no stopwords, no length filter."""
    return word_count(text_lines(spark, tables_dir).select("line"))


def raw_word_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw piece of every line with its 0-based position: ``line_id, pos, word``."""
    lines = text_lines(spark, tables_dir).select("line_id", "line")
    pieces = split_words(lines, "line", keep=["line_id"], with_position=True)
    return pieces.select("line_id", F.col("pos").cast("int").alias("pos"), "word")


def approx_frequent_words(spark: SparkSession, tables_dir: str, support: float = 0.001) -> DataFrame:
    """Words making up at least ``support`` of all pieces, with bounded-memory counts."""
    words = split_words(text_lines(spark, tables_dir).select("line"), "line")
    return frequent_words(words, support)


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct normalized terms (HLL sketch, about 0.4% standard error)."""
    terms = document_terms(corpus(spark, tables_dir), stopwords_table(spark, tables_dir), keep=[])
    return distinct_count(terms, "term")


def approx_term_document_frequency(spark: SparkSession, tables_dir: str, eps: float = 0.001,
                                   delta: float = 0.001) -> DataFrame:
    """Estimated Nt per term from a count-min sketch; never below Nt, at most Nt + eps*N
    with probability 1 - delta per term."""
    docs = corpus(spark, tables_dir)
    n_docs = table(spark, tables_dir, "reviews").count()
    terms = document_terms(docs, stopwords_table(spark, tables_dir), keep=[])
    return count_min_frequencies(terms, n_docs, eps, delta)
