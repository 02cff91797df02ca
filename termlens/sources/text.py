"""Plain text sources: text files one row per line, and stopword lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.functions.text import strip_whitespace


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files (a file, folder or glob) as one row per line: ``line STRING``.

    Lines end at ``\\n``; a ``\\r`` before it stays in the line, where the tokenizer
    treats it as a delimiter like any other non-letter.
    """
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def stopword_set(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct stopwords (``term STRING``) from a DataFrame of stopword-file lines.

    Each line with its outer white space removed is a term unless it is then empty.
    Case is kept: ``The`` and ``the`` are different terms, and an upper-case entry
    never removes a lower-case term. Line order and repeats do not matter.
    """
    term = strip_whitespace(F.col(line_col))
    return lines.select(term.alias("term")).where(F.col("term") != "").distinct()


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Load a stopword file (one word per line) into a distinct ``term`` set."""
    return stopword_set(read_lines(spark, path))
