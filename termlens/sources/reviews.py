"""Review corpora: JSON Lines files and tables with a label and a text column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.operators.feed import strict_reviews


def read_reviews(spark: SparkSession, path: str, category_field: str = "category",
                 text_field: str = "reviewText") -> DataFrame:
    """``category, text`` from JSON Lines review files, read the strict way.

    Blank lines are skipped. Any other line must be one JSON object whose text field is
    a string; a malformed line or a line without text fails the job. A missing category
    reads as NULL (such reviews count in the totals but are never scored).
    """
    lines = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    parsed = strict_reviews(lines, [category_field, text_field], text_field=text_field)
    return parsed.select(F.col(category_field).alias("category"), F.col(text_field).alias("text"))


def review_docs(reviews: DataFrame, category_col: str = "category",
                text_col: str = "reviewText") -> DataFrame:
    """Project a review table to the ``category, text`` shape the counters read."""
    return reviews.select(F.col(category_col).alias("category"), F.col(text_col).alias("text"))
