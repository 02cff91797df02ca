"""The merged count table equals the count table of all reviews, however the feed grows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from termlens.operators.counts import count_table
from termlens.plans.feed import clean_reviews, count_table_upsert
from termlens.plans.reviews import review_count_table, stopwords_table
from termlens.sources.storage import latest_stage


def test_each_line_counts_once_as_the_feed_grows(spark, data_root):
    source, folder = os.path.join(data_root, "sf0.01"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    reviews = spark.read.parquet(f"{source}/reviews.parquet")
    lines = spark.read.parquet(f"{source}/review_lines.parquet").cache()
    half = lines.approxQuantile("line_no", [0.5], 0)[0]
    review_count_table(spark, source, work_dir=folder)
    counts = latest_stage(spark, "review_count_table", "counts", folder)
    stop = stopwords_table(spark, source)
    for i, landed in enumerate([F.col("line_no") < half, F.lit(True), F.lit(True)]):
        tables = f"{folder}/{i}"  # without the corpus, which must not be read
        lines.where(landed).write.parquet(f"{tables}/review_lines.parquet")
        spark.read.parquet(f"{source}/stopword_lines.parquet").write.parquet(f"{tables}/stopword_lines.parquet")
        merged = count_table_upsert(spark, tables, counts, folder)
        union = reviews.select("category", "reviewText").unionByName(clean_reviews(lines.where(landed)).select("category", "reviewText"))
        expected = count_table(union, stop, "reviewText")
        assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
