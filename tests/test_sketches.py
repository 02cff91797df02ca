"""Estimating jobs stay inside their stated error bounds."""

from __future__ import annotations

import os
import re
from collections import Counter

import pandas as pd
import pytest

from termlens.operators.sketches import frequent_words
from termlens.plans import reviews, words


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    return path


def test_frequent_words_bounds(spark, tables_dir):
    lines = pd.read_parquet(os.path.join(tables_dir, "text_lines.parquet"))["line"]
    exact = Counter(w for line in lines for w in re.split(r"[^a-zA-Z<>^|]+", line))
    m = sum(exact.values())
    got = {r["word"]: r["occurrences"] for r in words.approx_frequent_words(spark, tables_dir).collect()}
    for w, f in exact.items():
        if f >= 0.001 * m:
            assert w in got
        if f < 0.0009 * m:
            assert w not in got
    for w, est in got.items():
        assert exact[w] - 0.0001 * m <= est <= exact[w]


def test_frequent_words_over_many_partitions(spark):
    # Made-up words: a few heavy ones over a long tail, spread over many partitions.
    data = [("w%d" % (i % 7),) for i in range(3000)] + [("tail%d" % i,) for i in range(3000)]
    df = spark.createDataFrame(data, "word string").repartition(40)
    exact = Counter(w for (w,) in data)
    m = len(data)
    got = {r["word"]: r["occurrences"] for r in frequent_words(df, support=0.05).collect()}
    assert set(got) == {w for w, f in exact.items() if f >= 0.05 * m}
    assert all(got[w] == exact[w] for w in got)
    assert frequent_words(df.limit(0)).collect() == []


def test_vocabulary_size(spark, tables_dir):
    exact = reviews.review_term_document_frequency(spark, tables_dir).count()
    est = words.approx_vocabulary_size(spark, tables_dir).first()["distinct_terms"]
    assert abs(est - exact) <= 0.02 * exact


def test_term_document_frequency_bounds(spark, tables_dir):
    exact = {r["term"]: r["term_docs"] for r in reviews.review_term_document_frequency(spark, tables_dir).collect()}
    n = spark.read.parquet(os.path.join(tables_dir, "reviews.parquet")).count()
    est = {r["term"]: r["term_docs"] for r in words.approx_term_document_frequency(spark, tables_dir).collect()}
    assert set(est) == set(exact)
    assert all(exact[t] <= est[t] <= exact[t] + 0.001 * n for t in exact)
