"""Laws that hold on any corpus: margins, sums, scaling, partitioning, round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from termlens.operators.scoring import chi_squared, pair_statistics
from termlens.plans import reviews


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    return path


def test_count_laws(spark, tables_dir):
    counts = reviews.review_count_table(spark, tables_dir)
    n = counts.where("kind = '_n_'").first()["docs"]
    assert counts.where("kind = '_cat_'").agg(F.sum("docs")).first()[0] == n
    pairs = counts.where("kind = '_A_'").groupBy("term").agg(F.sum("docs").alias("s"))
    terms = counts.where("kind = '_w_'").select("term", "docs")
    assert pairs.join(terms, "term", "full_outer").where("s IS NULL OR docs IS NULL OR s <> docs").count() == 0


def test_contingency_margins(spark, tables_dir):
    n = spark.read.parquet(os.path.join(tables_dir, "reviews.parquet")).count()
    table = reviews.review_contingency_tables(spark, tables_dir)
    assert table.where(F.col("a") + F.col("b") + F.col("c") + F.col("d") != n).count() == 0
    assert table.where("a < 1 OR b < 0 OR c < 0 OR d < 0").count() == 0


def test_doubling_the_corpus_doubles_every_score(spark, tables_dir):
    docs = reviews.corpus(spark, tables_dir)
    stop = reviews.stopwords_table(spark, tables_dir)
    once = {(r[0], r[1]): r[2] for r in chi_squared(pair_statistics(docs, stop)).collect()}
    twice = {(r[0], r[1]): r[2] for r in chi_squared(pair_statistics(docs.unionByName(docs), stop)).collect()}
    assert set(once) == set(twice)
    for k, v in once.items():
        assert abs(twice[k] - 2 * v) <= 1e-9 * max(1.0, v)


def test_ranking_is_ordered(spark, tables_dir):
    top = reviews.review_term_selection(spark, tables_dir)
    rows = sorted(top.collect(), key=lambda r: (r["category"], r["rank"]))
    for prev, cur in zip(rows, rows[1:]):
        if prev["category"] == cur["category"]:
            assert cur["rank"] == prev["rank"] + 1
            assert (prev["chi2"], cur["term"]) >= (cur["chi2"], prev["term"])
    assert max(r["rank"] for r in rows) <= 75
