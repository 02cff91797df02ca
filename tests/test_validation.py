"""Rank-by-rank comparison of rankings."""

from __future__ import annotations
from termlens.operators.validation import compare_rankings

SCHEMA = "category string, rank int, term string, chi2 double"


def test_relative_tolerance_on_large_scores(spark):
    expected = spark.createDataFrame([("A", 1, "x", 1.0e9)], SCHEMA)
    close = spark.createDataFrame([("A", 1, "x", 1.0e9 * (1 + 5e-13))], SCHEMA)
    far = spark.createDataFrame([("A", 1, "x", 1.0e9 * (1 + 5e-12))], SCHEMA)
    assert compare_rankings(close, expected).first()["status"] == "match"
    assert compare_rankings(far, expected).first()["status"] == "mismatch"
