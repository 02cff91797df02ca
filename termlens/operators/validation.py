"""Comparison of two rankings rank by rank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MATCH, MISMATCH, MISSING, EXTRA = "match", "mismatch", "missing", "extra"


def compare_rankings(actual: DataFrame, expected: DataFrame, abs_tol: float = 1e-9,
                     rel_tol: float = 1e-12) -> DataFrame:
    """Full outer join of two ``category, rank, term, chi2`` rankings on (category, rank).

    Returns ``category, rank, actual_term, actual_chi2, expected_term, expected_chi2,
    status``. ``missing``: only the expected side has the rank; ``extra``: only the
    actual side has it; ``match``: the scores differ by at most ``abs_tol`` or by at most
    ``rel_tol`` times the larger magnitude; otherwise ``mismatch``. Terms never decide the
    status, so reordered ties still match. Every row is returned, not only the first
    difference.
    """
    a = actual.select("category", F.col("rank").cast("int").alias("rank"),
                      F.col("term").alias("actual_term"), F.col("chi2").alias("actual_chi2"),
                      F.lit(True).alias("_in_actual"))
    e = expected.select("category", F.col("rank").cast("int").alias("rank"),
                        F.col("term").alias("expected_term"), F.col("chi2").alias("expected_chi2"),
                        F.lit(True).alias("_in_expected"))
    j = a.join(e, ["category", "rank"], "full_outer")
    diff = F.abs(F.col("actual_chi2") - F.col("expected_chi2"))
    scale = F.greatest(F.abs(F.col("actual_chi2")), F.abs(F.col("expected_chi2")))
    close = (diff <= F.lit(abs_tol)) | (diff <= F.lit(rel_tol) * scale)
    status = (F.when(F.col("_in_actual").isNull(), F.lit(MISSING))
              .when(F.col("_in_expected").isNull(), F.lit(EXTRA))
              .when(close, F.lit(MATCH))
              .otherwise(F.lit(MISMATCH)))
    return j.select("category", "rank", "actual_term", "actual_chi2", "expected_term",
                    "expected_chi2", status.alias("status"))
