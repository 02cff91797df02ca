"""Which associations between categories and terms are more than chance.

With millions of pairs tested, many reach a small p-value by chance alone. The false
discovery rate (Benjamini and Hochberg) bounds the expected share of such pairs among
those reported, whatever the number of pairs.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from termlens.operators.scoring import chi_squared


@F.pandas_udf(DoubleType())
def chi_squared_p_value(chi2: pd.Series) -> pd.Series:
    """The probability that a chi-squared variable with one degree of freedom exceeds ``chi2``; 0 below 1e-300."""
    p_values = (math.erfc(math.sqrt(value / 2)) for value in chi2)
    return pd.Series([p if p >= 1e-300 else 0.0 for p in p_values], dtype="float64")


def all_expected_at_least(least: int) -> Column:
    """True where each cell of the pair's 2x2 table is expected to hold ``least`` documents or more.

    The smallest expected count is that of the smaller row and the smaller column.
    """
    row = F.least(F.col("term_docs"), F.col("n_docs") - F.col("term_docs"))
    column = F.least(F.col("category_docs"), F.col("n_docs") - F.col("category_docs"))
    return row.cast("decimal(19,0)") * column.cast("decimal(18,0)") >= F.col("n_docs") * least


def tested_pairs(stats: DataFrame, least_expected: int = 5) -> DataFrame:
    """``category, term, pair_docs, expected_docs, chi2, p_value`` of the pairs that the test is valid for."""
    expected = F.col("term_docs").cast("double") * F.col("category_docs") / F.col("n_docs")
    scores = chi_squared(stats.where(all_expected_at_least(least_expected)), extra=[F.col("pair_docs"), expected.alias("expected_docs")])
    return scores.select("category", "term", "pair_docs", "expected_docs", "chi2", chi_squared_p_value("chi2").alias("p_value"))


def significant_pairs(tested: DataFrame, rate: float = 0.05) -> DataFrame:
    """The rows of ``tested`` that are significant at a false discovery rate of ``rate``.

    The largest j is wanted for which j of the m p-values are at most ``rate * j / m``.
    Starting from m, j is replaced by the number of p-values within its limit until it
    stays the same, so no sorting is needed and only counts reach the driver. ``tested``
    is read once for each step and should be a stored table.
    """
    total = tested.count()
    found, limit = total, rate
    while total:
        limit = rate * found / total
        within = tested.where(F.col("p_value") <= limit).count()
        if within == found:
            break
        found = within
    return tested.where(F.col("p_value") <= limit) if found else tested.limit(0)
