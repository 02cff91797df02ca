"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from compare import as_rows, assert_same_rows, duckdb_rows
from termlens.plans import feed, reviews

TABLES = ["reviews", "stopword_lines", "text_lines", "count_lines", "score_lines", "report_lines",
          "review_lines"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_review_term_sets_match_sql(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    result = reviews.review_term_sets(spark, tables_dir)
    columns = result.columns
    actual = as_rows(result.toPandas(), columns)
    expected = as_rows(duckdb_rows(reviews.REVIEW_TERM_SETS_SQL, tables_dir, TABLES), columns)
    assert_same_rows(actual, expected)
