"""Selecting again from stored counts equals selecting from the reviews."""

from __future__ import annotations

import os
import tempfile

import pytest

from termlens.operators.counts import count_table
from termlens.plans import reviews
from termlens.sources.storage import latest_stage, read_stage


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_new_stopwords_need_no_new_count(spark, data_root, scale):
    tables_dir, root = os.path.join(data_root, scale), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    expected = rows(reviews.review_term_selection(spark, tables_dir, work_dir=root))
    assert rows(reviews.stored_counts_term_selection(spark, tables_dir, work_dir=root)) == expected
    stored = latest_stage(spark, "stored_counts_term_selection", "counts", root)
    assert rows(reviews.stored_counts_term_selection(spark, tables_dir, counts_path=stored, work_dir=root)) == expected


def test_the_newest_run_replaces_earlier_ones(spark, data_root):
    tables_dir, root = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    reviews.review_report_lines(spark, tables_dir, work_dir=root)
    first = latest_stage(spark, "review_report_lines", "report", root)
    lines = reviews.review_report_lines(spark, tables_dir, work_dir=root)
    newest = latest_stage(spark, "review_report_lines", "report", root)
    assert newest > first
    assert [r["value"] for r in spark.read.text(newest).collect()] == [r["line"] for r in lines.orderBy("line_no").collect()]
    stage = read_stage(spark, latest_stage(spark, "review_report_lines", "report_lines", root), "line_no INT, line STRING")
    assert rows(stage) == rows(lines)
