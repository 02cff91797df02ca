"""The physical plans have the shape that scales: one tokenizer pass, pruned scans,
partial aggregation, a per-task top-k before the shuffle and no Python in the hot path."""

from __future__ import annotations

import os

import pytest

from termlens.plans import reviews, words


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_scores_tokenize_once_and_prune_columns(spark, tables_dir):
    plan = plan_text(reviews.review_pair_scores(spark, tables_dir))
    assert plan.count("Generate explode") == 1
    assert "ReadSchema: struct<reviewText:string,category:string>" in plan
    assert "ReadSchema: struct<category:string>" in plan
    assert "partial_count" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_terms_limit_per_task_before_shuffle(spark, tables_dir):
    top = reviews.review_term_selection(spark, tables_dir)
    assert top.count() > 0
    lazy = reviews._top(spark, tables_dir)
    lazy.collect()
    plan = lazy._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_count_table_single_scan(spark, tables_dir):
    from termlens.operators.counts import count_table

    plan = plan_text(count_table(reviews.corpus(spark, tables_dir), reviews.stopwords_table(spark, tables_dir)))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Generate explode") == 1


def test_word_count_is_partially_aggregated(spark, tables_dir):
    plan = plan_text(words.line_word_count(spark, tables_dir))
    assert "partial_count" in plan
    assert "ReadSchema: struct<line:string>" in plan


def test_feed_lines_are_parsed_once(spark, data_root):
    from termlens.operators.feed import quarantine
    from termlens.plans import feed

    tables = os.path.join(data_root, "sf0.01")
    lines = feed.feed_lines(spark, tables)
    for df in (feed.clean_reviews(lines), quarantine(lines, feed.DELIVERY_COLUMNS)):
        plan = plan_text(df)
        assert plan.count("VariantExpressionEvalUtils.parseJson") == 1, plan
