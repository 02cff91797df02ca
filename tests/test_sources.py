"""Readers and writers: stopword files, JSON Lines reviews, stored lines, reports."""

from __future__ import annotations

import os
import tempfile

import pytest
from termlens.sources.reviews import read_reviews
from termlens.sources.text import read_lines, read_stopwords


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write_text(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_stopwords_strip_and_keep_case(spark):
    path = write_text(os.path.join(scratch(), "stop.txt"), "the\n\tthe\t\n\n  \nAnd\nthe \n")
    assert sorted(r["term"] for r in read_stopwords(spark, path).collect()) == ["And", "the"]


def test_read_lines_keeps_carriage_return(spark):
    path = write_text(os.path.join(scratch(), "t.txt"), "a b\r\n\nc\n")
    assert [r["line"] for r in read_lines(spark, path).collect()] == ["a b\r", "", "c"]


# Review lines below are made up for the tests.
GOOD = '{"reviewText": "Nice hose", "category": "Garden", "overall": 5.0}'
NO_CATEGORY = '{"reviewText": "plain text"}'


def test_read_reviews_skips_blank_lines_and_keeps_missing_category(spark):
    path = write_text(os.path.join(scratch(), "r.json"), f"{GOOD}\n\n{NO_CATEGORY}\n")
    rows = sorted(read_reviews(spark, path).collect(), key=lambda r: r["text"])
    assert [(r["category"], r["text"]) for r in rows] == [("Garden", "Nice hose"), (None, "plain text")]


@pytest.mark.parametrize("bad", ["{oops", '{"category": "Garden"}', '{"reviewText": null}', '[1, 2]',
                                 '{"reviewText": "x"} trailing', '{"reviewText": "x"}}',
                                 '{"reviewText": "x"} {"reviewText": "y"}', '{"reviewText": 12}'])
def test_read_reviews_fails_on_bad_lines(spark, bad):
    path = write_text(os.path.join(scratch(), "r.json"), f"{GOOD}\n{bad}\n")
    with pytest.raises(Exception):
        read_reviews(spark, path).collect()
