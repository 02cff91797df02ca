"""The command line runs the term-selection chain, a word count and a report check."""

from __future__ import annotations

import json
import os
import tempfile

from fixtures import SMALL_DOCS, SMALL_REPORT, SMALL_STOPWORDS
from termlens.__main__ import main


def test_select_terms_then_check(spark, capsys):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    reviews = os.path.join(root, "reviews.json")
    with open(reviews, "w", encoding="utf-8") as f:
        for category, text in SMALL_DOCS:
            f.write(json.dumps({"category": category, "reviewText": text, "overall": 5.0}) + "\n")
    stop = os.path.join(root, "stop.txt")
    with open(stop, "w", encoding="utf-8") as f:
        f.write("\n".join(SMALL_STOPWORDS) + "\n")
    assert main(["select-terms", reviews, stop, "--work-dir", os.path.join(root, "work")]) == 0
    out = capsys.readouterr().out
    report = out.strip().rsplit(" ", 1)[-1]
    assert [r["value"] for r in spark.read.text(report).collect()] == SMALL_REPORT
    assert main(["check-report", report, reviews, stop]) == 0
    assert "all ranks match" in capsys.readouterr().out
    assert main(["word-count", reviews, os.path.join(root, "wc")]) == 0
    assert spark.read.parquet(os.path.join(root, "wc")).count() > 0
