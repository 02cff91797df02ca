"""The Python-layout report prints exact fractions, rounded once, as Python does."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from termlens.plans import reviews


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_python_layout_report(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    scores = defaultdict(list)
    for r in reviews.review_contingency_tables(spark, tables_dir).collect():
        a, b, c, d = r["a"], r["b"], r["c"], r["d"]
        if (b + d) * (c + d):
            n = a + b + c + d
            scores[r["category"]].append((-(n * (a * d - b * c) ** 2 / ((a + b) * (a + c) * (b + d) * (c + d))), r["term"]))
    top = {category: sorted(found)[:75] for category, found in sorted(scores.items())}
    got = [r["line"] for r in reviews.reference_order_report(spark, tables_dir).orderBy("line_no").collect()]
    assert len(got) == len(top) + 1
    for (category, found), line in zip(top.items(), got):
        assert line.startswith(f"{category} ")
        assert sorted(line.removeprefix(f"{category} ").split(" ")) == sorted(f"{term}:{abs(score)!r}" for score, term in found)
    assert got[-1] == " ".join(sorted({term for found in top.values() for _, term in found}))
