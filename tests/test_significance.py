"""Significant associations against a plain-Python computation."""

from __future__ import annotations

import math
import os

import pytest

from termlens.operators.significance import significant_pairs
from termlens.plans import reviews


def step_up(p_values: list[float], rate: float) -> int:
    """How many of the smallest p-values are significant."""
    ordered = sorted(p_values)
    return max((j for j, p in enumerate(ordered, 1) if p <= rate * j / len(ordered)), default=0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_significant_terms(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    tested = {}
    for r in reviews.review_contingency_tables(spark, tables_dir).collect():
        with_term, in_category, n = r["a"] + r["b"], r["a"] + r["c"], r["a"] + r["b"] + r["c"] + r["d"]
        if all(x * y >= 5 * n for x in (with_term, n - with_term) for y in (in_category, n - in_category)):
            chi2 = n * (r["a"] * n - with_term * in_category) ** 2 / (with_term * (n - with_term) * in_category * (n - in_category))
            tested[r["category"], r["term"]] = (r["a"], with_term * in_category / n, chi2, math.erfc(math.sqrt(chi2 / 2)))
    count = step_up([p for *_, p in tested.values()], 0.05) if tested else 0
    expected = dict(sorted(tested.items(), key=lambda item: item[1][3])[:count])
    got = {(r["category"], r["term"]): tuple(r)[2:] for r in reviews.significant_category_terms(spark, tables_dir).collect()}
    assert set(got) == set(expected)
    assert all(got[key] == pytest.approx(expected[key], rel=1e-9) for key in got)


@pytest.mark.parametrize("p_values", [
    [], [0.9, 0.8], [0.0, 0.0, 1.0], [0.04, 0.045, 0.05], [0.01, 0.02, 0.03, 0.5, 0.9], [0.026, 0.05], [0.05],
])
def test_significant_pairs_are_those_of_the_step_up_rule(spark, p_values):
    tested = spark.createDataFrame([(p,) for p in p_values], "p_value double")
    assert significant_pairs(tested, 0.05).count() == (step_up(p_values, 0.05) if p_values else 0)
