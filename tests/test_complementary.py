"""Complementary terms against choosing them one by one from plain mutual information."""

from __future__ import annotations

import math
import random
import uuid
from collections import Counter

import pytest

from termlens.operators.complementary import complementary_terms
from termlens.plans.reviews import complementary_term_selection
from termlens.sources.storage import stage_table, work_root


def entropy(values):
    counts = Counter(values)
    return -sum(n / len(values) * math.log(n / len(values)) for n in counts.values())


def chosen_by_definition(rows, k):
    rows = [(c, set(terms)) for c, terms in rows if c is not None]
    categories = [c for c, _ in rows]
    has = {t: [t in terms for _, terms in rows] for t in sorted({t for _, terms in rows for t in terms})}

    def information(t, s=None):
        known = has[s] if s else [0] * len(rows)
        joint = lambda *columns: entropy(list(zip(*columns)))
        return joint(categories, known) + joint(has[t], known) - joint(categories, has[t], known) - joint(known)

    scores, chosen = {t: information(t) for t in has}, []
    while scores and len(chosen) < k and max(scores.values()) > 1e-6:
        best = max(scores.values())
        term = min(t for t, score in scores.items() if score >= best - 1e-9)
        chosen.append((term, scores.pop(term)))
        scores = {t: min(score, information(t, term)) for t, score in scores.items()}
    return chosen


def made_up_rows(seed):
    draw = random.Random(seed)
    rows = []
    for _ in range(300):
        category = draw.choice(["A", "A", "B", "C", "c ", None])
        terms = [f"w{i:02}" for i in range(40) if draw.random() < 0.1 + 0.3 * (category == "ABC"[i % 3]) * (i % 5) / 5]
        # Two terms that always come together, and one that every row holds.
        rows.append((category, [*terms, "all", *(["pair", "twin"] if category == "A" and draw.random() < 0.6 else [])]))
    return rows + rows[:20] + [("B", []), (None, ["lone"])]


@pytest.mark.parametrize("compared", [1, 7, 256])
def test_equals_the_definition(spark, compared):
    rows, folder = made_up_rows(compared), f"{work_root(spark)}/complementary-{uuid.uuid4().hex}"
    sets = spark.createDataFrame(rows, "category string, terms array<string>")
    chosen = complementary_terms(sets, lambda df, name: stage_table(df, f"{folder}/{name}"), 12, compared)
    expected = chosen_by_definition(rows, 12)
    assert [term for term, _ in chosen] == [term for term, _ in expected]
    assert [score for _, score in chosen] == pytest.approx([score for _, score in expected], abs=1e-9)
    assert len({"pair", "twin"} & {term for term, _ in chosen}) == 1


@pytest.mark.parametrize("rows", [[], [(None, "alpha beta")], [("A", None), ("A", "alpha")]])
def test_nothing_to_tell_apart(spark, tmp_path, rows):
    reviews = spark.createDataFrame(rows, "category string, reviewText string")
    reviews.write.parquet(f"{tmp_path}/reviews.parquet")
    spark.createDataFrame([(1, "the")], "line_no int, line string").write.parquet(f"{tmp_path}/stopword_lines.parquet")
    assert complementary_term_selection(spark, str(tmp_path)).collect() == []
