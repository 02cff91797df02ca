"""Rank stability against redrawing every document in plain numpy."""

from __future__ import annotations

import random
import uuid

import numpy as np

from termlens.plans.reviews import term_rank_stability


def redrawn(rows, k, redraws):
    """The rank of each ``(category, term)`` in every redraw, k + 1 where it isn't selected."""
    terms = sorted({t for _, text in rows for t in text.split()})
    categories = sorted({c for c, _ in rows if c})
    holds = np.array([[t in text.split() for t in terms] for _, text in rows], float)
    inside = np.array([[c == other for other in categories] for c, _ in rows], float)
    ranks = np.full((redraws, len(categories), len(terms)), k + 1)
    draw = np.random.default_rng(9)
    for i in range(redraws):
        times = np.bincount(draw.integers(0, len(rows), len(rows)), minlength=len(rows)).astype(float)
        n, nt, nc, a = times.sum(), times @ holds, times @ inside, (inside * times[:, None]).T @ holds
        below = nt[None] * (n - nt[None]) * nc[:, None] * (n - nc[:, None])
        scores = np.where((a > 0) & (below > 0), n * (a * n - nt[None] * nc[:, None]) ** 2 / np.maximum(below, 1e-9), -1)
        for c in range(len(categories)):
            order = [t for t in np.argsort(-scores[c], kind="stable")[:k] if scores[c, t] >= 0]
            ranks[i, c, order] = range(1, len(order) + 1)
    return {(c, t): ranks[:, i, j] for i, c in enumerate(categories) for j, t in enumerate(terms)}


def test_shares_and_ranks(spark):
    draw = random.Random(8)
    words = [f"w{chr(97 + i)}" for i in range(20)]
    rows = []
    for _ in range(500):
        category = draw.choice(["A", "B", "C", None])
        text = [w for i, w in enumerate(words) if draw.random() < 0.08 + 0.02 * (i % 7) * (category == "ABC"[i % 3])]
        # Two terms that always come together.
        rows.append((category, " ".join(text + (["pair", "twin"] if draw.random() < (0.3 if category == "A" else 0.1) else []))))
    folder = f"{spark.sparkContext.getCheckpointDir()}/stability-{uuid.uuid4().hex}"
    spark.createDataFrame(rows, "category string, reviewText string").write.parquet(f"{folder}/reviews.parquet")
    spark.createDataFrame([], "line_no int, line string").write.parquet(f"{folder}/stopword_lines.parquet")
    expected = redrawn(rows, 6, 2000)
    found = term_rank_stability(spark, folder, k=6).collect()
    assert len(found) == 18 and {r["rank"] for r in found} == set(range(1, 7))
    for r in found:
        ranks = expected[r["category"], r["term"]]
        assert abs(r["kept_share"] - (ranks <= 6).mean()) < 0.1
        for at, q in ((r["rank_low"], 0.1), (r["rank_high"], 0.9)):
            assert np.quantile(ranks, q - 0.07, method="inverted_cdf") <= at <= np.quantile(ranks, q + 0.07, method="inverted_cdf")


def test_terms_that_every_redraw_keeps(spark, odd_dir):
    found = term_rank_stability(spark, odd_dir, redraws=50).collect()
    assert found and all(0 <= r["kept_share"] <= 1 and 1 <= r["rank_low"] <= r["rank_high"] <= 76 for r in found)
