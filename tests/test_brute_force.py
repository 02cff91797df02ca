"""Counts, scores and rankings against a plain-Python computation on random corpora.

The corpora are made up for the test: random categories (NULL and a trailing-space
variant included), random texts (NULL, empty, digits, punctuation, accented letters,
U+212A and U+0130 included) and repeated rows.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from termlens.operators.counts import count_table
from termlens.operators.ranking import top_terms
from termlens.operators.scoring import chi_squared, pair_statistics

WORDS = ["alpha", "Beta", "gamma", "DELTA", "eps", "a", "b<c", "x^y", "p|q", "café", "K", "Kelvin",
         "İstanbul", "the", "The", "and", "zeta", "eta", "theta", "iota", "kappa", "lambda", "mu"]
SEPARATORS = [" ", ", ", ". ", "\n", "\t", "1", "'", " - ", "\r\n", "\U0001F600"]
CATEGORIES = ["Toys", "Garden", "Audio", "Pet_Care", "Pet_Care ", None]
STOPWORDS = ["the", "and", "The"]


def corpus(seed: int, n: int):
    rng = random.Random(seed)
    docs = []
    for _ in range(n):
        if rng.random() < 0.05:
            text = None
        elif rng.random() < 0.05:
            text = rng.choice(["", "123", "  ", "!!"])
        else:
            parts = []
            for _ in range(rng.randint(1, 12)):
                parts += [rng.choice(WORDS), rng.choice(SEPARATORS)]
            text = "".join(parts)
        docs.append((rng.choice(CATEGORIES), text))
    docs += rng.sample(docs, k=max(1, n // 10))
    return docs


def python_terms(text):
    pieces = re.split(r"[^a-zA-Z<>^|]+", text or "")
    return {p.lower() for p in pieces if len(p.lower()) >= 2 and p.lower() not in STOPWORDS}


def python_counts(docs):
    n, nc, nt, a = len(docs), Counter(), Counter(), Counter()
    for category, text in docs:
        nc[category] += 1
        for t in python_terms(text):
            nt[t] += 1
            a[(category, t)] += 1
    return n, nc, nt, a


def python_scores(docs):
    n, nc, nt, a = python_counts(docs)
    scores = {}
    for (c, t), av in a.items():
        if c is None or nt[t] == n or nc[c] == n:
            continue
        det = float(av * n - nt[t] * nc[c])
        scores[(c, t)] = (float(n) * (det * det)) / (float(nt[t] * (n - nt[t])) * float(nc[c] * (n - nc[c])))
    return scores


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_counts_scores_and_ranking(spark, seed):
    docs = corpus(seed, 120)
    df = spark.createDataFrame(docs, "category string, text string").repartition(5)
    n, nc, nt, a = python_counts(docs)

    table = {(r["kind"], r["category"], r["term"]): r["docs"] for r in count_table(df, STOPWORDS).collect()}
    want = {("_n_", None, None): n}
    want.update({("_cat_", c, None): v for c, v in nc.items()})
    want.update({("_w_", None, t): v for t, v in nt.items()})
    want.update({("_A_", c, t): v for (c, t), v in a.items()})
    assert table == want

    got = {(r["category"], r["term"]): r["chi2"] for r in chi_squared(pair_statistics(df, STOPWORDS)).collect()}
    expected = python_scores(docs)
    assert got.keys() == expected.keys()
    assert all(got[k] == expected[k] for k in got)

    k = 3
    ranked = defaultdict(list)
    for (c, t), s in expected.items():
        ranked[c].append((-s, t))
    want_top = {(c, i + 1): t for c, items in ranked.items() for i, (_, t) in enumerate(sorted(items)[:k])}
    got_top = {(r["category"], r["rank"]): r["term"] for r in top_terms(
        chi_squared(pair_statistics(df, STOPWORDS)), k).collect()}
    assert got_top == want_top
    assert not math.isnan(sum(got.values()))


def test_many_corpora_at_once_with_partition_columns(spark):
    """Forty random corpora scored in one job, each as its own corpus (``by`` column)."""
    rows, expected = [], {}
    for cid in range(40):
        docs = corpus(1000 + cid, random.Random(cid).randint(5, 40))
        rows += [(cid, c, t) for c, t in docs]
        expected.update({(cid, c, t): v for (c, t), v in python_scores(docs).items()})
    df = spark.createDataFrame(rows, "cid int, category string, text string").repartition(7)
    stats = pair_statistics(df, STOPWORDS, by=["cid"])
    got = {(r["cid"], r["category"], r["term"]): r["chi2"] for r in chi_squared(stats, by=["cid"]).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == expected[k] for k in got)
    top = top_terms(chi_squared(stats, by=["cid"]), 2, by=["cid"])
    ranked = defaultdict(list)
    for (cid, c, t), s in expected.items():
        ranked[(cid, c)].append((-s, t))
    want = {(cid, c, i + 1): t for (cid, c), items in ranked.items() for i, (_, t) in enumerate(sorted(items)[:2])}
    assert {(r["cid"], r["category"], r["rank"]): r["term"] for r in top.collect()} == want
