"""Phrases of small corpora against every run of words listed in plain Python."""

from __future__ import annotations

import os
import random
import re
import uuid
from collections import Counter, defaultdict

import pytest

from termlens.operators.phrases import frequent_phrases
from termlens.plans.reviews import category_phrases


def brute_force(rows, stopwords, min_docs=5, k=75):
    """``category, rank, phrase, docs, chi2`` from ``(category, text)`` rows."""
    content = lambda word: len(word) >= 2 and word not in stopwords
    holding = defaultdict(set)
    for i, (_, text) in enumerate(rows):
        words = [w.lower() for w in re.split("[^a-zA-Z<>^|]+", text or "") if w]
        ends = [at for at, word in enumerate(words) if content(word)]
        for n, start in enumerate(ends):
            for stop in ends[n + 1 :]:
                holding[" ".join(words[start : stop + 1])].add(i)
    holding = {phrase: docs for phrase, docs in holding.items() if len(docs) >= min_docs}
    inside = lambda p, q: p != q and f" {p} " in f" {q} "
    kept = {p: docs for p, docs in holding.items() if not any(len(docs) == len(more) and inside(p, q) for q, more in holding.items())}
    n, per_category, scores = len(rows), Counter(c for c, _ in rows), defaultdict(list)
    for phrase, docs in kept.items():
        nt = len(docs)
        for category, a in Counter(rows[i][0] for i in docs).items():
            nc = per_category[category]
            if category is not None and nt < n and nc < n:
                scores[category].append((-n * (a * n - nt * nc) ** 2 / (nt * (n - nt) * nc * (n - nc)), phrase, a))
    return {(c, rank, phrase, a): pytest.approx(-score) for c, found in scores.items() for rank, (score, phrase, a) in enumerate(sorted(found)[:k], 1)}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_reviews(spark, seed):
    draw = random.Random(seed)
    words = ["waste", "of", "money", "Battery", "life", "a", "the", "x", "great-gift", "my", "<br>", "café"]
    rows = [(draw.choice(["A", "B", "b", None]), " ".join(draw.choices(words, k=draw.randint(0, 9)))) for _ in range(120)]
    # Copies of a long text, one longer text around it, and texts without words.
    long = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(40))
    rows += [("A", long)] * 3 + [("B", f"the {long}!")] * 4 + [("B", "only here, " * 3)] * 6 + [("A", None), (None, ""), ("A", "12 !")]
    folder = f"{spark.sparkContext.getCheckpointDir()}/phrases-{uuid.uuid4().hex}"
    spark.createDataFrame(rows, "category string, reviewText string").write.parquet(f"{folder}/reviews.parquet")
    spark.createDataFrame([(1, " of"), (2, "the"), (3, "My"), (4, "")], "line_no int, line string").write.parquet(f"{folder}/stopword_lines.parquet")
    found = category_phrases(spark, folder)
    assert found.columns == ["category", "rank", "phrase", "pair_docs", "chi2"]
    assert {tuple(row)[:4]: row["chi2"] for row in found.collect()} == brute_force(rows, {"of", "the", "My"})


def test_odd_reviews(spark, odd_dir):
    reviews = spark.read.parquet(os.path.join(odd_dir, "reviews.parquet")).select("category", "reviewText").collect()
    short = [(c, t) for c, t in reviews if len(t or "") < 2000]
    folder = f"{spark.sparkContext.getCheckpointDir()}/phrases-{uuid.uuid4().hex}"
    spark.createDataFrame(short[:400], "category string, reviewText string").write.parquet(f"{folder}/reviews.parquet")
    stop = spark.read.parquet(os.path.join(odd_dir, "stopword_lines.parquet"))
    stop.write.parquet(f"{folder}/stopword_lines.parquet")
    found = {tuple(row)[:4]: row["chi2"] for row in category_phrases(spark, folder).collect()}
    assert found == brute_force(short[:400], {row["line"].strip() for row in stop.collect()})


def test_rare_phrases_are_left_out_before_phrases_are_stored(spark):
    """Most places of a corpus hold phrases of two words that hardly any other text has."""
    draw, stored = random.Random(4), {}
    word = lambda: "".join(draw.choices("abcdefgh", k=2))
    rows = [(i, 1, "\n".join(["waste", "of money", *(word() for _ in range(30))])) for i in range(60)]

    def stage(df, name):
        stored[name] = df.localCheckpoint()
        return stored[name]

    found = frequent_phrases(spark.createDataFrame(rows, "id long, weight long, span string"), 5, stage)
    assert found.where("phrase = 'waste of money'").count() == 60
    assert stored["places_2"].count() < 200
