"""With two categories, chi-squared of (category, term) equals MLlib's ChiSquareTest of the
binary feature "document holds the term" against the label."""

from __future__ import annotations

import math

from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import ChiSquareTest

from fixtures import DOCS_SCHEMA
from termlens.operators.scoring import chi_squared, pair_statistics
from termlens.operators.terms import term_sets

# Made-up two-class corpus.
DOCS = [("pos", "great sound great bass"), ("pos", "great value"), ("pos", "lovely sound"),
        ("neg", "broken on arrival"), ("neg", "sound broken"), ("neg", "poor value, broken"),
        ("pos", "bass is great"), ("neg", "poor bass")]


def test_matches_chi_square_test(spark):
    docs = spark.createDataFrame(DOCS, DOCS_SCHEMA)
    ours = {(r["category"], r["term"]): r["chi2"] for r in chi_squared(pair_statistics(docs)).collect()}
    sets = [(r["category"], r["terms"]) for r in term_sets(docs, keep=["category"], text_col="text").collect()]
    vocabulary = sorted({t for _, terms in sets for t in terms})
    rows = [(1.0 if c == "pos" else 0.0, Vectors.dense([1.0 if t in terms else 0.0 for t in vocabulary]))
            for c, terms in sets]
    data = spark.createDataFrame(rows, ["label", "features"])
    stats = ChiSquareTest.test(data, "features", "label").first()["statistics"]
    mllib = dict(zip(vocabulary, stats))
    for (category, term), value in ours.items():
        assert math.isclose(value, mllib[term], rel_tol=1e-9, abs_tol=1e-12), (category, term)
    assert {t for _, t in ours} == set(vocabulary)
