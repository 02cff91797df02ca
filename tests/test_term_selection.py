"""End-to-end term selection on hand-checkable corpora."""

from __future__ import annotations

import math

import pytest

from fixtures import DOCS_SCHEMA, SMALL_DOCS, SMALL_STOPWORDS, TWO_CLASS_DOCS
from termlens.operators import counts as C
from termlens.operators.scoring import chi_squared, contingency_table, pair_statistics
from termlens.operators.counts import word_count


@pytest.fixture
def small(spark):
    return spark.createDataFrame(SMALL_DOCS, DOCS_SCHEMA)


def scores_of(df):
    return {(r["category"], r["term"]): r["chi2"] for r in df.collect()}


def test_small_counts(spark, small):
    table = C.count_table(small, SMALL_STOPWORDS)
    rows = {(r["kind"], r["category"], r["term"]): r["docs"] for r in table.collect()}
    assert len(rows) == 22
    assert rows[("_n_", None, None)] == 6
    assert all(rows[("_cat_", c, None)] == 2 for c in ("Audio", "Garden", "Toys"))
    assert rows[("_w_", None, "great")] == 3
    assert rows[("_A_", "Audio", "bass")] == 2


def test_small_scores(spark, small):
    scores = scores_of(chi_squared(pair_statistics(small, SMALL_STOPWORDS)))
    assert len(scores) == 10
    assert scores[("Audio", "bass")] == 6.0
    for pair in [("Audio", "treble"), ("Garden", "hose"), ("Garden", "hose<br>nozzle"),
                 ("Garden", "long"), ("Toys", "caf"), ("Toys", "set")]:
        assert math.isclose(scores[pair], 2.4, rel_tol=1e-15)
    for c in ("Audio", "Garden", "Toys"):
        assert scores[(c, "great")] == 0.0


def test_small_contingency(spark, small):
    rows = {(r["category"], r["term"]): (r["a"], r["b"], r["c"], r["d"])
            for r in contingency_table(pair_statistics(small, SMALL_STOPWORDS)).collect()}
    assert rows[("Audio", "bass")] == (2, 0, 0, 4)
    assert rows[("Toys", "great")] == (1, 2, 1, 2)
    assert all(sum(v) == 6 for v in rows.values())


def test_small_word_count(spark, small):
    counts = {r["word"]: r["occurrences"] for r in word_count(small, "text").collect()}
    for w in ["", "Great", "bass", "hose", "is"]:
        assert counts[w] == 2
    for w in ["Bass", "GREAT", "The", "and", "caf", "great", "hose<br>nozzle", "long", "set", "the",
              "treble", "x"]:
        assert counts[w] == 1


def test_two_class_negative_association(spark):
    scores = scores_of(chi_squared(pair_statistics(spark.createDataFrame(TWO_CLASS_DOCS, DOCS_SCHEMA))))
    assert scores == {("X", "alpha"): 3.0, ("Y", "alpha"): 3.0}


def test_two_class_null_category(spark):
    docs = spark.createDataFrame(TWO_CLASS_DOCS + [(None, "alpha")], DOCS_SCHEMA)
    scores = scores_of(chi_squared(pair_statistics(docs)))
    assert math.isclose(scores[("X", "alpha")], 56 / 15, rel_tol=1e-15)
    assert math.isclose(scores[("Y", "alpha")], 2.1, rel_tol=1e-15)
    assert scores[("X", "beta")] == 0.875 and scores[("Y", "beta")] == 0.875
    assert all(c is not None for c, _ in scores)


def test_two_class_single_category_has_no_scores(spark):
    docs = spark.createDataFrame(TWO_CLASS_DOCS[:3], DOCS_SCHEMA)
    assert chi_squared(pair_statistics(docs)).count() == 0


def test_positive_only_drops_negative_association(spark):
    docs = spark.createDataFrame(TWO_CLASS_DOCS + [(None, "alpha")], DOCS_SCHEMA)
    scores = scores_of(chi_squared(pair_statistics(docs), positive_only=True))
    assert ("X", "alpha") not in scores and ("Y", "alpha") in scores


def test_term_shares(spark, small):
    from termlens.operators.scoring import term_shares

    rows = {(r["category"], r["term"]): r for r in term_shares(pair_statistics(small, SMALL_STOPWORDS)).collect()}
    bass = rows[("Audio", "bass")]
    assert (bass["category_share"], bass["rest_share"], bass["lift"]) == (1.0, 0.0, None)
    great = rows[("Toys", "great")]
    assert (great["category_share"], great["rest_share"], great["lift"]) == (0.5, 0.5, 1.0)


def test_term_sets_with_long_stopword_lists(spark, small, monkeypatch):
    import termlens.operators.terms as T

    inline = sorted(map(tuple, T.term_sets(small, SMALL_STOPWORDS).collect()), key=str)
    monkeypatch.setattr(T, "MAX_INLINE_STOPWORDS", 1)
    stop_df = spark.createDataFrame([(w,) for w in SMALL_STOPWORDS], "term string")
    joined = sorted(map(tuple, T.term_sets(small, stop_df).collect()), key=str)
    assert joined == inline
    assert ("Toys", []) in [(c, list(t)) for c, t in joined]
