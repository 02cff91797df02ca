"""Misspelled terms, quotations and held-out accuracy."""

from hypothesis import given, settings
from hypothesis import strategies as st

from termlens.llm.toxicity import LexiconAutomaton, ToxicityModel, civil_documents, corpus_toxicity, learn_toxicity, match_features

TERMS = ["abcab", "bcaac", "cab", "aabb*"]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@settings(max_examples=3000, deadline=None)
@given(st.text("abc", max_size=8))
def test_automaton_finds_terms_within_one_edit(word):
    found = [0 for t in TERMS if word == t or t.endswith("*") and word.startswith(t[:-1])]
    found += [1 for t in TERMS if len(t) >= 5 and not t.endswith("*") and distance(word, t) == 1]
    assert LexiconAutomaton(TERMS).edits_to_a_term(word) == min(found, default=None)


def test_quotation_is_not_abuse():
    edits = LexiconAutomaton(["idiot"]).edits_to_a_term
    # Made up for the test.
    abuse, report = match_features("You idiot, you idiott!", edits), match_features('They wrote "idiot" on the wall.', edits)
    assert abuse[0] == 1 and abuse[2] > 0 and report[:4] == [0, 0, 0, 0] and report[4] > 0
    model = ToxicityModel(("idiot",), (3.0, 3.0, 1.0, 1.0, 0.0), -3.0)
    assert [s > 0.5 for s in model.scores(["What an idiot", 'The word "idiot" is old.', "", "plain " * 50_000])] == [True, False, False, False]


def test_held_out_accuracy(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = corpus_toxicity(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id").collect()
    caught = sum(r.predicted for r in rows if r.toxic == 1) / sum(r.toxic == 1 for r in rows)
    wrong = sum(r.predicted for r in rows if r.toxic == 0) / sum(r.toxic == 0 for r in rows)
    assert caught > 0.85 and wrong < 0.01


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (1, "", 1), (None, "fine", 0)], "doc_id long, text string, toxic int")
    assert learn_toxicity(docs.limit(0)).scores(["", "x"]).tolist() == learn_toxicity(docs.where("doc_id is null")).scores(["a", "b"]).tolist()
    labels = spark.createDataFrame([(1, 0), (1, 0), (2, None)], "doc_id long, toxic int")
    kept = civil_documents(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 3
