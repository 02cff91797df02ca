"""Feed cleaning checked against a plain Python reading of every landed line."""

from __future__ import annotations

import json
import math
import os

import pandas as pd
import pytest

from termlens.operators.counts import count_table
from termlens.operators.feed import classify_lines, strict_reviews
from termlens.plans import feed


def python_classify(line):
    body = line.strip()
    if body == "":
        return "blank", None
    try:
        obj = json.loads(body)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    if not isinstance(obj.get("reviewText"), str):
        return "no_text", obj
    return None, obj


def typed(obj, field, kind):
    v = obj.get(field)
    if kind == "string":
        return v if isinstance(v, str) else None
    if kind == "double":
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    if kind == "bigint":
        return v if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 else None
    raise ValueError(kind)


FIELDS = [("reviewerID", "string"), ("asin", "string"), ("overall", "double"),
          ("unixReviewTime", "bigint"), ("category", "string"), ("reviewText", "string")]


def expected_load(lines: pd.DataFrame):
    quarantine, kept = [], {}
    for r in lines.sort_values(["landed_at", "line_id"]).itertuples(index=False):
        reason, obj = python_classify(r.line)
        if reason == "blank":
            continue
        if reason:
            quarantine.append((r.line_id, reason))
            continue
        key = (r.file_name, r.line_no)
        if key not in kept:
            kept[key] = (r.line_id, r.file_name, r.line_no) + tuple(typed(obj, f, k) for f, k in FIELDS)
    return sorted(quarantine), sorted(kept.values())


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    return path


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-15) or (math.isnan(a) and math.isnan(b))
    return a == b


def test_load_and_quarantine(spark, tables_dir):
    lines = pd.read_parquet(os.path.join(tables_dir, "review_lines.parquet"))
    want_quarantine, want_kept = expected_load(lines)
    got_q = sorted((r["line_id"], r["reason"]) for r in feed.review_feed_quarantine(spark, tables_dir).collect())
    assert got_q == want_quarantine
    cols = ["line_id", "file_name", "line_no"] + [f for f, _ in FIELDS]
    got = sorted(tuple(r[c] for c in cols) for r in feed.review_feed_load(spark, tables_dir).collect())
    assert len(got) == len(want_kept)
    for g, w in zip(got, want_kept):
        assert all(same(x, y) for x, y in zip(g, w)), (g, w)


def test_strict_read_fails_on_invalid_lines(spark, tables_dir):
    lines = spark.read.parquet(os.path.join(tables_dir, "review_lines.parquet"))
    reasons = [python_classify(row["line"])[0] for row in lines.collect()]
    assert set(reasons) - {None, "blank"}
    with pytest.raises(Exception, match="invalid review line"):
        strict_reviews(lines).collect()
    # With the bad lines set aside, every other one is read.
    assert feed.review_feed_strict_read(spark, tables_dir).count() == reasons.count(None)


def test_the_last_value_of_a_repeated_key_counts(spark):
    # Made up for the test.
    bodies = ['{"reviewText":"a","reviewText":"b","category":"x","category":7}', '{"reviewText":"a","reviewText":null}',
              '{"overall":1,"overall":2.5,"reviewText":"c"}', '{"a":1,"a":2}{"reviewText":"d"}', "{'a':1,'a':2,'reviewText':'e'}"]
    lines = spark.createDataFrame([(body,) for body in bodies], "line string")
    reasons = {row["line"]: row["reason"] for row in classify_lines(lines).collect()}
    assert [reasons[body] for body in bodies] == [None, "no_text", None, "malformed", "malformed"]
    found = strict_reviews(lines.where("line like '%\"b\"%' or line like '%2.5%'"), ["category", "overall", "reviewText"])
    assert sorted(map(tuple, found.collect()), key=str) == [(None, 2.5, "c"), (None, None, "b")]


def test_upsert_equals_counting_the_union(spark, tables_dir):
    work = spark.sparkContext.getCheckpointDir() + "/upsert-test-" + os.path.basename(tables_dir)
    merged = feed.count_table_upsert(spark, tables_dir, work_dir=work)
    again = feed.count_table_upsert(spark, tables_dir, work_dir=work)
    reviews = spark.read.parquet(os.path.join(tables_dir, "reviews.parquet")).selectExpr(
        "category", "reviewText AS text")
    loaded = feed.review_feed_load(spark, tables_dir).selectExpr("category", "reviewText AS text")
    stop = feed.stopwords_table(spark, tables_dir)
    union = count_table(reviews.unionByName(loaded), stop)
    rows = sorted(map(tuple, merged.collect()), key=str)
    assert rows == sorted(map(tuple, union.collect()), key=str)
    assert sorted(map(tuple, again.collect()), key=str) == rows


def test_strict_read_of_valid_files(spark, tables_dir):
    import tempfile

    from termlens.sources.reviews import read_reviews

    lines = pd.read_parquet(os.path.join(tables_dir, "review_lines.parquet"))
    valid = [ln for ln in lines.sort_values("line_id")["line"] if python_classify(ln)[0] in (None, "blank")]
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "reviews.jsonl")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(valid) + "\n")
    expected = []
    for ln in valid:
        reason, obj = python_classify(ln)
        if reason is None:
            expected.append((typed(obj, "category", "string"), obj["reviewText"]))
    got = [(r["category"], r["text"]) for r in read_reviews(spark, path).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_text_after_the_object_is_malformed(spark):
    # Made up for the test.
    bodies = ['{"reviewText":"x"} ] junk }', '{"reviewText":"x"}] , {"a":1}', '{"reviewText":"x"} {}', '{"reviewText":"x"}, "b":{}']
    lines = spark.createDataFrame([(b,) for b in [*bodies, '{"reviewText":"x]}"}']], "line string")
    reasons = {r["line"]: r["reason"] for r in classify_lines(lines).collect()}
    assert [reasons.pop(b) for b in bodies] == ["malformed"] * 4 and list(reasons.values()) == [None]
