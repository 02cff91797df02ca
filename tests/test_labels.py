"""Landed reviews get the category that their text speaks for."""

from __future__ import annotations

import os
import tempfile

from termlens.plans import feed, labels


def test_most_landed_reviews_get_their_own_category(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    known = {r["category"] for r in spark.read.parquet(f"{tables_dir}/reviews.parquet").select("category").distinct().collect()}
    got = labels.landed_review_labels(spark, tables_dir).collect()
    assert len(got) == feed.review_feed_load(spark, tables_dir).count()
    assert {r["predicted"] for r in got} <= known - {None}
    compared = [r["category"] == r["predicted"] for r in got if r["category"] in known - {None}]
    assert sum(compared) >= 0.9 * len(compared)


def test_stored_model_labels_any_text(spark):
    # Made-up reviews of two categories.
    docs = spark.createDataFrame(
        [("Garden", "a rose and a spade")] * 3 + [("Music", "guitar strings")] * 2 + [(None, "rose guitar")], "category string, text string")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "model")
    labels.learn_labels(docs, ["guitar", "rose", "spade", "strings"], path)
    texts = spark.createDataFrame([(1, "ROSE!"), (2, "my Guitar"), (3, ""), (4, None), (5, "unheard of")], "id int, reviewText string")
    got = {r["id"]: r["predicted"] for r in labels.label_reviews(texts, path).collect()}
    assert got == {1: "Garden", 2: "Music", 3: "Garden", 4: "Garden", 5: "Garden"}
