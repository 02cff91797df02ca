"""Labelling reviews with a category learned from the review corpus, and checking their labels.

The selected terms of all categories are the features: a review is described by which of
them its text holds. A multinomial model learned from the corpus is stored and read back,
so later feeds can be labelled without learning again (``label_reviews``).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.functions.text import normalize_terms
from termlens.operators.misfiled import misfiled
from termlens.operators.terms import term_sets
from termlens.plans.common import spread
from termlens.plans.feed import clean_reviews, feed_lines
from termlens.plans.reviews import corpus, review_merged_dictionary, reviews_table, stopwords_table
from termlens.sources.storage import new_run_dir, stage_table

SALTS = 16


def learn_labels(docs: DataFrame, dictionary: list[str], model_path: str) -> None:
    """Learn to tell ``category`` from ``text`` and store the model at the new ``model_path``.

    Documents without a category are left out; at least one must have one. ``dictionary``
    holds up to k terms for each category, so it is small.
    """
    labelled = docs.where(F.col("category").isNotNull()).select("category", normalize_terms("text").alias("terms"))
    categories = StringIndexer(inputCol="category", outputCol="label").fit(labelled)
    features = CountVectorizerModel.from_vocabulary(dictionary, inputCol="terms", outputCol="features")
    features.setBinary(True)
    learner = NaiveBayes(smoothing=0.1)
    names = IndexToString(inputCol="prediction", outputCol="predicted", labels=categories.labels)
    known = features.transform(categories.transform(labelled))
    PipelineModel([features, learner.fit(known), names]).write().save(model_path)


def label_reviews(reviews: DataFrame, model_path: str, text_col: str = "reviewText") -> DataFrame:
    """``reviews`` with ``predicted``, the likeliest category by the stored model.

    A text without any term of the dictionary gets the most frequent category.
    """
    described = reviews.withColumn("terms", normalize_terms(text_col))
    return PipelineModel.load(model_path).transform(described).select(*reviews.columns, "predicted")


def landed_review_labels(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every clean review of the feed with the category that its text speaks for."""
    model = f"{new_run_dir(spark, 'landed_review_labels', work_dir)}/model"
    dictionary = sorted(row["term"] for row in review_merged_dictionary(spark, tables_dir).collect())
    learn_labels(corpus(spark, tables_dir), dictionary, model)
    landed = clean_reviews(feed_lines(spark, tables_dir)).select("line_id", "category", "reviewText")
    return label_reviews(landed, model).select("line_id", "category", "predicted")


def misfiled_reviews(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Reviews filed under a category that their text doesn't fit, each with a better one."""
    run = new_run_dir(spark, "misfiled_reviews", work_dir)
    shown = ["reviewerID", "asin", "unixReviewTime", "category"]
    keyed = reviews_table(spark, tables_dir).select(*shown, "reviewText", F.sha2("reviewText", 256).alias("text_key"))
    sets = term_sets(spread(keyed), stopwords_table(spark, tables_dir), "reviewText", keep=["text_key", "category"])
    found = stage_table(misfiled(stage_table(sets, f"{run}/term_sets")), f"{run}/misfiled")
    # One text may be that of a large share of all reviews, so its rows are dealt to several tasks.
    found = found.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = keyed.select(*shown, "text_key", F.pmod(F.hash(*shown[:3]), F.lit(SALTS)).alias("salt"))
    return salted.join(found, ["text_key", "category", "salt"]).select(*shown, "suggested")
