"""Documents whose text speaks for another category than the one they are filed under.

A multinomial model is learned from all documents, misfiled ones included, and each text is
judged by what the documents with other texts say. So a wrong label, repeated on copies or
not, never speaks for itself.

Terms are counted in a fixed number of hash buckets. The model's size depends on the number of
categories alone, so it can go to every task however large the vocabulary grows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 17
SMOOTHING = 0.1


def category_scores(held: np.ndarray, documents: np.ndarray, occurrences: np.ndarray, buckets_used: int) -> np.ndarray:
    """How likely each category is for a text, as logarithms.

    ``held`` counts each category's documents with each of the text's buckets (one row a
    bucket), ``documents`` all its documents and ``occurrences`` their buckets.
    """
    return np.log(np.maximum(documents, 1)) + np.log(held + SMOOTHING).sum(axis=0) - len(held) * np.log(occurrences + SMOOTHING * buckets_used)


def misfiled(documents: DataFrame, odds: float = 20.0) -> DataFrame:
    """``text_key, category, suggested`` for the texts that fit another category better.

    ``documents`` holds ``text_key`` (equal for equal texts), ``category`` and ``terms``. The
    suggestion must be at least ``odds`` times as likely as the category given. Texts without
    terms, and documents without a category, are never listed.
    """
    spark = documents.sparkSession
    names = sorted(row["category"] for row in documents.where("category is not null").select("category").distinct().collect())
    codes = spark.createDataFrame(list(zip(names, range(len(names)))), "category string, code int")
    bucket = lambda term: F.pmod(F.xxhash64(term), F.lit(BUCKETS)).cast("int")
    hashed = documents.select("text_key", "category", F.array_distinct(F.transform("terms", bucket)).alias("buckets"))
    copies = hashed.groupBy("text_key", "category").agg(F.first("buckets").alias("buckets"), F.count("*").alias("docs"))
    copies = copies.join(codes, "category", "left").select("text_key", "code", "buckets", "docs")

    counted = copies.select("code", "docs", F.explode("buckets").alias("bucket")).groupBy("bucket", "code").agg(F.sum("docs").alias("docs")).toPandas()
    buckets_used, counted = counted["bucket"].nunique(), counted.dropna()
    counts = np.zeros((BUCKETS, len(names)), np.float32 if counted["docs"].max() < 1 << 24 else np.float64)
    counts[counted["bucket"], counted["code"].astype(int)] = counted["docs"]
    sizes = np.zeros(len(names))
    for row in copies.where("code is not null").groupBy("code").agg(F.sum("docs").alias("docs")).collect():
        sizes[row["code"]] = row["docs"]
    model = spark.sparkContext.broadcast((counts, sizes, counts.sum(axis=0, dtype=float)))

    @F.pandas_udf("array<int>")
    def better(buckets: pd.Series, own_codes: pd.Series, own_docs: pd.Series) -> pd.Series:
        counts, sizes, occurrences = model.value
        found = []
        for held, given, docs in zip(buckets, own_codes, own_docs, strict=True):
            own = np.zeros(len(sizes))
            own[given] = docs
            scores = category_scores(counts[held] - own, sizes - own, occurrences - own * len(held), buckets_used)
            # A category that only this text is filed under is never suggested.
            best = int(np.where(sizes > own, scores, -np.inf).argmax())
            ahead = (sizes[best] > own[best]) & (scores[best] - scores[given] >= math.log(odds))
            found.append(np.where(ahead & (given != best), best, -1))
        return pd.Series(found)

    texts = copies.where("code is not null").groupBy("text_key").agg(
        F.first("buckets").alias("buckets"), F.collect_list(F.struct("code", "docs")).alias("own"))
    judged = texts.where(F.size("buckets") > 0).select("text_key", "own", better("buckets", "own.code", "own.docs").alias("best"))
    judged = judged.select("text_key", F.inline(F.arrays_zip(F.col("own.code").alias("code"), F.col("best").alias("best")))).where("best >= 0")
    suggested = codes.select(F.col("category").alias("suggested"), F.col("code").alias("best"))
    return judged.join(codes, "code").join(suggested, "best").select("text_key", "category", "suggested")
