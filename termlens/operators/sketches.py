"""Bounded-memory counts: frequent words, vocabulary size, term document frequency.

* ``frequent_words`` - a frequent-items sketch (Spark's ``approx_top_k``) names the
  candidates in one pass, and a second pass counts those alone.
* ``distinct_count`` - HyperLogLog sketches (Spark's ``hll_sketch_agg``), one per task,
  merged; no shuffle of the terms themselves.
* ``count_min_frequencies`` - a count-min sketch built as a Spark aggregate over
  (row, cell) pairs, so its size is fixed by the parameters, not by the vocabulary.
  Estimates never undercount; the overcount stays below eps*N with probability
  at least 1 - delta per term.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_words(words: DataFrame, support: float = 0.001, word_col: str = "word") -> DataFrame:
    """``word, occurrences`` of every word that makes up at least ``support`` of all rows.

    The sketch tracks ten words for each that can pass. Its counts are then off by less than
    a quarter of ``support``, so every frequent word is among the 1.4 / ``support`` highest.
    These candidates are counted exactly, which takes a second pass over ``words``.
    """
    candidates = F.call_function("approx_top_k", F.col(word_col), F.lit(math.ceil(1.4 / support)), F.lit(math.ceil(10 / support)))
    total, found = words.agg(F.count(F.lit(1)), candidates).first()
    counted = words.where(F.col(word_col).isin([candidate["item"] for candidate in found or []]))
    counts = counted.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("occurrences") >= support * total)


def distinct_count(values: DataFrame, col: str, lg_config_k: int = 16) -> DataFrame:
    """One row ``distinct_terms DOUBLE``: an HLL sketch estimate of distinct ``col``.

    Each task builds one sketch of 2^``lg_config_k`` buckets and the sketches are
    merged; the relative standard error is about 1.04 / sqrt(2^lg_config_k), 0.4% for
    the default, and small cardinalities are counted exactly.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_config_k))
    return values.agg(estimate.cast("double").alias("distinct_terms"))


def count_min_frequencies(doc_terms: DataFrame, n_docs: int, eps: float = 0.001,
                          delta: float = 0.001,
                          seed: int = 42) -> DataFrame:
    """``term, term_docs`` for every distinct term, estimated with a count-min sketch.

    ``doc_terms`` has one row per (document, term); ``n_docs`` is the document count N. A first pass measures the sketch mass M (the number of rows), and the
    sketch gets the width e*M/(eps*N) that its error bound needs. Depth is ceil(ln(1/delta)).
    """
    depth = max(1, math.ceil(math.log(1.0 / delta)))
    width = 1 << math.ceil(math.log2(max(1.0, math.e * doc_terms.count() / (eps * max(n_docs, 1)))))
    rows = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row")
    cell = F.pmod(F.xxhash64("term", "row", F.lit(seed)), F.lit(width)).alias("cell")
    sketch = doc_terms.select("term", rows).groupBy("row", cell).agg(F.count(F.lit(1)).alias("cnt"))
    probes = doc_terms.select("term").distinct().select("term", rows).select("term", "row", cell)
    return probes.join(sketch, ["row", "cell"]).groupBy("term").agg(F.min("cnt").cast("bigint").alias("term_docs"))
