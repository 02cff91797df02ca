"""Joins of counts with totals, contingency tables and chi-squared scores.

Plan shape of ``pair_statistics``:

    documents -> distinct terms -> partial count -> shuffle(category, term) -> A
      --shuffle(term)--> window sum of A = Nt --join(category)--> Nc, N --> score
    documents.category -> count per category (Nc) -> window sum (N)

Nc and N come from the category column alone, never from the exploded terms, so
documents without terms still count and the text is tokenized once.

The term window holds at most one row per category for each term, so a hot term costs
no more than the number of categories. The per-category totals table has one row per
category; the planner broadcasts it when its measured size is under the broadcast
threshold (adaptive execution measures it at run time) and joins by shuffle otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from termlens.functions.stats import chi_squared_expr, contingency_exprs, positive_association
from termlens.operators.counts import KIND_PAIR, KIND_TERM, category_totals
from termlens.operators.terms import Stopwords, document_terms


def join_term_totals(pairs: DataFrame, term_totals: DataFrame | None = None,
                     by: Sequence[str] = ()) -> DataFrame:
    """Attach ``term_docs`` (Nt) to ``category, term, pair_docs`` rows.

    With ``term_totals`` (``term, term_docs``) it is an inner join on the term, so a
    pair whose term has no total is dropped. Without, Nt is the sum of A over all
    categories of the term (NULL category included), computed with a window. ``by``
    columns partition the corpus: every total is taken within each ``by`` group.
    """
    by = list(by)
    if term_totals is not None:
        return pairs.join(term_totals.select(*by, "term", "term_docs"), [*by, "term"])
    return pairs.withColumn("term_docs", F.sum("pair_docs").over(Window.partitionBy(*by, "term")))


def join_category_totals(pairs: DataFrame, totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Attach ``category_docs`` and ``n_docs`` by category; unknown categories are dropped.

    ``totals`` has one row per category (``category, category_docs, n_docs``). The NULL
    category never matches, so it is never scored, although it counts in N and Nt.
    """
    by = list(by)
    return pairs.join(totals.select(*by, "category", "category_docs", "n_docs"), [*by, "category"])


def category_totals_of(docs: DataFrame, category_col: str = "category", by: Sequence[str] = ()) -> DataFrame:
    """``category, category_docs, n_docs`` per non-NULL category of a document table.

    N is a window sum over the per-category rows, a table bounded by the number of
    categories (plus the NULL category, which counts in N and is then dropped).
    """
    by = list(by)
    nc = (docs.groupBy(*by, F.col(category_col).alias("category"))
          .agg(F.count(F.lit(1)).alias("category_docs")))
    with_n = nc.withColumn("n_docs", F.sum("category_docs").over(Window.partitionBy(*by)))
    return with_n.where(F.col("category").isNotNull())


def pair_statistics(docs: DataFrame, stopwords: Stopwords = None, text_col: str = "text",
                    category_col: str = "category", min_length: int = 2,
                    by: Sequence[str] = ()) -> DataFrame:
    """``*by, category, term, pair_docs, term_docs, category_docs, n_docs`` of every pair.

    Only rows with a non-NULL category remain (every such pair has A >= 1); the NULL
    category still counts in N and in Nt. With ``by`` columns every count is taken within
    each group of them (for example per review year), as if each group were a corpus.
    """
    by = list(by)
    terms = document_terms(docs, stopwords, text_col, keep=[*by, category_col], min_length=min_length)
    pairs = (terms.groupBy(*by, F.col(category_col).alias("category"), "term")
             .agg(F.count(F.lit(1)).alias("pair_docs")))
    with_nt = join_term_totals(pairs, by=by).where(F.col("category").isNotNull())
    return join_category_totals(with_nt, category_totals_of(docs, category_col, by), by)


def pair_statistics_from_counts(counts: DataFrame) -> DataFrame:
    """The same statistics from a tagged count table (``kind, category, term, docs``).

    A pair is kept only when its category has a ``_cat_`` total and its term a ``_w_``
    total; ``_n_`` supplies N.
    """
    pairs = counts.where((F.col("kind") == KIND_PAIR) & F.col("category").isNotNull()).select(
        "category", "term", F.col("docs").alias("pair_docs"))
    term_totals = counts.where(F.col("kind") == KIND_TERM).select(
        "term", F.col("docs").alias("term_docs"))
    return join_category_totals(join_term_totals(pairs, term_totals), category_totals(counts))


def contingency_table(stats: DataFrame) -> DataFrame:
    """``category, term, a, b, c, d`` for every pair (zero-denominator pairs included)."""
    return stats.select("category", "term", *contingency_exprs())


def chi_squared(stats: DataFrame, positive_only: bool = False, extra: list[Column] = (),
                by: Sequence[str] = ()) -> DataFrame:
    """``*by, category, term, chi2`` for every pair with a non-zero denominator.

    With ``positive_only`` only pairs where the term is more frequent in the category
    than expected (A*N > Nt*Nc) are scored. ``extra`` columns are computed alongside.
    """
    if positive_only:
        stats = stats.where(positive_association())
    # The denominator is zero where every document has the term or is in the category.
    stats = stats.where((F.col("term_docs") != F.col("n_docs")) & (F.col("category_docs") != F.col("n_docs")))
    return stats.select(*by, "category", "term", chi_squared_expr().alias("chi2"), *extra)


@F.pandas_udf(DoubleType())
def _rounded_once(a: pd.Series, nt: pd.Series, nc: pd.Series, n: pd.Series) -> pd.Series:
    counts = zip(*(column.tolist() for column in (a, nt, nc, n)), strict=True)
    return pd.Series([n * (a * n - nt * nc) ** 2 / (nt * (n - nt) * nc * (n - nc)) for a, nt, nc, n in counts], dtype="float64")


def exact_chi_squared(stats: DataFrame) -> DataFrame:
    """``category, term, chi2`` like ``chi_squared``, each score the exact fraction rounded once.

    ``chi_squared`` rounds at several steps, so its last digit can differ. Dividing integers
    of any size takes Python; it runs on the counted pairs, not on the documents.
    """
    stats = stats.where((F.col("term_docs") != F.col("n_docs")) & (F.col("category_docs") != F.col("n_docs")))
    return stats.select("category", "term", _rounded_once("pair_docs", "term_docs", "category_docs", "n_docs").alias("chi2"))


def term_shares(stats: DataFrame) -> DataFrame:
    """Per pair: the share of the category's documents holding the term, the share of
    the other documents holding it, and their ratio (``lift``; NULL when no other
    document holds the term). Explains a score: a lift above 1 is over-representation,
    below 1 the under-representation that chi-squared also rewards.
    """
    return stats.select("category", "term", *share_exprs())


def share_exprs() -> list[Column]:
    """``category_share``, ``rest_share`` and ``lift`` columns over pair statistics."""
    inside = F.col("pair_docs") / F.col("category_docs")
    outside = F.try_divide(F.col("term_docs") - F.col("pair_docs"), F.col("n_docs") - F.col("category_docs"))
    return [inside.alias("category_share"), outside.alias("rest_share"),
            F.try_divide(inside, F.when(outside > 0, outside)).alias("lift")]
