"""Terms that tell categories apart together, none repeating what another says.

Terms are chosen one by one. A term's score is the least that it says about the category,
alone or once any one of the chosen terms is known (mutual information, in nats). Scores
only ever fall, which saves most of the counting: the terms with the highest scores are
compared with each other, and are chosen from as long as their best score stays above that of
all other terms. Then the scores of all terms are brought up to date with the newly chosen
ones. Each of these steps is one scan of the stored term sets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIE = 1e-9
LEAST_INFORMATION = 1e-6
Store = Callable[[DataFrame, str], DataFrame]


def _part(counts: np.ndarray) -> np.ndarray:
    """``n ln n`` of each count; 0 for 0."""
    return counts * np.log(np.maximum(counts, 1))


def information_given(category_docs: np.ndarray, given: np.ndarray, term: np.ndarray, both: np.ndarray) -> np.ndarray:
    """What a term says about the category once another is known, for each of several others.

    All counts are of documents by category: all, those with each of the other terms (one
    row each), those with the term, and those with both.
    """
    cells = np.stack([both, given - both, term - both, category_docs - given - term + both])
    by_category = _part(cells).sum(axis=(0, 2)) - _part(given).sum(axis=1) - _part(category_docs - given).sum(axis=1)
    known = given.sum(axis=1)
    overall = _part(cells.sum(axis=2)).sum(axis=0) - _part(known) - _part(category_docs.sum() - known)
    return (by_category - overall) / category_docs.sum()


def _dense(cells: np.ndarray | None, docs: np.ndarray | None, size: int) -> np.ndarray:
    counts = np.zeros(size)
    if cells is not None:
        counts[cells] = docs
    return counts


def _listed(counted: DataFrame, cell: Column, names: tuple[str, str]) -> DataFrame:
    """For each ``term`` of ``counted``, its cells and the ``docs`` in each, as two arrays in one order."""
    pairs = counted.groupBy("term").agg(F.collect_list(F.struct(cell.cast("int").alias("cell"), "docs")).alias("pairs"))
    return pairs.select("term", F.col("pairs.cell").alias(names[0]), F.col("pairs.docs").alias(names[1]))


def _informed(terms: DataFrame, sets: DataFrame, given: list[str], category_docs: np.ndarray, among: bool) -> DataFrame:
    """``terms`` with ``information``: one value for each of ``given``, in their order.

    With ``among`` only the given terms themselves are returned.
    """
    size = len(category_docs)
    known = {row["term"]: _dense(row["cells"], row["docs"], size) for row in terms.where(F.col("term").isin(given)).collect()}
    known = np.stack([known[term] for term in given])
    present = F.filter("terms", lambda term: term.isin(given))
    rows = sets.select("code", present.alias("present"), (present if among else F.col("terms")).alias("terms")).where(F.size("present") > 0)
    pairs = rows.select("code", "present", F.explode("terms").alias("term")).select("code", "term", F.explode("present").alias("other"))
    counted = pairs.groupBy("term", "other", "code").agg(F.count("*").alias("docs"))
    numbers = sets.sparkSession.createDataFrame(list(zip(given, range(len(given)))), "other string, number int")
    together = _listed(counted.join(numbers, "other"), F.col("number") * size + F.col("code"), ("both_cells", "both_docs"))

    @F.pandas_udf("array<double>")
    def information(cells: pd.Series, docs: pd.Series, both_cells: pd.Series, both_docs: pd.Series) -> pd.Series:
        return pd.Series([
            information_given(category_docs, known, _dense(c, d, size), _dense(bc, bd, known.size).reshape(known.shape))
            for c, d, bc, bd in zip(cells, docs, both_cells, both_docs, strict=True)])

    wanted = terms.where(F.col("term").isin(given)) if among else terms
    return wanted.join(together, "term", "left").select(*terms.columns, information("cells", "docs", "both_cells", "both_docs").alias("information"))


def _choose(terms: list[str], scores: np.ndarray, information: np.ndarray, rest: float, wanted: int) -> list[tuple[str, float]]:
    """Terms in the order chosen, with their scores, as long as no term outside, at most ``rest``, could come first."""
    chosen, scores = [], scores.copy()
    while len(chosen) < wanted:
        best = scores.max()
        if best <= LEAST_INFORMATION or best - TIE <= rest:
            break
        at = min(np.flatnonzero(scores >= best - TIE), key=terms.__getitem__)
        chosen.append((terms[at], float(scores[at])))
        scores = np.minimum(scores, information[:, at])
        scores[at] = -np.inf
    return chosen


def complementary_terms(sets: DataFrame, store: Store, k: int = 75, compared: int = 256) -> list[tuple[str, float]]:
    """The ``k`` terms that together say most about the category, as chosen, with their scores.

    ``sets`` holds one row for each document: ``category`` and ``terms``, its distinct terms.
    Documents without a category are left out. Fewer terms are returned when no other says
    more than a millionth of a nat. Equal scores go to the first term in code-point order.
    ``compared`` terms are compared with each other at a time; it changes the work, not the
    result. ``store`` writes a table under a name and returns the stored one.
    """
    sets = sets.where("category is not null")
    categories = sorted(sets.groupBy("category").count().collect())
    if not categories:
        return []
    category_docs = np.array([row["count"] for row in categories], float)
    codes = sets.sparkSession.createDataFrame([(row["category"], code) for code, row in enumerate(categories)], "category string, code int")
    sets = store(sets.join(codes, "category").select("code", "terms"), "term_sets")
    counted = sets.select("code", F.explode("terms").alias("term")).groupBy("term", "code").agg(F.count("*").alias("docs"))
    counts = _listed(counted, F.col("code"), ("cells", "docs"))
    nothing = np.zeros((1, len(category_docs)))

    @F.pandas_udf("double")
    def alone(cells: pd.Series, docs: pd.Series) -> pd.Series:
        size = len(category_docs)
        return pd.Series([information_given(category_docs, nothing, _dense(c, d, size), nothing)[0] for c, d in zip(cells, docs, strict=True)], dtype="float64")

    left = store(counts.withColumn("score", alone("cells", "docs")).where(F.col("score") > LEAST_INFORMATION), "scores_0")
    chosen: list[tuple[str, float]] = []
    while len(chosen) < k:
        top = left.orderBy(F.desc("score"), "term").select("term", "score").limit(compared + 1).collect()
        if not top:
            break
        rest = top[compared]["score"] if len(top) > compared else -np.inf
        terms, scores = [row["term"] for row in top[:compared]], np.array([row["score"] for row in top[:compared]])
        rows = _informed(left, sets, terms, category_docs, among=True).select("term", "information").collect()
        information = {row["term"]: row["information"] for row in rows}
        new = _choose(terms, scores, np.array([information[term] for term in terms]), rest, k - len(chosen))
        if not new:
            # More terms tie for the first place than were compared.
            first = left.where(F.col("score") >= scores[0] - TIE).orderBy("term").select("term", "score").first()
            new = [(first["term"], first["score"])]
        chosen += new
        if len(chosen) < k:
            names = [term for term, _ in new]
            updated = _informed(left, sets, names, category_docs, among=False)
            updated = updated.withColumn("score", F.least("score", F.array_min("information"))).drop("information")
            left = store(updated.where((F.col("score") > LEAST_INFORMATION) & ~F.col("term").isin(names)), f"scores_{len(chosen)}")
    return chosen
