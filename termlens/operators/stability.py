"""How firm a ranking of terms is: ranks over redraws of the corpus.

A redraw takes as many documents as there are, at random with replacement. The documents are
dealt at random into ``BLOCKS`` blocks and counted by block once. Drawing blocks instead of
documents then gives the counts of every redraw from these alone, however large the corpus
is, and terms that occur together still rise and fall together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = 4096
#: Candidates of a category are first thinned out in this many groups.
GROUPS = 32
CANDIDATE = "category string, term string, scores binary"


def in_blocks(docs: DataFrame, seed: int = 42) -> DataFrame:
    """``docs`` with a random ``block``; equal rows go to different ones."""
    return docs.withColumn("block", F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(BLOCKS)).cast("int"))


def _best(candidates: pd.DataFrame, k: int) -> tuple[pd.DataFrame, np.ndarray]:
    """The candidates of one category that reach the first ``k`` in some redraw, and their ranks in each (k + 1 beyond)."""
    candidates = candidates.sort_values("term", ignore_index=True)
    scores = np.frombuffer(b"".join(candidates["scores"]), np.float64).reshape(len(candidates), -1)
    ranks = np.full(scores.shape, k + 1, np.int32)
    # Equal scores keep the order of their terms.
    first = np.argsort(-scores, axis=0, kind="stable")[:k]
    np.put_along_axis(ranks, first, np.arange(1, len(first) + 1, dtype=np.int32)[:, None], axis=0)
    ranks[scores < 0] = k + 1
    reached = (ranks <= k).any(axis=1)
    return candidates[reached], ranks[reached]


def redrawn_ranks(counts: DataFrame, k: int, redraws: int = 400, seed: int = 42) -> DataFrame:
    """``category, term, kept_share, rank_low, rank_high`` of every term among the first ``k`` of its category in some redraw.

    ``counts`` has ``category, term, block, docs``, with a NULL term for all documents of a
    category. ``kept_share`` is the share of redraws that rank the term among the first
    ``k``. In a tenth of them it ranks at ``rank_low`` or before, in nine tenths at
    ``rank_high`` or before; elsewhere it counts as ranked k + 1. Redraws that lack a
    category or a term don't rank it.
    """
    draw = np.random.default_rng(seed).multinomial(BLOCKS, np.full(BLOCKS, 1 / BLOCKS), redraws).T.astype(np.float64)
    # One row for each category and block at most.
    sizes = counts.where("term is null").select("category", "block", "docs").toPandas()
    category_docs = {c: rows["docs"].to_numpy() @ draw[rows["block"]] for c, rows in sizes.groupby("category")}
    n = sizes["docs"].to_numpy() @ draw[sizes["block"]] if len(sizes) else np.zeros(redraws)
    shared = counts.sparkSession.sparkContext.broadcast((draw, category_docs, n))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        draw, category_docs, n = shared.value
        for batch in batches:
            for start in range(0, len(batch), 500):
                found = []
                for term, pairs in zip(batch["term"][start : start + 500], batch["pairs"][start : start + 500], strict=True):
                    redrawn = [(pair["category"], np.asarray(pair["docs"]) @ draw[pair["blocks"]]) for pair in pairs]
                    nt = np.sum([a for _, a in redrawn], axis=0)
                    for category, a in redrawn:
                        if category is not None:
                            found.append((category, term, a, nt, category_docs[category]))
                if not found:
                    continue
                categories, terms, a, nt, nc = zip(*found, strict=True)
                a, nt, nc = np.array(a), np.array(nt), np.array(nc)
                below = nt * (n - nt) * nc * (n - nc)
                scores = np.where((a > 0) & (below > 0), n * (a * n - nt * nc) ** 2 / np.where(below > 0, below, 1), -1.0)
                rows = pd.DataFrame({"category": categories, "term": terms, "scores": [row.tobytes() for row in scores]})
                yield pd.concat([_best(group, k)[0] for _, group in rows.groupby("category")])

    def thinned(candidates: pd.DataFrame) -> pd.DataFrame:
        return _best(candidates, k)[0][["category", "term", "scores"]]

    def summed_up(candidates: pd.DataFrame) -> pd.DataFrame:
        candidates, ranks = _best(candidates, k)
        low, high = (np.quantile(ranks, q, axis=1, method="inverted_cdf") if len(ranks) else [] for q in (0.1, 0.9))
        return candidates[["category", "term"]].assign(kept_share=(ranks <= k).mean(axis=1), rank_low=low, rank_high=high)

    pairs = counts.where("term is not null").groupBy("term", "category").agg(
        F.collect_list("block").alias("blocks"), F.collect_list("docs").alias("docs"))
    terms = pairs.groupBy("term").agg(F.collect_list(F.struct("category", "blocks", "docs")).alias("pairs"))
    candidates = terms.mapInPandas(scored, CANDIDATE)
    group = F.pmod(F.xxhash64("term"), F.lit(GROUPS))
    candidates = candidates.groupBy("category", group).applyInPandas(lambda rows: thinned(rows), CANDIDATE)
    return candidates.groupBy("category").applyInPandas(
        summed_up, "category string, term string, kept_share double, rank_low int, rank_high int")
