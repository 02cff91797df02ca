"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (signs flipped at random, then a fast Hadamard transform, three
times over) turns a unit vector, and the signed axis nearest to the result is its bucket.
Each query also probes its next nearest axes, in several tables with rotations of their
own. What it finds there is ranked by exact distance on the original vectors.

The rows and the queries are dealt into blocks of bounded size, and each pair of a row
block and a query block is one group. A group holds its own index of its rows, so many
copies of one vector are spread over all row blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def rotated(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """``vectors`` (their number of columns a power of two) after one pseudo-random rotation."""
    n, size = vectors.shape
    for _ in range(3):
        vectors = vectors * rng.choice(np.array([-1, 1], np.float32), size)
        step = 1
        while step < size:
            pairs = vectors.reshape(n, -1, 2, step)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
            step *= 2
        vectors /= np.sqrt(np.float32(size))
    return vectors


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors in single precision, filled up with zeros to a power of two."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    scaled /= np.linalg.norm(scaled, axis=1, keepdims=True)
    size = 1 << (vectors.shape[1] - 1).bit_length()
    return np.pad(scaled, ((0, 0), (0, size - vectors.shape[1]))).astype(np.float32)


def block_neighbours(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                     k: int, tables: int, probes: int, seed: int) -> pd.DataFrame:
    """``query_id, vec_id, score``: the ``k`` nearest rows found for each query, in one block.

    A query that finds fewer than ``k`` rows in its buckets is compared with all rows.
    """
    rng, found = np.random.default_rng(seed), np.zeros((len(queries), len(vectors)), bool)
    both = _unit(np.concatenate([vectors, queries]))
    for _ in range(tables):
        turned = rotated(both, rng)
        signed = np.concatenate([turned, -turned], axis=1)
        buckets = signed[: len(vectors)].argmax(axis=1)
        order = np.argsort(buckets, kind="stable")
        ends = np.searchsorted(buckets[order], np.arange(signed.shape[1] + 1))
        asked = np.argsort(-signed[len(vectors) :], axis=1)[:, :probes]
        for query, axes in enumerate(asked):
            for axis in axes:
                found[query, order[ends[axis] : ends[axis + 1]]] = True
    rows = []
    for query_id, query, near in zip(query_ids, queries, found, strict=True):
        near &= ids != query_id
        at = np.flatnonzero(near if near.sum() >= k else ids != query_id)
        distance = np.sqrt(((vectors[at] - query) ** 2).sum(axis=1))
        if len(at) > k:
            kept = distance <= np.partition(distance, k - 1)[k - 1]
            at, distance = at[kept], distance[kept]
        best = np.lexsort((ids[at], distance))[:k]
        rows.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at[best]], "score": distance[best]}))
    return pd.concat(rows) if rows else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, tables: int = 12, probes: int = 8,
                       block_rows: int = 8192, block_queries: int = 2048, seed: int = 42) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the rows of ``vectors`` (``vec_id, embedding``) where ``is_query`` holds.

    The neighbours are other rows by smallest Euclidean distance (``score``), ties to the
    smaller ``vec_id``; a query gets fewer than ``k`` only if there are no more rows. Rows
    without an id and vectors that are null, empty, zero or hold a null or non-finite
    component take no part. A row repeated with the same vector counts once. Vectors are
    only compared with others of their length.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("query")
    ).distinct().withColumn("size", F.size("embedding"))
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("query")).first()
    row_blocks, query_blocks = 1 + n_rows // block_rows, 1 + n_queries // block_queries
    deal = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows_dealt = rows.select("size", deal(row_blocks).alias("rows"), every(query_blocks).alias("queries"), "vec_id", "embedding")
    queries_dealt = rows.where("query").select("size", every(row_blocks).alias("rows"), deal(query_blocks).alias("queries"), "vec_id", "embedding")

    def search(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if block.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        stacked = (np.stack(frame["embedding"].to_numpy()).astype(np.float64) for frame in (block, queries))
        rows, asked = stacked
        return block_neighbours(block["vec_id"].to_numpy(), rows, queries["vec_id"].to_numpy(), asked, k, tables, probes, seed)

    keys = ["size", "rows", "queries"]
    found = rows_dealt.groupBy(keys).cogroup(queries_dealt.groupBy(keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    found = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def corpus_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
