"""Neighbours against exact search over all pairs."""

import numpy as np
from pyspark.sql import functions as F

from termlens.llm.neighbours import corpus_neighbours, nearest_neighbours, rotated


def exact(ids, vectors, query, k=10):
    distance = np.sqrt(((vectors - vectors[ids.index(query)]) ** 2).sum(axis=1))
    return [ids[i] for i in sorted(range(len(ids)), key=lambda i: (distance[i], ids[i])) if ids[i] != query][:k]


def test_rotation_keeps_lengths_and_angles():
    vectors = np.random.default_rng(1).normal(size=(9, 32)).astype(np.float32)
    turned = rotated(vectors, np.random.default_rng(2))
    assert np.allclose(turned @ turned.T, vectors @ vectors.T, atol=1e-4) and not np.allclose(turned, vectors)


def test_recall_on_the_corpus(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").where("embedding is not null").collect()
    ids, vectors = [r.vec_id for r in rows], np.array([r.embedding for r in rows], float)
    found = {}
    for r in corpus_neighbours(spark, f"{data_root}/sf0.1").orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    queries = [i for i in ids if i % 100 == 0]
    assert set(found) == set(queries) and all(len(f) == 10 for f in found.values())
    assert np.mean([len(set(found[q]) & set(exact(ids, vectors, q))) / 10 for q in queries]) >= 0.95


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    same = [(i, [1.0, 2.0, 2.0]) for i in range(1, 40)]
    odd = [(50, None), (51, []), (52, [0.0, 0.0, 0.0]), (53, [nan, 1.0, 1.0]), (54, [inf, 1.0, 1.0]), (55, [None, 1.0, 1.0]),
           (None, [1.0, 1.0, 1.0]), (0, [1.0, 2.0, 2.0]), (0, [1.0, 2.0, 2.0]), (60, [4.0, 2.0, 2.0]), (100, [1.0, 1.0])]
    table = spark.createDataFrame([(*r, 5) for r in same + odd], "vec_id long, embedding array<double>, rank int")
    found = nearest_neighbours(table, F.col("vec_id") % 100 == 0, k=3, block_rows=10).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 0.0), (0, 2, 2, 0.0), (0, 3, 3, 0.0)]
    all_of_them = nearest_neighbours(table, F.col("vec_id") == 60, k=99, block_rows=10).collect()
    assert {(r.vec_id, r.score) for r in all_of_them} == {(i, 3.0) for i in range(40)}
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
