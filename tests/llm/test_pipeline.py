"""The pipeline keeps clean documents once and packs whole sequences."""

import os

import pytest

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_stages(spark, data_root):
    from corpus_pipeline import STAGES

    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] > 0.7 * sizes[0]
    packed = STAGES[-1][1](spark, docs, folder).collect()
    used = {}
    for row in packed:
        used[row.sequence_id] = used.get(row.sequence_id, 0) + row.length
    assert max(used.values()) <= 2048 and sum(used.values()) > 0.99 * 2048 * (len(used) - 1)


def test_odd_documents(spark, data_root):
    """Null texts, repeated rows, an empty table and a further column pass through every stage."""
    from corpus_pipeline import STAGES, run

    folder = f"{data_root}/odd"
    assert run(spark, folder).columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.unionByName(docs.limit(20)).selectExpr("*", "1 AS score", "'x' AS row", "2 AS taken")
    given = {tuple(row) for row in docs.collect()}
    for _, stage in STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder).count() == 0
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and {tuple(row) for row in kept.collect()} <= given
