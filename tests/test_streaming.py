"""Streaming counters: restarts, replays, redelivered files and bad lines.

Landed files below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile


from termlens.operators.counts import count_table, word_count
from termlens.streaming.feed import (
    TEXT_LINES_SCHEMA,
    current_words,
    start_word_count_stream,
)

STOP = ["the", "and"]


def review(category, text):
    return json.dumps({"category": category, "reviewText": text, "overall": 4.0})


def deliver(spark, landing, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_word_count_stream_survives_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, store, ckpt = (os.path.join(root, p) for p in ("landing", "store", "ckpt"))
    lines = [(i, f"t{i % 3}", i, text) for i, text in enumerate(
        ["Hi, hi.", "", "123", "café au lait\r", "hose<br>nozzle", "The the THE"])]
    for chunk in (lines[:2], lines[2:4], lines[4:]):
        deliver(spark, landing, chunk, TEXT_LINES_SCHEMA)
        run(start_word_count_stream(spark, landing, store, ckpt, max_files_per_trigger=1))
    got = sorted(map(tuple, current_words(spark, store).collect()))
    expected = word_count(spark.createDataFrame(lines, TEXT_LINES_SCHEMA).select("line"))
    assert got == sorted(map(tuple, expected.collect()))
