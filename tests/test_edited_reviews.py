"""Edited reviews: only the newest version counts, over restarts, late files and repeated batches.

The landed reviews are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import random
import uuid
from termlens.sources.storage import work_root
from termlens.streaming.edits import VERSIONS_SCHEMA, replaced_versions, start_edited_review_stream, start_landed_once_stream
from termlens.streaming.feed import REVIEW_LINES_SCHEMA

START = dt.datetime(2014, 3, 1)
STOP = ["the"]


def made_up_lines():
    draw, lines = random.Random(6), []
    for i in range(240):
        fields = {"reviewerID": draw.choice([None, *"abcdef"]), "asin": draw.choice([None, *"pqrst"]), "unixReviewTime": draw.choice([None, 1, 2, 3]),
                  "category": draw.choice([None, "Audio", "Garden"]), "reviewText": "the " + " ".join(draw.choices(["bass", "hose", "soil", "great", "bad"], k=2))}
        line = draw.choice([json.dumps(fields)] * 9 + ["{oops", " \t", '{"category": "Audio"}'])
        lines.append((i, f"file-{i // 6}", i % 6, START + dt.timedelta(days=i // 12), line))
    # Two files are delivered again, one of them on the day it landed.
    again = [(1000 + i, f, n, at + dt.timedelta(days=days), line) for files, days in (("file-3", 9), ("file-20", 0))
             for i, f, n, at, line in lines if f == files]
    return lines + again


def counting_versions(lines):
    """``category, text`` of the newest versions, one line at a time."""
    first, newest = {}, {}
    for line_id, file, number, at, line in sorted(lines, key=lambda row: (row[3], row[0])):
        try:
            if isinstance(json.loads(line).get("reviewText"), str):
                first.setdefault((file, number), (line_id, at, json.loads(line)))
        except ValueError:
            pass
    for line_id, at, review in first.values():
        key = (review["reviewerID"], review["asin"])
        version = (review["unixReviewTime"] or 0, at, line_id)
        kept = newest.get(key if None not in key else line_id)
        if kept is None or version > kept[0]:
            newest[key if None not in key else line_id] = (version, review["category"], review["reviewText"])
    return [(category, text) for _, category, text in newest.values()]


def test_versions_are_compared_as_tables(spark):
    version = lambda time, line, *terms: (time, 0, line, "Audio", list(terms))
    rows = [("edited", version(1, 1, "bass"), 0), ("late", version(5, 2, "hose"), 0), ("kept", version(1, 3, "soil"), 0),
            ("edited", version(2, 4, "great"), 1), ("late", version(4, 5, "bad"), 1), ("first", version(1, 6, "bad"), 1),
            ("edited", version(3, 7, "later"), 2)]
    # Batch 1 was written again after a failure.
    versions = spark.createDataFrame(rows + rows[3:6], VERSIONS_SCHEMA)
    changes = sorted((row["terms"], row["docs"]) for row in replaced_versions(versions, 1).collect())
    assert changes == [(["bad"], 1), (["bass"], -1), (["great"], 1)]


def test_feed_keeps_no_state_of_single_reviews(spark):
    """A state entry for each line or review costs a Python call each, which large feeds can't afford."""
    root = f"{work_root(spark)}/edits-{uuid.uuid4().hex}"
    spark.createDataFrame(made_up_lines()[:30], REVIEW_LINES_SCHEMA).write.parquet(f"{root}/landing")
    once = start_landed_once_stream(spark, f"{root}/landing", f"{root}/once", f"{root}/once-progress")
    once.awaitTermination()
    edited = start_edited_review_stream(spark, f"{root}/once", STOP, f"{root}/changes", f"{root}/ranking", f"{root}/progress")
    edited.awaitTermination()
    assert [len(stream.lastProgress["stateOperators"]) for stream in (once, edited)] == [0, 0]
