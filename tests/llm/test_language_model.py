"""The byte model against coding by hand; the word baseline against plain counts."""

import math
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from termlens.llm import language_model
from termlens.llm.language_model import DISCOUNT, ORDER, PartialMatchingModel, byte_windows, corpus_scores, scored_documents, values_by_key
from termlens.llm.storage import shared_folder


def model_of(texts):
    counts = []
    for k in range(ORDER + 1):
        grams = np.concatenate([windows for windows, _, _ in byte_windows(texts)]) & ((1 << 8 * (k + 1)) - 1)
        counts.append(np.unique(grams, return_counts=True))
    return PartialMatchingModel(counts)


def coded(texts, text):
    """The log10 probability by coding each byte in turn with escapes and exclusion."""
    follows = {}
    for t in texts:
        data = b"\n" * ORDER + " ".join(t.lower().split()).encode() + b"\n"
        for i in range(ORDER, len(data)):
            for k in range(ORDER + 1):
                follows.setdefault(data[i - k : i], Counter())[data[i]] += 1
    data, total = b"\n" * ORDER + " ".join(text.lower().split()).encode() + b"\n", 0.0
    for i in range(ORDER, len(data)):
        excluded = set()
        for k in range(ORDER, -1, -1):
            seen = {b: n for b, n in follows.get(data[i - k : i], {}).items() if b not in excluded}
            if not seen:
                continue
            weight = sum(seen.values())
            if data[i] in seen:
                total += math.log10((seen[data[i]] - DISCOUNT) / weight)
                break
            total += math.log10(DISCOUNT * len(seen) / weight)
            excluded |= set(seen)
        else:
            total -= math.log10(257 - len(excluded))
    return total


def test_model_codes_with_escapes_and_exclusion(monkeypatch):
    draw = random.Random(3)
    texts = ["".join(draw.choices("abc d", k=40)) for _ in range(30)]
    new = ["".join(draw.choices("abcde fé", k=25)) for _ in range(40)] + ["", "  ", "a"]
    expected = pytest.approx([coded(texts, t) for t in new], rel=1e-5)
    assert model_of(texts).scores(new) == expected
    monkeypatch.setattr(language_model, "PIECE_BYTES", 7)  # texts longer than a piece
    assert model_of(texts).scores(new) == expected


def test_scores_of_documents(spark):
    rows = [(i, f"the word {i % 7} and THE\tend", "x") for i in range(50)] + [(50, None, "x"), (51, "", "x"), (None, "new words", "x")] + [(1, "the", "x")] * 9
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    train = Counter()
    for i, text, _ in rows:
        if i is not None and i % 5:
            train.update([*(text or "").lower().split(), None])
    found = scored_documents(docs, F.col("doc_id") % 5 != 0, block_bytes=1000).collect()
    n, unit = sum(train.values()), sum(train.values()) + 0.1 * (len(train) + 1)
    expected = []
    for i, text, _ in rows:
        tokens = [*(text or "").lower().split(), None]
        expected.append((str(i), len(tokens), sum(t in train for t in tokens), n, round(sum(math.log10((train[t] + 0.1) / unit) for t in tokens), 6)))
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == sorted(expected)
    assert all(r.score < 0 for r in found)
    assert scored_documents(docs.limit(0), F.lit(True)).count() == 0
    assert scored_documents(docs, F.lit(False)).count() == len(rows)


def test_rare_grams_of_a_large_corpus_count(spark):
    """A name keeps its full contexts however much other text there is."""
    draw = random.Random(5)
    texts = ["".join(draw.choices("abcd ef", k=3000)) for _ in range(2200)] + ["zyxwvut quorzim", "zyxwvut"]
    new = ["zyxwvut quorzim", "a zyxwvut", "quorzim bcd", "ünseen"]
    rows = [(i, text, i < len(texts)) for i, text in enumerate(texts + new)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    found = {r.doc_id: r.score for r in scored_documents(docs, F.col("train"), block_bytes=1_500_000).where(f"doc_id >= {len(texts)}").collect()}
    expected = model_of(texts).scores(new)
    assert [found[len(texts) + i] for i in range(len(new))] == pytest.approx(list(expected), rel=1e-5)


def test_grams_are_not_stored_beside_the_texts(spark):
    draw = random.Random(7)
    texts = ["".join(draw.choices("abcdefghijklmno ", k=3000)) for _ in range(200)]
    files = lambda: {file: file.stat().st_size for file in Path(shared_folder(spark).removeprefix("file:")).rglob("*.parquet")}
    before = files()
    assert scored_documents(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), F.lit(True)).count() == len(texts)
    written = sum(size for file, size in files().items() if file not in before)
    assert 0 < written < sum(map(len, texts))


def test_each_key_gets_its_own_value():
    """Also where keys share a slot of the table."""
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 56, 50_000))
    values = np.arange(len(keys), dtype=np.float32)
    at = np.random.default_rng(2).integers(0, len(keys), 200_000)
    assert (values_by_key(keys, values)(keys[at]) == values[at]).all()


def test_model_beats_word_frequencies_on_held_out_texts(spark, data_root):
    rows = corpus_scores(spark, f"{data_root}/sf0.1").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 10 == 0) for r in rows)
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)
