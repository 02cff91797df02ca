"""Packing: nothing lost, nothing overlapping, and no more sequences than best-fit needs."""

import math
import os
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from termlens.llm.packing import configurations, pack_pieces, packed_documents, token_pieces
from termlens.llm.tokenizing import load_tokenizer


def best_fit_decreasing(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        at = bisect_left(rooms, length)
        insort(rooms, (rooms.pop(at) if at < len(rooms) else capacity) - length)
    return len(rooms)


@pytest.mark.parametrize("low, high", [(1, 200), (70, 150), (60, 76), (101, 200)])
def test_configurations_hold_every_piece_once(low, high):
    lengths = random.Random(low).choices(range(low, high + 1), k=2000)
    found, sequences = Counter(), 0
    for times, config in configurations(Counter(lengths), 200):
        assert sum(length * n for length, n in config.items()) <= 200
        found.update({length: times * n for length, n in config.items()})
        sequences += times
    assert found == Counter(lengths)
    assert math.ceil(sum(lengths) / 200) <= sequences <= best_fit_decreasing(lengths, 200)


def assert_packed(rows, capacity):
    used = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == used.get(row.sequence_id, 0)
        used[row.sequence_id] = row.offset + row.length
    assert all(n <= capacity for n in used.values())


def test_pack_pieces(spark):
    rows = [(i, 1 + i * 37 % 100, -1) for i in range(400)] + [(7, 50, -1)] * 300 + [(None, 100, -1)] * 40
    pieces = spark.createDataFrame(rows, "doc_id long, length long, offset long").repartition(5)
    packed = pack_pieces(pieces, 100).collect()
    assert Counter((r.doc_id, r.length) for r in packed) == Counter((a, b) for a, b, _ in rows)
    assert_packed(packed, 100)
    assert len({r.sequence_id for r in packed}) <= best_fit_decreasing([b for _, b, _ in rows], 100)
    assert pack_pieces(pieces.limit(0), 100).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_pieces_give_back_the_ids(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {1: None, 2: "", 3: "some words, and more", 4: "long " * 99, 5: "w " * 7 + "w"}
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, piece string")
    found = token_pieces(docs, file, 8).orderBy("doc_id", "piece").collect()
    for k, text in texts.items():
        pieces = [r for r in found if r.doc_id == k]
        assert b"".join(r.ids for r in pieces) == load_tokenizer(file).ids(text or "") + bytes(4)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)]).tolist()[:-1]
        assert all(r.length == 8 for r in pieces[1:]) and 0 < pieces[0].length <= 8


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_documents_with_long_white_space(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {1: "a" + " " * 2_000_000 + "b", 2: "short", 3: None}
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, length int")
    found = packed_documents(docs, file, 2048)
    assert found.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    rows = found.collect()
    assert_packed(rows, 2048)
    tokenizer = Tokenizer.from_file(file)
    for k, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)
        assert sum(r.length for r in pieces) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in pieces)
