"""Aligned tokens against encoding whole texts and comparing all ends."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from termlens.llm.alignment import aligned_documents, common_ends

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Made up for the test: white space, marks, special strings and characters without a piece of their own.
ODD = [" ", " ", "a", "b", "é", "\n", "\t", "'s", "'", "<0x41>", "▁", "<|endoftext|>", "</s>", "1", "中", "😀", "　", "́", "\x00", "\x1c", "ﬁ", "Th"]


def plain_groups(byte_level, pieces, text):
    """``(a ids, b ids)`` of each group, or none where the tokens don't spell the text."""
    a = byte_level.encode(" " + text, add_special_tokens=False)
    b = pieces.encode(text)
    spelt = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(pieces.id_to_piece, b))]
    spaced = " " + text
    if not text or b"".join(spelt) != spaced.encode():
        return []
    # The byte-level tokenizer names every byte by one character.
    lengths = [len(byte_level.id_to_token(i)) for i in a.ids]
    ends = [{sum(sizes[: i + 1]): i + 1 for i in range(len(sizes))} for sizes in (lengths, list(map(len, spelt)))]
    groups, before = [], (0, 0)
    for end in sorted(ends[0].keys() & ends[1].keys()):
        at = ends[0][end], ends[1][end]
        groups.append((a.ids[before[0] : at[0]], b[before[1] : at[1]]))
        before = at
    return groups


def expected(texts):
    byte_level, pieces = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    byte_level.encode_special_tokens = True
    groups = {doc: plain_groups(byte_level, pieces, text or "") for doc, text in texts}
    links = {doc: Counter((a, b) for left, right in found for a in left for b in right) for doc, found in groups.items()}
    counts, most = Counter(pair for found in links.values() for pair in found), defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    return sorted((
        doc, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), links[doc].total(),
        sum(n for pair, n in links[doc].items() if counts[pair] == most[pair[0]]), sum(n * counts[pair] for pair, n in links[doc].items()),
        hashlib.sha256(";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found).encode()).hexdigest() if found else "",
    ) for doc, found in groups.items())


def test_common_ends():
    draw = random.Random(2)
    for _ in range(500):
        a, b = (sorted(draw.sample(range(60), draw.randint(0, 30))) for _ in range(2))
        assert common_ends(a, b) == [(a.index(x), b.index(x)) for x in sorted(set(a) & set(b))]
    assert common_ends([5, 900_000], list(range(1_000_000))) == [(0, 5), (1, 900_000)]


def test_documents(spark):
    draw = random.Random(4)
    texts = [(i, "".join(draw.choice(ODD) for _ in range(draw.randint(1, 9)))) for i in range(800)]
    texts += [(i, " ".join(draw.choice(["The", "unbelievable", "antidisestablishment.", "Straße", "x1y2"]) for _ in range(60))) for i in range(800, 900)]
    texts += [(900, None), (901, ""), (902, "a" * 5000), (903, "The same text."), (904, "The same text."), (905, "a " * 3000)]
    rows = spark.createDataFrame([(doc, text, "x", 7) for doc, text in texts], "doc_id long, text string, block string, pair int").repartition(5)
    found = aligned_documents(rows, *FILES)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.collect())) == expected(texts)


@pytest.mark.parametrize("rows", [[], [(None, None), (None, "a b")]])
def test_few_rows(spark, rows):
    found = aligned_documents(spark.createDataFrame(rows, "doc_id long, text string"), *FILES).collect()
    assert sorted(row["n_a"] for row in found) == [0, 2][: len(rows)]
