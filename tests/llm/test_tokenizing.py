"""Token counts and ids against encoding every whole text at once."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termlens.llm.token_counts import document_token_counts
from termlens.llm.tokenizing import load_tokenizer

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PIECES, BYTES = os.path.join(FOLDER, "piece_bpe_32k.model"), os.path.join(FOLDER, "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")

# Made up to hold every kind of place where a text could be cut wrongly.
SNIPPETS = ["a", " ", "  ", "\n", "\t", "▁", "it's", "<|endoftext|>", "</s>", "é", "́", "12", ",", " ", "\x1c", "　", "word"]
WHOLE = Tokenizer.from_file(BYTES) if FOLDER else None
texts = st.lists(st.sampled_from(SNIPPETS), max_size=14).map("".join)


@settings(max_examples=1500, deadline=None)
@given(texts)
def test_parts_encode_like_the_whole_text(text):
    pieces, byte_level = load_tokenizer(PIECES), load_tokenizer(BYTES)
    assert byte_level.count(text) == len(byte_level.ids(text)) // 4
    assert pieces.count(text) == len(pieces._model.encode(text))
    whole = WHOLE.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(byte_level.ids(text), "<u4").tolist() == whole


def test_document_token_counts(spark):
    long_text = "many words " * 5000
    rows = [(1, None, 7), (2, "", 7), (3, "two words", 7), (3, "two words", 7), (None, long_text, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = sorted(document_token_counts(docs, PIECES, 4096).collect(), key=str)
    expected = len(load_tokenizer(PIECES)._model.encode(long_text))
    assert sorted(map(str, found)) == sorted(
        f"Row(doc_id={i}, n_bytes={b}, n_tokens={n}, over_limit={o})"
        for i, b, n, o in [(1, 0, 0, False), (2, 0, 0, False), (3, 9, 2, False), (3, 9, 2, False), (None, 55000, expected, True)]
    )
    assert document_token_counts(docs.limit(0), PIECES, 4096).count() == 0
