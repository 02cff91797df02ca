"""Token ids and token counts of whole texts.

Repeated words are counted once: a text is cut where no token can reach across, before a
space that stands between two other characters. The parts are then encoded separately, and
a bounded memo keeps the result of each distinct part. The outcome equals encoding the
whole text; a tokenizer that has pieces reaching across such a place is not cut at all.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterable

import numpy as np
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

MEMO_ENTRIES = 200_000


class _Memo(dict):
    """Encoded parts; emptied when it holds ``limit`` of them."""

    def __init__(self, encode, limit: int = MEMO_ENTRIES):
        super().__init__()
        self.encode, self.limit = encode, limit

    def learn(self, parts: Iterable[str]) -> None:
        missing = list({part for part in parts if part not in self})
        if missing:
            self.update(zip(missing, self.encode(missing), strict=True))

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()


#: How byte-level tokenizers split a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_names() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible characters of Latin-1 stand for themselves, and the other bytes, in order, are
    named by the characters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class ByteLevelTokenizer:
    """A ``tokenizers`` file (``.json``) with byte-level pieces.

    ``tiktoken`` reads such a vocabulary too, and merges several times faster. It takes over
    where the ids follow the order of the merges, which makes both give the same ids. It
    gives up on texts with very long runs of white space, which ``tokenizers`` then encodes.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        self._path = path
        self._vocabulary = config["model"]["vocab"]
        self._special = {token["content"]: token["id"] for token in config["added_tokens"]}
        model, split = config["model"], config["pre_tokenizer"] or {}
        byte_level = split.get("type") == "ByteLevel" and not split["add_prefix_space"] and split.get("use_regex", True)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model.get("merges", [])]
        ids = [model["vocab"].get("".join(merge), -1) for merge in merges]
        self._fast = None
        if byte_level and config["normalizer"] is None and ids == sorted(ids) and -1 not in ids[:1]:
            ranks = {piece: i for i, piece in self.pieces().items()}
            self._fast = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self._special)

    @functools.cached_property
    def _plain(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        tokenizer = Tokenizer.from_file(self._path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def pieces(self) -> dict[int, bytes]:
        """The bytes that each id stands for, special ones left out."""
        names = _byte_names()
        return {i: bytes(map(names.__getitem__, piece)) for piece, i in self._vocabulary.items() if piece not in self._special}

    def encode(self, text: str, special: bool = True) -> list[int]:
        """The token ids; strings of special tokens in the text stand for these unless ``special`` is false."""
        if self._fast is not None:
            try:
                return self._fast.encode(text, allowed_special="all") if special else self._fast.encode_ordinary(text)
            except ValueError:
                pass
        self._plain.encode_special_tokens = not special
        return self._plain.encode(text, add_special_tokens=False).ids

    def ids(self, text: str) -> bytes:
        """The token ids as little-endian unsigned 32-bit integers."""
        return np.array(self.encode(text), "<u4").tobytes()

    def count(self, text: str) -> int:
        return len(self.encode(text))


class PieceTokenizer:
    """A ``sentencepiece`` file (``.model``); special strings in a text are ordinary text."""

    _BOUNDARY = re.compile("(?<=[^ ▁]) (?=[^ ▁])")

    def __init__(self, path: str):
        self._model = SentencePieceProcessor(model_file=path)
        pieces = (self._model.id_to_piece(i) for i in range(self._model.vocab_size()))
        across = any(re.search("[^▁]▁", piece) for piece in pieces)
        # Each part must get the same leading mark as a word inside a text, and runs of
        # spaces must stay as they are.
        marked = self._model.encode("a a") == 2 * self._model.encode("a")
        self._cuts = marked and not across
        self._memo = _Memo(self._encode)

    def _encode(self, parts: list[str]) -> list[int]:
        return [len(ids) for ids in self._model.encode(parts, num_threads=1)]

    def pieces(self) -> dict[int, bytes]:
        """The bytes that each id stands for; special ones count as their names."""
        found = {}
        for i in range(self._model.vocab_size()):
            piece = self._model.id_to_piece(i)
            found[i] = bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
        return found

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)

    @property
    def cuts(self) -> bool:
        """Whether texts may be cut before single spaces and the parts encoded alone."""
        return self._cuts

    def _parts(self, text: str) -> list[str]:
        if not self._cuts:
            return [text]
        plain = "  " not in text and "▁" not in text and text[:1] != " " and text[-1:] != " "
        return text.split(" ") if plain else self._BOUNDARY.split(text)

    def count(self, text: str) -> int:
        parts = self._parts(text)
        self._memo.learn(parts)
        found = sum(map(self._memo.__getitem__, parts))
        self._memo.trim()
        return found


@functools.lru_cache(maxsize=2)
def load_tokenizer(path: str) -> ByteLevelTokenizer | PieceTokenizer:
    """The tokenizer in ``path``, loaded once per Python process."""
    if path.endswith(".json"):
        return ByteLevelTokenizer(path)
    if path.endswith(".model"):
        return PieceTokenizer(path)
    raise ValueError(f"not a tokenizer file (.json or .model): {path}")
