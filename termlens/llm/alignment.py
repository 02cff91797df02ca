"""How the tokens of two tokenizers correspond in the same texts.

Both cut a text's bytes into tokens. Where a token of each ends at the same byte, the text
falls into groups, and the tokens of a group are linked. The common ends are found by
galloping: each end in the shorter list is looked for in the longer one by steps that double
and then by halving the last one.

Words repeat, and no token of either reaches across a single space between words. So each
different word is aligned once, and a text is put together from its words.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termlens.llm.storage import stored
from termlens.llm.tokenizing import MEMO_ENTRIES, load_tokenizer

#: A single space between two characters that are no white space to either tokenizer.
BETWEEN_WORDS = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")


def common_ends(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """The places of each number that both ascending lists hold."""
    if len(a) > len(b):
        return [(i, k) for k, i in common_ends(b, a)]
    found, low, size = [], 0, len(b)
    for i, end in enumerate(a):
        if low < size and b[low] < end:
            step = 1
            while low + step < size and b[low + step] < end:
                step *= 2
            low = bisect_left(b, end, low + step // 2, min(low + step + 1, size))
        if low == size:
            break
        if b[low] == end:
            found.append((i, low))
            low += 1
    return found


class Aligned(NamedTuple):
    """Two tokenizers' tokens of a text: how many, in how many groups, and their links.

    ``links`` counts the linked occurrences of each pair of ids, the first shifted by 32
    bits. ``groups`` spells the ids out, as in ``1,2|7;3|8,9``.
    """

    n_a: int
    n_b: int
    n_groups: int
    links: dict[int, int]
    groups: str


class Aligner:
    """Aligns texts under the byte-level tokenizer ``a`` and the piece tokenizer ``b``, by their files.

    A text is encoded with a space before it, which ``b`` adds by itself. Special strings in
    it are ordinary text.
    """

    def __init__(self, a: str, b: str):
        self._a, self._b = load_tokenizer(a), load_tokenizer(b)
        self._a_bytes, self._b_bytes = self._a.pieces(), self._b.pieces()
        self._memo: dict[str, Aligned | None] = {}

    def _aligned(self, text: str, b_ids: list[int]) -> Aligned | None:
        a_ids, spaced = self._a.encode(" " + text, special=False), b" " + text.encode()
        a_bytes, b_bytes = list(map(self._a_bytes.__getitem__, a_ids)), list(map(self._b_bytes.__getitem__, b_ids))
        if b"".join(a_bytes) != spaced or b"".join(b_bytes) != spaced:
            return None
        links: dict[int, int] = {}
        groups, a_from, b_from = [], 0, 0
        for i, k in common_ends(list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))):
            if i == a_from and k == b_from:
                a_id, b_id, a_from, b_from = a_ids[i], b_ids[k], i + 1, k + 1
                groups.append(f"{a_id}|{b_id}")
                pair = a_id << 32 | b_id
                links[pair] = links.get(pair, 0) + 1
                continue
            a_group, b_group = a_ids[a_from : i + 1], b_ids[b_from : k + 1]
            a_from, b_from = i + 1, k + 1
            groups.append(f"{','.join(map(str, a_group))}|{','.join(map(str, b_group))}")
            if len(a_group) * len(b_group) < 32:
                for a_id in a_group:
                    for b_id in b_group:
                        pair = a_id << 32 | b_id
                        links[pair] = links.get(pair, 0) + 1
                continue
            # A long group repeats ids, so each pair of different ones is visited once.
            b_times = Counter(b_group).items()
            for a_id, a_times in Counter(a_group).items():
                for b_id, times in b_times:
                    pair = a_id << 32 | b_id
                    links[pair] = links.get(pair, 0) + a_times * times
        return Aligned(len(a_ids), len(b_ids), len(groups), links, ";".join(groups))

    def align(self, text: str) -> Aligned | None:
        """The alignment of a text; None if it is empty or the tokens don't spell it byte for byte."""
        if not text:
            return None
        words = BETWEEN_WORDS.split(text) if self._b.cuts else [text]
        times = Counter(words)
        missing = [word for word in times if word not in self._memo]
        for word, ids in zip(missing, self._b.encode(missing), strict=True):
            self._memo[word] = self._aligned(word, ids)
        found = {word: self._memo[word] for word in times}
        if len(self._memo) > MEMO_ENTRIES:
            self._memo.clear()
        if None in found.values():
            return None
        n_a = n_b = n_groups = 0
        links: dict[int, int] = {}
        for word, n in times.items():
            word_a, word_b, word_groups, word_links, _ = found[word]
            n_a += n * word_a
            n_b += n * word_b
            n_groups += n * word_groups
            for pair, linked in word_links.items():
                links[pair] = links.get(pair, 0) + n * linked
        return Aligned(n_a, n_b, n_groups, links, ";".join([found[word].groups for word in words]))


@functools.lru_cache(maxsize=1)
def load_aligner(a: str, b: str) -> Aligner:
    """The aligner for two tokenizer files, loaded once per Python process."""
    return Aligner(a, b)


def pair_counts(links: DataFrame) -> DataFrame:
    """``pair, n_docs, best`` from ``pair, n``: the documents that link a pair, and whether no pair of its first id has more."""
    counts = links.groupBy("pair").agg(F.sum("n").alias("n_docs"))
    most = F.max("n_docs").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.select("pair", "n_docs", (F.col("n_docs") == most).alias("best"))


def aligned_documents(docs: DataFrame, a: str, b: str) -> DataFrame:
    """How the tokens of the tokenizer files ``a`` and ``b`` correspond in each row of ``docs`` (``doc_id, text``).

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and linked
    occurrences. A pair of ids counts once for each document that links it, repeated rows
    too. ``count_sum`` adds these counts up over a text's links, and ``n_best`` are the
    links whose count is the highest of their first id. ``groups_sha256`` is the SHA-256 of
    the ids in groups. Null and empty texts, and those that a tokenizer alters, have no
    tokens: zeros and an empty string.
    """

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = load_aligner(a, b)
        for n, batch in enumerate(batches):
            block = TaskContext.get().partitionId() << 32 | n
            holding: Counter[int] = Counter()
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = aligner.align(text)
                if found is None:
                    rows.append((doc_id, 0, 0, 0, "", b"", b""))
                    continue
                holding.update(found.links.keys())
                pairs = np.fromiter(found.links.keys(), np.int64, len(found.links))
                times = np.fromiter(found.links.values(), np.int64, len(pairs))
                rows.append((doc_id, found.n_a, found.n_b, found.n_groups, hashlib.sha256(found.groups.encode()).hexdigest(), pairs, times))
            pairs = np.array(sorted(holding), np.int64)
            # A text's pairs are kept as places among those of its block.
            small = lambda numbers: numbers.astype("<u4" if numbers.max(initial=0) < 1 << 32 else "<u8").tobytes()
            rows = [(*row[:5], small(np.searchsorted(pairs, row[5])), small(row[6])) if row[1] else row for row in rows]
            texts = pd.DataFrame(rows, columns=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "places", "times"])
            yield texts.astype({"doc_id": "Int64"}).assign(block=block, pair=None, n=None)
            none = dict.fromkeys(texts)
            yield pd.DataFrame(none | {"block": block, "pair": pairs, "n": [holding[pair] for pair in pairs.tolist()]})

    columns = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string"
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    found = stored(texts.mapInPandas(align, f"{columns}, places binary, times binary, block long, pair long, n long"), "alignments")
    links = found.where("pair is not null").select("block", "pair", "n")
    known = links.join(pair_counts(links), "pair").select(F.col("block").alias("of_block"), "pair", "n_docs", "best")

    def sum_up(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("pair")
        counts, best = known["n_docs"].to_numpy(), known["best"].to_numpy()
        sums = []
        for places, times in zip(texts["places"], texts["times"], strict=True):
            places = np.frombuffer(places, "<u4")
            times = np.frombuffer(times, "<u4" if len(times) == places.nbytes else "<u8").astype(np.int64)
            sums.append((times.sum(), times[best[places]].sum(), times @ counts[places]) if len(places) else (0, 0, 0))
        texts = texts.astype({"doc_id": "Int64"})
        texts[["n_links", "n_best", "count_sum"]] = np.array(sums, np.int64).reshape(-1, 3)
        return texts[["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]]

    texts = found.where("pair is null").select("doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "places", "times", "block")
    return texts.groupBy("block").cogroup(known.groupBy("of_block")).applyInPandas(
        sum_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def corpus_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers correspond in all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return aligned_documents(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
