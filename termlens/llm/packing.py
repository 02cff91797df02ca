"""Packing token pieces into sequences of fixed capacity, with as little padding as can be.

Only the histogram of piece lengths (at most one entry per length up to the capacity)
reaches the driver. There a configuration program is solved over it: a configuration says
how many pieces of each length share a sequence, and multiplicative weights price the
lengths, so that those covered least so far count most. The best configuration under the
current prices comes from a knapsack over the capacity and is taken a whole number of
times, as often as the remaining pieces allow. Spark then numbers the pieces of each
length and deals them into the configurations.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termlens.llm.storage import stored
from termlens.llm.tokenizing import load_tokenizer


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids``: every document's ids, then ``end_id``, cut where needed.

    Only documents longer than ``capacity`` are cut. Their pieces are full but for the
    first, which takes what is left over. ``ids`` holds little-endian unsigned 32-bit
    integers. A null text counts as empty and gives one piece with only ``end_id``.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = tokenizer.ids(text) + end
                n = len(ids) // 4
                start, stop = 0, (n - 1) % capacity + 1
                piece = 0
                while start < n:
                    rows.append((doc_id, piece, start, stop - start, ids[4 * start : 4 * stop]))
                    piece, start, stop = piece + 1, stop, stop + capacity
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids binary")


def _priced(lengths: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """For each room up to ``capacity``, the place in ``lengths`` (ascending) to take next; -1: none.

    Following the places from a room on gives the most valuable multiset that fits there.
    """
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(int(lengths[0]), capacity + 1):
        n = fitting[room]
        total = best[room - lengths[:n]] + values[:n]
        k = int(total.argmax())
        best[room], choice[room] = total[k], k
    return choice


def configurations(histogram: dict[int, int], capacity: int,
                   rates: tuple[float, ...] = (0.5, 2.0, 8.0)) -> list[tuple[int, dict[int, int]]]:
    """``(times, {length: pieces})`` that together hold exactly the pieces of ``histogram``.

    The program is solved once for each learning rate and the solution with the fewest
    sequences counts; one within a ten-thousandth of the least possible ends the search.
    """
    least = -(-sum(length * n for length, n in histogram.items()) // capacity)
    fewest, best = None, []
    for rate in rates:
        found = _solved(histogram, capacity, rate)
        sequences = sum(times for times, _ in found)
        if fewest is None or sequences < fewest:
            fewest, best = sequences, found
        if fewest <= least + least // 10_000:
            break
    return best


def _solved(histogram: dict[int, int], capacity: int, rate: float) -> list[tuple[int, dict[int, int]]]:
    """The program's solution for one learning rate.

    Each configuration starts from the longest piece left, the hardest to place, and the
    knapsack fills its room. ``rate`` is the learning rate of the weights: how strongly a
    length loses value as its pieces get used up.
    """
    lengths = np.array(sorted(length for length, n in histogram.items() if n), dtype=np.int64)
    if len(lengths) and not 0 < lengths[0] <= lengths[-1] <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    wanted = np.array([histogram[int(length)] for length in lengths], dtype=np.int64)
    left, found = wanted.copy(), []
    open_, choice = np.array([], dtype=np.int64), np.array([], dtype=np.int64)

    def fill(first: int, room: int) -> Counter:
        config = Counter({first: 1})
        while room < len(choice) and choice[room] >= 0:
            k = int(open_[choice[room]])
            config[k] += 1
            room -= int(lengths[k])
        return config

    while left.any():
        first = int(np.flatnonzero(left)[-1])
        room = capacity - int(lengths[first])
        config = fill(first, room)
        if room >= len(choice) or any(left[k] < n for k, n in config.items()):
            # The prices are out of date: a length they rely on is used up, or the room is new.
            open_ = np.flatnonzero(left)
            values = lengths[open_] * np.exp(rate * (left[open_] / wanted[open_] - 1))
            choice = _priced(lengths[open_], values, min(capacity, room + capacity // 32))
            config = fill(first, room)
        config = {k: min(n, int(left[k])) for k, n in config.items()}
        room = capacity - sum(n * int(lengths[k]) for k, n in config.items())
        # Where fewer pieces are left than the knapsack wished for, the longest that fit take the room.
        for k in np.flatnonzero(left[: np.searchsorted(lengths, room, side="right")])[::-1].tolist():
            if n := min(room // int(lengths[k]), int(left[k]) - config.get(k, 0)):
                config[k] = config.get(k, 0) + n
                room -= n * int(lengths[k])
        times = min(int(left[k]) // n for k, n in config.items())
        for k, n in config.items():
            left[k] -= times * n
        found.append((times, {int(lengths[k]): n for k, n in config.items()}))
    return found


def _runs(configs: list[tuple[int, dict[int, int]]]) -> pd.DataFrame:
    """Which sequences take the pieces of each length, by the pieces' numbers from ``first`` on."""
    rows, used, sequence = [], Counter(), 0
    for times, config in configs:
        offset = 0
        for length, n in config.items():
            rows.append((length, used[length], sequence, n, offset))
            used[length] += times * n
            offset += n * length
        sequence += times
    runs = pd.DataFrame(rows, columns=["length", "first", "sequence", "each", "offset"], dtype="int64")
    return runs.sort_values(["length", "first"], ignore_index=True)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (any columns, with ``length``) plus ``sequence_id`` and ``offset``.

    Each sequence holds at most ``capacity`` tokens without gaps. Every row is placed,
    repeated ones too; an empty table stays empty.
    """
    rows = pieces.select(F.struct("*").alias("row"), F.col("length").cast("long").alias("length"))
    rows = stored(rows.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("id")), "pieces")
    counts = rows.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-counts")
    histogram = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = _runs(configurations(histogram, capacity))
    keys = (runs["length"].to_numpy() << 44) + runs["first"].to_numpy()
    sequence, each, offset = (runs[name].to_numpy() for name in ("sequence", "each", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(keys, (length.to_numpy() << 44) + number.to_numpy(), side="right") - 1
        nth = number.to_numpy() - (keys[run] & ((1 << 44) - 1))
        return pd.DataFrame({
            "sequence_id": sequence[run] + nth // each[run],
            "offset": offset[run] + nth % each[run] * length.to_numpy(),
        })

    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("id")) - 1
    numbered = rows.withColumn("within", within).join(counts, ["length", "part"])
    placed = numbered.select("row", place("length", F.col("before") + F.col("within")).alias("at"))
    kept = [F.col("row")[name].alias(name) for name in pieces.columns if name not in ("sequence_id", "offset")]
    return placed.select(*kept, "at.sequence_id", "at.offset")


def packed_documents(docs: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """The pieces of ``docs`` (``doc_id, text``) and their places, with a checksum (``ids_crc32``) for their ids."""
    pieces = token_pieces(docs, tokenizer_file, capacity)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(pieces, capacity)


def packed_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2048)
