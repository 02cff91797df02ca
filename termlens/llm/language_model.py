"""How likely texts are under a byte-level language model of the corpus.

The model predicts by partial matching. It counts which byte follows each context of up to
``ORDER`` bytes, and keeps the contexts and their suffixes as a trie. A byte is coded by
the longest context that has seen it. A context that has not escapes to its suffix, where
the bytes that it has seen are excluded, since they would have been coded before.

Texts are modelled as words: A-Z lower-cased, words joined by one space, closed by an end.
Every gram of the training corpus counts, so the model grows with it and no machine holds
all of it. It lies in parts by the last bytes of the contexts. Blocks of documents send the
grams that they hold to the parts and get back how likely each is.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.llm.storage import stored

ORDER = 6
#: The model's parts go by this many last bytes of a context. Grams up to that length are few in any corpus, and all parts know them.
SHORT = 3
#: How many parts there are for up to 8 GB of text. Different grams grow about with the square root of a corpus, and so do the parts.
PARTS = 256
#: What each byte seen in a context gives up of its count for bytes not seen there.
DISCOUNT = 0.5
END = 10  # a line feed, which no word holds


#: Windows are made from about this many bytes at a time, each of which takes 8 bytes and more there.
PIECE_BYTES = 1 << 20


def _windows(runs: list[bytes]) -> np.ndarray:
    """For each byte but the first ``ORDER`` of each run, it and the ``ORDER`` bytes before it as one number."""
    data = b"".join([bytes(7 - ORDER), *runs])
    # Eight bytes are read as a number at every place, and those that are too old are masked.
    windows = np.ndarray(len(data) - 7, ">i8", data, strides=(1,)).astype(np.int64) & ((1 << 8 * (ORDER + 1)) - 1)
    own = np.ones(len(windows), bool)
    starts = np.cumsum([len(run) for run in runs[:-1]], dtype=np.int64)
    own[(starts - ORDER)[:, None] + np.arange(ORDER)] = False
    return windows[own]


def byte_windows(texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces of the windows of all bytes, with the numbers of the texts in each piece and how many it has of them.

    Short texts share a piece, and a long one takes several.
    """
    return joined_windows(b" ".join(text.encode().lower().split()) for text in texts)


def joined_windows(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``byte_windows`` of texts whose words are lower-cased and joined by one space already."""
    numbers, runs, size = [], [], 0
    for i, text in enumerate(texts):
        data = bytes([END]) * ORDER + text + bytes([END])
        for at in range(0, len(data) - ORDER, PIECE_BYTES):
            numbers.append(i)
            runs.append(data[at : at + PIECE_BYTES + ORDER])
            size += len(runs[-1])
            if size >= PIECE_BYTES:
                yield _windows(runs), np.array(numbers), np.array([len(run) - ORDER for run in runs])
                numbers, runs, size = [], [], 0
    if runs:
        yield _windows(runs), np.array(numbers), np.array([len(run) - ORDER for run in runs])


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` stand in the ascending ``keys``, and which of them do."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class _Level:
    """The contexts of one length, what follows them, and natural logarithms for coding it."""

    grams: np.ndarray
    count: np.ndarray  # log of a gram's count
    contexts: np.ndarray
    total: np.ndarray  # log of a context's weight when nothing is excluded
    escape: np.ndarray
    shorter_total: np.ndarray  # log of its suffix's weight without what the context has seen
    shorter_escape: np.ndarray


class PartialMatchingModel:
    """The trie or a part of it, from the counts of the grams of ``ORDER + 1`` bytes and shorter."""

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]]):
        """``counts[k]``: ascending grams of ``k + 1`` bytes and how often each occurs."""
        self.levels: list[_Level] = []
        log = lambda x: np.log(np.maximum(x, 1e-300)).astype(np.float32)
        shorter: dict[str, np.ndarray] = {}
        for k, (grams, n) in enumerate(counts):
            contexts, first = np.unique(grams >> 8, return_index=True)
            seen = np.diff(np.append(first, len(grams))).astype(float)
            total = np.add.reduceat(n, first).astype(float)
            if k:
                at, _ = _find(counts[k - 1][0], grams & ((1 << 8 * k) - 1))
                excluded = np.add.reduceat(counts[k - 1][1][at], first).astype(float)
                at, _ = _find(shorter["contexts"], contexts & ((1 << 8 * (k - 1)) - 1))
                into = shorter["total"][at] - excluded
                out = DISCOUNT * (shorter["seen"][at] - seen)
                # Where the suffix has seen nothing else, it is passed over.
                out, into = np.where(into > 0, out, 1), np.where(into > 0, into, 1)
            else:
                into, out = np.ones(len(contexts)), np.ones(len(contexts))
            self.levels.append(_Level(
                grams, log(n - DISCOUNT), contexts, log(total), log(DISCOUNT * seen / total), log(into), log(out / into)
            ))
            shorter = {"contexts": contexts, "total": total, "seen": seen}
        self.unseen = -np.log(257.0 - (len(self.levels[0].grams) if counts else 0))
        if counts:
            top = self.levels[-1]
            at, _ = _find(top.contexts, top.grams >> 8)
            self.top = top.count - top.total[at]

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """The natural logarithm of each last byte's probability after the bytes before it."""
        if not self.levels:
            return np.full(len(windows), self.unseen)
        top = self.levels[-1]
        at, coded = _find(top.grams, windows)
        found = np.where(coded, self.top[at], 0).astype(np.float64)
        rest = np.flatnonzero(~coded)
        last = np.full(len(rest), -1)  # the context escaped from, in the level above
        for k in range(len(self.levels) - 1, -1, -1):
            level, window = self.levels[k], windows[rest] & ((1 << 8 * (k + 1)) - 1)
            at, known = _find(level.contexts, window >> 8)
            total, escape = level.total[at], level.escape[at]
            if k + 1 < len(self.levels):
                above, came = self.levels[k + 1], last >= 0
                total = np.where(came, above.shorter_total[last], total)
                escape = np.where(came, above.shorter_escape[last], escape)
            gram, coded = _find(level.grams, window)
            coded &= known
            found[rest] += np.where(coded, level.count[gram] - total, np.where(known, escape, 0))
            rest, last = rest[~coded], np.where(known, at, -1)[~coded]
        found[rest] += self.unseen
        return found

    def scores(self, texts: list[str]) -> np.ndarray:
        """The log10 probability of each text, its end included."""
        return text_scores(len(texts), byte_windows(texts), self.log_probabilities)


def text_scores(
    n_texts: int, pieces: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]], log_probabilities: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """The log10 probability of each text, from the natural logarithms for the windows in ``pieces``."""
    scores = np.zeros(n_texts)
    for windows, numbers, lengths in pieces:
        np.add.at(scores, numbers, np.add.reduceat(log_probabilities(windows), np.cumsum(lengths) - lengths))
    return scores / np.log(10)


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed with the bytes of one place together."""
    return pa.compress(numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> np.ndarray:
    places = np.frombuffer(pa.decompress(data, 8 * size, "zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(places.T).view(np.int64).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Ascending whole numbers by their differences, which are small."""
    return packed(np.diff(keys, prepend=0))


def unpacked_keys(data: bytes, size: int) -> np.ndarray:
    return np.cumsum(unpacked(data, size))


def _first(keys: np.ndarray) -> np.ndarray:
    """Which of the ascending ``keys`` differ from the one before."""
    first = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=first[1:])
    return first


def summed(pieces: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The ascending different keys of all ``pieces`` (keys and counts) and the sum of each one's counts."""

    def merged() -> tuple[np.ndarray, np.ndarray]:
        keys, n = (np.concatenate(column) for column in zip(*waiting, strict=True))
        waiting.clear()  # these arrays are large, so none is kept longer than needed
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        n = n[order]
        del order
        first = np.flatnonzero(_first(keys))
        return keys[first], np.add.reduceat(n, first) if len(first) else n

    waiting = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for piece in pieces:
        waiting.append(piece)
        # Merged now and then, so that keys that many pieces share take room once.
        if 2 * sum(len(keys) for keys, _ in waiting[1:]) > len(waiting[0][0]) + (1 << 20):
            waiting = [merged()]
    return merged()


def different(pieces: Iterable[np.ndarray]) -> np.ndarray:
    """The ascending different keys of all ``pieces``."""

    def merged() -> np.ndarray:
        keys = np.concatenate(waiting)
        waiting.clear()
        keys.sort()  # much faster than hashing them, as np.unique does
        return keys[_first(keys)]

    waiting = [np.zeros(0, np.int64)]
    for piece in pieces:
        waiting.append(piece)
        if 2 * sum(map(len, waiting[1:])) > len(waiting[0]) + (1 << 22):
            waiting = [merged()]
    return merged()


def values_by_key(keys: np.ndarray, values: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that gives the ``values`` (32-bit floats) of any of the ascending different ``keys``.

    Most keys have a slot of their own in a table, by a hash. The others are searched for.
    """
    bits = min(max(len(keys).bit_length() + 2, 10), 23)
    slot = lambda wanted: (wanted.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).view(np.int64)
    slots, numbers = slot(keys), np.arange(len(keys), dtype=np.int32)
    owner = np.zeros(1 << bits, np.int32)
    owner[slots] = numbers
    table = np.zeros(1 << bits, np.float32)
    table[slots] = values
    table[slots[owner[slots] != numbers]] = np.nan  # several keys share these

    def look_up(wanted: np.ndarray) -> np.ndarray:
        found = table[slot(wanted)].astype(np.float64)
        rest = np.flatnonzero(np.isnan(found))
        rest = rest[np.argsort(wanted[rest])]  # neighbours are found sooner
        found[rest] = values[np.searchsorted(keys, wanted[rest])]
        return found

    return look_up


def _shorter(grams: np.ndarray, n: np.ndarray, lengths: Iterable[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The counts of the grams' last bytes, for each of the ``lengths``."""
    return [summed([(grams & ((1 << 8 * length) - 1), n)]) for length in lengths]


def _in_blocks(block_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pack neighbouring rows (``doc_id, text, train``) into blocks of about ``block_bytes`` bytes of text.

    The texts' words are lower-cased and joined by one space there. With each block come the
    number of its training texts and the counts of their grams of ``SHORT`` bytes.
    """

    def packed_block(block: int, rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        docs = pa.Table.from_batches(rows)
        words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(docs["text"])))
        docs = docs.set_column(docs.schema.get_field_index("text"), "text", pc.binary_join(words, " ")).combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, docs.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(docs)
        learned = docs.filter(docs["train"])
        last = (1 << 8 * SHORT) - 1
        grams, n = summed(
            np.unique((windows & last).astype(np.int32), return_counts=True) for windows, _, _ in joined_windows(_texts(learned)))
        counts = pa.StructArray.from_arrays([pa.array(grams, pa.int64()), pa.array(n, pa.int64())], ["key", "n"])
        return pa.RecordBatch.from_pydict({
            "block": [block], "docs": [sink.getvalue().to_pybytes()], "n_train": [len(learned)],
            "grams": pa.ListArray.from_arrays([0, len(counts)], counts),
        })

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, waiting, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            # Empty texts take room too.
            ends = size + np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64) + 100)
            start = 0
            for full in np.flatnonzero(np.diff(ends // block_bytes, prepend=size // block_bytes)) + 1:
                yield packed_block(block, [*waiting, batch.slice(start, full - start)])
                block, waiting, start = block + 1, [], int(full)
            if start < batch.num_rows:
                waiting.append(batch.slice(start))
            size = int(ends[-1])
        if waiting:
            yield packed_block(block, waiting)

    return pack


def _rows(docs: bytes) -> pa.Table:
    """The rows of a packed block."""
    return pa.ipc.open_stream(docs).read_all()


def _texts(rows: pa.Table) -> list[bytes]:
    return rows["text"].cast(pa.binary()).to_pylist()


def _words(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different words of all texts, the number of each word's there, and how many words each text has."""
    texts = rows["text"].cast(pa.binary())
    words = pc.split_pattern(pc.if_else(pc.equal(pc.binary_length(texts), 0), None, texts), b" ").combine_chunks()
    coded = words.flatten().dictionary_encode()
    lengths = pc.fill_null(pc.list_value_length(words), 0).to_numpy(zero_copy_only=False)
    return coded.dictionary.to_numpy(zero_copy_only=False), coded.indices.to_numpy(), lengths


def _window_parts(windows: np.ndarray, parts: int) -> np.ndarray:
    """Which part each window belongs to, by the last ``SHORT`` bytes of its context."""
    # The product spreads contexts that differ little over all parts.
    return (((windows >> 8) & ((1 << 8 * SHORT) - 1)) * 0x9E3779B1 >> 20) % parts


def _by_part(part: np.ndarray, parts: int) -> np.ndarray:
    """The order in which keys are dealt to their parts."""
    return np.argsort(part.astype(np.min_scalar_type(parts)), kind="stable")  # small numbers sort fastest


def _dealt(block: int, keys: np.ndarray, n: np.ndarray, part: np.ndarray, parts: int, first: int = 0) -> pd.DataFrame:
    """Rows that hold the packed ``keys`` and counts ``n`` for each part."""
    pieces = np.split(_by_part(part, parts), np.cumsum(np.bincount(part, minlength=parts))[:-1])
    return pd.DataFrame({
        "block": block, "part": range(first, first + parts), "n": list(map(len, pieces)),
        "keys": [packed_keys(keys[at]) for at in pieces], "counts": [packed(n[at]) for at in pieces],
    })


def _counted(parts: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What the texts of each block hold, with counts from the training texts.

    Rows with a ``part`` below ``parts`` hold ``n`` packed windows that belong there and their
    counts. As many parts follow for the hashes of words.
    """
    for batch in batches:
        for block, docs in zip(batch["block"], batch["docs"], strict=True):
            rows = _rows(docs)
            windows, n = summed(
                (found, times * train)
                for train in (True, False)
                for found, times in (
                    np.unique(windows, return_counts=True)
                    for windows, _, _ in joined_windows(_texts(rows.filter(pc.equal(rows["train"], train))))
                )
            )
            yield _dealt(block, windows, n, _window_parts(windows, parts), parts)
            del windows, n
            words, codes, lengths = _words(rows)
            learned = np.repeat(rows["train"].to_numpy(), lengths)
            hashes, n = summed([(word_hashes(words), np.bincount(codes[learned], minlength=len(words)))])
            yield _dealt(block, hashes, n, hashes % parts, parts, parts)
            # The worker lives on, so what a block took is given back.
            del rows, words, codes, lengths, learned
            pa.default_memory_pool().release_unused()


def word_hashes(words: np.ndarray) -> np.ndarray:
    return (np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) >> np.uint64(1)).view(np.int64)


def known_pieces(counts: DataFrame, grams: DataFrame, parts: int) -> DataFrame:
    """``block, part, n, values``: what the training texts say about the keys of each block, in their order.

    ``grams`` has the training texts' counts of the grams of ``SHORT`` bytes (``key, n``).
    For windows the values are compressed natural logarithms of probabilities (32-bit floats), for
    words packed counts. With words come the different words (``n_different``) and all occurrences
    (``n_words``) in their part of the training texts; every block gets those of every part.
    """
    known = grams.groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    learned = known["key"].to_numpy(), known["n"].to_numpy()
    short = counts.sparkSession.sparkContext.broadcast(_shorter(*learned, range(1, SHORT + 1)) if len(known) else [])

    def looked_up(pieces: pd.DataFrame) -> pd.DataFrame:
        def learned() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for size, keys, counts in zip(pieces["n"], pieces["keys"], pieces["counts"], strict=True):
                n = unpacked(counts, size)
                yield unpacked_keys(keys, size)[n > 0], n[n > 0]

        keys, n = summed(learned())
        if pieces["part"].iloc[0] < parts:
            model = PartialMatchingModel(short.value + (_shorter(keys, n, range(SHORT + 1, ORDER + 2)) if len(keys) else []))
            value = lambda windows: pa.compress(model.log_probabilities(windows).astype(np.float32).tobytes(), "zstd", asbytes=True)
            totals = {"n_different": None, "n_words": None}
        else:
            # Behind all hashes stands one that no word has.
            keys, n = np.append(keys, np.iinfo(np.int64).max), np.append(n, 0)

            def value(words: np.ndarray) -> bytes:
                at, found = _find(keys, words)
                return packed(np.where(found, n[at], 0))

            totals = {"n_different": len(keys) - 1, "n_words": int(n.sum())}
        values = [value(unpacked_keys(keys, size)) for size, keys in zip(pieces["n"], pieces["keys"], strict=True)]
        return pieces[["block", "part", "n"]].assign(values=values, **totals)

    return counts.groupBy("part").applyInPandas(
        looked_up, "block long, part int, n long, values binary, n_different long, n_words long")


def scored_documents(docs: DataFrame, train: Column, block_bytes: int = 1 << 24) -> DataFrame:
    """``doc_id``, ``train`` and the scores of each row of ``docs`` (``doc_id, text``), learned where ``train`` holds.

    ``n_tokens`` counts the words and the end, ``n_known`` those that the training texts
    hold, ``train_tokens`` all tokens there. ``base_score`` is the log10 probability by
    smoothed token frequencies, ``score`` that of the byte model. A null text counts as
    empty: it has only the end. Repeated rows count and are scored each on their own.
    """
    # Blocks of neighbouring rows, so that each gets only what concerns the words and grams it holds.
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    rows = stored(rows.mapInArrow(
        _in_blocks(block_bytes), "block long, docs binary, n_train long, grams array<struct<key: long, n: long>>"), "texts-in-blocks")
    n_blocks, ends = rows.agg(F.count("*"), F.coalesce(F.sum("n_train"), F.lit(0))).first()
    parts = math.ceil(PARTS * max(1, n_blocks * block_bytes / (1 << 33)) ** 0.5)
    counts = rows.select("block", "docs").mapInPandas(
        functools.partial(_counted, parts), "block long, part int, n long, keys binary, counts binary")
    known = known_pieces(counts, rows.select(F.inline("grams")), parts)

    def score(block: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        rows, known = _rows(block["docs"].iloc[0]), known.sort_values("part")
        of_words, of_windows = known[known["part"] >= parts], known[known["part"] < parts]
        total = int(of_words["n_words"].sum()) + ends
        unit = total + 0.1 * (int(of_words["n_different"].sum()) + (ends > 0) + 1)
        # The values came in the order in which the block's keys were dealt to the parts.
        words, codes, lengths = _words(rows)
        hashes, at = np.unique(word_hashes(words), return_inverse=True)
        n = np.empty(len(hashes), np.int64)
        n[_by_part(hashes % parts, parts)] = np.concatenate(
            [unpacked(data, size) for data, size in zip(of_words["values"], of_words["n"], strict=True)])
        n = n[at]
        text = np.repeat(np.arange(len(rows)), lengths)
        in_text = lambda of_word: np.bincount(text, of_word[codes], len(rows))
        texts = _texts(rows)
        windows = different(windows for windows, _, _ in joined_windows(texts))
        logs = np.empty(len(windows), np.float32)
        logs[_by_part(_window_parts(windows, parts), parts)] = np.concatenate([
            np.frombuffer(pa.decompress(data, 4 * size, "zstd"), np.float32)
            for data, size in zip(of_windows["values"], of_windows["n"], strict=True)
        ])
        return pd.DataFrame({
            "doc_id": rows["doc_id"].to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get), "train": rows["train"].to_numpy(),
            "n_tokens": lengths + 1, "n_known": in_text(n > 0).astype(np.int64) + (ends > 0), "train_tokens": total,
            "base_score": in_text(np.log10((n + 0.1) / unit)) + math.log10((ends + 0.1) / unit),
            "score": text_scores(len(texts), joined_windows(texts), values_by_key(windows, logs)),
        })

    schema = "doc_id long, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return rows.select("block", "docs").groupBy("block").cogroup(known.groupBy("block")).applyInPandas(score, schema)


def corpus_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of all documents; a tenth of them, by ``doc_id``, is held out from training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    scored = scored_documents(docs, ~held_out)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
