"""Near-duplicate documents by SimHash fingerprints.

Two texts are linked if their 64-bit fingerprints differ in few bits. Fingerprints that
differ in at most ``d`` bits share at least ``8 - d`` of their eight positional bytes. An
inverted index over groups of positional bytes finds the candidates, the shared bytes of
each pair are tallied, and pairs with enough of them are verified bit by bit.

Equal fingerprints meet once, however many documents have them. Where a posting list is
long, its fingerprints are not paired with each other: two of them differ in at most ``d``
bits exactly if some point lies within ``d / 2`` bits of both, so each is linked to the
smallest one around every such point. That keeps the work in proportion to the list.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.llm.components import connected_components
from termlens.llm.storage import stored

#: Posting lists up to this length are paired; longer ones are linked through shared points.
PAIRED = 48


def fingerprint_of(text: str, shingle_words: int = 3, seed: int = 42) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 for a text without words.

    A-Z are lower-cased and words are split at ASCII white space. A bit is set if it is set
    in over half of the XXH64 hashes of the text's shingles, repeated ones included.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), "<u8")
    set_bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[start : start + 4096].view(np.uint8).reshape(-1, 8), axis=1)
        set_bits += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * set_bits > len(hashes)).view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3, seed: int = 42) -> Column:
    """The SimHash of a text column; a null text has none of the words, so 0."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(text, shingle_words, seed) for text in texts], dtype="int64")

    return compute(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def _byte(value: Column, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(255)


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """``a, b``: links that connect all distinct ``fingerprint`` values at most ``max_bits`` apart.

    Every link returned joins two such fingerprints. Not all pairs are returned, but any
    two that are close enough are linked, directly or through others.
    """
    if max_bits not in (0, 2, 4):
        raise ValueError("max_bits must be 0, 2 or 4")
    # At most max_bits of these groups of positions differ, so two of them agree.
    groups = np.array_split(np.arange(8), max_bits + 2)
    masks = []
    for one, other in combinations(groups, 2):
        mask = sum(255 << (8 * int(position)) for position in (*one, *other))
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*(F.struct(F.lit(i).alias("of"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bytes")) for i, mask in enumerate(masks)))
    postings = fingerprints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    counts = postings.groupBy("of", "bytes").agg(F.count("*").alias("n")).where("n > 1")
    postings = stored(postings.join(counts, ["of", "bytes"]), "postings")

    short = postings.where(F.col("n") <= PAIRED)
    left, right = (short.select("of", "bytes", F.col("fingerprint").alias(name)) for name in "ab")
    pairs = left.join(right, ["of", "bytes"]).where("a < b").select("a", "b")

    flips = [0]
    for n in range(1, max_bits // 2 + 1):
        flips += [sum(1 << bit for bit in bits) for bits in combinations(range(64), n)]
    flips = F.array(*(F.lit(flip - (1 << 64) if flip >> 63 else flip) for flip in flips))
    # Bits of the key agree within a list, so points that flip them are not shared.
    free = F.element_at(F.array(*(F.lit(~mask) for mask in masks)), F.col("of") + 1)
    near = F.filter(flips, lambda flip: flip.bitwiseAND(F.col("free")) == flip)
    long = postings.where(F.col("n") > PAIRED).withColumn("free", free)
    long = long.select("fingerprint", F.explode(near).alias("flip")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point")).distinct()
    around = long.groupBy("point").agg(F.min("fingerprint").alias("b"))
    stars = long.join(around, "point").select(F.col("fingerprint").alias("a"), "b")

    shared = sum((_byte(F.col("a"), i) == _byte(F.col("b"), i)).cast("int") for i in range(8))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return pairs.union(stars).where(F.col("a") != F.col("b")).where(shared >= 8 - max_bits).where(close)


def near_duplicates(docs: DataFrame, keep: Sequence[str], shingle_words: int = 3, max_bits: int = 2, seed: int = 42) -> DataFrame:
    """``row, doc_id, fingerprint, component_id, first`` for each row of ``docs`` (``doc_id, text``).

    ``row`` holds the columns named in ``keep``. ``component_id`` is the smallest ``doc_id``
    that links lead to, and ``first`` marks one row of each component, one with that id.
    Null, empty and wordless texts share the fingerprint 0. A null ``doc_id`` counts only
    where a component has no other, which then has a null ``component_id``.
    """
    rows = docs.select(F.struct(*keep, F.lit(0)).alias("row"), "doc_id", fingerprint("text", shingle_words, seed).alias("fingerprint"))
    rows = stored(rows.withColumn("id", F.monotonically_increasing_id()), "fingerprints")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "id")).alias("smallest")
    distinct = stored(rows.groupBy("fingerprint").agg(smallest), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct, max_bits))
    nodes = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
    nodes = nodes.select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "smallest")
    components = nodes.groupBy("root").agg(F.min("smallest").alias("least"))
    least = nodes.join(components, "root").select("fingerprint", "least")
    return rows.join(least, "fingerprint").select(
        "row", "doc_id", "fingerprint", F.col("least.doc_id").alias("component_id"), (F.col("id") == F.col("least.id")).alias("first")
    )


def unique_documents(docs: DataFrame, **options) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the smallest ``doc_id``."""
    found = near_duplicates(docs, docs.columns, **options).where("first")
    return found.select(*(F.col("row")[name].alias(name) for name in docs.columns))


def corpus_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document: word triples, at most 2 differing bits."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), [])
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
