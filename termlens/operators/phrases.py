"""Phrases of any length that enough documents share.

A phrase is a run of words whose first and last words are content words: two characters or
more, and no stopword. Longer phrases are built from shorter ones, a content word and what
stands before it at a time. A run can only be frequent where both runs it is built from
are, so each round looks at fewer places than the one before. The first round has most places.
There, documents are counted by the hashes of their phrases, which are small, and only phrases
whose hash is frequent are looked at. Hashes that collide only let some more of them through.

Documents with the same words are counted together. A phrase that only one such group holds
lies inside the group's whole text, so just the whole text stands for it, and copies of long
documents cost no further rounds.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termlens.functions.text import normalize_terms
from termlens.operators.terms import Stopwords, prepare_stopwords

Stage = Callable[[DataFrame, str], DataFrame]


def content_pieces(text_col: str, stopwords: list[str]) -> F.Column:
    """An array with each content word of a text after the other words right before it."""

    def marked(word: F.Column) -> F.Column:
        content = (F.length(word) >= 2) & (~word.isin(stopwords) if stopwords else F.lit(True))
        return F.concat(word, F.when(content, "\n").otherwise(" "))

    # The last item is what follows the last content word.
    pieces = F.split(F.array_join(F.transform(normalize_terms(text_col, min_length=1), marked), ""), "\n")
    return F.slice(pieces, 1, F.size(pieces) - 1)


def text_groups(docs: DataFrame, stopwords: Stopwords, text_col: str, stage: Stage) -> tuple[DataFrame, DataFrame]:
    """``id, weight, span`` for each group of documents with the same words, and ``id, category, docs`` for its categories.

    ``span`` runs from the first to the last content word; documents with fewer than two such
    words hold no phrase and are left out.
    """
    stop = prepare_stopwords(stopwords)
    if isinstance(stop, DataFrame):
        raise ValueError("phrases take a stopword list of at most 50,000 entries")
    pieces = docs.select("category", content_pieces(text_col, stop).alias("pieces")).where(F.size("pieces") >= 2)
    first = F.substring_index(F.col("pieces")[0], " ", -1)
    span = F.array_join(F.concat(F.array(first), F.slice("pieces", 2, F.size("pieces"))), "\n")
    counted = pieces.groupBy("category", span.alias("span")).agg(F.count(F.lit(1)).alias("docs"))
    groups = counted.groupBy("span").agg(F.sum("docs").alias("weight"), F.collect_list(F.struct("category", "docs")).alias("categories"))
    groups = stage(groups.withColumn("id", F.monotonically_increasing_id()), "text_groups")
    return groups.select("id", "weight", "span"), groups.select("id", F.inline("categories"))


def frequent_pairs(groups: DataFrame, min_docs: int, stage: Stage) -> DataFrame:
    """``id, weight, pos, phrase`` of the phrases with two content words, without most of the rare ones."""
    pieces = F.split("span", "\n")
    # The last piece has none after it.
    pairs = F.zip_with(pieces, F.slice(pieces, 2, F.size(pieces)), lambda piece, after: F.concat(F.substring_index(piece, " ", -1), F.lit(" "), after))
    hashes = F.array_distinct(F.transform(pairs, lambda phrase: F.xxhash64(phrase)))
    counts = groups.select("weight", F.explode(hashes).alias("hash")).groupBy("hash").agg(F.sum("weight").alias("docs"), F.count(F.lit(1)).alias("groups"))
    frequent = stage(counts.where((F.col("docs") >= min_docs) & (F.col("groups") > 1)).select("hash"), "pair_hashes")
    places = groups.select("id", "weight", F.posexplode(pairs).alias("pos", "phrase")).where("phrase IS NOT NULL")
    return places.join(frequent, F.xxhash64("phrase") == F.col("hash"), "left_semi")


def frequent_phrases(groups: DataFrame, min_docs: int, stage: Stage) -> DataFrame:
    """``phrase, id``: the text groups that hold each phrase found in at least ``min_docs`` documents.

    A phrase is left out when a longer one around it is found in as many. ``stage`` stores a
    table under a name and returns the stored one.
    """
    places = frequent_pairs(groups, min_docs, stage).select(
        "*", F.expr("substring(phrase, instr(phrase, ' '))").alias("ending"),
        *(F.lit(None).cast("string").alias(name) for name in ("without_last", "without_first")))
    length, before, closed_phrases, all_phrases = 2, None, [], []
    while True:
        places = stage(places, f"places_{length}")
        held = places.groupBy("phrase", "id").agg(*(F.first(name).alias(name) for name in ("weight", "without_last", "without_first")))
        counts = held.groupBy("phrase").agg(F.sum("weight").alias("docs"), F.count(F.lit(1)).alias("groups"),
                                            *(F.first(name).alias(name) for name in ("without_last", "without_first")))
        counts = stage(counts.where((F.col("docs") >= min_docs) & (F.col("groups") > 1)), f"phrases_{length}")
        if before is not None:
            shorter_places, shorter = before
            around = counts.select("docs", F.explode(F.array("without_last", "without_first")).alias("phrase"))
            closed = shorter.join(around, ["phrase", "docs"], "left_anti")
            closed_phrases.append(shorter_places.select("phrase", "id").distinct().join(closed.select("phrase"), "phrase"))
            all_phrases.append(shorter.select("phrase"))
        if counts.isEmpty():
            break
        kept = places.join(counts.select("phrase"), "phrase", "left_semi")
        # Two neighbouring runs that overlap but for one content word each make a longer one.
        following = Window.partitionBy("id").orderBy("pos")
        after = lambda name: F.lead(name).over(following)
        joined = kept.select("id", "weight", "pos", "phrase", after("pos").alias("next"), after("phrase").alias("next_phrase"), after("ending").alias("ending"))
        before = (places, counts)
        places = joined.where("next = pos + 1").select(
            "id", "weight", "pos", F.concat("phrase", "ending").alias("phrase"), "ending",
            F.col("phrase").alias("without_last"), F.col("next_phrase").alias("without_first"))
        length += 1
    whole = groups.where(F.col("weight") >= min_docs).select(F.translate("span", "\n", " ").alias("phrase"), "id")
    if not all_phrases:
        return whole
    # A whole text that other groups hold too has been looked at above.
    alone = whole.join(functools.reduce(DataFrame.unionByName, all_phrases), "phrase", "left_anti")
    return stage(functools.reduce(DataFrame.unionByName, closed_phrases).unionByName(alone), "phrases")
