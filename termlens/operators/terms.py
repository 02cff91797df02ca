"""From documents to terms: stopword handling, per-document term sets, raw pieces."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlens.functions.text import normalize_terms, raw_pieces

# Stopword lists up to this many distinct entries are inlined into the plan as a
# hash-set predicate (Catalyst's InSet), which filters tokens inside whole-stage
# codegen. A longer list stays a DataFrame and is removed with an anti-join. Either way the
# corpus is scanned once.
MAX_INLINE_STOPWORDS = 50_000

Stopwords = DataFrame | Iterable[str] | None


def prepare_stopwords(stopwords: Stopwords, term_col: str = "term") -> list[str] | DataFrame:
    """Turn a stopword source into either a bounded Python list or a DataFrame.

    A DataFrame is checked against ``MAX_INLINE_STOPWORDS`` by fetching at most one
    row more than the bound; NULL entries are dropped (``NOT IN`` with a NULL would
    reject every term).
    """
    if stopwords is None:
        return []
    if isinstance(stopwords, DataFrame):
        terms = stopwords.select(F.col(term_col).alias("term")).where(F.col("term").isNotNull())
        sample = terms.distinct().limit(MAX_INLINE_STOPWORDS + 1).collect()
        if len(sample) <= MAX_INLINE_STOPWORDS:
            return sorted(r["term"] for r in sample)
        return terms.distinct()
    return sorted({w for w in stopwords if w is not None})


def _keep_term(term: Column, stop: list[str] | DataFrame) -> Column:
    if isinstance(stop, list) and stop:
        return ~term.isin(stop)
    return F.lit(True)


def remove_stopwords(terms: DataFrame, stopwords: Stopwords, term_col: str = "term") -> DataFrame:
    """Drop rows whose ``term_col`` equals a stopword exactly (case-sensitive).

    A list (or a DataFrame within the inline bound) becomes a hash-set predicate; a
    longer DataFrame is removed with an anti-join.
    """
    stop = prepare_stopwords(stopwords)
    if isinstance(stop, DataFrame):
        return terms.join(stop.withColumnRenamed("term", term_col), term_col, "left_anti")
    return terms.where(_keep_term(F.col(term_col), stop))


def document_terms(docs: DataFrame, stopwords: Stopwords = None, text_col: str = "text",
                   keep: Iterable[str] = ("category",), min_length: int = 2) -> DataFrame:
    """One row per distinct surviving term of each document: ``keep`` columns + ``term``.

    A term counts once per document (document frequency); duplicate documents count
    separately. The distinct step happens inside each row (``array_distinct``) before
    exploding, so no shuffle is needed, and the stopword filter runs on the exploded
    rows inside whole-stage codegen.
    """
    stop = prepare_stopwords(stopwords)
    keep = list(keep)
    exploded = docs.select(*keep, F.explode(F.array_distinct(normalize_terms(text_col, min_length)))
                           .alias("term"))
    return remove_stopwords(exploded, stop).select(*keep, "term")


def term_sets(docs: DataFrame, stopwords: Stopwords = None, text_col: str = "text",
              keep: Iterable[str] = ("category",), min_length: int = 2) -> DataFrame:
    """Each document row with ``terms``: its distinct terms in code-point order.

    Rows are kept one for one (duplicates too); NULL, empty or term-less text gives an
    empty array. With a stopword list within the inline bound this is one projection;
    a longer list is removed with an anti-join on exploded terms, which are then
    regrouped per document under a generated row id (two shuffles).
    """
    stop = prepare_stopwords(stopwords)
    keep = list(keep)
    if isinstance(stop, DataFrame):
        rows = docs.withColumn("_doc", F.monotonically_increasing_id())
        terms = rows.select("_doc", F.explode(F.array_distinct(normalize_terms(text_col, min_length)))
                            .alias("term"))
        sets = (remove_stopwords(terms, stop).groupBy("_doc")
                .agg(F.array_sort(F.collect_list("term")).alias("terms")))
        joined = rows.select("_doc", *keep).join(sets, "_doc", "left")
        return joined.select(*keep, F.coalesce("terms", F.array().cast("array<string>")).alias("terms"))
    kept = F.array_distinct(normalize_terms(text_col, min_length))
    if stop:
        kept = F.filter(kept, lambda t: _keep_term(t, stop))
    return docs.select(*keep, F.array_sort(kept).alias("terms"))


def split_words(lines: DataFrame, text_col: str = "line", keep: Iterable[str] = (),
                with_position: bool = False) -> DataFrame:
    """One row per raw piece of each text: case, repeats and empty pieces kept.

    With ``with_position`` the 0-based position of the piece is returned as ``pos``.
    NULL text yields no rows.
    """
    keep = list(keep)
    if with_position:
        return lines.select(*keep, F.posexplode(raw_pieces(text_col)).alias("pos", "word"))
    return lines.select(*keep, F.explode(raw_pieces(text_col)).alias("word"))
