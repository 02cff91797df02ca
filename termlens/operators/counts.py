"""Document counts for term selection.

N (``n_docs``), Nc (``category_docs``), Nt (``term_docs``) and A (``pair_docs``) are
all document counts: a term counts once per document, every document (empty, term-less
or without a category) counts in N and in its category's Nc.

``pair_table`` is the single-scan counter behind the count table: each document
contributes one row per distinct term plus one *marker* row whose term is NULL. After
one aggregation on (category, term), marker rows hold Nc, the sum of the markers is N,
and the term rows hold A; Nt is the sum of A over categories. Partial aggregation
before the shuffle absorbs hot terms and hot categories, so a category holding a third
of the corpus costs no more than its distinct terms per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termlens.functions.text import normalize_terms
from termlens.operators.terms import Stopwords, _keep_term, document_terms, prepare_stopwords, split_words

KIND_TOTAL = "_n_"
KIND_CATEGORY = "_cat_"
KIND_TERM = "_w_"
KIND_PAIR = "_A_"
COUNT_TABLE_SCHEMA = "kind STRING, category STRING, term STRING, docs BIGINT"


def word_count(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """``word, occurrences`` of every raw piece, the empty piece included.

    Case-sensitive, with no stopwords and no length filter. Partial counts per task
    before the shuffle keep hot words (the empty piece, ``the``) from loading one reducer.
    """
    return split_words(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def document_count(docs: DataFrame) -> DataFrame:
    """One row: ``n_docs``, the number of document rows."""
    return docs.agg(F.count(F.lit(1)).alias("n_docs"))


def category_counts(docs: DataFrame, category_col: str = "category") -> DataFrame:
    """``category, category_docs`` per distinct category value, NULL included."""
    return (docs.groupBy(F.col(category_col).alias("category"))
            .agg(F.count(F.lit(1)).alias("category_docs")))


def term_document_frequency(doc_terms: DataFrame) -> DataFrame:
    """``term, term_docs`` from one-row-per-(document, term) input."""
    return doc_terms.groupBy("term").agg(F.count(F.lit(1)).alias("term_docs"))


def category_term_counts(doc_terms: DataFrame) -> DataFrame:
    """``category, term, pair_docs`` from one-row-per-(document, term) input."""
    return doc_terms.groupBy("category", "term").agg(F.count(F.lit(1)).alias("pair_docs"))


def pair_table(docs: DataFrame, stopwords: Stopwords = None, text_col: str = "text",
               category_col: str = "category", min_length: int = 2, by: Sequence[str] = ()) -> DataFrame:
    """``*by, category, term, docs`` with one NULL-term marker row per category (its Nc).

    One scan of the corpus, one shuffle. The NULL category is a group of its own. ``by``
    columns of the documents split the counts further.
    """
    stop = prepare_stopwords(stopwords)
    marker = F.array(F.lit(None).cast("string"))
    rows = docs.select(
        *by, F.col(category_col),
        F.explode(F.concat(F.array_distinct(normalize_terms(text_col, min_length)), marker)).alias("term"))
    if isinstance(stop, DataFrame):
        # A NULL term equals no stopword, so the markers stay.
        rows = rows.join(stop, "term", "left_anti")
    else:
        rows = rows.where(F.col("term").isNull() | _keep_term(F.col("term"), stop))
    return (rows.groupBy(*by, F.col(category_col).alias("category"), "term")
            .agg(F.count(F.lit(1)).alias("docs")))


def count_table_from_pairs(pairs: DataFrame) -> DataFrame:
    """The tagged count table ``kind, category, term, docs`` from ``pair_table`` rows.

    The pairs are dealt by term once. There each term has one entry for each of its
    categories, which are passed on as ``_A_`` rows (``_cat_`` rows for the markers), and
    their sum is the term's ``_w_`` row (the single ``_n_`` row for the markers).
    """
    no_term = F.col("term").isNull()

    def row(if_marker: str, otherwise: str, category: Column, docs: Column) -> Column:
        return F.struct(F.when(no_term, if_marker).otherwise(otherwise).alias("kind"), category.alias("category"), docs.cast("bigint").alias("docs"))

    by_term = pairs.groupBy("term").agg(F.collect_list(F.struct("category", "docs")).alias("entries"), F.sum("docs").alias("total"))
    entries = F.transform("entries", lambda entry: row(KIND_CATEGORY, KIND_PAIR, entry["category"], entry["docs"]))
    total = row(KIND_TOTAL, KIND_TERM, F.lit(None).cast("string"), F.col("total"))
    return by_term.select("term", F.inline(F.concat(entries, F.array(total)))).select("kind", "category", "term", "docs")


def count_table(docs: DataFrame, stopwords: Stopwords = None, text_col: str = "text",
                category_col: str = "category", min_length: int = 2) -> DataFrame:
    """All four count kinds from one scan of the corpus (the counting stage)."""
    return count_table_from_pairs(pair_table(docs, stopwords, text_col, category_col, min_length))


def corpus_totals(counts: DataFrame, require_documents: bool = True) -> DataFrame:
    """One row ``n_docs, category_docs MAP<STRING,BIGINT>`` from a tagged count table.

    The NULL category counts in N but cannot be a map key, so it is left out. The job
    fails when the ``_n_`` total is absent, or (``require_documents``) zero.
    """
    totals = counts.where(F.col("kind").isin(KIND_TOTAL, KIND_CATEGORY))
    agg = totals.agg(
        F.sum(F.when(F.col("kind") == KIND_TOTAL, F.col("docs"))).cast("bigint").alias("n_docs"),
        F.map_from_entries(F.array_sort(F.collect_list(
            F.when((F.col("kind") == KIND_CATEGORY) & F.col("category").isNotNull(),
                   F.struct(F.col("category"), F.col("docs").cast("bigint")))))).alias("category_docs"),
    )
    ok = F.col("n_docs").isNotNull()
    if require_documents:
        ok = ok & (F.col("n_docs") > 0)
    return agg.where(F.when(ok, F.lit(True)).otherwise(
        F.raise_error(F.lit("corpus totals: the document total is missing or zero"))))


def totals_json(totals: DataFrame) -> DataFrame:
    """The totals as one JSON object ``{"n": N, "cat_counts": {category: Nc, ...}}``."""
    return totals.select(F.to_json(F.struct(F.col("n_docs").alias("n"),
                                            F.col("category_docs").alias("cat_counts"))).alias("value"))


def category_totals(counts: DataFrame) -> DataFrame:
    """``category, category_docs, n_docs`` per non-NULL category from a count table.

    N is attached with a window over the totals rows only (one per category plus one),
    a table bounded by the number of categories, not by the corpus.
    """
    rows = counts.where(F.col("kind").isin(KIND_TOTAL, KIND_CATEGORY))
    with_n = rows.withColumn(
        "n_docs", F.max(F.when(F.col("kind") == KIND_TOTAL, F.col("docs"))).over(Window.partitionBy()))
    return with_n.where((F.col("kind") == KIND_CATEGORY) & F.col("category").isNotNull()).select(
        "category", F.col("docs").alias("category_docs"), "n_docs")
