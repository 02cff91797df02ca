"""Jobs over a review corpus table and a stopword-file table.

Every job takes ``(spark, tables_dir)``: ``tables_dir`` holds ``reviews.parquet``
(``category``, ``reviewText`` and the other review fields) and ``stopword_lines.parquet``
(``line_no``, ``line``: the lines of a stopword file). Jobs that store stages take an
optional ``work_dir`` and otherwise use the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termlens.functions.formatting import python_float_repr
from termlens.operators import counts as C
from termlens.operators.complementary import complementary_terms
from termlens.operators.ranking import (
    DEFAULT_K,
    arrival_order_report,
    merged_dictionary,
    ranked_term_lists,
    report_lines,
    top_terms,
)
from termlens.operators.phrases import frequent_phrases, text_groups
from termlens.operators.scoring import (
    category_totals_of,
    chi_squared,
    contingency_table,
    exact_chi_squared,
    join_category_totals,
    join_term_totals,
    pair_statistics,
    pair_statistics_from_counts,
    share_exprs,
)
from termlens.operators.significance import significant_pairs, tested_pairs
from termlens.operators.stability import in_blocks, redrawn_ranks
from termlens.operators.terms import document_terms, split_words, term_sets
from termlens.plans.common import spread, table
from termlens.plans.term_selection import (
    TOTALS_SCHEMA,
    select_from_counts,
    select_terms,
    select_terms_staged,
    store_count_table,
    store_totals,
)
from termlens.sources.reports import write_report
from termlens.sources.reviews import read_reviews
from termlens.sources.storage import new_run_dir, read_stage, stage_table
from termlens.sources.text import read_stopwords
from termlens.sources.text import stopword_set as stopword_set_of


def reviews_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    return spark.read.parquet(path) if path else table(spark, tables_dir, "reviews")


def stopwords_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    lines = spark.read.parquet(path) if path else table(spark, tables_dir, "stopword_lines")
    return stopword_set_of(lines)


def corpus(spark: SparkSession, tables_dir: str, category_col: str = "category",
           text_col: str = "reviewText", path: str | None = None) -> DataFrame:
    """``category, text`` documents, spread over all task slots."""
    reviews = reviews_table(spark, tables_dir, path)
    return spread(reviews.select(F.col(category_col).alias("category"), F.col(text_col).alias("text")))


def stopword_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stopword file as a distinct, case-kept ``term`` set."""
    return stopwords_table(spark, tables_dir)


# DuckDB SQL stating what review_term_sets returns (used by the test suite).
REVIEW_TERM_SETS_SQL = """
WITH stop AS (
    SELECT list(DISTINCT regexp_replace(line, '^\\s+|\\s+$', '', 'g')) AS terms
    FROM stopword_lines
    WHERE regexp_replace(line, '^\\s+|\\s+$', '', 'g') <> ''
)
SELECT reviewerID, asin, unixReviewTime, category,
       list_sort(list_distinct(list_filter(
           list_transform(regexp_split_to_array(coalesce(reviewText, ''), '[^a-zA-Z<>^|]+'), lambda x: lower(x)),
           lambda x: length(x) >= 2 AND NOT list_contains(stop.terms, x)))) AS terms
FROM reviews CROSS JOIN stop
"""


def review_term_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review row with the distinct terms of its text in code-point order."""
    reviews = spread(reviews_table(spark, tables_dir).select(
        "reviewerID", "asin", "unixReviewTime", "category", "reviewText"))
    return term_sets(reviews, stopwords_table(spark, tables_dir), text_col="reviewText",
                     keep=["reviewerID", "asin", "unixReviewTime", "category"])


def review_document_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N: the number of review rows (empty and category-less reviews included)."""
    return C.document_count(reviews_table(spark, tables_dir).select("category"))


def review_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nc: reviews per exact category value, the NULL category included."""
    return C.category_counts(reviews_table(spark, tables_dir).select("category"))


def review_term_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nt: reviews containing each term, over every category."""
    terms = document_terms(corpus(spark, tables_dir), stopwords_table(spark, tables_dir), keep=[])
    return C.term_document_frequency(terms)


def review_category_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A: reviews of each category containing each term (NULL category included)."""
    terms = document_terms(corpus(spark, tables_dir), stopwords_table(spark, tables_dir))
    return C.category_term_counts(terms)


def review_count_table(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The counting stage: all four count kinds from one scan, stored for the next stage."""
    run = new_run_dir(spark, "review_count_table", work_dir)
    return store_count_table(corpus(spark, tables_dir), stopwords_table(spark, tables_dir), f"{run}/counts")


# DuckDB SQL stating what review_corpus_totals returns (used by the test suite).
REVIEW_CORPUS_TOTALS_SQL = """
SELECT (SELECT count(*) FROM reviews)::BIGINT AS n_docs,
       map_from_entries(list((category, docs) ORDER BY category)) AS category_docs
FROM (SELECT category, count(*)::BIGINT AS docs FROM reviews WHERE category IS NOT NULL GROUP BY category)
"""


def review_corpus_totals(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """N and the map of Nc per non-NULL category; exported as one JSON object.

    Fails on an empty corpus. Needs only the category column, not the text.
    """
    reviews = reviews_table(spark, tables_dir).select("category")
    nc = C.category_counts(reviews)
    counts = nc.select(F.lit(C.KIND_CATEGORY).alias("kind"), "category", F.lit(None).cast("string").alias("term"),
                       F.col("category_docs").alias("docs"))
    n = nc.agg(F.sum("category_docs").alias("docs")).select(
        F.lit(C.KIND_TOTAL).alias("kind"), F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("string").alias("term"), F.col("docs").cast("bigint").alias("docs"))
    counts = counts.unionByName(n.where(F.col("docs").isNotNull()))
    run = new_run_dir(spark, "review_corpus_totals", work_dir)
    store_totals(counts, f"{run}/totals")
    stored = spark.read.schema(TOTALS_SCHEMA).json(f"{run}/totals")
    return stored.select(F.col("n").alias("n_docs"), F.col("cat_counts").alias("category_docs"))


def _pair_statistics(spark: SparkSession, tables_dir: str, category_col: str = "category",
                     text_col: str = "reviewText") -> DataFrame:
    docs = corpus(spark, tables_dir, category_col, text_col)
    return pair_statistics(docs, stopwords_table(spark, tables_dir))


def review_contingency_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2x2 table of every scored pair (zero-denominator pairs kept)."""
    return contingency_table(_pair_statistics(spark, tables_dir))


def review_pair_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-squared of every (category, term) pair, one category against the rest."""
    return chi_squared(_pair_statistics(spark, tables_dir))


def review_term_selection(spark: SparkSession, tables_dir: str, reviews_path: str | None = None,
                          stopwords_path: str | None = None, k: int = DEFAULT_K,
                          work_dir: str | None = None) -> DataFrame:
    """Top k terms per category, storing counts, totals, scores, top terms and the report.

    ``reviews_path`` and ``stopwords_path`` default to the folder's ``reviews`` and
    ``stopword_lines`` tables.
    """
    docs = corpus(spark, tables_dir, path=reviews_path)
    stop = stopwords_table(spark, tables_dir, stopwords_path)
    run = new_run_dir(spark, "review_term_selection", work_dir)
    return select_terms_staged(docs, stop, run, k)


def review_files_term_selection(spark: SparkSession, folder: str, reviews: str = "reviews.jsonl",
                                stopwords: str = "stopwords.txt", k: int = DEFAULT_K,
                                work_dir: str | None = None) -> DataFrame:
    """Top k terms per category from the JSON Lines files and the stopword file in ``folder``.

    ``reviews`` and ``stopwords`` are files or folders of files. A malformed line or a
    review without text fails the job. All stages and the report are stored.
    """
    docs = spread(read_reviews(spark, f"{folder}/{reviews}"))
    run = new_run_dir(spark, "review_files_term_selection", work_dir)
    return select_terms_staged(docs, read_stopwords(spark, f"{folder}/{stopwords}"), run, k)


def stored_counts_term_selection(spark: SparkSession, tables_dir: str, counts_path: str | None = None,
                                 k: int = DEFAULT_K, work_dir: str | None = None) -> DataFrame:
    """Top k terms per category from a stored count table, without the stopwords now in force.

    A stopword never changes another term's score, so after words were added to the list
    the reviews need not be read again. ``counts_path`` is a count table stored earlier,
    at best without stopwords; unless given, one is counted from the reviews first.
    """
    run = new_run_dir(spark, "stored_counts_term_selection", work_dir)
    if counts_path is None:
        counts_path = f"{run}/counts"
        store_count_table(corpus(spark, tables_dir), None, counts_path)
    counts = read_stage(spark, counts_path, C.COUNT_TABLE_SCHEMA)
    return select_from_counts(counts, stopwords_table(spark, tables_dir), run, k)


def significant_category_terms(spark: SparkSession, tables_dir: str, rate: float = 0.05,
                               work_dir: str | None = None) -> DataFrame:
    """Every pair whose association is significant at a false discovery rate of ``rate``.

    Pairs expected in fewer than five reviews in some cell of their table are not tested.
    """
    run = new_run_dir(spark, "significant_category_terms", work_dir)
    return significant_pairs(stage_table(tested_pairs(_pair_statistics(spark, tables_dir)), f"{run}/tested"), rate)


def _top(spark: SparkSession, tables_dir: str, category_col: str = "category",
         text_col: str = "reviewText", positive_only: bool = False, k: int = DEFAULT_K) -> DataFrame:
    docs = corpus(spark, tables_dir, category_col, text_col)
    stats = pair_statistics(docs, stopwords_table(spark, tables_dir))
    return top_terms(chi_squared(stats, positive_only), k)


def ranked_lists_sql(ranking_sql: str) -> str:
    """DuckDB SQL of the ranked lists over a ranking query (used by the test suite)."""
    return f"""
SELECT category, list({{'rank': rank, 'term': term, 'chi2': chi2}} ORDER BY rank) AS terms
FROM ({ranking_sql}) ranking
GROUP BY category
"""


def review_ranked_term_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One array of up to k (rank, term, chi2) entries per category, in rank order."""
    return ranked_term_lists(_top(spark, tables_dir))


def review_merged_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every term selected in the top k of any category, once."""
    return merged_dictionary(_top(spark, tables_dir))


def review_report_lines(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The text report; written as one ordered text file and returned as rows."""
    run = new_run_dir(spark, "review_report_lines", work_dir)
    lines = stage_table(report_lines(_top(spark, tables_dir)), f"{run}/report_lines")
    write_report(lines, f"{run}/report")
    return lines


def positive_association_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top k terms per category among terms over-represented in the category."""
    return _top(spark, tables_dir, positive_only=True)


def rating_term_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top k terms per star rating (the rating is the category)."""
    docs = spread(reviews_table(spark, tables_dir).select(
        F.col("overall").alias("category"), F.col("reviewText").alias("text")))
    top = select_terms(docs, stopwords_table(spark, tables_dir))
    return top.select(F.col("category").alias("rating"), "rank", "term", "chi2")


def summary_term_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top k terms per category in the review titles (``summary``)."""
    return _top(spark, tables_dir, text_col="summary")


def review_text_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw word count over review bodies, each text one unit (line breaks delimit)."""
    texts = spread(reviews_table(spark, tables_dir).select("reviewText"))
    words = split_words(texts, "reviewText")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def reference_order_report(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The report laid out the way Python report tooling writes it, byte for byte.

    Scores are exact fractions rounded once and print as Python's ``repr`` does; ties at
    the cut go to the smaller term; each category line gets a single pass of adjacent swaps
    among scores within 1e-9 (which orders a pair of ties but not a longer run).
    """
    run = new_run_dir(spark, "reference_order_report", work_dir)
    top = top_terms(exact_chi_squared(_pair_statistics(spark, tables_dir)))
    lines = stage_table(arrival_order_report(stage_table(top, f"{run}/top_terms"), python_float_repr), f"{run}/report_lines")
    write_report(lines, f"{run}/report")
    return lines


def category_term_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top 75 terms per category with the shares behind their scores.

    For each selected term: ``category_share`` (reviews of the category holding it),
    ``rest_share`` (other reviews holding it) and ``lift`` = their ratio, so a reader can
    see whether a term ranks high for being frequent in the category or for being rare
    there.
    """
    scores = chi_squared(_pair_statistics(spark, tables_dir), extra=share_exprs())
    return top_terms(scores, extra_cols=["category_share", "rest_share", "lift"])


def category_phrases(spark: SparkSession, tables_dir: str, min_docs: int = 5, k: int = DEFAULT_K,
                     work_dir: str | None = None) -> DataFrame:
    """The k phrases of each category, of two words or more, that set it apart most.

    Phrases are scored like terms, each once per review. Only those in at least ``min_docs``
    reviews count, and none that a longer one found in as many contains.
    """
    run = new_run_dir(spark, "category_phrases", work_dir)
    stage = lambda df, name: stage_table(df, f"{run}/{name}")
    docs = corpus(spark, tables_dir)
    groups, categories = text_groups(docs, stopwords_table(spark, tables_dir), "text", stage)
    held = frequent_phrases(groups, min_docs, stage).withColumnRenamed("phrase", "term")
    pairs = held.join(categories, "id").groupBy("category", "term").agg(F.sum("docs").alias("pair_docs"))
    stats = join_category_totals(join_term_totals(pairs).where("category is not null"), category_totals_of(docs))
    top = top_terms(chi_squared(stats, extra=[F.col("pair_docs")]), k, extra_cols=["pair_docs"])
    return top.select("category", "rank", F.col("term").alias("phrase"), "pair_docs", "chi2")


def term_rank_stability(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, redraws: int = 400,
                        work_dir: str | None = None) -> DataFrame:
    """How firm each rank of the term selection is, had other reviews been collected.

    ``kept_share`` is the share of redraws of the corpus in which the term is selected again;
    it then ranks from ``rank_low`` to ``rank_high`` in the middle four fifths, k + 1 meaning
    not selected. The reviews are read once for all redraws.
    """
    run = new_run_dir(spark, "term_rank_stability", work_dir)
    counts = C.pair_table(in_blocks(corpus(spark, tables_dir)), stopwords_table(spark, tables_dir), by=["block"])
    counts = stage_table(counts.select("category", "term", "block", F.col("docs").cast("bigint").alias("docs")), f"{run}/block_counts")
    table = C.count_table_from_pairs(counts.groupBy("category", "term").agg(F.sum("docs").alias("docs")))
    top = top_terms(chi_squared(pair_statistics_from_counts(table)), k)
    ranks = redrawn_ranks(counts, k, redraws)
    never = {"kept_share": 0.0, "rank_low": k + 1, "rank_high": k + 1}
    return top.join(ranks, ["category", "term"], "left").fillna(never).select("category", "rank", "term", *never)


def complementary_term_selection(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, work_dir: str | None = None) -> DataFrame:
    """The k terms that together tell the categories apart best, as a compact feature list.

    No term repeats what another says: of terms found in the same reviews, only one is chosen.
    """
    run = new_run_dir(spark, "complementary_term_selection", work_dir)
    sets = term_sets(corpus(spark, tables_dir), stopwords_table(spark, tables_dir))
    chosen = complementary_terms(sets, lambda df, name: stage_table(df, f"{run}/{name}"), k)
    rows = [(position, term, information) for position, (term, information) in enumerate(chosen, 1)]
    return spark.createDataFrame(rows, "position int, term string, information double")


def selected_term_examples(spark: SparkSession, tables_dir: str, examples: int = 3, k: int = DEFAULT_K) -> DataFrame:
    """The most helpful reviews that show each selected term in use.

    For every selected term up to ``examples`` different reviews of its category that contain
    it: those with the most helpful votes first, then the newest.
    """
    top = _top(spark, tables_dir, k=k).select("category", F.col("rank").alias("term_rank"), "term")
    votes = F.coalesce(F.get("helpful", F.lit(0)), F.lit(0)).cast("bigint").alias("votes")
    shown = ["votes", "unixReviewTime", "reviewerID", "asin", "reviewText"]
    reviews = spread(reviews_table(spark, tables_dir).select("category", votes, *shown[1:]))
    # Terms are matched over short rows; the texts join the few chosen reviews afterwards.
    keyed = reviews.where("category is not null").withColumn("text_key", F.sha2("reviewText", 256))
    order = [F.desc("votes"), F.desc("unixReviewTime"), "reviewerID", "asin"]
    terms = document_terms(keyed, None, "reviewText", keep=["category", *shown[:4], "text_key"])
    held = terms.join(top, ["category", "term"]).distinct()
    # Reviews that differ in their text alone share a rank, so all of them stay for the last choice.
    near = Window.partitionBy("category", "term_rank").orderBy(*order)
    held = held.withColumn("nth", F.rank().over(near)).where(F.col("nth") <= examples).drop("nth")
    texts = keyed.select("text_key", "reviewText").join(held.select("text_key").distinct(), "text_key", "left_semi").distinct()
    last = Window.partitionBy("category", "term_rank").orderBy(*order, "reviewText")
    chosen = held.join(texts, "text_key").withColumn("example", F.row_number().over(last)).where(F.col("example") <= examples)
    return chosen.select("category", "term_rank", "term", "example", *shown)


def review_year(col: str = "unixReviewTime") -> F.Column:
    """Calendar year (UTC) of an epoch-seconds column, independent of the session time zone."""
    return F.year(F.date_from_unix_date(F.floor(F.col(col) / 86400).cast("int")))


def term_selection_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 75 terms per category within each review year.

    Each year is treated as its own corpus: N, Nc, Nt and A count that year's reviews,
    so the ranking shows how the vocabulary that sets a category apart shifts over time.
    Every count is partitioned by year as well, so no step holds more than one year's
    rows for one key.
    """
    reviews = reviews_table(spark, tables_dir)
    docs = spread(reviews.select(review_year().alias("year"), "category", F.col("reviewText").alias("text")))
    stats = pair_statistics(docs, stopwords_table(spark, tables_dir), by=["year"])
    return top_terms(chi_squared(stats, by=["year"]), by=["year"])
