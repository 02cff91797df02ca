"""Jobs over the landing feed of JSON Lines review files.

``tables_dir`` holds ``review_lines.parquet``: one row per delivered line with
``line_id`` (unique per delivery), ``file_name``, ``line_no``, ``landed_at`` and the raw
``line``. A file delivered again repeats its lines under the same ``file_name`` and
``line_no`` with a new ``line_id`` and ``landed_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.operators.counts import COUNT_TABLE_SCHEMA, count_table
from termlens.operators.feed import load_reviews, loadable, quarantine, strict_reviews
from termlens.operators.ranking import DEFAULT_K
from termlens.plans.common import spread, table
from termlens.plans.reviews import corpus, stopwords_table
from termlens.plans.term_selection import select_from_counts, store_count_table
from termlens.sources.storage import new_run_dir, read_stage, stage_table

DELIVERY_COLUMNS = ["line_id", "file_name", "line_no", "landed_at"]
LOADED_FIELDS = ["reviewerID", "asin", "overall", "unixReviewTime", "category", "reviewText"]
LINE_KEY = ["file_name", "line_no"]
FIRST_DELIVERY = ["landed_at", "line_id"]


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(table(spark, tables_dir, "review_lines").select(*DELIVERY_COLUMNS, "line"))


def clean_reviews(lines: DataFrame) -> DataFrame:
    """Valid lines, each (file, line number) once, with the typed review fields."""
    return load_reviews(lines, LOADED_FIELDS, LINE_KEY, FIRST_DELIVERY, DELIVERY_COLUMNS)


def set_aside_bad_lines(lines: DataFrame, path: str) -> DataFrame:
    """Store the lines that cannot be loaded, with their reasons, at the new ``path``; returns all others."""
    stage_table(quarantine(lines, DELIVERY_COLUMNS), path)
    return loadable(lines)


def review_feed_strict_read(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """``category, reviewText`` of every non-blank line, read strictly once bad lines are set aside."""
    run = new_run_dir(spark, "review_feed_strict_read", work_dir)
    lines = set_aside_bad_lines(feed_lines(spark, tables_dir), f"{run}/quarantine")
    return strict_reviews(lines, ["category", "reviewText"])


def landed_once(lines: DataFrame) -> DataFrame:
    """The raw ``line`` of each review that ``clean_reviews`` keeps."""
    return load_reviews(lines, [], LINE_KEY, FIRST_DELIVERY, [*DELIVERY_COLUMNS, "line"]).select("line")


def review_feed_quarantine(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every delivery of a line that cannot be loaded, with its reason; stored as a table."""
    run = new_run_dir(spark, "review_feed_quarantine", work_dir)
    return stage_table(quarantine(feed_lines(spark, tables_dir), DELIVERY_COLUMNS), f"{run}/quarantine")


def review_feed_load(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Clean review table from the feed; bad lines go to a quarantine table next to it."""
    run = new_run_dir(spark, "review_feed_load", work_dir)
    lines = feed_lines(spark, tables_dir)
    stage_table(quarantine(lines, DELIVERY_COLUMNS), f"{run}/quarantine")
    return stage_table(clean_reviews(lines), f"{run}/reviews")


def count_table_upsert(spark: SparkSession, tables_dir: str, counts_path: str | None = None,
                       work_dir: str | None = None) -> DataFrame:
    """The stored count table of the review corpus with the counts of newly landed reviews added.

    ``counts_path`` is the corpus's count table as stored by an earlier run; the corpus isn't
    read then. Unless given, it is counted first. Every run starts from these counts and adds
    all clean reviews of the feed, so running it again counts nothing twice.
    """
    stop = stopwords_table(spark, tables_dir)
    run = new_run_dir(spark, "count_table_upsert", work_dir)
    if counts_path is None:
        counts_path = f"{run}/corpus-counts"
        store_count_table(corpus(spark, tables_dir), stop, counts_path)
    landed = clean_reviews(feed_lines(spark, tables_dir)).select("category", F.col("reviewText").alias("text"))
    both = read_stage(spark, counts_path, COUNT_TABLE_SCHEMA).unionByName(count_table(landed, stop))
    merged = both.groupBy("kind", "category", "term").agg(F.sum("docs").alias("docs"))
    return stage_table(merged, f"{run}/counts", partition_by=["kind"])


def merged_corpus_term_selection(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, counts_path: str | None = None,
                                 work_dir: str | None = None) -> DataFrame:
    """Top k terms per category from the merged count table alone."""
    counts = count_table_upsert(spark, tables_dir, counts_path, work_dir)
    run = new_run_dir(spark, "merged_corpus_term_selection", work_dir)
    return select_from_counts(counts, None, run, k)
