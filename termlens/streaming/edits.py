"""Term selection over a feed of reviews that their authors edit.

Reviews by the same reviewer of the same product are versions of one review, and only the
newest counts: by review time, then by landing time, then by ``line_id``. Two streams run one
after the other, each with its own checkpoint:

1. ``start_landed_once_stream`` passes on the first delivery of each valid line.
2. ``start_edited_review_stream`` looks up which version of each landed review counts. A newer
   one takes the counts of the old one back and adds its own.

What earlier batches have seen lies in tables on shared storage, one folder for each batch. Both
streams compare a batch with them by joins, so no machine holds the state of the feed in memory.
A batch that is written again after a failure looks at earlier batches only and repeats the same rows
under the same number, so they count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termlens.functions.text import normalize_terms
from termlens.operators.counts import count_table_from_pairs
from termlens.operators.feed import classify_lines, review_columns
from termlens.operators.ranking import DEFAULT_K, top_terms
from termlens.operators.scoring import chi_squared, pair_statistics_from_counts
from termlens.operators.terms import Stopwords, prepare_stopwords, remove_stopwords
from termlens.streaming.feed import REVIEW_LINES_SCHEMA, _start

CHANGES_SCHEMA = "category STRING, term STRING, docs BIGINT, batch BIGINT"
VERSION = ["reviewed", "landed", "line_id", "category", "terms"]
VERSIONS_SCHEMA = ("review STRING, version STRUCT<reviewed: BIGINT, landed: BIGINT, line_id: BIGINT, category: STRING, terms: ARRAY<STRING>>, "
                   "batch BIGINT")
NO_TIME = -(1 << 63)


def start_landed_once_stream(spark: SparkSession, landing_path: str, once_path: str, checkpoint_path: str,
                             max_files_per_trigger: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Write each valid line of the feed to ``once_path``, once however often its file is delivered."""
    landing = spark.readStream.schema(REVIEW_LINES_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_path)
    valid = classify_lines(landing).where(~F.col("blank") & F.col("reason").isNull()).select(*landing.columns)

    def process(lines: DataFrame, batch: int) -> None:
        deliveries = Window.partitionBy("file_name", "line_no").orderBy("landed_at", "line_id")
        first = lines.withColumn("nth", F.row_number().over(deliveries)).where("nth = 1").drop("nth")
        if batch:
            stored = lines.sparkSession.read.schema(f"{REVIEW_LINES_SCHEMA}, batch BIGINT").parquet(once_path)
            seen = stored.where(F.col("batch") < batch).select(F.col("file_name").alias("seen_file"), F.col("line_no").alias("seen_no"))
            first = first.join(seen, F.expr("file_name <=> seen_file AND line_no <=> seen_no"), "left_anti")
        first.write.mode("append").parquet(f"{once_path}/batch={batch}")

    return _start(valid, process, checkpoint_path, available_now)


def current_pairs(spark: SparkSession, changes_path: str) -> DataFrame:
    """``category, term, docs`` over the counting versions, with one NULL-term row per category."""
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(changes_path)
    once = changes.groupBy("batch", "category", "term").agg(F.first("docs").alias("docs"))
    return once.groupBy("category", "term").agg(F.sum("docs").alias("docs")).where("docs > 0")


def replaced_versions(versions: DataFrame, batch: int) -> DataFrame:
    """``category, terms, docs`` of the versions that count since ``batch`` (1) and of those that they replace (-1)."""
    new = versions.where(F.col("batch") == batch)
    earlier = versions.where(F.col("batch") < batch).join(new.select("review"), "review", "left_semi")
    newest = new.unionByName(earlier).groupBy("review").agg(
        F.max(F.when(F.col("batch") == batch, F.col("version"))).alias("new"), F.max(F.when(F.col("batch") < batch, F.col("version"))).alias("old"))
    changed = newest.where("old IS NULL OR new > old")
    change = lambda version, docs: F.struct(F.col(version)["category"].alias("category"), F.col(version)["terms"].alias("terms"), F.lit(docs).alias("docs"))
    both = F.when(F.col("old").isNull(), F.array(change("new", 1))).otherwise(F.array(change("new", 1), change("old", -1)))
    return changed.select(F.inline(both))


def start_edited_review_stream(spark: SparkSession, once_path: str, stopwords: Stopwords, changes_path: str, ranking_path: str,
                               checkpoint_path: str, k: int = DEFAULT_K, max_files_per_trigger: int = 1000,
                               available_now: bool = True) -> StreamingQuery:
    """Keep the top k terms per category current over the newest version of each review.

    The ranking is written to ``ranking_path`` after every batch (``streaming.feed.current_ranking``
    reads it), the versions next to the progress in ``checkpoint_path``. A review without reviewer
    or product is no version of another.
    """
    stop = prepare_stopwords(stopwords)
    lines = spark.readStream.schema(REVIEW_LINES_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(once_path)
    reviews = classify_lines(lines).select(
        "line_id", "landed_at", *review_columns(["reviewerID", "asin", "unixReviewTime", "category", "reviewText"]))
    same = F.when(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull(), F.to_json(F.struct("reviewerID", "asin")))
    versions = reviews.select(
        F.coalesce(same, F.to_json(F.struct("line_id"))).alias("review"),
        F.coalesce("unixReviewTime", F.lit(NO_TIME)).alias("reviewed"), F.unix_micros("landed_at").alias("landed"), "line_id",
        "category", F.array_distinct(normalize_terms("reviewText")).alias("terms")).select("review", F.struct(*VERSION).alias("version"))
    versions_path = f"{checkpoint_path}/versions"

    def process(landed: DataFrame, batch: int) -> None:
        landed.groupBy("review").agg(F.max("version").alias("version")).write.mode("append").parquet(f"{versions_path}/batch={batch}")
        changes = replaced_versions(spark.read.schema(VERSIONS_SCHEMA).parquet(versions_path), batch)
        marker = F.array(F.lit(None).cast("string"))
        terms = changes.select("category", F.explode(F.concat("terms", marker)).alias("term"), "docs")
        counts = terms.groupBy("category", "term").agg(F.sum("docs").alias("docs")).where("docs != 0")
        counts.write.mode("append").parquet(f"{changes_path}/batch={batch}")
        stats = pair_statistics_from_counts(count_table_from_pairs(current_pairs(spark, changes_path)))
        top_terms(chi_squared(remove_stopwords(stats, stop)), k).write.mode("append").parquet(f"{ranking_path}/batch={batch}")

    return _start(versions, process, checkpoint_path, available_now)
