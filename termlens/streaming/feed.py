"""Streaming versions of the counting jobs, for files that keep landing.

The running counts are Spark's own streaming state, kept with the progress in the query's
checkpoint folder on shared storage. Each batch appends the counts that it changed, as new
totals, to a Parquet folder. Counts never fall, so the highest total of a key is its current
one, and a batch that is written again after a failure changes nothing.

Redelivered feed lines are recognised by ``(file_name, line_no)``; the state keeps every key
seen, with no watermark, because files may land hundreds of days late and must still be
counted once. Use a disk-backed state store (RocksDB) for large feeds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termlens.operators.counts import count_table_from_pairs, pair_table, word_count
from termlens.operators.feed import classify_lines, quarantine, review_columns
from termlens.operators.ranking import DEFAULT_K, top_terms
from termlens.operators.scoring import chi_squared, pair_statistics_from_counts
from termlens.operators.terms import Stopwords, prepare_stopwords

REVIEW_LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_no INT, landed_at TIMESTAMP, line STRING"
TEXT_LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_no INT, line STRING"
DELIVERY = ["line_id", "file_name", "line_no", "landed_at"]
PAIRS_SCHEMA = "category STRING, term STRING, docs BIGINT"
WORDS_SCHEMA = "word STRING, occurrences BIGINT"


def _file_stream(spark: SparkSession, path: str, schema: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def _start(counts: DataFrame, process: Callable[[DataFrame, int], None], checkpoint_path: str, available_now: bool) -> StreamingQuery:
    writer = counts.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _current(spark: SparkSession, path: str, schema: str, count: str) -> DataFrame:
    totals = spark.read.schema(schema).parquet(path)
    return totals.groupBy(*(name for name in totals.columns if name != count)).agg(F.max(count).alias(count))


def current_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The count table ``kind, category, term, docs`` of all reviews counted so far."""
    return count_table_from_pairs(_current(spark, counts_path, PAIRS_SCHEMA, "docs"))


def current_words(spark: SparkSession, counts_path: str) -> DataFrame:
    """``word, occurrences`` in all lines counted so far."""
    return _current(spark, counts_path, WORDS_SCHEMA, "occurrences")


def current_ranking(spark: SparkSession, ranking_path: str) -> DataFrame:
    """The ranking written after the last batch."""
    rankings = spark.read.parquet(ranking_path)
    newest = rankings.agg(F.max("batch")).first()[0]
    return rankings.where(F.col("batch") == newest).drop("batch").distinct()


def start_feed_count_stream(spark: SparkSession, landing_path: str, stopwords: Stopwords, counts_path: str,
                            checkpoint_path: str, ranking_path: str | None = None, k: int = DEFAULT_K,
                            max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the counts behind the review count table current (see ``current_counts``).

    With ``ranking_path`` the top k terms per category are written there after every batch
    (see ``current_ranking``). Blank and bad lines are passed over.
    """
    lines = classify_lines(_file_stream(spark, landing_path, REVIEW_LINES_SCHEMA, max_files_per_trigger))
    valid = lines.where(~F.col("blank") & F.col("reason").isNull()).dropDuplicates(["file_name", "line_no"])
    counts = pair_table(valid.select(*review_columns(["category", "reviewText"])), prepare_stopwords(stopwords), "reviewText")

    def process(changed: DataFrame, batch: int) -> None:
        changed.write.mode("append").parquet(counts_path)
        if ranking_path:
            ranking = top_terms(chi_squared(pair_statistics_from_counts(current_counts(spark, counts_path))), k)
            ranking.write.mode("append").parquet(f"{ranking_path}/batch={batch}")

    return _start(counts, process, checkpoint_path, available_now)


def start_quarantine_stream(spark: SparkSession, landing_path: str, quarantine_path: str, checkpoint_path: str,
                            available_now: bool = True) -> StreamingQuery:
    """Write every landed line that cannot be loaded, with its reason, to Parquet files, each once."""
    bad = quarantine(_file_stream(spark, landing_path, REVIEW_LINES_SCHEMA, None), DELIVERY)
    writer = bad.writeStream.format("parquet").option("path", quarantine_path).option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_word_count_stream(spark: SparkSession, landing_path: str, counts_path: str, checkpoint_path: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep raw word counts of landing text-line files current (see ``current_words``)."""
    lines = _file_stream(spark, landing_path, TEXT_LINES_SCHEMA, max_files_per_trigger)
    return _start(word_count(lines.select("line")), lambda changed, _: changed.write.mode("append").parquet(counts_path),
                  checkpoint_path, available_now)
