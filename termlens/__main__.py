"""Command line: run the term-selection chain, a word count or a report check.

    spark-submit --py-files termlens.zip termlens/__main__.py select-terms REVIEWS STOPWORDS [--k 75]
    python -m termlens word-count TEXT OUT
    python -m termlens check-report REPORT REVIEWS STOPWORDS [--k 75]

REVIEWS is JSON Lines (one review object per line, read strictly: a malformed line or a
review without text fails the job) or a Parquet table when the path ends in
``.parquet``; STOPWORDS is a text file with one word per line. Stages (count table,
totals, scores, top terms and the report) go to a fresh run folder under ``--work-dir``
or the session's checkpoint folder; the report's location is printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.operators.counts import word_count
from termlens.operators.ranking import DEFAULT_K
from termlens.operators.validation import compare_rankings
from termlens.plans.common import spread
from termlens.plans.term_selection import select_terms, select_terms_staged
from termlens.sources.reports import read_report
from termlens.sources.reviews import read_reviews
from termlens.sources.storage import new_run_dir
from termlens.sources.text import read_lines, read_stopwords


def _docs(spark: SparkSession, path: str, category: str, text: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select(F.col(category).alias("category"), F.col(text).alias("text"))
    return read_reviews(spark, path, category, text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="termlens", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    sel = sub.add_parser("select-terms", help="top k chi-squared terms per category, all stages stored")
    sel.add_argument("reviews")
    sel.add_argument("stopwords")
    sel.add_argument("--k", type=int, default=DEFAULT_K)
    sel.add_argument("--category-field", default="category")
    sel.add_argument("--text-field", default="reviewText")
    sel.add_argument("--work-dir", default=None)

    wc = sub.add_parser("word-count", help="raw word count of text files")
    wc.add_argument("text")
    wc.add_argument("out")

    chk = sub.add_parser("check-report", help="compare a stored report with a recomputed ranking")
    chk.add_argument("report")
    chk.add_argument("reviews")
    chk.add_argument("stopwords")
    chk.add_argument("--k", type=int, default=DEFAULT_K)
    chk.add_argument("--category-field", default="category")
    chk.add_argument("--text-field", default="reviewText")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"termlens {args.command}").getOrCreate()

    if args.command == "select-terms":
        docs = spread(_docs(spark, args.reviews, args.category_field, args.text_field))
        run = new_run_dir(spark, "select_terms", args.work_dir)
        top = select_terms_staged(docs, read_stopwords(spark, args.stopwords), run, args.k)
        print(f"{top.count()} ranked terms; report written to {run}/report")
        return 0
    if args.command == "word-count":
        word_count(spread(read_lines(spark, args.text))).write.mode("errorifexists").parquet(args.out)
        print(f"word counts written to {args.out}")
        return 0
    docs = spread(_docs(spark, args.reviews, args.category_field, args.text_field))
    expected = select_terms(docs, read_stopwords(spark, args.stopwords), args.k)
    result = compare_rankings(read_report(spark, args.report), expected)
    bad = result.where(F.col("status") != "match").orderBy("category", "rank")
    failures = bad.count()
    if failures == 0:
        print("all ranks match")
        return 0
    print(f"{failures} ranks differ; first ones:")
    for row in bad.limit(20).collect():
        print(f"  {row['category']} #{row['rank']}: {row['status']} "
              f"(report {row['actual_term']}:{row['actual_chi2']}, recomputed {row['expected_term']}:{row['expected_chi2']})")
    return 1


if __name__ == "__main__":
    sys.exit(main())
