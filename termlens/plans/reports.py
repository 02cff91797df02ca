"""Jobs over stored reports.

``tables_dir`` holds ``report_lines.parquet`` (``run_id``, ``line_no``, ``line``): the
report files of earlier runs, one row per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.operators.validation import compare_rankings
from termlens.plans.common import table
from termlens.plans.reviews import _top
from termlens.sources.reports import parse_dictionary, parse_report

EXPECTED_RUN = "run-2014-07-24T0112"
ACTUAL_RUN = "run-2014-07-25T2240"
DEVSET_RUN = "run-devset-0003"


def _report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "report_lines").select("run_id", "line_no", "line")


def stored_report_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored report back as ``run_id, category, rank, term, chi2``."""
    return parse_report(_report_lines(spark, tables_dir), ["run_id"])


def stored_report_dictionaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dictionary line of every stored report as ``run_id, term`` rows."""
    return parse_dictionary(_report_lines(spark, tables_dir), ["run_id"])


def _run_ranking(spark: SparkSession, tables_dir: str, run_id: str) -> DataFrame:
    lines = _report_lines(spark, tables_dir).where(F.col("run_id") == run_id)
    return parse_report(lines)


def compare_stored_runs(spark: SparkSession, tables_dir: str, expected_run: str = EXPECTED_RUN,
                        actual_run: str = ACTUAL_RUN) -> DataFrame:
    """Two stored reports compared rank by rank, every (category, rank) with a status."""
    return compare_rankings(_run_ranking(spark, tables_dir, actual_run),
                            _run_ranking(spark, tables_dir, expected_run))


def devset_check(spark: SparkSession, tables_dir: str, run_id: str = DEVSET_RUN) -> DataFrame:
    """A stored report checked against the ranking recomputed from the review corpus."""
    return compare_rankings(_run_ranking(spark, tables_dir, run_id), _top(spark, tables_dir))
