"""Top-k terms per category, ranked lists, the merged dictionary and the text report.

Ranking is by score descending with ties broken by term ascending (code-point order),
numbered with ``row_number`` so that a cut at k is exact even among equal scores. The
``row_number() <= k`` filter lets Spark put a per-task limit before the shuffle
(``WindowGroupLimit``), so each task sends at most k rows per category and a hot
category does not flood one reducer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termlens.functions.formatting import fixed_decimals, score_text

DEFAULT_K = 75


def top_terms(scores: DataFrame, k: int = DEFAULT_K, group_col: str = "category",
              score_col: str = "chi2", term_col: str = "term", extra_cols: list[str] = (),
              by: list[str] = ()) -> DataFrame:
    """``*by, group, rank INT, term, score``: the k best terms of each group, or all if fewer.

    ``extra_cols`` of the scores are carried along after the score; ``by`` columns rank
    each of their groups separately.
    """
    order = Window.partitionBy(*by, group_col).orderBy(F.col(score_col).desc(), F.col(term_col).asc())
    ranked = scores.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        *by, group_col, F.col("rank").cast("int").alias("rank"), term_col, score_col, *extra_cols)


def ranked_term_lists(top: DataFrame) -> DataFrame:
    """``category, terms ARRAY<STRUCT<rank INT, term STRING, chi2 DOUBLE>>`` in rank order.

    Each list holds at most k entries, so the per-category group stays bounded.
    """
    entry = F.struct(F.col("rank").cast("int").alias("rank"), F.col("term"), F.col("chi2"))
    return top.groupBy("category").agg(F.array_sort(F.collect_list(entry)).alias("terms"))


def merged_dictionary(top: DataFrame) -> DataFrame:
    """Every selected term once (``term``); sort it where order matters."""
    return top.select("term").distinct()


def _category_line(entries: Column, formatter: Callable[[Column], Column]) -> Column:
    items = F.transform(entries, lambda e: F.concat(e["term"], F.lit(":"), formatter(e["chi2"])))
    return F.array_join(items, " ")


def report_lines(top: DataFrame, formatter: Callable[[Column], Column] = score_text,
                 decimals: int | None = None) -> DataFrame:
    """``line_no INT, line STRING``: one line per category, then the dictionary line.

    Category lines come in code-point order of the category: the category, then for
    each rank a space and ``term:score``. Scores print at full precision, or with
    ``decimals`` fixed decimals (halves rounded up) for display. The last line lists every selected term once,
    in code-point order, separated by spaces. The report has one line per category plus
    one, so numbering it in a single partition is bounded by the number of categories.
    """
    if decimals is not None:
        def formatter(c: Column) -> Column:
            return fixed_decimals(c, decimals)
    lists = ranked_term_lists(top)
    cat_lines = lists.select(F.lit(0).alias("_part"), F.col("category").alias("_key"),
                             F.concat_ws(" ", F.col("category"), _category_line(F.col("terms"), formatter))
                             .alias("line"))
    dictionary = top.agg(F.array_join(F.array_sort(F.collect_set("term")), " ").alias("line")).select(
        F.lit(1).alias("_part"), F.lit(None).cast("string").alias("_key"), "line")
    # An empty ranking has no dictionary line either.
    dictionary = dictionary.where(F.col("line") != "")
    lines = cat_lines.unionByName(dictionary)
    numbered = lines.withColumn("line_no", F.row_number().over(Window.orderBy("_part", "_key")))
    return numbered.select(F.col("line_no").cast("int").alias("line_no"), "line")


def _swap_pass_items(entries: Column, formatter: Callable[[Column], Column]) -> Column:
    """The item list after one pass of adjacent swaps among near-equal scores.

    Walking the ranked entries, an entry whose score is within 1e-9 of the previous
    entry's and whose term sorts before the previous term is swapped with the item
    already written; the comparison always uses the entry just visited. One pass orders
    a pair of ties but not a longer run.
    """
    init = F.struct(F.array().cast("array<string>").alias("items"),
                    F.lit(0.0).alias("prev_chi2"), F.lit("").alias("prev_term"))

    def step(acc: Column, e: Column) -> Column:
        item = F.concat(e["term"], F.lit(":"), formatter(e["chi2"]))
        swap = (F.abs(acc["prev_chi2"] - e["chi2"]) < F.lit(1e-9)) & (acc["prev_term"] > e["term"])
        n = F.size(acc["items"])
        swapped = F.concat(F.slice(acc["items"], 1, F.greatest(n - 1, F.lit(0))),
                           F.array(item), F.slice(acc["items"], F.greatest(n, F.lit(1)), 1))
        appended = F.concat(acc["items"], F.array(item))
        items = F.when(swap & (n > 0), swapped).otherwise(appended)
        return F.struct(items.alias("items"), e["chi2"].alias("prev_chi2"), e["term"].alias("prev_term"))

    return F.array_join(F.aggregate(entries, init, step)["items"], " ")


def arrival_order_report(top: DataFrame, formatter: Callable[[Column], Column]) -> DataFrame:
    """Report lines with a single swap pass over each category's entries and ``formatter``
    numbers (for byte-compatibility with Python report tooling).

    ``top`` must already hold the cut made in arrival order (rank = arrival among ties).
    """
    lists = ranked_term_lists(top)
    cat_lines = lists.select(F.lit(0).alias("_part"), F.col("category").alias("_key"),
                             F.concat_ws(" ", F.col("category"), _swap_pass_items(F.col("terms"), formatter))
                             .alias("line"))
    dictionary = top.agg(F.array_join(F.array_sort(F.collect_set("term")), " ").alias("line")).select(
        F.lit(1).alias("_part"), F.lit(None).cast("string").alias("_key"), "line")
    lines = cat_lines.unionByName(dictionary.where(F.col("line") != ""))
    numbered = lines.withColumn("line_no", F.row_number().over(Window.orderBy("_part", "_key")))
    return numbered.select(F.col("line_no").cast("int").alias("line_no"), "line")
