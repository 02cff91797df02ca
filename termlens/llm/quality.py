"""Quality rules whose thresholds follow the corpus instead of being fixed.

Each document is measured once. Mergeable quantile sketches then describe, for every
language and source, how the measures are spread. The limits follow from these sketches, and
a document is kept unless one of its measures lies far above what is usual where it comes from.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"


class Rule(NamedTuple):
    """A measure that is high in bad text, and how its limit follows from a group's quantiles.

    The limit lies ``SPREAD`` times as far above the median as the farthest of the quantiles
    ``reach`` lies from it, and at least ``margin`` above, for groups without any spread. It is
    ``most`` at the most. Bad texts move the limit only where they reach one of the quantiles.
    """

    measure: Callable[[dict[str, Column]], Column]
    reach: tuple[float, ...]
    margin: float
    most: float


SPREAD = 8.0
RULES = {
    "word_length": Rule(lambda m: m["word_chars"] / m["n_words"], (0.25, 0.75), 0.5, 1000.0),
    "symbol_share": Rule(lambda m: m["n_symbols"] / m["word_chars"], (0.25,), 0.05, 0.5),
    "repeated_line_share": Rule(lambda m: m["n_dup_lines"] / m["n_lines"], (0.9,), 0.5, 0.9),
    "repeated_word_share": Rule(lambda m: m["n_repeat_words"] / m["n_words"], (0.9,), 0.15, 0.5),
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of three that occur twice or more."""

    def covered(places: Column) -> Column:
        new = F.transform(places, lambda at, i: F.when(i == 0, 3).otherwise(F.least(F.lit(3), at - F.get(places, i - 1))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    def repeats(windows: Column) -> Column:
        same = lambda window, other: F.coalesce(window["hash"] == other["hash"], F.lit(False))
        found = F.filter(windows, lambda w, i: same(w, F.get(windows, i - 1)) | same(w, F.get(windows, i + 1)))
        return _let(F.sort_array(F.transform(found, lambda w: w["at"])), covered)

    def windows(hashes: Column) -> Column:
        marked = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(F.sort_array(marked), repeats))

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, 0).otherwise(_let(hashes, windows))


def text_measures(text: Column) -> Column:
    """A struct of counts over the whole text; a null text has no words and no lines.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_lines`` with a word and ``n_dup_lines`` equal to an earlier one;
    ``n_repeat_words``, the words in windows of three that occur twice or more.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\r\x0b\x0c"))) > 0)
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>]"))
    return _let(words, lambda words: _let(lines, lambda lines: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.aggregate(words, F.lit(0), lambda total, word: total + F.length(word)).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).cast("long").alias("n_repeat_words"),
    )))


def thresholds(measured: DataFrame) -> DataFrame:
    """``lang, source`` and the highest usual value of each measure there, from one sketch of it."""
    sketches = measured.groupBy("lang", "source").agg(*(F.kll_sketch_agg_double(name).alias(name) for name in RULES))

    def limit(name: str, rule: Rule) -> Column:
        middle, *reach = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.5, *rule.reach))
        return F.least(F.lit(rule.most), middle + F.greatest(F.lit(rule.margin), *(SPREAD * F.abs(q - middle) for q in reach)))

    return sketches.select("lang", "source", *(limit(*item).alias(f"most_{item[0]}") for item in RULES.items()))


def judged_documents(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``row``, the measures, ``base_failed`` and ``kept`` for each row of ``docs`` (``text, lang, source``).

    ``row`` holds the columns named in ``keep``. ``base_failed`` marks texts under 50 words
    or with over half of their words in repeated windows; so null and empty texts fail.
    ``kept`` is false for them and for those above a threshold of their language and
    source; a null language or source is a group like any other.
    """
    measured = docs.select(F.struct(*keep).alias("row"), "lang", "source", text_measures(F.col("text")).alias("m"))
    measured = stored(measured.select("row", "lang", "source", "m.*"), "measures")
    measured = measured.withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )
    m = {name: F.col(name) for name in measured.columns}
    measured = measured.withColumns({name: F.when(F.col("n_words") > 0, rule.measure(m)).otherwise(0.0) for name, rule in RULES.items()})
    limits = thresholds(measured).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    usual = F.lit(True)
    for name in RULES:
        usual = usual & (F.col(name) <= F.col(f"most_{name}"))
    joined = measured.join(
        limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left"
    )
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True)))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with the same columns; null and empty texts go."""
    return judged_documents(docs, docs.columns).where("kept").select("row.*")


def corpus_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judged_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), ["doc_id"])
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *RULES
    )
