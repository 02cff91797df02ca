"""Cleaning of landed JSON Lines review files.

A landed line is *blank* when it is empty or only white space; blank lines are
skipped. Any other line is *valid* when, with its outer white space removed, it is
one JSON object whose ``reviewText`` is a JSON string. Invalid lines get a reason:
``malformed`` (not one JSON object) or ``no_text`` (an object whose ``reviewText`` is
missing, null or not a string).

Lines are parsed into Spark's VARIANT type, so every field's JSON type can be checked (of a
key that an object repeats, the last value counts): a declared field that is
missing, null or of another JSON type (a string where a number is expected, a fraction
where an integer is expected) reads as NULL instead of being coerced, and the line
still loads when its text is a string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termlens.functions.text import strip_whitespace

# The review record: JSON field name and the Spark type it is read as.
REVIEW_FIELDS: list[tuple[str, str]] = [
    ("reviewerID", "string"),
    ("asin", "string"),
    ("reviewerName", "string"),
    ("helpful", "array<bigint>"),
    ("reviewText", "string"),
    ("overall", "double"),
    ("summary", "string"),
    ("unixReviewTime", "bigint"),
    ("reviewTime", "string"),
    ("category", "string"),
]
REVIEW_DDL = ", ".join(f"`{name}` {dtype}" for name, dtype in REVIEW_FIELDS)

MALFORMED = "malformed"
NO_TEXT = "no_text"
LINE_END = "end of line"

# VARIANT type names that a JSON number / JSON integer may parse into.
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
_INTEGER_ARRAY_TYPES = r"^ARRAY<(TINYINT|SMALLINT|INT|BIGINT|VOID)>$"


def _json_type(v: Column, field: str) -> Column:
    """The VARIANT type name of a field; ``MISSING`` when the object has no such field."""
    return F.coalesce(F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant")), F.lit("MISSING"))


def typed_field(v: Column, field: str, dtype: str) -> Column:
    """A field of a parsed object as ``dtype``, NULL unless its JSON type fits."""
    kind = _json_type(v, field)
    if dtype == "string":
        ok = kind == F.lit("STRING")
    elif dtype == "double":
        ok = kind.rlike(_NUMBER_TYPES)
    elif dtype == "bigint":
        ok = kind.rlike(_INTEGER_TYPES)
    elif dtype == "array<bigint>":
        ok = kind.rlike(_INTEGER_ARRAY_TYPES)
    else:
        raise ValueError(f"unsupported review field type {dtype}")
    return F.when(ok, F.try_variant_get(v, f"$.{field}", dtype))


def classify_lines(lines: DataFrame, line_col: str = "line", text_field: str = "reviewText") -> DataFrame:
    """Add ``_json`` (VARIANT or NULL), ``blank`` and ``reason`` (NULL when valid)."""
    body = strip_whitespace(F.col(line_col))
    # The parser stops after the first complete value, so the body is parsed as the first
    # item of an array whose second marks the end of the line. Text after the object breaks
    # the array, closes it before the mark or pushes the mark further back.
    text = F.concat(F.lit("["), body, F.lit(f',"{LINE_END}"]'))
    wrapped = F.try_parse_json(text)
    # Each line is parsed exactly once. A filter on a column of a plain projection is
    # pushed below it with the column's expression inlined, which would parse the line
    # again for every filter; a generator's output is computed once and filters on it
    # stay above it.
    parsed_once = F.inline(F.array(F.struct(
        wrapped.alias("_wrapped"),
        (body == F.lit("")).alias("blank"),
        (body.startswith("{") & body.endswith("}")).alias("_braced"))))
    once = lines.select("*", parsed_once)
    single = F.try_variant_get(F.col("_wrapped"), "$[1]", "string") == F.lit(LINE_END)
    obj = F.when(F.col("_braced") & single, F.variant_get(F.col("_wrapped"), "$[0]", "variant"))
    fields = dict.fromkeys([*(name for name, _ in REVIEW_FIELDS), text_field])
    repeating = F.when(F.col("_braced") & F.col("_wrapped").isNull(), _last_values(body, text, list(fields)))
    with_json = once.withColumn("_json", F.coalesce(obj, repeating)).drop("_wrapped", "_braced")
    reason = (F.when(F.col("blank"), F.lit(None).cast("string"))
              .when(F.col("_json").isNull(), F.lit(MALFORMED))
              .when(_json_type(F.col("_json"), text_field) != F.lit("STRING"), F.lit(NO_TEXT)))
    return with_json.withColumn("reason", reason)


def _last_values(body: Column, wrapped: Column, fields: list[str]) -> Column:
    """The object in ``body`` as VARIANT with the last value of each of ``fields``; NULL unless it is one object.

    The VARIANT parser rejects an object that repeats a key. Reading by a schema doesn't.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    items = F.from_json(wrapped, "array<string>", strict)
    single = (F.size(items) == 2) & (F.get(items, F.lit(1)) == F.lit(LINE_END))
    schema = ", ".join(f"`{field}` variant" for field in fields)
    return F.when(single, F.to_variant_object(F.from_json(body, schema, strict)))


def review_columns(fields: list[str]) -> list[Column]:
    """Typed columns for ``fields``; a field outside the review schema reads as a string."""
    types = dict(REVIEW_FIELDS)
    return [typed_field(F.col("_json"), f, types.get(f, "string")).alias(f) for f in fields]


def strict_reviews(lines: DataFrame, fields: list[str] = ("category", "reviewText"),
                   line_col: str = "line", text_field: str = "reviewText") -> DataFrame:
    """Review fields of every non-blank line; the job fails on any invalid line.

    The check sits in a filter, so it runs whatever columns a caller later selects.
    """
    c = classify_lines(lines, line_col, text_field).where(~F.col("blank"))
    checked = c.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("invalid review line ("), F.col("reason"), F.lit("): "),
                               F.substring(F.col(line_col), 1, 200)))))
    return checked.select(*review_columns(list(fields)))


def quarantine(lines: DataFrame, keep: list[str], line_col: str = "line") -> DataFrame:
    """Every delivery of an invalid non-blank line with its ``reason``."""
    c = classify_lines(lines, line_col)
    return c.where(~F.col("blank") & F.col("reason").isNotNull()).select(*keep, line_col, "reason")


def loadable(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``lines`` without those that ``quarantine`` lists; blank ones and repeated deliveries stay."""
    return classify_lines(lines, line_col).where(F.col("reason").isNull()).select(*lines.columns)


def load_reviews(lines: DataFrame, fields: list[str], line_key: list[str],
                 order: list[str], keep: list[str], line_col: str = "line") -> DataFrame:
    """Valid lines, one per ``line_key`` (the first by ``order``), with typed review fields.

    A redelivered file repeats its lines under the same key, so keeping the first per
    key loads each line once. The fields are typed before the dedup, so only they (not
    the raw line and its parsed form) cross the shuffle. The dedup is a
    ``row_number() = 1`` window: Spark keeps only the first row per key inside each task
    before the shuffle.
    """
    c = classify_lines(lines, line_col).where(~F.col("blank") & F.col("reason").isNull())
    typed = c.select(*keep, *review_columns(fields))
    first = Window.partitionBy(*line_key).orderBy(*order)
    kept = typed.withColumn("_nth", F.row_number().over(first)).where(F.col("_nth") == 1)
    return kept.select(*keep, *fields)
