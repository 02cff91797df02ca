"""Tokenizer expressions.

A token is a maximal run of ASCII letters and the four characters ``< > ^ |``;
everything else (digits, apostrophes, accented letters, white space, emoji,
carriage returns) separates tokens. So ``café`` gives ``caf`` and
``hose<br>nozzle`` stays one token.

Two flavours are built from the same delimiter pattern:

* raw pieces (word count): split only, keep case, repeats and empty pieces;
* normalized terms (term selection): split, then lowercase, then keep pieces of
  at least two characters. Lowercasing happens after splitting, so characters
  such as U+212A (Kelvin sign) or U+0130 never turn into ASCII letters.

All of this stays inside JVM expressions, so it runs in whole-stage codegen
with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of characters that are not ASCII letters or < > ^ |.
DELIMITER_PATTERN = r"[^a-zA-Z<>^|]+"

# White space removed by a plain Python ``str.strip()``: the ASCII controls
# \t \n \v \f \r, the separators \x1c-\x1f, and the Unicode spaces
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
_STRIP_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_OUTER_SPACE_PATTERN = rf"^{_STRIP_CLASS}+|{_STRIP_CLASS}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs included, unlike ``trim``)."""
    return F.regexp_replace(_col(c), _OUTER_SPACE_PATTERN, "")


def raw_pieces(text: Column | str) -> Column:
    """ARRAY<STRING> of the pieces between delimiters, empty pieces included.

    A delimiter run at the start or the end yields an empty piece there, a text of
    only delimiters yields two empty pieces and an empty text yields one. A NULL
    text gives NULL (and so no rows once exploded).
    """
    return F.split(_col(text), DELIMITER_PATTERN, -1)


# Non-ASCII characters that Spark's ``lower`` turns into ASCII letters: U+0130 (capital I
# with dot above) and U+212A (Kelvin sign). An exhaustive check over all code points finds
# no others. Both are delimiters, so they become spaces before the text is lowercased.
_LOWERS_TO_ASCII = "\u0130\u212a"


def normalize_terms(text: Column | str, min_length: int = 2) -> Column:
    """ARRAY<STRING> of lowercased tokens with at least ``min_length`` characters.

    Equivalent to splitting at delimiter runs, lowercasing each piece and dropping short
    pieces: once the two characters above are turned into delimiters, lowercasing the
    whole text maps ASCII letters one to one and every other character to a non-letter,
    so token boundaries do not move. Extracting ``[a-z<>^|]{min_length,}`` runs then
    yields exactly the kept pieces, in one regex pass. Repeats are kept; use
    ``array_distinct`` for document terms. NULL text gives an empty array.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    lowered = F.lower(F.translate(F.coalesce(_col(text), F.lit("")), _LOWERS_TO_ASCII, "  "))
    return F.regexp_extract_all(lowered, F.lit(f"[a-z<>^|]{{{min_length},}}"), 0)
