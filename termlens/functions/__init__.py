"""Column expressions shared by the operators."""

from termlens.functions.text import (
    DELIMITER_PATTERN,
    normalize_terms,
    raw_pieces,
    strip_whitespace,
)
from termlens.functions.stats import chi_squared_expr, contingency_exprs

__all__ = [
    "DELIMITER_PATTERN",
    "normalize_terms",
    "raw_pieces",
    "strip_whitespace",
    "chi_squared_expr",
    "contingency_exprs",
]
