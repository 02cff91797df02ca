"""Contingency-table and chi-squared expressions.

For a category c and a term t over N documents:

* A  = documents of c containing t      (``pair_docs``)
* Nt = documents containing t           (``term_docs``)
* Nc = documents of c                   (``category_docs``)

the 2x2 table is a = A, b = Nt - A, c = Nc - A, d = N - Nt - Nc + A and Pearson's
statistic (no continuity correction) is

    chi2 = N (AD - BC)^2 / ((A+B)(A+C)(B+D)(C+D))
         = N (A*N - Nt*Nc)^2 / (Nt (N - Nt) Nc (N - Nc)).

The integer products are formed in DECIMAL(38,0), which is exact for counts far
beyond any corpus (BIGINT overflows from N of about 3e9 for A*N and much earlier
for the squared numerator), and each is rounded once to DOUBLE. The squared
determinant and the final quotient are DOUBLE operations in a fixed order, so two
engines evaluating the same steps agree bit for bit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def _exact(c: str) -> Column:
    return F.col(c).cast(_EXACT)


def determinant_expr(a: str = "pair_docs", nt: str = "term_docs", nc: str = "category_docs",
                     n: str = "n_docs") -> Column:
    """A*N - Nt*Nc (= AD - BC) as an exact DECIMAL(38,0)."""
    return _exact(a) * _exact(n) - _exact(nt) * _exact(nc)


def chi_squared_expr(a: str = "pair_docs", nt: str = "term_docs", nc: str = "category_docs",
                     n: str = "n_docs") -> Column:
    """Pearson chi-squared as DOUBLE; NULL where the denominator is zero.

    The denominator is zero exactly when Nt = N or Nc = N (Nt, Nc >= A >= 1 for a pair
    that occurs); those pairs get NULL and are dropped by the callers.
    """
    det = determinant_expr(a, nt, nc, n).cast("double")
    row_margin = (_exact(nt) * (_exact(n) - _exact(nt))).cast("double")
    col_margin = (_exact(nc) * (_exact(n) - _exact(nc))).cast("double")
    value = (F.col(n).cast("double") * (det * det)) / (row_margin * col_margin)
    return F.when((F.col(nt) < F.col(n)) & (F.col(nc) < F.col(n)), value)


def contingency_exprs(a: str = "pair_docs", nt: str = "term_docs", nc: str = "category_docs",
                      n: str = "n_docs") -> list[Column]:
    """The four BIGINT cells a, b, c, d of the 2x2 table."""
    return [
        F.col(a).cast("bigint").alias("a"),
        (F.col(nt) - F.col(a)).cast("bigint").alias("b"),
        (F.col(nc) - F.col(a)).cast("bigint").alias("c"),
        (F.col(n) - F.col(nt) - F.col(nc) + F.col(a)).cast("bigint").alias("d"),
    ]


def positive_association(a: str = "pair_docs", nt: str = "term_docs", nc: str = "category_docs",
                         n: str = "n_docs") -> Column:
    """True where the term is more frequent in the category than expected (A*N > Nt*Nc)."""
    return determinant_expr(a, nt, nc, n) > F.lit(0)
