"""Reference SQL for the jobs whose result plain SQL can state.

Each ``<job>.sql`` file computes, over the input tables registered as views under their
own names, what the job of the same name returns. The test suite runs them on DuckDB
and compares the rows with the Spark jobs. They share the job's definitions: the
tokenizer pattern ``[^a-zA-Z<>^|]+``, lowercasing after the split, terms of two or more
characters, case-kept stopwords, and chi-squared evaluated as

    det  = DOUBLE(A*N - Nt*Nc)
    chi2 = (DOUBLE(N) * (det * det)) / (DOUBLE(Nt*(N - Nt)) * DOUBLE(Nc*(N - Nc)))
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
