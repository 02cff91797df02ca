"""termlens: chi-squared term selection and word counts as Spark DataFrame jobs.

The package is organised by role:

* ``termlens.functions`` - column expressions (tokenizer, chi-squared, number formatting).
* ``termlens.sources``   - readers and writers: text lines, JSON Lines reviews, stopword
  files, stored count/score lines, stored reports, stage folders and the count store.
* ``termlens.operators`` - DataFrame -> DataFrame building blocks (counts, joins, scores,
  rankings, reports, comparisons, sketches, feed cleaning).
* ``termlens.plans``     - whole jobs over a folder of tables, one function per job.
* ``termlens.streaming`` - Structured Streaming versions of the counting jobs.

The most used entry points are re-exported here.
"""

from termlens.operators.counts import count_table, word_count
from termlens.operators.ranking import report_lines, top_terms
from termlens.operators.scoring import chi_squared, pair_statistics
from termlens.operators.validation import compare_rankings
from termlens.sources.reviews import read_reviews
from termlens.sources.text import read_lines, read_stopwords

__version__ = "0.1.0"

__all__ = [
    "chi_squared",
    "compare_rankings",
    "count_table",
    "pair_statistics",
    "read_lines",
    "read_reviews",
    "read_stopwords",
    "report_lines",
    "top_terms",
    "word_count",
]
