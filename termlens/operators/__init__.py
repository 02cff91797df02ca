"""DataFrame -> DataFrame building blocks: terms, counts, scores, rankings, comparisons, sketches, feed cleaning."""
