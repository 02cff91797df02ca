"""Preparing text corpora for language-model training: mixing, filtering, packing, scoring."""
