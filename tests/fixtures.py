"""Small hand-checkable corpora shared by the tests (all text made up for the tests)."""

from __future__ import annotations

# Six reviews in three categories; stopwords the, and, is.
SMALL_DOCS = [
    ("Audio", "The bass is GREAT, great bass!"),
    ("Audio", "Bass and treble 2x"),
    ("Garden", "Great hose; the hose is long"),
    ("Garden", "hose<br>nozzle"),
    ("Toys", "Great café set"),
    ("Toys", ""),
]
SMALL_STOPWORDS = ["the", "and", "is"]

SMALL_REPORT = [
    "Audio bass:6.0 treble:2.4 great:0.0",
    "Garden hose:2.4 hose<br>nozzle:2.4 long:2.4 great:0.0",
    "Toys caf:2.4 set:2.4 great:0.0",
    "bass caf great hose hose<br>nozzle long set treble",
]

# Two classes: X has "alpha beta", "beta", "beta"; Y has "alpha beta" three times.
TWO_CLASS_DOCS = [("X", "alpha beta"), ("X", "beta"), ("X", "beta"),
           ("Y", "alpha beta"), ("Y", "alpha beta"), ("Y", "alpha beta")]

DOCS_SCHEMA = "category string, text string"
