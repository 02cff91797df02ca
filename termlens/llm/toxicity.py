"""Toxicity scores of whole texts, from a lexicon that tolerates misspellings.

The lexicon comes from labelled texts: words, and beginnings of words, that stand in toxic
texts and hardly ever in others. A trie of its terms is intersected with Levenshtein
automata, so one pass over a word finds every term within the allowed edits. Each match is
judged by the words around it: inside quotation marks it may be a report of abuse rather
than abuse. A logistic model turns the matches of a text into its score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.llm.storage import stored

WORD = re.compile(r"[^\W\d_]+")
#: Opening and closing quotation marks; one may close where another of its kind opened.
QUOTED = re.compile(r"\"[^\"\n]*\"|“[^”\n]*”|«[^»\n]*»|„[^“”\n]*[“”]")
#: Terms of abuse that need no labels to be known.
KNOWN_TERMS = (
    "clown", "creep", "disgusting", "dumb", "fool", "freak", "idiot", "imbecile", "jerk", "loser", "moron",
    "pathetic", "pig", "scum", "stupid", "trash", "ugly", "vermin", "worthless",
)
STEM_LENGTHS = (3, 4, 5, 6)
WINDOW = 30
#: How many natural-log units likelier a term's counts must be under its own share of toxic texts.
LEAST_GAIN = 12
FEATURES = 5


class LexiconAutomaton:
    """The trie of a lexicon, intersected with Levenshtein automata.

    A term ending in ``*`` also accepts every continuation and must be spelled exactly.
    Other terms may have one edit if they have at least ``fuzzy_from`` letters. A state is
    the set of trie nodes that a word's beginning can lead to, each with the edits spent;
    states are made when a word first reaches them.
    """

    def __init__(self, terms: Iterable[str], fuzzy_from: int = 5):
        self.children, self.edits, self.ends, self.stems = [{}], [0], set(), set()
        for term in terms:
            node, word = 0, term.rstrip("*")
            for letter in word:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.edits.append(0)
                node = self.children[node][letter]
                if term == word and len(word) >= fuzzy_from:
                    self.edits[node] = 1
            (self.ends if term == word else self.stems).add(node)
        self.edits[0] = 1
        self.start = self._closed({(0, 0)})
        self.next: dict[tuple[frozenset, str], frozenset] = {}

    def _closed(self, state: set[tuple[int, int]]) -> frozenset:
        """``state`` with the nodes reached by leaving out one letter of a term."""
        skipped = {(child, 1) for node, spent in state if not spent for child in self.children[node].values() if self.edits[child]}
        return frozenset(state | {(node, 1) for node, _ in skipped if (node, 0) not in state})

    def _step(self, state: frozenset, letter: str) -> frozenset:
        reached = set()
        for node, spent in state:
            if node in self.stems:
                reached.add((node, spent))
            if letter in self.children[node]:
                child = self.children[node][letter]
                if not spent or self.edits[child]:
                    reached.add((child, spent))
            if not spent:
                reached |= {(child, 1) for child in self.children[node].values() if self.edits[child]}
                if self.edits[node]:
                    reached.add((node, 1))
        return self._closed(reached)

    def edits_to_a_term(self, word: str) -> int | None:
        """The fewest edits (0 or 1) that make ``word`` a term, or None."""
        state = self.start
        for letter in word:
            key = (state, letter)
            if key not in self.next:
                self.next[key] = self._step(state, letter)
            if not (state := self.next[key]):
                return None
        found = [spent for node, spent in state if node in self.ends or node in self.stems and not spent]
        return min(found, default=None)


def match_features(text: str, edits: Callable[[str], int | None]) -> list[float]:
    """What the model sees of a text: its matches outside quotations, and those inside.

    These are: whether a term is spelled exactly, how many are, how many are misspelled,
    the most matches within ``WINDOW`` words, and the matches in quotation marks.
    """
    lowered = text.lower()
    if not any(edits(word) is not None for word in set(WORD.findall(lowered))):
        return [0.0] * FEATURES
    quoted = sum(edits(word) is not None for part in QUOTED.findall(lowered) for word in WORD.findall(part))
    found = [(i, spent) for i, word in enumerate(WORD.findall(QUOTED.sub(" ", lowered))) if (spent := edits(word)) is not None]
    exact = sum(not spent for _, spent in found)
    places, first, dense = [i for i, _ in found], 0, 0
    for last, place in enumerate(places):
        while places[first] <= place - WINDOW:
            first += 1
        dense = max(dense, last - first + 1)
    return [float(exact > 0), math.log1p(exact), math.log1p(len(found) - exact), math.log1p(dense), math.log1p(quoted)]


@dataclass(frozen=True)
class ToxicityModel:
    terms: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float

    def scores(self, texts: Iterable[str], memo_words: int = 500_000) -> np.ndarray:
        automaton, memo = LexiconAutomaton(self.terms), {}

        def edits(word: str) -> int | None:
            if word not in memo:
                if len(memo) >= memo_words:
                    memo.clear()
                memo[word] = automaton.edits_to_a_term(word)
            return memo[word]

        features = np.array([match_features(text, edits) for text in texts]).reshape(-1, FEATURES)
        return 1 / (1 + np.exp(-np.clip(features @ np.array(self.weights) + self.bias, -30, 30)))


def _significant_terms(texts: DataFrame, toxic: int, clean: int) -> list[str]:
    """Words and beginnings of words that tell toxic ``texts`` from others beyond chance."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))

    def stems_of(n: int) -> Column:
        return F.transform(F.filter("words", lambda w: F.length(w) > n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*")))

    whole = F.filter("words", lambda w: F.length(w) >= min(STEM_LENGTHS))
    units = texts.select("toxic", words.alias("words")).select("toxic", F.explode(F.array_distinct(F.concat(whole, *map(stems_of, STEM_LENGTHS)))).alias("unit"))
    bad, good = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    counts = units.groupBy("unit").agg(bad.alias("bad"), good.alias("good")).where("bad >= 3 and bad > 20 * good")
    usual = toxic / (toxic + clean)
    # How much likelier the term's own share of toxic texts makes its counts than the usual share.
    n, own = F.col("bad") + F.col("good"), F.col("bad") / (F.col("bad") + F.col("good"))
    gain = F.col("bad") * F.log(own / usual) + F.when(F.col("good") > 0, F.col("good") * F.log((1 - own) / (1 - usual))).otherwise(0)
    found = counts.where(n > 0).withColumn("gain", gain).where(F.col("gain") > LEAST_GAIN).orderBy(F.desc("gain"), "unit").limit(2000).collect()
    bad = {row["unit"]: row["bad"] for row in found}
    longest_word = lambda stem: max((n for unit, n in bad.items() if not unit.endswith("*") and unit.startswith(stem)), default=0)
    longer_stem = lambda stem: max((n for unit, n in bad.items() if unit.endswith("*") and len(unit) > len(stem) + 1 and unit.startswith(stem)), default=0)
    # A beginning is a term if many words share it, and if no longer one says as much.
    stems = {u[:-1] for u, n in bad.items() if u.endswith("*") and n > 1.5 * longest_word(u[:-1]) and n > 1.1 * longer_stem(u[:-1])}
    covered = lambda word: any(word[:n] in stems for n in STEM_LENGTHS if n < len(word))
    return sorted({f"{stem}*" for stem in stems if not covered(stem)} | {u for u in bad if not u.endswith("*") and not covered(u) and u not in stems})


def _fitted(features: np.ndarray, toxic: np.ndarray, steps: int = 60, ridge: float = 1e-2) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge logistic regression, by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    weights, penalty = np.zeros(x.shape[1]), np.diag([ridge] * features.shape[1] + [1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - toxic) + penalty @ weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty + 1e-9 * np.eye(len(weights)), slope)
        weights -= step / max(1.0, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1])


def learn_toxicity(labelled: DataFrame, sample: int = 8000) -> ToxicityModel:
    """A model from ``text, toxic`` (0 or 1), fitted on about ``sample`` rows at most.

    Rows are drawn by a hash of their text, as many of either label where there are enough.
    Copies and near copies of a text count once, so that a text found many times does not
    turn its words into terms. Rows without text or label are left out. Without a toxic
    row the model finds nothing and scores every text alike.
    """
    labelled = labelled.where("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    sizes = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, sample / 2 / max(1, sizes.get(1, 0))).otherwise(sample / 2 / max(1, sizes.get(0, 0)))
    words = F.split("text", " ")
    triples = F.transform(F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("words") - 3)), lambda i: F.xxhash64(F.slice("words", i + 1, F.lit(3))))
    drawn = labelled.where(draw < share).withColumn("words", words).withColumn("same", F.array_min(triples))
    drawn = stored(drawn.select("text", "toxic", "same").dropDuplicates(["same"]), "labelled-texts").drop("same")
    rows = drawn.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = rows[0] or 0, rows[1] or 0
    if not toxic or not clean:
        return ToxicityModel((), (0.0,) * FEATURES, -4.0 if not toxic else 4.0)
    terms = sorted({*KNOWN_TERMS, *_significant_terms(drawn, toxic, clean)})
    automaton = LexiconAutomaton(terms)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([match_features(text, automaton.edits_to_a_term) for text in texts])

    seen = drawn.select("toxic", features("text").alias("features")).collect()
    weights, bias = _fitted(np.array([r["features"] for r in seen]), np.array([r["toxic"] for r in seen], float))
    return ToxicityModel(tuple(terms), tuple(map(float, weights)), bias)


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """The probability that a text is toxic, from its whole length; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts), dtype="float64")

    return score(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def _held_out(parts: int) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 0, F.lit(False))


def learned_from(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> ToxicityModel:
    """A model from the labelled ``docs``, but for a fifth that is held out by ``doc_id``.

    About ``sample`` labelled ids are drawn first, as many of either label where there are
    enough, so only their texts are read into the fit.
    """
    labels = labels.where(~_held_out(5)).where("toxic in (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    sizes = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, sample / 2 / max(1, sizes.get(1, 0))).otherwise(sample / 2 / max(1, sizes.get(0, 0)))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30) < share)
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    return learn_toxicity(stored(texts.select("text", "toxic"), "drawn-texts"), sample)


def civil_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model learned from ``labels`` does not call toxic."""
    return docs.where(toxicity("text", learned_from(docs, labels)) < 0.5)


def corpus_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = learned_from(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = docs.select("doc_id", _held_out(5).alias("held_out"), toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
