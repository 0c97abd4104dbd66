"""Toxicity scores by weak supervision.

Terms that lean to toxic texts form many lexicon voters, and counts of such
terms form pattern voters. A generative label model estimates how often each
voter fires on toxic and on clean texts and which voters repeat each other.
A linear classifier then learns from the model's posterior labels and scores
any text.

Fitting uses a bounded sample of labelled texts; scoring is one pass over all
texts without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
CACHED_TOKENS = 1_000_000

# Counts of voted tokens at which the pattern voters fire.
DISTINCT_STEPS = (1, 2, 3, 5)
TOTAL_STEPS = (2, 4)


def terms_of(word: str) -> list[str]:
    """A word and its proper beginnings; a beginning is marked by a hyphen."""
    return [word, *(f"{word[:k]}-" for k in PREFIX_LENGTHS if len(word) > k)]


class TermFinder(dict):
    """Voter numbers by white-space separated token, filled as tokens appear."""

    def __init__(self, terms: list[str]):
        super().__init__()
        self.voters = {term: k for k, term in enumerate(terms)}

    def __missing__(self, token: str) -> tuple[int, ...]:
        if len(self) >= CACHED_TOKENS:
            self.clear()
        found = {self.voters[t] for word in WORD.findall(token) for t in terms_of(word) if t in self.voters}
        voters = self[token] = tuple(sorted(found))
        return voters

    def votes(self, text: str | None) -> list[int]:
        """Numbers of the voters that fire on a text, pattern voters last."""
        if not text:
            return []
        found = [voters for voters in map(self.__getitem__, text.lower().split()) if voters]
        if not found:
            return []
        first, distinct = len(self.voters), len(set(found))
        return [*sorted(set().union(*found)),
                *(first + k for k, least in enumerate(DISTINCT_STEPS) if distinct >= least),
                *(first + len(DISTINCT_STEPS) + k for k, least in enumerate(TOTAL_STEPS) if len(found) >= least)]


@dataclass(frozen=True)
class ToxicityModel:
    """Terms with voters, and the linear classifier's weights for all voters."""

    terms: list[str]
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """The score of a text, 0 to 1; null and empty texts get the base score."""
        terms, weights, bias = self.terms, self.weights, self.bias

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            finder = TermFinder(terms)
            for texts in batches:
                margin = np.array([weights[finder.votes(t)].sum() for t in texts], np.float64) + bias
                yield pd.Series(1 / (1 + np.exp(-np.clip(margin, -30, 30))))

        return scored(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """At most ``rows`` labelled texts, chosen by a hash of their key.

    Keys with a null or contradicting label are left out. The chosen labels are
    at most ``rows`` small rows, so they are sent to the documents.
    """
    clear = (labels.filter(F.col(key).isNotNull()).groupBy(key)
             .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
             .filter("toxic = most AND toxic IN (0, 1)").select(F.col(key), "toxic"))
    share = int(min(1.0, rows / max(clear.count(), 1)) * 1_000_000)
    chosen = clear.filter(F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) < share).limit(rows)
    return docs.select(F.col(key), "text").filter("text IS NOT NULL").join(
        F.broadcast(chosen), key).select("text", "toxic")


def mine_terms(sample: DataFrame, most: int) -> list[str]:
    """The terms that lean to toxic texts most clearly, strongest first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                seen[toxic].update({t for word in set(WORD.findall(text.lower())) for t in terms_of(word)})
        terms = list(seen[0].keys() | seen[1].keys())
        yield pd.DataFrame({"term": terms, "clean": [seen[0][t] for t in terms], "toxic": [seen[1][t] for t in terms]},
                           ).astype({"term": str, "clean": "int64", "toxic": "int64"})

    base = sample.agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < base < 1:
        return []
    counts = (sample.mapInPandas(count, "term string, clean long, toxic long")
              .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    texts = F.col("clean") + F.col("toxic")
    lean = (F.col("toxic") - texts * base) / F.sqrt(texts * base * (1 - base))
    leaning = counts.filter((F.col("toxic") >= 3) & (F.col("toxic") >= 0.7 * texts) & (lean >= 4))
    return [row["term"] for row in leaning.orderBy(lean.desc(), "term").limit(most).collect()]


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Probability that each text is toxic, by the generative label model.

    ``votes`` is a 0/1 matrix of texts by voters. Expectation maximization
    starts from the annotators' labels. Voters that fire together within a
    class share their evidence: each counts by the inverse of its summed
    correlations. The labels then only set the scale of the summed evidence.
    """
    ballots = votes.astype(np.float64)
    chance = np.clip(labels.astype(np.float64), 0.02, 0.98)
    for _ in range(rounds):
        fire_toxic = (chance @ ballots + 0.5) / (chance.sum() + 1)
        fire_clean = ((1 - chance) @ ballots + 0.5) / ((1 - chance).sum() + 1)
        left = ballots - np.outer(chance, fire_toxic) - np.outer(1 - chance, fire_clean)
        spread = np.sqrt((left ** 2).sum(0)) + 1e-9
        together = np.abs((left.T @ left) / np.outer(spread, spread))
        together[together < 0.1] = 0
        np.fill_diagonal(together, 1)
        count = 1 / together.sum(0)
        evidence = (ballots @ (count * np.log(fire_toxic / fire_clean))
                    + (1 - ballots) @ (count * np.log((1 - fire_toxic) / (1 - fire_clean))))
        scale, shift = fit_linear(evidence[:, None], labels, penalty=0.01)
        chance = 1 / (1 + np.exp(-np.clip(evidence * scale[0] + shift, -30, 30)))
    return chance


def fit_linear(votes: np.ndarray, chance: np.ndarray, penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, by Newton steps."""
    inputs = np.column_stack([votes, np.ones(len(votes))]).astype(np.float64)
    ridge = np.full(inputs.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (guess - chance) + ridge * weights
        curve = (inputs * (guess * (1 - guess))[:, None]).T @ inputs + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 12_000, voters: int = 250,
                 key: str = "doc_id") -> ToxicityModel:
    """Fit on at most ``rows`` labelled texts with at most ``voters`` lexicon voters.

    Labels are 0 or 1 in a column ``toxic``. Without labels of both kinds, or
    without any leaning term, every text gets the share of toxic labels (0.5
    without labels).
    """
    sample = labelled_sample(docs, labels, rows, key).persist()
    try:
        terms = mine_terms(sample, voters)

        def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            finder = TermFinder(terms)
            for batch in batches:
                yield pd.DataFrame({"fired": [finder.votes(t) for t in batch["text"]], "toxic": batch["toxic"]})

        cast = sample.mapInPandas(vote, "fired array<int>, toxic int").toPandas()
    finally:
        sample.unpersist()
    width = len(terms) + len(DISTINCT_STEPS) + len(TOTAL_STEPS)
    toxic = cast["toxic"].to_numpy(np.float64)
    if not terms:
        share = np.clip(toxic.mean() if len(toxic) else 0.5, 0.001, 0.999)
        return ToxicityModel([], np.zeros(width), float(np.log(share / (1 - share))))
    votes = np.zeros((len(cast), width), np.float32)
    for row, fired in enumerate(cast["fired"]):
        votes[row, np.asarray(fired, np.int64)] = 1
    weights, bias = fit_linear(votes, posterior_labels(votes, toxic))
    return ToxicityModel(terms, weights, bias)
