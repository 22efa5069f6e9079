"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up one weight per term. A factorization machine also gives
each term a short vector, and the products of these vectors score every pair of
terms in a text, so an insult next to a group mention can weigh more than both
alone. It is fitted on a bounded sample of labelled rows; scoring reads each
text once, in place, without a shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import materialize, read_documents

#: Labelled rows that the model is fitted on at most, taken by the hash of their id.
TRAINING_ROWS = 40_000
#: A term has a weight if its presence differs between the labels: the chi-squared value it must reach, and texts it must occur in.
MIN_CHI_SQUARED = 30.0
MIN_TEXTS = 5
#: Letters of a word's beginning that count as a term of their own.
PREFIX = 4
FACTORS = 4
STEPS = 300
#: Penalties of weights and factors to choose from, on rows set aside from the sample.
PENALTIES = ((1e-6, 1e-4), (1e-5, 1e-3), (1e-4, 1e-2))
THRESHOLD = 0.7

_WORDS = re.compile(r"\w+").findall


def hashed_terms(text: str | None) -> set[int]:
    """32-bit hashes of the distinct lower-case words of a text and of their beginnings.

    The beginnings catch the inflected and compound forms of an insult.
    """
    words = set(_WORDS(text.lower())) if text else set()
    return {zlib.crc32(w.encode()) for w in words | {f"{w[:PREFIX]}*" for w in words if len(w) > PREFIX}}


@dataclass
class FactorizationMachine:
    terms: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: list[set[int]]) -> np.ndarray:
        """Probability of the label for the hashed terms of each text."""
        found = [[self.terms[t] for t in text & self.terms.keys()] for text in texts]
        return _sigmoid(_raw(self.bias, self.weights, self.factors, *_entries(found), len(found))[0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _raw(bias: float, weights: np.ndarray, factors: np.ndarray, rows: np.ndarray, places: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores before the sigmoid, and the factor sums of every row."""
    own = factors[places]
    sums = np.stack([np.bincount(rows, own[:, f], n) for f in range(factors.shape[1])], axis=1)
    squares = np.bincount(rows, (own**2).sum(axis=1), n)
    return bias + np.bincount(rows, weights[places], n) + ((sums**2).sum(axis=1) - squares) / 2, sums


def fit(rows: np.ndarray, places: np.ndarray, labels: np.ndarray, n_terms: int, factors: int = FACTORS, steps: int = STEPS, penalties: tuple[float, float] = PENALTIES[1]) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and factors that minimise the penalised logistic loss, by Adam on the whole sample.

    ``penalties`` hold back the weights and, more strongly, the factors, so
    that only pairs that matter interact.
    """
    n = len(labels)
    rate = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    values = np.concatenate([[np.log(rate / (1 - rate))], np.zeros(n_terms), np.random.default_rng(7).normal(0, 0.05, n_terms * factors)])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        vectors = values[1 + n_terms :].reshape(n_terms, factors)
        raw, sums = _raw(values[0], values[1 : 1 + n_terms], vectors, rows, places, n)
        error = (_sigmoid(raw) - labels) / n
        each = error[rows]
        pull = each[:, None] * (sums[rows] - vectors[places])
        gradient = np.concatenate([[error.sum()], np.bincount(places, each, n_terms), np.stack([np.bincount(places, pull[:, f], n_terms) for f in range(factors)], axis=1).ravel()])
        gradient[1 : 1 + n_terms] += penalties[0] * values[1 : 1 + n_terms]
        gradient[1 + n_terms :] += penalties[1] * values[1 + n_terms :]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        values -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return float(values[0]), values[1 : 1 + n_terms], values[1 + n_terms :].reshape(n_terms, factors)


def choose_penalties(texts: list[list[int]], labels: np.ndarray, n_terms: int) -> tuple[float, float]:
    """The penalties with the least loss on every fifth text, after a shorter fit on the others."""
    aside = np.arange(len(texts)) % 5 == 0
    if len(set(labels[~aside])) < 2:
        return PENALTIES[1]
    rest, checked = ([texts[k] for k in np.flatnonzero(part)] for part in (~aside, aside))

    def loss(penalties: tuple[float, float]) -> float:
        bias, weights, factors = fit(*_entries(rest), labels[~aside], n_terms, steps=STEPS // 3, penalties=penalties)
        chance = _sigmoid(_raw(bias, weights, factors, *_entries(checked), len(checked))[0])
        return -float(np.log(np.where(labels[aside] == 1, chance, 1 - chance)).mean())

    return min(PENALTIES, key=loss)


def _entries(texts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Row and place of every term of the texts."""
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    return rows, np.fromiter((p for t in texts for p in t), np.int64, len(rows))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fit on ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_rows`` labelled rows are used, the ones with the smallest
    id hashes; null ids and labels are left out. These rows alone decide on
    terms, penalties and weights. Without labels, every text scores one half.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "terms": [list(hashed_terms(t)) for t in batch["text"]]})

    # at most max_rows short rows are broadcast
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInPandas(terms, "doc_id long, toxic int, terms array<long>"))
    size, positive = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not size or positive in (0, size):
        share = positive / size if size else 0.5
        return FactorizationMachine({}, float(np.log((share + 1e-3) / (1 - share + 1e-3))), np.zeros(0), np.zeros((0, FACTORS)))
    counts = sample.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("hits"))
    expected = F.col("n") * F.lit(positive / size)
    chi_squared = (F.col("hits") - expected) ** 2 / (expected * F.lit(1 - positive / size) * (1 - F.col("n") / F.lit(size + 1.0)))
    telling = counts.where(F.col("n") >= MIN_TEXTS).where(chi_squared >= MIN_CHI_SQUARED).select("term").orderBy("term").collect()  # from max_rows rows
    places = {row.term: k for k, row in enumerate(telling)}

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(terms=[[places[t] for t in terms if t in places] for terms in batch["terms"]])

    data = sample.mapInPandas(placed, sample.schema).orderBy("doc_id").collect()  # max_rows rows of the telling terms
    texts, toxic = [sorted(r.terms) for r in data], np.array([r.toxic for r in data], float)
    return FactorizationMachine(places, *fit(*_entries(texts), toxic, len(places), penalties=choose_penalties(texts, toxic, len(places))))


def scorer(machine: FactorizationMachine) -> Callable[[Column | str], Column]:
    """A column function from text to toxicity score, 0 to 1; null texts score like empty ones."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(machine.score([hashed_terms(t) for t in texts]))

    return score


def training_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels of the documents that are not held out."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet").where(~held_out())


def held_out() -> Column:
    """A third of all documents, by their id, is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that never saw the held-out labels."""
    docs = read_documents(spark, base_dir)
    score = scorer(train(docs, training_labels(spark, base_dir)))
    scored = docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
