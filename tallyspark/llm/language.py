"""Language identification: words first, shorter and shorter character n-grams for unseen words.

Every word of a text gets a score per language. A word seen in training scores
by its relative frequency there. An unseen word falls back to its character
n-grams: the longest length of which any n-gram is known decides, with the mean
over its known n-grams. A text belongs to the language with the best mean over
its words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import materialize, read_documents
from tallyspark.llm.toxicity import held_out

#: Rows that the model learns from at most, taken by the hash of their id.
TRAINING_ROWS = 20_000
#: Longest n-grams, and how often a word or n-gram must occur for the model to know it.
LONGEST = 5
MIN_COUNT = 3
#: Cost of a word or n-gram that a language has never shown, as a negative decimal logarithm.
PENALTY = 7.0
#: Words whose scores a task remembers; beyond it, it forgets them and goes on.
REMEMBERED_WORDS = 300_000
UNKNOWN = "und"

_RUNS = re.compile(r"[^\W\d_]+").findall


def words_of(text: str) -> list[str]:
    """Lower-case words; signs such as fractions and raised digits make none without a letter."""
    return [run for run in _RUNS(text.lower()) if run.isalpha() or any(map(str.isalpha, run))]


def grams(word: str, length: int) -> list[str]:
    """Character n-grams of a word between its borders."""
    bordered = f" {word} "
    return [bordered[k : k + length] for k in range(len(bordered) - length + 1)]


class LanguageModel:
    def __init__(self, languages: list[str], costs: list[dict[str, np.ndarray]]) -> None:
        """``costs[0]`` has words, ``costs[n]`` n-grams: to one cost per language."""
        self.languages = languages
        self.costs = costs

    def word_cost(self, word: str) -> np.ndarray | None:
        if (known := self.costs[0].get(word)) is not None:
            return known
        for length in range(LONGEST, 0, -1):
            found = [c for g in grams(word, length) if (c := self.costs[length].get(g)) is not None]
            if found:
                return sum(found) / len(found)
        return None

    def predict(self, texts: list[str | None], places: dict[str, int], rows: list[np.ndarray]) -> tuple[list[str], np.ndarray]:
        """Language and confidence of each text. ``places`` and ``rows`` remember the words of earlier calls."""
        split = [words_of(text) if text else [] for text in texts]
        nothing = np.zeros(len(self.languages))
        for word in set().union(*split).difference(places):
            places[word] = len(rows)
            cost = self.word_cost(word)
            rows.append(nothing if cost is None else cost)
        table = np.array(rows).reshape(len(rows), len(self.languages))
        names, scores = [], np.zeros(len(texts))
        for k, words in enumerate(split):
            if not words or not self.languages:
                names.append(UNKNOWN)
                continue
            mean = table[np.fromiter(map(places.__getitem__, words), np.int64, len(words))].mean(axis=0)
            best = int(mean.argmin())  # ties go to the first language in alphabetical order
            names.append(self.languages[best])
            scores[k] = 1 / np.exp((mean[best] - mean) * np.log(10)).sum()
        return names, scores


def train(docs: DataFrame, max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most ``max_rows`` rows, those with the smallest id hashes.

    Rows without id, text or language teach nothing. Without any row left,
    every text is ``und``.
    """
    usable = docs.where("doc_id is not null and text is not null and lang is not null")
    chosen = usable.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words = pd.Series([w for t in texts for w in words_of(t)], dtype=object).value_counts()
                yield pd.DataFrame({"lang": lang, "length": 0, "gram": words.index, "n": words.to_numpy()})
                for length in range(1, LONGEST + 1):
                    parts = pd.DataFrame([(g, n) for w, n in words.items() for g in grams(w, length)], columns=["gram", "n"]).groupby("gram")["n"].sum()
                    yield pd.DataFrame({"lang": lang, "length": length, "gram": parts.index, "n": parts.to_numpy()})

    # at most max_rows ids are broadcast
    counts = usable.join(F.broadcast(chosen), "doc_id").select("lang", "text").mapInPandas(counted, "lang string, length int, gram string, n long")
    counts = materialize(counts.groupBy("lang", "length", "gram").agg(F.sum("n").alias("n")))
    totals = {(r.lang, r.length): r.n for r in counts.groupBy("lang", "length").agg(F.sum("n").alias("n")).collect()}
    languages = sorted({lang for lang, _ in totals})
    by_gram = counts.groupBy("length", "gram").agg(F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang")).where(F.col("n") >= MIN_COUNT)
    costs = []
    for length in range(LONGEST + 1):
        rows = by_gram.where(F.col("length") == length).collect()  # of at most max_rows texts
        costs.append({r.gram: np.array([-np.log10(r.by_lang[g] / totals[g, length]) if g in r.by_lang else PENALTY for g in languages]) for r in rows})
    return LanguageModel(languages, costs)


def identifier(spark: SparkSession, model: LanguageModel) -> Callable[[Column | str], Column]:
    """A column function from text to a struct of ``lang_pred`` and ``score``.

    Null texts and texts without a letter are ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        places: dict[str, int] = {}
        rows: list[np.ndarray] = []
        for texts in batches:
            parts = [pd.DataFrame({"lang_pred": pd.Series(dtype=str), "score": pd.Series(dtype=float)})]
            for start in range(0, len(texts), 1000):
                if len(places) > REMEMBERED_WORDS:
                    places, rows = {}, []
                names, scores = shared.value.predict(texts.iloc[start : start + 1000].tolist(), places, rows)
                parts.append(pd.DataFrame({"lang_pred": names, "score": scores}))
            yield pd.concat(parts[1:] or parts, ignore_index=True)

    return identify


def language_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out ones."""
    docs = read_documents(spark, base_dir)
    identify = identifier(spark, train(docs.where(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), identify("text").alias("p")).select("doc_id", "held_out", "p.*")
