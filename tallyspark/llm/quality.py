"""Quality rules: plain floors, then robust multivariate outliers.

Counts of every whole text become a vector of transformed statistics. Per
language and source, a minimum-covariance-determinant (MCD) estimate describes
the bulk of the documents: the mean and covariance of the 75 % that lie
closest to it. Junk does not move such an estimate, so a document far from it
in Mahalanobis distance is rejected even when no single count looks extreme.
A group of a few documents says little about itself, so its moments are blended
with those of its language, by a weight that grows smoothly with its size.

The estimate starts from medians and is improved by C-steps (measure distances,
keep the closest 75 %, estimate again). A step is one aggregation of moments by
group and distance band, so a source with a third of all rows is spread over
all tasks, and each group is estimated from a few hundred bands.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import materialize, read_documents

MIN_WORDS = 50
#: Largest share of words in repeated three-word windows, in percent.
MAX_REPEAT_PERCENT = 50
#: Share of a group's documents that the estimate describes.
BULK = 0.75
STEPS = 5
#: Documents of a group that weigh as much in its estimate as its whole language does.
EVEN_GROUP = 200
#: Squared distance that one clean document in 100,000 exceeds (chi-squared, 5 degrees of freedom).
CUTOFF = 30.86
#: Factor that makes the covariance of the closest 75 % consistent for normal data in 5 dimensions.
CONSISTENCY = 1.46

#: The statistics and the spread that each has at least, so that a constant count doesn't turn small changes into outliers.
STATISTICS: dict[str, tuple[str, float]] = {
    "words": ("ln(n_words)", 0.5),
    "word_length": ("word_chars / n_words", 0.25),
    "symbols": ("sqrt(n_symbols / n_words)", 0.08),
    "repeated_lines": ("ln(1 + n_dup_lines)", 0.5),
    "repeated_words": ("n_repeat_words / n_words", 0.15),
}
_NAMES = list(STATISTICS)
_PAIRS = [(i, j) for i in range(len(_NAMES)) for j in range(i, len(_NAMES))]

_SPACES = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated three-word windows."""
    if not text:
        return 0, 0, 0, 0, 0
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip(_SPACES)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, covered = Counter(windows), 0  # `covered`: words before it are counted
        for k, window in enumerate(windows):
            if times[window] > 1:
                repeated += k + 3 - max(k, covered)
                covered = k + 3
    return (
        len(words),
        len(text) - (len(data) - len(data.translate(None, _SPACES))),
        len(data) - len(data.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


def with_counts(docs: DataFrame) -> DataFrame:
    """The counts of every document, with a digest that tells rows of one doc_id apart."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = pd.DataFrame([text_counts(t) for t in batch["text"]], columns=names, index=batch.index, dtype="int64")
            yield pd.concat([batch.drop(columns="text"), counts], axis=1)

    source = docs.select("doc_id", "lang", "source", F.xxhash64("text").alias("digest"), "text")
    return source.mapInPandas(run, "doc_id long, lang string, source string, digest long, " + ", ".join(f"{n} long" for n in names))


def _squared_distance() -> Column:
    """Mahalanobis distance of the statistics from ``center`` under ``inverse``, squared."""
    off = [F.col(name) - F.col("center")[k] for k, name in enumerate(_NAMES)]
    terms = [off[i] * off[j] * F.col("inverse")[i * len(_NAMES) + j] * (1 if i == j else 2) for i, j in _PAIRS]
    return F.greatest(reduce(Column.__add__, terms), F.lit(0.0))


def _improve(bands: pd.DataFrame) -> pd.DataFrame:
    """Center, inverse covariance and products of the closest share of one group, from moments by distance band.

    If the bands come with the moments of the language, these are blended in.
    """
    bands = bands.sort_values("band")
    n = bands["n"].to_numpy(float)
    wanted = max(1.0, BULK * n.sum())
    share = np.clip((wanted - (np.cumsum(n) - n)) / n, 0, 1)  # the last band counts in part
    total = (n * share).sum()
    first = np.array([(np.stack(bands["sums"]) * share[:, None]).sum(axis=0)])[0] / total
    products = (np.stack(bands["products"]) * share[:, None]).sum(axis=0) / total
    if "lang_center" in bands:
        own = n.sum() / (n.sum() + EVEN_GROUP)
        first = own * first + (1 - own) * np.asarray(bands["lang_center"].iloc[0])
        products = own * products + (1 - own) * np.asarray(bands["lang_products"].iloc[0])
    covariance = np.diag([spread**2 for _, spread in STATISTICS.values()])
    for (i, j), product in zip(_PAIRS, products):
        value = CONSISTENCY * (product - first[i] * first[j])
        covariance[i, j] += value
        covariance[j, i] += value * (i != j)
    return pd.DataFrame({"lang": [bands["lang"].iloc[0]], "pool": [bands["pool"].iloc[0]], "center": [first], "inverse": [np.linalg.inv(covariance).ravel()], "moments": [products]})


def robust_estimates(statistics: DataFrame, languages: DataFrame | None = None) -> DataFrame:
    """MCD estimate per ``lang`` and ``pool``: ``center``, ``inverse`` covariance and ``moments`` (mean products).

    With ``languages``, the estimates of whole languages, those are blended in.
    """
    spreads = [spread for _, spread in STATISTICS.values()]
    middle = [F.percentile_approx(name, 0.5).alias(name) for name in _NAMES]
    start = F.array(*[F.lit(1 / (s * s) if i == j else 0.0) for i, s in enumerate(spreads) for j in range(len(spreads))])
    estimates = materialize(statistics.groupBy("lang", "pool").agg(*middle).select("lang", "pool", F.array(*_NAMES).alias("center"), start.alias("inverse")))
    for _ in range(STEPS):
        bands = (
            statistics.join(estimates, ["lang", "pool"])
            .withColumn("band", F.floor(16 * F.log2(1 + _squared_distance())))
            .groupBy("lang", "pool", "band")
            .agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col(a)).alias(f"s{i}") for i, a in enumerate(_NAMES)], *[F.sum(F.col(_NAMES[i]) * F.col(_NAMES[j])).alias(f"p{i}{j}") for i, j in _PAIRS])
            .select("lang", "pool", "band", "n", F.array(*[f"s{i}" for i in range(len(_NAMES))]).alias("sums"), F.array(*[f"p{i}{j}" for i, j in _PAIRS]).alias("products"))
        )
        if languages is not None:
            # one row per language
            bands = bands.join(F.broadcast(languages.select("lang", F.col("center").alias("lang_center"), F.col("moments").alias("lang_products"))), "lang")
        estimates = materialize(bands.groupBy("lang", "pool").applyInPandas(_improve, "lang string, pool string, center array<double>, inverse array<double>, moments array<double>"))
    return estimates


def assess(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``. One row per
    input row: the counts, ``base_failed`` (too short or too repetitive),
    ``distance`` (squared; null if ``base_failed``) and ``kept``. Null and
    empty texts have no words and fail the base rules. A null language or source
    is a group of its own.
    """
    counted = materialize(
        with_counts(docs)
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
        .withColumn("lang", F.coalesce("lang", F.lit("")))
        .withColumn("source", F.coalesce("source", F.lit("")))
    )
    statistics = counted.withColumnRenamed("source", "pool").withColumns({name: F.when(~F.col("base_failed"), F.expr(formula)) for name, (formula, _) in STATISTICS.items()})
    passed = statistics.where("not base_failed")
    estimates = robust_estimates(passed, robust_estimates(passed.withColumn("pool", F.lit(""))))
    return (
        statistics.join(estimates, ["lang", "pool"], "left")
        .withColumn("distance", _squared_distance_or_null())
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= CUTOFF))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance", "digest")
    )


def _squared_distance_or_null() -> Column:
    return F.when(~F.col("base_failed"), _squared_distance())


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all quality rules, with their columns unchanged."""
    rejected = assess(docs).where("not kept").select("doc_id", "digest").distinct().alias("r")
    same = F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.xxhash64("d.text") == F.col("r.digest"))
    return docs.alias("d").join(rejected, same, "left_anti")


def quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return assess(read_documents(spark, base_dir)).drop("digest")
