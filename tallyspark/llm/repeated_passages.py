"""Removal of passages that occur more than once in a corpus, by prefix-free parsing.

A byte goes when some string of ``length`` bytes that covers it also starts
anywhere else in the corpus, the same document included. A suffix array of the
whole corpus would show such strings as neighbours; prefix-free parsing gets
the same order from two much smaller parts:

1. *Parse.* A rolling hash over 8-byte windows triggers at its local minimum
   among the first bytes of every string of ``length`` bytes. Triggers depend
   on content only, so equal strings hold the same trigger at the same place.
   A phrase is the stretch of string starts that share one trigger, with the
   bytes that those strings cover.
2. *Dictionary.* Phrases are counted by hash. A phrase whose trigger context
   occurs once holds no repeated string; equal phrases are kept once, with
   their count. Highly repetitive text shrinks to its distinct phrases here.
3. *Suffix order.* Within blocks of the dictionary, sorting what follows each
   trigger gives the suffix array of the parse, sorting what precedes it gives
   the order of the phrase suffixes. The two ranks of a string, one for each
   side of its trigger, name its class in corpus order, and classes with two or
   more starts are repeated.

A trigger context with very many different surroundings (a passage pasted into
a large share of all documents) is not gathered into one block: its strings are
counted by 128-bit hashes in a distributed aggregation instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import materialize, read_documents

#: Strings of this many bytes that occur twice are removed.
LENGTH = 200
#: Bytes after a trigger that are hashed to tell whether its surroundings can repeat.
CONTEXT = 40
#: Dictionary phrases that one suffix sort holds at a time.
BLOCK_PHRASES = 20_000
#: Bytes of text parsed together.
SLICE_BYTES = 2 << 20

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)

PHRASE = "context long, phrase long, doc_id long, row long, low long, trigger long, high long"


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, by doubling."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def parse(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Phrases of the documents ``data[starts[k]:ends[k]]`` of at least ``length`` bytes each.

    Returns per phrase: context hash, phrase hash, document index, and the
    places of its first string start, its trigger and its last string start.
    """
    grams = np.ndarray(len(data) - 7, np.dtype("<u8"), data, strides=(1,))
    hashed = _mix(grams ^ np.uint64(_ODD))
    ranked = (hashed & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashed), dtype=np.uint64)
    trigger = (_least(ranked, length - CONTEXT + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)

    last = ends - length
    first = np.zeros(len(trigger) + 1, np.int64)
    np.add.at(first, starts, 1)
    np.add.at(first, last + 1, -1)
    valid = np.flatnonzero(np.cumsum(first[:-1]) > 0)
    t = trigger[valid]
    new = np.flatnonzero(np.r_[True, (t[1:] != t[:-1]) | (np.diff(valid) != 1)])
    low, high, t = valid[new], valid[np.r_[new[1:] - 1, len(valid) - 1]], t[new]

    context = np.zeros(len(t), np.uint64)
    for k in range(0, CONTEXT, 8):
        context = _mix(context * np.uint64(_ODD) + hashed[t + k])
    powers = np.full(len(hashed) + 1, _ODD, np.uint64)
    powers[0] = 1
    inverse = np.full(len(hashed) + 1, _INVERSE, np.uint64)
    inverse[0] = 1
    sums = np.r_[np.uint64(0), np.cumsum(hashed * np.cumprod(powers)[:-1])]
    phrase = _mix((sums[high + length - 7] - sums[low]) * np.cumprod(inverse)[low] + (high - low).astype(np.uint64))
    return context, phrase, np.searchsorted(starts, low, "right") - 1, low, t, high


def phrases(docs: DataFrame, length: int) -> DataFrame:
    """The phrases of every document; ``row`` tells rows with one doc_id apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(i, r, t) for i, r, t in zip(*(c.to_pylist() for c in batch.columns)) if t is not None and len(t) >= length]
            while texts:
                size, taken = 0, 0
                while taken < len(texts) and (not taken or size + len(texts[taken][2]) <= SLICE_BYTES):
                    size += len(texts[taken][2])
                    taken += 1
                part, texts = texts[:taken], texts[taken:]
                data = np.frombuffer(b"".join(t for *_, t in part), np.uint8)
                ends = np.cumsum([len(t) for *_, t in part])
                starts = np.r_[0, ends[:-1]]
                context, phrase, k, low, trigger, high = parse(data, starts, ends, length)
                ids = pa.array([i for i, *_ in part], pa.int64()).take(pa.array(k))
                rows = np.array([r for _, r, _ in part])[k]
                columns = [context.view(np.int64), phrase.view(np.int64), ids, rows, low - starts[k], trigger - starts[k], high - starts[k]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["context", "phrase", "doc_id", "row", "low", "trigger", "high"])

    return docs.select("doc_id", "row", "data").mapInArrow(run, PHRASE)


def _neighbours(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of the strings, and how many leading bytes each shares with the one before it."""
    order = np.array(sorted(range(len(strings)), key=strings.__getitem__), np.int64)
    rows = np.frombuffer(b"".join(strings[k].ljust(width, b"\0") for k in order), np.uint8).reshape(len(strings), width)
    sizes = np.array([len(strings[k]) for k in order])
    differ = np.c_[rows[1:] != rows[:-1], np.ones(len(rows) - 1, bool)]
    return order, np.r_[0, np.minimum(differ.argmax(axis=1), np.minimum(sizes[1:], sizes[:-1]))]


def repeated_starts(texts: list[bytes], before: np.ndarray, starts: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """For distinct phrases: which of their string starts occur twice or more, as a matrix.

    ``before`` is the number of bytes before the trigger, ``starts`` the number
    of string starts in the phrase, ``counts`` how often the phrase occurs.
    """
    n = len(texts)
    flags = np.zeros((n, int(starts.max())), bool)
    after_order, after_shared = _neighbours([t[b:] for t, b in zip(texts, before)], length)
    before_order, before_shared = _neighbours([t[:b][::-1] for t, b in zip(texts, before)], int(before.max()) or 1)
    after_rank, before_rank = np.empty(n, np.int64), np.empty(n, np.int64)
    for distance in range(int(before.max()) + 1):
        active = np.flatnonzero((distance <= before) & (distance > before - starts))
        if len(active):
            after_rank[after_order] = np.cumsum(after_shared < length - distance)
            before_rank[before_order] = np.cumsum(before_shared < distance)
            _, place = np.unique(after_rank[active] * (n + 1) + before_rank[active], return_inverse=True)
            flags[active, before[active] - distance] = np.bincount(place, counts[active])[place] > 1
    return flags


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """(first, last) of every stretch of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist()))


def _by_suffix_order(dictionary: DataFrame, length: int, blocks: int) -> DataFrame:
    """Repeated string starts of dictionary phrases, one suffix sort per block."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        flags = repeated_starts(
            block["data"].tolist(), (block["trigger"] - block["low"]).to_numpy(), (block["high"] - block["low"] + 1).to_numpy(), block["n"].to_numpy(), length
        )
        rows = [(c, p, a, b) for c, p, f in zip(block["context"], block["phrase"], flags) for a, b in _runs(f)]
        return pd.DataFrame(rows, columns=["context", "phrase", "first", "last"])

    return (
        dictionary.withColumn("block", F.pmod(F.xxhash64("context"), F.lit(blocks)))
        .groupBy("block")
        .applyInPandas(run, "context long, phrase long, first long, last long")
    )


def _by_hash(dictionary: DataFrame, length: int) -> DataFrame:
    """The same for phrases of very common contexts: every string is counted by its hash."""
    strings = dictionary.select(
        "context", "phrase", "n", "data", F.explode(F.sequence(F.lit(0).cast("long"), F.col("high") - F.col("low"))).alias("first")
    ).withColumn("string", F.substring("data", F.col("first").cast("int") + 1, F.lit(length)))
    # the constant comes first: it seeds the second hash, which then reads the string anew
    keyed = strings.select("context", "phrase", "first", "n", F.xxhash64("string").alias("h1"), F.xxhash64(F.lit(1), "string").alias("h2"))
    common = keyed.groupBy("h1", "h2").agg(F.sum("n").alias("total")).where("total > 1").drop("total")
    return keyed.join(common, ["h1", "h2"]).select("context", "phrase", "first", F.col("first").alias("last"))


def _same_row() -> Column:
    return F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("d.row") == F.col("s.row"))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte ranges covered by repeated strings: ``doc_id``, ``row``, ``start``, ``end`` (may overlap).

    ``docs`` has ``doc_id``, ``row`` and ``data`` (bytes).
    """
    found = phrases(docs, length)
    # computed first, so that the join with it can split a very common context
    contexts = materialize(
        found.groupBy("context")
        .agg(F.count(F.lit(1)).alias("n"), F.min("phrase").alias("least"), F.max("phrase").alias("most"))
        .where("n > 1")
        .select("context", (F.col("least") != F.col("most")).alias("mixed"))
    )
    repeated = materialize(found.join(contexts, "context"))

    place = F.struct("doc_id", "row", "low", "trigger", "high")
    entries = materialize(repeated.where("mixed").groupBy("context", "phrase").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("at")))
    widths = entries.groupBy("context").agg(F.count(F.lit(1)).alias("kinds"))
    entries = entries.join(widths, "context").select("context", "phrase", "n", "kinds", "at.*")
    snippets = entries.groupBy("doc_id", "row").agg(F.collect_list(F.struct("context", "phrase", "n", "kinds", "low", "trigger", "high")).alias("entries"))
    dictionary = materialize(
        docs.alias("d")
        .join(snippets.alias("s"), _same_row())
        .select("data", F.explode("entries").alias("e"))
        .select("e.*", F.substring("data", F.col("e.low").cast("int") + 1, (F.col("e.high") - F.col("e.low")).cast("int") + length).alias("data"))
    )
    blocks = 1 + dictionary.count() // (BLOCK_PHRASES // 2)
    few = F.col("kinds") <= BLOCK_PHRASES
    ranges = _by_suffix_order(dictionary.where(few), length, blocks).unionByName(_by_hash(dictionary.where(~few), length))

    partly = repeated.where("mixed").join(ranges, ["context", "phrase"]).select("doc_id", "row", (F.col("low") + F.col("first")).alias("start"), (F.col("low") + F.col("last") + length).alias("end"))
    wholly = repeated.where("not mixed").select("doc_id", "row", F.col("low").alias("start"), (F.col("high") + length).alias("end"))
    return partly.unionByName(wholly)


def _cut(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What remains outside the spans, and the number of maximal removed runs."""
    rest, runs, end = [], 0, 0
    for a, b in spans:
        if a > end or not runs:
            rest.append(data[end:a])
            runs += 1
        end = max(end, b)
    return b"".join([*rest, data[end:]]), runs


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every row of ``docs`` with the bytes that remain after removing repeated passages.

    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``remaining`` (binary) to ``doc_id`` and ``text``'s row. A null text is
    empty; texts shorter than ``length`` stay whole. Rows that repeat a doc_id
    are documents of their own, so repeated rows remove each other's text.
    """
    data = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data"))
    # equal ids are told apart by content and, for equal rows, by their number
    data = data.withColumn("row", F.xxhash64("data"))
    spans = repeated_spans(data, length).groupBy("doc_id", "row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                rest, runs = _cut(text, [(s["start"], s["end"]) for s in spans or ()])
                rows.append((doc_id, len(text), len(text) - len(rest), runs, hashlib.sha256(rest).hexdigest(), rest))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "remaining"]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)], names=names)

    joined = data.alias("d").join(spans.alias("s"), _same_row(), "left")
    return joined.select("d.doc_id", "d.data", "s.spans").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, remaining binary"
    )


def without_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The rows of ``docs``, their columns unchanged but for ``text`` without repeated passages.

    Null texts stay null. Bytes that a cut leaves of a split character go too.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    data = keyed.select("doc_id", "row", F.col("text").cast("binary").alias("data")).where("data is not null")
    spans = repeated_spans(data, length).groupBy("doc_id", "row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_cut(t.encode(), [(x["start"], x["end"]) for x in s])[0].decode("utf-8", "ignore") for t, s in zip(texts, spans)], dtype=object)

    joined = keyed.alias("d").join(spans.alias("s"), _same_row(), "left")
    text = F.when(F.col("s.spans").isNull(), F.col("d.text")).otherwise(cut(F.coalesce("d.text", F.lit("")), F.coalesce("s.spans", F.array().cast("array<struct<start:bigint,end:bigint>>"))))
    return joined.select(*[text.alias("text") if c == "text" else F.col(f"d.doc.`{c}`").alias(c) for c in docs.columns])


def remove_repeated_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document, as sizes and a digest."""
    return remove_repeated_passages(read_documents(spark, base_dir)).drop("remaining")
