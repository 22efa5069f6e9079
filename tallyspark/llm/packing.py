"""Packing documents into token sequences of fixed size by bin completion.

How pieces combine depends on their lengths only, and there are at most
``capacity`` different lengths. The search therefore runs on the histogram of
lengths, however many documents there are: it takes the largest length left,
enumerates undominated fillings of the space beside it by branch and bound, and
uses the best filling for as many sequences as the histogram allows. Best-fit
plans, of all pieces and of those left along the way, are the incumbents: the
result never needs more sequences than best fit does. Documents
get their places afterwards, in parallel, from their rank among the pieces of
their length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import materialize, read_documents, tokenizer_file
from tallyspark.llm.word_tokens import encoder

CAPACITY = 4096
END_ID = 1
#: Fillings that one search may look at before it settles for the best so far.
SEARCH_STEPS = 2000
#: Shares into which the pieces of one length are split to number them.
SHARES = 64

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def fill(space: int, lengths: list[int], counts: dict[int, int], steps: int = SEARCH_STEPS) -> list[int]:
    """The fullest set of pieces for ``space``; of equally full ones, the one with the largest pieces.

    ``lengths`` are those in stock, ascending. The first filling is the best fit
    (always the largest piece that fits) and is finished whatever ``steps`` says.
    A step takes all pieces of one length at once, so thousands of tiny pieces
    cost no more than one. Branches go from large to small pieces and from many
    to few of a length, and are cut once even their full space could not waste less.
    """
    best: list[tuple[int, int]] = []
    least_waste = space + 1
    stack = [(space, len(lengths), 0, [])]  # space left, after so many pieces of the length at this index
    while stack and least_waste and (steps > 0 or not best):
        steps -= 1
        left, k, n, chosen = stack.pop()
        if left - _most(lengths, counts, k, left) >= least_waste:
            continue
        if n:
            stack.append((left + lengths[k], k, n - 1, chosen))
            chosen = [*chosen, (lengths[k], n)]
        k = min(bisect_right(lengths, left), k) - 1
        while k >= 0 and not counts[lengths[k]]:
            k -= 1
        if k >= 0:
            n = min(counts[lengths[k]], left // lengths[k])
            stack.append((left - n * lengths[k], k, n, chosen))
        elif left < least_waste:
            best, least_waste = chosen, left
    return [length for length, n in best for _ in range(n)]


def _most(lengths: list[int], counts: dict[int, int], top: int, space: int) -> int:
    """Upper bound of what the ``top`` smallest lengths can fill of a space."""
    total = 0
    for k in range(top - 1, -1, -1):
        total += lengths[k] * counts[lengths[k]]
        if total >= space:
            return space
    return total


def best_fit(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """Best-fit decreasing: from the longest on, each piece goes where it leaves the least space.

    Sequences with the same content are filled together, so the work depends on
    the number of different lengths and not on the number of pieces.
    """
    groups: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}  # by space left: how many sequences, (length, pieces) in each
    spaces: list[int] = []

    def put(space: int, times: int, content: list[tuple[int, int]]) -> None:
        if times:
            if space not in groups:
                groups[space] = []
                insort(spaces, space)
            groups[space].append((times, content))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            at = bisect_left(spaces, length)
            if at == len(spaces):
                put(capacity, -(-left // (capacity // length)), [])
            space = spaces[at]
            times, content = groups[space].pop()
            if not groups[space]:
                del groups[space], spaces[at]
            each = min(space // length, left)
            filled = min(times, left // each)
            put(space, times - filled, content)
            put(space - each * length, filled, [*content, (length, each)])
            left -= filled * each
    return [(times, [length for length, n in content for _ in range(n)]) for group in groups.values() for times, content in group]


def _size(patterns: list[tuple[int, list[int]]]) -> int:
    return sum(times for times, _ in patterns)


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """Sequences for a histogram of piece lengths: (how many, lengths in each).

    After 1, 2, 4, ... fillings the rest is also packed by best fit, and the plan
    with the fewest sequences is kept. The search ends early once even a rest
    without waste would need more.
    """
    counts = {length: n for length, n in histogram.items() if n}
    lengths = sorted(counts)
    patterns: list[tuple[int, list[int]]] = []
    incumbent = best_fit(counts, capacity)
    while lengths:
        rest = sum(length * counts[length] for length in lengths)
        if _size(patterns) - (-rest // capacity) > _size(incumbent):
            return incumbent
        if (n := len(patterns)) and n & (n - 1) == 0:
            incumbent = min(incumbent, patterns + best_fit({length: counts[length] for length in lengths}, capacity), key=_size)
        largest = lengths[-1]
        counts[largest] -= 1
        chosen = [largest, *fill(capacity - largest, lengths, counts)]
        counts[largest] += 1
        times = min(counts[length] // chosen.count(length) for length in set(chosen))
        for length in chosen:
            counts[length] -= times
        lengths = [length for length in lengths if counts[length]]
        patterns.append((times, chosen))
    return min(patterns, incumbent, key=_size)


def pieces(docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of all documents: whole ones, and longer ones cut every ``capacity`` ids."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                rows = [
                    (doc_id, k // (4 * capacity), k // 4, len(ids[k : k + 4 * capacity]) // 4, zlib.crc32(ids[k : k + 4 * capacity]))
                    for doc_id, ids in zip(part.column("doc_id").to_pylist(), tokens.encode([t or b"" for t in part.column("data").to_pylist()], end))
                    for k in range(0, len(ids), 4 * capacity)
                ]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return docs.select("doc_id", F.col("text").cast("binary").alias("data")).mapInArrow(run, PIECE)


def _places(patterns: list[tuple[int, list[int]]]) -> tuple[np.ndarray, ...]:
    """Runs of places: length and first rank (as one sorted key), first sequence, offset."""
    used: dict[int, int] = {}
    runs, sequence = [], 0
    for times, chosen in patterns:
        offset = 0
        for length in chosen:
            rank = used.get(length, 0)
            runs.append((length, rank, sequence, offset))
            used[length] = rank + times
            offset += length
        sequence += times
    length, rank, sequence_id, offset = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    return (length << 48) + rank, sequence_id - rank, offset


def pack(docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY) -> DataFrame:
    """Place every piece in a sequence: adds ``sequence_id`` and ``offset`` to ``pieces``.

    Null texts are empty and hold the end id alone. Rows that repeat a doc_id
    are packed as documents of their own. An empty table gives no rows.
    """
    cut = materialize(pieces(docs, vocabulary, capacity).withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SHARES))))
    shares = materialize(cut.groupBy("length", "share").agg(F.count(F.lit(1)).alias("n")))
    histogram = {row.length: row.n for row in shares.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most `capacity` rows
    keys, sequences, offsets = _places(plan(histogram, capacity))

    earlier = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    before = shares.select("length", "share", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    ranked = cut.withColumn("rank", F.row_number().over(within)).join(before, ["length", "share"]).withColumn("rank", F.col("rank") - 1 + F.col("before"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            run = np.searchsorted(keys, (batch["length"].to_numpy() << 48) + batch["rank"].to_numpy(), "right") - 1
            yield batch.drop(columns="rank").assign(sequence_id=sequences[run] + batch["rank"].to_numpy(), offset=offsets[run])

    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInPandas(place, f"{PIECE}, sequence_id long, offset long")


def pack_job(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Sequences of 4096 tokens from all documents."""
    return pack(read_documents(spark, base_dir), tokenizer_file("word_bpe_49k.json", tokenizers))
