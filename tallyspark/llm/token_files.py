"""Token-id files in word-aligned Simple-8b coding.

A file holds one row per document in ascending ``doc_id`` order: its number of
ids, 64-bit words with the ids, and the place of the first word of every block
of 512 ids, so that blocks can be decoded on their own.

Each word starts (lowest 4 bits) with a selector that says how many ids of
which width fill the other 60 bits. Selector 0 is the escape: one id of more
than 30 bits. A word at the end of a block may be
partly empty. Encoding and decoding run over all blocks of a batch at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import new_folder, read_documents, tokenizer_file
from tallyspark.llm.word_tokens import encoder

BLOCK_IDS = 512
#: Ids per word by selector; each gets 60 // count bits.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2])
WIDTHS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30])
#: Id that ends a document.
END_ID = 1
#: Bytes of text encoded together.
SLICE_BYTES = 4 << 20


def pack(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words for the ids (unsigned 32-bit) of several documents.

    Returns the words, the number of words of every block and the number of
    blocks of every document.
    """
    blocks = -(-lengths // BLOCK_IDS)
    document = np.repeat(np.arange(len(lengths)), blocks)
    number = np.arange(len(document)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    starts = (np.cumsum(lengths) - lengths)[document] + number * BLOCK_IDS
    ends = starts + np.minimum(BLOCK_IDS, lengths[document] - number * BLOCK_IDS)

    # one row per block; the zeros behind a block's ids fit any width
    row = BLOCK_IDS + int(COUNTS.max())
    table = np.zeros((len(starts), row), np.uint32)
    table[np.arange(row) < (ends - starts)[:, None]] = ids
    table = table.ravel()
    selector = np.zeros(len(table), np.int8)
    for s in range(len(COUNTS) - 1, 0, -1):
        fits = table < np.uint32(1 << WIDTHS[s])
        if not fits.any():
            break
        run = 1  # places from which `run` ids fit
        while run < COUNTS[s]:
            step = min(run, COUNTS[s] - run)
            fits[:-step] &= fits[step:]
            run += step
        np.copyto(selector, s, where=fits)

    at, stop = np.arange(len(starts)) * row, np.arange(len(starts)) * row + ends - starts
    active, chosen, owner = np.flatnonzero(starts < ends), [], []
    while len(active):
        place = at[active]
        chosen.append(place)
        owner.append(active)
        place = place + COUNTS[selector[place]]
        at[active] = place
        active = active[place < stop[active]]
    if not chosen:
        return np.empty(0, np.uint64), np.zeros(len(starts), np.int64), blocks
    first = np.sort(np.concatenate(chosen))
    kinds = selector[first]
    words = kinds.astype(np.uint64)
    for s in np.unique(kinds):
        rows = np.flatnonzero(kinds == s)
        word = words[rows]
        for k in range(COUNTS[s]):
            word |= table[first[rows] + k].astype(np.uint64) << np.uint64(4 + k * (60 // COUNTS[s]))
        words[rows] = word
    return words, np.bincount(np.concatenate(owner), minlength=len(starts)), blocks


def unpack(words: np.ndarray, block_words: np.ndarray, block_ids: np.ndarray) -> np.ndarray:
    """Ids of consecutive blocks, from their words, words per block and ids per block."""
    kinds = (words & np.uint64(15)).astype(np.int64)
    counts = COUNTS[kinds]
    owner = np.repeat(np.arange(len(block_words)), block_words)
    before = np.cumsum(counts) - counts
    first_word = np.cumsum(block_words) - block_words
    place = before - before[first_word[owner]] + (np.cumsum(block_ids) - block_ids)[owner]
    ends = np.cumsum(block_ids)[owner]
    ids = np.zeros(int(block_ids.sum()), np.uint64)
    for s in np.unique(kinds):
        rows = np.flatnonzero(kinds == s)
        width = 60 // COUNTS[s]
        for k in range(COUNTS[s]):
            at = place[rows] + k
            inside = at < ends[rows]
            ids[at[inside]] = (words[rows[inside]] >> np.uint64(4 + k * width)) & np.uint64((1 << int(width)) - 1)
    return ids


def _encoded(docs: DataFrame, vocabulary: bytes, bounds: list[int]) -> DataFrame:
    """Per document: its file, number of ids, first word of each block, and words."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                payload = tokens.encode([text or b"" for text in part.column("data").to_pylist()], end)
                lengths = np.array([len(p) // 4 for p in payload])
                words, block_words, blocks = pack(np.frombuffer(b"".join(payload), "<u4"), lengths)
                last_block = np.cumsum(blocks)
                word_ends = np.r_[0, np.cumsum(block_words)]
                data, offsets, raw = [], [], words.tobytes()
                for a, b in zip(last_block - blocks, last_block):
                    data.append(raw[8 * word_ends[a] : 8 * word_ends[b]])
                    offsets.append((word_ends[a:b] - word_ends[a]).astype(np.int32))
                ids = part.column("doc_id")
                file = np.searchsorted(bounds, ids.fill_null(np.iinfo(np.int64).min).to_numpy(), "right")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file, pa.int32()), ids, pa.array(lengths), pa.array(offsets, pa.list_(pa.int32())), pa.array(data, pa.binary())],
                    names=["file", "doc_id", "n_tokens", "block_starts", "words"],
                )

    return docs.select("doc_id", F.col("text").cast("binary").alias("data")).mapInArrow(
        run, "file int, doc_id long, n_tokens long, block_starts array<int>, words binary"
    )


def _with_starts(rows: DataFrame) -> DataFrame:
    """Adds ``first``, the ids of earlier documents in the same file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            lengths = batch.column("n_tokens").to_numpy()
            first = total + np.cumsum(lengths) - lengths
            total += int(lengths.sum())
            yield batch.append_column("first", pa.array(first, pa.int64()))

    return rows.mapInArrow(run, "file int, doc_id long, n_tokens long, block_starts array<int>, words binary, first long")


def write_token_files(docs: DataFrame, vocabulary: bytes, path: str, files: int) -> None:
    """Encode all texts and write them to ``path`` in ascending doc_id order.

    Null texts are empty and hold the end id alone. Rows without a doc_id come
    first; rows that repeat one stay next to each other, ordered by content.
    """
    cuts = docs.agg(F.percentile_approx("doc_id", [k / files for k in range(1, files)] or [0.5], 10_000).alias("cuts")).first().cuts
    bounds = sorted(set(cuts or [])) if files > 1 else []
    placed = _encoded(docs, vocabulary, bounds).repartitionById(files, F.col("file")).sortWithinPartitions("doc_id", "n_tokens", "words")
    _with_starts(placed).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start`` (ids of all earlier documents), ``n_tokens`` and ``ids``' checksum.

    ``ids_crc32`` is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    rows = spark.read.parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                lengths = part.column("n_tokens").to_numpy()
                data = part.column("words").to_pylist()
                starts = part.column("block_starts").to_pylist()
                block_words = np.concatenate([np.diff([*s, len(d) // 8]) for s, d in zip(starts, data)])
                block_ids = np.concatenate([np.minimum(BLOCK_IDS, n - BLOCK_IDS * np.arange(len(s))) for s, n in zip(starts, lengths)])
                raw = unpack(np.frombuffer(b"".join(data), "<u8"), block_words, block_ids).astype("<u4").tobytes()
                ends = 4 * np.cumsum(lengths)
                sums = [zlib.crc32(raw[a:b]) for a, b in zip(ends - 4 * lengths, ends)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("file"), part.column("doc_id"), part.column("first"), part.column("n_tokens"), pa.array(sums, pa.int64())],
                    names=["file", "doc_id", "first", "n_tokens", "ids_crc32"],
                )

    decoded = rows.select("file", "doc_id", "first", "n_tokens", "block_starts", "words").mapInArrow(
        run, "file int, doc_id long, first long, n_tokens long, ids_crc32 long"
    )
    # one row per file: their number is chosen by the writer
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    before = F.coalesce(F.sum("ids").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = totals.select("file", before.alias("before"))
    return decoded.join(F.broadcast(offsets), "file").select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def token_files_job(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token files of all documents below the shared checkpoint folder and read them back."""
    path = new_folder(spark, "token-files")
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_token_files(read_documents(spark, base_dir), tokenizer_file("word_bpe_49k.json", tokenizers), path, files)
    return read_token_files(spark, path)
