"""Token counts of whole texts, with huge documents encoded in overlapping chunks.

Encoding a text of many megabytes at once needs memory and time that grow with
its length. Here it is encoded in chunks that overlap. Two neighbouring chunks
are spliced at a boundary in their overlap that both encodings have and that
is proven stable: a word starts there, or a line break or tab that the
vocabulary never joins with its neighbours, and no piece reaches across either.
If an overlap holds no such boundary, it is doubled, and then the chunk itself,
until one is found or the text ends. So the work grows in proportion to the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import read_documents, tokenizer_file

#: Characters per chunk; a text of at most this length is encoded at once.
CHUNK_CHARS = 50_000
#: Characters that neighbouring chunks share at first.
OVERLAP_CHARS = 200
TOKEN_LIMIT = 4096

#: One model per vocabulary and worker process.
_models: dict[str, sentencepiece.SentencePieceProcessor] = {}


def model(data: bytes) -> sentencepiece.SentencePieceProcessor:
    """This worker's model for a vocabulary file's bytes.

    Splicing needs that pieces hold the word mark only at their start; other
    vocabularies are refused.
    """
    key = hashlib.sha256(data).hexdigest()
    if key not in _models:
        loaded = sentencepiece.SentencePieceProcessor(model_proto=data)
        if any("▁" in loaded.id_to_piece(i).lstrip("▁") for i in range(loaded.get_piece_size())):
            raise ValueError("the vocabulary has pieces across word starts; its texts can't be spliced")
        _models[key] = loaded
    return _models[key]


@cache
def _stable(encoder: sentencepiece.SentencePieceProcessor) -> re.Pattern[str]:
    """Places where a piece begins in any encoding.

    These are single spaces between two other characters, where a word starts,
    and line breaks and tabs if each is always a piece of its own.
    """
    pieces = [encoder.id_to_piece(i) for i in range(encoder.get_piece_size())]
    alone = [
        c
        for c in "\n\r\t"
        if not any(c in piece and piece != c for piece in pieces)
        and (1, 2) in [(piece.begin, piece.end) for piece in encoder.encode(f"a{c}b", return_type="proto").pieces]
    ]
    return re.compile("|".join([r"(?<=\S) (?=\S)", *alone]))


def _places(encoder: sentencepiece.SentencePieceProcessor, text: str, start: int, end: int) -> Iterator[int]:
    return (match.start() for match in _stable(encoder).finditer(text, start, end))


def _boundaries(encoder: sentencepiece.SentencePieceProcessor, text: str) -> tuple[list[int], dict[int, int]]:
    """Ids of a text, and the number of ids before each character place where a piece begins."""
    pieces = encoder.encode(text, return_type="proto").pieces
    # the library gives places in UTF-8 bytes
    characters = np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80) - 1
    before: dict[int, int] = {}
    for k, piece in enumerate(pieces):
        if piece.begin < len(characters):
            before.setdefault(int(characters[piece.begin]), k)
    return [piece.id for piece in pieces], before


def encode_spliced(
    encoder: sentencepiece.SentencePieceProcessor, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS
) -> Iterator[list[int]]:
    """The ids of a text, chunk by chunk; joined, they equal those of the whole text."""
    start, ids, before, skipped = 0, None, {}, 0
    end = min(len(text), chunk)
    ids, before = _boundaries(encoder, text[:end])
    while end < len(text):
        shared = overlap
        while True:
            # the next chunk starts behind such a place; the word mark that the library puts first is cut off with the overlap
            begin = next(_places(encoder, text, max(start + 1, end - shared), end), None)
            if begin is not None:
                next_end = min(len(text), end + chunk)
                next_ids, next_before = _boundaries(encoder, text[begin + 1 : next_end])
                splice = next((p for p in _places(encoder, text, begin + 2, end - 1) if p - start in before and p - begin - 1 in next_before), None)
                if splice is not None:
                    break
            if end - shared <= start + 1:  # no common boundary in the whole chunk: take twice the text at once
                end = min(len(text), start + 2 * (end - start))
                ids, before = _boundaries(encoder, text[start:end])
                if end == len(text):
                    break
                shared = overlap
            else:
                shared *= 2
        if end == len(text):
            break
        yield ids[skipped : before[splice - start]]
        start, end, ids, before = begin + 1, next_end, next_ids, next_before
        skipped = before[splice - start]
    yield ids[skipped:]


def count_tokens(docs: DataFrame, vocabulary: bytes, limit: int = TOKEN_LIMIT, chunk: int = CHUNK_CHARS) -> DataFrame:
    """Tokens of every text: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    A null text is empty: no bytes, no tokens, not over the limit.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = model(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = [text or "" for text in part.column("text").to_pylist()]
                short = iter(encoder.encode([t for t in texts if len(t) <= chunk], num_threads=1))
                counts = [len(next(short)) if len(t) <= chunk else sum(map(len, encode_spliced(encoder, t, chunk))) for t in texts]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("n_bytes"), pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sized.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def count_tokens_job(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents; ``tokenizers`` is the vocabulary folder."""
    return count_tokens(read_documents(spark, base_dir), tokenizer_file("piece_bpe_32k.model", tokenizers))
