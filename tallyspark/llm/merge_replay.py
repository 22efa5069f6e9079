"""Byte-level BPE over a corpus by replaying the merges in rank order.

The usual encoder runs the merge loop once per word. Here a task collects the
distinct words of its share of the corpus, indexes which token pairs stand at
which places, and applies every merge once, in rank order, at all places of
that pair. A merge touches only its two neighbours, whose new pairs enter the
index. Words seen before in the same worker are not replayed again.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm.common import read_documents, tokenizer_file

#: How the vocabulary splits text into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words that a worker remembers; beyond it, it forgets all and goes on.
REMEMBERED_WORDS = 600_000

#: One encoder per vocabulary and worker process.
_encoders: dict[str, MergeReplay] = {}


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class MergeReplay:
    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.single = [ranks[bytes([b])] for b in range(256)]
        #: Rank of the token that two neighbours make, by ``left << 32 | right``.
        self.pairs = {
            ranks[token[:k]] << 32 | ranks[token[k:]]: rank
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        }
        self.known: dict[str, tuple[int, ...]] = {}
        self.split = regex.compile(SPLIT_PATTERN).findall

    def replay(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """Token ids of distinct words, all merged together."""
        pair, single = self.pairs.get, self.single
        tokens: list[int] = []  # of all words; -1 after each word and in place of merged tokens
        for word in words:
            tokens.extend([single[b] for b in word])
            tokens.append(-1)
        after = list(range(1, len(tokens) + 1))
        before = list(range(-1, len(tokens) - 1))

        places: dict[int, list[int]] = {}
        for k, (a, b) in enumerate(pairwise(tokens)):
            if (rank := pair(a << 32 | b)) is not None:
                if rank in places:
                    places[rank].append(k)
                else:
                    places[rank] = [k]
        waiting = list(places)
        heapq.heapify(waiting)
        while waiting:
            rank = heapq.heappop(waiting)
            todo = places.pop(rank, ())
            if len(todo) > 1:
                todo.sort()
            for done, k in enumerate(todo):
                right = after[k]
                if pair(tokens[k] << 32 | tokens[right]) != rank:
                    continue  # a merge next to it has taken one of its tokens
                tokens[k], tokens[right] = rank, -1
                after[k] = follows = after[right]
                before[follows] = k
                left = before[k]
                lower = False
                for at, new in ((left, pair(tokens[left] << 32 | rank)), (k, pair(rank << 32 | tokens[follows]))):
                    if new is not None:
                        if new in places:
                            places[new].append(at)
                        else:
                            places[new] = [at]
                            heapq.heappush(waiting, new)
                        lower |= new < rank
                if lower:  # a pair of lower rank arose: it comes before the places that are left
                    if rank not in places:
                        places[rank] = []
                        heapq.heappush(waiting, rank)
                    places[rank].extend(todo[done + 1 :])
                    break

        out, at = [], 0
        for word in words:
            end = at + len(word)
            out.append(tuple([t for t in tokens[at:end] if t >= 0]))
            at = end + 1
        return out

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of every text."""
        split = [self.split(text) for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        fresh = list(set().union(*split).difference(self.known))
        self.known.update(zip(fresh, self.replay([word.encode() for word in fresh])))
        known = self.known
        return [[i for word in words for i in known[word]] for words in split]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encoder(data: bytes) -> MergeReplay:
    """The encoder of this worker for a vocabulary file's bytes."""
    key = hashlib.sha256(data).hexdigest()
    if key not in _encoders:
        _encoders[key] = MergeReplay(read_ranks(data))
    return _encoders[key]


def encode_and_decode(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Encode every text, decode the ids again and return the digests of both.

    One row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by one space) and ``decoded_sha256`` (of the decoded
    bytes). A null text is empty: no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(shared.value)
        decimal = {i: str(i) for i in bpe.tokens}
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                all_ids = bpe.encode([text or "" for text in part.column("text").to_pylist()])
                columns = [
                    part.column("doc_id"),
                    pa.array(map(len, all_ids), pa.int64()),
                    pa.array([hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest() for ids in all_ids], pa.string()),
                    pa.array([hashlib.sha256(bpe.decode(ids)).hexdigest() for ids in all_ids], pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_and_decode_job(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level token digests of all documents; ``tokenizers`` is the vocabulary folder."""
    return encode_and_decode(read_documents(spark, base_dir), tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))
