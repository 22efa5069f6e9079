"""Ranked search for many queries over all documents, by range maxima of posting lists.

Documents are indexed in segments, each small enough for one task: per term of
the queries, the documents that hold it with their counts. When all segments
are counted, the impact of each entry is known, and a sparse table per posting
list answers which entry has the greatest impact within any range of documents.

A search starts with the interval of all documents of a segment. The sum of
the terms' range maxima bounds every score in an interval, so the intervals
with the greatest bounds come first: the document with the greatest impact
is scored and cuts its interval in two. What can't reach the best scores found
so far is left out. Spark then ranks the best documents of all segments.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import materialize, read_documents

#: Results per query.
BEST = 20
#: Posting entries of a segment, at least; its sparse tables take about 80 bytes an entry.
SEGMENT_ENTRIES = 1 << 19
#: Characters of query text that are searched together; larger query tables go through in several blocks.
BLOCK_CHARS = 8_000_000
#: Intervals that are cut at the same time.
CUTS = 256

_NO_ID = np.iinfo(np.int64).max
_SPLIT = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_SEGMENT = "documents long, words long, term array<int>, df array<int>, doc_id binary, length binary, entry_doc binary, entry_tf binary"


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_SPLIT).split()


def index_segments(docs: DataFrame, vocabulary: dict[bytes, int], least_entries: int = SEGMENT_ENTRIES) -> DataFrame:
    """One row per segment: its counts, and the posting lists of the terms in ``vocabulary``, in order of term and document."""

    def segment(documents: int, words: int, kept: list, terms: list, counts: list) -> pd.DataFrame:
        doc_id, length, size = np.array(kept, np.int64).reshape(-1, 3).T
        term = np.array(terms, np.int32)
        order = np.argsort(term, kind="stable")
        present, df = np.unique(term, return_counts=True)
        entry_doc = np.repeat(np.arange(len(size), dtype=np.int32), size)[order]
        blobs = [doc_id, length, entry_doc, np.minimum(np.array(counts, np.int64), 2**31 - 1).astype(np.int32)[order]]
        return pd.DataFrame([[documents, words, present, df.astype(np.int32), *[b.tobytes() for b in blobs]]], columns=["documents", "words", "term", "df", "doc_id", "length", "entry_doc", "entry_tf"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = (0, 0, [], [], [])
        for batch in batches:
            for missing, doc_id, text in zip(batch["doc_id"].isna(), batch["doc_id"], batch["text"]):
                documents, words, kept, terms, counts = state
                found = terms_of(text)
                known = Counter(map(vocabulary.get, found))
                known.pop(None, None)
                if known:
                    kept.append((_NO_ID if missing else int(doc_id), len(found), len(known)))
                    terms.extend(known)
                    counts.extend(known.values())
                state = (documents + bool(found), words + len(found), kept, terms, counts)
                if len(terms) >= least_entries:
                    yield segment(*state)
                    state = (0, 0, [], [], [])
        if state[0]:
            yield segment(*state)

    # doc_id stays exact beside nulls: pandas would turn such a column into doubles
    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(run, _SEGMENT)


class Segment:
    """Posting lists with a sparse table of the places of range maxima."""

    def __init__(self, row: pd.Series, documents: int, words: int) -> None:
        read = lambda name, kind: np.frombuffer(row[name], kind)
        self.doc_id, length = read("doc_id", np.int64), read("length", np.int64)
        self.doc, tf = read("entry_doc", np.int32), read("entry_tf", np.int32).astype(np.int64)
        norm = 75 + 25 * length * documents // words
        self.impact = 1_000_000_000 * tf // (1000 * tf + 12 * norm[self.doc])
        ends = np.cumsum(row["df"]).tolist()
        self.lists = dict(zip(np.asarray(row["term"]).tolist(), zip([0, *ends], ends)))
        self.key = np.repeat(np.arange(len(ends)), row["df"]) * len(self.doc_id) + self.doc
        self.rank = {t: k for k, t in enumerate(self.lists)}
        levels = [np.arange(len(self.doc), dtype=np.int32)]
        while 2 << (len(levels) - 1) <= max(row["df"], default=0):
            step = 1 << (len(levels) - 1)
            a, b = levels[-1][:-step], levels[-1][step:]
            levels.append(np.where(self.impact[a] >= self.impact[b], a, b))
        self.offset = np.concatenate([[0], np.cumsum([len(x) for x in levels])[:-1]])
        self.table = np.concatenate(levels)

    def _top(self, start: np.ndarray, end: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per interval (row), the sum of the range maxima of all terms (columns) and the document with the greatest one."""
        full = end > start
        level = np.frexp(np.maximum(end - start, 1))[1] - 1
        at = self.offset[level]
        a, b = self.table[np.where(full, at + start, 0)], self.table[np.where(full, at + end - (1 << level), 0)]
        best = np.where(self.impact[a] >= self.impact[b], a, b)
        value = np.where(full, self.impact[best] * weight, 0)
        return value.sum(axis=1), self.doc[best[np.arange(len(best)), value.argmax(axis=1)]]

    def search(self, query: list[tuple[int, int]], least: int, best: int = BEST) -> tuple[np.ndarray, np.ndarray]:
        """(doc_id, score) of the documents that may be among the ``best``, none below the score ``least``."""
        known = [(t, w) for t, w in query if w > 0 and t in self.lists]
        if not known:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        weight = np.array([w for _, w in known], np.int64)
        base = np.array([self.rank[t] for t, _ in known], np.int64) * len(self.doc_id)
        start, end = (np.array([[self.lists[t][side] for t, _ in known]]) for side in (0, 1))
        bound, cut = self._top(start, end, weight)
        docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        while len(bound):
            first = np.argpartition(-bound, CUTS)[:CUTS] if len(bound) > CUTS else np.arange(len(bound))
            rest = np.ones(len(bound), bool)
            rest[first] = False
            s, e, d = start[first], end[first], cut[first, None]
            at = np.searchsorted(self.key, base + d)
            holds = (at < e) & (self.doc[np.minimum(at, len(self.doc) - 1)] == d)
            score = np.where(holds, self.impact[np.minimum(at, len(self.doc) - 1)] * weight, 0).sum(axis=1)
            docs, scores = np.concatenate([docs, self.doc_id[d[:, 0]]]), np.concatenate([scores, score])
            if len(scores) > best:
                least = max(least, np.partition(scores, -best)[-best])
            docs, scores = docs[scores >= least], scores[scores >= least]
            s, e = np.concatenate([s, at + holds]), np.concatenate([at, e])
            b, c = self._top(s, e, weight)
            new, old = (b > 0) & (b >= least), rest & (bound >= least)
            start, end, bound, cut = (np.concatenate([x[old], y[new]]) for x, y in ((start, s), (end, e), (bound, b), (cut, c)))
        order = np.lexsort((docs, -scores))[:best]
        return docs[order], scores[order]


def _search_block(docs: DataFrame, queries: DataFrame, best: int) -> DataFrame:
    asked = queries.distinct().collect()
    wanted = [Counter(terms_of(q.text)) for q in asked]
    vocabulary = {t: k for k, t in enumerate(sorted(set().union(*wanted)))}
    segments = materialize(index_segments(docs, vocabulary))
    total = segments.agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).first()
    # one row per term of this block of queries
    df = dict(segments.select(F.explode(F.arrays_zip("term", "df")).alias("t")).groupBy("t.term").agg(F.sum("t.df")).collect())
    documents, words = total.documents or 0, total.words or 0
    weight = {k: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for k, n in df.items()}
    searches = [[(vocabulary[t], n * weight[vocabulary[t]]) for t, n in q.items() if vocabulary[t] in weight] for q in wanted]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # the best scores of earlier segments hold for later ones of the task
        reached = [np.ones(0, np.int64)] * len(searches)
        for batch in batches:
            for _, row in batch.iterrows():
                segment = Segment(row, documents, words)
                for k, query in enumerate(searches):
                    least = reached[k][-best] if len(reached[k]) >= best else 1
                    found, scores = segment.search(query, least, best)
                    reached[k] = np.sort(np.concatenate([reached[k], scores]))[-best:]
                    yield pd.DataFrame({"query": k, "doc_id": found, "score": scores})

    found = segments.mapInPandas(run, "query int, doc_id long, score long").withColumn("doc_id", F.when(F.col("doc_id") != int(_NO_ID), F.col("doc_id")))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    ranked = found.withColumn("rank", place).where(F.col("rank") <= best)
    items = docs.sparkSession.createDataFrame([(k, q.item_id) for k, q in enumerate(asked)], f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
    return ranked.join(items, "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents of each query: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``; other columns are ignored. Scores are whole numbers above 0, equal ones by
    ascending doc_id, and a term that a query repeats counts as often. Null
    texts have no terms; queries without a match have no rows. Each row of
    ``docs`` is a document, repeated ones too, and those without an id come last
    among equals. Rows of ``queries`` that repeat id and text are searched once.
    """
    queries = queries.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    blocks = -(-(queries.agg(F.sum(F.length("text"))).first()[0] or 1) // BLOCK_CHARS)
    parts = [queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k) for k in range(blocks)]
    return reduce(DataFrame.unionByName, [_search_block(docs, part, best) for part in parts])


def search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that resemble each benchmark item most."""
    return search(read_documents(spark, base_dir), spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet"))
