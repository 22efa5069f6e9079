"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of distinct word shingles. A classic banded index with
``L`` tables of ``k`` hashes computes ``L * k`` minhashes. Here ``COLLECTIONS``
small collections of ``k / 2`` hashes are computed, and every *pair* of
collections forms the key of one table: 20 collections of 3 hashes give 190
tables of 6 hashes from 60 minhashes instead of 1,140.

Large groups of similar documents never expand into all their pairs:

* documents with equal sets are one class from the start;
* a class with too many shingles that no other candidate has cannot reach the
  threshold with anyone and leaves (an exact bound, not a guess);
* in each table bucket the members are compared with one hub, the member with
  the fewest shingles of its own; verified links merge them;
* members that are still in different components of a bucket are compared if
  they share a rare shingle, or may share enough common ones: the parities of
  their shingle counts over ``PARITIES`` classes give a lower bound of the
  difference of two sets. So no link between components is lost.

Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import connected_components, materialize, read_documents

SHINGLE_WORDS = 5
#: Links need ``100 * |A & B| >= MIN_PERCENT * |A | B|``.
MIN_PERCENT = 75
#: With 20 collections of 3 hashes a pair at similarity 0.75 shares no table with probability 0.0003.
COLLECTIONS = 20
HASHES = 3
#: Members of unsettled buckets that may share a shingle for it to count as rare.
RARE = 5
#: Classes of shingles whose counts are known as odd or even for every candidate.
PARITIES = 1024

_MIX = np.uint64(0x9E3779B97F4A7C15)
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(text: str, known: dict[bytes, int]) -> np.ndarray:
    """64-bit hashes of the lower-cased words of a text; ``known`` remembers those of its batch."""
    words = text.encode("utf-8", "surrogatepass").translate(bytes.maketrans(_UPPER, _LOWER)).split()
    fresh = set(words).difference(known)
    if fresh:
        fresh = list(fresh)
        known.update(zip(fresh, pd.util.hash_array(np.array([w.decode("latin-1") for w in fresh], dtype=object), categorize=False).tolist()))
    return np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))


def shingle_set(text: str | None, words: int, known: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct hashes of the word shingles; a shorter text is one shingle, one without words none."""
    hashes = _word_hashes(text, known) if text else np.empty(0, np.uint64)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    windows = len(hashes) - width + 1
    out = np.full(windows, width, np.uint64)
    for k in range(width):
        out = _mixed(out * _MIX + hashes[k : k + windows])
    return np.unique(out)


def _collection_keys(shingles: np.ndarray, seeds: np.ndarray, hashes: int) -> np.ndarray:
    """One 64-bit key per collection, made from its minhashes; long texts go through in slices."""
    least = np.full(len(seeds), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 512):
        x = (shingles[start : start + 512, None] ^ seeds) * _MIX
        least = np.minimum(least, (x ^ (x >> np.uint64(32))).min(axis=0))
    keys = np.arange(len(seeds) // hashes, dtype=np.uint64)
    for k in range(hashes):
        keys = _mixed(keys * _MIX + least[k::hashes])
    return keys


def signatures(docs: DataFrame, words: int, collections: int, hashes: int) -> DataFrame:
    """Per document: the size and 128-bit digest of its shingle set and its collection keys."""
    seeds = _mixed(np.arange(1, collections * hashes + 1, dtype=np.uint64) * _MIX)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known: dict[bytes, int] = {}
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                s = shingle_set(text, words, known)
                digest = (int(_mixed(s).sum(dtype=np.uint64)), int(_mixed(s ^ _MIX).sum(dtype=np.uint64)))
                rows.append((doc_id, len(s), f"{digest[0]:016x}{digest[1]:016x}", _collection_keys(s, seeds, hashes).view(np.int64) if len(s) else []))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "collections"])

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n_shingles long, digest string, collections array<long>")


def _parities(shingles: np.ndarray) -> np.ndarray:
    """Bit ``c`` tells whether the number of shingles of class ``c`` is odd."""
    classes = (_mixed(shingles) % np.uint64(PARITIES)).astype(np.int64)
    return np.packbits(np.bincount(classes, minlength=PARITIES) & 1).view(np.int64)


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """Per document: its sorted shingle hashes and their parities."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known: dict[bytes, int] = {}
            sets = [shingle_set(text, words, known) for text in batch["text"]]
            yield pd.DataFrame({"node": batch["node"], "shingles": [s.view(np.int64) for s in sets], "parities": [_parities(s) for s in sets]})

    return docs.select("node", "text").mapInPandas(run, "node long, shingles array<long>, parities array<long>")


def _least_difference(a: str, b: str) -> Column:
    """At least so many shingles are in only one of two sets: a class whose parities differ has one or more."""
    return sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(PARITIES // 64)), F.lit(0))


def _bucket_members(classes: DataFrame) -> DataFrame:
    """(bucket, node) for every table bucket that at least two classes share.

    A class can only meet another in a table whose two collections both repeat,
    so collections that occur once go before the pairs are formed.
    """
    single = classes.select("node", F.posexplode("collections").alias("place", "key"))
    repeated = single.groupBy("place", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    kept = single.join(repeated, ["place", "key"]).groupBy("node").agg(F.sort_array(F.collect_list(F.struct("place", "key"))).alias("k"))
    pairs = F.expr(
        "flatten(transform(k, (a, i) -> transform(slice(k, i + 2, size(k)), b -> xxhash64(a.place, a.key, b.place, b.key))))"
    )
    members = kept.select("node", F.explode(pairs).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return members.join(shared, "bucket")


def _verified(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .withColumn("both", both)
        .where(100 * F.col("both") >= min_percent * (F.size("sa") + F.size("sb") - F.col("both")))
        .select("a", "b")
    )


def _unsettled_pairs(members: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Pairs that could still link two components of one bucket.

    ``members`` has the members of buckets with several components: ``bucket``,
    ``node``, ``size``, ``component`` and the bucket's ``main`` component. Two of
    them either share a rare shingle, one that at most ``RARE`` members have, or
    at most the rest of their shingles. The first kind is read from an index of
    rare shingles; of the second kind, only pairs whose rest is large enough
    and whose parities allow the similarity are left. Both stay far from all
    pairs of a bucket, and no link is lost.
    """
    nodes = materialize(members.select("node", "component").distinct())
    shingles = sets.join(nodes, "node").select("node", "component", F.explode("shingles").alias("shingle"))
    counts = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= RARE)
    rare = materialize(shingles.join(counts, "shingle"))

    x, y = rare.where("n > 1").alias("x"), rare.where("n > 1").alias("y")
    sharing = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.node") < F.col("y.node")) & (F.col("x.component") != F.col("y.component")))

    rest = members.join(rare.groupBy("node").agg(F.count(F.lit(1)).alias("rare")), "node", "left").withColumn("rest", F.col("size") - F.coalesce("rare", F.lit(0)))
    # less than this share can't reach the threshold with anyone
    rest = rest.where(100 * F.col("rest") >= min_percent * F.col("size"))
    rest = materialize(rest.join(sets.select("node", "parities"), "node"))
    u, v = rest.where("component <> main").alias("u"), rest.alias("v")
    most = F.least("u.rest", "v.rest")
    large = (F.col("u.component") != F.col("v.component")) & (100 * most >= min_percent * (F.col("u.size") + F.col("v.size") - most))
    alike = (100 + min_percent) * _least_difference("u.parities", "v.parities") <= (100 - min_percent) * (F.col("u.size") + F.col("v.size"))
    common = u.join(v, (F.col("u.bucket") == F.col("v.bucket")) & large & alike)
    return (
        sharing.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        .union(common.select(F.least("u.node", "v.node"), F.greatest("u.node", "v.node")))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    collections: int = COLLECTIONS,
    hashes: int = HASHES,
) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    ``docs`` needs ``doc_id`` (long) and ``text``. One row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable over links, itself included) and ``kept`` (it is that smallest).
    Documents without words, and null texts, have no shingles and stand alone.
    Repeated doc_ids count as one document per row and share an id; a null
    doc_id is never linked, has no component_id and is kept.
    """
    signed = materialize(signatures(docs, words, collections, hashes))
    classes = (
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("node"), F.first("collections").alias("collections"))
    )
    # one row per node also when a doc_id stands for several texts: a node is a class, named by its smallest row
    classes = materialize(classes)
    members = materialize(_bucket_members(classes))

    candidates = members.select("node").distinct()
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(candidates, "node")
    sets = materialize(shingle_sets(texts, words).dropDuplicates(["node", "shingles"]))
    own = (
        sets.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("n"), F.first("node").alias("node"))
        .where("n = 1")
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("own"))
    )
    sizes = (
        sets.select("node", F.size("shingles").alias("size"))
        .join(own, "node", "left")
        .select("node", "size", F.coalesce("own", F.lit(0)).alias("own"))
        .where(100 * (F.col("size") - F.col("own")) >= min_percent * F.col("size"))
    )
    alive = materialize(members.join(sizes, "node"))

    hubs = alive.groupBy("bucket").agg(F.min(F.struct((F.col("own") / F.col("size")).alias("share"), "node")).alias("hub"))
    first_pairs = alive.join(hubs, "bucket").select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).where("a <> b").distinct()
    links = materialize(_verified(first_pairs, sets, min_percent))
    found = connected_components(links)

    placed = materialize(
        alive.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    )
    split = (
        placed.groupBy("bucket")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min(F.struct((F.col("own") / F.col("size")).alias("share"), "component")).alias("hub"))
        .where("low < high")
        .select("bucket", F.col("hub.component").alias("main"))
    )
    more = materialize(_verified(_unsettled_pairs(materialize(placed.join(split, "bucket")), sets, min_percent), sets, min_percent))
    if not more.isEmpty():
        found = connected_components(links.union(more))

    groups = classes.select("digest", "n_shingles", "node").join(found, "node", "left").select("digest", "n_shingles", F.coalesce("component", "node").alias("component"))
    return (
        signed.select("doc_id", "n_shingles", "digest")
        .join(groups, ["digest", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_documents(spark, base_dir))
