"""Hard negatives: rows of another label that are almost as close to an anchor as its positives.

Rows are dealt out by a multiway hyperplane tree. Each node has a few split
points; a row goes to the subtree of the nearest one. For every split
point the node keeps the least and greatest distance to the rows of each
subtree. A search asks for scores within a window, which is an annulus around
the anchor: if the distances that a subtree can have from a split point don't
meet those of the annulus, no row of the subtree can be a result. What
remains are leaves of bounded size, which are compared row by row, so the results
are exact.

Scores are inner products. One more coordinate gives all rows the same length,
so that a greater score always is a smaller distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import materialize

#: Rows in a leaf, and queries compared with it at a time, at most.
LEAF_ROWS = 2048
QUERY_ROWS = 512
#: Split points of a node, and rows on which all nodes are laid out.
FANOUT = 8
SAMPLE_ROWS = 4096
#: A vector's components are multiplied by this and rounded down.
SCALE = 256

_VECTOR = "id long, label long, asks boolean, vector binary"
_QUERY = "anchor long, positive long, label long, vector binary, low double, high double"


@dataclass
class Node:
    """Split points with their subtrees: a node, or a number that stands for a cell of rows."""

    points: np.ndarray
    below: list[Node | int]
    cells: list[list[int]]
    low: np.ndarray = field(default_factory=lambda: np.empty(0))
    high: np.ndarray = field(default_factory=lambda: np.empty(0))


class Tree:
    """A multiway hyperplane tree over vectors that are lifted to length ``radius``."""

    def __init__(self, sample: np.ndarray, radius: float, share: float) -> None:
        """``share``: of how many rows each row of the sample stands for."""
        self.radius = radius
        self.nodes: list[Node] = []
        self.cells = 0
        self.root = self._build(self.lift(sample), LEAF_ROWS / share)

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.radius**2 - (vectors * vectors).sum(axis=1), 0))
        return np.concatenate([vectors, rest[:, None]], axis=1)

    def _build(self, rows: np.ndarray, enough: float) -> Node | int:
        if len(rows) > max(enough, 2 * FANOUT):
            chosen = [0]
            nearest = _distances(rows, rows[:1])[:, 0]
            while len(chosen) < FANOUT and nearest.max() > 1e-6 * self.radius:
                chosen.append(int(nearest.argmax()))
                nearest = np.minimum(nearest, _distances(rows, rows[chosen[-1:]])[:, 0])
            if len(chosen) > 1:
                side = _distances(rows, rows[chosen]).argmin(axis=1)
                first = self.cells
                below, cells = [], []
                for k in range(len(chosen)):
                    below.append(self._build(rows[side == k], enough))
                    cells.append(list(range(first, self.cells)))
                    first = self.cells
                self.nodes.append(Node(rows[chosen], below, cells))
                return self.nodes[-1]
        self.cells += 1
        return self.cells - 1

    def cell_of(self, lifted: np.ndarray) -> np.ndarray:
        out = np.empty(len(lifted), np.int64)
        todo = [(self.root, np.arange(len(lifted)))]
        while todo:
            at, rows = todo.pop()
            if isinstance(at, Node):
                side = _distances(lifted[rows], at.points).argmin(axis=1)
                todo += [(b, rows[side == k]) for k, b in enumerate(at.below)]
            else:
                out[rows] = at
        return out

    def set_ranges(self, ranges: dict[tuple[int, int, int], tuple[float, float]]) -> None:
        """``ranges``: least and greatest distance by (node, cell, split point). Subtrees without rows stay empty ranges."""
        for n, node in enumerate(self.nodes):
            of = lambda k, i, side, pick, none: pick([ranges[n, c, i][side] for c in node.cells[k] if (n, c, i) in ranges], default=none)
            size = range(len(node.points))
            node.low = np.array([[of(k, i, 0, min, np.inf) for k in size] for i in size])
            node.high = np.array([[of(k, i, 1, max, -np.inf) for k in size] for i in size])

    def cells_within(self, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, cell) of all cells that may have rows with a score from ``low`` to ``high``."""
        lengths = (vectors * vectors).sum(axis=1)
        slack = 1e-5 * (self.radius + np.sqrt(lengths))
        away = lambda score: np.sqrt(np.maximum(lengths + self.radius**2 - 2 * np.clip(score, -1e300, 1e300), 0))
        near, far = away(high) - slack, away(low) + slack
        asked = np.concatenate([vectors, np.zeros((len(vectors), 1))], axis=1)
        queries, cells = [], []
        todo = [(self.root, np.flatnonzero(low <= high))]
        while todo:
            at, rows = todo.pop()
            if isinstance(at, Node):
                own = _distances(asked[rows], at.points)[:, :, None]
                least = np.maximum(own - far[rows, None, None], near[rows, None, None] - own)
                meets = ((least <= at.high) & (own + far[rows, None, None] >= at.low)).all(axis=1)
                todo += [(b, rows[meets[:, k]]) for k, b in enumerate(at.below)]
            elif len(rows):
                queries.append(rows)
                cells.append(np.full(len(rows), at))
        return (np.concatenate(queries), np.concatenate(cells)) if queries else (np.empty(0, int), np.empty(0, int))


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows * rows).sum(axis=1)[:, None] + (points * points).sum(axis=1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


def _matrix(blobs: pd.Series, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(blobs), np.float64).reshape(-1, width)


def scaled_vectors(rows: DataFrame, anchors: Column) -> tuple[DataFrame, int]:
    """The rows that take part, with whole numbers as components, and the number of components."""
    part = rows.select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.coalesce(anchors, F.lit(False)).alias("asks"), F.col("embedding").cast("array<double>").alias("v")
    )
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = part.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull() & finite)
    kept = materialize(whole.groupBy("id").agg(F.min(F.struct("label", "v", "asks")).alias("r")).select("id", "r.*"))
    width = kept.agg(F.max(F.size("v"))).first()[0] or 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = [np.floor(SCALE * np.pad(v, (0, width - len(v)))).tobytes() for v in batch["v"]]
            yield batch[["id", "label", "asks"]].assign(vector=whole)

    return kept.mapInPandas(run, _VECTOR), width


def plant(vectors: DataFrame, width: int) -> tuple[Tree, DataFrame]:
    """The tree of all rows, and its leaves: ``leaf``, ``cell`` and the packed rows in order of id."""

    def longest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = _matrix(batch["vector"], width)
            yield pd.DataFrame({"rows": [len(rows)], "squares": [(rows * rows).sum(axis=1).max(initial=0)]})

    size = vectors.mapInPandas(longest, "rows long, squares double").agg(F.sum("rows").alias("rows"), F.max("squares").alias("squares")).first()
    sample = vectors.orderBy(F.xxhash64("id")).select("vector").limit(SAMPLE_ROWS).toPandas()
    tree = Tree(_matrix(sample["vector"], width), float(np.sqrt(size.squares or 0)), max((size.rows or 0) / max(len(sample), 1), 1))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(cell=tree.cell_of(tree.lift(_matrix(batch["vector"], width))))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for cell, rows in batch.groupby("cell"):
                for at in range(0, len(rows), LEAF_ROWS):
                    own = rows[at : at + LEAF_ROWS].sort_values("id")
                    lifted = tree.lift(_matrix(own["vector"], width))
                    ranges = []
                    for n, node in enumerate(tree.nodes):
                        if any(cell in c for c in node.cells):
                            away = _distances(lifted, node.points)
                            ranges += [(n, i, low, high) for i, (low, high) in enumerate(zip(away.min(axis=0), away.max(axis=0)))]
                    packed = [own["id"].to_numpy(np.int64).tobytes(), own["label"].to_numpy(np.int64).tobytes(), own["asks"].to_numpy(bool).tobytes(), b"".join(own["vector"])]
                    yield pd.DataFrame([[cell, *packed, ranges]], columns=["cell", "ids", "labels", "asks", "vectors", "ranges"])

    dealt = vectors.mapInPandas(deal, f"{_VECTOR}, cell long").orderBy("cell", "id")
    leaves = dealt.mapInPandas(pack, "cell long, ids binary, labels binary, asks binary, vectors binary, ranges array<struct<node: int, point: int, low: double, high: double>>")
    leaves = materialize(leaves.withColumn("leaf", F.monotonically_increasing_id()))
    # one row per cell and split point above it: bounded by the sample
    ranges = leaves.select("cell", F.explode("ranges").alias("r")).groupBy("r.node", "cell", "r.point").agg(F.min("r.low"), F.max("r.high")).collect()
    tree.set_ranges({(r[0], r[1], r[2]): (r[3], r[4]) for r in ranges})
    return tree, leaves.drop("ranges")


def _best(found: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``count`` greatest scores of each row among the ``found`` ones; of equal ones, the first columns."""
    columns = scores.shape[1]
    key = np.where(found, scores.astype(np.int64) * columns + np.arange(columns)[::-1], np.iinfo(np.int64).min)
    top = np.argpartition(key, -count, axis=1)[:, -count:] if columns > count else np.broadcast_to(np.arange(columns), key.shape)
    row = np.repeat(np.arange(len(key)), top.shape[1])
    kept = found[row, top.ravel()]
    return row[kept], top.ravel()[kept]


def _ranked(found: DataFrame, count: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= count)


def search(tree: Tree, leaves: DataFrame, width: int, queries: DataFrame, same_label: bool, count: int) -> DataFrame:
    """Per query the ``count`` rows with the greatest scores from ``low`` to ``high``: ``anchor``, ``positive``, ``id``, ``score``, ``rank``.

    Results have the query's label, or another one. The anchor itself is never
    among them. Queries reach the cells that the tree can't rule out for them,
    and are compared with each leaf there in blocks.
    """

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            query, cell = tree.cells_within(_matrix(batch["vector"], width), batch["low"].to_numpy(), batch["high"].to_numpy())
            for at in range(0, len(query), 4096):
                yield batch.iloc[query[at : at + 4096]].assign(cell=cell[at : at + 4096])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, r in batch.iterrows():
                ids, labels = np.frombuffer(r["ids"], np.int64), np.frombuffer(r["labels"], np.int64)
                scores = _matrix(r["vector"], width) @ _matrix(r[["vectors"]], width).T
                anchor, label, low, high = (r[name][:, None] for name in ("anchor", "label", "low", "high"))
                found = (scores >= low) & (scores <= high) & (ids != anchor) & ((labels == label) == same_label)
                row, at = _best(found, scores, count)
                yield pd.DataFrame({"anchor": r["anchor"][row], "positive": r["positive"][row], "id": ids[at], "score": scores[row, at].astype(np.int64)})

    routed = materialize(queries.mapInPandas(route, f"{_QUERY}, cell long"))
    # one row per cell: bounded by the sample that the tree was laid out on
    blocks = F.broadcast(routed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / QUERY_ROWS).alias("blocks")))
    block = F.pmod(F.xxhash64("anchor", "positive"), F.col("blocks"))
    together = routed.join(blocks, "cell").groupBy("cell", block.alias("block")).agg(F.collect_list(F.struct(*routed.drop("cell").columns)).alias("q"))
    asked = together.join(leaves.select("leaf", "cell"), "cell").select("leaf", *[F.col(f"q.{c}").alias(c) for c in routed.columns if c != "cell"])
    return _ranked(asked.join(leaves, "leaf").mapInPandas(compare, "anchor long, positive long, id long, score long"), count)


def _first_bounds(leaves: DataFrame, width: int, count: int) -> DataFrame:
    """Every anchor as a query for rows at least as close as the last of ``count`` positives in its own leaf."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, r in batch.iterrows():
                ids, labels, vectors = np.frombuffer(r["ids"], np.int64), np.frombuffer(r["labels"], np.int64), _matrix(r[["vectors"]], width)
                asks = np.flatnonzero(np.frombuffer(r["asks"], bool))
                for at in range(0, len(asks), QUERY_ROWS):
                    own = asks[at : at + QUERY_ROWS]
                    scores = np.where((labels == labels[own, None]) & (ids != ids[own, None]), vectors[own] @ vectors.T, -np.inf)
                    low = np.partition(scores, -count, axis=1)[:, -count] if len(ids) >= count else -np.inf
                    yield pd.DataFrame({"anchor": ids[own], "positive": 0, "label": labels[own], "vector": [v.tobytes() for v in vectors[own]], "low": low, "high": np.inf})

    return leaves.mapInPandas(run, _QUERY)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """The closest rows of other labels that score at most as high as a positive, and at least ``least_percent`` of it.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` tells which
    of them are anchors. An anchor's positives are the closest rows of its label.
    One row per result: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score``, ``negative_score``; the higher score comes first, of equal ones the smaller id.

    Rows without an id or label, or with a missing or non-finite component, take
    no part. Of rows that share an id, the smallest by label and vector counts. Shorter vectors
    are filled up with zeros. Scores are exact up to 2^50. Other columns are ignored.
    """
    vectors, width = scaled_vectors(rows, anchors)
    tree, leaves = plant(vectors, width)
    asked = materialize(_first_bounds(leaves, width, positives))
    close = materialize(search(tree, leaves, width, asked, True, positives))
    pairs = close.select("anchor", F.col("id").alias("pair"), "score").join(asked.select("anchor", "label", "vector"), "anchor")
    least = F.ceil(F.col("score") * least_percent / 100).cast("double")
    windows = pairs.select("anchor", F.col("pair").alias("positive"), "label", "vector", least.alias("low"), F.col("score").cast("double").alias("high"))
    found = search(tree, leaves, width, windows, False, negatives).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
    return found.join(close.select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score")), ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", "negative_id", "positive_score", "negative_score"
    )
