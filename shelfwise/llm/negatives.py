"""Hard negatives: for an anchor and each of its positives, the most similar rows of other labels that are not much less similar.

Rows are searched through a multiway hyperplane tree.  Every row belongs to the
nearest of a node's split points.  Each split point stores, for itself and each of its
siblings, how near and how far the rows of that subtree are.  A search asks for scores
in a window; these rows lie in an annulus around the anchor, and a subtree drops out
when for any split point its distances cannot meet the annulus.  In the leaves that are
left every score is computed.

The split points come from a bounded sample of rows; all rows are dealt out to the
leaves, and the distances are gathered from all.  Sampled rows also give each search a
first lower bound.  Anchors travel to the leaves, and large leaves are cut, so that
a task holds a bounded number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

#: Rows from which the split points are chosen, split points of a node, and levels.
SAMPLE_ROWS, FANOUT, DEPTH = 4096, 8, 2
#: Most components of a leaf's vectors that one task holds, 8 bytes each.
LEAF_COMPONENTS = 16_000_000
#: Anchors whose scores a task computes at once.
BLOCK = 64
_ALL = np.iinfo(np.int64).max
#: Columns of a row, and those that tell it from others; ``row`` is a hash of the vector.
_KEY = ["id", "label", "row"]
_ROW = [*_KEY, "vector"]


def _vectors(column: pa.Array) -> np.ndarray:
    """An array column of equally many whole numbers a row, exact as floats up to 2^53."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Tree:
    """Node n has the split points ``points[n]``; the subtree of its k-th one is node ``FANOUT * n + k + 1``, or a leaf.

    ``near[n, i, j]`` and ``far[n, i, j]`` bound the distances from split point i to the rows of subtree j.
    The last i stands for the origin, so its distances are the rows' lengths.
    """

    points: np.ndarray
    near: np.ndarray
    far: np.ndarray

    @property
    def nodes(self) -> int:
        return len(self.points)

    def path(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per level: each row's node, its distances to the node's split points and the origin, and the nearest point's number."""
        node = np.zeros(len(rows), np.int64)
        while len(rows) and node[0] < self.nodes:  # all leaves are equally deep
            distances = np.empty((len(rows), self.points.shape[1] + 1))
            for own in np.unique(node):
                distances[node == own] = _distances(rows[node == own], np.vstack([self.points[own], np.zeros(rows.shape[1])]))
            child = distances[:, :-1].argmin(axis=1)
            yield node, distances, child
            node = self.points.shape[1] * node + child + 1

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(rows), np.int64)
        for node, _, child in self.path(rows):
            leaf = self.points.shape[1] * node + child + 1
        return leaf

    def within(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an anchor's number and a leaf that may hold rows with scores from ``low`` to ``high``."""
        which, node = np.flatnonzero(low <= high), np.zeros(int((low <= high).sum()), np.int64)
        fanout = self.points.shape[1]
        while len(node) and node[0] < self.nodes:
            found = []
            for own in np.unique(node):
                at = which[node == own]
                rows, near, far = anchors[at], self.near[own], self.far[own]
                # |a - x|^2 = |a|^2 + |x|^2 - 2 ax, with the length of x between those of the subtree.
                length = (rows**2).sum(axis=1)[:, None]
                inner = np.sqrt(np.maximum(length + near[-1] ** 2 - 2 * high[at, None], 0))
                outer = length + far[-1] ** 2 - 2 * low[at, None]
                away = _distances(rows, np.vstack([self.points[own], np.zeros(rows.shape[1])]))[:, :, None]
                least = np.maximum(away - far, near - away).max(axis=1)
                most = (away + far).min(axis=1)
                slack = 1e-6 * (1 + away.max(axis=1))
                meets = (far[-1] >= 0) & (outer >= 0) & (least <= np.sqrt(np.maximum(outer, 0)) + slack) & (most >= inner - slack)
                row, child = np.nonzero(meets)
                found.append((at[row], fanout * own + child + 1))
            which, node = (np.concatenate(x) for x in zip(*found, strict=True))
        return which, node


def choose_points(sample: np.ndarray, fanout: int = FANOUT, depth: int = DEPTH) -> Tree:
    """Split points of all nodes: of each node's sampled rows, one after the other the one farthest from those chosen before."""
    nodes = sum(fanout**level for level in range(depth))
    points = np.zeros((nodes, fanout, sample.shape[1]))
    rows = {0: sample}
    for node in range(nodes):
        own = rows.pop(node)
        chosen = own[:1] if len(own) else np.zeros((1, sample.shape[1]))
        while len(chosen) < fanout:
            away = _distances(own, chosen).min(axis=1)
            chosen = np.vstack([chosen, own[away.argmax()] if len(own) else chosen[0]])
        points[node] = chosen
        child = _distances(own, chosen).argmin(axis=1)
        rows |= {fanout * node + k + 1: own[child == k] for k in range(fanout)}
    shape = nodes, fanout + 1, fanout
    return Tree(points, np.full(shape, np.inf), np.full(shape, -1.0))


def _with_leaf(tree: Tree):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield pa.RecordBatch.from_arrays([pa.array(tree.leaves(_vectors(rows.column("vector")))), *rows.columns], names=["leaf", *rows.schema.names])

    return run


def _measure(tree: Tree):
    """Distances from each task's split points to its rows' subtrees, and the subtrees' row counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, far, counts = np.full(tree.near.shape, np.inf), np.full(tree.far.shape, -1.0), np.zeros((tree.nodes, tree.near.shape[2]), np.int64)
        for rows in batches:
            for node, distances, child in tree.path(_vectors(rows.column("vector"))):
                for point in range(distances.shape[1]):
                    np.minimum.at(near, (node, point, child), distances[:, point])
                    np.maximum.at(far, (node, point, child), distances[:, point])
                np.add.at(counts, (node, child), 1)
        node, point, child = np.nonzero(far >= 0)
        columns = {"node": node, "point": point, "child": child, "near": near[node, point, child], "far": far[node, point, child], "n": counts[node, child]}
        yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})

    return run


def build_tree(rows: DataFrame, sample: np.ndarray) -> tuple[DataFrame, Tree, dict[int, int]]:
    """All rows with their ``leaf``, the tree with its distances, and each leaf's row count.  The tree's size doesn't depend on the data's."""
    tree = choose_points(sample)
    placed = rows.mapInArrow(_with_leaf(tree), "leaf bigint, id bigint, label bigint, row bigint, vector array<int>").checkpoint()
    measured = placed.select("vector").mapInArrow(_measure(tree), "node bigint, point bigint, child bigint, near double, far double, n bigint")
    sizes = {}
    for r in measured.groupBy("node", "point", "child").agg(F.min("near").alias("near"), F.max("far").alias("far"), F.sum("n").alias("n")).collect():
        tree.near[r.node, r.point, r.child], tree.far[r.node, r.point, r.child] = r.near, r.far
        sizes[FANOUT * r.node + r.child + 1] = r.n
    return placed, tree, {leaf: n for leaf, n in sizes.items() if leaf >= tree.nodes}


def _best(scores: np.ndarray, ids: np.ndarray, low: int, high: int, most: int) -> np.ndarray:
    """Places of the ``most`` best scores in a window; ties go to smaller ids."""
    at = np.flatnonzero((scores >= low) & (scores <= high))
    if len(at) > most:  # those that tie with the last one stay until ids decide
        at = at[scores[at] >= np.partition(scores[at], len(at) - most)[len(at) - most]]
    return at[np.lexsort((ids[at], -scores[at]))[:most]]


@dataclass
class Search:
    """Finds, for each anchor and each of its windows of scores, the ``most`` best rows of its label or of the others."""

    tree: Tree
    pieces: dict[int, int]  #: parts that a leaf is cut into
    sample: tuple[np.ndarray, np.ndarray, np.ndarray]  #: ids, labels and vectors
    same: bool
    most: int

    def allowed(self, ids: np.ndarray, labels: np.ndarray, anchor: int, label: int) -> np.ndarray:
        return (labels == label) & (ids != anchor) if self.same else labels != label

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each anchor and part of a leaf that may hold results; ``low`` is raised to what the sample already has."""
        for rows in batches:
            if not rows.num_rows:
                continue
            anchors, (ids, labels, vectors) = _vectors(rows.column("vector")), self.sample
            scores = anchors @ vectors.T
            lows, highs = rows.column("low").to_pylist(), rows.column("high").to_pylist()
            for i, (anchor, label) in enumerate(zip(rows.column("id").to_pylist(), rows.column("label").to_pylist(), strict=True)):
                own = np.where(self.allowed(ids, labels, anchor, label), scores[i], -np.inf)
                for w, (low, high) in enumerate(zip(lows[i], highs[i], strict=True)):
                    best = _best(own, ids, low, high, self.most)
                    if len(best) == self.most:
                        lows[i][w] = int(own[best[-1]])
            spans = [(min(low), max(high)) for low, high in zip(lows, highs, strict=True)]
            which, leaf = self.tree.within(anchors, *np.array(spans, np.float64).T)
            cuts = np.array([self.pieces.get(int(x), 0) for x in leaf], np.int64)
            which, leaf = np.repeat(which, cuts), np.repeat(leaf, cuts)
            piece = np.arange(len(leaf)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
            bounds = [pa.array([x[i] for i in which], pa.list_(pa.int64())) for x in (lows, highs)]
            sent = [rows.column(n).take(pa.array(which)) for n in _ROW]
            yield pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(piece.astype(np.int32)), *sent, *bounds], names=["leaf", "piece", *_ROW, "low", "high"])

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search parts of leaves: of each, the rows come first and the anchors after them."""
        leaf, held, rows = None, [], None
        for batch in batches:
            places = np.stack([batch.column("leaf").to_numpy(), batch.column("piece").to_numpy()])
            searches = batch.column("low").is_valid().to_numpy(zero_copy_only=False)
            kind = np.vstack([places, searches])
            cuts = np.flatnonzero(np.concatenate([[True], (kind[:, 1:] != kind[:, :-1]).any(axis=0)]))
            for a, b in zip(cuts, [*cuts[1:], batch.num_rows], strict=True):
                part = batch.slice(a, b - a)
                if leaf != tuple(places[:, a]):
                    leaf, held, rows = tuple(places[:, a]), [], None
                columns = (*(part.column(n).to_numpy(zero_copy_only=False) for n in ("id", "label")), _vectors(part.column("vector")))
                if not searches[a]:
                    held.append(columns)
                    continue
                if rows is None and held:
                    rows, held = [np.concatenate(x) for x in zip(*held, strict=True)], []
                for start in range(0, len(columns[0]) if rows else 0, BLOCK):  # a part may have got no rows
                    block = slice(start, start + BLOCK)
                    yield self.results(rows, part.slice(start, BLOCK), *(c[block] for c in columns))

    def results(self, rows: list[np.ndarray], part: pa.RecordBatch, anchors: np.ndarray, own_labels: np.ndarray, queries: np.ndarray) -> pa.RecordBatch:
        ids, labels, vectors = rows
        scores, found = queries @ vectors.T, []
        windows = zip(part.column("low").to_pylist(), part.column("high").to_pylist(), strict=True)
        for i, (lows, highs) in enumerate(windows):
            at = np.flatnonzero((scores[i] >= min(lows)) & (scores[i] <= max(highs)))
            at = at[self.allowed(ids[at], labels[at], anchors[i], own_labels[i])]
            for w, (low, high) in enumerate(zip(lows, highs, strict=True)):
                best = at[_best(scores[i][at], ids[at], low, high, self.most)]
                found += [(i, w, ids[k], int(scores[i][k])) for k in best]
        i, w, other, score = zip(*found, strict=True) if found else ((),) * 4
        sent = [part.column(n).take(pa.array(i, pa.int64())) for n in _KEY]
        return pa.RecordBatch.from_arrays(
            [*sent, pa.array(w, pa.int32()), pa.array(other, pa.int64()), pa.array(score, pa.int64())], names=[*_KEY, "window", "other", "score"]
        )

    def run(self, anchors: DataFrame, placed: DataFrame) -> DataFrame:
        """The best rows of each anchor's windows (arrays ``low`` and ``high``), ranked from 1."""
        parts = F.create_map(*(F.lit(x) for leaf, n in self.pieces.items() for x in (leaf, n)))[F.col("leaf")]
        none = F.lit(None).cast("array<bigint>")
        rows = placed.select("leaf", F.pmod(F.xxhash64("id"), parts).cast("int").alias("piece"), *_ROW, none.alias("low"), none.alias("high"))
        fields = "leaf bigint, piece int, id bigint, label bigint, row bigint, vector array<int>, low array<bigint>, high array<bigint>"
        every = rows.unionByName(anchors.mapInArrow(self.send, fields)).repartition("leaf", "piece")
        every = every.sortWithinPartitions("leaf", "piece", F.col("low").isNotNull())
        found = every.mapInArrow(self.scan, "id bigint, label bigint, row bigint, window int, other bigint, score bigint")
        order = Window.partitionBy(*_KEY, "window").orderBy(F.desc("score"), "other")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= self.most)


def mine_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Up to ``negatives`` hard negatives for each anchor and each of its up to ``positives`` best positives.

    ``rows`` has ``id`` (bigint), ``label`` (bigint) and ``vector`` (array<int>, all of one length); other columns are
    ignored.  A score is an inner product.  Positives are the other rows with the anchor's label.  A negative has another label, and at
    least ``least_percent`` percent of the positive's score but no more than all of it.  Ties go to smaller ids.  Rows
    with a null in any of the three columns take no part.  Exactly repeated rows count once; rows that share only the id
    are rows of their own, but none is a positive of the other.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    rows = rows.select("id", "label", F.xxhash64("vector").alias("row"), "vector").dropna().dropDuplicates()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).collect()
    if not sample:
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    known = np.array([r.id for r in sample]), np.array([r.label for r in sample]), np.array([r.vector for r in sample], np.float64)
    placed, tree, sizes = build_tree(rows, known[2])
    pieces = {leaf: -(-n * known[2].shape[1] // LEAF_COMPONENTS) for leaf, n in sizes.items()}
    anchors = placed.where(anchor).select(*_ROW)
    all_scores = [F.array(F.lit(x).cast("bigint")).alias(n) for x, n in ((-_ALL, "low"), (_ALL, "high"))]
    near = Search(tree, pieces, known, True, positives).run(anchors.select("*", *all_scores), placed)
    # Sorted by rank, so that a window's number is its positive's place.
    chosen = near.groupBy(*_KEY).agg(F.sort_array(F.collect_list(F.struct("rank", "other", "score"))).alias("positives")).checkpoint()
    low = F.transform("positives", lambda p: F.ceil(p["score"] * least_percent / 100))
    windows = anchors.join(chosen, _KEY).select(*_ROW, low.alias("low"), F.col("positives.score").alias("high"))
    found = Search(tree, pieces, known, False, negatives).run(windows, placed)
    paired = found.join(chosen, _KEY).withColumn("_positive", F.get("positives", "window"))
    return paired.select(
        F.col("id").alias("anchor_id"),
        F.col("_positive.other").alias("positive_id"),
        "rank",
        F.col("other").alias("negative_id"),
        F.col("_positive.score").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth embedding, in steps of 1/256, with each seventh label off by one.

    Embeddings with a null, a NaN or an infinite component take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    wrong = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("int"))
    rows = embeddings.where(finite).select(F.col("vec_id").alias("id"), wrong.cast("bigint").alias("label"), steps.alias("vector"))
    return mine_negatives(rows, F.col("id") % 100 == 0)
