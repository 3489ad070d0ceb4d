"""Hard negatives for contrastive training: rows of other labels that score just below a positive.

An added component gives all vectors of a shard the same length, so that a large
inner product means a small angle.  A cover tree over them bounds the products of
everything below a node, and a search leaves out the nodes that its windows of
scores can't need.  Rows are compared by their exact products.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_marts.llm.common import materialize
from spark_marts.llm.integer_vectors import exact_products, int_matrix, integer_vectors

#: Vectors of one shard, about.
SHARD_ROWS = 16_384
#: Rows of a node that isn't split further.
LEAF_ROWS = 64
#: Each level of the tree covers this share of the distance that the level above covers.
SHRINK = 0.75
#: Centres in a node that may turn out to cover few rows before the rest stays undivided.
POOR_CENTRES = 32
POSITIVES, NEGATIVES = 5, 10
#: Scores of negatives, in percent of the positive's.
LOWEST, HIGHEST = 30, 90


@dataclass
class Node:
    """Rows [start, end) of a tree, of which those up to ``own`` belong to no child."""

    start: int
    end: int
    centre: np.ndarray
    reach: float = 0.0
    own: int = 0
    labels: tuple[int, int] = (0, 0)
    children: list[Node] = field(default_factory=list)


class CoverTree:
    """Vectors on a sphere, grouped level by level around centres that keep their distance."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        squares = (vectors.astype(float) ** 2).sum(1)
        self.radius = float(np.sqrt(squares.max())) or 1.0
        points = np.column_stack([vectors, np.sqrt(np.maximum(self.radius ** 2 - squares, 0))]) / self.radius
        order = np.lexsort((labels, ids))
        self.root = Node(0, len(ids), points[order[0]])
        waiting = [(self.root, 2.0)]
        while waiting:
            node, cover = waiting.pop()
            members = order[node.start:node.end]
            node.labels = int(labels[members].min()), int(labels[members].max())
            cosines = points[members] @ node.centre
            node.reach = float(np.arccos(np.clip(cosines.min(), -1, 1)))
            node.own = node.end
            if len(members) > LEAF_ROWS and node.reach > 1e-6:
                cover = SHRINK * min(cover, 2 * np.sin(node.reach / 2))
                order[node.start:node.end] = self._split(node, members, points, cover)
                waiting += [(child, cover) for child in node.children]
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]

    @staticmethod
    def _split(node: Node, members: np.ndarray, points: np.ndarray, cover: float) -> np.ndarray:
        """Give the node a child for each centre within ``cover`` of enough rows; returns its rows in order.

        Each centre is a row that no earlier centre covers, the first being the
        node's own.
        """
        least, groups, loose, poor = 1 - cover ** 2 / 2, [], [], 0
        centre = node.centre
        while len(members) and poor < POOR_CENTRES:
            near = points[members] @ centre >= least
            near[0] |= not near.any()
            if near.sum() > LEAF_ROWS // 4:
                groups.append((centre, members[near]))
            else:
                loose.append(members[near])
                poor += 1
            members = members[~near]
            centre = points[members[0]] if len(members) else centre
        own = np.concatenate([*loose, members]).astype(np.int64)
        node.own = at = node.start + len(own)
        for centre, rows in groups:
            node.children.append(Node(at, at + len(rows), centre))
            at += len(rows)
        return np.concatenate([own, *(rows for _, rows in groups)])

    def _bounds(self, node: Node, query: np.ndarray, length: float) -> tuple[float, float]:
        """Lowest and highest product that a row below the node can have with the query."""
        if not length:
            return 0.0, 0.0
        angle = np.arccos(np.clip(node.centre[:-1] @ query / length, -1, 1))
        size = length * self.radius
        slack = 1e-6 * size + 1e-6
        return (size * np.cos(min(np.pi, angle + node.reach)) - slack,
                size * np.cos(max(0.0, angle - node.reach)) + slack)

    def search(self, own_id: int, label: int, query: np.ndarray, windows: list[tuple[int, int]], count: int,
               same_label: bool) -> list[tuple[np.ndarray, np.ndarray]]:
        """First ``count`` ids and products within each window (lowest, highest), ends included.

        Only rows of the query's label count, or only others.  Higher products
        come first, ties by id.
        """
        length = float(np.sqrt((query.astype(float) ** 2).sum()))
        # Lowest product that can still enter each window's answer.
        floors = np.array([low for low, _ in windows], float)
        tops = np.array([high for _, high in windows], float)
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        low, high = self._bounds(self.root, query, length)
        queue = [(-high, 0, low, self.root)]
        pushed = 0
        while queue and -queue[0][0] >= floors.min():
            high, _, low, node = heapq.heappop(queue)
            one_label = node.labels[0] == node.labels[1] == label
            if (not node.labels[0] <= label <= node.labels[1]) if same_label else one_label:
                continue
            if not ((-high >= floors) & (low <= tops)).any():
                continue
            if node.own > node.start:
                rows = slice(node.start, node.own)
                products = exact_products(self.vectors[rows], query[:, None])[:, 0]
                fits = ((self.labels[rows] == label) == same_label) & (self.ids[rows] != own_id)
                fits &= ((products[:, None] >= floors) & (products[:, None] <= tops)).any(1)
                if fits.any():
                    ids = np.concatenate([ids, self.ids[rows][fits]])
                    scores = np.concatenate([scores, products[fits]])
                    for w, (_, top) in enumerate(windows):
                        inside = scores[(scores >= floors[w]) & (scores <= top)]
                        if len(inside) >= count:
                            floors[w] = np.partition(inside, -count)[-count]
            for child in node.children:
                low, high = self._bounds(child, query, length)
                pushed += 1
                heapq.heappush(queue, (-high, pushed, low, child))
        order = np.lexsort((ids, -scores))
        ids, scores = ids[order], scores[order]
        inside = [np.flatnonzero((scores >= low) & (scores <= high))[:count] for low, high in windows]
        return [(ids[rows], scores[rows]) for rows in inside]


def _searched(batches: Iterable[pa.RecordBatch], count: int, same_label: bool) -> Iterator[pa.RecordBatch]:
    """Build the tree of a shard from its first rows and answer the anchors that follow."""
    held: list[pa.RecordBatch] = []
    tree = None
    for batch in batches:
        asks = batch["asks"].to_numpy(zero_copy_only=False)
        if not asks.all():
            held.append(batch.filter(pa.array(~asks)))
        if not asks.any():
            continue
        if tree is None and held:
            rows = pa.Table.from_batches(held)
            tree = CoverTree(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), int_matrix(rows["vector"]))
            held = []
        if tree is None:
            return
        anchors = batch.filter(pa.array(asks))
        found = []
        for anchor, label, vector, windows in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(),
                                                  int_matrix(anchors["vector"]), anchors["windows"].to_pylist()):
            limits = [(w["low"], w["high"]) for w in windows]
            for w, (ids, scores) in zip(windows, tree.search(anchor, label, vector, limits, count, same_label)):
                found.append((np.full(len(ids), anchor), np.full(len(ids), w["id"]), ids, scores))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found)],
                                         names=["anchor_id", "window_id", "vec_id", "score"])


def _first_rows(stored: DataFrame, anchors: DataFrame, shards: int, count: int, same_label: bool) -> DataFrame:
    """First ``count`` rows of all shards for each anchor and window, with their rank."""
    every = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"),
                           "vec_id", "label", "vector", "windows")
    rows = stored.select(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).cast("int").alias("shard"),
                         F.lit(False).alias("asks"), "vec_id", "label", "vector",
                         F.lit(None).cast(anchors.schema["windows"].dataType).alias("windows"))
    found = (rows.unionByName(every).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "asks")
             .mapInArrow(lambda batches: _searched(batches, count, same_label),
                         "anchor_id long, window_id long, vec_id long, score long"))
    best = Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor: Column, column: str = "embedding") -> DataFrame:
    """Mine negatives for each row for which ``is_anchor`` holds, among all rows.

    An anchor's positives are the POSITIVES rows of its label with the highest
    inner products.  For each, its negatives are the first NEGATIVES rows of
    other labels that score between LOWEST and HIGHEST percent of it.  Returns
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score;
    ties go by vec_id, and fewer rows come back where there are no more.

    ``integer_vectors`` says how components are rounded.  Rows without label or
    vec_id take no part, and rows that are repeated count once.  A row is never
    matched with one of the same vec_id; of anchors that share one, the first by
    label and vector asks.  Positives of negative score have no negatives.

    Every shard answers every anchor, so the work is at most anchors times rows;
    the tree saves the more of it, the more the vectors are clustered.
    """
    stored = materialize(integer_vectors(rows.where("label IS NOT NULL AND vec_id IS NOT NULL"),
                                         F.col("label").cast("long").alias("label"), column=column).distinct(), "vectors")
    shards = 1 + stored.count() // SHARD_ROWS
    any_score = F.array(F.struct(F.lit(0).cast("long").alias("id"), F.lit(-2 ** 62).cast("long").alias("low"),
                                 F.lit(2 ** 62).cast("long").alias("high")))
    anchors = (stored.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("a"))
               .select("vec_id", "a.*"))
    positives = materialize(_first_rows(stored, anchors.withColumn("windows", any_score), shards, POSITIVES, True)
                            .select("anchor_id", F.col("vec_id").alias("positive_id"),
                                    F.col("score").alias("positive_score")), "positives")
    window = F.struct(F.col("positive_score").alias("id"), F.expr(f"({LOWEST} * positive_score + 99) DIV 100").alias("low"),
                      F.expr(f"{HIGHEST} * positive_score DIV 100").alias("high"))
    windows = positives.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_set(window).alias("windows"))
    asking = anchors.join(windows, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    negatives = _first_rows(stored, asking, shards, NEGATIVES, False)
    return (positives.join(negatives.withColumnRenamed("window_id", "positive_score"),
                                      ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
