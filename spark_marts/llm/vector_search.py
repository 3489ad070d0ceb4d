"""Nearest vectors by inner product, through binary codes that are indexed in several parts.

A learned rotation turns vectors into bits.  Codes within a Hamming radius of
another agree with it in at least one of their parts up to that part's share of
the radius, so looking up near values of each part finds every code within the
radius.  The vectors found are ranked by their exact products.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_marts.llm.common import materialize, read_table, whole_groups

#: Most vectors that the rotation and the radius are learned from.
SAMPLE_ROWS = 10_000
#: Bits of one part of a code: a part has one value a byte.
PART_BITS = 8
#: Rotations whose bits are joined to one code.
ROTATIONS = 2
#: Share of the sample's true neighbours that lie within the radius.
COVERED = 0.97
#: Vectors of one shard of the index, about.
SHARD_ROWS = 16_384
NEIGHBOURS = 20

#: Bytes of up to so many ones: what turns a value into all values that near.
_FLIPS = [np.flatnonzero(np.bitwise_count(np.arange(256)) <= n) for n in range(PART_BITS + 1)]


@dataclass(frozen=True)
class BinaryCodes:
    """Rotations to bits, and the Hamming radius that covers most true neighbours."""

    mean: np.ndarray
    rotations: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as bytes, one for each part."""
        return np.packbits((vectors - self.mean) @ self.rotations > 0, axis=1)


def distances(code: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hamming distances from one code to others."""
    return np.bitwise_count(codes ^ code).sum(1, dtype=np.int32)


def learn_codes(sample: np.ndarray, seed: int = 1, steps: int = 30) -> BinaryCodes:
    """Turn the sample's principal axes so that its signs lose least, once per rotation.

    The radius is read off from the true nearest neighbours, within the sample,
    of up to 500 of its vectors.  In a larger table neighbours are nearer.
    """
    rng, mean = np.random.default_rng(seed), sample.mean(0)
    centred = sample - mean
    axes = np.linalg.svd(centred.T @ centred)[0]
    turned, rotations = centred @ axes, []
    for _ in range(ROTATIONS):
        turn = np.linalg.qr(rng.normal(size=axes.shape))[0]
        for _ in range(steps):
            left, _, right = np.linalg.svd(turned.T @ np.where(turned @ turn > 0, 1.0, -1.0))
            turn = left @ right
        rotations.append(axes @ turn)
    codes = BinaryCodes(mean, np.concatenate(rotations, axis=1), 0)
    bits = codes.encode(sample)
    found = []
    for i in range(0, len(sample), max(1, len(sample) // 500)):
        products = sample @ sample[i]
        products[i] = -np.inf
        near = np.argsort(-products)[:min(NEIGHBOURS, len(sample) - 1)]
        found.append(distances(bits[i], bits[near]))
    radius = int(np.quantile(np.concatenate(found), COVERED)) if len(sample) > 1 else 0
    return BinaryCodes(mean, codes.rotations, radius)


class PartIndex:
    """Shard of vectors whose codes are listed by the value of each part."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: BinaryCodes):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.radius = ids[order], vectors[order], codes.radius
        self.codes = codes.encode(self.vectors)
        self.rows = np.argsort(self.codes, axis=0, kind="stable").T
        self.sizes = np.stack([np.bincount(part, minlength=256) for part in self.codes.T])
        self.starts = np.cumsum(self.sizes, axis=1) - self.sizes

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows of all codes within the radius.

        The parts' own radii add up to the radius, less one for each part but
        one: a code beyond every part's radius is beyond the whole.
        """
        parts = len(code)
        each, more = divmod(radius + 1 - parts, parts)
        hit = np.zeros(len(self.ids), bool)
        for p in range(parts):
            own = min(PART_BITS, each + (p < more))
            if own >= 0:
                near = _FLIPS[own] ^ int(code[p])
                sizes = self.sizes[p, near]
                places = np.repeat(self.starts[p, near] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                hit[self.rows[p, places]] = True
        rows = np.flatnonzero(hit)
        return rows[distances(code, self.codes[rows]) <= radius] if len(rows) else rows

    def nearest(self, query_id: int, query: np.ndarray, code: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and products of the nearest rows but the query's own; the radius grows until enough are found."""
        radius, limit = self.radius, 8 * len(code)
        while True:
            rows = self.within(code, radius)
            rows = rows[self.ids[rows] != query_id]
            if len(rows) >= count or radius >= limit:
                break
            radius = min(limit, radius + len(code))
        products = (self.vectors[rows] * query).sum(1)  # one order of adding for all rows: equal vectors tie
        if len(rows) > count:
            rows_in = products >= np.partition(products, -count)[-count]
            rows, products = rows[rows_in], products[rows_in]
        best = np.lexsort((self.ids[rows], -products))[:count]
        return self.ids[rows[best]], products[best]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(whole), -1)


def _searched(batches: Iterable[pa.RecordBatch], codes: BinaryCodes, count: int) -> Iterator[pa.RecordBatch]:
    """Build each shard's index from its first rows and answer the queries that follow."""
    held: list[pa.Table] = []
    index = shard = None
    for batch in batches:
        for number in np.unique(batch["shard"].to_numpy()).tolist():
            part = pa.Table.from_batches([batch]).filter(pa.array(batch["shard"].to_numpy() == number))
            if number != shard:
                held, index, shard = [], None, number
            asks = part["asks"].to_numpy()
            if not asks.all():
                held.append(part.filter(pa.array(~asks)))
            if not asks.any():
                continue
            if index is None and not held:
                continue
            if index is None:
                rows = pa.concat_tables(held)
                index, held = PartIndex(rows["vec_id"].to_numpy(), _matrix(rows["vector"]), codes), []
            queries = part.filter(pa.array(asks))
            vectors = _matrix(queries["vector"])
            found = [(q, *index.nearest(q, v, c, count))
                     for q, v, c in zip(queries["vec_id"].to_pylist(), vectors, codes.encode(vectors))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found])),
                 pa.array(np.concatenate([i for _, i, _ in found])),
                 pa.array(np.concatenate([p for _, _, p in found]))], names=["query_id", "vec_id", "score"])


def _best(batches: Iterable[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """Best answers of each query over all shards, with their ranks."""
    for table in whole_groups(batches, "query_id"):
        query, vec, score = (table[c].to_numpy() for c in ("query_id", "vec_id", "score"))
        order = np.lexsort((vec, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query) + 1
        keep = rank <= count
        yield pa.RecordBatch.from_arrays(
            [pa.array(query[keep]), pa.array(rank[keep].astype(np.int32)), pa.array(vec[order][keep]),
             pa.array(score[order][keep])], names=["query_id", "rank", "vec_id", "score"])


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows (vec_id, vector) that can be compared.

    Left out are null and zero vectors, those with null or non-finite
    components, rows without vec_id, and vectors of another length than most.
    """
    vector = F.col(column).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
            .where("vec_id IS NOT NULL AND vector IS NOT NULL").where(finite)
            .where(F.exists("vector", lambda x: x != 0)))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common["n"] if common else 0))


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = NEIGHBOURS,
                    column: str = "embedding") -> DataFrame:
    """Nearest ``count`` rows of each row for which ``is_query`` holds, among all other rows.

    Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision.  Equal scores rank by vec_id.  The search is approximate:
    a neighbour is missed when its code lies beyond the learned radius.  See
    ``usable`` for the rows that take no part.  Rows that share a vec_id are
    never each other's neighbours, and as queries they should be given once.

    Every shard of the index answers every query, so the work is the number of
    queries times that of shards; larger shards cost memory and save repeats.
    """
    rows = materialize(usable(vectors, column), "vectors")
    total = rows.count()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes = learn_codes(_matrix(sample["vector"]))
    shards = 1 + total // SHARD_ROWS
    stored = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"),
                         F.lit(False).alias("asks"), "vec_id", "vector")
    asked = rows.where(is_query).select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                                        F.lit(True).alias("asks"), "vec_id", "vector")
    found = (stored.unionByName(asked).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "asks")
             .mapInArrow(lambda batches: _searched(batches, codes, count),
                         "query_id long, vec_id long, score double"))
    return (found.repartition("query_id").sortWithinPartitions("query_id")
            .mapInArrow(lambda batches: _best(batches, count), "query_id long, rank int, vec_id long, score double"))


def embeddings_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest vectors of every twentieth embedding among all embeddings."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
