"""Near-duplicate documents: similarity sketches, banding and exact verification.

Texts become sets of word shingles.  Documents with equal sets collapse to one.
A sketch of each set falls into a bucket per band, and documents that meet in a
bucket and have like sketches form loose clusters.  The full sets of a cluster
are then compared, so that only exact similarity decides about a link.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_marts.llm.common import (connected_components, group_bounds, materialize, read_table,
                                    whole_groups)

#: Words of a shingle.
SHINGLE_WORDS = 5
#: Two documents are linked from this similarity on, in percent, unless another is given.
MIN_PERCENT = 80
#: Coordinates of a sketch.
SKETCH_SIZE = 192
#: A pair that is just similar enough misses every band with a lower probability than this.
MISSED = 1e-6
#: Most documents, and most shingles, of one block of a cluster.
BLOCK_DOCS, BLOCK_SHINGLES = 2000, 4_000_000
#: Most documents of a bucket whose sketches are compared with each other.
BUCKET_DOCS = 4000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (wraps around on purpose)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SEEDS = _mix(np.arange(1, 2 * SKETCH_SIZE + 1, dtype=np.uint64) * _MULTIPLIER)


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    Case of A-Z is ignored.  A text of fewer words is one shingle; a text
    without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = total * _MULTIPLIER + hashes[i:i + len(total)]
    return np.unique(_mix(total))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Similarity sketch of a non-empty set, by rounds of hashed bin placement.

    In each round every element falls into one bin with a hash; a bin keeps the
    smallest (round, hash).  Rounds end when all bins are filled.  Bins that are
    still empty after as many rounds as there are bins take the smallest hash of
    all elements in a round of their own, so every coordinate gets a value.
    """
    bins = np.full(SKETCH_SIZE, np.iinfo(np.uint64).max, np.uint64)
    done, together = 0, 1 + 3 * SKETCH_SIZE // len(shingles)
    while done < SKETCH_SIZE and bins.max() == np.iinfo(np.uint64).max:
        rounds = np.arange(done, min(SKETCH_SIZE, done + together), dtype=np.uint64)
        h = _mix(shingles[None, :] ^ _SEEDS[rounds][:, None])
        at = ((h & np.uint64(0xFFFFFFFF)) * np.uint64(SKETCH_SIZE)) >> np.uint64(32)
        np.minimum.at(bins, at.ravel().astype(np.int64),
                      ((rounds[:, None] << np.uint64(32)) | (h >> np.uint64(32))).ravel())
        done += together
    for b in np.flatnonzero(bins == np.iinfo(np.uint64).max):
        bins[b] = np.uint64((SKETCH_SIZE + int(b)) << 32) | (_mix(shingles ^ _SEEDS[SKETCH_SIZE + b]).min()
                                                       >> np.uint64(32))
    return bins


@functools.cache
def band_rows(min_percent: float) -> int:
    """Coordinates of a band: the most with which MISSED holds at ``min_percent``."""
    share = min_percent / 100
    return max((n for n in range(1, SKETCH_SIZE + 1) if (1 - share ** n) ** (SKETCH_SIZE // n) < MISSED),
               default=1)


@functools.cache
def least_alike(min_percent: float) -> int:
    """Coordinates on which two sketches must agree to be candidates.

    A pair of similarity ``min_percent`` agrees on fewer with a tenth of the
    probability MISSED at most.
    """
    share, below = min_percent / 100, 0.0
    for n in range(SKETCH_SIZE):
        below += math.comb(SKETCH_SIZE, n) * share ** n * (1 - share) ** (SKETCH_SIZE - n)
        if below > MISSED / 10:
            return n
    return SKETCH_SIZE


def _band_keys(bins: np.ndarray, size: int) -> np.ndarray:
    """A key per band of ``size`` coordinates; what is left over belongs to no band."""
    bands = SKETCH_SIZE // size
    rows = _mix(bins[:bands * size]).reshape(bands, size)
    key = np.arange(bands, dtype=np.uint64)
    for i in range(size):
        key = key * _MULTIPLIER + rows[:, i]
    return _mix(key).view(np.int64)


def _sketches(batches: Iterable[pa.RecordBatch], min_percent: float) -> Iterator[pa.RecordBatch]:
    """A row per document: size and digest of its set, band keys and a byte per coordinate."""
    band = band_rows(min_percent)
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            sizes, digests, keys, coordinates = [], [], [], []
            for text in part["text"]:
                found = shingle_set(text.as_py())
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                bins = sketch(found) if len(found) else None
                keys.append(None if bins is None else _band_keys(bins, band))
                coordinates.append(None if bins is None else _mix(bins).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(coordinates, pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "bands", "sketch"])


def _shingle_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            sets = [shingle_set(text.as_py()).tobytes() for text in part["text"]]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sets, pa.binary())],
                                             names=["doc_id", "shingles"])


def _stars(linked: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each document to the smallest one it reaches, given who is linked with whom."""
    label = ids.copy()
    while True:
        new = np.array([label[row].min() for row in linked])
        if (new == label).all():
            break
        label = new
    moved = label != ids
    return ids[moved], label[moved]


def _alike(sketches: np.ndarray, min_percent: float) -> np.ndarray:
    """Which sketches agree on enough coordinates."""
    out = np.empty((len(sketches),) * 2, bool)
    step = max(1, 4_000_000 // sketches.size)
    for i in range(0, len(sketches), step):
        same = (sketches[i:i + step, None] == sketches[None]).sum(2, dtype=np.int16)
        out[i:i + step] = same >= least_alike(min_percent)
    return out


def _similar(sets: list[np.ndarray], min_percent: float) -> np.ndarray:
    """Which sets have at least ``min_percent`` of their union in common, exactly."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[at] > 1
    owner, at = owner[shared], (np.cumsum(counts > 1) - 1)[at[shared]]
    common = np.zeros((len(sets),) * 2, np.float32)
    order = np.argsort(at, kind="stable")
    owner, at = owner[order], at[order]
    total = int((counts > 1).sum())
    width = max(1, min(total, 8_000_000 // len(sets)))
    for first in range(0, total, width):
        lo, hi = np.searchsorted(at, [first, first + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[lo:hi], at[lo:hi] - first] = 1
        common += has @ has.T
    union = sizes[:, None] + sizes[None] - common
    linked = 100 * common >= min_percent * union
    np.fill_diagonal(linked, True)
    return linked


def _links(batches: Iterable[pa.RecordBatch], column: str, min_percent: float) -> Iterator[pa.RecordBatch]:
    """Links inside each group of the column ``key``, by sketches or by full sets."""
    for table in whole_groups(batches, "key"):
        ids, values = table["doc_id"].to_numpy(), table[column]
        found = []
        for lo, hi in group_bounds(table["key"].to_numpy()):
            if hi - lo < 2:
                continue
            raw = [v.as_py() for v in values.slice(lo, hi - lo)]
            linked = (_alike(np.frombuffer(b"".join(raw), np.uint8).reshape(len(raw), -1), min_percent)
                      if column == "sketch"
                      else _similar([np.frombuffer(r, np.uint64) for r in raw], min_percent))
            found.append(_stars(linked, ids[lo:hi]))
        if found:
            a, b = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _links_by(groups: DataFrame, column: str, min_percent: float) -> DataFrame:
    return (groups.repartition("key").sortWithinPartitions("key")
            .mapInArrow(lambda batches: _links(batches, column, min_percent), "a long, b long"))


def _candidates(sets: DataFrame, min_percent: float) -> DataFrame:
    """Links between documents that share a bucket and have like sketches."""
    rows = sets.select("doc_id", F.explode("bands").alias("key"))
    buckets = materialize(rows.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
                          .where("n > 1"), "buckets")
    members = materialize(rows.join(buckets, "key"), "bucket_members")
    # A bucket too large to compare is one cluster: full sets decide later anyway.
    large = members.where(F.col("n") > BUCKET_DOCS).select(F.col("doc_id").alias("a"),
                                                           F.col("first").alias("b"))
    small = (members.where(F.col("n") <= BUCKET_DOCS).select("key", "doc_id")
             .join(sets.select("doc_id", "sketch"), "doc_id"))
    return large.unionByName(_links_by(small, "sketch", min_percent))


def _verified(docs: DataFrame, sets: DataFrame, clusters: DataFrame, min_percent: float) -> DataFrame:
    """Links confirmed on full sets.  Clusters above one block are compared block by block."""
    clusters = materialize(clusters.join(sets.select(F.col("doc_id").alias("node"), "n_shingles"), "node"),
                           "clusters")
    blocks = (clusters.groupBy("component")
              .agg(F.greatest(F.ceil(F.count("*") / F.lit(BLOCK_DOCS)),
                              F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES))).cast("int")
                   .alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = clusters.join(blocks, "component").select(
        F.col("node").alias("doc_id"), "component", own.alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    keyed = placed.select("doc_id", F.xxhash64("component", F.least("own", "other"),
                                               F.greatest("own", "other")).alias("key"))
    texts = docs.join(clusters.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    full = materialize(texts.mapInArrow(_shingle_sets, "doc_id long, shingles binary"), "shingles")
    return _links_by(keyed.join(full, "doc_id"), "shingles", min_percent)


def near_duplicates(docs: DataFrame, min_percent: float = MIN_PERCENT) -> DataFrame:
    """Group documents whose word shingles overlap by ``min_percent`` or more.

    Returns a row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id that can be reached over links, itself included) and kept
    (doc_id = component_id).

    A null or blank text has no shingles and no links.  A row without doc_id
    has none either: its component_id is null and it is kept.  Rows that share
    a doc_id count as one document.  Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    rows = materialize(docs.mapInArrow(
        lambda batches: _sketches(batches, min_percent),
        "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch binary"),
        "sketches")
    firsts = materialize(rows.where("n_shingles > 0 AND doc_id IS NOT NULL")
                         .groupBy("set_key").agg(F.min("doc_id").alias("first")), "distinct_sets")
    sets = materialize(
        rows.join(firsts.withColumnRenamed("first", "doc_id"), ["set_key", "doc_id"], "left_semi")
        .dropDuplicates(["doc_id"]), "sets")
    clusters = connected_components(_candidates(sets, min_percent))
    groups = connected_components(_verified(docs, sets, clusters, min_percent))
    merged = firsts.join(groups, F.col("first") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "first").alias("component_id"))
    out = rows.select("doc_id", "n_shingles", "set_key").join(merged, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def documents_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole document table, linked from a similarity of 85 % on."""
    return near_duplicates(read_table(spark, data_dir, "documents"), min_percent=85)


def drop_near_duplicates(docs: DataFrame, min_percent: float = MIN_PERCENT) -> DataFrame:
    """Keep the document with the smallest id of each group, with all its columns.

    Where documents share a doc_id or have none, each still counts on its own:
    of a group's rows, the first by doc_id (null last) and text stays.
    """
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        dropped = materialize(near_duplicates(docs, min_percent).where("NOT kept")
                              .select(F.col("doc_id").alias("dropped_id")), "near_copies")
        return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row")),
                       "numbered_documents")
    groups = near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "row.text"), min_percent)
    order = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", F.sha2("row.text", 256), "row_id")
    first = materialize(rows.select("row_id", order.alias("order"))
                        .join(groups.select(F.col("doc_id").alias("row_id"), "component_id"), "row_id")
                        .groupBy("component_id").agg(F.min("order")["row_id"].alias("row_id")).select("row_id"),
                        "kept_rows")
    return rows.join(first, "row_id", "left_semi").select("row.*")
