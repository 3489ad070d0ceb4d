"""Pack tokenized documents into sequences of a fixed length, by sums of squares."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from spark_marts.llm.common import materialize, read_table
from spark_marts.llm.word_tokens import tokenizer_file, word_tokens

SEQUENCE_TOKENS = 4096
#: Id that ends each document.
END_ID = 1
#: Pieces that one task packs, about.  Each task leaves a few sequences part-filled.
PIECES_PER_TASK = 100_000

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _pieces(batches: Iterable[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    """Tokenize whole texts and cut only those that are longer than a sequence."""
    tokens, end = word_tokens(vocabulary), np.uint32(END_ID).tobytes()
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids = tokens.encode(text.as_py()) + end
            for piece, at in enumerate(range(0, len(ids), 4 * SEQUENCE_TOKENS)):
                part = ids[at:at + 4 * SEQUENCE_TOKENS]
                rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int32(), *[pa.int64()] * 3])],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])


def pack(lengths: Iterable[int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int]]:
    """Sequence and offset of each piece; give the longest first to fill sequences best.

    The squared numbers of open sequences per remaining gap are summed up.  A
    piece goes where this sum becomes smallest, and to the tightest of equal
    gaps.  It opens a new sequence only when it fits into none.
    """
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)
    places, sequences = [], 0
    for length in lengths:
        # Moving a sequence from gap g to g - length changes the sum by this, halved.
        change = count[:capacity + 1 - length] - count[length:] + 1
        change[0] = -count[length]  # a full sequence is no longer open
        fits = np.flatnonzero(count[length:])
        if len(fits):
            left = int(fits[change[fits].argmin()])
            sequence = open_by_gap[left + length].pop()
            count[left + length] -= 1
        else:
            left, sequence = capacity - length, sequences
            sequences += 1
        places.append((sequence, capacity - left - length))
        if left:
            open_by_gap[left].append(sequence)
            count[left] += 1
    return places


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    # A full order, so that a repeated task packs alike.
    table = table.sort_by([("length", "descending"), *((c, "ascending") for c in ("doc_id", "piece", "ids_crc32"))])
    sequence, offset = np.array(pack(table["length"].to_pylist()), np.int64).T
    first = TaskContext.get().partitionId() << 32
    table = (table.append_column("sequence_id", pa.array(sequence + first))
             .append_column("offset", pa.array(np.ascontiguousarray(offset))))
    yield from table.combine_chunks().to_batches(max_chunksize=10_000)


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Pack the tokens of all ``docs`` into sequences of up to SEQUENCE_TOKENS tokens.

    ``vocabulary`` is the tokenizer's file; by default that in TOKENIZER_DIR.
    Returns a row per piece: doc_id, piece (from 0), start (the document's
    tokens before it), length, ids_crc32 (of the ids as little-endian 32-bit
    numbers), sequence_id and offset.

    A null or empty text is its end mark alone.  Each row is packed on its own,
    so repeated rows and null ids are all packed.  Other columns are ignored.
    """
    path = vocabulary or tokenizer_file()
    pieces = materialize(docs.selectExpr("cast(doc_id AS long) AS doc_id", "text")
                         .mapInArrow(lambda batches: _pieces(batches, path), PIECE), "pieces")
    tasks = 1 + pieces.count() // PIECES_PER_TASK
    return (pieces.repartition(tasks, "doc_id", "piece", "ids_crc32")
            .mapInArrow(_packed, PIECE + ", sequence_id long, offset long"))


def documents_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))
