"""Token counts that follow edits of a text without encoding all of it again.

A text is cut into segments at places that no pre-token can span, whatever
stands around them: between a letter and a space that a letter follows.  A tree
holds the segments' token counts and their sums.  An edit encodes the segments
that it touches and their neighbours' borders, and updates the sums above them.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_marts.llm.common import read_table

#: How the vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Fewest characters of a segment, but for a text's last.
SEGMENT_CHARS = 512
CUT = regex.compile(r"(?<=\p{L})(?= \p{L})")
#: What is masked: mail addresses and numbers written like phone or card numbers.
PERSONAL = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]{1,190}\.[A-Za-z]{2,}"
            r"|(?<!\d)\+?\d[\d ()-]{7,18}\d")
MASK = "[removed]"
#: Columns of stored segments.
TREE_ROWS = ("doc_id long, segments array<string>, segment_tokens array<long>, n_tokens long, "
             "reencoded_chars long")


def vocabulary_file(folder: str | None = None) -> str:
    """Path of the byte vocabulary in ``folder``, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@functools.lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The worker's own encoder for a vocabulary file."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def segments(text: str) -> list[str]:
    """Cut a text into segments whose token counts add up to its own."""
    out, start = [], 0
    while cut := CUT.search(text, start + SEGMENT_CHARS):
        out.append(text[start:cut.start()])
        start = cut.start()
    return [*out, text[start:]]


class SegmentTree:
    """Segments of a text with the sums of their characters and tokens.

    Node i has the children 2i and 2i + 1; leaves start at ``first``.
    ``encoded`` counts the characters that were encoded so far.
    """

    def __init__(self, text: str, encoder: tiktoken.Encoding):
        self.encoder, self.encoded = encoder, 0
        self._build(segments(text))

    @classmethod
    def stored(cls, parts: list[str], counts: list[int], encoder: tiktoken.Encoding) -> SegmentTree:
        """The tree over segments whose token counts are known; nothing is encoded."""
        tree = cls.__new__(cls)
        tree.encoder, tree.encoded = encoder, 0
        tree._build(parts, counts)
        return tree

    def leaves(self) -> tuple[list[str], list[int]]:
        """Segments that hold text, and their token counts; one empty segment for an empty text."""
        kept = [(p, n) for p, n in zip(self.parts, self.tokens[self.first:]) if p] or [("", 0)]
        return [p for p, _ in kept], [n for _, n in kept]

    def _build(self, parts: list[str], counts: Sequence[int] | None = None) -> None:
        self.first = 1 << (len(parts) - 1).bit_length()
        self.parts = parts + [""] * (self.first - len(parts))
        self.tokens = [0] * (2 * self.first)
        self.chars = [0] * (2 * self.first)
        for i, part in enumerate(parts):
            self.tokens[self.first + i] = self._count(part) if counts is None else counts[i]
            self.chars[self.first + i] = len(part)
        for i in range(self.first - 1, 0, -1):
            self._sum(i)

    def _count(self, part: str) -> int:
        self.encoded += len(part)
        return len(self.encoder.encode_ordinary(part))

    def _sum(self, i: int) -> None:
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    @property
    def text(self) -> str:
        return "".join(self.parts)

    def _find(self, at: int) -> tuple[int, int]:
        """Leaf that holds character ``at`` and the leaf's start; the last leaf with text beyond the end."""
        node, start = 1, 0
        at = max(0, min(at, self.chars[1] - 1))
        while node < self.first:
            node *= 2
            if at - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.first, start

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``end``."""
        # A cut depends on one character before it and two behind it.
        lo, lo_start = self._find(start - 2)
        hi, _ = self._find(end + 1)
        old = "".join(self.parts[lo:hi + 1])
        parts = segments(old[:start - lo_start] + new + old[end - lo_start:])
        room = hi + 1 - lo
        if len(parts) > room:  # the leaves don't suffice: keep the others' counts and lay the tree out anew
            kept = self.tokens[self.first:]
            counts = [*kept[:lo], *map(self._count, parts), *kept[hi + 1:]]
            both = [(p, c) for p, c in zip([*self.parts[:lo], *parts, *self.parts[hi + 1:]], counts) if p]
            self._build([p for p, _ in both] or [""], [c for _, c in both] or [0])
            return
        touched = set()
        for i, part in enumerate(parts + [""] * (room - len(parts)), lo):
            self.parts[i], self.chars[self.first + i] = part, len(part)
            self.tokens[self.first + i] = self._count(part)
            touched.add((self.first + i) // 2)
        while touched - {0}:
            for i in touched:
                self._sum(i)
            touched = {i // 2 for i in touched if i > 1}


def apply_edits(text: str, edits: Iterable[tuple[int, int, str]],
                encoder: tiktoken.Encoding) -> tuple[int, int, int, str]:
    """Tokens before and after the edits (start, end, new), characters encoded for them, and the new text.

    The edits refer to the original text and don't overlap.
    """
    tree = SegmentTree(text, encoder)
    before, tree.encoded = tree.total, 0
    for start, end, new in sorted(edits, reverse=True):  # from the end, so that earlier places stay right
        tree.replace(start, end, new)
    return before, tree.total, tree.encoded, tree.text


def masked_counts(docs: DataFrame, pattern: str = PERSONAL, mask: str = MASK,
                  vocabulary: str | None = None) -> DataFrame:
    """Token counts of each document before and after what matches ``pattern`` is masked.

    Returns a row per row of ``docs``: doc_id, n_tokens, edits, masked_tokens,
    reencoded_chars (what the edits cost) and masked_text.

    A null or empty text has 0 tokens; a null one stays null.  ``vocabulary`` is
    the byte vocabulary's file, by default that in TOKENIZER_DIR.  Repeated rows
    and null ids are counted each on its own; other columns are ignored.
    """
    path = vocabulary or vocabulary_file()

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, find = encoding(path), regex.compile(pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, rows = batch.slice(at, 1000), []
                for text in part["text"].to_pylist():
                    edits = [(*m.span(), mask) for m in find.finditer(text or "")]
                    before, after, chars, new = apply_edits(text or "", edits, encoder)
                    rows.append((before, len(edits), after, chars, None if text is None else new))
                columns = [pa.array(c, pa.string() if i == 4 else pa.int64()) for i, c in enumerate(zip(*rows))]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *columns],
                    names=["doc_id", "n_tokens", "edits", "masked_tokens", "reencoded_chars", "masked_text"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(counted, "doc_id long, n_tokens long, edits long, masked_tokens long, "
                                 "reencoded_chars long, masked_text string"))


def segment_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Segments of each document with their token counts, to be stored for later edits.

    Returns a row per row of ``docs``: doc_id, segments, segment_tokens, n_tokens
    and reencoded_chars (here all characters).  A null text has null segments
    and 0 tokens.
    """
    path = vocabulary or vocabulary_file()

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            trees = [None if text is None else SegmentTree(text, encoding(path)) for text in part["text"].to_pylist()]
            yield _tree_rows(part["doc_id"], trees)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(counted, TREE_ROWS)


def edit_segments(stored: DataFrame, edits: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Apply a table of edits to what :func:`segment_counts` or this function returned.

    ``edits`` has doc_id, start, end and new: the text ``new`` takes the place of
    the characters from ``start`` to ``end``.  The edits of a document refer to
    its text before all of them and don't overlap.  Returns the columns of
    ``stored`` for all its rows; reencoded_chars is what these edits cost, 0
    for a document without any.  Null texts and unknown documents aren't edited.
    """
    path = vocabulary or vocabulary_file()
    listed = edits.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.collect_list(F.struct(F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"),
                                "new")).alias("edits"))

    def edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            trees = []
            for parts, counts, found in zip(*(part[c].to_pylist() for c in ("segments", "segment_tokens", "edits"))):
                tree = None if parts is None else SegmentTree.stored(parts, counts, encoding(path))
                places = sorted(((e["start"], e["end"], e["new"]) for e in found or []), reverse=True)
                for start, end, new in places if tree else []:  # from the end, as in apply_edits
                    tree.replace(start, end, new)
                trees.append(tree)
            yield _tree_rows(part["doc_id"], trees)

    return (stored.select("doc_id", "segments", "segment_tokens").join(listed, "doc_id", "left")
            .mapInArrow(edited, TREE_ROWS))


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            yield batch.slice(at, 100)


def _tree_rows(ids: pa.Array, trees: list[SegmentTree | None]) -> pa.RecordBatch:
    leaves = [(None, None) if tree is None else tree.leaves() for tree in trees]
    return pa.RecordBatch.from_arrays(
        [ids, pa.array([p for p, _ in leaves], pa.list_(pa.string())),
         pa.array([n for _, n in leaves], pa.list_(pa.int64())),
         pa.array([tree.total if tree else 0 for tree in trees], pa.int64()),
         pa.array([tree.encoded if tree else 0 for tree in trees], pa.int64())],
        names=["doc_id", "segments", "segment_tokens", "n_tokens", "reencoded_chars"])


def documents_masked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents before and after personal data are masked."""
    return masked_counts(read_table(spark, data_dir, "documents")).drop("masked_text")
