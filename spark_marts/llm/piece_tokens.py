"""SentencePiece encoding and decoding of whole texts, by merge rounds over flat arrays.

The symbols of many words lie in one array.  In each round every word merges the
pair of symbols that its model ranks first, in all places at once, and words
without a pair left drop out.  Words that were met before are looked up.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from spark_marts.llm.common import read_table

#: Longest word, in characters, that a worker remembers, and the most characters it remembers in all.
REMEMBERED_WORD, REMEMBERED_CHARS = 48, 6_000_000
#: Characters or ids of one output batch, about.
BATCH_SIZE = 1_000_000
#: What white space becomes inside the model.
SPACE = "▁"

_NONE = np.iinfo(np.int32).max
_CODE_POINTS = 0x110000


def model_file(folder: str | None = None) -> str:
    """Path of the piece model in ``folder``, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)


class PieceTokens:
    """Encoder for BPE models that write unknown characters as bytes.

    A symbol is the id of its piece, or the size of the vocabulary plus the code
    point for a character that is no piece.  Models with user-defined symbols
    aren't supported.
    """

    def __init__(self, path: str):
        self.library = sp = SentencePieceProcessor(model_file=path)
        self.size = sp.vocab_size()
        first_byte = sp.piece_to_id("<0x00>")
        if not sp.is_byte(first_byte):
            raise ValueError(f"{path} has no pieces for single bytes")
        self.bytes = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        ids = {sp.id_to_piece(i): i for i in range(self.size)
               if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))}
        self.symbols = self.size + np.arange(_CODE_POINTS)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        ranks = np.unique([-sp.get_score(i) for i in ids.values()], return_inverse=True)[1]
        rank_of = dict(zip(ids, ranks.tolist()))
        pairs = sorted((self._symbol(ids, piece[:cut]) * self._width + self._symbol(ids, piece[cut:]), rank_of[piece], i)
                       for piece, i in ids.items() for cut in range(1, len(piece))
                       if all(len(part) == 1 or part in ids for part in (piece[:cut], piece[cut:])))
        self.pairs, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*pairs))
        inside = {piece[i:i + 2] for piece in ids for i in range(len(piece) - 1)}
        self.joins = np.array(sorted(ord(a) * _CODE_POINTS + ord(b) for a, b in inside))
        # No piece crosses from a word into white space, unless the model says so.
        crossing = any(b == SPACE != a for a, b in inside)
        self.words = re.compile("(?s).+" if crossing else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        self.known: dict[str, bytes] = {}
        self.known_chars = 0

    @property
    def _width(self) -> int:
        return self.size + _CODE_POINTS

    def _symbol(self, ids: dict[str, int], part: str) -> int:
        return ids[part] if part in ids else self.size + ord(part)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of pairs; a pair that no piece joins has the last rank."""
        keys = left * self._width + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        found = self.pairs[at] == keys
        return np.where(found, self.ranks[at], _NONE), self.merged[at]

    @functools.cached_property
    def _by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.merged.tolist())))

    def _one_by_one(self, symbols: list[int]) -> list[int]:
        """Merge a single run, always its first-ranked pair that is leftmost; merged-away places become -1."""
        after, before = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)]
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 <= j and (pair := self._by_pair.get(symbols[i] * self._width + symbols[j])):
                heapq.heappush(queue, (pair[0], i, symbols[i], symbols[j], pair[1]))

        for i in range(len(symbols) - 1):
            offer(i, i + 1)
        while queue:
            _, i, left, right, merged = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j < 0 or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = merged, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return symbols

    def _merge(self, symbols: np.ndarray, run: np.ndarray) -> np.ndarray:
        """Merge all runs of symbols, given each symbol's run; merged-away places become -1."""
        out = np.full(len(symbols), -1)
        at = np.arange(len(symbols))
        rank, new = self._look_up(symbols, np.append(symbols[1:], 0))
        rank[np.append(run[1:] != run[:-1], True)] = _NONE
        while len(symbols):
            last = np.ones(len(run) + 2, bool)
            np.not_equal(run[1:], run[:-1], out=last[:len(run) - 1])
            starts = np.append(0, np.flatnonzero(last[:len(run) - 1]) + 1)
            sizes = np.diff(np.append(starts, len(run)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            hits = np.flatnonzero((rank == best) & (rank < _NONE))
            # Of overlapping pairs every second one merges, from the left.
            fresh = np.append(True, np.diff(hits) != 1)[:len(hits)]
            if not fresh.all():
                order = np.arange(len(hits))
                hits = hits[(order - np.maximum.accumulate(np.where(fresh, order, 0))) % 2 == 0]

            merged = symbols.copy()
            merged[hits] = new[hits]
            gone = np.zeros(len(symbols) + 2, bool)
            gone[hits + 1] = True
            # Neighbours on the right: as they were when the merges go from left to right, and after all of them.
            inside = ~last[hits + 1]
            right, there = hits[inside], hits[inside] + 2
            rank_right, new_right = self._look_up(merged[right], merged[there])
            then, both = rank_right.copy(), np.flatnonzero(merged[there] != symbols[there])
            then[both] = self._look_up(merged[right[both]], symbols[there[both]])[0]
            left = hits[(hits > 0) & ~gone[hits - 1]]
            left = left[run[left - 1] == run[left]]
            rank_left, new_left = self._look_up(merged[left - 1], merged[left])

            # A new pair that ranks no later than the merged ones may come before them: order matters there.
            early = np.concatenate([run[right[np.minimum(then, rank_right) <= best[right]]],
                                    run[left[rank_left <= best[left]]]])
            ordered = early[:0]
            if len(early):
                several = run[hits[1:]][run[hits[1:]] == run[hits[:-1]]]
                ordered = np.intersect1d(early, several)
            rank[hits], rank[right], new[right] = _NONE, rank_right, new_right
            rank[left - 1], new[left - 1] = rank_left, new_left

            done = best == _NONE
            out[at[done]] = symbols[done]
            for number in ordered.tolist():
                lo, hi = np.searchsorted(run, [number, number + 1])
                out[at[lo:hi]] = self._one_by_one(symbols[lo:hi].tolist())
                done[lo:hi] = True
            keep = ~(done | gone[:len(done)])
            symbols, run, at, rank, new = merged[keep], run[keep], at[keep], rank[keep], new[keep]
        return out

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each word, none of them empty."""
        points = _code_points("".join(words))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        apart = np.zeros(len(points), bool)
        apart[ends - sizes] = True
        # Long words are cut between characters that stand side by side in no piece: nothing merges across.
        inside = np.flatnonzero(np.repeat(sizes > REMEMBERED_WORD, sizes) & ~apart)
        keys = points[inside - 1] * _CODE_POINTS + points[inside]
        near = np.minimum(np.searchsorted(self.joins, keys), len(self.joins) - 1)
        apart[inside] = self.joins[near] != keys
        found = self._merge(self.symbols[points], np.cumsum(apart))
        places = np.flatnonzero(found >= 0)
        tokens = found[places]
        other = tokens >= self.size
        code = np.where(other, tokens - self.size, 0)
        widths = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
        ids = np.repeat(tokens, widths).astype("<i4")
        raw = code[other].astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[np.repeat(other, widths)] = self.bytes[np.frombuffer(raw, np.uint8)]
        cuts = 4 * np.append(0, np.cumsum(widths))[np.searchsorted(places, np.append(0, ends))]
        flat = ids.tobytes()
        return [flat[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts, 4 bytes each; none for null."""
        split = [self.words.findall(self.library.normalize(t)) if t else [] for t in texts]
        if self.known_chars > REMEMBERED_CHARS:
            self.known, self.known_chars = {}, 0
        missing = list({w for words in split for w in words} - self.known.keys())
        fresh = dict(zip(missing, self.encode_words(missing))) if missing else {}
        long = {w: fresh.pop(w) for w in missing if len(w) > REMEMBERED_WORD}
        self.known.update(fresh)
        self.known_chars += sum(map(len, fresh))
        if long:
            return [b"".join([long[w] if w in long else self.known[w] for w in words]) for words in split]
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@functools.lru_cache(maxsize=2)
def piece_tokens(path: str) -> PieceTokens:
    """The worker's own encoder for a model file."""
    return PieceTokens(path)


def _parts(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the values of ``column`` add up to about BATCH_SIZE in each."""
    for batch in batches:
        values = batch[column]
        sizes = (pc.binary_length(values) if pa.types.is_string(values.type)
                 else pc.list_value_length(values)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // BATCH_SIZE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def _encoded(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    tokens = piece_tokens(path)
    for batch in _parts(batches, "text"):
        ids = tokens.encode(batch["text"].to_pylist())
        ends = np.cumsum([0, *map(len, ids)]) // 4
        flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)], names=["doc_id", "ids"])


def _decoded(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    library = piece_tokens(path).library
    for batch in _parts(batches, "ids"):
        lists = batch["ids"]
        ends = np.append(0, np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)))
        flat = lists.flatten().to_numpy(zero_copy_only=False)
        texts = [None if not known else library.decode(flat[a:b].tolist()) if b > a else ""
                 for known, a, b in zip(lists.is_valid().to_pylist(), ends[:-1].tolist(), ends[1:].tolist())]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())],
                                         names=["doc_id", "ids", "text"])


def encode_texts(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Token ids of each whole text: (doc_id, ids), a row per row of ``docs``.

    Ids are those of the model file's own library, without begin or end ids.
    Null and empty texts have none.  Other columns are ignored; rows that share
    a doc_id, or have none, each keep their own row.
    """
    path = model or model_file()
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(lambda batches: _encoded(batches, path), "doc_id long, ids array<int>"))


def decode_ids(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """Texts of token ids: (doc_id, ids, text), a row per row of ``encoded``.

    The text is what the model makes of it: it may differ from the one that was
    encoded where the model changes characters.  Null ids have a null text.
    """
    path = model or model_file()
    return (encoded.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("ids").cast("array<int>").alias("ids"))
            .mapInArrow(lambda batches: _decoded(batches, path), "doc_id long, ids array<int>, text string"))


def documents_piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the whole document table and decode it again: token counts and digests of ids and texts."""
    both = decode_ids(encode_texts(read_table(spark, data_dir, "documents")))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))
