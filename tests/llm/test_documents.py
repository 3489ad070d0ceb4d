"""Operators on documents, against plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from spark_marts.llm import (exact_duplicates, near_duplicates, packing, quality_model, source_mixing,
                             token_edits, word_tokens)
from spark_marts.llm.common import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept int, size int, row int"


def documents(spark, rows):
    """Rows (doc_id, text, source) with further columns named like those that operators make."""
    return spark.createDataFrame([(i, t, "en", s, 0, 1, 2, 3) for i, t, s in rows], SCHEMA)


def words(rng, n):
    return " ".join(rng.choice(["alpha", "Beta,", "gamma", "délta", "eps.", "zeta"]) + str(rng.randrange(99))
                    for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    base = words(rng, 200)
    near = base.split()
    near[100] = "changed"
    far = base.split()
    far[::9] = ["other"] * len(far[::9])
    out = [(9, base, "a"), (4, base, "b"), (12, " ".join(near), "a"), (13, " ".join(far), "b"), (5, "", "a"),
           (6, None, None), (7, " \n ", "b"), (8, "two words", "a"), (1, "Two\twords", None), (3, "two  words", "a"),
           (None, "no id", "a"), (20, words(rng, 9000), "b"), (21, "x" * 300_000, "b")]
    return out + [(30 + i, words(rng, 30), "abc"[i % 3]) for i in range(20)] + [(30, None, "a")]


def test_exact_duplicates(spark, rows):
    rows = rows[:-1]
    got = exact_duplicates.exact_duplicates(documents(spark, rows)).collect()
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    want = [(i, min((x for x in ids if x is not None), default=None), len(ids),
             i == min((x for x in ids if x is not None), default=None), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_repeated_rows_keep_one(spark):
    got = exact_duplicates.exact_duplicates(documents(spark, [(1, "a", "s")] * 3 + [(2, "a", "s")])).collect()
    assert [r.kept for r in got].count(True) == 1 and {r.group_size for r in got} == {4}


def test_near_duplicates(spark, rows):
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, rows[:-1])).collect()}
    assert [got[i].component_id for i in (4, 9, 12, 13)] == [4, 4, 4, 13]
    assert [got[i].component_id for i in (5, 6, 7, 8, 1, 3)] == [5, 6, 7, 1, 1, 1]
    assert [got[i].n_shingles for i in (5, 6, 8, 4)] == [0, 0, 1, 196]
    assert got[None].component_id is None and got[None].kept


def test_near_copies_at_82_percent(spark, tmp_path):
    text = [f"w{i}" for i in range(200)]
    docs = documents(spark, [(1, " ".join(text), "a"), (2, " ".join(text[:181] + [f"x{i}" for i in range(19)]), "a"),
                             (3, " ".join(text[:175] + [f"y{i}" for i in range(25)]), "a")])
    sets = [set(near_duplicates.shingle_set(r.text).tolist()) for r in docs.orderBy("doc_id").collect()]
    assert 0.81 < len(sets[0] & sets[1]) / len(sets[0] | sets[1]) < 0.85
    assert len(sets[0] & sets[2]) / len(sets[0] | sets[2]) < 0.8
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {1, 3}
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert all(r.kept for r in near_duplicates.documents_near_duplicates(spark, str(tmp_path)).collect())


def test_sketches_find_pairs_at_the_limit():
    for percent in (50, 80, 85, 95):
        size = near_duplicates.band_rows(percent)
        assert (1 - (percent / 100) ** size) ** (near_duplicates.SKETCH_SIZE // size) < 1e-6
    assert [near_duplicates.band_rows(p) for p in (80, 85)] == [5, 6]
    assert [near_duplicates.least_alike(p) for p in (80, 85)] == [123, 135]


def test_similarity_is_exact_and_sketches_fill():
    sets = [np.arange(0, 100, dtype=np.uint64), np.arange(8, 108, dtype=np.uint64),
            np.arange(9, 109, dtype=np.uint64), np.arange(500, 501, dtype=np.uint64)]
    linked = near_duplicates._similar(sets, 85)
    assert linked[0, 1] and not linked[0, 2] and linked[1, 2] and not linked[3, :3].any()
    for s in sets:
        assert near_duplicates.sketch(s).max() < np.iinfo(np.uint64).max


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 140)}


def test_mixing_meets_targets_and_repeats_no_document_too_often(spark):
    docs = documents(spark, [(i, "w " * (i % 7), "abcd"[i % 4] if i % 50 else None) for i in range(4000)])
    targets = {r.source: r for r in source_mixing.source_targets(
        docs.selectExpr("source", "size(split(trim(text), ' ')) * int(length(text) > 0) AS size")).collect()}
    assert sum(r.target for r in targets.values()) == pytest.approx(sum(r.source_size for r in targets.values()))
    assert all(r.target <= 3 * r.source_size for r in targets.values())
    mixed = source_mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.groupBy("doc_id").count().agg({"count": "max"}).first()[0] <= 3
    taken = {r.source: r.n for r in mixed.selectExpr("source", "length(text) / 2 AS n").groupBy("source")
             .agg({"n": "sum"}).toDF("source", "n").collect()}
    assert all(taken[s] == pytest.approx(r.target, rel=0.1) for s, r in targets.items())


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_packing_keeps_all_tokens(spark, rows, tokenizer):
    pieces = packing.pack_documents(documents(spark, rows)).collect()
    want = []
    for i, text, _ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want += [(i, n, at, len(ids[at:at + 4096]), zlib.crc32(ids[at:at + 4096].tobytes()))
                 for n, at in enumerate(range(0, len(ids), 4096))]
    assert sorted(map(str, (tuple(p)[:5] for p in pieces))) == sorted(map(str, want))
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert sequences.get(p.sequence_id, 0) == p.offset
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 4096


def test_word_tokens_equal_the_tokenizer(tokenizer):
    tokens = word_tokens.WordTokens(word_tokens.tokenizer_file())
    for text in ["It's O'S don't <|endoftext|> a<|ENDOFTEXT|>b É é ß ẞ İ ΑΣ x y ﬁ ..,, a.,", "<|x HELLO",
                 "\x1ca\x1fb \x85 c 日本語 テスト。 한글", "ab., cd.. 12 1a2 _x µ º é"]:
        assert np.frombuffer(tokens.encode(text), "<u4").tolist() == tokenizer.encode(
            text, add_special_tokens=False).ids


def test_edited_counts_equal_new_counts():
    rng, encoder = random.Random(5), token_edits.encoding(token_edits.vocabulary_file())
    parts = ["a", "b c", " dé", " word", "'s", "  ", "\n", ". ", "1", "日本", " x", "!"]
    for n in [0, 1, 40, 700, 3000] * 20:
        text = "".join(rng.choice(parts) for _ in range(n))
        edits, at = [], 0
        while at <= len(text) and rng.random() < 0.8:
            start = rng.randint(at, len(text))
            end = rng.randint(start, min(len(text), start + rng.choice([0, 3, 700])))
            edits.append((start, end, rng.choice(["", " new text", "x", " z" * 900])))
            at = end + 1
        new = text
        for start, end, by in reversed(edits):
            new = new[:start] + by + new[end:]
        got = token_edits.apply_edits(text, edits, encoder)
        assert (got[0], got[1], got[3]) == (len(encoder.encode_ordinary(text)), len(encoder.encode_ordinary(new)), new)


def test_masked_counts_of_odd_rows(spark):
    # Made-up addresses and numbers.
    docs = documents(spark, [(1, "mail a.b@example.com or +1 (555) 555-0100 now", "s"), (2, None, "s"), (None, "", "s")])
    got = {r.doc_id: r for r in token_edits.masked_counts(docs).collect()}
    assert got[1].masked_text == "mail [removed] or [removed] now" and got[1].edits == 2
    assert got[2].masked_text is None and got[2].n_tokens == got[None].n_tokens == 0


def test_stored_segments_take_rounds_of_edits(spark, tmp_path):
    rng, encoder = random.Random(8), token_edits.encoding(token_edits.vocabulary_file())
    # Segments end between two letters, so these words have no digits.
    plain = [" ".join(rng.choice(["alpha", "Beta", "délta", "zeta,"]) for _ in range(n)) for n in (3000, 500, 400)]
    texts = {1: plain[0], 2: "", 3: None, 4: plain[1]}
    stored = token_edits.segment_counts(documents(spark, [(i, t, "s") for i, t in texts.items()]))
    rounds = [[(1, 10, 15, "new"), (1, 9000, 9000, " more words"), (2, 0, 0, "first"), (3, 0, 0, "x"), (9, 0, 1, "x")],
              [(1, 0, 12, ""), (2, 5, 5, " " + plain[2]), (1, 8990, 9010, "é")]]
    for n, edits in enumerate(rounds):
        stored.write.parquet(f"{tmp_path}/{n}")
        table = spark.createDataFrame(edits, "doc_id long, start long, end long, new string")
        stored = token_edits.edit_segments(spark.read.parquet(f"{tmp_path}/{n}"), table)
        for i, start, end, new in sorted(edits, reverse=True):
            if texts.get(i) is not None:
                texts[i] = texts[i][:start] + new + texts[i][end:]
        got = {r.doc_id: r for r in stored.collect()}
        assert {i: r.segments and "".join(r.segments) for i, r in got.items()} == texts
        assert {i: r.n_tokens for i, r in got.items()} == {
            i: len(encoder.encode_ordinary(t or "")) for i, t in texts.items()}
        assert 0 < got[1].reencoded_chars < len(texts[1]) / 2 and got[4].reencoded_chars == 0


def test_quality_scores_on_held_out_rows(spark):
    rng = random.Random(1)
    rows = [(i, words(rng, 60) if i % 4 else "buy### now$$$ " * 30, "s") for i in range(1200)] + [(None, None, None)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 1200, 2)], "doc_id long, quality int")
    got = quality_model.quality_scores(documents(spark, rows), labels).collect()
    test = [r for r in got if r.held_out]
    assert len(got) == len(rows) and test
    assert np.mean([r.predicted == int(r.doc_id % 4 > 0) for r in test]) > 0.97
    assert {r.score for r in quality_model.quality_scores(documents(spark, rows[:3]), labels.limit(0)).collect()} == {1.0}


def test_empty_tables(spark):
    none = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (exact_duplicates.exact_duplicates(none), near_duplicates.near_duplicates(none),
                   source_mixing.mix_sources(none), packing.pack_documents(none), token_edits.masked_counts(none),
                   quality_model.quality_scores(none, labels)):
        assert result.count() == 0
