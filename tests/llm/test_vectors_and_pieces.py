"""Hard negatives, whitening and piece tokens against plain calculations on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spark_marts.llm import hard_negatives, whitening
from spark_marts.llm.hard_negatives import CoverTree
from spark_marts.llm.piece_tokens import PieceTokens, decode_ids, encode_texts, model_file

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, vector int, score string"


def vectors(spark, rows):
    """Rows (vec_id, embedding, label) with further columns named like those that operators make."""
    return spark.createDataFrame([(i, v, label, 1, 2, "x") for i, v, label in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    out = [(i, (centres[i % 6] + rng.normal(size=8) / 3).round(2).tolist(), i % 4) for i in range(400)]
    odd = [(None, out[0][1], 1), (400, None, 1), (401, out[1][1], None), (402, [1.0] * 7 + [None], 1),
           (403, [float("nan")] * 8, 2), (404, [float("inf")] * 8, 2), (405, [0.0] * 8, 1), (406, [1.0, 2.0], 1),
           (407, [1e30] * 8, 1), (300, out[3][1], 2)]
    return out + out[:20] + [(500 + i, out[7][1], i % 2) for i in range(100)] + odd


def usable(rows):
    return [(i, np.floor(256 * np.float32(v).astype(float)).astype(int), label) for i, v, label in rows
            if v and len(v) == 8 and all(x is not None and abs(x) < 1e4 for x in v)]


def test_hard_negatives_equal_a_full_comparison(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 200)
    got = hard_negatives.hard_negatives(vectors(spark, rows), F.col("vec_id") % 25 == 0).collect()
    known = {(i, tuple(v.tolist()), label) for i, v, label in usable(rows) if i is not None and label is not None}
    want = []
    for anchor in sorted({i for i, _, _ in known if i % 25 == 0}):
        label, vector = min((label, v) for i, v, label in known if i == anchor)
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, v, other in known if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and -30 * p <= -100 * s[0] <= -90 * p]
            want += [(anchor, positive, k + 1, i, -p, -s) for k, (s, i, _) in enumerate(inside[:10])]
    assert len(want) > 500
    assert sorted(map(tuple, got)) == sorted(want)


def test_hard_negatives_of_an_empty_table(spark):
    assert hard_negatives.hard_negatives(vectors(spark, []), F.lit(True)).count() == 0


def test_cover_tree_leaves_out_far_nodes(monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    points = (200 * (centres[rng.integers(0, 40, 8000)] + rng.normal(size=(8000, 16)) / 20)).astype(np.int64)
    tree = CoverTree(np.arange(8000), rng.integers(0, 3, 8000), points)
    compared = []
    product = hard_negatives.exact_products
    monkeypatch.setattr(hard_negatives, "exact_products", lambda a, b: compared.append(len(a)) or product(a, b))
    ids, scores = tree.search(-1, 1, points[5], [(-2 ** 62, 2 ** 62)], 10, True)[0]
    every = points @ points[5]
    best = np.lexsort((tree.ids, -every[tree.ids]))
    want = [int(tree.ids[i]) for i in best if tree.labels[i] == 1][:10]
    assert ids.tolist() == want and scores.tolist() == every[want].tolist()
    assert sum(compared) < 2000


def test_whitening_equals_a_direct_calculation(spark, rows):
    got = whitening.whiten(vectors(spark, rows), 3).collect()
    known = usable(rows)
    distinct = np.unique([v for _, v, _ in known], axis=0)
    n, mean = len(distinct), distinct.mean(0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = {}
    for i, v, _ in known:
        deviation = int(((n * v - distinct.sum(0)) ** 2).sum())
        want.setdefault(i, []).append((deviation, (v - mean) @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])))
    assert len(got) == 3 * len(known)
    signs = {}
    for r in got:
        assert r["n"] == n and r["identity_error"] < 1e-12
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum(), rel=1e-12)
        near = [w[r["component"] - 1] for d, w in want[r["vec_id"]] if d == r["deviation"]]
        assert any(abs(abs(x) - abs(r["whitened"])) < 1e-9 for x in near)
        if len(near) == 1 and abs(near[0]) > 1e-6:
            signs.setdefault(r["component"], set()).add(np.sign(near[0] * r["whitened"]))
    assert all(len(s) == 1 for s in signs.values())


def test_whitening_without_variance(spark):
    assert whitening.whiten(vectors(spark, [])).count() == 0
    assert whitening.whiten(vectors(spark, [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)])).count() == 0
    line = whitening.whiten(vectors(spark, [(1, [1.0, 2.0], 0), (2, [2.0, 4.0], 0)])).collect()
    assert [r["component"] for r in line] == [1, 1]
    assert sorted(r["whitened"] for r in line) == pytest.approx([-1, 1])


@pytest.mark.parametrize("values", [np.linspace(1, 40, 40), np.full(40, 5.0), np.repeat(np.arange(1.0, 21), 2),
                                    5 + 1e-9 * np.arange(40), np.r_[1e6, np.zeros(20), np.linspace(1e-3, 1, 19)]])
def test_refined_eigenvectors(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(40, 40)))[0].astype(np.longdouble)
    for _ in range(3):
        turn = turn @ (1.5 * np.eye(40) - 0.5 * turn.T @ turn)
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, x = whitening.refine_eigenvectors(matrix, np.linalg.eigh(matrix.astype(np.float32))[1])
    assert np.abs(matrix @ x - x * found).max() < 1e-17 * values.max()
    assert np.abs(x.T @ x - np.eye(40)).max() < 1e-17


ODD_TEXTS = [None, "", " ", "  a  b ", "\n\n\tx", "ａｂ ﬁ", "<s> </s><0x41>", "a▁b", "\x00", "日本語のテキスト🙂🙂",
             "x" * 3000, " " * 3000, "ab" * 3000, "é"]


def test_piece_tokens_equal_the_library(spark):
    tokens, rng = PieceTokens(model_file()), random.Random(4)
    pieces = [tokens.library.id_to_piece(i).replace("▁", " ") for i in range(259, tokens.size)]
    texts = ODD_TEXTS + ["".join(rng.choice("ab cdetnsé日\n") for _ in range(200)) for _ in range(200)]
    texts += ["".join(rng.choice(pieces).strip() for _ in range(60)) for _ in range(400)]
    rows = spark.createDataFrame([(i if i else None, t, [1]) for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids array<int>")
    got = {r["doc_id"]: r for r in decode_ids(encode_texts(rows)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = tokens.library.encode(text) if text else []
        assert got[i or None]["ids"] == ids
        assert got[i or None]["text"] == (tokens.library.decode(ids) if ids else "")


def test_words_are_forgotten_by_size(monkeypatch):
    monkeypatch.setattr("spark_marts.llm.piece_tokens.REMEMBERED_CHARS", 50)
    tokens = PieceTokens(model_file())
    for i in range(30):
        text = f"word{i} other{i} " + "long" * 40
        assert np.frombuffer(tokens.encode([text])[0], "<i4").tolist() == tokens.library.encode(text)
        assert tokens.known_chars < 100
