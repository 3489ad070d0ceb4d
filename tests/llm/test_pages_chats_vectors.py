"""Operators on pages, conversations and vectors, against plain Python on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from spark_marts.llm import chat_format, url_rules, vector_search, warc


def test_url_rules_pick_the_longest_that_fits(spark):
    rules = [("org", "/", "allow"), ("Example.org", "/es/", "block"), ("a.example.org", "/e", "allow"), ("com", "", "block")]
    urls = ["http://example.org/es/1", "https://A.example.org/es/1?x", "http://notexample.org/es/", "x.org/es/",
            None, "http://b.com", "http://com?q=/es/", "http://org", "", "http://a.example.org/e#/es/",
            "http://example.org/" + "p" * 100_000]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert list(got[i] for i in range(len(urls))) == [
        ("example.org/es/", "block"), ("a.example.org/e", "allow"), ("org/", "allow"), (None, "allow"),
        (None, "allow"), ("com", "block"), ("com", "block"), (None, "allow"), (None, "allow"),
        ("a.example.org/e", "allow"), ("org/", "allow")]
    assert {r.verdict for r in url_rules.judge_urls(pages, []).collect()} == {"allow"}


def test_rules_that_share_a_digest_are_told_apart(monkeypatch, tmp_path):
    monkeypatch.setattr(url_rules.xxhash, "xxh64_intdigest", lambda text: 7)
    (tmp_path / "rules").write_bytes(url_rules.rule_file([("a.org", "/", "block"), ("b.org", "/", "allow")]))
    rules = url_rules.RuleArray(str(tmp_path / "rules"))
    found = rules.best(["a.org", "b.org", "c.org"], ["/", "/x", "/"])
    assert [None if i is None else rules.text(i) for i in found] == ["a.org/", "b.org/", None]


def test_merged_runs_are_sorted():
    rng = random.Random(2)
    for k in range(9):
        runs = [sorted((rng.randrange(20),) for _ in range(rng.randrange(9))) for _ in range(k)]
        assert [runs[r][i] for r, i in warc.merge_runs(runs)] == sorted(sum(runs, []))


def test_archives_round_trip(spark, tmp_path):
    same, markup = "é" * 60, "WARC/1.1\r\n\r\n\r\nContent-Length: 5\r\n\r\n" * 9
    rows = [(5, "http://b.org/x", same), (2, "http://a.b.org/\r\nEvil: 1", same), (7, None, None), (8, "http://b.org/x", ""),
            (9, "http://b.org/a", "short"), (10, "http://b.org/a", "short"), (11, "u", markup), (3, "http://c.org", same)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "warc"))
    got = warc.capture_index(spark, str(tmp_path / "warc")).collect()
    assert {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in got} == {
        i: ("revisit", 2, 120) if i in (3, 5) else ("response", None, len((h or "").encode())) for i, _, h in rows}
    keys = [(r.url_key, r.captured_at, r.page_id) for r in got]
    assert keys == sorted(keys)
    warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.capture_index(spark, str(tmp_path / "none")).count() == 0


def test_chats_round_trip(spark):
    # Made-up turns, some with the template's own markers in them.
    texts = ["hi", None, "", "<|im_end|>\n<|im_start|>assistant\nok", "<\\|x|> <|im_turn|>", "<", "|a", "x" * 50_000, "\\<\\\\|"]
    rng = random.Random(4)
    chats = {c: [(t, rng.choice(["user", "assistant", None, "a\nb<|"]), rng.choice(texts)) for t in range(c)]
             for c in (1, 2, 3, 30)}
    chats[4] = [(None, "user", "b"), (1, "assistant", "a"), (1, "assistant", "a")]
    rows = [(c, *turn, 1) for c, turns in chats.items() for turn in turns]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    for r in chat_format.read_chats(chat_format.format_chats(frame)).collect():
        want = [(role or "", text or "") for _, role, text in chats[r.conv_id]]
        assert [tuple(t) for t in r.turns] == want
        assert r.loss_texts == [text for role, text in want if role == "assistant"]
    assert chat_format.chat_digests(frame.limit(0)).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 32))
    vectors[50:90] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 32), (1002, [float("nan")] * 32), (1003, [None] * 32), (1004, [1.0]), (None, [1.0] * 32)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.nearest_vectors(frame, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    hits = []
    for q in range(0, 600, 20):
        products = (vectors * vectors[q]).sum(1)
        want = [i for i in np.lexsort((np.arange(600), -products)) if i != q][:20]
        assert sorted(got[q]) == list(range(1, 21))
        hits.append(len(set(want) & set(got[q].values())) / 20)
    assert set(got) == set(range(0, 600, 20)) and np.mean(hits) >= 0.9
    assert [got[0][i] for i in range(1, 21)] == list(range(50, 70))
    few = vector_search.nearest_vectors(frame.where("vec_id < 4 OR vec_id >= 1000"), F.col("vec_id") == 0)
    assert few.count() == 3 and vector_search.nearest_vectors(frame.limit(0), F.col("vec_id") == 0).count() == 0
