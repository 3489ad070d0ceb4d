"""Which copies of documents stay, on small made-up rows, repeated and missing ids included."""

from __future__ import annotations

from pyspark.sql import functions as F

from spark_marts.llm import exact_duplicates, near_duplicates, vector_search
from spark_marts.llm.exact_duplicates import drop_exact_duplicates
from spark_marts.llm.near_duplicates import drop_near_duplicates

SCHEMA = "doc_id long, text string, row string, kept int, place int"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, f"r{n % 3}", 1, 2) for n, (i, t) in enumerate(rows)], SCHEMA)


def pairs(found):
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_unique_texts_stay_when_ids_repeat(spark):
    rows = [(1, "a"), (5, "a"), (5, "unique b"), (7, "c"), (7, "c"), (None, "a"), (None, "d"), (None, "d"),
            (8, None), (9, ""), (10, " x\t y"), (11, " x y")]
    docs = documents(spark, rows)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert pairs(kept) == sorted([(1, "a"), (5, "unique b"), (7, "c"), (None, "d"), (8, None), (10, " x\t y")], key=str)
    assert [r.row for r in kept.where("doc_id = 7").collect()] == ["r0"]


def test_copies_stand_next_to_each_other(spark):
    """Two copies with any ids meet in the sort; only very common texts are dealt to several parts."""
    rows = [(i, f"text {i % 400}") for i in range(1200)] + [(i, "very common") for i in range(1200, 1800)]
    docs = documents(spark, rows)
    assert exact_duplicates.common_texts(docs) == [spark.range(1).select(F.xxhash64(F.lit("very common"))).first()[0]]
    found = exact_duplicates._sorted_groups(docs, F.struct(F.lit(0)), "sorted_texts", heads_only=False)
    rare = found.where("NOT common").select("doc_id", "copies", "first_id").collect()
    assert {(r.copies, r.first_id) for r in rare} == {(3, i) for i in range(400)}
    common = found.where("common").select("place", "keep_id", "group_size", "kept").collect()
    assert sum(r.place == 1 for r in common) == exact_duplicates.PARTS
    assert {(r.keep_id, r.group_size) for r in common} == {(1200, 600)} and sum(r.kept for r in common) == 1
    assert drop_exact_duplicates(docs).count() == 401


def test_near_copies_with_repeated_ids(spark):
    base = [f"word{i}" for i in range(120)]
    near = " ".join(base[:60] + ["other"] + base[61:])
    rows = [(3, " ".join(base)), (4, near), (4, "something else that nobody else has written"), (None, near + " end"),
            (6, "short text"), (6, "short text")]
    docs = documents(spark, rows)
    assert pairs(drop_near_duplicates(docs)) == sorted([rows[0], rows[2], rows[4]], key=str)


def test_search_among_vectors_of_one_id(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 50)
    rows = [(20, [1.0, float(i)]) for i in range(200)]
    vectors = spark.createDataFrame(rows + [(21, [2.0, 1.0])], "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(vectors, F.col("vec_id") == 21, count=3).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(found)] == [(1, 20, 201.0), (2, 20, 200.0), (3, 20, 199.0)]
