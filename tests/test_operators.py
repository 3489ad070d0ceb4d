"""Small checks of the generic helpers on rows the test builds."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

from spark_marts.operators import aggregates, checks, compare, ranking


def test_conform_casts_pads_and_tags(spark):
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("tag", T.StringType()),
                           T.StructField("c", T.DecimalType(18, 2))])
    out = aggregates.conform(df, schema, {"tag": "n1"})
    assert [(f.name, f.dataType) for f in out.schema.fields] == \
        [(f.name, f.dataType) for f in schema.fields]
    assert out.collect()[0] == (1, "n1", None)


def test_summarize_skips_nulls(spark):
    df = spark.createDataFrame([("a", Decimal("1.00"), 2), ("a", None, None), ("b", None, None)],
                               "k string, spend decimal(18,2), clicks bigint")
    got = {r["k"]: (r["total_spend"], r["total_clicks"])
           for r in aggregates.summarize(df, ["k"], ["spend", "clicks"]).collect()}
    assert got == {"a": (Decimal("1.00"), 2), "b": (None, None)}


def test_diff_tables_counts_and_null_safe_equality(spark):
    a = spark.createDataFrame([(1, None), (2, 5), (4, 1)], "k bigint, v bigint")
    b = spark.createDataFrame([(1, None), (1, None), (2, 6), (3, 1), (None, 1)],
                              "k bigint, v bigint")
    got = {r["k"]: (r["a_rows"], r["b_rows"], r["same_v"])
           for r in compare.diff_tables(a, b, "k", ["v"]).collect()}
    assert got == {1: (1, 2, True), 2: (1, 1, False), 3: (0, 1, False), 4: (1, 0, False)}


def test_pick_ties_are_stable(spark):
    # Two rows tied on time: the smaller value is kept for the first pick and the
    # larger for the last pick, however the rows are partitioned.
    rows = [(1, "b", 5), (1, "a", 5), (1, None, 5), (2, "z", None)]
    for parts in (1, 3):
        df = spark.createDataFrame(rows, "k bigint, v string, t bigint").repartition(parts)
        first = {r["k"]: r["v"] for r in ranking.first_per_key(df, "k", "t", ["v"]).collect()}
        last = {r["k"]: r["v"] for r in ranking.last_per_key(df, "k", "t", ["v"]).collect()}
        assert first == {1: None, 2: "z"} and last == {1: "b", 2: "z"}


def test_duplicate_grain_fills_sentinel(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "x"), (None, None)],
                               "k bigint, s string")
    got = checks.duplicate_grain(df, ["k", "s"], {"s": "NONE"}).collect()
    assert [(r["k"], r["s"], r["record_count"]) for r in got] == [(1, "NONE", 2)]
