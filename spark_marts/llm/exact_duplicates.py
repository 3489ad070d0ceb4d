"""Exact duplicate documents by sorting their content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_marts.llm.common import materialize, read_table

#: Rows, about, that are looked at for very common texts.
SAMPLE_ROWS = 20_000
#: Texts with this share of the sample are very common; there can be only so many of them.
COMMON_SHARE = 0.002
#: Parts into which the copies of a very common text are dealt.
PARTS = 64
#: Characters of a text that the sampled splitters hold.  A digest parts texts that start alike.
PREFIX_CHARS = 64


def normalized(text) -> F.Column:
    """Text with each run of ASCII white space replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def common_texts(docs: DataFrame) -> list[int]:
    """Digests of the texts that a sample shows to be very common."""
    total = max(1, docs.count())
    least = max(8, COMMON_SHARE * min(total, SAMPLE_ROWS))
    sample = docs.sample(fraction=min(1.0, SAMPLE_ROWS / total), seed=1)
    return [r["digest"] for r in sample.groupBy(F.xxhash64(normalized(F.col("text"))).alias("digest"))
            .count().where(F.col("count") >= least).collect()]


def _sorted_groups(docs: DataFrame, row: F.Column, name: str, heads_only: bool) -> DataFrame:
    """Sort documents by their whole text and compare neighbours.

    Sampled splitters deal the texts to ranges, and each range is sorted, so
    equal texts stand next to each other.  Only the copies of very common texts
    are dealt to several parts, whose first rows are compared once more.

    Returns doc_id, text, ``row``, keep_id and group_size, kept and text_sha256
    for each document, or for kept ones only.
    """
    common = common_texts(docs)
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalized(F.col("text")).alias("text"),
                        row.alias("row"))
            .withColumns({"prefix": F.substring("text", 1, PREFIX_CHARS), "digest": F.xxhash64("text")})
            .withColumn("common", F.col("digest").isin(common) if common else F.lit(False))
            .withColumn("part", F.when(F.col("common"), F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).otherwise(0)))
    same = Window.partitionBy("prefix", "digest", "text", "part").orderBy(F.asc_nulls_last("doc_id"),
                                                                          F.to_json("row"))
    whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = rows.repartitionByRange("prefix", "digest", "part").withColumns({
        "first_id": F.first("doc_id").over(whole), "copies": F.count("*").over(whole),
        "place": F.row_number().over(same)})
    if heads_only:
        placed = placed.where("place = 1")
    text = F.col("text") if heads_only else F.when(F.col("common") & (F.col("place") == 1), F.col("text"))
    placed = materialize(placed.select("doc_id", text.alias("text"), "row", "common", "first_id", "copies", "place",
                                       F.sha2("text", 256).alias("text_sha256")), name)
    groups = materialize(placed.where("common AND place = 1").groupBy("text")
                         .agg(F.first("text_sha256").alias("group_sha"), F.min("first_id").alias("group_first"),
                              F.sum("copies").alias("group_copies")).drop("text"), "common_texts")
    keep = F.when(F.col("common"), F.col("group_first")).otherwise(F.col("first_id"))
    return (placed.join(groups, F.col("common") & (F.col("text_sha256") == F.col("group_sha")), "left")
            .withColumns({"keep_id": keep, "group_size": F.coalesce("group_copies", "copies"),
                          "kept": (F.col("place") == 1) & F.col("doc_id").eqNullSafe(keep)}))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find the documents whose normalised texts are identical.

    Returns a row per row of ``docs``: doc_id, keep_id (the smallest doc_id of
    its group), group_size, kept and text_sha256 (of the normalised text).

    Null texts equal empty ones.  Of rows that also share the doc_id one is
    kept.  Rows without doc_id are kept only in groups that have no ids, one of
    each.  Other columns of ``docs`` are ignored.
    """
    return (_sorted_groups(docs, F.struct(F.lit(0).alias("none")), "sorted_texts", heads_only=False)
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def documents_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates of the whole document table."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of equal texts, with all its columns.

    ``exact_duplicates`` says which one; of rows that also share the doc_id, the
    first by its other columns stays.  Different texts all stay, also those that
    share a doc_id.
    """
    # The sorted text serves for the original one where both are the same.
    changed = ~F.col("text").eqNullSafe(normalized(F.col("text")))
    row = F.struct(*[F.when(changed, F.col("text")).alias("text") if c == "text" else F.col(f"`{c}`")
                     for c in docs.columns], changed.alias("text changed"))
    kept = _sorted_groups(docs, row, "distinct_texts", heads_only=True).where("kept")
    text = F.when(F.col("row.text changed"), F.col("row.text")).otherwise(F.col("text")).alias("text")
    return kept.select(*[text if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
