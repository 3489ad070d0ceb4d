"""Mix the sources of a corpus to target weights by repeating and thinning documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_marts.llm.common import WORD_PATTERN, materialize, read_table

#: Weights dealt to the sources in the order of their names, again and again.
WEIGHTS = (1, 2, 3)
#: No document is taken more often than this.
MAX_REPEATS = 3
SEED = 20240601


def word_count(text) -> F.Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source, from the rows (source, size) of its documents.

    The sources share the corpus's total size by weight.  A target stops at
    ``max_repeats`` times the source's own size, and the others share what is
    left by weight.  Sources in the order of their target's limit per weight
    reach the limit first, so running sums tell which ones do.

    Returns source, source_size, target and rate (target / source_size; 0 for a
    source without words).  Null is a source of its own, the last by name.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    before = Window.orderBy("limit_per_weight", F.asc_nulls_last("source")).rowsBetween(
        Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limit = max_repeats * F.col("source_size")
    left = F.col("total") - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weight_left = F.col("all_weights") - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", weight)
               .withColumn("limit_per_weight", limit / F.col("weight"))
               .withColumn("total", F.sum("source_size").over(everything))
               .withColumn("all_weights", F.sum("weight").over(everything))
               .withColumn("full", left * F.col("weight") >= limit * weight_left))
    share = ((F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), limit)).over(everything), F.lit(0)))
             / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything))
    target = F.when(F.col("full"), limit.cast("double")).otherwise(share * F.col("weight"))
    return (sources.withColumn("target", target)
            .select("source", "source_size", "target",
                    F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                    .otherwise(0.0).alias("rate")))


def mixing_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                seed: int = SEED) -> DataFrame:
    """What the mix takes of each row of ``docs``: size, source_size, target and copies.

    The rows themselves are in the struct ``row``.  A document is taken
    floor(rate) times, and once more when a number drawn from the hash of its id
    is below the fraction.  Reruns therefore agree, and rows that share a
    doc_id, null too, share their draw.  A null text has size 0.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    targets = materialize(source_targets(rows.select("source", "size"), weights, max_repeats), "source_targets")
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    copies = F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")
    return (rows.join(targets, rows["source"].eqNullSafe(targets["source"]))
            .select("row", "size", "source_size", "target", copies.cast("int").alias("copies")))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it.  See mixing_plan."""
    return (mixing_plan(docs, **options).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))


def documents_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of each document of the whole table, in words."""
    plan = mixing_plan(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return plan.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
