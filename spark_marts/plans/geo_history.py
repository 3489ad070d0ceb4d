"""History of the geo dictionary over its deliveries, each of which replaces the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_marts.sources import sinks

VERSION = ["id", "country_code", "name", "location_type"]
SCHEMA = "id long, country_code string, name string, location_type string, valid_from int, valid_to int"


def start_history(delivery: DataFrame, path: str, number: int = 1) -> None:
    """Store a first delivery as the new history table ``path``."""
    rows = delivery.select(*VERSION).distinct().select("*", F.lit(number).alias("valid_from"),
                                                       F.lit(None).cast("int").alias("valid_to"))
    sinks.write_table(rows, path, partition_by=["valid_to"])


def add_delivery(spark: SparkSession, path: str, delivery: DataFrame, number: int) -> None:
    """Add the next delivery to the stored history; adding it again changes nothing.

    Only the versions that were valid until now are read and replaced: the table
    has a folder for each last delivery, and ended versions stay as written.  An
    empty delivery is refused, since it would end every place.
    """
    new = delivery.select(*VERSION).distinct()
    if new.isEmpty():
        raise ValueError(f"delivery {number} of the geo dictionary is empty")
    valid = read_history(spark, path).where("valid_to IS NULL").drop("valid_to").alias("old")
    same = F.lit(True)
    for c in VERSION:
        same &= F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    both = valid.withColumn("was", F.lit(True)).alias("old").join(new.withColumn("is", F.lit(True)).alias("new"), same, "full")
    rows = both.select(*[F.when(F.col("was"), F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c) for c in VERSION],
                       F.coalesce("valid_from", F.lit(number)).alias("valid_from"),
                       F.when(F.col("is").isNull(), F.lit(number - 1)).alias("valid_to"))
    rows = rows.where("valid_to IS NULL OR valid_from <= valid_to").checkpoint()
    # After a stopped run, versions that it ended are there already; they stay.
    ended = read_history(spark, path).where(F.col("valid_to") == number - 1)
    replaced = rows if rows.where("valid_to IS NOT NULL").isEmpty() else rows.unionByName(ended).distinct().checkpoint()
    sinks.replace_partitions(replaced.repartition("valid_to"), path, ["valid_to"])


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions, with the first and last delivery of each run; the last is null while it is valid."""
    return spark.read.schema(SCHEMA).parquet(path)


def places_at(history: DataFrame, number: int) -> DataFrame:
    """The dictionary as delivery ``number`` had it."""
    return history.where((F.col("valid_from") <= number) & (F.coalesce("valid_to", F.lit(number)) >= number)).select(*VERSION)
