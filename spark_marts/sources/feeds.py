"""Readers for the raw feeds and event logs.

Every reader applies the declared schema instead of inferring one, so a
malformed value fails the read (CSV uses ``FAILFAST``; Parquet refuses a column
whose stored type cannot be read as the declared one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spark_marts.sources import schemas


#: Stands for null while CSV is parsed, so that '' stays apart.  Unicode keeps
#: this character out of texts.
NO_VALUE = "\uffff"


def table_path(folder: str, table: str) -> str:
    """Location of one table inside a folder of ``<table>.parquet`` datasets."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_feed(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one feed or event log with its declared schema.

    ``fmt`` is ``parquet`` or ``csv``.  CSV files need a header; the header is
    checked against the schema (``enforceSchema=False``) so reordered or renamed
    columns are caught, and any value that does not parse raises.
    """
    schema = schemas.ALL_TABLES[table]
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return (reader.option("header", True)
                .option("mode", "FAILFAST")
                .option("enforceSchema", False)
                .option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False)
                .option("multiLine", True)
                .option("escape", '"')
                .option("nullValue", NO_VALUE)
                .option("dateFormat", "yyyy-MM-dd")
                .csv(path))
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unsupported feed format: {fmt}")


def load_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``table`` from a folder that holds one Parquet dataset per table."""
    return read_feed(spark, table_path(folder, table), table)


def import_csv(spark: SparkSession, folder: str, target: str) -> str:
    """Import the five feeds from CSV (``<folder>/<table>.csv``, a file or a folder of files).

    Writes each as a new ``<target>/<table>.parquet``, so that every job can run
    on ``target``; a table that is there already ends the import with an error.  All columns are parsed here, also those that a job wouldn't
    read: a malformed value, row or header ends the import with an error.
    """
    for table in schemas.FEEDS:
        feed = read_feed(spark, f"{folder.rstrip('/')}/{table}.csv", table, fmt="csv")
        feed.write.parquet(table_path(target, table))
    return target


def load_feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five ad-network feeds of a folder, by table name."""
    return {name: load_table(spark, folder, name) for name in schemas.FEEDS}


def load_events(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three event logs of a folder, by table name."""
    return {name: load_table(spark, folder, name) for name in schemas.EVENT_LOGS}


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register a relation as a temporary view so SQL users can query it."""
    df.createOrReplaceTempView(name)
    return df
