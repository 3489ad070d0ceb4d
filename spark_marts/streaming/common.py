"""Shared pieces of the streaming refreshes.

Each refresh reads its logs or feeds as file streams with declared schemas,
unions them in one tagged shape, and processes micro-batches with
``foreachBatch``.  A micro-batch is first saved under its batch id, so a batch
replayed after a failure overwrites the same files instead of adding rows, and
the stream's checkpoint records which batches are done.  Results are then
rebuilt for the keys the batch touches, from every row saved so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from spark_marts.sources import schemas

KIND = "_table"


def stream_table(spark: SparkSession, folder: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one table in ``folder``.

    The table is a file or a folder of files named ``<table>.parquet``, or
    several that are numbered (``<table>-001.parquet``).  A missing one raises.
    """
    path = f"{folder.rstrip('/')}/{table}{{,-[0-9]*}}.parquet"
    spark.read.schema(schemas.ALL_TABLES[table]).parquet(path)
    reader = spark.readStream.schema(schemas.ALL_TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def superset_schema(tables: list[str]) -> T.StructType:
    """All columns of the given tables (first type wins), plus the table tag."""
    fields, seen = [T.StructField(KIND, T.StringType())], {KIND}
    for t in tables:
        for f in schemas.ALL_TABLES[t].fields:
            if f.name not in seen:
                fields.append(T.StructField(f.name, f.dataType))
                seen.add(f.name)
    return T.StructType(fields)


def tagged_union(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream holding the rows of several tables, tagged with their table name."""
    shape = superset_schema(list(streams))
    out = None
    for table, df in streams.items():
        cols = [F.lit(table).alias(KIND) if f.name == KIND
                else (F.col(f.name) if f.name in df.columns
                      else F.lit(None).cast(f.dataType).alias(f.name))
                for f in shape.fields]
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def split_batch(batch: DataFrame, tables: list[str]) -> dict[str, DataFrame]:
    """The rows of each table in a tagged micro-batch, in the table's own schema."""
    return {t: batch.where(F.col(KIND) == t).select(*schemas.ALL_TABLES[t].fieldNames())
            for t in tables}


PRUNE_KEY = "_prune"


def save_batch(parts: dict[str, DataFrame], root: str, batch_id: int,
               prune_keys: dict[str, Column] | None = None) -> None:
    """Save a micro-batch's rows per table; a replayed batch overwrites its own files.

    ``prune_keys`` gives, per table, an expression whose value partitions the
    saved rows (an event date or a user bucket), so that later rebuilds read
    only the partitions they need.
    """
    prune_keys = prune_keys or {}
    for table, df in parts.items():
        path = f"{root}/{table}/batch_id={batch_id}"
        if table in prune_keys:
            (df.withColumn(PRUNE_KEY, prune_keys[table]).hint("rebalance", PRUNE_KEY)
               .write.mode("overwrite")
               .partitionBy(PRUNE_KEY).parquet(path))
        else:
            df.write.mode("overwrite").parquet(path)


def read_saved(spark: SparkSession, root: str, table: str, prune_type: str | None = None,
               keep: list | None = None) -> DataFrame:
    """Rows saved so far for ``table`` (empty before the first batch).

    With ``keep``, only the partitions whose prune key is in that list are read;
    the filter is on a partition column, so other folders are never opened.
    """
    schema = schemas.ALL_TABLES[table]
    read_schema = schema
    if prune_type is not None:
        read_schema = T.StructType([*schema.fields, T.StructField(PRUNE_KEY, _TYPES[prune_type]),
                                    T.StructField("batch_id", T.LongType())])
    df = _read_written(spark, f"{root}/{table}", read_schema)
    if df is None:
        return spark.createDataFrame([], schema)
    if keep is not None:
        df = df.where(F.col(PRUNE_KEY).isin(keep) if keep else F.lit(False))
    return df.select(*schema.fieldNames())


_TYPES = {"date": T.DateType(), "long": T.LongType()}


def small_key_list(df: DataFrame, col: str) -> list:
    """Collect the distinct values of a column whose cardinality is bounded by design
    (calendar days or hash buckets touched by one micro-batch)."""
    return [r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect()]


def _read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table at ``path``, or None where nothing was written yet; any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table at ``path`` with the columns of ``schema``, or None where nothing was written yet."""
    df = _read_written(spark, path, schema)
    return None if df is None else df.select(*schema.fieldNames())


def run_available(stream: DataFrame, process, checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
