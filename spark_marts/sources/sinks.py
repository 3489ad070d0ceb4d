"""Writers for built tables: new tables, names that point to them, partition replacement and read-back.

A new table never takes the place of files that are there already.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                sort_by: Sequence[str] = (), mode: str = "error") -> str:
    """Write ``df`` as Parquet to the new folder ``path``; one that exists raises.

    ``sort_by`` clusters rows inside each written file so that readers filtering
    on those columns skip row groups by their min/max statistics.
    """
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Write a feed to a new folder as CSV with a header, keeping padding and telling '' from null."""
    (df.write.option("header", True)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("escape", '"')
       .csv(path))
    return path


def name_table(spark: SparkSession, path: str, name: str, schema: T.StructType) -> None:
    """Let the catalog name ``name`` stand for the written table, in place of an earlier one.

    Readers of the name see the old table until the new one is complete.  The
    old one's files stay where they are.  The name is a view, so a table of that
    name is refused rather than replaced.
    """
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{path}`")


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                       sort_by: Sequence[str] = ()) -> str:
    """Overwrite only the partitions present in ``df`` of a table written here; all others stay as written."""
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    (out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path))
    return path


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a written table back, in ``schema``'s column order when one is given.

    Partition columns are typed by the schema instead of being inferred from
    folder names.
    """
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def require_same_schema(stored: DataFrame, incoming: DataFrame) -> None:
    """Raise when two relations differ in column names, order or types."""
    left = [(f.name, f.dataType) for f in stored.schema.fields]
    right = [(f.name, f.dataType) for f in incoming.schema.fields]
    if left != right:
        raise ValueError(f"schema change refused: stored {left} but incoming {right}")
