"""Steps that several operators of this package share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_marts.session import new_work_dir

#: One word: a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return the written table.

    What follows reads files instead of repeating the work, also after an
    executor is lost, and Spark knows the table's size when it picks a join.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup the sorted batches of a partition so that no group is cut in two.

    Each table that comes out holds one or more complete groups of the integer
    column ``key``.  At most one group and one batch are held at a time.
    """
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = table[key].to_numpy()
        if held and held[-1][key][0].as_py() != keys[0]:
            yield pa.concat_tables(held)
            held = []
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield pa.concat_tables([*held, table.slice(0, last)])
            held = []
        held.append(table.slice(last))
    if held:
        yield pa.concat_tables(held)


def group_bounds(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal values."""
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the links (a, b) with the smallest node it reaches.

    Each round moves every node to the first of its neighbours and rewrites the
    links between the nodes that are left, until no link is left.  Rounds take
    turns between the order of the ids, in which stars collapse at once, and a
    random order, in which long chains lose a fixed share.  Returns (node,
    component), a row for each node that has a link.  Links with a null end and
    repeated links are allowed and add nothing.
    """
    edges = materialize(edges.select(F.col("a").cast("long"), F.col("b").cast("long"))
                        .where("a <> b").distinct(), "links")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = nodes.withColumn("at", F.col("node"))
    step = 0
    while not edges.isEmpty():
        order = F.col("to") if step % 2 == 0 else F.xxhash64("to", F.lit(step))
        moves = materialize(
            edges.select(F.explode(F.array(F.struct(F.col("a").alias("from"), F.col("b").alias("to")),
                                           F.struct(F.col("b").alias("from"), F.col("a").alias("to")),
                                           F.struct(F.col("a").alias("from"), F.col("a").alias("to")),
                                           F.struct(F.col("b").alias("from"), F.col("b").alias("to"))))
                         .alias("e"))
            .select("e.*").groupBy("from").agg(F.min(F.struct(order.alias("o"), "to"))["to"].alias("to")),
            "moves")
        labels = materialize(labels.join(moves, F.col("at") == F.col("from"), "left")
                             .select("node", F.coalesce("to", "at").alias("at")), "labels")
        ends = [moves.select(F.col("from").alias(x), F.col("to").alias(f"new_{x}")) for x in "ab"]
        edges = materialize(edges.join(ends[0], "a").join(ends[1], "b")
                            .select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
                            .where("a <> b").distinct(), "links")
        step += 1
    smallest = labels.groupBy("at").agg(F.min("node").alias("component"))
    return labels.join(smallest, "at").select("node", "component")
