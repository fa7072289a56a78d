"""Helpers shared by the corpus operators: stored intermediates, skew-safe
joins on group keys, and distributed connected components."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.session import work_dir

# White space between words: the blank and the control characters 9 to 13.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

# A group holding at least one row in HOT_SHARE is hot. There are at most
# HOT_SHARE such groups whatever the input size, so a table of them can be
# broadcast.
HOT_SHARE = 1000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared work area and read it back.

    Cuts the lineage: a lost executor costs the tasks it ran, not the steps
    before them, and later steps read the result instead of recomputing it.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach(rows: DataFrame, groups: DataFrame, key: str | list[str], size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` to ``groups`` (one row per ``key``, holding its
    number of rows in ``size``) that no frequent key can slow down.

    Groups of at least ``total / HOT_SHARE`` rows are joined by broadcast
    (at most HOT_SHARE of them exist), all others by shuffle. Both inputs
    are read twice, so they should be stored tables.
    """
    is_hot = F.col(size) * HOT_SHARE >= F.lit(max(total, HOT_SHARE))
    hot, cold = groups.where(is_hot), groups.where(~is_hot)
    spread = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(spread.join(cold, key))


def components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph, as (node, root).

    ``links`` has BIGINT columns ``a`` and ``b``. Nodes of one component share
    ``root``, an arbitrary BIGINT. Every round moves each node to the smallest
    of its neighbours and itself and contracts the links accordingly. Nodes
    are compared by a one-to-one 64-bit scrambling of their ids, so that long
    chains of rising ids contract as fast as any other shape; the number of
    rounds grows with the logarithm of the component size.
    """
    links = stored(links.select("a", "b").where("a <> b"), "links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    nodes = stored(nodes.withColumn("root", F.xxhash64("node")), "roots")
    links = stored(links.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b")).distinct(), "links")
    while not links.isEmpty():
        both = links.select(F.explode(F.expr("array(struct(a, b), struct(b AS a, a AS b))")).alias("l")).select("l.*")
        moves = both.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("root"), F.least("a", "b").alias("to")
        )
        # Stored, so that both sides of the joins below are plain scans whose
        # skewed partitions adaptive execution can split.
        moves = stored(moves, "moves")
        nodes = stored(
            nodes.join(moves, "root", "left").select("node", F.coalesce("to", "root").alias("root")), "roots"
        )
        moved = links.join(moves.withColumnRenamed("root", "a").withColumnRenamed("to", "a2"), "a")
        moved = moved.join(moves.withColumnRenamed("root", "b").withColumnRenamed("to", "b2"), "b")
        moved = moved.where("a2 <> b2").select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
        links = stored(moved.distinct(), "links")
    return nodes
