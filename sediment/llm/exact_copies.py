"""Exact document deduplication by sorting content.

Sampled splitters range-partition the normalised texts, an external sort
places equal texts next to each other, and comparing neighbours in full finds
each group; the row with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sediment.llm.common import HOT_SHARE, SPACE, documents

# Leading characters of a text that take part in the splitters.
PREFIX = 32
# Pieces a hot group is cut into.
SALTS = 256


def normalised(text: Column) -> Column:
    """The text with each run of white space replaced by one blank; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256`` (columns of these names are replaced).

    Texts are equal when identical after normalisation; a NULL text equals an
    empty one. Exactly one row per group has ``kept``: that of the smallest id
    (NULL ids come last; among repeated rows with one id, any one). An empty
    table gives an empty result.

    Texts cross the network once. Groups holding a thousandth of all rows or
    more are counted beforehand with map-side combining, keyed by SHA-256, and
    cut into pieces, so that no task sorts a whole hot group.
    """
    added = ("keep_id", "group_size", "kept", "text_sha256")
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        F.sha2(normalised(docs[text_col]), 256).alias("sha"),
        docs[id_col].alias("id"),
    )
    total = docs.count()
    hot = (
        rows.groupBy("sha")
        .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id"))
        .where((F.col("n") > 1) & (F.col("n") * HOT_SHARE >= total))
    )
    placed = (
        rows.drop("id")
        .join(F.broadcast(hot), "sha", "left")
        .withColumn("prefix", F.substring(normalised(F.col(f"row.{text_col}")), 1, PREFIX))
        .withColumn("salt", F.when(F.col("n").isNotNull(), F.pmod(F.xxhash64(f"row.{id_col}"), F.lit(SALTS))).otherwise(0))
        .repartitionByRange("prefix", "sha", "salt")
        .withColumn("content", normalised(F.col(f"row.{text_col}")))
        .withColumn("id", F.col(f"row.{id_col}"))
    )
    # The range partitioning already places equal keys together: no further shuffle.
    group = Window.partitionBy("prefix", "sha", "salt", "content").orderBy(F.col("id").asc_nulls_last())
    everyone = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    judged = placed.select(
        "row",
        "sha",
        "id",
        F.coalesce("first_id", F.min("id").over(everyone)).alias("keep_id"),
        F.coalesce("n", F.count(F.lit(1)).over(everyone)).alias("group_size"),
        F.row_number().over(group).alias("nth"),
    )
    return judged.select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c not in added],
        "keep_id",
        "group_size",
        ((F.col("nth") == 1) & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group."""
    marked = mark_exact_copies(documents(spark, folder).select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
