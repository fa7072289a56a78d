"""Writing tables idempotently on plain Parquet.

Every write here can be repeated without changing the result: partitions are
replaced (never appended), keyed logs only take rows whose key they do not
hold yet, and file sizes follow a target through the adaptive planner's
rebalancing instead of a fixed partition count.
"""

from __future__ import annotations

import hashlib
import threading
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Shuffle bytes run about twice the size of the Snappy Parquet they become.
SHUFFLE_TO_PARQUET = 2


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` when none exists yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_new(df: DataFrame, path: str, keys: list[str], schema: T.StructType | None = None) -> DataFrame:
    """Append the rows of ``df`` whose key the table does not hold yet.

    Makes an at-least-once writer (a retried step or micro-batch) exactly-once
    per key. Returns the rows appended.
    """
    spark = df.sparkSession
    existing = read_or_empty(spark, path, schema or df.schema)
    fresh = df.join(existing.select(*keys).distinct(), keys, "left_anti")
    fresh.write.mode("append").parquet(path)
    return fresh


# Settings of a write under way, and what they were before it.
_writes = {"lock": threading.Lock(), "open": 0, "before": {}}


@contextmanager
def advisory_size(spark: SparkSession, target_bytes: int):
    """Temporarily split the partitions of a rebalanced write at ``target_bytes`` of Parquet.

    The size holds for files only. The steps that compute the rows run in the same
    query, and their partitions are not merged up to it, since each would sort or
    aggregate a whole file's rows in one task. Settings belong to the session, so of
    writes that overlap the first one in sets them and the last one out restores them.
    """
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes * SHUFFLE_TO_PARQUET),
        # Merge only what is smaller than Spark's least partition size.
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": "1000",
        # A task holds few table partitions, so it need not sort its rows by them.
        "spark.sql.maxConcurrentOutputFileWriters": "4",
    }
    with _writes["lock"]:
        if not _writes["open"]:
            _writes["before"] = {k: spark.conf.get(k, None) for k in settings}
        _writes["open"] += 1
        for k, v in settings.items():
            spark.conf.set(k, v)
    try:
        yield
    finally:
        with _writes["lock"]:
            _writes["open"] -= 1
            for k, v in _writes["before"].items() if not _writes["open"] else ():
                if v is None:
                    spark.conf.unset(k)
                else:
                    spark.conf.set(k, v)


def sized(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Rebalance by the partition columns: large partitions are split into
    several files of about the advisory size, small ones are coalesced."""
    return df.hint("rebalance", *partition_cols) if partition_cols else df.hint("rebalance")


def catalog_table(spark: SparkSession, path: str, schema: T.StructType, partition_cols: list[str]) -> str:
    """An external catalog table over a partitioned Parquet folder (created once)."""
    name = "t_" + hashlib.sha1(path.encode()).hexdigest()[:16]
    if not spark.catalog.tableExists(name):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = ", ".join(f"`{c}`" for c in partition_cols)
        spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY ({parts}) LOCATION '{path}'")
    spark.catalog.recoverPartitions(name)
    return name


def clear_partitions(spark: SparkSession, path: str, schema: T.StructType, partition_col: str, values: list) -> None:
    """Empty the given partitions: a static-partition overwrite with no rows."""
    if not values:
        return
    name = catalog_table(spark, path, schema, [partition_col])
    data_cols = [f for f in schema.fields if f.name != partition_col]
    select = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
    typed = "DATE" if isinstance(schema[partition_col].dataType, T.DateType) else ""
    for v in values:
        spark.sql(
            f"INSERT OVERWRITE {name} PARTITION (`{partition_col}` = {typed}'{v}') SELECT {select} WHERE false"
        )


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_col: str = "ingest_date",
    touched: list | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Replace exactly the partitions present in ``df`` and keep every other one.

    Partitions listed in ``touched`` but absent from ``df`` are emptied
    explicitly, since a dynamic overwrite alone leaves them as they were.
    """
    spark = df.sparkSession
    with advisory_size(spark, target_bytes):
        (
            sized(df, [partition_col])
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(path)
        )
    if touched:
        present = {r[0] for r in df.select(partition_col).distinct().collect()}
        empty = [v for v in touched if _as_date(v) not in present]
        schema = T.StructType(
            [f for f in df.schema.fields if f.name != partition_col] + [df.schema[partition_col]]
        )
        clear_partitions(spark, path, schema, partition_col, [str(_as_date(v)) for v in empty])


def _as_date(v):
    import datetime as dt

    return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))


def files_per_partition(spark: SparkSession, path: str, partition_col: str = "ingest_date") -> DataFrame:
    """Data files and rows per partition of a Parquet table, from file metadata."""
    df = spark.read.parquet(path)
    return df.groupBy(partition_col).agg(
        F.countDistinct(F.col("_metadata.file_path")).cast("int").alias("files"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def write_sized(
    df: DataFrame, path: str, partition_cols: list[str], target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write a partitioned Parquet table in files near ``target_bytes``; return
    the files written per partition.

    The file count follows the data's measured size: the adaptive planner
    splits each partition's shuffle output into pieces of the advisory size.
    """
    spark = df.sparkSession
    with advisory_size(spark, target_bytes):
        (
            sized(df, partition_cols)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_cols)
            .parquet(path)
        )
    written = spark.read.parquet(path)
    return written.groupBy(*partition_cols).agg(
        F.countDistinct(F.col("_metadata.file_path")).cast("int").alias("files"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )
