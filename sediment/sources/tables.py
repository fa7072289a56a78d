"""Reading the stored tables of a pipeline folder.

A pipeline folder holds one Parquet table per name: the raw entity extracts
(``raw_orders`` ...) and the control tables (``batch_manifests``,
``object_listing``, ``registry_events``, ``task_runs``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.contracts import raw_table_name
from sediment.session import configure

ROW_UID = "_row_uid"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(base, name))


def read_raw(spark: SparkSession, base: str, entity: str, with_uid: bool = False) -> DataFrame:
    """The landed rows of one entity; optionally with a stable per-row identity."""
    df = read_table(spark, base, raw_table_name(entity))
    return with_row_uid(df) if with_uid else df


def row_uid_from_file() -> Column:
    """A row identity that is the same on every recomputation of a file scan.

    File and row position inside it survive a lost executor, unlike ids taken
    from task order, and the metadata columns do not block filter pushdown.
    """
    return F.struct(
        F.xxhash64(F.col("_metadata.file_path")).alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def with_row_uid(df: DataFrame) -> DataFrame:
    """Attach ``_row_uid`` to a DataFrame read straight from Parquet files."""
    if ROW_UID in df.columns:
        return df
    return df.withColumn(ROW_UID, row_uid_from_file())


def with_generated_uid(df: DataFrame) -> DataFrame:
    """Row identity for DataFrames that do not come straight from files.

    Generated ids depend on task order, so they are written once to the
    shared checkpoint folder; every later use (the winner search and the
    classification both read it) sees the same id for the same row.
    """
    if ROW_UID in df.columns:
        return df
    from sediment.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    ident = F.struct(F.lit(0).cast("long").alias("file"), F.monotonically_increasing_id().alias("row"))
    return df.withColumn(ROW_UID, ident).checkpoint(eager=True)


def manifests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "batch_manifests")


def object_listing(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "object_listing")


def registry_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "registry_events")


def task_runs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "task_runs")
