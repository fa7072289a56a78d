"""Writing silver: winners by ingest date, rejects by batch, sized files, compaction.

``write_silver`` classifies an entity's admitted batches once, keeps that
result on executors for the two writes, replaces only the ingest dates
processed and each batch's rejects, and returns the per-batch row counts of
the same pass. Reruns change nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sediment.contracts import CONTRACTS
from sediment.operators.arrival import admitted_batches
from sediment.plans.arrival import listing_view
from sediment.plans.silver import refine_entity, refine_from_folder, winners_from_folder
from sediment.session import work_dir
from sediment.sources import store
from sediment.sources.bronze import entity_folder, scan_delimited
from sediment.sources.tables import manifests, object_listing, read_raw

LOG = logging.getLogger(__name__)


def silver_path(root: str, entity: str) -> str:
    return f"{root.rstrip('/')}/silver/{entity}"


def rejects_path(root: str, entity: str) -> str:
    """Entities differ in their columns, so each has a rejects table of its own."""
    return f"{root.rstrip('/')}/rejects/{entity}"


def silver_schema(entity: str) -> str:
    """Columns of an entity's silver table: its contract, known extra columns, batch and ingest date."""
    contract = CONTRACTS[entity]
    typed = [f"`{c.name}` {c.spark_type.simpleString()}" for c in contract.columns]
    return ", ".join([*typed, *(f"`{c}` string" for c in contract.known_extras), "batch_id string", "ingest_date date"])


def read_rejects(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """The entity's rejects with their reasons; empty while there are none."""
    return store.read_or_empty(spark, rejects_path(root, entity), f"{silver_schema(entity)}, reject_reason string, entity string")


def clear_rejects(spark: SparkSession, root: str, entity: str, batches: list[str]) -> None:
    """Empty the rejects of batches that no longer count."""
    known = read_rejects(spark, root, entity)
    held = [r.batch_id for r in known.where(F.col("batch_id").isin(batches)).select("batch_id").distinct().collect()]
    schema = T.StructType([f for f in known.schema.fields if f.name != "batch_id"] + [known.schema["batch_id"]])
    store.clear_partitions(spark, rejects_path(root, entity), schema, "batch_id", held)


def classified_rows(spark: SparkSession, base: str, entity: str, dates: list | None = None, state: str | None = None,
                    landing: str | None = None) -> DataFrame:
    """The refine result of an entity, limited to admitted batches of ``dates`` when given.

    Batches that ``state`` has moved to quarantine are not admitted. With
    ``landing``, rows come from the files landed there instead of the raw tables.
    """
    listing = listing_view(spark, base, state) if state else object_listing(spark, base)
    admitted = admitted_batches(manifests(spark, base), listing)
    if dates is not None:
        admitted = admitted.where(F.col("ingest_date").isin([F.lit(d).cast("date") for d in dates]))
    if landing:
        raw = scan_delimited(spark, entity_folder(landing, entity), CONTRACTS[entity], with_extras=True)
    else:
        raw = read_raw(spark, base, entity, with_uid=True)
    if dates is not None:
        raw = raw.where(F.col("ingest_date").isin([F.lit(d).cast("date") for d in dates]))
    df = refine_entity(raw, admitted, CONTRACTS[entity])
    if entity == "customers" and "customer_segment" not in df.columns:
        df = df.withColumn("customer_segment", F.lit(None).cast("string"))
    return df


def write_rejects(classified: DataFrame, path: str, entity: str) -> None:
    """Store an entity's rejects partitioned by batch, replacing the earlier
    rejects of every batch in ``classified``, of those without new ones too."""
    spark = classified.sparkSession
    rejects = classified.where(F.col("reject_reason").isNotNull()).withColumn("entity", F.lit(entity))
    partitioned = [f for f in rejects.schema.fields if f.name != "batch_id"] + [rejects.schema["batch_id"]]
    schema = T.StructType(partitioned)
    clean = classified.groupBy("batch_id").agg(F.count("reject_reason").alias("n")).where("n = 0").select("batch_id")
    earlier = store.read_or_empty(spark, path, schema).select("batch_id").distinct()
    stale = [r.batch_id for r in earlier.join(clean, "batch_id", "left_semi").collect()]
    with store.advisory_size(spark, store.TARGET_FILE_BYTES):
        (
            store.sized(rejects, ["batch_id"])
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )
    store.clear_partitions(spark, path, schema, "batch_id", stale)


def write_silver(spark: SparkSession, base: str, entity: str, root: str, dates: list | None = None,
                 landing: str | None = None) -> DataFrame:
    """Refine one entity and write silver and rejects; return rows in, written
    and rejected per batch, counted from the same classified rows."""
    classified = classified_rows(spark, base, entity, dates, root, landing).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        winners = classified.where(F.col("reject_reason").isNull()).drop("reject_reason")
        touched = dates
        if touched is None:
            touched = [r[0] for r in classified.select("ingest_date").distinct().collect()]
        store.overwrite_partitions(winners, silver_path(root, entity), "ingest_date", touched)
        write_rejects(classified, rejects_path(root, entity), entity)
        counts = classified.groupBy("batch_id", "ingest_date").agg(
            F.count(F.lit(1)).alias("rows_in"),
            F.count_if(F.col("reject_reason").isNull()).alias("rows_written"),
            F.count_if(F.col("reject_reason").isNotNull()).alias("rows_rejected"),
        ).withColumn("entity", F.lit(entity))
        return spark.createDataFrame(counts.collect(), counts.schema)
    finally:
        classified.unpersist()


def read_silver(spark: SparkSession, root: str, entity: str, dates: list | None = None) -> DataFrame:
    """Silver rows of the listed ingest dates, or all of them for an empty list.

    The date list is a partition filter: only those folders are scanned.
    """
    df = store.read_or_empty(spark, silver_path(root, entity), silver_schema(entity))
    if dates:
        df = df.where(F.col("ingest_date").isin([F.lit(d).cast("date") for d in dates]))
    return df


def silver_tables(spark: SparkSession, base: str, entities: Iterable[str], admitted: DataFrame, state: str | None = None) -> dict[str, DataFrame]:
    """Stored silver winners by entity, for jobs that use a table several times.

    They come from ``state``, such as the folder of a daily run. Without it each
    entity is refined once and stored in the work area, a few at a
    time from driver threads, since entities do not depend on each other.
    """
    if state:
        return {e: read_silver(spark, state, e) for e in entities}
    root = work_dir(spark, "silver")

    def build(entity: str) -> DataFrame:
        winners = winners_from_folder(spark, base, entity, admitted)
        winners.write.parquet(silver_path(root, entity))
        return spark.read.schema(winners.schema).parquet(silver_path(root, entity))

    entities = list(entities)
    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(zip(entities, pool.map(build, entities)))


def silver_rows(spark: SparkSession, base: str, entity: str, admitted: DataFrame, state: str | None = None) -> DataFrame:
    """Winners and rejects of an entity: those stored in ``state``, or refined from the landed rows."""
    if not state:
        return refine_from_folder(spark, base, entity, admitted)
    winners = read_silver(spark, state, entity).withColumn("reject_reason", F.lit(None).cast("string"))
    return winners.unionByName(read_rejects(spark, state, entity).drop("entity"))


def scan_silver(spark: SparkSession, base: str, dates=("2024-02-03", "2024-02-29", "2024-03-05")) -> DataFrame:
    """Write silver orders, then read back only the listed ingest dates."""
    root = work_dir(spark, "scan-silver")
    write_silver(spark, base, "orders", root)
    cols = [*CONTRACTS["orders"].column_names, "ingest_date", "batch_id"]
    return read_silver(spark, root, "orders", list(dates)).select(*cols)


def write_sized(spark: SparkSession, base: str, target_bytes: int = store.TARGET_FILE_BYTES) -> DataFrame:
    """Write silver orders in files near 128 MB and report the files per ingest date."""
    root = work_dir(spark, "write-sized")
    winners = winners_from_folder(spark, base, "orders")
    return store.write_sized(winners, silver_path(root, "orders"), ["ingest_date"], target_bytes)


def compact_partitions(spark: SparkSession, path: str, entity: str, dates: list | None = None,
                       target_bytes: int = store.TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite chosen (or all) partitions into files near ``target_bytes``, rows unchanged.

    Only the listed partitions are read and replaced (dynamic overwrite);
    the output stages in a temporary folder and replaces a partition only at
    commit, so a failed task leaves the table as it was. Returns rows and
    file counts before and after per partition.
    """
    table = spark.read.parquet(path)
    if dates:
        table = table.where(F.col("ingest_date").isin([F.lit(d).cast("date") for d in dates]))
    files = table.groupBy("ingest_date", "_metadata.file_path", "_metadata.file_size").agg(F.count(F.lit(1)).alias("rows"))
    before = files.groupBy("ingest_date").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).cast("int").alias("files_before"), F.sum("file_size").alias("bytes"),
    )
    found = before.collect()  # one row per partition, fixed before the rewrite
    for r in found:
        LOG.info("compacting %s of %s: %d files into about %d", entity, r.ingest_date, r.files_before, -(-r.bytes // target_bytes))
    before = spark.createDataFrame(found, before.schema)
    rewritten = table.select(*table.columns)
    # Read the whole selection into the shuffle before any file is replaced.
    with store.advisory_size(spark, target_bytes):
        (
            store.sized(rewritten, ["ingest_date"])
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ingest_date")
            .parquet(path)
        )
    after = store.files_per_partition(spark, path).where(F.col("ingest_date").isin([r.ingest_date for r in found]))
    after = after.select("ingest_date", F.col("files").alias("files_after"))
    return before.join(after, "ingest_date").select(
        F.lit(entity).alias("entity"), "ingest_date", "rows", "files_before", "files_after"
    )


def compact_silver(spark: SparkSession, base: str, dates=()) -> DataFrame:
    """Write silver orders, then compact the listed ingest dates (all when empty)."""
    root = work_dir(spark, "compact")
    write_silver(spark, base, "orders", root)
    return compact_partitions(spark, silver_path(root, "orders"), "orders", list(dates) or None)


def write_rejects_table(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Store silver orders' rejects per batch and read the rejects table back."""
    root = root or work_dir(spark, "rejects")
    write_rejects(classified_rows(spark, base, "orders"), rejects_path(root, "orders"), "orders")
    cols = [*CONTRACTS["orders"].column_names, "ingest_date", "batch_id", "reject_reason", "entity"]
    return read_rejects(spark, root, "orders").select(*cols)
