"""Landing jobs: write extracts as bronze CSV batches, describe them, read them back."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.contracts import CONTRACTS
from sediment.session import ensure_checkpoint_dir, work_dir
from sediment.sources import bronze
from sediment.sources.tables import read_raw

LOG = logging.getLogger(__name__)
ENTITIES = ("departments", "categories", "customers", "products", "orders", "order_items")


def extracts(spark: SparkSession, base: str, entities=ENTITIES) -> dict[str, DataFrame]:
    """Each entity's landed rows taken as the extract of its batches."""
    return {e: read_raw(spark, base, e, with_uid=True) for e in entities}


def land_all(spark: SparkSession, base: str, root: str, entities=ENTITIES) -> DataFrame:
    """Land the extracts of ``entities`` under ``root`` and return their manifests."""
    return bronze.land_entities(spark, extracts(spark, base, entities), root)


def land_entity_batch(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Land every batch of every entity; one row per batch with its totals."""
    root = root or work_dir(spark, "bronze")
    m = land_all(spark, base, root)
    return m.select(
        "batch_id", "entity", "ingest_date", "row_count", "file_count",
        F.aggregate("files", F.lit(0).cast("bigint"), lambda a, f: a + f["bytes"]).alias("total_bytes"),
    )


def batch_manifest(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Land every batch and return the manifests built from the written files."""
    root = root or work_dir(spark, "bronze")
    m = land_all(spark, base, root)
    return m.select("batch_id", "entity", "ingest_date", "row_count", "file_count", "files", "load_type", "schema")


def bronze_part_sizing(spark: SparkSession, base: str) -> DataFrame:
    """Rows per landed part for every batch of every entity, aiming at 128 MiB parts."""
    parts = []
    for entity, extract in extracts(spark, base).items():
        contract = CONTRACTS[entity]
        presence = bronze.extra_presence(extract, contract)
        if presence is None:
            parts.append(bronze.part_sizing(extract, contract, columns=contract.column_names))
            continue
        tagged = extract.join(presence, "batch_id")
        parts.append(bronze.part_sizing(tagged.where("has_extra"), contract, columns=bronze.landed_columns(extract, contract)))
        parts.append(bronze.part_sizing(tagged.where("not has_extra"), contract, columns=contract.column_names))
    return reduce(lambda a, b: a.unionByName(b), parts)


def scan_delimited(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Land products, then read the CSV parts back as text rows named by the contract."""
    root = root or work_dir(spark, "bronze")
    land_all(spark, base, root, ("products",))
    return bronze.scan_delimited(spark, bronze.entity_folder(root, "products"), CONTRACTS["products"])


def discover(spark: SparkSession, root: str, entities, catalog_prefix: str = "bronze") -> DataFrame:
    """Register one catalog table per entity over its landing folder and
    describe every (ingest_date, batch_id) partition holding data files.

    Tables use contract names and text types; new folders are added to the
    catalog on each run. Partitions whose folder disappeared stay registered,
    with no files and no rows, until dropped on request; they are logged.
    """
    rows = []
    for entity in entities:
        contract = CONTRACTS[entity]
        table = f"{catalog_prefix}_{entity}"
        folder = bronze.entity_folder(root, entity)
        if not spark.catalog.tableExists(table):
            cols = ", ".join(f"`{c}` string" for c in contract.column_names)
            opts = ", ".join(f"'{k}' '{v}'" for k, v in bronze.CSV_READ_OPTIONS.items() if k != "lineSep")
            spark.sql(
                f"CREATE TABLE {table} ({cols}, ingest_date date, batch_id string) USING csv "
                f"OPTIONS ({opts}) PARTITIONED BY (ingest_date, batch_id) LOCATION '{folder}'"
            )
        spark.sql(f"MSCK REPAIR TABLE {table} ADD PARTITIONS")
        scanned = spark.table(table).groupBy("ingest_date", "batch_id").agg(
            F.countDistinct(F.col("_metadata.file_path")).cast("int").alias("file_count"),
            F.count(F.lit(1)).cast("bigint").alias("row_count"),
        )
        found = registered_partitions(spark, table).join(scanned, ["ingest_date", "batch_id"], "left").na.fill(0)
        rows.append(found.withColumn("entity", F.lit(entity)))
    ensure_checkpoint_dir(spark)
    found = reduce(lambda a, b: a.unionByName(b), rows).select("entity", "ingest_date", "batch_id", "file_count", "row_count").checkpoint()
    for r in found.where("file_count = 0").toLocalIterator():
        LOG.warning("no data left for %s batch %s of %s", r.entity, r.batch_id, r.ingest_date)
    return found


def registered_partitions(spark: SparkSession, table: str) -> DataFrame:
    return spark.sql(f"SHOW PARTITIONS {table}").select(
        F.regexp_extract("partition", r"ingest_date=([^/]+)", 1).cast("date").alias("ingest_date"),
        F.regexp_extract("partition", r"batch_id=([^/]+)", 1).alias("batch_id"),
    )


def vanished_partitions(spark: SparkSession, root: str, entity: str, catalog_prefix: str = "bronze") -> DataFrame:
    """Registered partitions whose folder holds no data files any more (logged, not dropped)."""
    registered = registered_partitions(spark, f"{catalog_prefix}_{entity}")
    present = bronze.part_files(spark, bronze.entity_folder(root, entity)).select(
        F.regexp_extract("path", r"ingest_date=([0-9-]+)", 1).cast("date").alias("ingest_date"),
        F.regexp_extract("path", r"batch_id=([^/]+)", 1).alias("batch_id"),
    ).distinct()
    return registered.join(present, ["ingest_date", "batch_id"], "left_anti")


def catalog_discover(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Land customers, orders and order lines, then discover their partitions in the catalog."""
    root = root or work_dir(spark, "bronze")
    entities = ("customers", "orders", "order_items")
    land_all(spark, base, root, entities)
    prefix = "bronze_" + root.rstrip("/").rsplit("-", 1)[-1]
    return discover(spark, root, entities, prefix)
