"""Partner feeds: deliveries in a delimiter and encoding of their own, taken
through bronze and silver to gold like any other entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.contracts import EntityContract
from sediment.operators import gold
from sediment.plans import sinks
from sediment.plans.silver import refine_entity
from sediment.sources import bronze, store
from sediment.sources.tables import with_generated_uid


def load_feed(spark: SparkSession, deliveries: str, contract: EntityContract, admitted: DataFrame, root: str) -> DataFrame:
    """The entity's gold table after loading all deliveries of the ``admitted`` batches.

    ``deliveries`` holds a folder ``ingest_date=…/batch_id=…`` per batch. Each
    is landed below ``root`` as comma-delimited UTF-8 with a manifest; silver
    and the rejected rows with their reasons are stored there too.
    """
    extract = bronze.read_delivery(spark, deliveries, contract)
    bronze.land_entities(spark, {contract.name: extract}, root)
    landed = bronze.scan_delimited(spark, bronze.entity_folder(root, contract.name), contract)
    classified = refine_entity(with_generated_uid(landed), admitted, contract).checkpoint()
    sinks.write_rejects(classified, sinks.rejects_path(root, contract.name), contract.name)
    winners = classified.where(F.col("reject_reason").isNull()).drop("reject_reason")
    store.overwrite_partitions(winners, sinks.silver_path(root, contract.name))
    silver = spark.read.schema(winners.schema).parquet(sinks.silver_path(root, contract.name))
    return gold.replay_batches(silver, gold.batch_order(admitted), list(contract.keys), contract.column_names)
