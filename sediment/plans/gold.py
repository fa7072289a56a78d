"""Silver to gold: upsert every admitted batch in arrival order.

Each ``gold_merge_*`` function returns the gold table of one entity as it
stands after all admitted batches have been applied; ``stage_load``,
``stamp_lineage``, ``retract_batch`` and ``delete_matched_keys`` expose the
single steps of one upsert on the orders table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.contracts import CONTRACTS
from sediment.operators import gold as ops
from sediment.operators.arrival import admitted_batches, latest_manifests
from sediment.plans.silver import silver_refine_dimensions, winners_from_folder
from sediment.sources.tables import manifests, object_listing

ORDERS_COLUMNS = CONTRACTS["orders"].column_names


def _order(spark: SparkSession, base: str) -> DataFrame:
    return ops.batch_order(latest_manifests(manifests(spark, base)))


def gold_from_silver(spark: SparkSession, base: str, entity: str, extra: list[str] = (),
                     admitted: DataFrame | None = None) -> DataFrame:
    contract = CONTRACTS[entity]
    winners = winners_from_folder(spark, base, entity, admitted)
    columns = [*contract.column_names, *extra]
    for c in extra:
        if c not in winners.columns:
            winners = winners.withColumn(c, F.lit(None).cast("string"))
    return ops.replay_batches(winners, _order(spark, base), list(contract.keys), columns)


def gold_merge_orders(spark: SparkSession, base: str, admitted: DataFrame | None = None) -> DataFrame:
    """Gold orders: one row per order_id, the row of the last batch holding it."""
    return gold_from_silver(spark, base, "orders", admitted=admitted)


def gold_merge_order_items(spark: SparkSession, base: str, admitted: DataFrame | None = None) -> DataFrame:
    """Gold order lines, lines of unknown orders or products kept."""
    return gold_from_silver(spark, base, "order_items", admitted=admitted)


def gold_merge_customers(spark: SparkSession, base: str, admitted: DataFrame | None = None) -> DataFrame:
    """Gold customers: whole rows replaced, keys absent from later snapshots kept, masked."""
    return gold_from_silver(spark, base, "customers", ["customer_segment"], admitted)


def gold_merge_products(spark: SparkSession, base: str, admitted: DataFrame | None = None) -> DataFrame:
    """Gold products: whole rows replaced, keys absent from later snapshots kept."""
    return gold_from_silver(spark, base, "products", admitted=admitted)


def gold_merge_dimensions(spark: SparkSession, base: str, admitted: DataFrame | None = None) -> DataFrame:
    """Gold departments and categories in one table keyed by (entity, id)."""
    winners = silver_refine_dimensions(spark, base, admitted).where(F.col("reject_reason").isNull())
    return ops.replay_batches(winners, _order(spark, base), ["entity", "id"], ["entity", "id", "parent_id", "name"])


def default_orders_batch(spark: SparkSession, base: str, ingest_date: str, latest: bool) -> str:
    """The orders batch landed on a date with the latest (or earliest) arrival."""
    m = latest_manifests(manifests(spark, base)).where(
        (F.col("entity") == "orders") & (F.col("ingest_date") == F.lit(ingest_date).cast("date"))
    )
    key = F.struct(F.col("arrived_at"), F.col("batch_id"))
    picked = m.agg((F.max(key) if latest else F.min(key)).alias("k")).collect()[0]["k"]
    if picked is None:
        raise LookupError(f"no orders batch landed on {ingest_date}")
    return picked["batch_id"]


def staged_orders(spark: SparkSession, base: str, batch_id: str) -> DataFrame:
    winners = winners_from_folder(spark, base, "orders")
    return ops.stage_batch(winners, batch_id, ORDERS_COLUMNS)


def stage_load(spark: SparkSession, base: str, batch_id: str | None = None, ingest_date: str = "2024-02-11") -> DataFrame:
    """Stage one orders batch's silver winners, contract columns only.

    Defaults to the latest-arriving orders batch of ``ingest_date``. A batch
    repeating a key cannot be staged.
    """
    batch_id = batch_id or default_orders_batch(spark, base, ingest_date, latest=True)
    staged = staged_orders(spark, base, batch_id)
    ops.require_unique_keys(staged, ["order_id"], f"staged batch {batch_id}")
    return staged


def stamp_lineage(spark: SparkSession, base: str, batch_id: str | None = None, ingest_date: str = "2024-02-11") -> DataFrame:
    """The staged rows stamped with the id of the batch loading them."""
    batch_id = batch_id or default_orders_batch(spark, base, ingest_date, latest=True)
    return ops.stamp_lineage(stage_load(spark, base, batch_id), batch_id)


def retract_batch(spark: SparkSession, base: str, batch_id: str | None = None, ingest_date: str = "2024-02-20") -> DataFrame:
    """Gold orders without the rows one batch wrote (default: the earliest
    orders batch of ``ingest_date``)."""
    batch_id = batch_id or default_orders_batch(spark, base, ingest_date, latest=False)
    return ops.retract_batch(gold_merge_orders(spark, base), batch_id)


def delete_matched_keys(spark: SparkSession, base: str, batch_id: str | None = None, ingest_date: str = "2024-02-11") -> DataFrame:
    """Gold orders without the keys the staged batch holds."""
    staged = stage_load(spark, base, batch_id, ingest_date)
    return ops.delete_matched_keys(gold_merge_orders(spark, base), staged, ["order_id"])


def table_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-column statistics of gold orders: rows, NULLs, approximate distinct, min, max."""
    return ops.column_stats(gold_merge_orders(spark, base))


def admitted(spark: SparkSession, base: str) -> DataFrame:
    return admitted_batches(manifests(spark, base), object_listing(spark, base))
