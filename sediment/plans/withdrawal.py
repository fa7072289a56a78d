"""Taking a batch that was found to be bad after loading back out.

Its files go to quarantine and the registry says why, which keeps it out of
later runs and backfills. Silver of its ingest date is refined again without
it, and in gold the rows it had replaced return.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.contracts import CONTRACTS
from sediment.operators import arrival as arrival_ops
from sediment.operators.gold import batch_order, replay_batches
from sediment.operators.registry import EVENT_SCHEMA
from sediment.plans.arrival import listing_view, moves_path, registry_path
from sediment.plans.daily_run import build_state
from sediment.plans.gold import default_orders_batch
from sediment.plans.gold_tables import KEY_RANGE, current_gold, gold_columns, key_range, stored_gold, write_key_ranges
from sediment.plans.sinks import clear_rejects, read_silver, write_silver
from sediment.session import work_dir
from sediment.sources import store
from sediment.sources.tables import manifests


def withdraw(spark: SparkSession, base: str, state: str, entity: str, batch_id: str, reason: str = "withdrawn") -> DataFrame:
    """Take a batch out of a state folder; returns its gold rows as they were.

    Every step can be repeated, gold coming last: a stopped withdrawal is
    finished by running it again. An unknown batch changes nothing.
    """
    contract, columns = CONTRACTS[entity], gold_columns(entity)
    held = current_gold(spark, state, entity).where(F.col("batch_id") == batch_id).checkpoint()
    all_manifests = manifests(spark, base)
    latest = arrival_ops.latest_manifests(all_manifests)
    batch = latest.where((F.col("batch_id") == batch_id) & (F.col("entity") == entity))
    found = batch.select("ingest_date").first()
    if not found:
        return held

    verdict = batch.select("batch_id", "entity", F.lit(False).alias("ok"), F.lit(reason).alias("reason"), F.lit(False).alias("skipped"))
    moves = arrival_ops.quarantine_plan(verdict, all_manifests, listing_view(spark, base, state))
    store.append_new(moves, moves_path(state), ["source_key"])
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    store.append_new(arrival_ops.registry_marks(verdict, all_manifests, now), registry_path(state), ["batch_id", "entity", "stage"], EVENT_SCHEMA)
    write_silver(spark, base, entity, state, [found.ingest_date])
    clear_rejects(spark, state, entity, [batch_id])

    # Only rows that the batch had written can change: all others come from batches that arrived later.
    keys = held.select(*contract.keys)
    earlier = read_silver(spark, state, entity).join(keys, list(contract.keys), "left_semi")
    returned = replay_batches(earlier, batch_order(latest), list(contract.keys), columns)
    touched = [r[0] for r in held.select(key_range(contract)).distinct().collect()]  # a range holds a million keys
    kept = stored_gold(spark, state, entity).where(F.col(KEY_RANGE).isin(touched)).where(F.col("batch_id") != batch_id)
    after = kept.select(*columns, "batch_id").unionByName(returned).checkpoint()
    left = {r[0] for r in after.select(key_range(contract)).distinct().collect()}
    write_key_ranges(after, state, entity, emptied=[r for r in touched if r not in left])
    return held


def withdraw_batch(spark: SparkSession, base: str, batch_id: str | None = None, state: str | None = None) -> DataFrame:
    """Load all orders, withdraw one batch, by default the last of 2024-02-21, and list the orders that changed."""
    state = state or work_dir(spark, "withdrawal")
    batch_id = batch_id or default_orders_batch(spark, base, "2024-02-21", latest=True)
    if stored_gold(spark, state, "orders").isEmpty():
        build_state(spark, base, state, "orders")
    before = withdraw(spark, base, state, "orders", batch_id).select("order_id", F.col("order_status").alias("withdrawn_status"))
    after = current_gold(spark, state, "orders").withColumn("removed", F.lit(False))
    return before.join(after, "order_id", "left").select(
        "order_id", "withdrawn_status", "order_date", "order_customer_id", "order_status", "batch_id", F.coalesce("removed", F.lit(True)).alias("removed")
    )
