"""How the published sales of each order day changed with every later load.

A gold row is valid from the ingest date that brought it until one with a row
of a later batch. Sales after every load follow from these spans in one pass,
without building gold once per load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sediment.functions.text import round_half_up
from sediment.operators.arrival import latest_manifests
from sediment.operators.gold import batch_order
from sediment.plans.silver import admitted_table, winners_from_folder
from sediment.sources.tables import manifests

NEVER = "DATE'9999-12-31'"


def gold_spans(winners: DataFrame, order: DataFrame, key: str) -> DataFrame:
    """``winners`` that were in gold for a time, with ``since`` and ``until`` (exclusive).

    ``winners`` holds at most one row per key and ingest date. One of a batch
    that arrived before that of an earlier date never reaches gold.
    """
    in_order = Window.partitionBy(key).orderBy("ingest_date")
    rank = F.struct("_applied_at", "batch_id")
    highest = F.max(rank).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = winners.join(order, "batch_id").withColumn("_reached", highest == rank).where("_reached")
    until = F.coalesce(F.lead("ingest_date").over(in_order), F.expr(NEVER))
    return ranked.withColumns({"since": F.col("ingest_date"), "until": until}).drop("_reached", "_applied_at", "ingest_date", "batch_id")


def changes(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """(order_day, published_on, orders, lines, cents): what each load added to and took from a day's sales.

    ``orders`` has spans of (order_id, order_day), ``lines`` of (order_id, subtotal).
    """
    both = orders.join(lines.withColumnsRenamed({"since": "line_since", "until": "line_until"}), "order_id")
    both = both.withColumns({"since": F.greatest("since", "line_since"), "until": F.least("until", "line_until")}).where("since < until")
    subtotal = F.coalesce(F.col("subtotal").cast("decimal(28,6)"), F.lit(0).cast("decimal(28,6)"))
    moves = F.array(F.struct(F.col("since").alias("published_on"), F.lit(1).alias("n")), F.struct(F.col("until").alias("published_on"), F.lit(-1).alias("n")))
    moved = both.select("order_id", "order_day", subtotal.alias("subtotal"), F.explode(moves).alias("m")).where(f"m.published_on < {NEVER}")
    of_order = moved.groupBy("order_day", "order_id", "m.published_on").agg(
        F.sum("m.n").alias("lines"), F.sum(F.col("subtotal") * F.col("m.n")).alias("revenue")
    )
    # An order counts while it has a line.
    held = F.sum("lines").over(Window.partitionBy("order_day", "order_id").orderBy("published_on"))
    counted = of_order.withColumn("held", held)
    begun = (F.col("held") > 0).cast("int") - (F.col("held") - F.col("lines") > 0).cast("int")
    return counted.withColumn("orders", begun).groupBy("order_day", "published_on").agg(*[F.sum(c).alias(c) for c in ("orders", "lines", "revenue")])


def restated(changed: DataFrame) -> DataFrame:
    """The figures of each order day after every load that changed them."""
    in_order = Window.partitionBy("order_day").orderBy("published_on")
    after = changed.select("order_day", "published_on", *[F.sum(c).over(in_order).alias(c) for c in ("orders", "lines", "revenue")])
    after = after.withColumn("revenue", round_half_up("revenue", 2))
    before = {c: F.coalesce(F.lag(c).over(in_order), F.lit(0)) for c in ("orders", "lines", "revenue")}
    compared = after.withColumns({f"{c}_before": b for c, b in before.items()})
    return compared.where(" OR ".join(f"{c} <> {c}_before" for c in before)).select(
        "order_day", "published_on", F.col("orders").cast("bigint").alias("orders"), F.col("lines").cast("bigint").alias("lines"), "revenue",
        round_half_up(F.col("revenue") - F.col("revenue_before"), 2).alias("revenue_change"),
    )


def sales_restatements(spark: SparkSession, base: str) -> DataFrame:
    """Every change of a published order day, from all admitted batches of orders and order lines."""
    admitted = admitted_table(spark, base)
    order = batch_order(latest_manifests(manifests(spark, base)))
    winners = {e: winners_from_folder(spark, base, e, admitted) for e in ("orders", "order_items")}
    orders = winners["orders"].select("order_id", F.to_date("order_date").alias("order_day"), "ingest_date", "batch_id")
    lines = winners["order_items"].select(
        "order_item_id", F.col("order_item_order_id").alias("order_id"), F.col("order_item_subtotal").alias("subtotal"), "ingest_date", "batch_id"
    )
    return restated(changes(gold_spans(orders, order, "order_id"), gold_spans(lines, order, "order_item_id")))
