"""Weekly product and category movement for inventory planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sediment.plans.gold_tables import gold_tables
from sediment.session import ensure_checkpoint_dir


def weekly_sales(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """(week, product_id, units, revenue) of the lines whose order is known; a week starts on Monday."""
    weeks = orders.select(F.col("order_id").alias("order_item_order_id"), F.date_trunc("week", "order_date").cast("date").alias("week"))
    return lines.join(weeks, "order_item_order_id").groupBy("week", F.col("order_item_product_id").alias("product_id")).agg(
        F.coalesce(F.sum("order_item_quantity"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("order_item_subtotal"), F.lit(0.0)).alias("revenue"),
    )


def movement(weekly: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Each product's week beside the week before, up to the last week with sales.

    Every week of sales counts once for itself and once as the week before the
    next, so a product that stops selling shows once with no units.
    """
    last = weekly.agg(F.max("week")).first()[0]
    now = weekly.withColumn("units_before", F.lit(0).cast("bigint"))
    before = weekly.select(
        F.date_add("week", 7).alias("week"), "product_id", F.lit(0).cast("bigint").alias("units"), F.lit(0.0).alias("revenue"),
        F.col("units").alias("units_before"),
    ).where(F.col("week") <= F.lit(last))
    both = now.unionByName(before).groupBy("week", "product_id").agg(*[F.sum(c).alias(c) for c in ("units", "revenue", "units_before")])
    described = products.select("product_id", F.col("product_category_id").alias("category_id"))
    named = categories.select("category_id", "category_name")
    found = both.join(described, "product_id", "left").join(named, "category_id", "left")
    return found.select(
        "week", "product_id", "category_id", "category_name", "units", "revenue", "units_before",
        (F.col("units") - F.col("units_before")).alias("change"),
        F.sum("units").over(Window.partitionBy("week", "category_id")).alias("category_units"),
    )


def product_movement(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Units and revenue per product and week, against the week before, from stored gold."""
    ensure_checkpoint_dir(spark)
    gold = gold_tables(spark, base, ("orders", "order_items", "products", "categories"), state)
    weekly = weekly_sales(gold["order_items"], gold["orders"]).checkpoint()
    return movement(weekly, gold["products"], gold["categories"])
