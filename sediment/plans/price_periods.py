"""Price history of products: each period at one price, and what it sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sediment.plans.gold_tables import gold_tables
from sediment.plans.silver import silver_refine_products


def price_periods(snapshots: DataFrame) -> DataFrame:
    """(product_id, valid_from, valid_to, price, first) of ``snapshots`` (product_id, ingest_date, product_price).

    A period spans neighbouring snapshots of a product with equal prices, NULL
    equalling NULL. Dates without the product neither end nor split one.
    """
    in_order = Window.partitionBy("product_id").orderBy("ingest_date")
    before = F.lag(F.struct("product_price")).over(in_order)
    starts = snapshots.withColumn("before", before).where(F.col("before").isNull() | ~F.col("before.product_price").eqNullSafe(F.col("product_price")))
    return starts.select(
        "product_id", F.col("ingest_date").alias("valid_from"), F.lead("ingest_date").over(in_order).alias("valid_to"),
        F.col("product_price").alias("price"), F.col("before").isNull().alias("first"),
    )


def sold_in(periods: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """``periods`` with the units and revenue of the order days they cover; a first period takes all earlier days too.

    Lines are summed per product and day first, so that a best seller meets
    its periods with a row per day.
    """
    days = orders.select(F.col("order_id").alias("order_item_order_id"), F.to_date("order_date").alias("day"))
    daily = lines.join(days, "order_item_order_id").groupBy(F.col("order_item_product_id").alias("product_id"), "day").agg(
        F.sum("order_item_quantity").alias("units"), F.sum("order_item_subtotal").alias("revenue")
    )
    within = (F.col("first") | (F.col("day") >= F.col("valid_from"))) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    met = periods.join(daily, "product_id").where(within).groupBy("product_id", "valid_from").agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )
    return periods.join(met, ["product_id", "valid_from"], "left").select(
        "product_id", "valid_from", "valid_to", "price",
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


def product_price_periods(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Every period in which a product kept one price, with its sales from stored gold."""
    gold = gold_tables(spark, base, ("orders", "order_items"), state)
    snapshots = silver_refine_products(spark, base).where("reject_reason IS NULL").select("product_id", "ingest_date", "product_price")
    return sold_in(price_periods(snapshots), gold["order_items"], gold["orders"])
