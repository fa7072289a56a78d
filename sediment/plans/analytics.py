"""Analytics over the gold star schema, and gold lineage.

Gold order lines join gold orders; products, categories and departments
describe the lines. No side is broadcast by hint: the adaptive planner
measures each side at run time and broadcasts only those under its size
threshold (the small dimensions), so a growing table is never broadcast by
assumption. The fact join is a shuffle join on the order key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sediment.operators.arrival import latest_manifests
from sediment.operators.extract import window_condition
from sediment.operators.registry import batch_stage
from sediment.plans.gold import gold_merge_orders
from sediment.plans.gold_tables import gold_tables
from sediment.sources.tables import manifests, registry_events


def gold_daily_sales(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Orders, lines, units and revenue per order day and department."""
    gold = gold_tables(spark, base, ("orders", "order_items", "products", "categories", "departments"), state)
    orders = gold["orders"].select("order_id", F.to_date("order_date").alias("order_day"))
    lines, products = gold["order_items"], gold["products"].select("product_id", "product_category_id")
    categories = gold["categories"].select("category_id", "category_department_id")
    departments = gold["departments"].select("department_id", "department_name")
    # Products, categories and departments form one small dimension row per product.
    product_dept = (
        products.join(categories, products.product_category_id == categories.category_id, "left")
        .join(departments, F.col("category_department_id") == F.col("department_id"), "left")
        .select("product_id", "department_id", "department_name")
    )
    sold = lines.join(orders, lines.order_item_order_id == orders.order_id).join(
        product_dept, lines.order_item_product_id == product_dept.product_id, "left"
    )
    return sold.groupBy("order_day", "department_id", "department_name").agg(
        F.countDistinct("order_id").cast("bigint").alias("orders"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("order_item_quantity").cast("bigint").alias("units"),
        F.sum("order_item_subtotal").cast("double").alias("revenue"),
    )


def order_status_counts(spark: SparkSession, base: str, watermark: str | None = "2024-02-10 00:00:00",
                        ceiling: str | None = "2024-02-20 00:00:00") -> DataFrame:
    """Gold orders per status (text exactly as stored) inside an order_date window."""
    gold = gold_merge_orders(spark, base)
    return (
        gold.where(window_condition(F.col("order_date"), watermark, ceiling))
        .groupBy("order_status")
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    )


def customer_repeat_purchase(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Per gold customer: orders, first and last order, active days, repeat buyer."""
    gold = gold_tables(spark, base, ("customers", "orders"), state)
    orders = gold["orders"].where(F.col("order_customer_id").isNotNull())
    per_customer = orders.groupBy(F.col("order_customer_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_date").alias("first_order_at"),
        F.max("order_date").alias("last_order_at"),
        F.countDistinct(F.to_date("order_date")).alias("active_days"),
    )
    customers = gold["customers"].select("customer_id")
    joined = customers.join(per_customer, "customer_id", "left")
    n = F.coalesce("orders", F.lit(0)).cast("bigint")
    return joined.select(
        "customer_id", n.alias("orders"), "first_order_at", "last_order_at",
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"), (n >= 2).alias("repeat"),
    )


def customer_acquisition_cohorts(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Customers by week of first order, and how many order again in each later week.

    Orders are first counted per customer and week, so that a shared account
    with very many orders is no larger than any other.
    """
    orders = gold_tables(spark, base, ("orders",), state)["orders"].where(F.col("order_customer_id").isNotNull())
    weekly = orders.groupBy("order_customer_id", F.date_trunc("week", "order_date").cast("date").alias("week")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    weekly = weekly.withColumn("cohort_week", F.min("week").over(Window.partitionBy("order_customer_id")))
    cells = weekly.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders")
    )
    # All customers of a cohort order in its first week.
    size = F.max(F.when(F.col("week_offset") == 0, F.col("customers"))).over(Window.partitionBy("cohort_week"))
    return cells.select("cohort_week", "week_offset", size.alias("cohort_size"), "customers", "orders")


def gold_lineage(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Per (entity, batch) stamping gold rows: how many survive, where and when it landed, its stage."""
    tables = gold_tables(spark, base, ("orders", "order_items", "customers", "products"), state)
    counts = None
    for entity, df in tables.items():
        part = df.groupBy("batch_id").agg(F.count(F.lit(1)).cast("bigint").alias("gold_rows")).withColumn(
            "entity", F.lit(entity)
        )
        counts = part if counts is None else counts.unionByName(part)
    m = latest_manifests(manifests(spark, base)).select(
        "batch_id", "ingest_date", "prefix", "arrived_at", F.col("row_count").alias("manifest_rows")
    )
    stages = batch_stage(registry_events(spark, base)).select("batch_id", "entity", "stage")
    return counts.join(m, "batch_id", "left").join(stages, ["batch_id", "entity"], "left").select(
        "entity", "batch_id", "gold_rows", "ingest_date", "prefix", "arrived_at", "manifest_rows", "stage"
    )
