"""Gold table layout for the star joins, and table statistics.

Facts and large dimensions are bucketed and sorted on their join keys, so
joins between tables bucketed alike need no exchange; orders are bucketed by
customer and sorted by date for customer scans and date-range skipping; the
two small dimensions stay unbucketed and are broadcast by the planner.
The number of buckets follows the rows of the largest table with that key.
Statistics are refreshed after each write so the optimizer sees real sizes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.plans.gold_tables import gold_tables
from sediment.session import work_dir

# A bucket of the widest table then takes about 128 MB.
ROWS_PER_BUCKET = 4_000_000


@dataclass(frozen=True)
class TableLayout:
    entity: str
    bucket_by: str | None = None  # None: not bucketed (small, broadcast)
    sort_by: str | None = None
    key: str | None = None  # tables bucketed by the same key get as many buckets


GOLD_LAYOUTS = (
    TableLayout("departments"),
    TableLayout("categories"),
    TableLayout("customers", "customer_id", "customer_id", "customer"),
    TableLayout("products", "product_id", "product_id", "product"),
    TableLayout("orders", "order_customer_id", "order_date", "customer"),
    TableLayout("order_items", "order_item_order_id", "order_item_order_id", "order"),
)


def bucket_counts(rows: dict[str, int], rows_per_bucket: int = ROWS_PER_BUCKET) -> dict[str, int]:
    """Buckets per key, a power of two, from the rows per entity."""
    keys = {layout.key for layout in GOLD_LAYOUTS if layout.key}
    largest = {k: max(rows[layout.entity] for layout in GOLD_LAYOUTS if layout.key == k) for k in keys}
    return {k: 1 << max(0, -(-n // rows_per_bucket) - 1).bit_length() for k, n in largest.items()}


def save_laid_out(df: DataFrame, layout: TableLayout, buckets: int, table: str, path: str) -> None:
    """Write one gold table as an external catalog table with its layout.

    Rows are gathered by bucket first, so that each bucket is one file.
    """
    if buckets:
        df = df.repartition(buckets, layout.bucket_by)
    writer = df.write.format("parquet").option("path", path)
    if buckets:
        writer = writer.bucketBy(buckets, layout.bucket_by).sortBy(layout.sort_by)
    writer.saveAsTable(table)
    df.sparkSession.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")


def gold_layout(
    spark: SparkSession, base: str, root: str | None = None, prefix: str | None = None, state: str | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Write every gold table (of ``state``, when given) with its layout and report what was written."""
    root = root or work_dir(spark, "gold-layout")
    prefix = prefix or "gold_" + root.rstrip("/").rsplit("-", 1)[-1]
    tables = gold_tables(spark, base, [layout.entity for layout in GOLD_LAYOUTS], state)
    counts = {entity: df.count() for entity, df in tables.items()}
    buckets_of = bucket_counts(counts, rows_per_bucket)
    rows = []
    for layout in GOLD_LAYOUTS:
        table, buckets = f"{prefix}_{layout.entity}", buckets_of.get(layout.key, 0)
        save_laid_out(tables[layout.entity], layout, buckets, table, f"{root.rstrip('/')}/{layout.entity}")
        files = spark.table(table).agg(F.countDistinct(F.col("_metadata.file_path"))).first()[0]
        rows.append((layout.entity, table, layout.bucket_by, layout.sort_by, buckets, counts[layout.entity], files))
    schema = "entity string, table_name string, bucket_by string, sort_by string, buckets int, rows bigint, files int"
    return spark.createDataFrame(rows, schema)
