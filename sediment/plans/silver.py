"""Bronze to silver: admitted batches only, typed, masked, null-checked and
deduplicated per key and ingest date, with every loser kept as a reject.

``refine_entity`` is the operator; the ``silver_refine_*`` functions run it
over a pipeline folder and return one row per landed row of an admitted batch
(winners with ``reject_reason`` NULL, rejects with their reason).
``write_silver`` stores the result: winners partitioned by ingest date,
replacing only the dates processed, and rejects per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.contracts import CATEGORIES, CONTRACTS, DEPARTMENTS, EntityContract
from sediment.operators.arrival import admitted_batches
from sediment.operators.conform import mask_pii, type_by_contract
from sediment.operators.refine import classify, rank_columns, winners
from sediment.sources.tables import manifests, object_listing, read_raw

ARRIVAL = "batch_ingest_ts"


def typed_rows(raw: DataFrame, admitted: DataFrame, contract: EntityContract) -> tuple[DataFrame, list[str]]:
    """The landed rows of admitted batches, typed and masked, and the extra columns they carry."""
    arrivals = admitted.select("batch_id", F.col("arrived_at").alias(ARRIVAL))
    landed = raw.join(arrivals, "batch_id")  # the admission filter and the arrival stamp
    typed = mask_pii(type_by_contract(landed, contract), contract)
    return typed, [c for c in contract.known_extras if c in typed.columns]


def refine_entity(raw: DataFrame, admitted: DataFrame, contract: EntityContract) -> DataFrame:
    """Classify the landed rows of admitted batches.

    ``admitted`` has one row per admitted batch with its ``arrived_at``. The
    result keeps the contract columns, known extra columns, ``ingest_date``,
    ``batch_id`` and adds ``reject_reason``. Masking runs before validation so
    rejects are masked too.
    """
    typed, extras = typed_rows(raw, admitted, contract)
    group = [*contract.keys, "ingest_date"]
    classified = classify(typed, contract, group, rank_columns(contract, ARRIVAL, extras))
    return classified.select(*contract.column_names, *extras, "ingest_date", "batch_id", "reject_reason")


def silver_winners(raw: DataFrame, admitted: DataFrame, contract: EntityContract) -> DataFrame:
    """The winners of ``refine_entity`` without its rejects, for jobs that use no others."""
    typed, extras = typed_rows(raw, admitted, contract)
    found = winners(typed, contract, [*contract.keys, "ingest_date"], rank_columns(contract, ARRIVAL, extras), ["batch_id"])
    return found.select(*contract.column_names, *extras, "ingest_date", "batch_id")


def admitted_table(spark: SparkSession, base: str) -> DataFrame:
    """Admitted batches (one row per batch), written once to the checkpoint folder.

    Jobs that refine several entities share it instead of re-deriving the
    verdicts for each, and the planner sees its real size.
    """
    return admitted_batches(manifests(spark, base), object_listing(spark, base)).checkpoint(eager=True)


def refine_from_folder(spark: SparkSession, base: str, entity: str, admitted: DataFrame | None = None) -> DataFrame:
    contract = CONTRACTS[entity]
    if admitted is None:
        admitted = admitted_batches(manifests(spark, base), object_listing(spark, base))
    return refine_entity(read_raw(spark, base, entity, with_uid=True), admitted, contract)


def winners_from_folder(spark: SparkSession, base: str, entity: str, admitted: DataFrame | None = None) -> DataFrame:
    if admitted is None:
        admitted = admitted_batches(manifests(spark, base), object_listing(spark, base))
    return silver_winners(read_raw(spark, base, entity, with_uid=True), admitted, CONTRACTS[entity])


def silver_refine_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders: order_date as a UTC timestamp, status exactly as landed."""
    return refine_from_folder(spark, base, "orders")


def silver_refine_order_items(spark: SparkSession, base: str) -> DataFrame:
    """Order lines: integer quantity, decimal subtotal and price."""
    return refine_from_folder(spark, base, "order_items")


def silver_refine_customers(spark: SparkSession, base: str) -> DataFrame:
    """Customer snapshots: email and password hashed, the source's new segment column kept."""
    df = refine_from_folder(spark, base, "customers")
    if "customer_segment" not in df.columns:
        df = df.withColumn("customer_segment", F.lit(None).cast("string"))
    cols = [*CONTRACTS["customers"].column_names, "customer_segment", "ingest_date", "batch_id", "reject_reason"]
    return df.select(*cols)


def silver_refine_products(spark: SparkSession, base: str) -> DataFrame:
    """Product snapshots: decimal price (0.0 stays a price, 'n/a' becomes NULL)."""
    return refine_from_folder(spark, base, "products")


DIMENSION_COLUMNS = ("entity", "id", "parent_id", "name", "ingest_date", "batch_id", "reject_reason")


def as_dimension(df: DataFrame, contract: EntityContract) -> DataFrame:
    """Departments and categories in one shape: (entity, id, parent_id, name)."""
    if contract.name == "departments":
        parent = F.lit(None).cast("bigint")
        cols = ("department_id", "department_name")
    else:
        parent = F.col("category_department_id")
        cols = ("category_id", "category_name")
    return df.select(
        F.lit(contract.name).alias("entity"),
        F.col(cols[0]).alias("id"),
        parent.alias("parent_id"),
        F.col(cols[1]).alias("name"),
        *DIMENSION_COLUMNS[4:],
    )


def silver_refine_dimensions(spark: SparkSession, base: str, admitted: DataFrame | None = None) -> DataFrame:
    """Department and category snapshots, refined with the same rules, in one table."""
    parts = [as_dimension(refine_from_folder(spark, base, c.name, admitted), c) for c in (DEPARTMENTS, CATEGORIES)]
    return parts[0].unionByName(parts[1])


__all__ = [
    "refine_entity",
    "silver_refine_orders",
    "silver_refine_order_items",
    "silver_refine_customers",
    "silver_refine_products",
    "silver_refine_dimensions",
]
