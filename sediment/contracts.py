"""Entity contracts: the declared shape of every table the pipeline moves.

A contract names an entity's columns in landing order, their kinds, which of
them are mandatory, the business key, the load type and the foreign keys.
Every operator derives its behaviour (casts, null checks, ranking, manifests,
quality checks) from these declarations, so adding an entity means adding a
contract, not code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Column kinds: how a landed text value is typed in silver, and the type name
# written into batch manifests.
SPARK_TYPES = {
    "id": T.LongType(),
    "int": T.IntegerType(),
    "float": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "string": T.StringType(),
}
MANIFEST_TYPE_NAMES = {
    "id": "int",
    "int": "int",
    "float": "float",
    "timestamp": "timestamp",
    "string": "string",
}

# Batch metadata columns carried by every landed and refined row.
INGEST_DATE = "ingest_date"
BATCH_ID = "batch_id"
METADATA_COLUMNS = (INGEST_DATE, BATCH_ID)


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    kind: str
    mandatory: bool = False
    pii: bool = False

    @property
    def spark_type(self) -> T.DataType:
        return SPARK_TYPES[self.kind]

    @property
    def manifest_type(self) -> str:
        return MANIFEST_TYPE_NAMES[self.kind]


@dataclass(frozen=True)
class ForeignKey:
    name: str
    child: str
    child_column: str
    parent: str
    parent_column: str
    severity: str  # 'block' stops a load, 'warn' only reports


@dataclass(frozen=True)
class EntityContract:
    name: str
    columns: tuple[ColumnSpec, ...]
    keys: tuple[str, ...]
    load_type: str  # 'full_snapshot' or 'incremental'
    incremental_column: str | None = None
    # Columns a source added after the contract was written; kept in silver
    # and ranked after the contract columns.
    known_extras: tuple[str, ...] = ()
    event_date_column: str | None = None
    # How deliveries of the entity are written; landed files are always comma and UTF-8.
    delimiter: str = ","
    encoding: str = "UTF-8"

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def mandatory(self) -> list[str]:
        return [c.name for c in self.columns if c.mandatory]

    @property
    def pii(self) -> list[str]:
        return [c.name for c in self.columns if c.pii]

    @property
    def non_key_columns(self) -> list[str]:
        return [c for c in self.column_names if c not in self.keys]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])

    def text_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, T.StringType(), True) for c in self.columns])


def _c(name, kind, mandatory=False, pii=False):
    return ColumnSpec(name, kind, mandatory, pii)


DEPARTMENTS = EntityContract(
    "departments",
    (_c("department_id", "id", True), _c("department_name", "string", True)),
    keys=("department_id",),
    load_type="full_snapshot",
)
CATEGORIES = EntityContract(
    "categories",
    (
        _c("category_id", "id", True),
        _c("category_department_id", "id", True),
        _c("category_name", "string", True),
    ),
    keys=("category_id",),
    load_type="full_snapshot",
)
CUSTOMERS = EntityContract(
    "customers",
    (
        _c("customer_id", "id", True),
        _c("customer_fname", "string", True),
        _c("customer_lname", "string", True),
        _c("customer_email", "string", True, pii=True),
        _c("customer_password", "string", False, pii=True),
        _c("customer_street", "string"),
        _c("customer_city", "string"),
        _c("customer_state", "string"),
        _c("customer_zipcode", "string"),
    ),
    keys=("customer_id",),
    load_type="full_snapshot",
    known_extras=("customer_segment",),
)
PRODUCTS = EntityContract(
    "products",
    (
        _c("product_id", "id", True),
        _c("product_category_id", "id", True),
        _c("product_name", "string", True),
        _c("product_description", "string"),
        _c("product_price", "float"),
        _c("product_image", "string"),
    ),
    keys=("product_id",),
    load_type="full_snapshot",
)
ORDERS = EntityContract(
    "orders",
    (
        _c("order_id", "id", True),
        _c("order_date", "timestamp", True),
        _c("order_customer_id", "id", True),
        _c("order_status", "string", True),
    ),
    keys=("order_id",),
    load_type="incremental",
    incremental_column="order_date",
    event_date_column="order_date",
)
ORDER_ITEMS = EntityContract(
    "order_items",
    (
        _c("order_item_id", "id", True),
        _c("order_item_order_id", "id", True),
        _c("order_item_product_id", "id", True),
        _c("order_item_quantity", "int", True),
        _c("order_item_subtotal", "float", True),
        _c("order_item_product_price", "float"),
    ),
    keys=("order_item_id",),
    load_type="incremental",
)

CONTRACTS: dict[str, EntityContract] = {
    c.name: c for c in (DEPARTMENTS, CATEGORIES, CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
}

# Foreign keys between entities. Only an order pointing at no customer blocks a
# load; the other links are reported.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("orders_customers", "orders", "order_customer_id", "customers", "customer_id", "block"),
    ForeignKey("order_items_orders", "order_items", "order_item_order_id", "orders", "order_id", "warn"),
    ForeignKey("order_items_products", "order_items", "order_item_product_id", "products", "product_id", "warn"),
    ForeignKey("products_categories", "products", "product_category_id", "categories", "category_id", "warn"),
    ForeignKey("categories_departments", "categories", "category_department_id", "departments", "department_id", "warn"),
)


def raw_table_name(entity: str) -> str:
    return f"raw_{entity}"


# Batch lifecycle stages in the order they are reached, and the stages after
# which an arriving batch counts as already processed.
STAGES = ("LANDED", "VALIDATED", "CRAWLED", "TRANSFORMED", "DQ_PASSED", "LOADED")
QUARANTINED = "QUARANTINED"
PROCESSED_STAGES = ("VALIDATED", "CRAWLED", "TRANSFORMED", "DQ_PASSED", "LOADED", QUARANTINED)


def stage_index(stage: str) -> int:
    if stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; known stages are {', '.join(STAGES)}")
    return STAGES.index(stage)


@dataclass(frozen=True)
class StorageSettings:
    """Sizing of written files and the retention rules of each layer."""

    target_file_bytes: int = 128 * 1024 * 1024
    bronze_part_bytes: int = 128 * 1024 * 1024
    bronze_min_rows: int = 50_000
    bronze_max_rows: int = 500_000
    bronze_sample_rows: int = 1_000
    raw_cold_days: int = 30
    raw_expire_days: int = 180
    silver_keep_months: int = 13


@dataclass(frozen=True)
class ServiceLevels:
    """Ready-by times (UTC, on the ingest day) and run budgets in minutes."""

    bronze_ready: str = "02:40"
    silver_ready: str = "03:15"
    gold_ready: str = "04:00"
    event_to_gold_hours: float = 26.0
    run_budget_minutes: int = 150
    default_stage_minutes: int = 30
    success_target: float = 0.99
    # Stage budgets in minutes, matched in this order as a substring of the task id.
    stage_budgets: tuple[tuple[str, int], ...] = field(
        default_factory=lambda: (
            ("land_bronze", 30),
            ("lambda_arrival_validation", 10),
            ("glue_crawler_ready", 45),
            ("glue_silver_job", 90),
            ("athena_dq_gate", 15),
            ("redshift_load", 30),
        )
    )
    gold_load_task: str = "redshift_load"
    # Hours from a failed task to gold loaded again, and for a one-day backfill.
    recovery_hours: int = 4
    backfill_hours: int = 2


# Personal-data columns when a configuration does not name them.
DEFAULT_PII = ("customer_email", "customer_password")


def contracts_from_config(config: dict, pii: tuple[str, ...] = DEFAULT_PII) -> dict[str, EntityContract]:
    """Entity contracts from a parsed configuration mapping.

    The mapping holds ``entities: {name: {load_type, columns: [{name, type,
    primary_key, nullable}], incremental: {watermark_column}, delimiter,
    encoding}}`` with column
    types ``int``, ``float``, ``timestamp`` or ``string``. An ``int`` key or
    ``*_id`` column is an identifier (BIGINT); other ``int`` columns stay INT.
    """
    out = {}
    for name, spec in config["entities"].items():
        cols = []
        for c in spec["columns"]:
            kind = c["type"]
            if kind == "int" and (c.get("primary_key") or c["name"].endswith("_id")):
                kind = "id"
            if kind not in SPARK_TYPES:
                raise ValueError(f"entity {name}: column {c['name']} has unsupported type {c['type']!r}")
            cols.append(ColumnSpec(c["name"], kind, not c.get("nullable", True), c["name"] in pii))
        keys = tuple(c["name"] for c in spec["columns"] if c.get("primary_key"))
        incremental = (spec.get("incremental") or {}).get("watermark_column")
        timestamp_cols = {c.name for c in cols if c.kind == "timestamp"}
        out[name] = EntityContract(
            name,
            tuple(cols),
            keys=keys,
            load_type=spec.get("load_type", "full_snapshot"),
            incremental_column=incremental if incremental in timestamp_cols else None,
            event_date_column=incremental if incremental in timestamp_cols else None,
            delimiter=spec.get("delimiter", ","),
            encoding=spec.get("encoding", "UTF-8"),
        )
    return out
