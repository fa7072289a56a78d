"""Column types of landed feeds that have no contract yet."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.contracts import CONTRACTS
from sediment.plans.bronze import land_all
from sediment.session import work_dir
from sediment.sources.bronze import CSV_READ_OPTIONS, entity_folder

WHOLE = r"-?(0|[1-9][0-9]*)"
# The narrowest type comes first.
TYPES = ("bigint", "double", "timestamp")


def fits(value: Column) -> dict[str, Column]:
    """Whether a text is a value of each type exactly as written: digits with a leading zero stay text."""
    whole = value.rlike(rf"\A{WHOLE}\z") & value.try_cast("bigint").isNotNull()
    moment = F.replace(F.substring(value, 1, 19), F.lit("T"), F.lit(" "))
    return {
        "bigint": whole,
        "double": whole | value.rlike(rf"\A{WHOLE}\.[0-9]+\z"),
        "timestamp": value.rlike(r"\A\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?\z") & moment.try_cast("timestamp").isNotNull(),
    }


def read_fields(spark: SparkSession, folder: str, width: int, odd_records: bool = False) -> DataFrame:
    """Landed records as text columns c1, c2, ...; ``record`` holds those with another number of fields."""
    schema = ", ".join([*(f"c{i + 1} string" for i in range(width)), *(["record string"] if odd_records else [])])
    options = CSV_READ_OPTIONS | ({"columnNameOfCorruptRecord": "record"} if odd_records else {})
    return spark.read.schema(schema).options(**options).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").csv(folder)


def field_count(spark: SparkSession, folder: str) -> int:
    """The most fields that any record has."""
    records = read_fields(spark, folder, 1, odd_records=True)
    plain = F.regexp_replace("record", '"[^"]*"', "")
    commas = F.length(plain) - F.length(F.replace(plain, F.lit(","), F.lit("")))
    # The reader needs a parsed field beside the whole record.
    return records.agg(F.max(F.coalesce(commas, F.lit(0)) + 1), F.count("c1")).first()[0] or 0


def infer_columns(spark: SparkSession, folder: str) -> DataFrame:
    """One row per field position of a landed feed: its type, and how many values are blank or fit each type.

    A single aggregation over all records; an empty feed has no columns.
    """
    width = field_count(spark, folder)
    if not width:
        return spark.createDataFrame([], "position int, column_type string, filled_rows bigint, blank_rows bigint, bigint_rows bigint, double_rows bigint, timestamp_rows bigint")
    counts = []
    for i in range(1, width + 1):
        value = F.when(F.col(f"c{i}") != "", F.col(f"c{i}"))
        counts.append(F.struct(
            F.lit(i).alias("position"), F.count(value).alias("filled_rows"), F.count_if(value.isNull()).alias("blank_rows"),
            *[F.count_if(F.coalesce(fit, F.lit(False))).alias(f"{name}_rows") for name, fit in fits(value).items()],
        ))
    found = read_fields(spark, folder, width).agg(F.array(*counts).alias("columns")).select(F.explode("columns").alias("c")).select("c.*")
    kind = F.lit("string")
    for name in reversed(TYPES):
        kind = F.when((F.col("filled_rows") > 0) & (F.col(f"{name}_rows") == F.col("filled_rows")), name).otherwise(kind)
    return found.select("position", kind.alias("column_type"), "filled_rows", "blank_rows", *[f"{name}_rows" for name in TYPES])


def register_feed(spark: SparkSession, table: str, folder: str, columns: list) -> None:
    """A catalog table over a landed feed with columns c1, c2, ... of the inferred types."""
    typed = ", ".join(f"c{c.position} {c.column_type}" for c in sorted(columns, key=lambda c: c.position))
    options = ", ".join(f"'{k}' '{v}'" for k, v in CSV_READ_OPTIONS.items() if k != "lineSep")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({typed}, ingest_date date, batch_id string) USING csv "
        f"OPTIONS ({options}) PARTITIONED BY (ingest_date, batch_id) LOCATION '{folder}'"
    )
    spark.sql(f"MSCK REPAIR TABLE {table} ADD PARTITIONS")


def infer_feed_schema(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Land all entities, then infer and register each feed from its files alone."""
    root = root or work_dir(spark, "feeds")
    land_all(spark, base, root)
    prefix = "feed_" + root.rstrip("/").rsplit("-", 1)[-1].replace("/", "_")
    found = []
    for entity in CONTRACTS:
        inferred = infer_columns(spark, entity_folder(root, entity))
        columns = inferred.collect()  # one row per field position
        if columns:
            register_feed(spark, f"{prefix}_{entity}", entity_folder(root, entity), columns)
            found.append(spark.createDataFrame(columns, inferred.schema).select(F.lit(entity).alias("entity"), "*"))
    return reduce(DataFrame.union, found)
