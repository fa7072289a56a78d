"""Catching an incremental entity up from its source, one window per day.

Every day's window becomes a batch of its own, with its bounds in the
manifest. All windows are extracted and landed in one job; the watermark then
moves over the verified batches up to the first one that failed, from which the
next catch-up starts again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.contracts import CONTRACTS, EntityContract
from sediment.functions.text import timestamp_from_text
from sediment.operators.arrival import arrival_verdicts
from sediment.session import work_dir
from sediment.sources import bronze
from sediment.sources.tables import read_raw

LOG = logging.getLogger(__name__)


def daily_windows(spark: SparkSession, entity: str, first: str, last: str) -> DataFrame:
    """(run_date, batch_id, watermark, ceiling): a run per day up to its midnight, the first from the beginning."""
    days = spark.sql("SELECT explode(sequence(CAST(:first AS DATE), CAST(:last AS DATE))) AS run_date", {"first": first, "last": last})
    return days.select(
        "run_date",
        F.concat(F.lit(f"{entity}-"), F.date_format("run_date", "yyyyMMdd")).alias("batch_id"),
        F.when(F.col("run_date") > F.lit(first).cast("date"), F.date_sub("run_date", 1)).cast("timestamp").alias("watermark"),
        F.col("run_date").cast("timestamp").alias("ceiling"),
    )


def with_runs(source: DataFrame, column: str, first: str, last: str, lookback_days: int) -> DataFrame:
    """``source`` with the first and last run that read each row, and the last that could have.

    A row is in reach from the midnight at or after its time, for
    ``lookback_days`` more runs; the first run reaches back without end. Rows
    that arrive later than that have ``from_run`` behind ``to_run``. Rows whose
    time does not parse are left out.
    """
    begin, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    midnight = F.to_date(timestamp_from_text(F.col(column)) + F.expr("INTERVAL '0 23:59:59.999999' DAY TO SECOND"))
    rows = source.withColumn("_midnight", midnight).where("_midnight IS NOT NULL")
    reach = F.greatest(F.date_add("_midnight", lookback_days), F.when(F.col("_midnight") <= begin, begin))
    return rows.select(
        *source.columns, reach.alias("in_reach"),
        F.greatest("_midnight", "ingest_date", begin).alias("from_run"), F.least(reach, end).alias("to_run"),
    )


def land_windows(extract: DataFrame, windows: DataFrame, contract: EntityContract, root: str) -> DataFrame:
    """Land each window's rows as a batch and return the manifests of all windows, empty ones included."""
    spark = extract.sparkSession
    landed = windows.select("batch_id", F.col("run_date").alias("ingest_date"))
    bronze.land(extract, contract, root, batches=landed)
    built = bronze.build_manifests(spark, root, contract, landed)
    bounds = windows.select(
        "batch_id", F.col("run_date").alias("ingest_date"),
        F.col("watermark").cast("string").alias("watermark_used"), F.col("ceiling").cast("string").alias("ceiling_used"),
    )
    manifests = bounds.join(built.drop("ingest_date"), "batch_id")
    path = bronze.manifests_folder(root)
    manifests.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("entity", "ingest_date", "batch_id").parquet(path)
    return spark.read.schema(manifests.schema).parquet(path)


def catch_up(source: DataFrame, contract: EntityContract, root: str, first: str, last: str, lookback_days: int = 1) -> DataFrame:
    """One row per verified run: its window, the rows extracted, those no earlier
    run had, and those that arrived that day too late for any run.

    ``source`` holds the entity's columns and ``ingest_date``, the day a row
    became visible. A window without rows is admitted like any other.
    """
    spark = source.sparkSession
    windows = daily_windows(spark, contract.name, first, last)
    rows = with_runs(source, contract.incremental_column, first, last, lookback_days)
    read = rows.where("from_run <= to_run").withColumn("run_date", F.explode(F.sequence("from_run", "to_run")))
    extract = read.drop("batch_id", "ingest_date").withColumn("ingest_date", F.col("run_date")).join(
        F.broadcast(windows.select("run_date", "batch_id")), "run_date")  # one row per day
    manifests = land_windows(extract, windows, contract, root)

    verdicts = arrival_verdicts(manifests, bronze.stored_parts(spark, root, contract), allow_empty=True)
    failed = verdicts.where("NOT ok").join(windows, "batch_id").agg(F.min("run_date")).first()[0]
    if failed:
        LOG.error("the watermark of %s stays before the run of %s, whose batch failed its checks", contract.name, failed)
        windows = windows.where(F.col("run_date") < F.lit(failed))

    new = rows.where("from_run <= to_run").groupBy(F.col("from_run").alias("run_date")).agg(F.count(F.lit(1)).alias("new_rows"))
    missed = rows.where("ingest_date > in_reach").groupBy(F.col("ingest_date").alias("run_date")).agg(F.count(F.lit(1)).alias("missed_rows"))
    counted = windows.join(manifests.select("batch_id", F.col("row_count").alias("extracted_rows")), "batch_id")
    counted = counted.join(new, "run_date", "left").join(missed, "run_date", "left").na.fill(0, ["new_rows", "missed_rows"])
    return counted.select("run_date", "watermark", "ceiling", "extracted_rows", "new_rows", "missed_rows")


def incremental_catchup(spark: SparkSession, base: str, first: str = "2024-02-02", last: str = "2024-03-03",
                        root: str | None = None) -> DataFrame:
    """Catch orders up day by day, taking each landed row as visible in the source from its ingest date."""
    source = read_raw(spark, base, "orders", with_uid=True)
    return catch_up(source, CONTRACTS["orders"], root or work_dir(spark, "catchup"), first, last)
