"""The arrival gate as a file stream over manifests.

New manifest files are picked up as they land; each micro-batch runs the
same gate as the batch job. The stream's checkpoint records which manifest
files were consumed, and every write is keyed by batch, so a micro-batch
retried after a failure, a manifest delivered twice, or a restart from the
checkpoint writes nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sediment.plans.arrival import RESULT_SCHEMA, results_path, settle
from sediment.session import work_dir
from sediment.sources import store
from sediment.sources.tables import table_path


def manifest_source(spark: SparkSession, base: str, manifest_glob: str = "batch_manifests.parquet"):
    """A file stream over the manifest table, stored either as one file in
    ``base`` or as a folder of part files (new manifests arrive as new parts)."""
    path = table_path(base, "batch_manifests")
    schema = spark.read.parquet(path).schema
    # Paths only: the listing tells a single file from a folder without reading content.
    listed = [r["path"] for r in spark.read.format("binaryFile").load(path).select("path").limit(2).collect()]
    single_file = len(listed) == 1 and listed[0].rstrip("/").endswith("/" + manifest_glob)
    if single_file:
        return spark.readStream.schema(schema).option("pathGlobFilter", manifest_glob).parquet(base)
    return spark.readStream.schema(schema).parquet(path)


def start_arrival_stream(spark: SparkSession, base: str, state: str, manifest_glob: str = "batch_manifests.parquet",
                         available_now: bool = True):
    """Start the stream over the manifests of ``base``."""
    source = manifest_source(spark, base, manifest_glob)

    def each(batch: DataFrame, batch_no: int) -> None:
        marked_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        settle(spark, base, batch, state, marked_at)

    writer = source.writeStream.foreachBatch(each).option("checkpointLocation", f"{state.rstrip('/')}/stream_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def arrival_stream(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Consume every manifest available now, then return the gate's results per batch."""
    state = state or work_dir(spark, "arrival-stream")
    query = start_arrival_stream(spark, base, state)
    query.awaitTermination()
    return store.read_or_empty(spark, results_path(state), RESULT_SCHEMA).select(
        "batch_id", "entity", "ok", "reason", "skipped"
    )
