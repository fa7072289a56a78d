"""The batch registry as an append-only event log.

A batch's stage only moves forward: its current stage is the highest known
stage reached, dated by the first event that reached it. Repeated or
backward marks and unknown stage texts change nothing; QUARANTINED is
terminal. Current state is always a query over the log, never an update.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sediment.contracts import QUARANTINED, STAGES, stage_index

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("stage_index", T.IntegerType()),
        T.StructField("detail", T.MapType(T.StringType(), T.StringType())),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

def known_stage_index(stage_col: str = "stage"):
    """Index of a known stage by exact text, NULL for any other text."""
    index = F.create_map(*[x for i, s in enumerate(STAGES) for x in (F.lit(s), F.lit(i))])
    return index[F.col(stage_col)]


def batch_stage(events: DataFrame) -> DataFrame:
    """Current stage per (batch_id, entity) with at least one known-stage event.

    One aggregation: the maximum of (stage index, negated time) is the highest
    stage and, among its events, the earliest one.
    """
    indexed = events.withColumn("_idx", known_stage_index())
    reached = (
        indexed.where(F.col("_idx").isNotNull())
        .groupBy("batch_id", "entity")
        .agg(F.max(F.struct(F.col("_idx"), (-F.unix_micros("updated_at")).alias("_neg"))).alias("_top"))
    )
    quarantined = events.groupBy("batch_id", "entity").agg(
        F.max((F.col("stage") == F.lit(QUARANTINED)).cast("int")).alias("_q")
    )
    idx = F.col("_top._idx").cast("int")
    return reached.join(quarantined, ["batch_id", "entity"], "left").select(
        "batch_id",
        "entity",
        F.element_at(F.array(*[F.lit(s) for s in STAGES]), idx + 1).alias("stage"),
        idx.alias("stage_index"),
        F.timestamp_micros(-F.col("_top._neg")).alias("updated_at"),
        (F.coalesce(F.col("_q"), F.lit(0)) == 1).alias("quarantined"),
        (idx == len(STAGES) - 1).alias("done_loaded"),
    )


def open_batches(stages: DataFrame) -> DataFrame:
    """Per entity, the newest batch neither loaded nor quarantined (ties: greatest id)."""
    open_ = stages.where((F.col("stage_index") < len(STAGES) - 1) & ~F.col("quarantined"))
    top = open_.groupBy("entity").agg(
        F.max(F.struct("updated_at", "batch_id", "stage", "stage_index")).alias("_t")
    )
    return top.select("entity", "_t.batch_id", "_t.stage", "_t.stage_index", "_t.updated_at")


def new_marks(spark: SparkSession, marks: list[tuple], at: dt.datetime) -> DataFrame:
    """Events for new marks ``(batch_id, entity, stage, detail)``; an unknown stage is an error."""
    rows = []
    for batch_id, entity, stage, detail in marks:
        idx = None if stage == QUARANTINED else stage_index(stage)
        rows.append((batch_id, entity, stage, idx, {k: str(v) for k, v in (detail or {}).items()}, at))
    return spark.createDataFrame(rows, EVENT_SCHEMA)
