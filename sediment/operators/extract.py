"""Extraction windows: which source rows belong to an incremental batch.

An incremental entity is extracted for ``(watermark, ceiling]`` of its
incremental column, compared in time (not as text). The watermark only
advances past batches that passed their arrival checks, and a lookback
re-reads a few days before it to catch late rows. Child entities are
scoped to their parent's window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sediment.functions.text import timestamp_from_text


def _bound(value: str | dt.datetime | None):
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp")
    parsed = timestamp_from_text(F.lit(value))
    return parsed


def window_condition(ts, watermark=None, ceiling=None, lookback_days: int = 0):
    """``watermark - lookback < ts <= ceiling``; each bound optional."""
    cond = F.lit(True)
    lo, hi = _bound(watermark), _bound(ceiling)
    if lo is not None:
        if lookback_days:
            lo = lo - F.make_interval(days=F.lit(lookback_days))
        cond = cond & (ts > lo)
    if hi is not None:
        cond = cond & (ts <= hi)
    return cond


def watermark_filter(df: DataFrame, column: str | None, watermark=None, ceiling=None, lookback_days: int = 0) -> DataFrame:
    """Rows of ``df`` inside the window of ``column`` (landed text or timestamp).

    Without a column (snapshot entities) or without bounds every row passes.
    With a bound, rows whose value does not parse are left out.
    """
    if column is None or (watermark is None and ceiling is None):
        return df
    c = F.col(column)
    ts = c if dict(df.dtypes)[column] == "timestamp" else timestamp_from_text(c)
    return df.where(window_condition(ts, watermark, ceiling, lookback_days))


def child_scope(children: DataFrame, child_col: str, parents: DataFrame, parent_col: str) -> DataFrame:
    """Children whose parent key is among the windowed parents, each child row once.

    A semi-join: a child is kept once however many parent rows match, and
    NULL keys never match.
    """
    keys = parents.select(F.col(parent_col).alias("_pk")).where(F.col("_pk").isNotNull())
    return children.join(keys, children[child_col] == keys["_pk"], "left_semi")


def scan_partitions(df: DataFrame, dates: list, column: str = "ingest_date") -> DataFrame:
    """Only the listed date partitions; an empty list selects nothing.

    The IN-list is a literal predicate, so it reaches the scan as a partition
    or Parquet filter.
    """
    if not dates:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin([F.lit(d).cast("date") for d in dates]))


def advance_watermarks(verified_manifests: DataFrame) -> DataFrame:
    """Per incremental entity, the highest ceiling among verified batches.

    The ceiling is compared as a UTC timestamp and returned as its manifest text.
    """
    m = verified_manifests.where((F.col("load_type") == "incremental") & F.col("ceiling_used").isNotNull())
    parsed = F.coalesce(timestamp_from_text("ceiling_used"), F.col("ceiling_used").try_cast("timestamp"))
    return m.groupBy("entity").agg(
        F.max(F.struct(parsed.alias("_t"), F.col("ceiling_used").alias("_c"))).alias("_w"),
        F.countDistinct("batch_id").alias("verified_batches"),
    ).select("entity", F.col("_w._c").alias("watermark"), F.col("verified_batches").cast("bigint"))
