"""What survives a stop, a retry or an unreadable table."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from sediment.plans import sinks
from sediment.sources import store


def test_a_clean_retry_leaves_no_rejects(spark, tmp_path):
    path = str(tmp_path / "rejects")
    rows = spark.createDataFrame([(1, "b1", "null_mandatory"), (2, "b1", None), (3, "b2", "duplicate_pk")],
                                 "order_id bigint, batch_id string, reject_reason string")
    sinks.write_rejects(rows, path, "orders")
    sinks.write_rejects(rows.where("batch_id = 'b1'").withColumn("reject_reason", F.lit(None).cast("string")), path, "orders")
    assert [r.order_id for r in spark.read.parquet(path).collect()] == [3]


def test_only_a_missing_table_counts_as_empty(spark, tmp_path):
    assert store.read_or_empty(spark, str(tmp_path / "none"), "a int").isEmpty()
    with pytest.raises(AnalysisException):
        spark.range(1).write.parquet(str(tmp_path / "some"))
        store.read_or_empty(spark, str(tmp_path / "some"), "id bigint, id bigint")
