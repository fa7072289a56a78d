"""Batches, dates and tables without rows."""

import datetime as dt

import pytest

from sediment.contracts import CONTRACTS
from sediment.sources import bronze

DAY = dt.date(2024, 5, 2)


def test_landing_a_batch_again_without_rows_leaves_none(spark, tmp_path):
    orders, root = CONTRACTS["orders"], str(tmp_path)
    schema = "order_id bigint, order_date string, order_customer_id bigint, order_status string, ingest_date date, batch_id string"
    rows = spark.createDataFrame([(1, "2024-05-01", 1, "NEW", DAY, "b1"), (2, "2024-05-01", 1, "NEW", DAY, "b2")], schema)
    batches = spark.createDataFrame([("b1", "orders", DAY), ("b2", "orders", DAY)], "batch_id string, entity string, ingest_date date")
    for extract, want in ((rows, {"b1": 1, "b2": 1}), (rows.where("order_id = 2"), {"b1": 0, "b2": 1})):
        manifests = bronze.land_entities(spark, {"orders": extract}, root, batches=batches)
        assert {r.batch_id: (r.row_count, r.file_count) for r in manifests.collect()} == {b: (n, n) for b, n in want.items()}
        assert bronze.scan_delimited(spark, bronze.entity_folder(root, "orders"), orders).count() == sum(want.values())
