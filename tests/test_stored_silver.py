"""Quality jobs over stored silver, the gold layout, and the guard on arriving schemas."""

import pytest

from sediment.contracts import CONTRACTS
from sediment.plans.layout import bucket_counts, gold_layout
from sediment.plans.sinks import write_silver


def test_buckets_follow_the_largest_table_of_a_key():
    rows = {"customers": 10, "orders": 4100, "products": 0, "order_items": 800}
    assert bucket_counts(rows, 100) == {"customer": 64, "product": 1, "order": 8}


def arriving(spark, folder, changed):
    """Empty landed tables with their contract's columns as text, some with another type or none."""
    for entity, contract in CONTRACTS.items():
        types = {c.name: "bigint" if c.kind == "id" else "string" for c in contract.columns} | changed.get(entity, {})
        schema = ", ".join(f"{name} {kind}" for name, kind in types.items() if kind)
        spark.createDataFrame([], f"{schema}, ingest_date date, batch_id string").write.parquet(f"{folder}/raw_{entity}.parquet")
    return str(folder)
