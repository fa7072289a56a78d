"""Whole jobs on the smallest tables: reruns, restarts and what each write keeps."""

import datetime as dt
import shutil
import tempfile

from sediment.plans import bronze, sinks
from sediment.plans.silver import silver_refine_orders
from sediment.sources.bronze import entity_folder
from sediment.streaming.arrival_stream import arrival_stream


def state():
    return tempfile.mkdtemp(prefix="sediment-state-")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rejects_rewrite_does_not_double(spark, small):
    s = state()
    first = sinks.write_rejects_table(spark, small, s).count()
    assert sinks.write_rejects_table(spark, small, s).count() == first
    assert first == silver_refine_orders(spark, small).where("reject_reason is not null").count()


def test_compaction_keeps_rows_and_other_partitions(spark, small):
    s = state()
    sinks.write_silver(spark, small, "orders", s)
    path = sinks.silver_path(s, "orders")
    before = spark.createDataFrame(spark.read.parquet(path).collect(), spark.read.parquet(path).schema)
    report = sinks.compact_partitions(spark, path, "orders", ["2024-02-11"]).collect()
    assert [str(r.ingest_date) for r in report] == ["2024-02-11"]
    assert report[0].files_after >= 1
    assert same(spark.read.parquet(path), before)


def test_scan_silver_reads_only_listed_partitions(spark, small):
    s = state()
    sinks.write_silver(spark, small, "orders", s)
    df = sinks.read_silver(spark, s, "orders", ["2024-02-03", "2024-03-05"])
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(ingest_date" in out.getvalue() or "PartitionFilters: [ingest_date" in out.getvalue()
    assert {str(r.ingest_date) for r in df.select("ingest_date").distinct().collect()} == {"2024-02-03"}


def test_catalog_discovery_adds_new_folders(spark, small):
    s = state()
    bronze.land_all(spark, small, s, ("orders",))
    first = bronze.discover(spark, s, ("orders",), "bronze_t1")
    n1 = first.count()
    bronze.land_all(spark, small, s, ("order_items",))
    both = bronze.discover(spark, s, ("orders", "order_items"), "bronze_t1")
    assert both.where("entity = 'orders'").count() == n1
    assert both.where("entity = 'order_items'").count() > 0
    assert bronze.vanished_partitions(spark, s, "orders", "bronze_t1").count() == 0
    gone = both.where("entity = 'orders'").first()
    folder = f"{entity_folder(s, 'orders')}/ingest_date={gone.ingest_date}/batch_id={gone.batch_id}"
    shutil.rmtree(folder)
    again = bronze.discover(spark, s, ("orders",), "bronze_t1")
    assert again.count() == n1 and [r.batch_id for r in again.where("file_count = 0").collect()] == [gone.batch_id]
