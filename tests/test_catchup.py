import datetime as dt

import pytest

from oracle import assert_same
from sediment.contracts import CONTRACTS
from sediment.plans import catchup, equivalent_sql
from sediment.sources import bronze

ORDERS = CONTRACTS["orders"]
SCHEMA = "order_id bigint, order_date string, order_customer_id bigint, order_status string, ingest_date date, batch_id string"


def day(n):
    return dt.date(2024, 5, n)


@pytest.fixture(scope="module")
def source(spark):
    rows = [
        (1, "2023-01-01 10:00:00", 1), (2, "2024-05-02 00:00:00", 2),  # the first run reads all up to its midnight
        (3, "2024-05-02 00:00:00.000001", 2), (3, "2024-05-02 00:00:00.000001", 2),  # repeated, read by runs 3 and 4
        (4, "2024-05-02 09:00:00", 4),  # a day late: only run 4 reads it
        (5, "2024-05-02 09:00:00", 5), (6, "2023-01-01 10:00:00", 3),  # too late for every run
        (7, "soon", 2), (8, None, 2),
        (9, "2024-05-09 12:00:00", 9),  # after the last run
    ]
    return spark.createDataFrame([(i, t, 1, "NEW", day(n), "x") for i, t, n in rows], SCHEMA)


def test_each_window_is_a_batch_and_late_rows_are_counted(spark, source, tmp_path):
    found = catchup.catch_up(source, ORDERS, str(tmp_path), "2024-05-02", "2024-05-06").orderBy("run_date").collect()
    assert [(r.run_date, r.extracted_rows, r.new_rows, r.missed_rows) for r in found] == [
        (day(2), 2, 2, 0), (day(3), 3, 2, 1), (day(4), 3, 1, 0), (day(5), 0, 0, 1), (day(6), 0, 0, 0)]
    assert found[0].watermark is None and all(b.watermark == a.ceiling for a, b in zip(found, found[1:]))
    manifests = {r.ingest_date: r for r in spark.read.parquet(bronze.manifests_folder(str(tmp_path))).collect()}
    assert manifests[day(4)].watermark_used == "2024-05-03 00:00:00" and manifests[day(5)].row_count == 0
    landed = bronze.scan_delimited(spark, bronze.entity_folder(str(tmp_path), "orders"), ORDERS)
    assert sorted(r.order_id for r in landed.where("ingest_date = '2024-05-04'").collect()) == ["3", "3", "4"]


def test_the_watermark_stops_before_a_failed_batch(spark, source, tmp_path, monkeypatch):
    listed = bronze.stored_parts
    monkeypatch.setattr(bronze, "stored_parts", lambda *a: listed(*a).where("file_key NOT LIKE '%2024-05-04%'"))
    found = catchup.catch_up(source, ORDERS, str(tmp_path), "2024-05-02", "2024-05-06").collect()
    assert sorted(r.run_date for r in found) == [day(2), day(3)]


def test_catching_orders_up_matches_its_sql(spark, small):
    assert_same(catchup.incremental_catchup(spark, small), small, equivalent_sql.INCREMENTAL_CATCHUP_SQL)
