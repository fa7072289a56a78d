"""Reports over stored gold and the control tables, on small made-up rows."""

import datetime as dt

from sediment.operators.arrival import vanished_batches
from sediment.plans.analytics import gold_daily_sales
from sediment.plans.customer_segments import customer_segments, score_starts, segments
from sediment.plans.product_movement import movement, product_movement, weekly_sales

DAY = dt.datetime(2024, 2, 5)  # a Monday


def at(hours):
    return DAY + dt.timedelta(hours=hours)


def test_scores_follow_exact_ranks(spark):
    numbers = [i * i % 97 for i in range(400)] + [5] * 300
    starts = score_starts(spark.createDataFrame([(n,) for n in numbers], "value long"))
    for n in set(numbers):
        assert 1 + sum(n >= s for s in starts) == 1 + 5 * sum(m < n for m in numbers) // len(numbers)
    assert score_starts(spark.createDataFrame([], "value long")) == []


def test_segments_leave_out_unknown_customers(spark):
    customers = spark.createDataFrame([(1,), (2,), (3,)], "customer_id long")
    orders = spark.createDataFrame([(10, 1, at(0)), (11, 1, at(5)), (12, 2, at(9)), (13, 77, at(9))],
                                   "order_id long, order_customer_id long, order_date timestamp")
    lines = spark.createDataFrame([(10, 1.005), (10, 2.0), (13, 9.0)], "order_item_order_id long, order_item_subtotal double")
    found = {r.customer_id: (r.last_order_at, r.orders, r.spend, r.segment) for r in segments(customers, orders, lines).collect()}
    assert found == {1: (at(5), 2, 3.01, "133"), 2: (at(9), 1, 0.0, "311")}


def test_movement_shows_a_stopped_product_once(spark):
    orders = spark.createDataFrame([(1, at(0)), (2, at(7 * 24)), (3, at(14 * 24 + 3))], "order_id long, order_date timestamp")
    lines = spark.createDataFrame(
        [(1, 8, 2, 4.0), (1, 8, None, 1.0), (2, 9, 1, 3.0), (3, 9, 5, 2.0), (3, None, 1, 1.0), (4, 8, 1, 1.0)],
        "order_item_order_id long, order_item_product_id long, order_item_quantity int, order_item_subtotal double")
    products = spark.createDataFrame([(8, 1), (9, 1)], "product_id long, product_category_id long")
    categories = spark.createDataFrame([(1, "Boats")], "category_id long, category_name string")
    weeks = [(DAY + dt.timedelta(days=7 * i)).date() for i in range(3)]
    found = {(weeks.index(r.week), r.product_id): (r.category_name, r.units, r.revenue, r.change, r.category_units)
             for r in movement(weekly_sales(lines, orders), products, categories).collect()}
    assert found == {
        (0, 8): ("Boats", 2, 5.0, 2, 2), (1, 8): ("Boats", 0, 0.0, -2, 1), (1, 9): ("Boats", 1, 3.0, 1, 1),
        (2, 9): ("Boats", 5, 2.0, 4, 5), (2, None): (None, 1, 1.0, 1, 1),
    }


def test_a_folder_without_data_files_has_vanished(spark):
    batch = lambda b: (b, "orders", DAY.date(), f"s3://lake/raw/{b}/", 3, DAY)
    manifests = spark.createDataFrame([batch("a"), batch("a"), batch("b"), batch("c")],
                                      "batch_id string, entity string, ingest_date date, prefix string, row_count long, arrived_at timestamp")
    keys = ["raw/a/1.csv", "raw/b/2.csv.tmp", "raw/b/_x.csv", "quarantine/orders/c/1.csv"]
    found = vanished_batches(manifests, spark.createDataFrame([(k,) for k in keys], "file_key string"))
    assert {(r.batch_id, r.quarantined) for r in found.collect()} == {("b", False), ("c", True)}
