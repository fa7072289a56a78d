"""Price periods, restated sales and withdrawn batches against the plain definition."""

import datetime as dt
import random
from sediment.operators.gold import replay_batches
from sediment.plans.price_periods import price_periods, sold_in
from sediment.plans.restatements import changes, gold_spans, restated
from sediment.plans.withdrawal import withdraw_batch
from sediment.sources.tables import manifests


def day(n):
    return dt.date(2024, 5, n)


def test_periods_and_their_sales(spark):
    prices = [(1, day(1), 5.0), (1, day(3), 5.0), (1, day(4), None), (1, day(6), None), (1, day(8), 5.0), (2, day(3), None)]
    periods = price_periods(spark.createDataFrame(prices, "product_id bigint, ingest_date date, product_price double"))
    orders = spark.createDataFrame([(n, dt.datetime(2024, 5, n, 23)) for n in range(1, 10)] + [(20, dt.datetime(2023, 1, 1))], "order_id bigint, order_date timestamp")
    lines = [(n, 1, 2, 1.5) for n in (1, 3, 4, 7, 8, 9, 20, 99)] + [(5, 3, 1, 1.0)]
    lines = spark.createDataFrame(lines, "order_item_order_id bigint, order_item_product_id bigint, order_item_quantity int, order_item_subtotal double")
    assert sorted(map(tuple, sold_in(periods, lines, orders).collect())) == [
        (1, day(1), day(4), 5.0, 6, 4.5), (1, day(4), day(8), None, 4, 3.0), (1, day(8), None, 5.0, 4, 3.0), (2, day(3), None, None, 0, 0.0)]


def test_restated_sales_equal_gold_built_after_every_load(spark):
    """Made-up loads in which batches arrive out of order, orders change their day and lines their order."""
    rng = random.Random(2)
    loads = [(f"b{n}", dt.datetime(2024, 6, 1, rng.randint(0, 23), n)) for n in range(1, 9)]
    order = spark.createDataFrame(loads, "batch_id string, _applied_at timestamp")
    orders = [(i, day(rng.randint(1, 3)), day(n), f"b{n}") for n in range(1, 9) for i in range(12) if rng.random() < 0.4]
    lines = [(i, rng.randint(0, 13), rng.choice([1.25, 3.333, None]), day(n), f"b{n}") for n in range(1, 9) for i in range(30) if rng.random() < 0.3]
    o = spark.createDataFrame(orders, "order_id bigint, order_day date, ingest_date date, batch_id string")
    li = spark.createDataFrame(lines, "order_item_id bigint, order_id bigint, subtotal double, ingest_date date, batch_id string")
    want, before = [], {}
    for n in range(1, 9):
        gold = {r.order_id: r.order_day for r in replay_batches(o.where(f"ingest_date <= '{day(n)}'"), order, ["order_id"], ["order_id", "order_day"]).collect()}
        held = {}
        for r in replay_batches(li.where(f"ingest_date <= '{day(n)}'"), order, ["order_item_id"], ["order_item_id", "order_id", "subtotal"]).collect():
            if r.order_id in gold:
                held.setdefault(gold[r.order_id], []).append((r.order_id, r.subtotal or 0))
        now = {d: (len({i for i, _ in rows}), len(rows), round(sum(s for _, s in rows) + 1e-9, 2)) for d, rows in held.items()}
        for d in {*now, *before}:
            new, old = now.get(d, (0, 0, 0)), before.get(d, (0, 0, 0))
            if new != old:
                want.append((d, day(n), *new, round(new[2] - old[2], 2)))
        before = now
    got = restated(changes(gold_spans(o, order, "order_id"), gold_spans(li, order, "order_item_id")))
    assert sorted(map(tuple, got.collect())) == sorted(want)
