"""The batch registry: where a batch stands, and which one a rerun takes up."""

import datetime as dt

import pytest

from sediment.operators.registry import EVENT_SCHEMA, batch_stage, new_marks, open_batches

NOON = dt.datetime(2025, 6, 3, 12, 0)


def log(spark, text):
    """Events written as 'minute batch entity STAGE', one per line."""
    rows = []
    for line in text.strip().splitlines():
        minute, batch, entity, stage = line.split()
        rows.append((batch, entity, stage, None, {}, NOON + dt.timedelta(minutes=int(minute))))
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_each_batch_stands_at_its_highest_stage_since_first_reaching_it(spark):
    found = batch_stage(log(spark, """
        7  p-1 products  CRAWLED
        3  p-1 products  CRAWLED
        40 p-1 products  LANDED
        5  c-9 customers DQ_PASSED
        6  c-9 customers LOADED
        2  c-9 products  VALIDATED
    """)).collect()
    got = {(r.batch_id, r.entity): (r.stage, r.stage_index, (r.updated_at - NOON).seconds // 60, r.done_loaded) for r in found}
    assert got == {
        ("p-1", "products"): ("CRAWLED", 2, 3, False),
        ("c-9", "customers"): ("LOADED", 5, 6, True),
        ("c-9", "products"): ("VALIDATED", 1, 2, False),
    }


def test_other_stage_texts_say_nothing_but_quarantine_is_remembered(spark):
    found = batch_stage(log(spark, """
        1 x-1 orders QUARANTINED
        2 x-2 orders Loaded
        3 x-3 orders TRANSFORMED
        4 x-3 orders QUARANTINED
        5 x-3 orders PURGED
    """)).collect()
    assert [(r.batch_id, r.stage, r.quarantined) for r in found] == [("x-3", "TRANSFORMED", True)]


def test_a_rerun_takes_up_one_open_batch_per_entity(spark):
    text = """
        10 k-1 categories VALIDATED
        10 k-2 categories LANDED
        30 k-3 categories LANDED
        31 k-3 categories QUARANTINED
        5  d-1 departments LOADED
        8  i-1 order_items LANDED
    """
    opened = {r.entity: r.batch_id for r in open_batches(batch_stage(log(spark, text))).collect()}
    assert opened == {"categories": "k-2", "order_items": "i-1"}
    text += "    50 k-2 categories LOADED\n        51 i-1 order_items LOADED"
    opened = {r.entity: r.batch_id for r in open_batches(batch_stage(log(spark, text))).collect()}
    assert opened == {"categories": "k-1"}


def test_marks_hold_known_stages_only(spark):
    marked = new_marks(spark, [("q-1", "orders", "QUARANTINED", {"reason": "size"})], NOON).first()
    assert marked.stage_index is None and marked.detail == {"reason": "size"}
    with pytest.raises(ValueError):
        new_marks(spark, [("q-1", "orders", "PURGED", {})], NOON)
