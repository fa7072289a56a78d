import datetime as dt
import random

from pyspark.sql import functions as F

from sediment.operators.gold import apply_batches, merge_batch, replay_batches, retract_batch

COLS = ["order_id", "order_status"]
GOLD = "order_id bigint, order_status string, batch_id string"
WIN = "order_id bigint, order_status string, batch_id string"
ORDER = "batch_id string, _applied_at timestamp"
T0 = dt.datetime(2024, 2, 2)


def order_of(spark, batches):
    return spark.createDataFrame([(b, T0 + dt.timedelta(hours=i)) for i, b in enumerate(batches)], ORDER)


def random_batches(seed=3, n=6):
    rnd = random.Random(seed)
    return {f"b{i}": [(k, rnd.choice("ABC")) for k in rnd.sample(range(30), 12)] for i in range(n)}


def sequential(spark, batches):
    gold = spark.createDataFrame([], GOLD)
    for b, rows in batches.items():
        staged = spark.createDataFrame(rows, "order_id bigint, order_status string")
        gold = merge_batch(gold, staged, b, ["order_id"])
        gold = spark.createDataFrame(gold.collect(), GOLD)
    return gold


def test_replay_equals_batch_by_batch_merge(spark):
    batches = random_batches()
    winners = spark.createDataFrame([(k, s, b) for b, rows in batches.items() for k, s in rows], WIN)
    replayed = replay_batches(winners, order_of(spark, list(batches)), ["order_id"], COLS)
    seq = sequential(spark, batches)
    assert sorted(replayed.collect()) == sorted(seq.collect())
    assert replayed.groupBy("order_id").count().where("count > 1").count() == 0


def test_applying_last_batch_again_changes_nothing(spark):
    batches = random_batches(5)
    seq = sequential(spark, batches)
    last = list(batches)[-1]
    again = merge_batch(seq, spark.createDataFrame(batches[last], "order_id bigint, order_status string"), last,
                        ["order_id"])
    assert sorted(again.collect()) == sorted(seq.collect())


def test_retract_is_null_safe(spark):
    gold = spark.createDataFrame([(1, "A", "b1"), (2, "B", None), (3, "C", "b2")], GOLD)
    assert sorted(r.order_id for r in retract_batch(gold, "b1").collect()) == [2, 3]
    assert retract_batch(gold, "nope").count() == 3


def test_older_batch_applied_late_never_displaces_newer_rows(spark):
    order = order_of(spark, ["old", "new"])
    gold = spark.createDataFrame([(1, "NEW", "new"), (2, "OLD-FIRST-ATTEMPT", "old"), (3, "KEEP", None)], GOLD)
    old = spark.createDataFrame([(1, "OLD", "old"), (4, "OLD", "old")], WIN)
    got = sorted(tuple(r) for r in apply_batches(gold, old, order, ["order_id"], COLS).collect())
    # Key 2 was written by an earlier attempt of 'old' and is retracted.
    assert got == [(1, "NEW", "new"), (3, "KEEP", None), (4, "OLD", "old")]


def test_apply_in_two_steps_equals_replay(spark):
    batches = random_batches(11)
    names = list(batches)
    order = order_of(spark, names)
    winners = spark.createDataFrame([(k, s, b) for b, rows in batches.items() for k, s in rows], WIN)
    first = winners.where(F.col("batch_id").isin(*names[:3]))
    rest = winners.where(~F.col("batch_id").isin(*names[:3]))
    step = apply_batches(spark.createDataFrame([], GOLD), first, order, ["order_id"], COLS)
    step = apply_batches(step, rest, order, ["order_id"], COLS)
    assert sorted(step.collect()) == sorted(replay_batches(winners, order, ["order_id"], COLS).collect())
