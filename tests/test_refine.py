import datetime as dt
import random

from pyspark.sql import functions as F

from sediment.contracts import ORDERS
from sediment.operators.refine import classify, rank_columns, subtract_invalid, winners
from sediment.sources.tables import with_generated_uid

SCHEMA = "order_id bigint, order_date timestamp, order_customer_id bigint, order_status string, " \
         "ingest_date date, batch_id string, batch_ingest_ts timestamp"
D1, D2 = dt.date(2024, 2, 2), dt.date(2024, 2, 3)
T1, T2 = dt.datetime(2024, 2, 2, 2, 0), dt.datetime(2024, 2, 2, 3, 0)
OD = dt.datetime(2024, 2, 1, 10, 0)


def run(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out = classify(df, ORDERS, ["order_id", "ingest_date"], rank_columns(ORDERS, "batch_ingest_ts"))
    return out.collect()


def brute_force(rows):
    """Reference ranking in plain Python: one winner per (key, date) among valid rows."""
    def bad(r):
        return any(r[i] is None for i in range(4))

    def key(r):
        # NULL ranks last; batch id only separates rows equal in every ranked value.
        return tuple((0, "") if v is None else (1, v) for v in (r[6], r[1], r[2], r[3], r[5]))

    groups, result = {}, []
    for r in rows:
        if bad(r):
            result.append((r, "null_mandatory"))
        else:
            groups.setdefault((r[0], r[4]), []).append(r)
    for members in groups.values():
        members = sorted(members, key=key, reverse=True)
        result.append((members[0], None))
        result += [(m, "duplicate_pk") for m in members[1:]]
    return result


def test_latest_arrival_wins_and_rejects_are_kept(spark):
    rows = [
        (1, OD, 10, "PENDING", D1, "a", T1),
        (1, OD, 10, "COMPLETE", D1, "b", T2),  # later arrival wins
        (1, OD, 10, "COMPLETE", D1, "b", T2),  # identical copy of the winner loses
        (2, None, 11, "CLOSED", D1, "b", T2),  # newer but invalid
        (2, OD, 11, "PENDING", D1, "a", T1),  # older valid row wins
        (None, OD, 12, "CLOSED", D1, "a", T1),
        (3, OD, 13, "B", D1, "a", T1),
        (3, OD, 13, "A", D1, "a", T1),  # tie on arrival: greatest status wins
        (1, OD, 10, "X", D2, "c", T1),  # another ingest date is another group
    ]
    out = run(spark, rows)
    assert len(out) == len(rows)
    winners = sorted((r.order_id, r.order_status, str(r.ingest_date)) for r in out if r.reject_reason is None)
    assert winners == [(1, "COMPLETE", "2024-02-02"), (1, "X", "2024-02-03"), (2, "PENDING", "2024-02-02"),
                       (3, "B", "2024-02-02")]
    reasons = sorted(r.reject_reason for r in out if r.reject_reason)
    assert reasons == ["duplicate_pk"] * 3 + ["null_mandatory"] * 2


def test_matches_brute_force_on_random_rows(spark):
    rnd = random.Random(7)
    statuses = ["COMPLETE", "complete", "COMPLETE ", "PENDING", None]
    rows = []
    arrival = {"a": T1, "b": T2, "c": None}  # each batch has one arrival time
    for _ in range(400):
        batch = rnd.choice(["a", "b", "c"])
        rows.append((
            rnd.choice([1, 2, 3, None]) if rnd.random() < 0.1 else rnd.randint(1, 40),
            rnd.choice([OD, OD + dt.timedelta(hours=1), None]),
            rnd.choice([5, 6, None]) if rnd.random() < 0.2 else 5,
            rnd.choice(statuses),
            rnd.choice([D1, D2]),
            batch,
            arrival[batch],
        ))
    rows += rows[:50]  # exact repeats
    out = run(spark, rows)
    got = [(tuple(r)[:7], r.reject_reason) for r in out]
    want = brute_force(rows)
    assert sorted(repr(x) for x in got) == sorted(repr(x) for x in want)


def test_hot_key_has_exactly_one_winner(spark):
    rows = [(7, OD, 1, "COMPLETE", D1, "a", T1)] * 3000 + [(8, OD, 1, "PENDING", D1, "a", T1)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(16)
    out = classify(df, ORDERS, ["order_id", "ingest_date"], rank_columns(ORDERS, "batch_ingest_ts"))
    counts = {r["order_id"]: r["w"] for r in out.groupBy("order_id").agg(
        F.count_if(F.col("reject_reason").isNull()).alias("w")).collect()}
    assert counts == {7: 1, 8: 1}
    assert out.count() == 3001


def test_result_does_not_depend_on_partitioning(spark):
    rows = [(i % 13, OD, i % 3, ["A", "B"][i % 2], D1, "a", T1) for i in range(200)]
    df = spark.createDataFrame(rows, SCHEMA)
    rank = rank_columns(ORDERS, "batch_ingest_ts")
    a = classify(df.repartition(1), ORDERS, ["order_id", "ingest_date"], rank)
    b = classify(df.repartition(11), ORDERS, ["order_id", "ingest_date"], rank)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_subtract_invalid_is_a_set_without_nulls(spark):
    rows = [(1, OD, 1, "A", D1, "a", T1), (1, OD, 1, "A", D1, "a", T1), (1, OD, 1, "A", D1, "b", T1),
            (2, None, 1, "A", D1, "a", T1)]
    df = spark.createDataFrame(rows, SCHEMA).drop("batch_ingest_ts")
    out = subtract_invalid(df, ORDERS).collect()
    assert sorted(r.batch_id for r in out) == ["a", "b"]


def test_winners_alone_are_those_of_the_classification_and_shuffle_rows_once(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice([None, 1, 2, 3]), rng.choice([None, OD]), rng.choice([10, 11]), rng.choice(["A", "B"]), rng.choice([D1, D2]), rng.choice("ab"), rng.choice([T1, T2]))
        for _ in range(200)
    ]
    df = with_generated_uid(spark.createDataFrame(rows, SCHEMA))
    group, rank = ["order_id", "ingest_date"], rank_columns(ORDERS, "batch_ingest_ts")
    alone = winners(df, ORDERS, group, rank, ["batch_id"])
    assert alone._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    want = classify(df, ORDERS, group, rank).where("reject_reason IS NULL").select(alone.columns)
    assert sorted(alone.collect()) == sorted(want.collect())
