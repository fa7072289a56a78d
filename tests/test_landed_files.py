"""Jobs that work on landed files: retention, type inference and refining."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sediment.contracts import CONTRACTS
from sediment.plans import bronze as bronze_plans
from sediment.plans import feed_schema, sinks
from sediment.plans.retention import LandedStore
from sediment.sources import bronze


def day(n):
    return dt.date(2024, 5, n)


ORDERS = "order_id bigint, order_date string, order_customer_id bigint, order_status string, ingest_date date, batch_id string"


@pytest.fixture
def landed(spark):
    store = LandedStore(spark)
    store.land({"orders": spark.createDataFrame([(i, "x", 1, 'a "b",\nc', day(1 + i % 3), f"b{i % 3}") for i in range(10)], ORDERS)})
    return store


def tiers(store):
    return {r.batch_id: (r.tier, r.stored_rows) for r in store.tiers().collect()}


def test_batches_move_by_age_and_go_on_request(landed):
    assert tiers(landed) == {"b0": ("hot", 4), "b1": ("hot", 3), "b2": ("hot", 3)}
    for _ in range(2):
        landed.sweep(day(2) + dt.timedelta(days=30))
        assert tiers(landed) == {"b0": ("cold", 4), "b1": ("cold", 3), "b2": ("hot", 3)}
    landed.sweep(day(1) + dt.timedelta(days=180))
    assert tiers(landed)["b0"] == ("cold", 4)
    landed.sweep(day(1) + dt.timedelta(days=180), delete_expired=True)
    assert tiers(landed) == {"b0": ("deleted", 0), "b1": ("cold", 3), "b2": ("cold", 3)}


@pytest.mark.parametrize("steps", [0, 1, 2, 3])
def test_a_stopped_sweep_loses_no_row(landed, monkeypatch, steps):
    moved, chill = [], LandedStore.chill

    def stop(self, batch):
        if len(moved) >= steps:
            raise KeyboardInterrupt
        moved.append(batch)
        chill(self, batch)

    monkeypatch.setattr(LandedStore, "chill", stop)
    try:
        landed.sweep(day(30))
        landed.sweep(day(3) + dt.timedelta(days=40))
    except KeyboardInterrupt:
        pass
    assert sum(n for _, n in tiers(landed).values()) == 10
    monkeypatch.undo()
    landed.sweep(day(3) + dt.timedelta(days=40))
    assert tiers(landed) == {"b0": ("cold", 4), "b1": ("cold", 3), "b2": ("cold", 3)}


def test_types_are_the_narrowest_that_fit_every_value(spark, tmp_path):
    """A made-up feed whose later records have a field more."""
    folder = tmp_path / "feed" / "ingest_date=2024-05-01" / "batch_id=b"
    folder.mkdir(parents=True)
    lines = ["1,00501,1.50,2024-02-29 10:00:00,,9223372036854775807", '-20,7,3,2024-02-28T00:00:00.5,,9223372036854775808,"a,""b"""', ",8,-0.5,,,"]
    (folder / "part.csv").write_text("\n".join(lines) + "\n")
    (folder / "next.csv").write_text("0,9, 1,2023-02-29 10:00:00,,1,x\n")
    got = {r.position: tuple(r)[1:] for r in feed_schema.infer_columns(spark, str(tmp_path / "feed")).collect()}
    assert got == {
        1: ("bigint", 3, 1, 3, 3, 0), 2: ("string", 4, 0, 3, 3, 0), 3: ("string", 4, 0, 1, 3, 0), 4: ("string", 3, 1, 0, 0, 2),
        5: ("string", 0, 4, 0, 0, 0), 6: ("string", 3, 1, 2, 2, 0), 7: ("string", 2, 2, 0, 0, 0)}
    assert feed_schema.infer_columns(spark, str(tmp_path / "feed" / "ingest_date=2024-05-01")).count() == 7


def test_silver_from_landed_files_equals_silver_from_the_source(spark, small, tmp_path):
    root, dates = str(tmp_path), [dt.date(2024, 2, 16), dt.date(2024, 2, 23)]
    some = {e: x.where(F.col("ingest_date").isin(dates)) for e, x in bronze_plans.extracts(spark, small).items()}
    bronze.land_entities(spark, some, root)
    for entity in CONTRACTS:
        from_files = sinks.classified_rows(spark, small, entity, dates, landing=root).checkpoint()
        want = sinks.classified_rows(spark, small, entity, dates).select(from_files.columns)
        assert from_files.exceptAll(want).isEmpty() and want.exceptAll(from_files).isEmpty() and not want.isEmpty()
