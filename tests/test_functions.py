import datetime as dt
import hashlib

from pyspark.sql import functions as F

from sediment.functions.text import (
    blank_to_null,
    double_from_text,
    int_from_text,
    round_half_up,
    sha256_hex,
    timestamp_from_text,
)


def col_values(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_integer_text_is_strict(spark):
    got = col_values(spark, ["7", "+7", "-3", " 2", "2.0", "n/a", "", None, "99999999999"], int_from_text)
    assert got == [7, 7, -3, None, None, None, None, None, None]


def test_decimal_text_is_strict(spark):
    got = col_values(spark, ["59.98", "0.0", "7", ".5", "1e3", "Infinity", "n/a", "", None, " 1.0"], double_from_text)
    assert got == [59.98, 0.0, 7.0, 0.5, None, None, None, None, None, None]


def test_timestamp_text_forms(spark):
    values = ["2024-02-10 00:00:00", "2024-02-10 00:00:00.0", "2024-02-10T08:30:01", "2024-02-10",
              "0000-00-00 00:00:00", "2024-02-30 00:00:00", "", None]
    got = col_values(spark, values, timestamp_from_text)
    assert got[:3] == [dt.datetime(2024, 2, 10), dt.datetime(2024, 2, 10), dt.datetime(2024, 2, 10, 8, 30, 1)]
    assert got[3:] == [None] * 5


def test_blank_is_null_but_spaces_are_kept(spark):
    assert col_values(spark, ["", " ", "a ", None], blank_to_null) == [None, " ", "a ", None]


def test_sha256_hex_of_text_as_landed(spark):
    # Made-up addresses for the test.
    values = ["A@x.test", "a@x.test", " a@x.test", "", None]
    got = col_values(spark, values, sha256_hex)
    expect = [hashlib.sha256(v.encode()).hexdigest() for v in values[:3]] + [None, None]
    assert got == expect
    assert got[0] != got[1]


def test_round_half_up(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (89.95,), (-0.25,)], "v double")
    got = [r[0] for r in df.select(round_half_up("v", 1)).collect()]
    assert got == [0.3, 0.4, 90.0, -0.3]


def test_contracts_from_configuration_match_the_built_ins():
    from sediment.contracts import CONTRACTS, contracts_from_config

    def col(name, kind, key=False, nullable=False):
        return {"name": name, "type": kind, "primary_key": key, "nullable": nullable}

    config = {"entities": {
        "orders": {"load_type": "incremental", "incremental": {"watermark_column": "order_date"},
                   "columns": [col("order_id", "int", True), col("order_date", "timestamp"),
                               col("order_customer_id", "int"), col("order_status", "string")]},
        "order_items": {"load_type": "incremental",
                        "incremental": {"watermark_column": "order_item_order_id"},
                        "columns": [col("order_item_id", "int", True), col("order_item_order_id", "int"),
                                    col("order_item_product_id", "int"), col("order_item_quantity", "int"),
                                    col("order_item_subtotal", "float"),
                                    col("order_item_product_price", "float", nullable=True)]},
    }}
    built = contracts_from_config(config)
    for name in ("orders", "order_items"):
        mine, known = built[name], CONTRACTS[name]
        assert mine.columns == known.columns and mine.keys == known.keys
        assert mine.load_type == known.load_type and mine.incremental_column == known.incremental_column
