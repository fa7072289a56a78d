"""Jobs over the smallest test tables: equivalent SQL, conservation laws and plan shape."""

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from sediment.contracts import CONTRACTS
from sediment.plans import analytics, gold, equivalent_sql, silver
from sediment.sources.tables import read_table


def test_silver_orders_matches_its_sql(spark, small):
    assert_same(silver.silver_refine_orders(spark, small), small, equivalent_sql.SILVER_REFINE_ORDERS_SQL)


@pytest.mark.parametrize("entity", ["orders", "order_items", "customers", "products", "departments", "categories"])
def test_silver_keeps_every_landed_row_once(spark, small, entity):
    out = silver.refine_from_folder(spark, small, entity)
    admitted = gold.admitted(spark, small).select("batch_id")
    raw = spark.read.parquet(f"{small}/raw_{entity}.parquet").join(admitted, "batch_id", "left_semi")
    assert out.count() == raw.count()
    keys = [*CONTRACTS[entity].keys, "ingest_date"]
    winners = out.where(F.col("reject_reason").isNull())
    assert winners.groupBy(*keys).count().where("count > 1").count() == 0
    assert winners.count() == winners.select(*keys).distinct().count()


def test_daily_sales_revenue_law(spark, small):
    sales = analytics.gold_daily_sales(spark, small).agg(F.sum("revenue")).collect()[0][0]
    lines = gold.gold_merge_order_items(spark, small)
    orders = gold.gold_merge_orders(spark, small).select(F.col("order_id").alias("o"))
    expect = lines.join(orders, lines.order_item_order_id == orders.o, "left_semi").agg(
        F.sum("order_item_subtotal")).collect()[0][0]
    assert abs(sales - expect) < 1e-6


def test_status_counts_sum_to_window(spark, small):
    counts = analytics.order_status_counts(spark, small).agg(F.sum("orders")).collect()[0][0]
    g = gold.gold_merge_orders(spark, small)
    window = g.where((F.col("order_date") > F.lit("2024-02-10 00:00:00").cast("timestamp"))
                     & (F.col("order_date") <= F.lit("2024-02-20 00:00:00").cast("timestamp")))
    assert counts == window.count()


def test_lineage_sums_to_gold(spark, small):
    lineage = analytics.gold_lineage(spark, small)
    per_entity = {r.entity: r.n for r in lineage.groupBy("entity").agg(F.sum("gold_rows").alias("n")).collect()}
    assert per_entity["orders"] == gold.gold_merge_orders(spark, small).count()
    assert lineage.where(F.col("prefix").isNull()).count() == 0


def plan_text(df):
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_refine_plan_has_no_python_evaluation(spark, small):
    text = plan_text(silver.silver_refine_orders(spark, small))
    assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_dedupe_combines_map_side_and_uses_no_window(spark, small):
    text = plan_text(silver.silver_refine_orders(spark, small))
    assert "partial_max(" in text
    assert "Window " not in text and "Window [" not in text


def test_gold_replay_combines_map_side(spark, small):
    text = plan_text(gold.gold_merge_orders(spark, small))
    assert "partial_max(" in text


def test_a_task_reads_no_more_than_it_can_sort(spark, tmp_path):
    # Random numbers do not compress: ten files of about 4 MB.
    spark.range(0, 5_000_000, 1, 10).select(F.rand(1).alias("r")).write.parquet(str(tmp_path / "wide.parquet"))
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert read_table(spark, str(tmp_path), "wide").rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_a_task_reads_a_small_part_of_a_large_table(spark, tmp_path):
    """Tasks sort what they read, so their share must not grow with the table."""
    rows = spark.range(0, 8_000_000, 1, 1).select(F.rand(1).alias("x"))
    rows.write.option("parquet.block.size", 1 << 20).parquet(f"{tmp_path}/large.parquet")
    parts = read_table(spark, str(tmp_path), "large").select(F.max("_metadata.file_block_length").alias("most"), F.sum("x")).first()
    assert parts.most <= 8 << 20
