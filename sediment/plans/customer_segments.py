"""Marketing segments: every ordering customer scored by recency, frequency and spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sediment.plans.gold_tables import gold_tables
from sediment.plans.revenue import money
from sediment.session import ensure_checkpoint_dir

SCORES = 5
# Values are counted in this many ranges first; only ranks within one range are sorted together.
RANGES = 500


def score_starts(values: DataFrame) -> list:
    """The lowest numbers in the column ``value`` with scores 2 to 5, as far as reached.

    A number's score is 1 + floor(5 b / n) for b of n rows below it, which needs
    exact ranks. Approximate quantiles split the numbers into ranges, so that no
    task sorts them all: rows below a number are those of lower ranges and those
    below it in its own.
    """
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    quantiles = F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)], 10 * RANGES)
    total, cuts = values.agg(F.count(F.lit(1)), quantiles).first()
    if not total:
        return []
    placed = counts.withColumn("range", F.size(F.filter(F.lit(cuts), lambda cut: cut <= F.col("value"))))
    # At most RANGES rows, so one task can add them up.
    per_range = placed.groupBy("range").agg(F.sum("n").alias("held"))
    running = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_range = per_range.select("range", (F.sum("held").over(running) - F.col("held")).alias("lower"))
    inside = Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = placed.withColumn("within", F.sum("n").over(inside) - F.col("n")).join(F.broadcast(per_range), "range")
    below = F.col("lower") + F.col("within")
    starts = ranked.agg(*[F.min(F.when(SCORES * below >= k * total, F.col("value"))) for k in range(1, SCORES)]).first()
    return [start for start in starts if start is not None]


def segments(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per gold customer with an order: what they did, their scores and segment."""
    spent = lines.groupBy(F.col("order_item_order_id").alias("order_id")).agg(
        F.sum(F.col("order_item_subtotal").cast("decimal(28,10)")).alias("spent")
    )
    placed = orders.select("order_id", F.col("order_customer_id").alias("customer_id"), "order_date").join(spent, "order_id", "left")
    found = placed.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_at"), F.count(F.lit(1)).alias("orders"), money(F.col("spent")).alias("spend")
    )
    found = found.join(customers.select("customer_id"), "customer_id", "left_semi").checkpoint()
    scored = {
        "recency_score": F.unix_micros("last_order_at"), "frequency_score": F.col("orders"), "monetary_score": F.col("spend"),
    }
    for score, value in scored.items():
        reached = [(value >= start).cast("int") for start in score_starts(found.select(value.alias("value")))]
        found = found.withColumn(score, sum(reached, F.lit(1)))
    return found.withColumn("segment", F.concat(*scored))


def customer_segments(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Score every ordering customer of the stored, masked gold tables from 1 to 5 on each measure."""
    ensure_checkpoint_dir(spark)
    gold = gold_tables(spark, base, ("customers", "orders", "order_items"), state)
    return segments(gold["customers"], gold["orders"], gold["order_items"])
