"""Mixing sources to target weights with exact block quotas.

The documents of each source fall into blocks. A source's share of the mix is
a number of whole passes over its blocks and part of one more. A splitting
tree deals these block quotas to the output shards: at each node a
multivariate-hypergeometric draw decides how many blocks of each source go
left. Every shard then takes the next blocks of each source's permutation, so
no block is drawn twice in a pass, and orders its documents at random.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sediment.llm.common import WORD, documents, stored

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SHARDS = 64
# Bounds the block plan, which is broadcast, to this many rows per source.
MAX_BLOCKS = 1024
PLAN = (
    "array<struct<source: string, source_size: bigint, target: double, blocks: int, passes: int, rest: bigint,"
    " ends: array<bigint>>>"
)


def share_out(sizes: Sequence[int], weights: Sequence[float], max_repeats: float = MAX_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by ``weights``, none above ``max_repeats`` times
    its size; what exceeds a limit is shared anew among the others."""
    targets, left, open_ones = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_ones:
        unit = left / sum(weights[i] for i in open_ones)
        over = {i for i in open_ones if weights[i] * unit > max_repeats * sizes[i]}
        for i in over or open_ones:
            targets[i] = float(max_repeats * sizes[i]) if over else weights[i] * unit
        if not over:
            break
        left -= sum(targets[i] for i in over)
        open_ones -= over
    return targets


def deal(quotas: Sequence[int], shards: int, rng: np.random.Generator) -> np.ndarray:
    """Split block quotas among shards: an array (shard, source) of counts."""
    quotas = np.asarray(quotas, np.int64)
    if shards == 1:
        return quotas[None, :]
    left_shards = shards // 2
    left = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left_shards // shards, method="marginals")
    return np.concatenate([deal(left, left_shards, rng), deal(quotas - left, shards - left_shards, rng)])


def mark_draws(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    shards: int = SHARDS,
    seed: int = 0,
) -> DataFrame:
    """``row`` (all columns of ``docs``), ``size``, ``source_size``, ``target`` and
    ``draws``, an array of (copy, shard, words): where the mix takes the row.

    Sizes are words. Weights go to the sources in code-point order, NULL last,
    repeating. The list of sources is a setting of the mix, so it is planned on
    the driver; everything per document stays distributed. A source's last
    document may be cut, so that its words meet the target. Rows with one id
    share their draws; NULL and empty texts have size 0. An empty table gives
    an empty result.
    """
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        docs[source_col].alias("source"),
        F.coalesce(F.regexp_count(docs[text_col], F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(F.lit(seed), docs[id_col]).alias("place"),
    )
    sized = stored(rows.drop("row"), "sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r.words for r in found]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(found))], max_repeats)
    blocks = [min(MAX_BLOCKS, int(np.ceil(np.sqrt(r.n)))) for r in found]
    passes = [min(max_repeats, round(t) // s) if s else 0 for t, s in zip(targets, sizes)]
    rests = [round(t) - p * s for t, p, s in zip(targets, passes, sizes)]

    def table(ends: list[list[int]]) -> DataFrame:
        plan = [
            {"source": r.source, "source_size": s, "target": t, "blocks": b, "passes": p, "rest": x, "ends": e}
            for r, s, t, b, p, x, e in zip(found, sizes, targets, blocks, passes, rests, ends)
        ]
        return docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(plan)), PLAN)))

    def placed(rows: DataFrame, plan: DataFrame) -> DataFrame:
        joined = rows.join(F.broadcast(plan.withColumnRenamed("source", "s")), F.col("source").eqNullSafe(F.col("s"))).drop("s")
        return joined.withColumn("block", F.pmod("place", "blocks").cast("int"))

    # Each pass over a source visits its blocks in an order of its own; the
    # last pass ends inside a block.
    order = Window.partitionBy("source", "copy").orderBy(F.xxhash64(F.lit(seed), "copy", "block"), "block")
    passed = (
        placed(sized, table([[] for _ in found]))
        .groupBy("source", "block", "blocks", "passes", "rest")
        .agg(F.sum("size").alias("words"))
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("passes"))))
        .withColumn("nth", F.row_number().over(order) - 1 + F.col("copy") * F.col("blocks"))
        .withColumn("room", F.when(F.col("copy") < F.col("passes"), F.col("words")).otherwise(
            F.col("rest") - F.sum("words").over(order) + F.col("words")))
        .where("room > 0")
        .select("source", "block", "copy", "nth", "words", F.least("room", "words").alias("room"))
    )
    passed = stored(passed, "passes")
    quotas = {r.source: r.n for r in passed.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    dealt = deal([quotas.get(r.source, 0) for r in found], shards, np.random.default_rng(seed)) if found else np.zeros((shards, 0))
    plan = table(np.cumsum(dealt, axis=0).T.tolist())

    # In a block taken in part, whole documents go by place until the words run out.
    cut = passed.where("room < words").select(F.col("source").alias("s"), F.col("block").alias("b"), "room")
    by_place = Window.partitionBy("source").orderBy("place")
    cuts = (
        placed(sized, plan)
        .join(F.broadcast(cut), F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
        .groupBy("source", "place", "room")
        .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
        .withColumn("before", F.sum("words").over(by_place) - F.col("words"))
        .where("before < room and room <= before + words")
        .select(F.col("source").alias("s"), F.col("place").alias("cut_place"),
                F.expr("(room - before) div rows").alias("cut_words"))
    )
    draws = (
        passed.join(F.broadcast(plan.select(F.col("source").alias("s"), "ends")), F.col("source").eqNullSafe(F.col("s")))
        .drop("s")
        .join(F.broadcast(cuts), F.col("source").eqNullSafe(F.col("s")), "left")
        .withColumn("shard", F.expr("size(filter(ends, e -> e <= nth))"))
        .groupBy(F.col("source").alias("s"), F.col("block").alias("b"))
        .agg(F.sort_array(F.collect_list(F.struct(
            "copy", "shard", (F.col("room") < F.col("words")).alias("partly"), "cut_place", "cut_words"))).alias("taken"))
    )
    words = (
        "CASE WHEN NOT t.partly OR place < t.cut_place THEN size"
        " WHEN place = t.cut_place THEN least(size, t.cut_words) ELSE 0L END"
    )
    return (
        placed(rows, plan)
        .join(F.broadcast(draws), F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")), "left")
        .select("row", "size", "source_size", "target", F.expr(
            f"filter(transform(coalesce(taken, array()), t -> struct(t.copy, t.shard, {words} AS words)), t -> t.words > 0)"
        ).alias("draws"))
    )


def mix_sources(docs: DataFrame, text_col: str = "text", seed: int = 0, **settings) -> DataFrame:
    """The mix: columns of ``docs`` (repeated documents as repeated rows), ``shard``
    and ``position``, the random order within the shard. Each shard lies in one
    partition, in that order. A document taken in part keeps its first words."""
    drawn = mark_draws(docs, text_col=text_col, seed=seed, **settings)
    drawn = drawn.select("row", "size", F.explode("draws").alias("draw"))
    text = F.when(F.col("draw.words") == F.col("size"), F.col(f"row.{text_col}")).otherwise(
        F.array_join(F.slice(F.regexp_extract_all(f"row.{text_col}", F.lit(WORD), F.lit(0)), F.lit(1), F.col("draw.words").cast("int")), " ")
    )
    mixed = drawn.select(
        *[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "position")],
        F.col("draw.shard").alias("shard"),
        F.xxhash64(F.lit(seed), "draw.copy", "row").alias("position"),
    )
    return mixed.repartition("shard").sortWithinPartitions("shard", "position")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words the mix of all sources takes."""
    drawn = mark_draws(documents(spark, folder).select("doc_id", "text", "source"))
    return drawn.select(
        "row.doc_id", "size", "source_size", "target", F.expr("aggregate(draws, 0L, (n, d) -> n + d.words)").alias("taken")
    )
