"""Gold upserts: every gold row is the current row of its key, stamped with
the batch that last wrote it.

Applying one batch is three set operations: retract the rows an earlier
attempt of this batch wrote, delete the rows whose key the batch holds, and
insert the batch's rows stamped with its id. Replaying many batches in
arrival order reduces to a single aggregation: per key, the row of the
latest-arriving batch holding it. ``replay_batches`` computes that directly,
so a full rebuild is one shuffle instead of one rewrite per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class StagingError(ValueError):
    """A staged batch cannot be merged (for instance, it repeats a key)."""


def stage_batch(winners: DataFrame, batch_id: str, columns: list[str]) -> DataFrame:
    """The silver winners of exactly one batch, given columns only."""
    return winners.where(F.col("batch_id") == F.lit(batch_id)).select(*columns)


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def require_unique_keys(df: DataFrame, keys: list[str], what: str) -> None:
    """Raise when any key occurs twice (one aggregation, at most one row fetched)."""
    dup = duplicate_keys(df, keys).limit(1).collect()
    if dup:
        raise StagingError(f"{what} repeats key {dup[0].asDict()}")


def stamp_lineage(staged: DataFrame, batch_id: str) -> DataFrame:
    """Stamp every staged row with the id of the batch loading it."""
    cols = [c for c in staged.columns if c != "batch_id"]
    return staged.select(*cols, F.lit(batch_id).alias("batch_id"))


def retract_batch(gold: DataFrame, batch_id: str) -> DataFrame:
    """Gold without the rows an earlier attempt of this batch wrote.

    NULL-safe: rows without a batch id survive, as in SQL's ``<>``-free delete.
    """
    return gold.where(~F.col("batch_id").eqNullSafe(F.lit(batch_id)))


def delete_matched_keys(gold: DataFrame, staged: DataFrame, keys: list[str]) -> DataFrame:
    """Gold rows whose key the staged batch does not hold (NULL keys match nothing)."""
    return gold.join(staged.select(*keys).distinct(), keys, "left_anti")


def merge_batch(gold: DataFrame, staged: DataFrame, batch_id: str, keys: list[str]) -> DataFrame:
    """One upsert: retract, delete matched keys, insert the stamped batch."""
    kept = delete_matched_keys(retract_batch(gold, batch_id), staged, keys)
    return kept.unionByName(stamp_lineage(staged, batch_id).select(*gold.columns))


def batch_order(latest_manifests: DataFrame) -> DataFrame:
    """Apply order of batches: ascending arrival, ties by batch id."""
    return latest_manifests.select("batch_id", F.col("arrived_at").alias("_applied_at"))


def replay_batches(winners: DataFrame, order: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Gold after applying every batch of ``winners`` in arrival order, from empty.

    Per key the row of the last-applied batch holding it wins; keys missing
    from later batches keep their last row. A map-side combined aggregation,
    so a hot key is reduced before it is shuffled.
    """
    return _latest_per_key(winners.join(order, "batch_id"), keys, columns)


def partial_stats(df: DataFrame, columns: list[str], by: list[str]) -> DataFrame:
    """Statistics of ``columns`` for each group of ``by`` in a form that can be merged.

    One pass; distinct values are kept as sketches of a few kilobytes.
    """
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        sketched = F.col(c) if types[c] in ("int", "bigint", "string") else F.col(c).cast("string")
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.hll_sketch_agg(sketched).alias(f"{c}__sketch"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    return df.groupBy(*by).agg(*aggs)


def merged_stats(partials: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: rows, NULLs, approximate distinct values, minimum and maximum as text.

    The distinct estimate has a relative standard deviation of about 2%.
    """
    types = dict(partials.dtypes)
    aggs = [F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("_rows")]
    for c in columns:
        aggs += [
            F.coalesce(F.sum(f"{c}__nulls"), F.lit(0)).cast("bigint").alias(f"{c}__nulls"),
            F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(f"{c}__sketch")), F.lit(0)).alias(f"{c}__ndv"),
            F.min(f"{c}__min").alias(f"{c}__min"),
            F.max(f"{c}__max").alias(f"{c}__max"),
        ]
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_rows").alias("rows"),
            F.col(f"{c}__nulls").alias("nulls"),
            F.col(f"{c}__ndv").cast("double").alias("approx_distinct"),
            _as_text(F.col(f"{c}__min"), types[f"{c}__min"]).alias("min_value"),
            _as_text(F.col(f"{c}__max"), types[f"{c}__max"]).alias("max_value"),
        )
        for c in columns
    ]
    return partials.agg(*aggs).select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def column_stats(df: DataFrame) -> DataFrame:
    """The statistics of all columns of a table, in one pass over it."""
    return merged_stats(partial_stats(df, df.columns, []), df.columns)


def _as_text(c, type_name: str):
    if type_name == "timestamp":
        whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        frac = F.regexp_replace(F.date_format(c, "SSSSSS"), "0+$", "")
        return F.when(c.isNotNull(), F.when(frac == "", whole).otherwise(F.concat(whole, F.lit("."), frac)))
    if type_name in ("double", "float"):
        return F.when(c.isNotNull(), F.regexp_replace(c.cast("decimal(38,10)").cast("string"), r"\.?0+$", ""))
    return c.cast("string")


def apply_batches(gold: DataFrame, winners: DataFrame, order: DataFrame, keys: list[str], columns: list[str],
                  batches: DataFrame | None = None) -> DataFrame:
    """Gold after applying the batches of ``winners`` onto an existing gold table.

    Rows an earlier attempt of any applied batch wrote are retracted first;
    then, per key, the row of the latest-arriving batch wins among the
    remaining gold rows and the applied batches' rows. Applying batches in
    arrival order one at a time gives the same table; an older batch applied
    late never displaces a newer gold row. Gold rows whose batch has no known
    arrival rank below every applied batch. ``batches`` names the applied
    batches where some of them may have no winners.
    """
    applied = (winners if batches is None else batches).select("batch_id").distinct()
    kept = gold.join(applied, "batch_id", "left_anti")
    ranked_gold = kept.join(order, "batch_id", "left").withColumn(
        "_applied_at", F.coalesce(F.col("_applied_at"), F.lit("0001-01-01 00:00:00").cast("timestamp"))
    )
    ranked_new = winners.join(order, "batch_id")
    both = ranked_gold.select(*columns, "batch_id", "_applied_at").unionByName(
        ranked_new.select(*columns, "batch_id", "_applied_at")
    )
    return _latest_per_key(both, keys, columns)


def _latest_per_key(ranked: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    payload = [c for c in columns if c not in keys]
    ranking = F.struct(F.col("_applied_at"), F.col("batch_id"), *[F.col(c) for c in payload])
    latest = ranked.groupBy(*keys).agg(F.max(ranking).alias("_g"))
    return latest.select(
        *[F.col(k) for k in keys],
        *[F.col(f"_g.{c}").alias(c) for c in payload],
        F.col("_g.batch_id").alias("batch_id"),
    ).select(*columns, "batch_id")
