"""Validation and deduplication: split typed rows into winners and rejects.

Every input row comes out exactly once: as a winner (``reject_reason`` NULL),
as ``null_mandatory`` when a mandatory column is NULL, or as ``duplicate_pk``
when another valid row of its key wins.

The winner of a key is found with an aggregation, never a window: ``max`` of
a struct whose field order is the ranking (arrival time, then the tie-break
columns, then a row identity), NULL fields last. It combines map-side, so a
key holding a third of all rows never gathers in one task. Rows are classified
by joining back on the row identity, which no two rows share: that join is
even whatever the keys are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sediment.contracts import EntityContract
from sediment.sources.tables import ROW_UID, with_generated_uid

NULL_MANDATORY = "null_mandatory"
DUPLICATE_PK = "duplicate_pk"


def missing_mandatory(contract: EntityContract, columns: list[str] | None = None) -> Column:
    """True when any mandatory column is NULL (false when none is mandatory)."""
    names = [c for c in contract.mandatory if columns is None or c in columns]
    if not names:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in names])


def winner_ids(valid: DataFrame, group_cols: list[str], rank_cols: list[str]) -> DataFrame:
    """Per group, the row identity of the winner: greatest rank columns first
    (NULLs last), then the greatest identity among exact ties."""
    ranking = F.struct(*[F.col(c) for c in rank_cols], F.col(ROW_UID))
    return valid.groupBy(*group_cols).agg(F.max(ranking).alias("_w")).select(
        *group_cols, F.col(f"_w.{ROW_UID}").alias("_winner")
    )


def winners(typed: DataFrame, contract: EntityContract, group_cols: list[str], rank_cols: list[str], others: list[str]) -> DataFrame:
    """The rows that ``classify`` leaves without a reason, as ``group_cols``, ``rank_cols`` and ``others``.

    The greatest ranking already holds the winner's values, so jobs that need
    no rejects read the rows once and shuffle them once.
    """
    typed = with_generated_uid(typed)
    # Row identities differ, so the columns behind them never decide.
    ranking = F.struct(*rank_cols, ROW_UID, *others)
    valid = typed.where(~missing_mandatory(contract, typed.columns))
    return valid.groupBy(*group_cols).agg(F.max(ranking).alias("_w")).select(*group_cols, *[f"_w.{c}" for c in [*rank_cols, *others]])


def classify(
    typed: DataFrame,
    contract: EntityContract,
    group_cols: list[str],
    rank_cols: list[str],
) -> DataFrame:
    """Tag each row with ``reject_reason``: NULL for winners, else why it lost.

    ``typed`` should carry ``_row_uid``; in-memory inputs get a generated one.
    Rows with a missing mandatory value are rejected before ranking, so an
    older valid row beats a newer invalid one.
    """
    typed = with_generated_uid(typed) if ROW_UID not in typed.columns else typed
    bad = missing_mandatory(contract, typed.columns)
    winners = winner_ids(typed.where(~bad), group_cols, rank_cols).select(F.col("_winner").alias(ROW_UID), F.lit(True).alias("_won"))
    decided = typed.join(winners, ROW_UID, "left")
    reason = F.when(bad, F.lit(NULL_MANDATORY)).when(F.col("_won").isNull(), F.lit(DUPLICATE_PK))
    out_cols = [c for c in typed.columns if c != ROW_UID]
    return decided.select(*out_cols, reason.alias("reject_reason"))


def rank_columns(contract: EntityContract, arrival_col: str, extras: list[str] = ()) -> list[str]:
    """Latest arrival first, then the non-key contract columns in contract order,
    then any extra source columns."""
    return [arrival_col, *contract.non_key_columns, *extras]


def subtract_invalid(typed: DataFrame, contract: EntityContract) -> DataFrame:
    """The valid typed rows as a set: rows missing a mandatory value removed and
    identical rows collapsed (a distinct over all columns)."""
    return typed.where(~missing_mandatory(contract, typed.columns)).distinct()
