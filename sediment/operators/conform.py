"""Conforming landed tables to their contracts: schema checks, typing, masking,
and stamping each row with its batch's arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sediment.contracts import METADATA_COLUMNS, EntityContract
from sediment.functions.text import blank_to_null, sha256_hex, type_text
from sediment.operators.arrival import latest_manifests


class SchemaError(ValueError):
    """An arriving table cannot be conformed to its contract."""


def _simple_name(dt: T.DataType | None) -> str | None:
    return None if dt is None else dt.simpleString()


def schema_verdicts(df: DataFrame, contract: EntityContract) -> list[dict]:
    """Per column, what conforming ``df`` to the contract does.

    keep: same type; widen: int to bigint; cast_text: text to a typed column;
    add_null: a nullable column is missing; extra: a column the contract lacks;
    fail: a mandatory column is missing, or any other type change.
    Metadata columns are not compared. This reads only the schema.
    """
    incoming = {f.name: f.dataType for f in df.schema.fields if f.name not in METADATA_COLUMNS}
    rows = []
    for col in contract.columns:
        target = col.spark_type
        have = incoming.get(col.name)
        if have is None:
            action = "fail" if col.mandatory else "add_null"
        elif have == target:
            action = "keep"
        elif isinstance(have, T.IntegerType) and isinstance(target, T.LongType):
            action = "widen"
        elif isinstance(have, T.StringType):
            action = "cast_text"
        else:
            action = "fail"
        rows.append(
            {
                "entity": contract.name,
                "column_name": col.name,
                "incoming_type": _simple_name(have),
                "target_type": _simple_name(target),
                "action": action,
            }
        )
    for name, dt in incoming.items():
        if name not in contract.column_names:
            rows.append(
                {
                    "entity": contract.name,
                    "column_name": name,
                    "incoming_type": _simple_name(dt),
                    "target_type": None,
                    "action": "extra",
                }
            )
    return rows


def guard_schema(df: DataFrame, contract: EntityContract) -> None:
    """Raise on any failing verdict, naming entity, column and both types."""
    for v in schema_verdicts(df, contract):
        if v["action"] == "fail":
            raise SchemaError(
                f"entity {v['entity']}: column {v['column_name']} cannot conform "
                f"(incoming {v['incoming_type']}, contract {v['target_type']})"
            )


def evolve_schema(df: DataFrame, contract: EntityContract, keep_extra: bool = True) -> DataFrame:
    """Project an arriving table onto its contract without changing values.

    Missing nullable columns become typed NULLs (text typed, as landed); a
    missing mandatory column raises; extra named columns follow the contract
    columns unless ``keep_extra`` is false; metadata columns come last.
    """
    present = set(df.columns)
    cols = []
    for c in contract.columns:
        if c.name in present:
            cols.append(F.col(c.name))
        elif c.mandatory:
            raise SchemaError(f"entity {contract.name}: mandatory column {c.name} is missing")
        else:
            landed_type = T.LongType() if c.kind == "id" else T.StringType()
            cols.append(F.lit(None).cast(landed_type).alias(c.name))
    extras = [c for c in df.columns if c not in contract.column_names and c not in METADATA_COLUMNS]
    if keep_extra:
        cols += [F.col(c) for c in extras]
    cols += [F.col(c) for c in METADATA_COLUMNS if c in present]
    return df.select(*cols)


def type_by_contract(df: DataFrame, contract: EntityContract, keep_extra: bool = True) -> DataFrame:
    """Type every contract column; unfitting or blank text becomes NULL.

    Text columns go through the strict patterns of their kind; columns that
    arrive already typed are cast (int to bigint widening). Extra text
    columns keep their text, blank as NULL. Nothing fails on bad values.
    """
    guard_schema(df, contract)
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for c in contract.columns:
        have = types.get(c.name)
        if have is None:
            cols.append(F.lit(None).cast(c.spark_type).alias(c.name))
        elif isinstance(have, T.StringType):
            cols.append(type_text(c.name, c.kind).cast(c.spark_type).alias(c.name))
        else:
            cols.append(F.col(c.name).cast(c.spark_type).alias(c.name))
    passthrough = [c for c in df.columns if c not in contract.column_names]
    for name in passthrough:
        if name in METADATA_COLUMNS or name.startswith("_"):
            cols.append(F.col(name))
        elif keep_extra:
            if isinstance(types[name], T.StringType):
                cols.append(blank_to_null(name).alias(name))
            else:
                cols.append(F.col(name))
    return df.select(*cols)


def contract_cast(df: DataFrame, contract: EntityContract) -> DataFrame:
    """Contract columns typed, in contract order, then ingest_date and batch_id."""
    typed = type_by_contract(df, contract, keep_extra=False)
    return typed.select(*contract.column_names, *[c for c in METADATA_COLUMNS if c in typed.columns])


def mask_pii(df: DataFrame, contract: EntityContract) -> DataFrame:
    """Replace each personal-data column by its SHA-256 hex; blank or NULL stays NULL.

    Hashes the text exactly as given, so case and spaces matter.
    """
    pii = [c for c in contract.pii if c in df.columns]
    return df.withColumns({c: sha256_hex(c) for c in pii}) if pii else df


def arrival_times(manifests: DataFrame) -> DataFrame:
    """batch_id to its manifest's arrival time (the latest among differing copies)."""
    return latest_manifests(manifests).select("batch_id", F.col("arrived_at").alias("batch_ingest_ts"))


def stamp_ingest(df: DataFrame, manifests: DataFrame, run_ts) -> DataFrame:
    """Add ``batch_ingest_ts``: the batch's arrival time, or ``run_ts`` without a manifest.

    The manifest side has one row per batch, so the join never multiplies rows.
    """
    stamped = df.join(arrival_times(manifests), "batch_id", "left")
    ts = F.coalesce(F.col("batch_ingest_ts"), F.lit(run_ts).cast("timestamp"))
    return stamped.select(*df.columns, ts.alias("batch_ingest_ts"))
