"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def canon(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return "None"
    if isinstance(v, float) and math.isnan(v):
        return "None"
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        v = pd.Timestamp(v)
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        v = round(v, 9)  # sums in another order differ in the last bits
        return str(int(v)) if v.is_integer() else repr(v)
    if hasattr(v, "item"):
        return canon(v.item())
    return str(v)


def rows(df: pd.DataFrame, columns) -> list:
    return sorted(tuple(canon(v) for v in r) for r in df[list(columns)].astype(object).itertuples(index=False))


def assert_same(spark_df, folder: str, sql: str):
    left = spark_df.toPandas()
    right = duck(folder, sql)
    cols = list(right.columns)
    a, b = rows(left, cols), rows(right, cols)
    assert len(a) == len(b), (len(a), len(b))
    assert a == b
