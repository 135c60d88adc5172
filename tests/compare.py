"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "product_codes", "material_master", "distributor_master", "sellout_daily", "sellout_monthly",
    "demand_forecast", "stock_counts", "sales_targets", "shipment_confirmations", "order_headers",
    "order_lines", "invoice_lines",
]


def duckdb_result(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(base_dir, table)}.parquet')")
    return con.execute(sql).fetchdf()


def _normal(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if hasattr(value, "isoformat"):
        try:
            return pd.Timestamp(value).tz_localize(None).isoformat() if getattr(value, "tzinfo", None) else pd.Timestamp(value).isoformat()
        except (TypeError, ValueError):
            return value.isoformat()
    if hasattr(value, "item"):
        value = value.item()
        return round(value, 6) if isinstance(value, float) else value
    try:
        from decimal import Decimal

        if isinstance(value, Decimal):
            return round(float(value), 6)
    except ImportError:
        pass
    return value


def rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for record in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(None if (v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT or v is pd.NA) else _normal(v) for v in record))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, expected: pd.DataFrame) -> None:
    columns = list(spark_df.columns)
    actual = spark_df.toPandas()
    missing = [c for c in columns if c not in expected.columns]
    assert not missing, f"reference lacks columns {missing}"
    got, want = rows(actual, columns), rows(expected, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
