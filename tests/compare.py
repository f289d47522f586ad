"""Comparing a Spark result with a DuckDB reference statement."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

CRM_TABLES = ["raw_leads", "opportunities", "stage_history", "won_deals", "deal_contacts", "source_spend"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in CRM_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet").replace("'", "''")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    found = con.execute(sql)
    # Plain Python values, which keep NULL and NaN apart.
    return pd.DataFrame(found.fetchall(), columns=[c[0] for c in found.description], dtype=object)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in df[cols].astype(object).itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else a == b
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    cols = spark_df.columns
    got = pd.DataFrame([tuple(r) for r in spark_df.collect()], columns=cols, dtype=object)
    assert [c.lower() for c in expected.columns] == [c.lower() for c in cols], (list(expected.columns), cols)
    expected = expected.set_axis(cols, axis=1)
    g, e = _rows(got, cols), _rows(expected, cols)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for rg, re_ in zip(g, e):
        assert all(_close(x, y) for x, y in zip(rg, re_)), f"\n got {rg}\nwant {re_}"
