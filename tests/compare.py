"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ["passengers", "new_passengers", "manifest_lines", "model_settings"]


def duck_result(table_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, datetime.datetime):
        return (2, v.strftime("%Y-%m-%d") if v.time() == datetime.time(0) else v.strftime("%Y-%m-%d %H:%M:%S.%f"))
    if isinstance(v, datetime.date):
        return (2, v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 6))
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, int):
        return (1, float(v))
    return (2, str(v))


def _rows(df: pd.DataFrame) -> list[tuple]:
    df = df.astype(object).where(pd.notna(df), None)
    return sorted(tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None))


def _close(a, b, rel: float = 1e-9) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 1:
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-6)
    return a == b


def diff(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame) -> str | None:
    """None when equal as multisets (floats to 6 places), else a short description."""
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        return f"columns {list(spark_pdf.columns)} != {list(duck_pdf.columns)}"
    a, b = _rows(spark_pdf), _rows(duck_pdf)
    if len(a) != len(b):
        return f"{len(a)} rows != {len(b)} rows"
    for x, y in zip(a, b):
        if not all(_close(p, q) for p, q in zip(x, y)):
            return f"first difference: {x} != {y}"
    return None
