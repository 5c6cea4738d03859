"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime

import duckdb
import numpy as np
import pandas as pd

TABLES = ("meter_readings", "meter_messages", "meters", "zone_changes")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _is_missing(v) -> bool:
    return v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and np.isnan(v))


def _cell(v, kind: str):
    if _is_missing(v):
        return None
    if kind == "time":
        return int(pd.Timestamp(v).tz_localize(None).value // 1000) if pd.Timestamp(v).tzinfo is None else int(pd.Timestamp(v).tz_convert("UTC").tz_localize(None).value // 1000)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        return float(f"{float(v):.9g}")
    if isinstance(v, datetime.date):
        return int(pd.Timestamp(v).value // 1000)
    return v


def _norm(df: pd.DataFrame) -> list[tuple]:
    kinds = ["time" if pd.api.types.is_datetime64_any_dtype(df[c]) else "other" for c in df.columns]
    cols = [df[c].tolist() for c in df.columns]
    return [tuple(_cell(v, k) for v, k in zip(row, kinds)) for row in zip(*cols)]


def _key(v):
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return (False, "n", round(float(v), 6))
    return (v is None, str(type(v)), v if v is not None else 0)


def same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-7) -> str | None:
    """None when the two frames hold the same rows; otherwise a description."""
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        return f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}"
    if len(spark_pdf) != len(duck_pdf):
        return f"row counts differ: {len(spark_pdf)} vs {len(duck_pdf)}"
    ra = sorted(_norm(spark_pdf), key=lambda t: tuple(_key(v) for v in t))
    rb = sorted(_norm(duck_pdf), key=lambda t: tuple(_key(v) for v in t))
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if u is None or v is None:
                if u is not v and not (u is None and v is None):
                    return f"row differs: {x} vs {y}"
            elif isinstance(u, float) or isinstance(v, float):
                if not np.isclose(float(u), float(v), rtol=rel, atol=1e-9):
                    return f"row differs: {x} vs {y}"
            elif u != v:
                return f"row differs: {x} vs {y}"
    return None
