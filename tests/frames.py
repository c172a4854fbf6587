"""Compare a Spark result with an expected pandas frame, order-free and with float tolerance."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

FEED_TABLES = [
    "sensor_readings",
    "machine_states",
    "quality_inspections",
    "maintenance_records",
    "erp_production_orders",
]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per feed table in ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "isoformat"):
        if hasattr(v, "hour") and (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
            return v.isoformat()[:10]  # midnight timestamps and dates compare as dates
        return v.isoformat().replace("T", " ")
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, f"{v:.6f}") if isinstance(v, float) else (1, str(v)) for v in row
    )


def _close(a, b, tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return str(a) == str(b)


def diff_frames(got: pd.DataFrame, want: pd.DataFrame, *, limit: int = 5) -> list[str]:
    """Differences between two frames as text lines (empty when they match)."""
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(want.columns)}")
        common = [c for c in want.columns if c in got.columns]
        got, want = got[common], want[common]
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
    a = sorted(_rows(got), key=_sort_key)
    b = sorted(_rows(want), key=_sort_key)
    bad = 0
    for ra, rb in zip(a, b):
        if not all(_close(x, y) for x, y in zip(ra, rb)):
            bad += 1
            if bad <= limit:
                problems.append(f"got {ra}\n   want {rb}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
