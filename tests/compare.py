"""Compare a Spark result with a DuckDB reference result, row set against row set."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

VIEWS = ["card_txns", "fraud_labels", "card_profiles", "profile_updates", "card_issues", "txn_messages",
         "withdrawal_batches", "score_requests", "check_specs"]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for v in VIEWS:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{data_dir}/{v}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return v.tz_convert("UTC").tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if v is pd.NaT or (isinstance(v, type(pd.NA)) and v is pd.NA):
        return None
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, f"{float(v):.6e}"))
        else:
            out.append((2, _text(v)))
    return tuple(out)


def _text(v) -> str:
    t = str(v)
    return t[:-9] if t.endswith("T00:00:00") and len(t) == 19 else t


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool) and not isinstance(b, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return _text(a) == _text(b)


def mismatches(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, tol: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two results as unordered multisets of rows (same columns)."""
    problems = []
    cols = list(spark_pdf.columns)
    if sorted(cols) != sorted(ref_pdf.columns):
        return [f"columns differ: {cols} vs {list(ref_pdf.columns)}"]
    if len(spark_pdf) != len(ref_pdf):
        problems.append(f"row counts differ: {len(spark_pdf)} vs {len(ref_pdf)}")
    a = sorted(_rows(spark_pdf, cols), key=_key)
    b = sorted(_rows(ref_pdf, cols), key=_key)
    for ra, rb in zip(a, b):
        bad = [c for c, x, y in zip(cols, ra, rb) if not _close(x, y, tol)]
        if bad:
            problems.append(f"row differs in {bad}: {dict(zip(cols, ra))} vs {dict(zip(cols, rb))}")
            if len(problems) >= limit:
                break
    return problems
