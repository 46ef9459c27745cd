"""Comparing result tables from Spark and from a reference engine as multisets of rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def normalise(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return rows


def _key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((2, str(v)))
        elif isinstance(v, int):
            out.append((1, v))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.10g}")))
        else:
            out.append((3, str(v)))
    return tuple(out)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return abs((pd.Timestamp(a) - pd.Timestamp(b)).total_seconds()) < 1e-3
    return a == b


def diff_frames(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, ordered: bool = False) -> str | None:
    """None when both frames hold the same rows (as multisets, or in order); else a short description."""
    if list(actual.columns) != list(expected.columns):
        return f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    a, e = normalise(actual), normalise(expected)
    if len(a) != len(e):
        return f"row counts differ: {len(a)} vs {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        if not all(_close(x, y, rel) for x, y in zip(ra, re_)):
            return f"row {i} differs: {ra} vs {re_}"
    return None
