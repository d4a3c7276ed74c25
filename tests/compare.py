"""Helpers to compare a Spark result with a reference result, row by row."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd


def _norm(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        v = float(v)
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, digits)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    if hasattr(v, "isoformat") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v)
    return v


def rows_of(pdf: pd.DataFrame, columns: Sequence[str], digits: int) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x, digits) for x in rec))
    return out


def diff_rows(got: pd.DataFrame, want: pd.DataFrame, digits: int = 6) -> tuple[list, list]:
    """Rows only in ``got`` and rows only in ``want``, as multisets, floats rounded."""
    cols = list(want.columns)
    g = sorted(rows_of(got, cols, digits), key=repr)
    w = sorted(rows_of(want, cols, digits), key=repr)
    from collections import Counter
    cg, cw = Counter(map(repr, g)), Counter(map(repr, w))
    only_g = [r for r in (cg - cw).elements()]
    only_w = [r for r in (cw - cg).elements()]
    return only_g, only_w
