"""Comparison helpers for the tests."""

from __future__ import annotations

import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return "<null>"
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return "<null>"
        return f"{v:.9g}" if abs(v) > 1e-9 else "0"
    try:
        if pd.isna(v):
            return "<null>"
    except (TypeError, ValueError):
        pass
    return str(v)


def rows(pdf: pd.DataFrame) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False, name=None))


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows(got), rows(expected)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:3]
