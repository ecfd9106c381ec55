"""Scalar column expressions shared by the jobs.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; only the dollar label of a handful of top-k
rows uses a vectorised pandas function, because it needs Python's exact
decimal rounding of binary doubles.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode white space at either end (tab and no-break space included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> str:
    """A column's name as ``F.col`` takes it, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den as double; NULL when den is 0 or NULL (never an error or inf)."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def strip_unicode(c: str | Column) -> Column:
    """Remove surrounding white space in Unicode's sense; NULL stays NULL."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def clip_upper(c: str | Column, cap: str | Column) -> Column:
    """min(x, cap) that keeps NULL values NULL (``least`` would skip them)."""
    x = col_(c)
    return F.when(x > col_(cap), col_(cap)).otherwise(x)


def clip_between(c: str | Column, lo: str | Column, hi: str | Column) -> Column:
    x = col_(c)
    return (F.when(x < col_(lo), col_(lo))
            .when(x > col_(hi), col_(hi)).otherwise(x))


def floor_at(c: str | Column, floor: float) -> Column:
    """max(x, floor) keeping NULL values NULL."""
    x = col_(c)
    return F.when(x < F.lit(floor), F.lit(floor)).otherwise(x)


def price_markup(actual: str | Column = "ActualPrice",
                 cost: str | Column = "PurchasePrice",
                 floor: float | None = 0.01) -> Column:
    """(shelf price - unit cost) / max(unit cost, floor)."""
    den = col_(cost).cast("double")
    if floor is not None:
        den = floor_at(den, floor)
    return safe_div(col_(actual).cast("double") - col_(cost).cast("double"), den)


def round_half_even_2(c: str | Column) -> Column:
    """rint(100 x) / 100: two places, halves to even as NumPy rounds."""
    return F.rint(col_(c) * F.lit(100.0)) / F.lit(100.0)


def count_bins(edges: list[str | Column], c: str | Column) -> Column:
    """Number of edges strictly below x (right-closed quantile bins).

    Equal edges leave a bin empty, so x equal to an edge takes the lower bin.
    NULL x gives NULL.
    """
    x = col_(c)
    total = None
    for e in edges:
        term = F.when(col_(e) < x, 1).otherwise(0)
        total = term if total is None else total + term
    return F.when(x.isNotNull(), total).cast("int")


def bin_le(edges: list[str | Column], c: str | Column) -> Column:
    """Index of the first edge with x <= edge, or len(edges) beyond them all."""
    x = col_(c)
    expr = None
    for i, e in enumerate(edges):
        expr = (F.when(x <= col_(e), F.lit(i)) if expr is None
                else expr.when(x <= col_(e), F.lit(i)))
    return expr.otherwise(F.lit(len(edges))).cast("int")


def _label(v: float) -> str | None:
    if v is None or pd.isna(v):
        return None
    v = float(v)
    if v >= 1_000_000:
        return "$%.2fM" % (v / 1_000_000)
    if v >= 1_000:
        return "$%.2fK" % (v / 1_000)
    return "$" + repr(v)


@F.pandas_udf(T.StringType())
def dollar_label(values: pd.Series) -> pd.Series:
    """Compact dollar text: $1.50M, $1.00K, $999.5, $-2000.0.

    Millions and thousands take two decimals of the correctly rounded
    quotient; smaller values keep the shortest text that reads back as the
    same double.  Applied to short top-k lists only.
    """
    return values.map(_label)
