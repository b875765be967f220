"""Numeric parsing and arithmetic with exact, documented semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int32_or_null(c: Column | str) -> Column:
    """Integer value of text that is an optional sign and decimal digits fitting 32 bits, else NULL.

    The pattern check comes first because a plain cast also accepts padding and fractions.
    """
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def int64_or_null(c: Column | str) -> Column:
    """Like :func:`int32_or_null` for 64-bit integers."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("bigint"))


def decimal_or_null(c: Column | str) -> Column:
    """Double value of plain decimal text (``12``, ``-0.5``, ``3.``, ``.25``), else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def truncated_mean(name: str, summed: bool = False) -> Column:
    """Aggregate over column ``name``: the 64-bit sum divided by the count, truncated toward zero.
    With ``summed``, sums and counts of the column lie in ``<name>_sum`` and ``<name>_count``.

    ``div`` is Spark's integral division, which drops the fraction toward zero (-35 div 3 = -11),
    unlike ``floor(avg(x))`` (-12) or rounding.
    """
    if summed:
        return F.expr(f"CAST(sum(`{name}_sum`) div sum(`{name}_count`) AS INT)")
    return F.expr(f"CAST(sum(CAST(`{name}` AS BIGINT)) div count(`{name}`) AS INT)")
