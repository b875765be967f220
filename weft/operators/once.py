"""Evaluating costly per-row expressions exactly once.

Catalyst pushes a filter below the projection that computes its columns by substituting the
expressions themselves, so a filter on a parsed field re-runs the whole parse inside the filter
(and the generated code grows with every copy). Passing the computed columns through a
one-element ``inline`` generator keeps filters above it: the expressions run once per row and
the filter reads their results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_once(df: DataFrame, keep: Sequence[str], computed: Sequence[str]) -> DataFrame:
    """``keep`` columns as they are plus ``computed`` columns of ``df``, evaluated once per row.

    Every input row yields exactly one output row; only where later filters refer to the
    ``computed`` columns does the difference show, as the filters are not rewritten into
    copies of the expressions.
    """
    packed = F.array(F.struct(*[F.col(c) for c in computed]))
    return df.select(*keep, F.inline(packed))
