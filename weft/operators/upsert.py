"""Merging new content into keyed tables without a table format that supports MERGE.

Both operators are pure functions from (stored table, updates) to the merged table; the caller
writes the result as a new version. Applying the same updates twice gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PRIORITY = "_upsert_priority"


def upsert_columns(base: DataFrame, updates: Sequence[DataFrame], key: str) -> DataFrame:
    """Column-level upsert: apply ``updates`` in order, each setting only the cells it supplies.

    An update is a DataFrame with ``key`` and any subset of the table's other columns, at most
    one row per key. For every key and column the value of the latest update that supplies a
    non-NULL cell wins; otherwise the stored cell stays. Keys new to the table are inserted with
    the cells they do not supply left NULL. The whole sequence is one union and one grouped
    aggregation (one shuffle on ``key``), however many updates there are.
    """
    columns = [c for c in base.columns if c != key]
    schema = {f.name: f.dataType for f in base.schema.fields}
    parts = []
    for priority, frame in enumerate([base, *updates]):
        unknown = set(frame.columns) - set(base.columns)
        if unknown:
            raise ValueError(f"update has columns the table lacks: {sorted(unknown)}")
        parts.append(frame.select(
            F.col(key),
            F.lit(priority).alias(_PRIORITY),
            *[(F.col(c) if c in frame.columns else F.lit(None)).cast(schema[c]).alias(c)
              for c in columns],
        ))
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.groupBy(key).agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(_PRIORITY))).alias(c)
        for c in columns
    ]).select(key, *columns)


def replace_rows(base: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Row-level upsert: a key present in ``updates`` replaces the whole stored row.

    ``updates`` must hold at most one row per key and the table's columns; its NULL cells
    replace stored cells too. Stored rows with other keys pass through unchanged. One full
    outer join on ``key``, so ``updates`` is computed once and each side is shuffled once (the
    update side usually arrives already partitioned by ``key`` from its own aggregation).
    """
    columns = [c for c in base.columns if c != key]
    hit = "_replace_hit"
    u = updates.select(key, *columns, F.lit(True).alias(hit))
    joined = base.alias("b").join(u.alias("u"), on=key, how="full_outer")
    taken = F.col(f"u.{hit}").isNotNull()
    return joined.select(key, *[
        F.when(taken, F.col(f"u.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in columns])


def replace_stored_rows(base: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """:func:`replace_rows` for ``updates`` that lie in files, so that reading them twice (for their
    keys and for their rows) is cheap. Only keys are joined: where Spark finds them small enough
    to broadcast, the stored table is neither shuffled nor sorted."""
    kept = base.join(updates.select(key), on=key, how="left_anti")
    return kept.unionByName(updates.select(*base.columns))
