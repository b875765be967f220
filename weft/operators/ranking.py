"""Keeping one row per key, and top-k lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


_FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                T.DoubleType, T.DateType, T.TimestampType, T.TimestampNTZType)


def keep_one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                     keep: str = "max") -> DataFrame:
    """One row per ``keys``: the row with the largest (``keep='max'``) or smallest ``order``.

    Always a grouped aggregation with partial aggregation before the shuffle, never a sort of a
    whole group, so a hot key costs no more than any other. With a single order column and only
    fixed-width columns to carry, it is ``max_by``/``min_by`` per column and runs as a hash
    aggregation; otherwise it is ``max``/``min`` of a struct led by the ordering (sort-based
    aggregation, which spills gracefully). ``order`` must be unique within a key.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    fields = {f.name: f.dataType for f in df.schema.fields}
    if len(order) == 1 and isinstance(order[0], str) and \
            all(isinstance(fields[c], _FIXED_WIDTH) for c in rest):
        by = F.max_by if keep == "max" else F.min_by
        o = order[0]
        extreme = F.max(o) if keep == "max" else F.min(o)
        return df.groupBy(*keys).agg(*[
            (extreme if c == o else by(F.col(c), F.col(o))).alias(c) for c in rest
        ]).select(*keys, *rest)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      *[F.col(c) for c in rest])
    agg = F.max(packed) if keep == "max" else F.min(packed)
    return df.groupBy(*keys).agg(agg.alias("_kept")).select(
        *keys, *[F.col(f"_kept.{c}").alias(c) for c in rest])


def rank_top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
               rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (gap-free ``row_number``).

    Spark inserts a per-partition group limit before the shuffle for ``row_number() <= k``, so
    each group receives at most k rows from every map task, however large the group.
    With no ``group`` the ranking is global and runs as a take-ordered top-k.
    """
    group = list(group)
    if not group:
        top = df.orderBy(*order).limit(k)
        w = Window.orderBy(*order)
        return top.withColumn(rank_name, F.row_number().over(w))
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
