"""Keyed tables: Parquet tables with a unique string ``row_key`` whose other cells may be NULL
(a NULL is a cell that was never stored)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a keyed table stored as Parquet."""
    return spark.read.parquet(path)


def scan_table(table: DataFrame, columns: Sequence[str], key: str = "row_key") -> DataFrame:
    """Projected scan: the key and ``columns``, leaving out rows where all of them are NULL.

    Only the named columns are read from storage and the NULL test is pushed to the scan.
    """
    columns = list(columns)
    present: Column = F.lit(False)
    for c in columns:
        present = present | F.col(c).isNotNull()
    return table.select(key, *columns).where(present)


def filter_by_column(table: DataFrame, column: str, value, keep_missing: bool = True) -> DataFrame:
    """Rows whose ``column`` equals ``value``; with ``keep_missing`` also rows lacking that cell."""
    cond = F.col(column) == F.lit(value)
    if keep_missing:
        cond = cond | F.col(column).isNull()
    return table.where(cond)
